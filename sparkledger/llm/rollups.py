"""Token totals by source, language and tokenizer version, kept up to date by deltas.

The totals are never recomputed from the corpus. Every batch of changes adds
signed amounts to a log, and the totals are the sum of that log.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.tokens import TokenTable, tokenizer_path
from sparkledger.llm.words import slices, small_batches
from sparkledger.session import checkpointed, fresh_dir

KEYS = ["source", "lang", "tokenizer_version"]
LOG_SCHEMA = ("source string, lang string, tokenizer_version string, documents long, tokens long, "
              "batch_id string, attempt string, committed_at timestamp")


def token_counts(docs: DataFrame, tokenizer_file: str, version: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens`` of each document.

    The version defaults to the tokenizer file's name. A null text has 0 tokens.
    """
    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenTable(tokenizer_file)
        for batch in batches:
            for a, b in slices(batch.column(3)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(table.counts(part.column(3)))],
                                                 names=["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select("doc_id", "source", "lang", "text").mapInArrow(count, f"doc_id {id_type}, source string, lang string, n_tokens long")
    return rows.withColumn("tokenizer_version", F.lit(version or os.path.basename(tokenizer_file)))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Deltas of inserts, deletes and revised counts.

    ``changes`` holds the columns of ``token_counts``, ``op`` (insert, delete or
    revise) and ``old_tokens``, the count that a revision replaces. An insert
    adds a document and its tokens, a delete takes both away, and a revision
    adds the difference. Null counts are 0; other values of ``op`` change nothing.
    """
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    sign = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("op") == "revise", count("n_tokens") - count("old_tokens")).otherwise(sign * count("n_tokens"))
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit_batch(changes: DataFrame, log_dir: str, batch_id: str) -> None:
    """Append a batch of changes to the log under ``log_dir``.

    A batch is summed before it is written, to a single file, so it appears
    whole or not at all. A batch that is committed again, by a retry or by two
    writers at once, adds a further attempt; ``totals`` counts only the first.
    """
    delta = signed_changes(changes).withColumns({
        "batch_id": F.lit(batch_id), "attempt": F.lit(uuid.uuid4().hex), "committed_at": F.current_timestamp()})
    delta.coalesce(1).write.mode("append").parquet(log_dir)


def totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Groups whose documents have all been deleted are left out; null sources and
    languages are groups of their own.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(log_dir)
    first = log.groupBy("batch_id").agg(F.min(F.struct("committed_at", "attempt")).getField("attempt").alias("attempt"))
    sums = log.join(first, ["batch_id", "attempt"]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


def commit_history(counts: DataFrame, log_dir: str) -> None:
    """Bring every document into the log by a series of batches that ends in its count.

    All documents come first. A third of them are counted with an end token,
    which a revision takes off; its batch is committed twice, as after a lost reply.
    Another third is deleted and delivered anew.
    """
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    ended = F.col("n_tokens") + 1
    change = lambda rows, op, old=F.lit(0): rows.withColumns({"op": F.lit(op), "old_tokens": old})
    commit_batch(change(counts.withColumn("n_tokens", F.when(third == 1, ended).otherwise(F.col("n_tokens"))), "insert"), log_dir, "initial")
    for _ in range(2):
        commit_batch(change(counts.filter(third == 1), "revise", ended), log_dir, "revised")
    commit_batch(change(counts.filter(third == 2), "delete"), log_dir, "deleted")
    commit_batch(change(counts.filter(third == 2), "insert"), log_dir, "delivered anew")


def corpus_token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Token totals of a new log after inserts, revisions and deletes that leave every document in it."""
    log_dir = fresh_dir(spark, "token_totals")
    commit_history(checkpointed(token_counts(read_corpus(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))), log_dir)
    return totals(spark, log_dir)
