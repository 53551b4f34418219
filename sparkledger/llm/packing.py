"""Packing of tokenized documents into training sequences of one length.

All documents are laid end to end, and the line is cut every ``length``
tokens. Only the last sequence can be short, so hardly any padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.llm.tokens import TokenTable, tokenizer_path
from sparkledger.llm.words import slices, small_batches
from sparkledger.llm.corpus import read_corpus
from sparkledger.session import checkpointed

#: Tokens of a stored row at most; a longer document takes several rows.
BLOCK_TOKENS = 1 << 16


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of each document, written once to the shared checkpoint folder.

    Columns: ``doc_id``; ``part`` and ``before``, the task that wrote the row and
    the tokens that this task wrote before it; ``start``, ``size`` and
    ``doc_tokens``, the row's place in its document; ``ids``, little-endian
    unsigned 32-bit values. What follows reads this table alone, so a lost
    executor can't change the order in which documents stand.
    """
    spark = docs.sparkSession
    small_batches(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, before = TokenTable(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, edges = table.ids(batch.column(1)[a:b])
                # Each text's ids, then the end token.
                ids = np.insert(ids, edges[1:], end_id).astype("<u4", copy=False)
                edges = edges + np.arange(len(edges))
                sizes = np.diff(edges)
                rows = -(-sizes // BLOCK_TOKENS)
                doc = np.repeat(np.arange(b - a), rows)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(rows) - rows, rows)) * BLOCK_TOKENS
                size = np.minimum(BLOCK_TOKENS, sizes[doc] - start)
                cuts = np.append(edges[doc] + start, edges[-1]) * 4
                blob = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b].take(pa.array(doc)), pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(before + cuts[:-1] // 4), pa.array(start), pa.array(size), pa.array(sizes[doc]), blob.cast(pa.binary()),
                ], names=["doc_id", "part", "before", "start", "size", "doc_tokens", "ids"])
                before += int(edges[-1])

    schema = f"doc_id {id_type}, part int, before long, start long, size long, doc_tokens long, ids binary"
    return checkpointed(docs.select("doc_id", "text").mapInArrow(encode, schema), compression="zstd")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens.

    A first pass writes each document's ids, followed by ``end_id``, with
    running totals within each task. The totals of the tasks, one row each, then
    give every task its offset in the whole line, and each row is cut where
    sequences end. Nothing but those totals is shuffled.

    Returns, per piece, ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the
    sequence, gapless from 0) and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text has the end token alone. Repeated rows and rows
    without an id are packed like any other; an empty table gives no rows.
    """
    rows = tokenized(docs, tokenizer_file, end_id)
    totals = rows.groupBy("part").agg(F.sum("size").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each task of the first pass, so small enough for every executor.
    offsets = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("base"))
    at = F.col("base") + F.col("before")
    placed = rows.join(F.broadcast(offsets), "part").withColumn("at", at)
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + size - 1) div {length}"))))
    begin = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    end = F.least(F.col("size"), (F.col("sequence_id") + 1) * length - F.col("at"))
    return pieces.withColumns({"begin": begin, "end": end}).select(
        "doc_id", (F.col("start") + F.col("begin")).alias("start"), (F.col("end") - F.col("begin")).alias("length"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("begin") - F.col("sequence_id") * length).alias("offset"),
        F.expr("substring(ids, cast(begin * 4 + 1 as int), cast((end - begin) * 4 as int))").alias("ids"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with a checksum of each piece's ids."""
    pieces = pack_documents(read_corpus(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
