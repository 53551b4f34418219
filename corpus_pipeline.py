"""Prepares a corpus of documents for language-model training.

The stages drop low-quality documents, take out repeated passages, keep one
document of each group of near duplicates, mix the sources, and pack what is
left into sequences. Each stage's result is written as Parquet and read by the
next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.line_dedup import drop_repeated_passages
from sparkledger.llm.mixing import mix_sources
from sparkledger.llm.near_duplicates import drop_near_duplicates
from sparkledger.llm.packing import pack_documents
from sparkledger.llm.resampling import resample
from sparkledger.llm.tokens import tokenizer_path
from sparkledger.session import checkpointed

#: Found in texts that have a word at all.
WORD = r"[^\x20\x09-\x0D]"


def _has_word() -> Column:
    return F.coalesce(F.col("text").rlike(WORD), F.lit(False))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling selects."""
    return resample(docs, read_corpus(spark, sf_dir, "labels")).filter("selected").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur in earlier ones; those with nothing else go."""
    left = drop_repeated_passages(docs)
    return left.filter(_has_word() | (F.size("removed_lines") == 0)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; all texts without a word are one group."""
    wordless = docs.filter(~_has_word()).orderBy(F.col("doc_id").asc_nulls_last()).limit(1)
    return drop_near_duplicates(docs.filter(_has_word())).unionByName(wordless)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, each at least once, in the order of the mixture.

    Blocks follow each other, and within a block the documents of all sources are
    shuffled. ``mix_order`` alone wouldn't do that, since each source fills a block
    from a range of its own.
    """
    order = ["mix_block", F.xxhash64("mix_order")]
    return mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, that fill sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
