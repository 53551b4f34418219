"""Removal of passages of three or more lines that the corpus holds already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.session import checkpointed

WINDOW_LINES = 3


def _lines(text: str) -> Column:
    """Number and hash of each line that isn't blank."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("i"), F.trim(F.translate(line, "\t\r", "  ")).alias("line")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["line"]).alias("h")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document with passages that occur earlier: ``_doc``, ``doc_id`` and the line numbers ``_drop``."""
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), _lines("text").alias("l"))
    lines = lines.filter(F.size("l") >= WINDOW_LINES)
    runs = F.transform(F.sequence(F.lit(1), F.size("l") - (WINDOW_LINES - 1)), lambda k: F.struct(
        F.element_at("l", k)["i"].alias("first"), F.element_at("l", k + (WINDOW_LINES - 1))["i"].alias("last"),
        F.xxhash64(*[F.element_at("l", k + j)["h"] for j in range(WINDOW_LINES)]).alias("window")))
    found = checkpointed(lines.select("doc_id", "_doc", F.inline(runs)))
    place = F.struct("doc_id", "_doc", "first")
    again = found.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).filter("origin < latest")
    # Written first, so that the join below can split a window that many documents share.
    again = checkpointed(again.select("window", "origin"))
    later = found.join(again, "window").filter(place > F.col("origin"))
    spans = later.groupBy("_doc", "doc_id").agg(F.collect_set(F.sequence("first", "last")).alias("spans"))
    return spans.select("_doc", "doc_id", F.array_distinct(F.flatten("spans")).alias("_drop"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages of three or more lines that occur earlier.

    Windows of three consecutive lines overlap, so a longer passage is covered
    by several, and all lines that they cover go. The first occurrence, by
    ``doc_id`` and then by line, stays. Lines are compared without the white
    space around them; blank lines form no window of their own but go with a
    passage around them.

    Returns the columns of ``docs`` with the new ``text``, and ``removed_lines``,
    the numbers (from 0) of the lines taken out. Every document stays, even if
    no line is left; texts that are null or shorter than three lines don't
    change. Rows equal in id and text are one document delivered twice and
    get the same text.
    """
    keyed = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    drop = repeated_lines(docs).withColumnRenamed("doc_id", "_id")
    joined = keyed.join(drop, (keyed["_doc"] == drop["_doc"]) & keyed["doc_id"].eqNullSafe(drop["_id"]), "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias(c) if c == "text" else keyed[f"`{c}`"] for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.array_sort("_drop"), F.array().cast("array<int>")).alias("removed_lines"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text after passages seen earlier are taken out, and which lines went."""
    return drop_repeated_passages(read_corpus(spark, base, "documents")).select("doc_id", "text", "removed_lines")
