"""Importance resampling: keep the documents that look most like trusted ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import columns_but, read_corpus
from sparkledger.llm.ngram_ratio import RatioModel, fit_ratio
from sparkledger.llm.words import find_words, slices
from sparkledger.session import checkpointed

#: Every text is drawn as if it had so many n-grams, so that its length doesn't decide.
DRAWN_GRAMS = 1000

def kth_largest(values: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The k-th largest value, found by counting in ever smaller ranges; nothing is sorted or collected."""
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if not total or k >= total:
        return float("-inf") if low is None else low
    above, inside = 0, F.col(column)
    while low < high:
        width = (high - low) / bins
        bin_ = F.least(F.lit(bins - 1), F.floor((inside - low) / width)) if width else F.lit(0)
        rows = values.filter(inside.between(low, high)).groupBy(bin_.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for r in sorted(rows, key=lambda r: -r["bin"]):
            if above + r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            above += r["n"]
    return low


def _weighed(docs: DataFrame, model: RatioModel, seed: int) -> DataFrame:
    """Documents with ``_weight`` (log importance weight), ``_ratio`` (per n-gram) and ``_draw`` (weight at equal length, and Gumbel noise)."""
    names, text = docs.columns, docs.columns.index("text")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(text)):
                part = batch.slice(a, b - a)
                total, ratio = model.score(find_words(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(total), pa.array(ratio)], names=[*names, "_weight", "_ratio"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    # A hash of the id between 0 and 1, both excluded, takes the place of a random number, so every run draws alike.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return docs.mapInArrow(weigh, f"{fields}, _weight double, _ratio double").withColumn("_draw", DRAWN_GRAMS * F.col("_ratio") - F.log(-F.log(uniform)))


def resample(docs: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 7) -> DataFrame:
    """Every document with its log importance weight and whether the draw selects it.

    The weight is the ratio of two generative models of hashed n-grams, of
    documents rated good in ``labels`` and of all documents. For the draw, each
    log weight is brought to the same length of text. Gumbel noise on these and the
    ``keep`` largest sums make a draw without replacement in proportion to the
    weights at that length. By default as many documents are kept as pass the cut
    that best parts good from bad among the rated ones. The cut is on the same
    scale, so only documents close to it are left to chance.

    Returns the columns of ``docs``, ``log_weight`` and ``selected``, which
    take the place of columns of these names. A null
    text has weight 0, like text that tells nothing. Rows equal in id and text
    are drawn together, so ties can add to ``keep``.
    """
    model = fit_ratio(docs, labels)
    narrow = checkpointed(_weighed(docs.select("doc_id", "text"), model, seed).select("_ratio", "_draw"))
    if keep is None:
        keep = narrow.filter(F.col("_ratio") >= model.cut).count()
    least = kth_largest(narrow, "_draw", keep) if keep else float("inf")
    out = _weighed(docs, model, seed)
    return out.select(*columns_but(docs, "log_weight", "selected"), F.col("_weight").alias("log_weight"), (F.col("_draw") >= least).alias("selected"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Importance weight and selection of every document."""
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    return resample(docs, read_corpus(spark, base, "labels")).select("doc_id", "log_weight", "selected")
