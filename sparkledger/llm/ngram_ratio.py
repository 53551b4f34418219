"""Two hashed n-gram models, of trusted documents and of the whole corpus, and texts' likelihood ratios.

Both the quality rules and the importance resampling compare how likely a text
is under a model of documents that people rated good and under a model of all
documents. The models are multinomials over hashed n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import _SPACE, Words, find_words, per_text, slices, small_batches
from sparkledger.operators.windows import running_sums
from sparkledger.session import bounded_broadcast, checkpointed

BUCKET_BITS = 17
#: Neutral n-grams added to each text, so that a few odd words don't condemn a short one.
PRIOR_GRAMS = 64
#: Rated ids that are sent to every task. More than these are joined by a shuffle, which moves all texts.
SENT_IDS = 4_000_000
#: Ranges of the ratio that are put in order apart from each other when the cut is sought.
CUT_PARTS = 4096
_FOLD = np.where(_SPACE, 32, np.arange(256)).astype(np.uint32)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the texts' n-grams, one for each byte; then of each text, the words that repeat the one before, and those that don't.

    An n-gram is four bytes, white space of any kind counting as a blank.
    """
    b = np.concatenate([np.full(3, 32, np.uint32), _FOLD[words.data]])
    code = b[3:] | b[2:-1] << np.uint32(8) | b[1:-2] << np.uint32(16) | b[:-3] << np.uint32(24)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    again = per_text(same, words.first)
    return (code * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS), again, np.maximum(0, words.counts - 1) - again


@dataclass
class RatioModel:
    """``weights``: log ratio of each n-gram; ``repeat`` and ``other``: of a word that repeats the one before, or doesn't."""

    weights: np.ndarray
    repeat: float
    other: float
    cut: float = float("-inf")

    def score(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood ratio of each text, and the same per n-gram, drawn towards 0 for short texts."""
        buckets, again, other = _grams(words)
        total = per_text(self.weights[buckets], words.offsets) + again * self.repeat + other * self.other
        return total, total / (np.diff(words.offsets) + PRIOR_GRAMS)


def rated_documents(labels: DataFrame) -> DataFrame:
    """Each rated document once: ``_rated`` (id) and ``_good``."""
    rated = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return rated.select(F.col("doc_id").alias("_rated"), (F.col("quality") == 1).alias("_good"))


def best_cut(rated: DataFrame) -> float:
    """The value of ``ratio`` that best parts good rows from bad ones, or minus infinity if either are missing.

    The share of good rows below it and that of bad rows above it have the least sum;
    of several such values the lowest is taken. All rows count, and none are collected.
    """
    values = rated.groupBy("ratio").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    good, bad, low, high = values.agg(F.sum("good"), F.sum("bad"), F.min("ratio"), F.max("ratio")).first()
    if not good or not bad:
        return float("-inf")
    part = F.floor((F.col("ratio") - low) / ((high - low) or 1.0) * CUT_PARTS)
    sums = running_sums(values, [], part, ["ratio"], ["good", "bad"])
    loss = F.col("good_run") / F.lit(float(good)) + (1 - F.col("bad_run") / F.lit(float(bad)))
    least, below = sums.agg(F.min(F.struct(loss.alias("loss"), "ratio"))).first()[0]
    if least >= 1:
        return low - 1
    above = values.filter(F.col("ratio") > below).agg(F.min("ratio")).first()[0]
    return below + 1 if above is None else (below + above) / 2


def fit_ratio(docs: DataFrame, labels: DataFrame) -> RatioModel:
    """Count the n-grams of all documents and of those rated good, then find the cut that parts good from bad.

    The cut is on the ratio per n-gram. It errs least on the rated documents, a
    good one lost counting as much as a bad one kept. Without good documents
    every ratio is 0, and without bad ones nothing is cut.
    """
    small_batches(docs.sparkSession)
    rated = bounded_broadcast(rated_documents(labels), SENT_IDS)
    texts = docs.select("doc_id", "text").join(rated, F.col("doc_id") == F.col("_rated"), "left").select("text", "_good")
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(size + 2, np.int64), np.zeros(size + 2, np.int64)
        for batch in batches:
            rated = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
            for a, b in slices(batch.column(0)):
                texts = batch.column(0)[a:b]
                for counts, part in ((raw, texts), (good, texts.filter(pa.array(rated[a:b])))):
                    buckets, again, other = _grams(find_words(part))
                    counts[:size] += np.bincount(buckets, minlength=size)
                    counts[size:] += again.sum(), other.sum()
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(good[used])], names=["bucket", "raw", "good"])

    counted = texts.mapInArrow(count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    table = counted.toPandas()  # at most one row for each bucket
    raw, good = np.zeros(size + 2), np.zeros(size + 2)
    raw[table.bucket], good[table.bucket] = table.raw, table.good
    ratio = lambda part: np.log((good[part] + 0.5) / (good[part].sum() + 0.5 * len(good[part]))) - np.log((raw[part] + 0.5) / (raw[part].sum() + 0.5 * len(raw[part])))
    pairs = ratio(slice(size, size + 2))
    model = RatioModel(ratio(slice(0, size)).astype(np.float32), *map(float, pairs)) if good.any() else RatioModel(np.zeros(size, np.float32), 0.0, 0.0)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                ratio = model.score(find_words(batch.column(0)[a:b]))[1]
                yield pa.RecordBatch.from_arrays([pa.array(ratio), batch.column(1)[a:b]], names=["ratio", "good"])

    model.cut = best_cut(checkpointed(texts.filter("_good is not null").mapInArrow(rate, "ratio double, good boolean")))
    return model
