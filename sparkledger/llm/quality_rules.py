"""Quality rules: plain counts that rule out junk, then a likelihood ratio against trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.ngram_ratio import fit_ratio
from sparkledger.llm.words import _SPACE, Words, find_words, hash_spans, mix, per_text, slices

MIN_WORDS = 50
#: Percentage of a text's words that may lie in repeated runs of three.
MAX_REPEATED = 50
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Bytes that begin a character other than white space.
_CHARACTER = ((np.arange(256) & 0xC0) != 0x80) & ~_SPACE


def _seen_twice(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not counted as the first."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    many, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    many[order], more[order] = same[1:] | same[:-1], same[:-1]
    return many, more


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a run of three words found twice or more in that text."""
    h, owner = words.hashes, words.owner
    covered = np.zeros(len(h), bool)
    at = np.flatnonzero(owner[2:] == owner[:-2]) if len(h) > 2 else np.zeros(0, np.int64)
    if len(at):
        run = mix(mix(mix(h[at]) + h[at + 1]) + h[at + 2]) + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        again = at[_seen_twice(run)[0]]
        for i in range(3):
            covered[again + i] = True
    return per_text(covered, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    inner = words.offsets[1:-1]
    newlines = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([[0], newlines + 1, inner]))
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(len(words.offsets) - 1, np.int64)
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(words.offsets, starts, "right") - 1
    _, more = _seen_twice(hash_spans(words.data, starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.bincount(owner, more, len(words.offsets) - 1).astype(np.int64)


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for each document.

    A document fails the base rules with fewer than 50 words, or if over half of
    its words lie in repeated runs of three. Of the others, those are kept whose
    log likelihood ratio of trusted against raw text, per n-gram, reaches the
    cut learned from the rated documents in ``labels``. A null text has no
    words and so fails; without ratings the base rules alone decide.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``
    and ``ratio``, one row for each row of ``docs``.
    """
    model = fit_ratio(docs, labels)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = find_words(batch.column(1)[a:b])
                n, repeated = words.counts, repeated_words(words)
                ratio = model.score(words)[1]
                failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(n), pa.array(per_text(_CHARACTER[words.data], words.offsets)),
                    pa.array(per_text(_SYMBOL[words.data], words.offsets)), pa.array(repeated_lines(words)), pa.array(repeated),
                    pa.array(failed), pa.array(~failed & (ratio >= model.cut)), pa.array(ratio),
                ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rate, (
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return rate_quality(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
