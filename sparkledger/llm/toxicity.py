"""Toxicity of whole texts, and the sentences that make them toxic, learned from labels of documents alone.

Each sentence has a chance of being toxic of its own. A text is toxic if any of
its sentences is (noisy-or). People only rate whole texts, so training finds by
itself which sentences must be to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import _LOWER, column_bytes, distinct, hash_spans, per_text, slices, small_batches

#: Rated documents that the model learns from at most, and the longest ones among them, in bytes.
TRAINING_DOCS, TRAINING_BYTES = 6000, 30_000
#: Only words of this many toxic training documents can make a sentence toxic.
LEAST_DOCS = 4
#: Bytes of a longer word that are a feature of their own.
STEMS = (4, 5)
RATE = 0.2
#: Steps and penalty of a first fit, which picks the words, and of a second one, which weighs them.
CHOOSE, WEIGH = (120, 2e-4), (300, 2e-5)
#: Log odds of a sentence whose words say nothing. So low that thousands of such sentences don't add up.
PLAIN = -12.0

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))
#: Bytes that begin a character.
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass
class Sentences:
    """Sentences of a run of texts, up to a full stop, an exclamation or question mark, or the end of a line.

    Text i has the sentences ``first[i]`` to ``first[i + 1]``, and sentence j the bytes
    ``edges[j]`` to ``edges[j + 1]``. ``words`` has the hashes of all words, which are runs
    of letters and digits in lower case, and of their beginnings, since endings vary;
    ``owner`` has the sentence that each is in.
    """

    data: np.ndarray
    first: np.ndarray
    edges: np.ndarray
    words: np.ndarray
    owner: np.ndarray


def find_sentences(column: pa.Array) -> Sentences:
    data, offsets = column_bytes(column)
    data = _LOWER[data]
    # An end counts where no other end follows, so "?!" ends one sentence.
    ends = _END[data]
    ends[:-1] &= ~_END[data[1:]]
    edges = np.unique(np.concatenate([np.flatnonzero(ends) + 1, offsets]))
    inside = np.concatenate([[False], _WORD[data], [False]])
    change = inside[1:] != inside[:-1]
    change[offsets[1:-1]] |= inside[1:][offsets[1:-1]] & inside[:-1][offsets[1:-1]]
    at = np.flatnonzero(change)
    starts, stops = at[inside[1:][at]], at[inside[:-1][at]]
    owner, found = np.searchsorted(edges, starts, "right") - 1, [hash_spans(data, starts, stops)]
    owners = [owner]
    for size in STEMS:
        long = np.flatnonzero(stops - starts > size)
        found.append(hash_spans(data, starts[long], starts[long] + size) + np.uint64(size))
        owners.append(owner[long])
    return Sentences(data, np.searchsorted(edges, offsets), edges, np.concatenate(found), np.concatenate(owners))


@dataclass
class SentenceModel:
    """Sorted hashes of the words that matter, and their weights."""

    words: np.ndarray
    weights: np.ndarray

    def log_odds(self, found: Sentences) -> np.ndarray:
        """Log odds of each sentence to be toxic; a word that it repeats counts once."""
        out = np.full(max(0, len(found.edges) - 1), PLAIN)
        if len(self.words) and len(found.words):
            at = np.minimum(np.searchsorted(self.words, found.words), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == found.words)
            owner, word = np.divmod(np.unique(found.owner[hit] * len(self.words) + at[hit]), len(self.words))
            out += np.bincount(owner, self.weights[word], len(out))
        return out


def _clean(log_odds: np.ndarray) -> np.ndarray:
    """Log of the chance that a sentence is not toxic."""
    return -np.logaddexp(0.0, log_odds)


def training_texts(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``text`` and ``toxic`` of a bounded sample, drawn by a hash of ids."""
    rated = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    texts = docs.filter(F.coalesce(learn, F.lit(False)) & (F.octet_length("text") <= TRAINING_BYTES)).select("doc_id", "text")
    drawn = rated.join(texts.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    drawn = drawn.select(F.col("doc_id").alias("_rated"), "_toxic")
    return texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_rated")).select("text", (F.col("_toxic") == 1).alias("toxic"))


def noisy_or_weights(word: np.ndarray, sentence: np.ndarray, edges: np.ndarray, toxic: np.ndarray, kinds: int,
                     steps: int, penalty: float) -> np.ndarray:
    """Weights of ``kinds`` words, most of them 0, by proximal steps on the documents' log likelihood.

    Pair i says that a word is in a sentence; document j has the sentences ``edges[j]`` to ``edges[j + 1]``.
    """
    weights, mean, square = (np.zeros(kinds) for _ in range(3))
    doc = np.repeat(np.arange(len(toxic)), np.diff(edges))
    for step in range(1, steps + 1):
        odds = PLAIN + np.bincount(sentence, weights[word], edges[-1])
        clean = per_text(_clean(odds), edges)
        # How much each sentence's odds should fall: its own chance, turned round where the text is toxic.
        share = np.where(toxic, -np.exp(clean) / np.maximum(1e-12, -np.expm1(clean)), 1.0)
        push = share[doc] / (1 + np.exp(-odds))
        slope = np.bincount(word, push[sentence], kinds) / len(toxic)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        rate = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + penalty)
        weights -= rate * mean / (1 - 0.9 ** step)
        weights = np.sign(weights) * np.maximum(0.0, np.abs(weights) - rate * penalty)
    return weights


def fit(sample: DataFrame) -> SentenceModel:
    """Find word weights under which noisy-or over sentences explains the documents' labels.

    Words are read in tasks; the driver gets the distinct words of each sentence of
    the sample. Documents with the same words count once, or else copies of a toxic
    text would make its harmless words suspicious.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0)):
                found = find_sentences(batch.column(0)[a:b])
                pairs = np.unique(np.stack([found.owner.astype(np.uint64), found.words]), axis=1) if len(found.words) else np.zeros((2, 0), np.uint64)
                cuts = np.searchsorted(pairs[0], found.first.astype(np.uint64))
                part = [(pairs[0, i:j].astype(np.uint32) - np.uint32(s), pairs[1, i:j]) for i, j, s in zip(cuts[:-1], cuts[1:], found.first)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[a:b], pa.array(np.diff(found.first)), *[pa.array([p[k].tobytes() for p in part], pa.binary()) for k in (0, 1)]],
                    names=["toxic", "sentences", "owner", "words"])

    rows = sample.mapInArrow(read, "toxic boolean, sentences long, owner binary, words binary").toPandas()
    rows = rows.drop_duplicates("words").sort_values("words", ignore_index=True)  # the same order on every run
    if rows.toxic.nunique() < 2:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0))
    toxic, edges = rows.toxic.to_numpy(bool), np.concatenate([[0], np.cumsum(rows.sentences.to_numpy())])
    words = [np.frombuffer(w, np.uint64) for w in rows.words]
    keys, _, rank = distinct(np.concatenate([np.unique(w) for w, bad in zip(words, toxic) if bad]))
    keys = keys[np.bincount(rank, minlength=len(keys)) >= LEAST_DOCS]
    every = np.concatenate(words)
    sentence = np.concatenate([np.frombuffer(o, np.uint32) + e for o, e in zip(rows.owner, edges)]).astype(np.int64)
    weights = np.zeros(len(keys))
    for steps, penalty in (CHOOSE, WEIGH):
        if not len(keys):
            break
        at = np.minimum(np.searchsorted(keys, every), len(keys) - 1)
        hit = keys[at] == every
        every, sentence = every[hit], sentence[hit]
        weights = noisy_or_weights(at[hit], sentence, edges, toxic, len(keys), steps, penalty)
        keys, weights = keys[weights != 0], weights[weights != 0]
    return SentenceModel(keys, weights)


def rate_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """How likely each text is toxic, and its toxic sentences.

    The model learns from the labels of documents where ``learn`` holds and sees
    nothing but text when it rates. A null or empty text has no sentences and a
    score of 0. Without labels of both kinds all scores are near 0.

    Returns ``doc_id``, ``score``, ``predicted`` (1 from a score of 0.5 on) and
    ``sentences``: ``start`` and ``length`` in characters, and ``score``, of those
    that are more likely toxic than not. One row for each row of ``docs``.
    """
    small_batches(docs.sparkSession)
    model = fit(training_texts(docs, labels, learn))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found = find_sentences(batch.column(1)[a:b])
                odds = model.log_odds(found)
                score = -np.expm1(per_text(_clean(odds), found.first))
                bad = np.flatnonzero(odds >= 0)
                text = np.searchsorted(found.first, bad, "right") - 1
                before = np.concatenate([[0], np.cumsum(_CHARACTER[found.data], dtype=np.int64)])
                start, stop = before[found.edges[bad]], before[found.edges[bad + 1]]
                spans = pa.StructArray.from_arrays([
                    pa.array(start - before[found.edges[found.first[text]]]), pa.array(stop - start), pa.array(1 / (1 + np.exp(-odds[bad])))],
                    names=["start", "length", "score"])
                sentences = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(b - a + 1)).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(score), pa.array((score >= 0.5).astype(np.int32)), sentences],
                                                 names=["doc_id", "score", "predicted", "sentences"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rate, f"doc_id {id_type}, score double, predicted int, sentences array<struct<start: long, length: long, score: double>>")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rated = rate_toxicity(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"), ~held_out())
    return rated.select("doc_id", held_out().alias("held_out"), "score", "predicted", F.size("sentences").alias("toxic_sentences"))
