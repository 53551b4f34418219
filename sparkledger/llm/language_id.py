"""Language of whole texts, from labels that a recurrent network gives to every byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.byte_gru import ByteGru
from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import Memo, distinct, find_words, mix, per_text, slices, small_batches

#: The network learns from about this many documents of each language, and from this many words, or pieces of long ones, of each.
TRAINING_DOCS, TRAINING_WORDS = 1500, 64
STEPS, BATCH = 900, 512
#: Bytes that the network reads at once; it starts afresh at each word, and at each piece of a longer one.
PIECE = 24
UNKNOWN = "und"
_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def _pieces(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut into pieces: the word that each is from, where it begins, and its size."""
    count = -(-(ends - starts) // PIECE)
    word = np.repeat(np.arange(len(starts)), count)
    begin = starts[word] + (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)) * PIECE
    return word, begin, np.minimum(PIECE, ends[word] - begin)


def training_words(docs: DataFrame, learn: Column) -> DataFrame:
    """``lang`` and ``word`` (bytes) of a sample: whole documents are drawn by a hash of their ids, then words spread over each."""
    rated = docs.filter(F.coalesce(learn, F.lit(False)) & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rated.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return docs.sparkSession.createDataFrame([], "lang string, word binary")
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, TRAINING_DOCS / n)]), F.col("lang"))
    drawn = rated.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63) < share)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                words = find_words(batch.column(1)[a:b])
                word, begin, size = _pieces(words.starts, words.ends)
                text = words.owner[word]
                order = np.lexsort((mix(words.hashes[word] + np.arange(len(word), dtype=np.uint64)), text))
                count = np.bincount(text, minlength=b - a)
                chosen = order[np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count) < TRAINING_WORDS]
                found = [words.data[i:i + n].tobytes() for i, n in zip(begin[chosen], size[chosen])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(text[chosen])), pa.array(found, pa.binary())], names=["lang", "word"])

    return drawn.select("lang", "text").mapInArrow(pick, "lang string, word binary")


def train(sample: DataFrame, seed: int = 0) -> tuple[list[str], ByteGru]:
    """The languages and a network trained on batches of equally long words, all languages weighing alike."""
    rows = sample.toPandas()  # TRAINING_DOCS * TRAINING_WORDS words of each language, or so
    rows = rows.sort_values(["lang", "word"], ignore_index=True)
    languages = sorted(rows.lang.unique())
    net, rng = ByteGru(max(1, len(languages)), seed), np.random.default_rng(seed)
    if len(languages) < 2:
        return languages, net
    label, length = np.searchsorted(languages, rows.lang), rows.word.map(len).to_numpy()
    weight = 1.0 / np.bincount(label)[label]
    groups = []
    for size in np.unique(length):
        at = np.flatnonzero(length == size)
        chance = np.cumsum(weight[at])
        groups.append((np.frombuffer(b"".join(rows.word[at]), np.uint8).reshape(-1, size), label[at], chance / chance[-1], chance[-1] * size))
    odds = np.array([g[3] for g in groups])
    for step in range(STEPS):
        x, y, chance, _ = groups[rng.choice(len(groups), p=odds / odds.sum())]
        at = np.searchsorted(chance, rng.random(BATCH))
        net.learn(x[at], y[at], 0.02 * (1 - step / STEPS) + 0.0005)
    return languages, net


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """The language of each text.

    The network labels every byte of every word. A text's score for a language is
    the geometric mean of the probabilities at all its bytes, scaled to a sum of
    one. Within a task, each distinct word is read once. The network learns from
    the text and ``lang`` of documents where ``learn`` holds, and sees nothing but
    text when it predicts.

    Returns ``doc_id``, ``lang_pred`` (``und`` for texts that are null or have no
    letter, or if nothing could be learned) and ``score``, for each row of ``docs``.
    """
    small_batches(docs.sparkSession)
    languages, net = train(training_words(docs, learn))

    def read_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sums of the log probabilities at each word's bytes."""
        owner, begin, size = _pieces(starts, ends)
        out = np.zeros((len(owner), len(languages)))
        for length in np.unique(size):
            same = np.flatnonzero(size == length)
            for at in range(0, len(same), 4096):
                part = same[at:at + 4096]
                out[part] = net.log_probabilities(data[begin[part][:, None] + np.arange(length)]).sum(1)
        return np.add.reduceat(out, np.searchsorted(owner, np.arange(len(starts))), axis=0)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, names = Memo(), np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                column = batch.column(1)[a:b]
                words = find_words(column)
                letters = per_text(_LETTER[words.data], words.offsets) > 0
                for i in np.flatnonzero(~letters & (words.counts > 0)):
                    letters[i] = bool(regex.search(r"\p{L}", column[int(i)].as_py()))
                best, score = np.full(b - a, len(languages)), np.zeros(b - a)
                if languages and len(words.hashes):
                    keys, at, rank = distinct(words.hashes)
                    each = memo.get(keys, lambda new: read_words(words.data, words.starts[at[new]], words.ends[at[new]]))[rank]
                    mean = np.stack([per_text(each[:, k], words.first) for k in range(len(languages))], 1)
                    mean /= np.maximum(1, per_text(words.ends - words.starts, words.first))[:, None]
                    share = np.exp(mean - mean.max(1, keepdims=True))
                    share /= share.sum(1, keepdims=True)
                    best, score = np.where(letters, share.argmax(1), len(languages)), np.where(letters, share.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_corpus(spark, base, "documents")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
