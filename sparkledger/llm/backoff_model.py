"""Language-model scores of whole texts by a weighted backoff automaton.

The automaton's states are histories of up to two words. Where a history hasn't
been seen before a word, it backs off to the shorter one. No task has to hold the
automaton, which grows with the corpus: ``score_texts`` looks up, slice by slice,
the part that a chunk of texts passes through. ``automaton`` gives all of it as a
table; in logarithms, what a text gathers on its way is the sum of the weights of
its n-grams there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import Words, distinct, find_words, mix, slices, small_batches
from sparkledger.session import checkpointed

#: An n-gram of two or more words has a weight of its own from this count on, whatever the size of the corpus.
LEAST_COUNT = 2
ORDER = 3
DISCOUNT = 0.75
#: Training tokens for each slice of the n-grams.
SLICE_TOKENS = 1_000_000
#: Tokens of the texts that are looked up together, unless a single text has more.
CHUNK_TOKENS = 1_000_000
#: The bits of a longer n-gram's hash that lookups go by. Words are looked up by all 64.
KEY_BITS = np.uint64((1 << 64) - (1 << 8))
#: The hash that stands for the end of a text.
END = np.uint64(0x51ED270B76A1F3C5)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, each text followed by the end token, and where each text begins."""
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def joined(history: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hashes of n-grams, from those of all their words but the last and of all but the first."""
    return mix(history * _STEP + shorter)


def _longer(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From all n-grams of one length, in order, those of the next: ``history``, ``shorter`` and the text they are in."""
    inside = owner[1:] == owner[:-1]
    return keys[:-1][inside], keys[1:][inside], owner[1:][inside]


def _by_slice(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys by slice, the slices in use, and where each begins and ends in that order."""
    place = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(parts + 1))
    return order, np.flatnonzero(np.diff(cuts)), cuts


def _blobs(values: np.ndarray, used: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([values[cuts[s]:cuts[s + 1]].tobytes() for s in used], pa.binary())


def _joined_blobs(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _training(docs: DataFrame, training) -> DataFrame:
    return docs.select("text", F.coalesce(training, F.lit(True)).alias("training"))


def word_counts(docs: DataFrame, training) -> DataFrame:
    """``word`` (hash) and ``n``, over the texts where ``training`` holds, with their end tokens."""
    return _chunk_word_counts(_chunked(_training(docs, training).filter("training").withColumn("doc_id", F.lit(0)), F.lit(False)))


def _chunk_word_counts(chunks: DataFrame) -> DataFrame:
    """The ``word_counts`` of texts that have been cut into chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> pa.RecordBatch:
            keys, _, rank = distinct(np.concatenate([k for k, _ in held]))
            n = np.bincount(rank, np.concatenate([n for _, n in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["word", "n"])

        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                learn = np.repeat(~np.array(row["held_out"], bool), row["n_tokens"])
                n = np.bincount(unpacked(row["tokens"]).astype(np.int64)[learn], minlength=len(row["words"]) // 8)
                held.append((np.frombuffer(row["words"], np.uint64)[n > 0], n[n > 0]))
                size += len(held[-1][0])
                if size > 3_000_000:
                    yield merged()
                    held, size = [], 0
        if size:
            yield merged()

    rows = chunks.select("held_out", "n_tokens", "words", "tokens").mapInArrow(count, "word long, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(docs: DataFrame, training, parts: int) -> DataFrame:
    """Runs of two and more words seen ``LEAST_COUNT`` times: ``size`` (words), ``word`` (hash), ``history``, ``shorter`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(2, ORDER + 1)]
        waiting = 0

        def merged() -> Iterator[pa.RecordBatch]:
            for size, found in enumerate(held, 2):
                history, shorter = (np.concatenate(x) for x in zip(*found))
                keys, at, rank = distinct(joined(history, shorter))
                order, used, cuts = _by_slice(keys, parts)
                n = np.bincount(rank, minlength=len(keys)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), size, np.int32)), pa.array(used.astype(np.int32)),
                     *[_blobs(v[order], used, cuts) for v in (history[at], shorter[at], n)]], names=["size", "slice", "history", "shorter", "n"])
                found.clear()

        for batch in batches:
            for a, b in slices(batch.column(0)):
                keys, first = _sequence(find_words(batch.column(0)[a:b], lower=True))
                owner = np.repeat(np.arange(b - a), np.diff(first))
                for found in held:
                    history, shorter, owner = _longer(keys, owner)
                    found.append((history, shorter))
                    keys = joined(history, shorter)
                    waiting += len(keys)
                if waiting > 6_000_000:
                    yield from merged()
                    waiting = 0
        if waiting:
            yield from merged()

    def add_up(parts: pa.Table) -> pa.Table:
        history, shorter = (_joined_blobs(parts.column(c), np.uint64) for c in ("history", "shorter"))
        keys, at, rank = distinct(joined(history, shorter))
        n = np.bincount(rank, _joined_blobs(parts.column("n"), np.uint32)).astype(np.int64)
        often = np.flatnonzero(n >= LEAST_COUNT)
        at = at[often]
        return pa.table([pa.array(np.full(len(often), parts.column("size")[0].as_py(), np.int32)),
                         *[pa.array(v.view(np.int64)) for v in (keys[often], history[at], shorter[at], n[often])]],
                        names=["size", "word", "history", "shorter", "n"])

    rows = _training(docs, training).filter("training").mapInArrow(count, "size int, slice int, history binary, shorter binary, n binary")
    return rows.groupBy("size", "slice").applyInArrow(add_up, "size int, word long, history long, shorter long, n long")


def gram_weights(counts: DataFrame, grams: DataFrame, tokens: int, distinct_words: int) -> DataFrame:
    """The automaton as a table: ``word`` (hash of an n-gram), ``n`` (of single words), ``arc`` and ``backoff``.

    An n-gram can have several rows, whose values add up. Its ``arc`` is what its
    last word gains over backing off, and its ``backoff`` is the weight of leaving
    it as a history. Kept n-grams have their count less a discount; what that and
    the n-grams left out set free is spread as the shorter history says. So each
    history's probabilities sum to one.
    """
    none = F.lit(0.0)
    below = counts.select("word", "n", ((F.col("n") + 1) / F.lit(float(tokens + distinct_words + 1))).alias("p"))
    table = counts.select("word", "n", none.alias("arc"), none.alias("backoff"))
    for size in range(2, ORDER + 1):
        found = grams.filter(F.col("size") == size)
        kept = found.groupBy("history").agg(F.sum("n").alias("kept"), F.count("*").alias("kinds"))
        free = (F.col("total") - F.col("kept") + DISCOUNT * F.col("kinds")) / F.col("total")
        histories = checkpointed(kept.join(below.select(F.col("word").alias("history"), F.col("n").alias("total")), "history")
                                 .select("history", "total", free.alias("free")))
        rows = found.join(histories, "history").join(below.select(F.col("word").alias("shorter"), F.col("p").alias("p_shorter")), "shorter")
        spread = F.col("free") * F.col("p_shorter")
        rows = rows.withColumn("spread", spread).withColumn("p", (F.col("n") - DISCOUNT) / F.col("total") + F.col("spread"))
        below = checkpointed(rows.select("word", "n", "p", F.log10(F.col("p") / F.col("spread")).alias("arc")))
        zero = F.lit(0).cast("long").alias("n")
        table = table.unionByName(below.select("word", zero, "arc", none.alias("backoff")))
        table = table.unionByName(histories.select(F.col("history").alias("word"), zero, none.alias("arc"), F.log10("free").alias("backoff")))
    return table


def automaton(docs: DataFrame, held_out) -> DataFrame:
    """The whole model as a table (see ``gram_weights``), learned from the texts that aren't held out."""
    training = ~F.coalesce(held_out, F.lit(False))
    small_batches(docs.sparkSession)
    counts = checkpointed(word_counts(docs, training))
    distinct_words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return gram_weights(counts, checkpointed(gram_counts(docs, training, _slices(docs.sparkSession, tokens))), tokens, distinct_words)


def _slices(spark: SparkSession, tokens: int) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // SLICE_TOKENS)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove each query's shuffle files when the query ends, not when the session's garbage is collected."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def packed(values: np.ndarray) -> bytes:
    """Compressed whole numbers: all their lowest bytes, then all the next ones, and so on."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts, their tokens as numbers in the chunk's own list of words, the commonest first."""
    from pyspark import TaskContext
    chunk, held, size = TaskContext.get().partitionId() << 32, [], 0

    def merged() -> pa.RecordBatch:
        ids, held_out, count, tokens = zip(*held)
        words, _, rank = distinct(np.concatenate(tokens))
        order = np.argsort(-np.bincount(rank), kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), one(pa.concat_arrays(ids)), one(pa.concat_arrays(held_out)), one(pa.array(np.concatenate(count))),
             pa.array([words[order].tobytes()], pa.binary()), pa.array([packed(place[rank])], pa.binary())],
            names=["chunk", "ids", "held_out", "n_tokens", "words", "tokens"])

    for batch in batches:
        for a, b in slices(batch.column(2), 1 << 20):
            tokens, first = _sequence(find_words(batch.column(2)[a:b], lower=True))
            if held and size + len(tokens) > CHUNK_TOKENS:
                yield merged()
                chunk, held, size = chunk + 1, [], 0
            held.append((batch.column(0)[a:b], batch.column(1)[a:b], np.diff(first), tokens))
            size += len(tokens)
    if held:
        yield merged()


def _chunked(docs: DataFrame, held_out) -> DataFrame:
    """The texts as chunks, each a row (see ``_encode``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        _encode, f"chunk long, ids array<{kind}>, held_out array<boolean>, n_tokens array<long>, words binary, tokens binary")


class _Chunk:
    """The n-grams of a chunk, of the given lengths.

    An n-gram's place is that of its last token. So its history ends one place
    earlier, and all its words but the first end at the same place. For each
    length, ``keys`` has the distinct n-grams, sorted, ``at`` a place of each, and
    ``rank`` tells which of them is at each place where the text has enough words;
    ``within`` marks these places.
    """

    def __init__(self, row: dict, sizes: range = range(1, ORDER + 1)):
        self.row, self.count = row, np.array(row["n_tokens"], np.int64)
        first = np.cumsum(self.count) - self.count
        self.ends = first + self.count - 1
        self.keys, self.at, self.rank, self.within = {}, {}, {}, {}
        words, tokens = np.frombuffer(row["words"], np.uint64), unpacked(row["tokens"]).astype(np.int64)
        if 1 in sizes:
            self.keys[1], _, place = distinct(words)
            self.rank[1], self.within[1] = place[tokens], np.ones(len(tokens), bool)
            self.at[1] = np.empty(len(words), np.int64)
            self.at[1][self.rank[1]] = np.arange(len(tokens))
        keys, within = words[tokens], np.ones(len(tokens), bool)
        for size in range(2, sizes[-1] + 1):
            keys[1:] = joined(keys[:-1], keys[1:])
            within[np.minimum(first + size - 2, self.ends)] = False
            if size in sizes:
                places = np.flatnonzero(within)
                self.keys[size], at, rank = distinct(keys[places] & KEY_BITS)
                self.at[size], self.within[size] = places[at], within.copy()
                self.rank[size] = np.zeros(len(tokens), np.int64)
                self.rank[size][places] = rank

    def trained(self, size: int) -> np.ndarray:
        """How often each n-gram is in the chunk's training texts."""
        learn = np.repeat(~np.array(self.row["held_out"], bool), self.count) & self.within[size]
        return np.bincount(self.rank[size][learn], minlength=len(self.keys[size]))

    def histories(self, n: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Which n-grams of each length but the last a word follows here, and a kept n-gram may."""
        last = np.zeros(self.count.sum(), bool)
        last[self.ends] = True
        return {size: np.flatnonzero(~last[self.at[size]] & (n[size] >= LEAST_COUNT)) for size in range(1, ORDER)}


_ASKED = "chunk long, slice int, keys binary, figures array<binary>"
_ANSWERED = "chunk long, slice int, figures array<binary>"


def _ask(chunk: int, keys: np.ndarray, figures: list[np.ndarray], parts: int, size: int = 0) -> pa.Table:
    """One row for each slice of the hashes' range: the sorted keys in it, as gaps, and the chunk's figures for them.

    N-grams of each ``size`` have slices of their own, numbered by size.
    """
    low = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    cuts = np.append(np.searchsorted(keys, low), len(keys))
    used = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[s], cuts[s + 1]) for s in used]
    return pa.table([pa.array(np.full(len(used), chunk)), pa.array((used + size * parts).astype(np.int32)),
                     pa.array([packed(np.diff(keys[x], prepend=low[s])) for s, x in zip(used, spans)], pa.binary()),
                     pa.array([[packed(f[x]) for f in figures] for x in spans], pa.list_(pa.binary()))], names=["chunk", "slice", "keys", "figures"])


def _answer(asked: pa.Table) -> pa.Table:
    """For each chunk's keys the figures of all chunks together, and a one where this chunk is to speak for the key."""
    keys = [np.cumsum(unpacked(k)) for k in asked.column("keys").to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    _, at, rank = distinct(np.concatenate(keys))
    speaks = np.zeros(len(rank), np.uint64)
    speaks[at] = 1
    sums = [np.bincount(rank, np.concatenate([unpacked(f) for f in column]))[rank] for column in zip(*asked.column("figures").to_pylist())]
    figures = [list(map(packed, row)) for row in zip(*[np.split(f, ends) for f in (*sums, speaks)])]
    return pa.table([asked.column("chunk"), asked.column("slice"), pa.array(figures, pa.list_(pa.binary()))], names=["chunk", "slice", "figures"])


def _figures(answers: pa.Table, width: int) -> list[np.ndarray]:
    """The answers of all slices in the order of the keys."""
    rows = answers.sort_by("slice").column("figures").to_pylist()
    return [np.concatenate([unpacked(f) for f in column]).astype(np.float64) for column in zip(*rows)] or [np.zeros(0)] * width


def _by_size(figures: np.ndarray, asked: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Figures of n-grams of several lengths, cut into those of each length."""
    return dict(zip(asked, np.split(figures, np.cumsum([len(a) for a in asked.values()])[:-1])))


def _ask_counts(size: int, parts: int):
    """Ask how often all training texts have each n-gram of one length."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = _Chunk(batch.slice(i, 1).to_pylist()[0], range(size, size + 1))
                yield from _ask(chunk.row["chunk"], chunk.keys[size], [chunk.trained(size)], parts, size).to_batches()
    return ask


def _ask_histories(parts: int):
    """Ask what follows each history: how many kept n-grams, and how often. Each is told by one chunk that has it."""

    def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows.to_pylist()[0])
        n, speaks = (_by_size(f, chunk.keys) for f in _figures(answers, 2))
        asked = []
        for size, history in chunk.histories(n).items():
            told = np.flatnonzero((n[size + 1] >= LEAST_COUNT) & (speaks[size + 1] > 0))
            after, kinds = chunk.rank[size][chunk.at[size + 1][told] - 1], len(n[size])
            figures = [np.bincount(after, n[size + 1][told], kinds)[history], np.bincount(after, minlength=kinds)[history]]
            asked.append(_ask(chunk.row["chunk"], chunk.keys[size][history], figures, parts, size))
        return pa.concat_tables(asked)
    return ask


def _score(tokens: int, distinct_words: int, kind: pa.DataType):
    """Walk through the texts; each token's probability mixes what its histories say, from none to the longest."""

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows.to_pylist()[0])
        about = answers.column("about").to_numpy()
        n = _by_size(_figures(answers.filter(pa.array(about == 0)), 2)[0], chunk.keys)
        histories = chunk.histories(n)
        followed, kinds = (_by_size(f, histories) for f in _figures(answers.filter(pa.array(about == 1)), 3)[:2])
        alone = (n[1] + 1) / (tokens + distinct_words + 1)
        chances = alone[chunk.rank[1]]
        for size, history in histories.items():
            total, free = np.maximum(n[size], 1), np.ones(len(n[size]))
            free[history] = (n[size][history] - followed[size] + DISCOUNT * kinds[size]) / n[size][history]
            places = np.flatnonzero(chunk.within[size + 1])
            before, own = chunk.rank[size][places - 1], n[size + 1][chunk.rank[size + 1][places]]
            chances[places] = np.where(own >= LEAST_COUNT, own - DISCOUNT, 0) / total[before] + free[before] * chances[places]
        owner = np.repeat(np.arange(len(chunk.count)), chunk.count)
        known, base, full = (np.bincount(owner, v, len(chunk.count)) for v in ((n[1] > 0)[chunk.rank[1]], np.log10(alone)[chunk.rank[1]], np.log10(chances)))
        return pa.table([pa.array(chunk.row["ids"], kind), pa.array(chunk.row["held_out"], pa.bool_()), pa.array(chunk.count), pa.array(known.astype(np.int64)),
                         pa.array(base), pa.array(full)], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log probabilities of all texts under a model learned from those that aren't held out.

    Words are runs without ASCII white space, A to Z in lower case; each text
    ends with an end token. The texts are cut into chunks. Each chunk first asks
    the slices of all n-grams how often its own were seen, one length after
    another, and then what follows its histories. Keys travel sorted and compressed, once for each chunk, so a
    common n-gram is no larger a load than a rare one.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed unigrams alone) and
    ``score`` (the whole model), as log10. A null text is empty and has only
    the end token. A null ``held_out`` is false. Repeated rows count, and are
    scored, each on its own.
    """
    spark = docs.sparkSession
    small_batches(spark)
    held_out = F.coalesce(held_out, F.lit(False))
    kind = docs.schema["doc_id"].dataType
    with _shuffles_freed(spark):
        chunks = checkpointed(_chunked(docs, held_out))
        distinct_words, tokens = _chunk_word_counts(chunks).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        parts = _slices(spark, tokens // 2)  # for each length; a slice holds keys of one length only
        by_chunk = chunks.groupBy("chunk")
        counts = reduce(DataFrame.unionByName, [
            checkpointed(chunks.mapInArrow(_ask_counts(size, parts), _ASKED).groupBy("slice").applyInArrow(_answer, _ANSWERED))
            for size in range(1, ORDER + 1)])
        asked = by_chunk.cogroup(counts.groupBy("chunk")).applyInArrow(_ask_histories(parts), _ASKED)
        histories = checkpointed(asked.groupBy("slice").applyInArrow(_answer, _ANSWERED))
    answers = counts.withColumn("about", F.lit(0)).unionByName(histories.withColumn("about", F.lit(1)))
    scored = by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(tokens, distinct_words, to_arrow_type(kind)),
        f"doc_id {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document; a seventh of them is held out of training."""
    docs = read_corpus(spark, base, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
