"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import Words, find_words, mix, slices, small_batches
from sparkledger.operators.components import components
from sparkledger.session import bounded_broadcast, checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Registers of a signature are cut into bands. Of the pairs with a similarity of 0.8, all but 1 in 65,000 share a band.
BANDS, BAND_REGISTERS = 28, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Members of a bucket that are compared in one step; larger buckets are cut into blocks, and blocks are paired.
BLOCK = 1024
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text: hashes, how often each occurs, and where each text's begin.

    A text of one to four words is a single run.
    """
    h, counts = words.hashes, words.counts
    runs = np.maximum(0, counts - SHINGLE_WORDS + 1)
    short = (counts > 0) & (runs == 0)
    owner = np.repeat(np.arange(len(counts)), runs + short)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(runs + short) - (runs + short), runs + short) + words.first[owner]
    run = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = at + k < words.first[owner + 1]
        run = run * _STEP + np.where(inside, h[np.minimum(at + k, len(h) - 1)], np.uint64(0)) if len(h) else run
    run = mix(run)
    order = np.lexsort((run, owner))
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return run[starts], np.diff(np.append(starts, len(run))), np.searchsorted(owner[starts], np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, weights: np.ndarray, first: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signatures, one row of registers for each text.

    Each element arrives again and again, as a Poisson process with its weight as
    rate, and every arrival falls on a random register, which keeps its earliest
    element. An element is done once it arrives later than every register's
    earliest, so the work hardly grows with the number of registers. Two texts
    agree in a register with the probability Jaccard similarity of their weights.
    """
    texts = len(first) - 1
    earliest, winner = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(first))
    h, rate, time, drawn, count = hashes, 1.0 / weights, np.zeros(len(hashes)), 0, 1
    while len(h):
        numbers = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * _STEP
        random = mix(h[:, None] + numbers)
        gaps = -np.log(((random >> np.uint64(12)) + 0.5) * 2.0 ** -52) * rate[:, None]
        times = time[:, None] + np.cumsum(gaps, 1)
        slots = owner[:, None] * registers + (mix(random ^ _STEP) % np.uint64(registers)).astype(np.int64)
        better = times < earliest[slots]
        t, s = times[better], slots[better]
        order = np.argsort(-t)  # of several arrivals at one register, the earliest is written last
        earliest[s[order]], winner[s[order]] = t[order], np.broadcast_to(h[:, None], times.shape)[better][order]
        time, drawn = times[:, -1], drawn + count
        alive = time < earliest.reshape(texts, registers).max(1)[owner]
        h, rate, time, owner = h[alive], rate[alive], time[alive], owner[alive]
        count = int(np.clip(100_000 // max(1, len(h)), 1, 64))
    return winner.reshape(texts, registers)


def _sign(weight_power: float):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2), 1 << 22):
                words = find_words(batch.column(2)[a:b])
                runs, counts, first = shingles(words)
                registers = signatures(runs, counts.astype(float) ** weight_power, first)
                bands = np.zeros((b - a, BANDS), np.uint64)
                for k in range(BAND_REGISTERS):
                    bands = mix(bands * _STEP + registers[:, k::BAND_REGISTERS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _STEP)
                place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
                content = np.zeros(b - a, np.uint64)
                full = np.flatnonzero(words.counts)
                if len(full):
                    content[full] = mix(np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * _STEP), words.first[:-1][full]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], batch.column(1)[a:b], pa.array(content.view(np.int64), mask=words.counts == 0),
                    pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())),
                ], names=["doc_id", "_doc", "content", "bands"])
    return sign


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct runs of five words of each text, as 32 bits of their hashes."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            found, _, first = shingles(find_words(batch.column(1)[a:b]))
            found = found.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array([found[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary())],
                                             names=["content", "runs"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket. A bucket's rows follow each other, maybe over several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and held[-1].column(0)[-1] == batch.column(0)[-1]:
            held.append(batch)  # all of it may belong to the bucket that is still open
            continue
        table = pa.Table.from_batches([*held, batch])
        last = int(np.searchsorted(table.column(0).to_numpy(), batch.column(0)[-1].as_py()))
        yield _connect(table.slice(0, last))
        held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield _connect(pa.Table.from_batches(held))


def _connect(table: pa.Table) -> pa.RecordBatch:
    """Enough links of similarity 0.8 or more to connect all members of a bucket that such links connect.

    Members are visited along the links, and each visit compares one member with
    those not reached yet. A close group is reached at once.
    """
    bucket, content = table.column(0).to_numpy(), table.column(1).to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, np.int64)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(edges[:-1], edges[1:]):
        sets = [np.frombuffer(x, np.uint32) for x in table.column(2).slice(a, b - a).to_pylist()]
        sizes = np.array([len(x) for x in sets])
        names, runs = np.unique(np.concatenate(sets), return_inverse=True)
        begin = np.cumsum(sizes) - sizes
        marked, rest, reached = np.zeros(len(names), bool), np.arange(b - a), []
        flat, owner = runs, begin
        while len(rest):
            if reached:
                i = reached.pop()
            else:
                i, rest = rest[0], rest[1:]
                if not len(rest):
                    break
                flat = np.concatenate([runs[begin[j]:begin[j] + sizes[j]] for j in rest])
                owner = np.cumsum(sizes[rest]) - sizes[rest]
            own = runs[begin[i]:begin[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[flat], owner, dtype=np.int64)
            marked[own] = False
            near = shared >= SIMILARITY * (sizes[i] + sizes[rest] - shared) - 1e-9
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), content[a + i]))
                right.append(content[a + found])
                reached.extend(found.tolist())
                flat = flat[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
                owner = np.cumsum(sizes[rest]) - sizes[rest]
    left, right = np.concatenate(left), np.concatenate(right)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))], names=["a", "b"])


def near_duplicate_classes(docs: DataFrame, weight_power: float = 0.0) -> DataFrame:
    """The class of each document: all that links of similarity 0.8 or more connect.

    Texts of equal words are one text from the start. Distinct texts that share a
    band of their signatures meet in a bucket, where their sets of runs are
    compared. Runs are known by 32 bits of their hashes; a chance match shifts the
    similarity of texts of n runs by 1 / n in one of 4 billion / n^2 pairs.
    ``weight_power`` weighs a run by that power of its count in the signatures.

    Returns ``doc_id``, ``_doc`` (a hash of id and text), ``class_id`` (the
    smallest id in the class), ``class_size`` and ``first`` (true for the class's
    first document), one row for each row of ``docs``. Texts that are null or have
    no word are classes of their own. Rows equal in id and text share a class.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = checkpointed(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_doc"), "text").mapInArrow(
        _sign(weight_power), f"doc_id {id_type}, _doc long, content long, bands array<long>"))
    texts = signed.filter("content is not null").dropDuplicates(["content"])
    keys = checkpointed(texts.select("content", F.explode("bands").alias("key")))
    # Buckets with the same members, as most small ones, count once.
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("members")).filter("n > 1")
    buckets = checkpointed(shared.groupBy("n", "members").agg(F.min("key").alias("key")))
    members = checkpointed(keys.join(bounded_broadcast(buckets), "key").select("key", "content", "n"))
    wanted = signed.join(bounded_broadcast(checkpointed(members.select("content").distinct())), "content").groupBy("content").agg(F.min("_doc").alias("_wanted"))
    meeting = docs.join(bounded_broadcast(checkpointed(wanted)), F.xxhash64("doc_id", "text") == F.col("_wanted")).select("content", "text")
    sets = checkpointed(meeting.mapInArrow(_runs, "content long, runs binary").dropDuplicates(["content"]))

    # A large bucket is cut into blocks, and each pair of blocks meets.
    blocks = F.ceil(F.col("n") / BLOCK)
    own, other = F.pmod("content", blocks), F.col("other")
    placed = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = placed.select(F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("bucket"), "content").join(sets, "content")
    placed = placed.select("bucket", "content", "runs").repartition("bucket").sortWithinPartitions("bucket")
    links = placed.mapInArrow(_links, "a long, b long")
    roots = checkpointed(components(links))

    rows = signed.select("doc_id", "_doc", "content").join(bounded_broadcast(roots), F.col("content") == F.col("node"), "left")
    rows = checkpointed(rows.select("doc_id", "_doc", F.coalesce("root", "content").alias("root")))
    groups = rows.filter("root is not null").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_doc")).alias("low"), F.count("*").alias("size"))
    groups = bounded_broadcast(checkpointed(groups.filter("size > 1")))
    out = rows.join(groups, "root", "left")
    return out.select("doc_id", "_doc", F.when(F.col("low").isNull(), F.col("doc_id")).otherwise(F.col("low.doc_id")).alias("class_id"),
                      F.coalesce("size", F.lit(1)).alias("class_size"), (F.col("low").isNull() | (F.col("low._doc") == F.col("_doc"))).alias("first"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each class of near duplicates, with all its columns."""
    classes = checkpointed(near_duplicate_classes(docs))
    key = F.xxhash64("doc_id", "text")
    later = checkpointed(classes.filter("not first").select(F.col("_doc").alias("_later")).distinct())
    kept = docs.join(bounded_broadcast(later), key == F.col("_later"), "left_anti")
    # Copies of a row with the same id and text can't be told apart by a hash, so one of them is picked.
    twins = checkpointed(classes.filter("first and class_size > 1").groupBy(F.col("_doc").alias("_twin")).count().filter("count > 1").select("_twin"))
    if twins.isEmpty():
        return kept
    single = kept.join(bounded_broadcast(twins), key == F.col("_twin"), "left_anti")
    return single.unionByName(kept.join(bounded_broadcast(twins), key == F.col("_twin")).dropDuplicates(["_twin"]).drop("_twin"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, base, "documents")).select("doc_id", "class_id", "class_size")
