"""Exact search for the vectors with the highest inner product, pruned by Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import small_batches
from sparkledger.session import checkpointed

#: Vectors that the space is divided by. They are a bounded sample; a poor choice costs time, never results.
PIVOTS = 128
#: Vectors of a cell, and queries, that meet in one task.
BLOCK = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """Stored vectors as rows of integers in doubles."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1) if rows else np.zeros((0, 0))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles carry them while no sum can pass 2^53."""
    if not len(a) or not len(b) or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def quantized(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id``, ``size`` and ``v``, the floor of each component times ``scale``; vectors with a component that is null or not finite are left out."""
    fine = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            sizes = np.diff(values.offsets.to_numpy())
            flat = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype("<f8")
            at = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes.astype(np.int32)), pa.array(
                [flat[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())], names=["vec_id", "size", "v"])

    return vectors.filter(fine & F.col("vec_id").isNotNull()).select("vec_id", "embedding").mapInArrow(pack, "vec_id long, size int, v binary")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k best partners of each query vector, by the inner product of the quantized vectors.

    Every vector joins the cell of its nearest pivot, and cells are summed up by
    their radius and the distances of their k vectors closest to the pivot. For
    query q, a vector at distance d from pivot p scores between q.p - |q|d and
    q.p + |q|d. So the summaries give a score that k vectors surely reach, and
    only cells that can reach it see the query. There the scores are computed,
    in blocks, and each block hands on its k best.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. Queries with fewer than k others get them all. Vectors
    of different lengths don't meet. Rows that repeat a ``vec_id`` are candidates of
    each other's queries; each repeated query row is answered once for its id and vector.
    """
    small_batches(vectors.sparkSession)
    base = quantized(vectors, scale)
    base = checkpointed(base.withColumn("row", F.monotonically_increasing_id()))
    sample = base.orderBy(F.xxhash64("vec_id"), "row").limit(PIVOTS).collect()
    pivots: dict[int, np.ndarray] = {}
    for size in {r["size"] for r in sample}:
        pivots[size] = np.stack([np.frombuffer(r["v"], "<f8") for r in sample if r["size"] == size])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                v = _matrix(part.column(2)) if size else np.zeros((len(part), 0))
                p = pivots.get(size, np.zeros((1, size)))
                far = np.sqrt(np.maximum(0, (v ** 2).sum(1)[:, None] + (p ** 2).sum(1) - 2 * v @ p.T))
                cell = far.argmin(1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(v)), cell])],
                                                 names=[*part.schema.names, "cell", "far"])

    placed = checkpointed(base.mapInArrow(assign, "vec_id long, size int, v binary, row long, cell int, far double"))
    # k + 1 distances of each cell: one of them may be the query's own.
    near = F.row_number().over(Window.partitionBy("size", "cell", "part").orderBy("far"))
    close = placed.withColumn("part", F.pmod("row", F.lit(64))).withColumn("n", near).filter(F.col("n") <= k + 1)
    close = close.withColumn("n", F.row_number().over(Window.partitionBy("size", "cell").orderBy("far"))).filter(F.col("n") <= k + 1)
    close = close.groupBy("size", "cell").agg(F.sort_array(F.collect_list("far")).alias("close"))
    cells = placed.groupBy("size", "cell").agg(F.max("far").alias("radius"), F.count("*").alias("count"))
    # One row for each pivot and each length of vector beyond them.
    summary = {(r["size"], r["cell"]): r for r in cells.join(close, ["size", "cell"]).collect()}
    queries = placed.join(vectors.filter(is_query).select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "size", "v", "row")
    groups = max(1, -(-queries.count() // BLOCK))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                q = _matrix(part.column(2)) if size else np.zeros((len(part), 0))
                own = [c for s, c in summary if s == size]
                p = pivots.get(size, np.zeros((1, size)))[own]
                length, middle = np.sqrt((q ** 2).sum(1)), q @ p.T
                sure = np.concatenate([middle[:, [i]] - length[:, None] * np.array(summary[size, c]["close"]) for i, c in enumerate(own)], 1)
                least = -np.sort(-sure, 1)[:, k] if sure.shape[1] > k else np.full(len(q), -np.inf)
                most = middle + length[:, None] * np.array([summary[size, c]["radius"] for c in own])
                who, where = np.nonzero(most >= least[:, None] - 1e-6 * (1 + np.abs(least[:, None])))
                blocks = np.array([-(-summary[size, c]["count"] // BLOCK) for c in own])[where]
                block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                who, cell = np.repeat(who, blocks), np.repeat(np.array(own)[where], blocks)
                out = part.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell.astype(np.int32)), pa.array(block)], names=[*out.schema.names, "cell", "block"])

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(held):
            empty = asked.column("size")[0].as_py() == 0
            q, v = (np.zeros((len(t), 1)) if empty else _matrix(t.column("v")) for t in (asked, held))
            ids, rows = held.column("vec_id").to_numpy(), held.column("row").to_numpy()
            query_ids, query_rows = asked.column("vec_id").to_numpy(), asked.column("row").to_numpy()
            for at in range(0, len(q), 512):
                for i, score in enumerate(_scores(q[at:at + 512], v), at):
                    others = np.flatnonzero(rows != query_rows[i])
                    if len(others) > k:
                        least = np.partition(score[others], len(others) - k)[len(others) - k]
                        others = others[score[others] >= least]
                    best = others[np.lexsort((ids[others], -score[others]))[:k]]
                    found.append((np.full(len(best), query_ids[i]), np.full(len(best), query_rows[i]), ids[best], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "query_row", "vec_id", "score"])

    routed = queries.mapInArrow(route, "vec_id long, size int, v binary, row long, cell int, block long").withColumn("part", F.pmod("row", F.lit(groups)))
    counts = F.create_map(*[F.lit(x) for (s, c), r in summary.items() for x in (f"{s} {c}", -(-r["count"] // BLOCK))]) if summary else F.create_map(F.lit(""), F.lit(1))
    blocks = F.coalesce(F.element_at(counts, F.concat_ws(" ", "size", "cell")), F.lit(1))
    held = placed.withColumn("block", F.pmod(F.xxhash64("row"), blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    keys = ["size", "cell", "block", "part"]
    partial = routed.groupBy(*keys).cogroup(held.withColumn("part", F.col("part").cast("long")).groupBy(*keys)).applyInArrow(
        solve, "query_id long, query_row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners, among all vectors, of those whose id is divisible by 20."""
    return top_inner_products(read_corpus(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
