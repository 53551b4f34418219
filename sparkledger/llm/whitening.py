"""Whitening of embeddings along their principal components, by filtered subspace iteration.

The covariance matrix is never formed. It is only ever applied to a few
columns, one pass over the vectors each time, so that wide embeddings cost no
more memory than those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm.corpus import read_corpus
from sparkledger.llm.words import small_batches
from sparkledger.session import checkpointed

#: Numbers in a stored block of vectors, at most (one vector at least).
BLOCK_VALUES = 1 << 16
#: Passes of one filter, and filters before the subspace is widened.
DEGREE, ROUNDS = 12, 6
#: Residual of a component, as a share of the largest eigenvalue, at which it is taken as found.
TOLERANCE = 1e-13
#: Components with less than this share of the largest eigenvalue have no variance but rounding errors.
NO_VARIANCE = 1e-12


def _exact_sums(x: np.ndarray) -> list[int]:
    """Sums of the columns of a matrix of whole numbers."""
    if np.abs(x).max(initial=0.0) * len(x) < 2 ** 53:
        return [int(s) for s in x.sum(0)]
    return [sum(map(int, column)) for column in x.T]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n * x - S)^2 of each row; null if it needs more than 64 bits."""
    most = n * int(np.abs(x).max(initial=0.0)) + max(map(abs, sums), default=0)
    if most ** 2 * max(1, len(sums)) < 2 ** 63:
        return ((n * x.astype(np.int64) - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    return [v if v < 2 ** 63 else None for v in exact]


def blocks_of(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``ids``, the ``vec_id`` of some vectors, and ``x``, their quantized components as a matrix of doubles."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    step = max(1, BLOCK_VALUES // max(1, width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            edges = values.offsets.to_numpy() - values.offsets[0].as_py()
            sizes = np.diff(edges)
            x = np.zeros((len(batch), width))
            x[np.arange(width) < sizes[:, None]] = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            cuts = range(0, len(batch), step)
            ids = pa.ListArray.from_arrays(pa.array([*cuts, len(batch)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([ids, pa.array([x[i:i + step].tobytes() for i in cuts], pa.binary())], names=["ids", "x"])

    return vectors.select("vec_id", "embedding").mapInArrow(pack, f"ids array<{id_type}>, x binary")


class CentredVectors:
    """Stored blocks of vectors, with their number and the exact sums of their components."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums = 0, [0] * width
            for batch in batches:
                for blob in batch.column(0):
                    x = np.frombuffer(blob.as_buffer()).reshape(-1, width)
                    n, sums = n + len(x), [a + b for a, b in zip(sums, _exact_sums(x))]
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([[str(s) for s in sums]])], names=["n", "sums"])

        found = blocks.select("x").mapInArrow(add_up, "n long, sums array<string>").collect()  # one row for each task
        self.n = sum(r["n"] for r in found)
        self.sums = [sum(map(int, column)) for column in zip(*(r["sums"] for r in found))]
        self.mean = np.array([s / self.n for s in self.sums])
        self.passes = 0

    def _total(self, of_block: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """Mean over the vectors of a matrix that each centred block adds to. Every task sends one such matrix."""
        width, mean = self.width, self.mean

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for blob in batch.column(0):
                    total += of_block(np.frombuffer(blob.as_buffer()).reshape(-1, width) - mean)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        self.passes += 1
        parts = self.blocks.select("x").mapInArrow(run, "total binary").collect()
        return sum(np.frombuffer(r["total"]).reshape(shape) for r in parts) / self.n

    def covariance_times(self, q: np.ndarray) -> np.ndarray:
        """The covariance matrix applied to the columns of ``q``."""
        return self._total(lambda x: x.T @ (x @ q), q.shape)

    def covariance_of(self, q: np.ndarray) -> np.ndarray:
        """Covariance of the vectors' projections on the columns of ``q``."""
        return self._total(lambda x: (x @ q).T @ (x @ q), (q.shape[1],) * 2)

    def trace(self) -> float:
        return float(self._total(lambda x: np.array([[np.vdot(x, x)]]), (1, 1))[0, 0])


def lowest_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator, steps: int = 10) -> float:
    """Where the spectrum begins, or a little lower, by a few Lanczos steps."""
    basis, diagonal, beside = [rng.normal(size=width)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(steps, width)):
        y = apply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ y)
        for _ in range(2):
            y = y - np.array(basis).T @ (np.array(basis) @ y)
        beside.append(np.linalg.norm(y))
        if beside[-1] <= 1e-10 * abs(diagonal[0]):
            break
        basis.append(y / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def principal_components(apply: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    ``apply`` multiplies the matrix by some columns. A Chebyshev polynomial of it,
    built by its recurrence, grows fast above an interval and stays small within.
    The interval covers what the subspace is to lose, so each filter turns the
    subspace towards the wanted components. Then QR and a Rayleigh-Ritz step find
    them in it. They are certified by their residuals. Where these don't fall, as
    when many eigenvalues are equal, the subspace is widened, up to the whole space,
    in which the step is exact.
    """
    rng = np.random.default_rng(seed)
    count, size = min(count, width), min(width, count + max(8, count // 2))
    q = np.linalg.qr(rng.normal(size=(width, size)))[0]
    low = lowest_eigenvalue(apply, width, rng) if size < width else 0.0
    done = 0
    while True:
        y = apply(q)
        values, turn = np.linalg.eigh((q.T @ y + y.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, y = q @ turn, y @ turn
        residual = np.linalg.norm(y[:, :count] - q[:, :count] * values[:count], axis=0).max(initial=0.0)
        if size == width or residual <= TOLERANCE * values[0]:
            return values[:count], q[:, :count]
        if done == ROUNDS:
            size, done = min(width, 2 * size), 0
            q = np.linalg.qr(np.concatenate([q, rng.normal(size=(width, size - q.shape[1]))], 1))[0]
            continue
        high = max(values[-1], low + 1e-6 * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        first = (values[0] - middle) / half
        # Scaled so that the largest eigenvalue keeps its columns' length.
        sigma = scale = 1 / first
        before, q = q, (y - middle * q) * (sigma / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - sigma)
            before, q = q, (apply(q) - middle * q) * (2 * following / half) - before * (sigma * following)
            sigma = following
        q = np.linalg.qr(q)[0]
        done += 1


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """Coordinates of every vector along the principal components, each with variance 1.

    Components of a vector count as the floor of ``scale`` times their value.
    Rows whose vector is null, or has a component that is null or not finite, are
    left out; shorter vectors are filled up with zeros. Repeated rows count, and
    are returned, each on its own, and an empty table gives no rows.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors in
    the fit), ``deviation`` (the vector's squared distance from the mean, times n
    squared, exact; null beyond 64 bits), ``whitened`` (null where a component has
    no variance), ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened values is from the
    identity, at most).
    """
    spark = vectors.sparkSession
    small_batches(spark)
    fine = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.filter(fine)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    data = CentredVectors(checkpointed(blocks_of(vectors, width, scale)), width)
    values, axes = principal_components(data.covariance_times, width, components)
    trace = data.trace()
    varied = values > NO_VARIANCE * max(values[0], 0.0)
    axes = np.where(varied, axes / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    kept = axes[:, varied]
    error = float(np.abs(data.covariance_of(kept) - np.eye(kept.shape[1])).max(initial=0.0))
    explained = values / trace if trace else np.zeros(len(values))
    n, sums, mean, count = data.n, data.sums, data.mean, len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, blob in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(blob.as_buffer()).reshape(-1, width)
                each = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                    pa.array(_deviations(x, n, sums), pa.int64()).take(each), pa.array(((x - mean) @ axes).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return data.blocks.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their 32 strongest components."""
    return whiten(read_corpus(spark, base, "embeddings"))
