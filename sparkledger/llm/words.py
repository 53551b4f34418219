"""Words of Arrow text columns as numpy arrays.

The operators that read whole texts inside ``mapInArrow`` share this first
step. It works on the bytes of a whole batch at once, so no Python object is
made per word, and it holds a few bytes per byte of text whatever the length
of a single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes whose hashes are computed together; bounds the 8-byte temporaries.
BLOCK_BYTES = 1 << 21
#: Texts handed to Python together. Long documents make batches large, so few of them travel at once.
BATCH_ROWS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(BLOCK_BYTES, base, np.uint64))])


_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def small_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold at most ``BATCH_ROWS`` rows for the rest of the session."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of data; equal bytes give equal hashes.

    Spans are ordered and do not overlap. A span longer than a block is hashed
    block by block, and the parts are combined in order.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        if ends[i] - base > BLOCK_BYTES:
            h = np.uint64(0)
            for at in range(base, int(ends[i]), BLOCK_BYTES):
                part = data[at:min(at + BLOCK_BYTES, int(ends[i]))]
                one = np.array([h + (_BYTE_CODES[part] * _POWERS[:len(part)]).sum(dtype=np.uint64)])
                h = mix(one)[0]
            out[i] = h
        else:
            block = data[base:int(ends[j - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[block] * _POWERS[:len(block)], out=sums[1:])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = mix((sums[b] - sums[a]) * _INVERSE[a])
        i = j
    return out


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, and where each text begins and ends; a null text is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of a run of texts: text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """Runs of bytes other than ASCII white space, never across two texts."""
    data, offsets = column_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hash_spans(data, starts, ends))


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring offsets."""
    sums = np.zeros(len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        sums[full] = np.add.reduceat(values, offsets[:-1][full], dtype=sums.dtype)
    return sums


def _sorting(hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes in ascending order of their values.

    Sorting the upper bits together with the places is several times faster than
    sorting places by value. The few hashes that differ in lower bits alone are
    then put right.
    """
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    both = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    both.sort()
    order = (both & places).astype(np.int64)
    ordered = hashes[order]
    swapped = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(swapped):
        upper = ordered & ~places
        ties = np.unique(upper[swapped])
        begin, end = np.searchsorted(upper, ties), np.searchsorted(upper, ties, "right")
        size = end - begin
        tied = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        order[tied] = order[tied][np.argsort(ordered[tied], kind="stable")]
    return order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the first place of each, and each input's rank among them."""
    order = _sorting(hashes)
    ordered = hashes[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(len(ordered), np.int64)
    rank[order] = np.cumsum(new) - 1
    return ordered[new], order[new], rank


class Memo:
    """What has been worked out for hashed words, kept between batches of a task.

    It forgets everything when it holds more than ``limit`` words, so a task's
    memory doesn't follow its input.
    """

    def __init__(self, limit: int = 600_000):
        self.limit, self.keys, self.values = limit, np.zeros(0, np.uint64), None

    def get(self, keys: np.ndarray, work_out) -> np.ndarray:
        """Values of sorted distinct keys; ``work_out`` gives those of the positions that are new."""
        if self.values is None or len(self.keys) > self.limit:
            self.keys, self.values = keys, work_out(np.arange(len(keys)))
            return self.values
        at = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~known)
        if len(new):
            self.values = np.insert(self.values, at[new], work_out(new), axis=0)
            self.keys = np.insert(self.keys, at[new], keys[new])
            at = np.searchsorted(self.keys, keys)
        return self.values[at]


def slices(column: pa.Array, limit: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """Runs of rows whose texts hold about ``limit`` bytes together, or a single longer text."""
    _, offsets = column_bytes(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = j


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **added: pa.Array) -> pa.RecordBatch:
    """The batch without some of its columns and with others behind them."""
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in drop]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(added.values()), names=[n for n, _ in kept] + list(added))
