"""Vector search against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from sparkledger.llm import vector_search as vs


def plain(rows, k):
    good = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, q) in enumerate(good):
        if i % 20 == 0:
            found = sorted((-int(q @ v), j) for b, (j, v) in enumerate(good) if b != at and len(v) == len(q))
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(found[:k])]
    return sorted(out)


def test_results_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.05 * rng.normal(size=8)]) for i in range(900)]
    rows += [(1000 + i, [0.5] * 8) for i in range(300)]  # one very common vector
    rows += [(2000, None), (2020, [1.0, None] * 4), (2040, [math.nan] * 8), (2060, [math.inf] * 8), (2080, [1.0, 2.0]), (2081, [1.0, 2.5]), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cell string")
    monkeypatch.setattr(vs, "BLOCK", 50)
    got = vs.top_inner_products(frame, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 7)
    few = frame.filter("vec_id in (20, 21, 22)")
    assert vs.top_inner_products(few, F.col("vec_id") % 20 == 0).count() == 2
    assert vs.top_inner_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
