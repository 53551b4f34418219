"""Whitening against a full eigendecomposition of small tables."""

import math

import numpy as np
import pytest

from sparkledger.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("values", [np.geomspace(1, 1e-6, 150), np.linspace(1.1, 1, 150), np.repeat([3.0, 1.0], 75)], ids=["falling", "flat", "equal"])
def test_components_are_eigenvectors_of_their_eigenvalues(values):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(150, 150)))[0]
    matrix = turn * values @ turn.T
    found, axes = principal_components(lambda q: matrix @ q, 150, 20)
    assert found == pytest.approx(values[:20], rel=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * values[0]
    assert np.abs(axes.T @ axes - np.eye(20)).max() < 1e-12


def test_whitened_values_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(900, 40)).astype(np.float32) * np.linspace(2, 0.5, 40, dtype=np.float32) + 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x"), (5000, [1.0] * 7, "x")]
    x = np.floor(64 * np.array([v + [0.0] * (40 - len(v)) for _, v, _ in rows]).astype(np.float32).astype(float))
    rows += [(6000, None, "x"), (6001, [1.0, None] * 20, "x"), (6002, [math.nan] * 40, "x"), (6003, [-math.inf] * 40, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(5)
    got = whiten(frame, components=32).toPandas().sort_values(["vec_id", "component"])
    n = len(x)
    assert len(got) == 32 * n and set(got.n) == {n} and set(got.component) == set(range(1, 33))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    want = centred @ axes / np.sqrt(values)
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    for i in (1, 77, 899):
        one = got[got.vec_id == i]
        assert np.abs(one.whitened.to_numpy()) == pytest.approx(np.abs(want[i]), abs=1e-8)
        assert set(one.deviation) == {exact[i]}
        assert one.explained.to_numpy() == pytest.approx(values / np.trace(centred.T @ centred / n), rel=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    same = whiten(spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(9)], schema)).collect()
    assert len(same) == 27 and {(r.whitened, r.deviation, r.explained, r.identity_error) for r in same} == {(None, 0, 0.0, 0.0)}
    line = whiten(spark.createDataFrame([(i, [float(i), -float(i)]) for i in range(5)], schema)).collect()
    assert {r.component for r in line if r.whitened is not None} == {1}
    huge = whiten(spark.createDataFrame([(0, [3e38, 1.0]), (1, [-3e38, 1.0]), (2, [0.0, 2.0])], schema)).filter("component = 1").collect()
    assert {r.vec_id: r.deviation is None for r in huge} == {0: True, 1: True, 2: False}
