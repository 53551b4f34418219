"""The network's gradients, and its languages on held-out documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import language_id
from sparkledger.llm.byte_gru import ByteGru


def test_gradients_equal_differences():
    net, rng = ByteGru(3), np.random.default_rng(0)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, y = rng.integers(97, 100, (5, 4)).astype(np.uint8), rng.integers(0, 3, 5)
    _, grad = net.gradients(x, y)
    for name, w in net.weights.items():
        for _ in range(4):
            at = tuple(rng.integers(0, s) for s in w.shape) if name != "bytes" else (rng.integers(0, 2), 98, rng.integers(0, w.shape[2]))
            old, loss = w[at], []
            for step in (1e-3, -1e-3):
                w[at] = old + step
                loss.append(net.gradients(x, y)[0])
            w[at] = old
            assert grad[name][at] == pytest.approx((loss[0] - loss[1]) / 2e-3, rel=0.02, abs=1e-4)


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    out = language_id.document_languages(spark, base).withColumnRenamed("doc_id", "id")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    right = out.join(docs, F.col("id") == F.col("doc_id")).filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_rows(spark):
    # A few words made up for the test.
    rows = [(i, t, l, 1) for i, (t, l) in enumerate([("the thing with that", "en"), ("der die das und", "de")] * 20)]
    rows += [(100, None, "en", 1), (101, "", None, 1), (102, "12 ²½ _-!", "en", 1), (None, "the thing", None, 1), (103, "é" * 9000, None, 1), (104, "日本", None, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in language_id.identify(frame, F.lit(True)).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[0].lang_pred == "en" and got[1].lang_pred == "de"
    assert got[103].lang_pred in ("en", "de") and got[104].lang_pred != "und" and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.identify(frame, F.lit(False)).collect()} == {"und"}
    assert language_id.identify(frame.limit(0), F.lit(True)).count() == 0


def test_text_without_spaces_is_learned_from_throughout(spark):
    # Made up for the test: two languages that differ only far into their words.
    rows = [(i, "x" * 24 * (i % 5 + 1) + ("abcdefghijkl" if i % 2 else "nopqrstuvwyz") * 90, ("one", "two")[i % 2]) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language_id.training_words(frame, F.lit(True)).toPandas()
    assert len(sample) > 1500 and sample.word.map(len).max() == language_id.PIECE
    assert all(r.lang_pred == ("one", "two")[r.doc_id % 2] for r in language_id.identify(frame, F.col("doc_id") < 40).collect())
