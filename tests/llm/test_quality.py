"""Quality rules and importance resampling on built rows and on rated documents held out."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import quality_rules, resampling
from sparkledger.llm.ngram_ratio import BUCKET_BITS, RatioModel, _grams, best_cut, rated_documents
from sparkledger.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = {}
    for i in range(len(words) - 2):
        runs.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_version(spark):
    # Texts made up for the test, with repeats, accents, symbols and odd white space.
    texts = [None, "", "\n\n", "a b c a b c", "é ü\x0bñ\tß # $$\n# $$\n # $$", "one line\none line\n\none line", "x", "a a a a", "w " * 40_000,
             " ".join(f"word{i}" for i in range(60)), "a b c\xa0a b c\x1c"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)] + [(None, "a b c a b c", True)], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_rules.rate_quality(docs, labels).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "a b c a b c" if r.doc_id is None else texts[r.doc_id]
        assert tuple(r)[1:6] == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept == (not r.base_failed)
    assert quality_rules.rate_quality(docs.limit(0), labels).count() == 0


@pytest.fixture(scope="module")
def rated(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    labels = read("labels").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 0)
    return read("documents"), labels


def shares(out, labels, column):
    held = out.join(labels.filter("held_out"), "doc_id").groupBy("quality").agg(F.avg(F.col(column).cast("int")).alias("kept"))
    return {r.quality: r.kept for r in held.collect()}


def test_rules_part_rated_documents_they_have_not_seen(rated):
    docs, labels = rated
    out = quality_rules.rate_quality(docs, labels.filter("not held_out")).filter("n_words >= 50")
    kept = shares(out, labels, "kept")
    assert kept[1] > 0.98 and kept[0] < 0.03


def test_resampling_keeps_good_documents(rated):
    docs, labels = rated
    out = resampling.resample(docs.select("doc_id", "text"), labels.filter("not held_out"))
    kept = shares(out, labels, "selected")
    assert kept[1] > 0.985 and kept[0] < 0.03
    assert resampling.resample(docs, labels, keep=500).filter("selected").count() == 500


def test_length_does_not_decide_the_draw(spark, monkeypatch):
    # Long texts a little below 0 pass the cut of -0.1, short ones far below it don't.
    model = RatioModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 0.0, cut=-0.1)
    for text, weight in (("aaaa" * 2, -0.02), ("bbbb" * 2, -0.5)):
        model.weights[_grams(find_words(pa.array([text])))[0][4:]] = weight
    monkeypatch.setattr(resampling, "fit_ratio", lambda docs, labels: model)
    docs = spark.createDataFrame([(i, "a" * 100_000 if i % 2 else "b" * 200) for i in range(60)], "doc_id long, text string")
    got = {r.doc_id for r in resampling.resample(docs, docs).filter("selected").collect()}
    assert got == set(range(1, 60, 2))


def test_resampling_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (None, "text", None), (2, "", 0.5)], "doc_id long, text string, log_weight double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resampling.resample(docs, labels).filter("selected").count() == 4
    assert resampling.resample(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = spark.range(1000).select((F.col("id") % 100 * 1.5).alias("v"))
    assert [resampling.kth_largest(values, "v", k) for k in (1, 10, 11, 995, 1000)] == [148.5, 148.5, 147.0, 0.0, 0.0]


def test_every_rated_document_counts(spark):
    labels = spark.range(20_500).selectExpr("id doc_id", "cast(id % 2 as int) quality")
    assert rated_documents(labels.union(labels)).count() == 20_500


def test_the_cut_errs_least(spark):
    rng = np.random.default_rng(5)
    sets = [[(float(v), bool(g)) for v, g in zip(np.round(rng.normal(size=n), 1), rng.random(n) < 0.5)] for n in (3, 40)]
    for rows in [*sets, [(1.0, True), (1.0, False)], [(1.0, False), (2.0, True)], [(1.0, True), (2.0, False)], [(1.0, True)], []]:
        good, bad = [v for v, g in rows if g], [v for v, g in rows if not g]
        values = sorted({v for v, _ in rows})
        want = float("-inf")
        if good and bad:
            cuts = [values[0] - 1, *[(a + b) / 2 for a, b in zip(values, values[1:])], values[-1] + 1]
            want = min(cuts, key=lambda c: (round(sum(v < c for v in good) / len(good) + sum(v >= c for v in bad) / len(bad), 9), c))
        assert best_cut(spark.createDataFrame(rows, "ratio double, good boolean")) == want
