"""Stages of the corpus preparation on small tables made for the tests."""

import corpus_pipeline


def test_mixing_shuffles_sources_and_parts_copies(spark):
    # Enough words for several blocks of the mixture.
    rows = [(i, f"t{i} " + "w " * 5000, "big" if i < 600 else "small") for i in range(750)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.mix(spark, docs, "")
    assert out.columns == docs.columns
    got = [(r.doc_id, r.source) for r in out.select("doc_id", "source").collect()]
    assert {i for i, _ in got} == set(range(750)) and len(got) > 850
    assert sum(a == b for a, b in zip(got, got[1:])) <= 2
    # Every stretch holds both sources in about their shares.
    for i in range(0, len(got) - 60, 60):
        assert 5 <= sum(s == "small" for _, s in got[i:i + 60]) <= 40


def test_copies_leave_one_document(spark):
    text = "one line\ntwo lines\nthree lines\nfour lines"
    rows = [(i, text) for i in range(20)] + [(30 + i, "short copy") for i in range(5)] + [(40, ""), (41, None), (42, " \n"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert left.filter("doc_id < 30").count() == 1
    kept = corpus_pipeline.keep_one_of_each_group(spark, left, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, text), (30, "short copy"), (40, "")]
