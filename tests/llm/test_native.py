"""Source mixing and passage removal on small tables made for the tests."""

import math

import pytest

from sparkledger.llm import line_dedup, mixing

SCHEMA = "doc_id long, text string, source string, mix_epoch_note string"


@pytest.fixture(scope="module")
def uneven(spark):
    rows = [(i, "a b c d e " * (1 + i % 3), "big", "x") for i in range(400)] + [(1000 + i, "w " * 10, "small", "x") for i in range(20)]
    rows += [(2000 + i, "w " * 10, None, "x") for i in range(40)] + [(3000, None, "silent", None), (None, "no id", "small", None), (3001, "q " * 3000, "small", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_mixture_reaches_its_weights_and_loses_no_document(spark, uneven):
    out = mixing.mix_sources(uneven, block_tokens=2000).collect()
    docs = uneven.collect()
    size, got, weight = {}, {}, {}
    for d in docs:
        size[d.source] = size.get(d.source, 0) + len((d.text or "").split())
    for r in out:
        got[r.source] = got.get(r.source, 0) + r.mix_words
        weight[r.source] = r.mix_weight
    assert {(r.doc_id, r.text) for r in out} == {(d.doc_id, d.text) for d in docs}
    assert math.isclose(sum(weight.values()), 1, abs_tol=1e-9) and weight["silent"] == 0
    repeats = {s: got[s] / size[s] for s in size if size[s]}
    assert min(repeats.values()) == 1 and max(repeats.values()) < 2.6
    budget = size["big"] / weight["big"]
    for s in size:  # exact to the document that fills the budget
        assert weight[s] * budget - 1e-6 <= got[s] <= weight[s] * budget + 3000 or s == "silent"


def test_exponent_meets_an_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    table = spark.createDataFrame([(s,) for s in shares], "share double")
    a = mixing.solve_exponent(table, entropy=1.0)
    w = [s ** a / sum(x ** a for x in shares) for s in shares]
    assert math.isclose(-sum(x * math.log(x) for x in w), 1.0, abs_tol=1e-5)
    assert mixing.solve_exponent(table, entropy=5.0) == 0.0


def test_mixing_an_empty_table(spark, uneven):
    assert mixing.mix_sources(uneven.limit(0)).count() == 0


def plain_dedup(docs):
    """The same rule, one document after another."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        drop = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            key = tuple(lines[i].strip() for i in (a, b, c))
            if key in seen:
                drop |= set(range(a, c + 1))
            seen.setdefault(key, (doc_id, a))
        out[doc_id] = ("\n".join(x for i, x in enumerate(lines) if i not in drop), sorted(drop))
    return out


def test_later_passages_go(spark):
    passage = "one line\n\n two lines \nthree lines\nfour lines"
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\nthing\n{passage}"), (3, passage), (4, "one line\ntwo lines"), (5, ""),
            (6, "x\n" * 3000), (7, f"{passage}\nmiddle\n{passage}"), (8, "\n\n\n\n"), (9, "own\nlines\nstay\nhere")]
    frame = spark.createDataFrame([(i, t, "s", [1]) for i, t in rows] + [(10, None, None, None), (9, rows[8][1], "s", None)],
                                  "doc_id long, text string, source string, spans array<int>")
    out = line_dedup.drop_repeated_passages(frame).collect()
    assert len(out) == frame.count()
    want = plain_dedup(rows)
    for r in out:
        assert (r.text, r.removed_lines) == want.get(r.doc_id, (None, []))
    assert line_dedup.drop_repeated_passages(frame.limit(0)).count() == 0
