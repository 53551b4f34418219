"""Near-duplicate classes against all pairs compared one by one."""

import random

import numpy as np
import pyarrow as pa

from sparkledger.llm import near_duplicates as nd
from sparkledger.llm.words import find_words
from sparkledger.operators.components import components


def runs(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(texts):
    sets, root = [runs(t) for t in texts], list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]) - 1e-9:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))]


def made_texts():
    """Texts made up for the test: families whose members differ a little or a lot from their first text."""
    rng = random.Random(3)
    texts = []
    for family in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([8, 60, 150, 400]))]
        for _ in range(rng.choice([1, 2, 5, 60])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    return texts + ["", None, "one two", "one two", "one  two three", "  ", texts[0] + "\n", "z " * 30_000]


def test_classes_equal_all_pairs(spark):
    texts = made_texts()
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "alone without an id", "x")], "doc_id long, text string, first string")
    rows = nd.near_duplicate_classes(frame).collect()
    assert len(rows) == frame.count()
    want = plain_classes(texts)
    assert {r.doc_id: r.class_id for r in rows if r.doc_id is not None} == dict(enumerate(want))
    kept = nd.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want))
    assert nd.near_duplicate_classes(frame.limit(0)).count() == 0


def test_signatures_estimate_the_probability_jaccard():
    a, b = "a b c d e " * 3 + " ".join(f"q{i}" for i in range(30)), "a b c d e " * 2 + " ".join(f"q{i}" for i in range(25))
    h, n, first = nd.shingles(find_words(pa.array([a, b])))
    w = [dict(zip(h[first[i]:first[i + 1]].tolist(), n[first[i]:first[i + 1]].tolist())) for i in (0, 1)]
    exact = sum(1 / sum(max(w[0].get(e, 0) / w[0][d], w[1].get(e, 0) / w[1][d]) for e in set(w[0]) | set(w[1])) for d in set(w[0]) & set(w[1]))
    got = nd.signatures(h, n.astype(float), first, registers=4000)
    assert abs((got[0] == got[1]).mean() - exact) < 0.03
    assert np.all(got != 0)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
