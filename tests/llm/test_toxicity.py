"""Toxicity on held-out documents, and the sentences it points at."""

import os

import pyarrow as pa
from pyspark.sql import functions as F

from sparkledger.llm import toxicity
from sparkledger.llm.corpus import read_corpus


def test_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rated = toxicity.document_toxicity(spark, base).join(read_corpus(spark, base, "labels"), "doc_id").filter("held_out")
    found, caught, disturbed = rated.agg(
        F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 1 and predicted = 1)"), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert found > 50 and caught > 0.75 * found and disturbed < 0.02


def test_sentences_cover_each_text():
    texts = ["One two. Three?! \nfour", None, "", "é ü. b", "x", "...", "tail"]
    found = toxicity.find_sentences(pa.array(texts))
    parts = [[bytes(found.data[a:b]).decode() for a, b in zip(found.edges[i:j], found.edges[i + 1:j + 1])] for i, j in zip(found.first[:-1], found.first[1:])]
    assert parts == [["one two.", " three?!", " \n", "four"], [], [], ["é ü.", " b"], ["x"], ["..."], ["tail"]]
    assert [int((found.owner == i).sum()) for i in range(found.first[-1])] == [2, 2, 0, 1, 2, 1, 1, 0, 1]
    assert found.words[0] == toxicity.find_sentences(pa.array(["ONE"])).words[0]


def test_offending_sentences_and_odd_rows(spark):
    # Texts and insults made up for the test.
    calm = ["The day was warm", "We read a book", "Ça va très bien", "Nobody came to see it", "Bread is on the table", "It rained at night"]
    rows = []
    for i in range(600):
        text = [f"{calm[(i + k) % 6]} {i * 7 + k}" for k in range(5)]
        if i % 4 == 0:
            text[i % 5] = f"you dreadful {('grumbleface', 'wretchling')[i % 8 // 4]} {i}"
        rows.append((i, ". ".join(text) + ".", int(i % 4 == 0)))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    text = "Ça va très bien. You grumbleface! The day was warm."
    odd = [(1000, text), (1000, text), (1001, None), (1002, ""), (1003, "We read a book. " * 40_000), (1004, "x" * 300_000), (None, "You dreadful wretchling!")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [(i, t) for i, t, _ in rows] + odd], "doc_id long, text string, score string")
    out = toxicity.rate_toxicity(docs, labels, F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(rows) + len(odd)
    wrong = [i for i, _, y in rows if got[i].predicted != y]
    assert wrong == []
    assert [text[s.start:s.start + s.length] for s in got[1000].sentences] == [" You grumbleface!"]
    assert got[None].predicted == 1 and [got[i].predicted for i in (1001, 1002, 1003, 1004)] == [0] * 4 and got[1001].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())
    blind = toxicity.rate_toxicity(docs, labels.limit(0), F.lit(True))
    assert blind.agg(F.max("predicted")).first()[0] == 0
    assert toxicity.rate_toxicity(docs.limit(0), labels, F.lit(True)).count() == 0
