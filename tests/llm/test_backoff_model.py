"""Text scores against plain counting, and the automaton against the probabilities it must have."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import backoff_model as bm
from sparkledger.llm.words import distinct, find_words


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_base_scores_equal_plain_counts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = [(10_000, None), (10_001, ""), (10_002, "ÀB The\x0bthe never-seen"), (None, "no id"), (10_003, "the " * 50_000)]
    path = docs.union(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("score", F.lit("clash"))
    from sparkledger.session import checkpointed
    docs = checkpointed(path)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = docs.select("doc_id", "text", F.coalesce(held, F.lit(False)).alias("held")).collect()
    count = Counter(t for r in rows if not r.held for t in tokens(r.text))
    total = sum(count.values())
    got = {r.doc_id: r for r in bm.score_texts(docs, held).collect()}
    assert len(got) == len(rows)
    gain = 0.0
    for r in rows:
        t, g = tokens(r.text), got[r.doc_id]
        assert (g.held_out, g.n_tokens, g.n_known, g.train_tokens) == (r.held, len(t), sum(count[x] > 0 for x in t), total)
        assert math.isclose(g.base_score, sum(math.log10((count[x] + 1) / (total + len(count) + 1)) for x in t), rel_tol=1e-9)
        gain += (g.score - g.base_score) if r.held else 0
    assert gain > 0  # longer histories help on texts outside the training set
    assert bm.score_texts(docs.limit(0), held).count() == 0


def test_every_state_gives_probabilities_that_sum_to_one(spark):
    text = "the cat sat on the mat and the cat ran to the dog on the mat " * 20
    docs = spark.createDataFrame([(i, text[i:]) for i in range(12)], "doc_id long, text string")
    counts = bm.word_counts(docs, F.lit(True)).cache()
    size, total = counts.agg(F.count("*"), F.sum("n")).first()
    grams = bm.gram_counts(docs, F.lit(True), 3).cache()
    arc, backoff = {}, {}
    for r in bm.gram_weights(counts, grams, total, size).collect():
        arc[r.word] = arc.get(r.word, 0) + r.arc
        backoff[r.word] = backoff.get(r.word, 0) + r.backoff
    unigram = {r.word: (r.n + 1) / (total + size + 1) for r in counts.collect()}
    key = lambda a, b: int(bm.joined(np.array([a]).view(np.uint64), np.array([b]).view(np.uint64)).view(np.int64)[0])
    pairs = [(r.history, r.shorter, r.word) for r in grams.filter("size = 2").collect()]
    assert len(pairs) > 10

    def chance(history, word):  # after one word
        return 10 ** (backoff.get(history, 0) + arc.get(key(history, word), 0)) * unigram[word]

    rest = 1 - sum(unigram.values())
    for a, b, pair in pairs:
        assert sum(chance(a, w) for w in unigram) + 10 ** backoff[a] * rest == pytest.approx(1)
        free = 10 ** backoff.get(pair, 0)
        longer = sum(free * 10 ** arc.get(key(pair, key(b, w)), 0) * chance(b, w) for w in unigram)
        assert longer + free * 10 ** backoff.get(b, 0) * rest == pytest.approx(1)


def plain_score(text, count, total, words):
    """The same model, one probability after another."""
    def chance(history, word):
        if not history:
            return (count[word,] + 1) / (total + words + 1)
        shorter, seen = chance(history[1:], word), count[history]
        after = [n for g, n in count.items() if len(g) == len(history) + 1 and g[:-1] == history and n >= 2]
        if not after:
            return shorter
        own = count[(*history, word)]
        return (own - 0.75 if own >= 2 else 0) / seen + (seen - sum(after) + 0.75 * len(after)) / seen * shorter
    t = tokens(text)
    return sum(math.log10(chance(tuple(t[max(0, i - 2):i]), w)) for i, w in enumerate(t))


def test_scores_equal_a_plain_model_and_rare_phrases_count_in_a_large_corpus(spark):
    # Texts made up for the test: a phrase seen five times among 300,000 other words.
    rows = [(i, "the cat sat on the mat " * 1000, False) for i in range(50)] + [(100 + i, f"a velvet quasar hums {i}", False) for i in range(5)]
    rows += [(200, "the velvet quasar hums on", True), (201, "never seen the mat", True), (202, "", True), (203, "velvet quasar", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    count = Counter()
    for _, text, held in rows:
        t = [] if held else tokens(text)
        count.update(tuple(t[i:i + k]) for k in (1, 2, 3) for i in range(len(t) - k + 1))
    single = [n for g, n in count.items() if len(g) == 1]
    got = {r.doc_id: r for r in bm.score_texts(docs, F.col("held")).collect()}
    for i, text, _ in rows[49:]:
        assert math.isclose(got[i].score, plain_score(text, count, sum(single), len(single)), rel_tol=1e-9)
    assert got[203].score > got[203].base_score + 2


def test_lookups_send_few_bytes_and_add_up_what_chunks_know():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 64, 600_000, np.uint64))
    some = keys[::3]
    asked = pa.concat_tables([bm._ask(7, keys, [np.ones(len(keys))], 4), bm._ask(8, some, [np.full(len(some), 2)], 4)])
    sent = sum(len(k) for k in asked.column("keys").to_pylist()) + sum(len(f[0]) for f in asked.column("figures").to_pylist())
    assert sent < 6.5 * (len(keys) + len(some))
    answers = pa.concat_tables([bm._answer(asked.filter(pa.array(np.array(asked["slice"]) == s))) for s in range(4)])
    (n, speaks), (n_some, speaks_some) = (bm._figures(answers.filter(pa.array(np.array(answers["chunk"]) == c)), 2) for c in (7, 8))
    assert (n[::3] == 3).all() and n.sum() == len(keys) + 2 * len(some) and (n_some == 3).all()
    speaks[::3] += speaks_some
    assert (speaks == 1).all()  # one chunk speaks for each key


def test_scores_add_up_the_weights_of_the_automaton(spark):
    text = "the cat sat on the mat and the cat ran to the dog on the mat"
    docs = spark.createDataFrame([(i, text[i:], i % 3 == 0) for i in range(12)] + [(20, "a new cat sat on", True)], "doc_id long, text string, held boolean")
    weight = Counter()
    for r in bm.automaton(docs, F.col("held")).collect():
        weight[r.word] += r.arc + r.backoff
    scores = {r.doc_id: r for r in bm.score_texts(docs, F.col("held")).collect()}
    for r in docs.collect():
        keys, gain = bm._sequence(find_words(pa.array([r.text]), lower=True))[0], 0.0
        for _ in range(bm.ORDER):
            gain += sum(weight[k] for k in keys.view(np.int64).tolist())
            keys = bm.joined(keys[:-1], keys[1:])
        assert scores[r.doc_id].score - scores[r.doc_id].base_score == pytest.approx(gain)
        assert gain != 0


def test_each_text_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, f"the cat sat on mat {i % 5}") for i in range(40)], "doc_id long, text string")
    assert bm.score_texts(docs.mapInArrow(note, docs.schema), F.col("doc_id") % 7 == 2).count() == 40
    assert read.value == 40


@pytest.mark.parametrize("shift", [0, 20, 44])
def test_distinct_hashes_are_sorted_by_all_their_bits(shift):
    hashes = np.random.default_rng(3).integers(0, 3000, 20_000).astype(np.uint64) * np.uint64(7919) << np.uint64(shift)
    hashes[::3] += np.uint64(1)
    keys, at, rank = distinct(hashes)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert all((got == right).all() for got, right in zip((keys, at, rank), expected))
