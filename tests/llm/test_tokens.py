"""Token ids, packing and token totals against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import packing, rollups
from sparkledger.llm.tokens import TokenTable, tokenizer_path

# Texts made up for the tests: empty, odd white space, contractions, accents, marks and a very long one.
TEXTS = [None, "", "   ", "It's a Test, isn't it?", "é“quoted”é\x1cx don't\n\n12ab34.c", "<|endoftext|> a\x01b \x01", "end<|endoftext|>ing <|startoftext|><| x> a<b", "x" * 5000,
         "The THE the.the; Ça été—naïve word", "word " * 70_000, "one\ttwo\x0bthree"]


def plain(name):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers(name):
    table, encode = TokenTable(tokenizer_path(name)), plain(name)
    for _ in range(2):
        ids, edges = table.ids(pa.array(TEXTS))
        for i, text in enumerate(TEXTS):
            assert ids[edges[i]:edges[i + 1]].tolist() == encode(text)
        assert table.counts(pa.array(TEXTS)).tolist() == np.diff(edges).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "en", None, "extra"), (3, TEXTS[3], "en", "s0", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string").repartition(3)


def test_pieces_put_together_give_every_document(spark, docs):
    encode = plain("word_bpe_49k.json")
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), length=64).collect()
    parts = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 64
        if r.doc_id not in (None, 3):
            parts.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids = b"".join(parts[i][s] for s in sorted(parts[i]))
            assert ids == np.array(encode(text) + [2], "<u4").tobytes()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for s, spans in by_sequence.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 64 or s == len(by_sequence) - 1
    assert sum(r.length for r in rows if r.doc_id == 3) == 2 * (len(encode(TEXTS[3])) + 1)


def test_checksums_and_empty_table(spark, data_dir, docs):
    out = packing.packed_sequences(spark, os.path.join(data_dir, "sf0.001"))
    first = out.filter((F.col("doc_id") == 5) & (F.col("start") == 0)).first()
    text = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).filter("doc_id = 5").first().text
    ids = (plain("word_bpe_49k.json")(text) + [2])[:first.length]
    assert first.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert packing.pack_documents(docs.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_totals_follow_inserts_revisions_and_deletes(spark, docs, tmp_path):
    path, log = tokenizer_path("word_bpe_49k.json"), str(tmp_path / "log")
    counts = rollups.token_counts(docs, path).cache()
    assert {r.doc_id: r.n_tokens for r in counts.filter("doc_id != 3").collect()}[7] == len(plain("word_bpe_49k.json")(TEXTS[7]))
    inserts = counts.withColumns({"op": F.lit("insert"), "old_tokens": F.lit(0)})
    result = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in rollups.totals(spark, log).collect()}
    rollups.commit_batch(inserts, log, "1")
    once = result()
    assert sum(d for d, _ in once.values()) == docs.count() and (None, "en") in once
    rollups.commit_batch(inserts, log, "1")
    assert result() == once
    rollups.commit_batch(counts.withColumns({"op": F.lit("revise"), "old_tokens": F.col("n_tokens"), "n_tokens": F.col("n_tokens") + 1}), log, "2")
    assert {k: (d, t + d) for k, (d, t) in once.items()} == result()
    rollups.commit_batch(counts.withColumns({"op": F.lit("delete"), "old_tokens": F.lit(None).cast("long"), "n_tokens": F.col("n_tokens") + 1}), log, "3")
    assert result() == {}
    rollups.commit_batch(inserts.limit(0), log, "4")
    assert result() == {}


def test_corpus_totals_come_from_changes_of_every_kind(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    monkeypatch.setattr(rollups, "fresh_dir", lambda spark, job: log)
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {(r.source, r.lang): (r.documents, r.tokens) for r in rollups.corpus_token_totals(spark, base).collect()}
    counts = rollups.token_counts(rollups.read_corpus(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))
    assert got == {(r.source, r.lang): (r.n, r.t) for r in counts.groupBy("source", "lang").agg(F.count("*").alias("n"), F.sum("n_tokens").alias("t")).collect()}
    attempts = spark.read.parquet(log).groupBy("batch_id").agg(F.countDistinct("attempt").alias("n"), F.min("documents").alias("least")).collect()
    assert len(attempts) == 4 and max(r.n for r in attempts) == 2 and min(r.least for r in attempts) < 0
