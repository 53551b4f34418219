"""A log of upserts reads the same before and after it is compacted, and its readers leave old batches alone."""

import os

from sparkledger.plans import jobs
from sparkledger.streaming import jobs as stream_jobs
from sparkledger.streaming import sinks as stream_sinks

SCHEMA, KEYS = "entity_id long, action string, events long", ["entity_id", "action"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_rows_stay_the_same_through_compaction_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_sinks, "RECENT_BATCHES", 2)
    log, want = str(tmp_path), {}
    for k in range(7):
        # Keys with nulls, one that changes in each batch, one that comes once, and a batch without rows.
        batch = [] if k == 3 else [(None, "login", k), (1, None, 10 * k), (k, "post", k)]
        for _ in range(2 if k == 4 else 1):
            stream_sinks.upsert_batch(spark.createDataFrame(batch, SCHEMA), log, k, SCHEMA, KEYS)
        want |= {row[:2]: row for row in batch}
        assert _rows(stream_sinks.read_upserts(spark, log, SCHEMA, KEYS)) == sorted(want.values(), key=repr)
    assert len(os.listdir(tmp_path / stream_sinks.COMPACTED)) >= 2
    files = stream_sinks.read_upserts(spark, log, SCHEMA, KEYS).inputFiles()
    upto = stream_sinks._base(spark, log)[0]
    batches = {int(f.split("/")[-2].split("-")[0]) for f in files if stream_sinks.COMPACTED not in f}
    assert upto >= 2 and all(batch > upto for batch in batches)


def test_trial_balance_stream_equals_the_batch_job_after_compaction(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_sinks, "RECENT_BATCHES", 2)
    src, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tables")
    spark.read.parquet(os.path.join(src, "ledger_lines.parquet")).repartition(6).write.parquet(os.path.join(base, "ledger_lines.parquet"))
    spark.read.parquet(os.path.join(src, "ledger_vouchers.parquet")).write.parquet(os.path.join(base, "ledger_vouchers.parquet"))
    got = stream_jobs.stream_trial_balance(spark, base, out_dir=str(tmp_path / "out"), max_files=1)
    assert any(stream_sinks.COMPACTED in f for f in got.inputFiles())
    assert _rows(got) == _rows(jobs.trial_balance(spark, src).select(got.columns))
