"""Streams drained in two runs with a restart in between equal the batch jobs over the same input."""

import os

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import jobs
from sparkledger.sources.tables import read_table
from sparkledger.streaming import jobs as stream_jobs
from sparkledger.streaming.sinks import append_batch
from tests.helpers import make_journal_tables

TABLES = ("ledger_vouchers", "ledger_lines", "source_docs", "checklist_events", "counterparty_changes", "audit_log",
          "accounts", "fixed_assets")


def _split(spark, src, base, whole=()):
    """Copies of the tables under ``base`` as folders of files, in two halves.

    The first half is written at once; the returned function appends the
    second half as new files, so a stream restarted from its checkpoint sees
    only them. Rows are split at random, so copies of one line or document
    may arrive in different runs. Tables named in ``whole`` arrive entirely
    in the first half.
    """
    halves = {}
    for t in TABLES:
        df = read_table(spark, src, t).withColumn("_half", (F.rand(11) < 0.5) | F.lit(t in whole)).cache()
        halves[t] = df
        df.filter("_half").drop("_half").repartition(3).write.parquet(os.path.join(base, f"{t}.parquet"))

    def add_rest():
        for t, df in halves.items():
            df.filter(~F.col("_half")).drop("_half").repartition(3).write.mode("append").parquet(
                os.path.join(base, f"{t}.parquet"))
    return add_rest


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("split"))
    return base, _split(spark, os.path.join(data_dir, "sf0.001"), base, whole=("ledger_vouchers",))


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_streams_survive_a_restart(spark, split_tables, tmp_path):
    base, add_rest = split_tables
    # The trial balance joins the line stream to the header table, so the headers are all there.
    names = ("tb", "ingest", "post", "check", "master", "audit")
    runs = {
        "tb": lambda: stream_jobs.stream_trial_balance(spark, base, out_dir=str(tmp_path / "tb")),
        "ingest": lambda: stream_jobs.stream_ledger_ingest(spark, base, out_dir=str(tmp_path / "ingest")),
        "post": lambda: stream_jobs.stream_document_posting(spark, base, out_dir=str(tmp_path / "post")),
        "check": lambda: stream_jobs.stream_closing_checklist(spark, base, out_dir=str(tmp_path / "check")),
        "master": lambda: stream_jobs.stream_counterparty_upsert(spark, base, out_dir=str(tmp_path / "master")),
        "audit": lambda: stream_jobs.stream_audit_activity(spark, base, out_dir=str(tmp_path / "audit")),
    }
    for n in names:
        runs[n]().count()
    add_rest()
    got = {n: runs[n]() for n in names}

    tb = jobs.trial_balance(spark, base)
    assert _rows(got["tb"]) == _rows(tb, ["entity_id", "account_code", "debit_total", "credit_total", "balance"])
    ingest_cols = ["line_id", "voucher_id", "entity_id", "posted_at", "account_code", "debit", "credit", "fiscal_year"]
    assert _rows(got["ingest"], ingest_cols) == _rows(jobs.ledger_load(spark, base, out_dir=str(tmp_path / "load")),
                                                      ingest_cols)
    batch = jobs.document_posting(spark, base, out_dir=str(tmp_path / "batch"))
    batch = batch.filter(~F.split("voucher_id", ":")[0].isin("asset_sale", "stock_count"))
    assert _rows(got["post"]) == _rows(batch)
    assert _rows(got["check"]) == _rows(jobs.closing_checklist(spark, base))
    assert _rows(got["master"]) == _rows(jobs.counterparty_master_upsert(spark, base, out_dir=str(tmp_path / "m")))
    log = read_table(spark, base, "audit_log").groupBy("entity_id", "action").agg(
        F.count(F.lit(1)).alias("events"), F.max("logged_at").alias("last_logged_at"))
    assert _rows(got["audit"]) == _rows(log)


def test_stream_rerun_adds_nothing(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "post")
    first = _rows(stream_jobs.stream_document_posting(spark, src, out_dir=out))
    assert _rows(stream_jobs.stream_document_posting(spark, src, out_dir=out)) == first


def test_ingest_holds_lines_until_their_header_arrives(spark, data_dir, tmp_path):
    base = str(tmp_path / "tables")
    add_rest = _split(spark, os.path.join(data_dir, "sf0.001"), base)
    out = str(tmp_path / "ingest")
    stream_jobs.stream_ledger_ingest(spark, base, out_dir=out).count()
    add_rest()
    cols = ["line_id", "voucher_id", "entity_id", "posted_at", "account_code", "debit", "credit", "fiscal_year"]
    got = stream_jobs.stream_ledger_ingest(spark, base, out_dir=out)
    assert _rows(got, cols) == _rows(jobs.ledger_load(spark, base, out_dir=str(tmp_path / "load")), cols)


def test_daily_cash_stream_within_its_lateness_bound(spark, data_dir, tmp_path):
    base = str(tmp_path / "tables")
    add_rest = _split(spark, os.path.join(data_dir, "sf0.001"), base, whole=("ledger_vouchers",))
    out = str(tmp_path / "cash")
    stream_jobs.stream_daily_cash_inflow(spark, base, out_dir=out).count()
    add_rest()
    got = {(r.entity_id, r.day): r.inflow for r in stream_jobs.stream_daily_cash_inflow(spark, base, out_dir=out).collect()}
    j = jobs.journal_filter(spark, base, sources=None, prefixes=None, exclude_prefixes=None, start=None, end=None)
    lines = j.filter(F.col("account_code").isin("100", "102"))
    want = {(r.entity_id, r.day): r.inflow for r in lines.groupBy("entity_id", F.to_date("posted_at").alias("day")).agg(
        F.sum("debit").alias("inflow")).collect()}
    assert set(got) <= set(want)
    # Days the watermark cannot have closed (within 30 days of the last line) are complete.
    last = max(d for _, d in want)
    recent = {k for k in want if (last - k[1]).days < 30}
    assert {k: got.get(k) for k in recent} == {k: want[k] for k in recent}


def test_closed_days_leave_the_state_and_late_lines_are_left_out(spark, tmp_path):
    # Made-up cash lines; each list is one batch.
    batches = [[("2025-01-01", 10), ("2025-01-02", 20)], [("2025-03-01", 5)], [("2025-01-01", 99), ("2025-02-25", 7)], [("2025-05-01", 1)]]
    journal, totals, rows = str(tmp_path / "journal"), {}, []
    for i, lines in enumerate(batches):
        values = ", ".join(f"({100 * i + k}, 1, 1, timestamp'{day} 10:00:00', '102', {amount}.00, 0.00, 2025)" for k, (day, amount) in enumerate(lines))
        frame = spark.sql(f"select * from values {values} t(line_id, voucher_id, entity_id, posted_at, account_code, debit, credit, fiscal_year)")
        names = [c.strip().split(" ", 1) for c in stream_jobs.JOURNAL_SCHEMA.replace("(18,2)", "(18.2)").split(",")]
        frame.select(*[F.col(c).cast(t.replace("18.2", "18,2")) for c, t in names]).coalesce(1).write.mode("append").parquet(journal)
        found = stream_jobs.daily_inflow(spark.readStream.schema(stream_jobs.JOURNAL_SCHEMA).parquet(journal), 30)
        keep = lambda df, _: totals.update({str(r.day): r.inflow for r in df.collect()})
        query = found.writeStream.outputMode("update").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).foreachBatch(keep).start()
        query.awaitTermination()
        rows.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert totals == {"2025-01-01": 10, "2025-01-02": 20, "2025-03-01": 5, "2025-02-25": 7, "2025-05-01": 1}
    assert rows[0] == 2 and rows[-1] == 1


def test_no_batch_of_the_ingest_reads_earlier_headers_again(spark, split_tables, tmp_path):
    base, _ = split_tables
    plain = stream_jobs.matched_lines(*[stream_jobs.read_stream(spark, base, t) for t in ("ledger_vouchers", "ledger_lines")])
    assert plain.isStreaming and "StreamingRelation" in plain._jdf.queryExecution().logical().toString()
    runs = [stream_jobs.stream_ledger_ingest(spark, base, out_dir=str(tmp_path)).count() for _ in range(2)]
    assert runs[0] == runs[1]


def test_the_ingest_keeps_one_row_of_state_for_each_voucher(spark, tmp_path):
    # Made-up vouchers. Lines come before, with and after their headers, and some come twice.
    heads, lines = make_journal_tables(spark, [(v, 1, "2025-01-01", "sale", [("100", 10, 0), ("600", 0, 10), ("153", 5, 0)]) for v in range(1, 7)])
    steps = [("voucher_id < 3", "voucher_id < 4"), ("voucher_id between 3 and 4", "voucher_id in (1, 5)"), ("voucher_id > 4", "voucher_id > 3")]
    base, got, query = str(tmp_path), [], None
    for some_heads, some_lines in steps:
        heads.filter(some_heads).coalesce(1).write.mode("append").parquet(os.path.join(base, "ledger_vouchers.parquet"))
        lines.filter(some_lines).coalesce(1).write.mode("append").parquet(os.path.join(base, "ledger_lines.parquet"))
        found = stream_jobs.matched_lines(*[stream_jobs.read_stream(spark, base, t) for t in ("ledger_vouchers", "ledger_lines")])
        query = found.writeStream.outputMode("update").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).foreachBatch(
            lambda df, _: got.append(sorted(r.line_id for r in df.collect()))).start()
        query.awaitTermination()
    assert got == [[1, 2, 3, 4, 5, 6], [7, 8, 9], list(range(10, 19))]
    assert [op.numRowsTotal for op in query.lastProgress.stateOperators] == [6]


def test_a_replayed_batch_adds_nothing_to_a_followed_table(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch, n in ((0, 3), (0, 3), (1, 2)):
        append_batch(spark.range(n), path, batch)
    assert spark.read.parquet(path).count() == 5


def test_the_trial_balance_keeps_one_row_of_state_for_each_account(spark, data_dir, tmp_path, monkeypatch):
    queries, run = [], stream_jobs._run
    monkeypatch.setattr(stream_jobs, "_run", lambda *args: queries.append(run(*args)))
    accounts = stream_jobs.stream_trial_balance(spark, os.path.join(data_dir, "sf0.001"), out_dir=str(tmp_path)).count()
    assert [op.numRowsTotal for op in queries[-1].lastProgress.stateOperators] == [accounts]
