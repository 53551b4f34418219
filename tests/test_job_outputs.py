"""What the writing jobs leave behind: folders, headers, dated vouchers, audit events and reruns."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from sparkledger.operators import maintenance
from sparkledger.plans import jobs
from sparkledger.plans.analytics import audit_trail
from sparkledger.sources import sinks
from sparkledger.sources.journal import loaded_lines, read_loaded_journal
from sparkledger.sources.tables import read_table


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_report_export_writes_one_folder_per_layout_with_headers(spark, sf0001, tmp_path):
    manifest = jobs.report_export(spark, sf0001, out_dir=str(tmp_path / "export"))
    layouts = {r.layout for r in manifest.collect()}
    assert layouts == {"trial_balance", "balances", "vat", "assets", "inventory", "advances", "journal"}
    for layout in layouts:
        folder = sinks.newest_version(spark, str(tmp_path / "export" / layout))
        parts = sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*.csv")))
        assert parts
        with open(parts[0], encoding="utf-8") as f:
            assert "entity_id" in f.readline().strip().split(",")
        written = spark.read.option("header", "true").csv(folder)
        counts = {r.entity_id: r["count"] for r in written.groupBy("entity_id").count().collect()}
        want = {str(r.entity_id): r.row_count for r in manifest.filter(F.col("layout") == layout).collect()}
        assert counts == want
        if layout == "assets":
            assert {"purchase_date", "life_years", "method"} <= set(written.columns)
        if layout == "journal":
            dates = [r.posted_at for part in parts for r in spark.read.option("header", "true").csv(part).collect()]
            assert dates == sorted(dates, reverse=True)


def test_period_close_writes_dated_vouchers_and_one_event_per_entity(spark, sf0001, tmp_path):
    out = str(tmp_path / "close")
    lines = jobs.period_close(spark, sf0001, out_dir=out)
    newest = lambda name: spark.read.parquet(sinks.newest_version(spark, os.path.join(out, "2025-12-31", name)))
    written = newest("lines")
    n = written.count()
    assert n == lines.count()
    assert {r.posted_at.date().isoformat() for r in written.select("posted_at").distinct().collect()} == {"2025-12-31"}
    sums = written.groupBy("voucher_id").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    assert sums.filter(F.col("d") != F.col("c")).count() == 0
    events = newest("audit")
    assert sorted(r.entity_id for r in events.collect()) == sorted(
        r.entity_id for r in lines.select("entity_id").distinct().collect())
    jobs.period_close(spark, sf0001, out_dir=out)
    assert newest("lines").count() == n


def test_depreciation_run_appends_each_year_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "dep")
    lines = jobs.depreciation_run(spark, sf0001, out_dir=out)
    path = os.path.join(out, "lines")
    first = spark.read.parquet(path).count()
    assert first == lines.count()
    jobs.depreciation_run(spark, sf0001, out_dir=out)
    assert spark.read.parquet(path).count() == first
    pairs = spark.read.parquet(path).groupBy("asset_id", "year_no").count()
    assert pairs.filter(F.col("count") != 2).count() == 0


def test_voucher_delete_snapshot_drops_only_deleted_vouchers(spark, sf0001, tmp_path):
    vouchers = read_table(spark, sf0001, "ledger_vouchers")
    victims = vouchers.orderBy("voucher_id").limit(3).select("entity_id", "voucher_id")
    out = str(tmp_path / "del")
    outcomes = jobs.voucher_delete(spark, sf0001, victims, out_dir=out)
    assert {r.outcome for r in outcomes.collect()} == {"deleted"}
    kept, lines = maintenance.snapshot(spark, out, vouchers, read_table(spark, sf0001, "ledger_lines"))
    assert kept.count() == vouchers.count() - 3
    gone = {r.voucher_id for r in victims.collect()}
    assert lines.filter(F.col("voucher_id").isin(*gone)).count() == 0
    raw = read_table(spark, sf0001, "ledger_lines")
    assert lines.count() == raw.filter(~F.col("voucher_id").isin(*gone)).count()


def test_deleting_ten_vouchers_writes_ten_markers_and_cleaning_up_their_years_only(spark, sf0001, tmp_path):
    out = str(tmp_path / "books")
    loaded = jobs.ledger_load(spark, sf0001, out_dir=out)
    year = loaded.filter("fiscal_year = 2024").select("entity_id", "voucher_id").distinct().orderBy("voucher_id").limit(10)
    gone = [r.voucher_id for r in year.collect()]
    want = sorted(r.line_id for r in loaded.filter(~F.col("voucher_id").isin(gone)).collect())
    assert jobs.voucher_delete(spark, sf0001, year, out_dir=out).count() == 10
    assert spark.read.parquet(os.path.join(out, "deletions", "*")).count() == 10
    lines = lambda: sorted(r.line_id for r in read_loaded_journal(spark, out).select("line_id").collect())
    assert lines() == want
    assert maintenance.clean_up(spark, out) == [2024]
    assert lines() == want
    assert loaded_lines(spark, out).filter(F.col("voucher_id").isin(gone)).count() == 0
    assert maintenance.clean_up(spark, out) == []
    jobs.ledger_load(spark, sf0001, out_dir=out)
    assert lines() == want


def test_all_events_are_in_one_log(spark, sf0001, tmp_path):
    run = lambda: jobs.complete_audit_log(spark, sf0001, out_dir=str(tmp_path))
    events = {(r.origin, r.ref): r for r in run().collect()}
    assert run().count() == len(events) and all(r.logged_at is not None for r in events.values())
    log = spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "log")))
    assert audit_trail(log).select("log_id").distinct().count() == len(events)
    count = lambda origin: sum(o == origin for o, _ in events)
    assert count("log") == read_table(spark, sf0001, "audit_log").count()
    assert count("document") == read_table(spark, sf0001, "source_docs").select("doc_id").distinct().count()
    assert count("counterparty") == jobs.counterparty_audit_events(spark, sf0001, out_dir=str(tmp_path / "c")).count()
    assert count("closing") == jobs.period_close(spark, sf0001, out_dir=str(tmp_path / "p")).select("entity_id").distinct().count()
    outcomes = maintenance.delete_outcomes(read_table(spark, sf0001, "ledger_vouchers"), read_table(spark, sf0001, "delete_requests"))
    assert count("deletion") == outcomes.filter("outcome != 'not_found'").count() > 0


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_journal_reads_the_same_from_text_formats(spark, sf0001, tmp_path, fmt):
    from sparkledger.plans.reports import trial_balance
    from sparkledger.sources.journal import build_journal
    base = str(tmp_path / "tables")
    for name in ("ledger_vouchers", "ledger_lines", "accounts"):
        df = read_table(spark, sf0001, name)
        writer = df.write.option("header", "true") if fmt == "csv" else df.write
        getattr(writer, fmt)(os.path.join(base, f"{name}.{fmt}"))

    def tb(folder, f):
        j = build_journal(read_table(spark, folder, "ledger_vouchers", f), read_table(spark, folder, "ledger_lines", f))
        return sorted(tuple(r) for r in trial_balance(j, read_table(spark, folder, "accounts", f)).collect())
    assert tb(base, fmt) == tb(sf0001, "parquet")
