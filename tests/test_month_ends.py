"""Balances from kept month ends against sums over the whole journal."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import month_ends, reports
from sparkledger.sources.journal import as_of_filter, build_journal, read_journal
from tests.helpers import D, make_journal_tables

DAYS = ["2023-01-01", "2023-01-31", "2023-02-10", "2024-02-29", "2024-12-31", "2025-07-04", "2025-12-31", "2027-03-03", "2020-01-01"]


def sums(rows):
    out = {}
    for r in rows.groupBy("entity_id", "account_code").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c")).collect():
        if (r.d, r.c) != (0, 0):
            out[r.entity_id, r.account_code] = (r.d, r.c)
    return out


def test_any_day_equals_the_full_sum_also_after_back_dated_and_deleted_lines(spark, data_dir, tmp_path):
    journal = read_journal(spark, os.path.join(data_dir, "sf0.001")).cache()
    root = str(tmp_path / "kept")
    late = F.col("voucher_id") % 10 == 3
    first = journal.filter(~late & (F.year("posted_at") < 2025))
    month_ends.add_lines(spark, root, first, "first")
    check = lambda lines: [d for d in DAYS if sums(month_ends.balances_on(spark, root, datetime.date.fromisoformat(d))) != sums(as_of_filter(lines, d))]
    assert check(first) == []
    month_ends.add_lines(spark, root, journal.filter(late | (F.year("posted_at") >= 2025)), "rest")
    month_ends.add_lines(spark, root, journal, "rest")  # a batch counts once
    assert check(journal) == []
    gone = F.col("voucher_id") % 7 == 0
    month_ends.remove_lines(spark, root, journal.filter(gone), "deleted")
    assert check(journal.filter(~gone)) == []


def test_a_day_reads_one_month_end_and_one_month(spark, data_dir, tmp_path):
    root = str(tmp_path)
    month_ends.add_lines(spark, root, read_journal(spark, os.path.join(data_dir, "sf0.001")), "all")
    read = month_ends.balances_on(spark, root, datetime.date(2024, 8, 17)).select(F.input_file_name().alias("file")).distinct().collect()
    tables = {(r.file.split("/batch=")[0].rsplit("/", 1)[1], r.file.split("month=")[1][:7]) for r in read}
    assert tables == {("month_ends", "2024-07"), ("days", "2024-08")}


def test_late_lines_restate_each_month_they_missed(spark, tmp_path):
    heads, lines = make_journal_tables(spark, [
        (1, 1, "2025-03-01", "sale", [("100", 100, 0), ("600", 0, 100)]),
        (2, 1, "2025-03-20", "sale", [("100", 7, 0), ("600", 0, 7)]),
        (3, 1, "2025-05-02", "sale", [("100", 1, 0), ("600", 0, 1)]),
        (4, 2, "2025-12-20", "sale", [("100", 5, 0)]),
    ])
    recorded = F.when(F.col("voucher_id") == 2, F.lit("2025-05-05")).when(F.col("voucher_id") == 4, F.lit("2026-02-01")).otherwise(F.col("posted_at"))
    heads.withColumn("recorded_at", recorded.cast("timestamp")).write.parquet(str(tmp_path / "ledger_vouchers.parquet"))
    lines.write.parquet(str(tmp_path / "ledger_lines.parquet"))
    got = {(r.entity_id, r.account_code, str(r.month)): (r.reported, r.late_amount, r.restated, r.late_lines)
           for r in month_ends.restated_balances(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "100", "2025-03-01"): (100, 7, 107, 1), (1, "600", "2025-03-01"): (-100, -7, -107, 1),
        (1, "100", "2025-04-01"): (100, 7, 107, 1), (1, "600", "2025-04-01"): (-100, -7, -107, 1),
        (2, "100", "2025-12-01"): (0, 5, 5, 1), (2, "100", "2026-01-01"): (0, 5, 5, 1)}


def test_statement_of_an_account_for_a_period(spark, tmp_path):
    journal = build_journal(*make_journal_tables(spark, [
        (1, 1, "2025-01-05", "sale", [("102", 50, 0)]), (2, 1, "2025-02-03", "sale", [("102", 0, 20)]),
        (3, 1, "2025-02-10T09:00:00", "sale", [("102", 5, 0), ("600", 0, 5)]), (4, 1, "2025-03-01", "sale", [("102", 1, 0)])]))
    month_ends.add_lines(spark, str(tmp_path), journal, "all")
    rows = month_ends.account_statement(spark, str(tmp_path), journal, ["102"], datetime.date(2025, 2, 2), datetime.date(2025, 2, 10)).orderBy("seq").collect()
    assert [(r.line_id, r.opening_balance, r.running_balance) for r in rows] == [(2, 50, 30), (3, 50, D(35))]


@pytest.mark.parametrize("report", [reports.balance_sheet_totals, reports.income_statement, reports.trial_balance_totals])
def test_statements_take_the_balances_of_a_day(spark, data_dir, tmp_path, report):
    journal = read_journal(spark, os.path.join(data_dir, "sf0.001"))
    month_ends.add_lines(spark, str(tmp_path), journal, "all")
    plain = lambda rows: sorted(map(tuple, report(rows).collect()))
    assert plain(month_ends.balances_on(spark, str(tmp_path), datetime.date(2025, 12, 15))) == plain(as_of_filter(journal, "2025-12-15"))
