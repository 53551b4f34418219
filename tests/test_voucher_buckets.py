"""The bucketed journal, and the balance sheet by level."""

import os

import pytest

from sparkledger.plans import reports
from sparkledger.plans.cash_flow import cash_flows
from sparkledger.sources import sinks
from sparkledger.sources.journal import build_journal, read_journal
from sparkledger.sources.voucher_buckets import read_buckets, write_buckets
from tests.helpers import D, make_journal_tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_whole_vouchers_are_checked_without_moving_lines(spark, data_dir, tmp_path):
    journal, path = read_journal(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path)
    write_buckets(journal.limit(0), path, 16)
    write_buckets(journal, path, 4)
    assert len(sinks.complete_folders(spark, path)) == 2
    other = spark.newSession()
    for session in (spark, other):
        check = reports.voucher_balance_check(read_buckets(session, path))
        assert "Exchange" not in check._jdf.queryExecution().executedPlan().toString()
        assert _rows(check) == _rows(reports.voucher_balance_check(journal))
    assert _rows(cash_flows(read_buckets(spark, path))) == _rows(cash_flows(journal))


def test_a_table_unknown_to_the_catalog_is_declared_again(spark, data_dir, tmp_path):
    journal, path = read_journal(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path)
    write_buckets(journal, path, 4)
    for table in spark.catalog.listTables():
        if table.name.startswith("journal_"):
            spark.sql(f"drop table {table.name}")
    check = reports.voucher_balance_check(read_buckets(spark, path))
    assert "Exchange" not in check._jdf.queryExecution().executedPlan().toString()
    assert check.count() == reports.voucher_balance_check(journal).count()


def test_no_journal_yet(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_buckets(spark, str(tmp_path))


def test_each_level_adds_up_to_the_next(spark):
    journal = build_journal(*make_journal_tables(spark, [
        (1, 1, "2024-01-01", "simple", [("100", 70, 0), ("102.1", 20, 0), ("120", 10, 0), ("253", 50, 0), ("257", 0, 5), ("500", 0, 145)])]))
    rows = {(r.level, r.account_code or r.account_group or r.account_class or r.side): (r.amount, r.accounts) for r in reports.balance_sheet_levels(journal).collect()}
    assert rows == {k: (D(v), n) for k, v, n in [
        (("account", "100"), 70, 1), (("account", "102.1"), 20, 1), (("account", "120"), 10, 1), (("account", "253"), 50, 1), (("account", "257"), -5, 1),
        (("account", "500"), 145, 1), (("group", 10), 90, 2), (("group", 12), 10, 1), (("group", 25), 45, 2), (("group", 50), 145, 1),
        (("class", 1), 100, 3), (("class", 2), 45, 2), (("class", 5), 145, 1), (("side", "assets"), 145, 5), (("side", "funding"), 145, 1)]}
