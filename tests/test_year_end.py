"""The year end's laws, the books it leaves, and yearly comparisons and counterparty events by brute force."""

import os

import pytest
from pyspark.sql import functions as F

from sparkledger.plans import jobs, reports, year_end
from sparkledger.sources.tables import SCHEMAS, read_table
from tests.helpers import D, make_journal_tables

AS_OF = "2025-12-31"


@pytest.fixture(scope="module")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_year_end_clears_vat_and_results_and_a_rerun_adds_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "books")
    rows = {(r.entity_id, r.account_code): r for r in year_end.year_end_run(spark, sf0001, out_dir=out).collect()}
    assert any(r.documents for r in rows.values()) and any(r.depreciation for r in rows.values())
    for stage in year_end.STAGES:
        sums = {}
        for r in rows.values():
            sums[r.entity_id] = sums.get(r.entity_id, 0) + r[stage]
        assert not any(sums.values())
    assert not any(r.balance_after for (_, code), r in rows.items() if code in ("191", "391") or code.startswith("6"))

    books = year_end.read_books(spark, out, AS_OF)
    count = books.count()
    balances = reports.trial_balance(books.filter(F.col("posted_at") < "2026-01-01"), read_table(spark, sf0001, "accounts"))
    assert {(r.entity_id, r.account_code): r.balance for r in balances.collect()} == {k: r.balance_after for k, r in rows.items()}

    again = year_end.year_end_run(spark, sf0001, out_dir=out).collect()
    assert {(r.entity_id, r.account_code): r for r in again} == rows
    assert year_end.read_books(spark, out, AS_OF).count() == count


def test_annual_comparison_sees_each_year_alone_and_balances_up_to_its_end(spark):
    vouchers, lines = make_journal_tables(spark, [
        (1, 1, "2022-05-01", "sale", [("100", 100, 0), ("600", 0, 100)]),
        (2, 1, "2023-12-31T23:00:00", "sale", [("100", 150, 0), ("600", 0, 150)]),
        (3, 1, "2023-02-01", "simple", [("100", 40, 0), ("300", 0, 40)]),
        (4, 1, "2025-01-01", "sale", [("100", 10, 0), ("600", 0, 10)]),
    ])
    from sparkledger.sources.journal import build_journal
    rows = {r.year: r for r in reports.annual_comparison(build_journal(vouchers, lines)).collect()}
    assert sorted(rows) == [2022, 2023, 2025]
    assert [rows[y].net_sales for y in (2022, 2023, 2025)] == [100, 150, 10]
    assert [rows[y].sales_growth for y in (2022, 2023, 2025)] == [None, D("50.00"), None]
    assert [rows[y].asset_total for y in (2022, 2023, 2025)] == [100, 290, 300]
    assert [rows[y].liabilities for y in (2022, 2023, 2025)] == [0, 40, 40]
    assert [rows[y].working_capital for y in (2022, 2023, 2025)] == [100, 250, 260]


def test_counterparty_events_equal_a_replay_of_the_changes(spark, sf0001, tmp_path):
    changes = {r.seq: r for r in read_table(spark, sf0001, "counterparty_changes").collect()}
    live, want = {}, {}
    for seq in sorted(changes):
        c = changes[seq]
        op, mine = (c.op or "").strip().lower(), live.get(c.counterparty_id, (None,))[0] == c.entity_id
        if op == "insert":
            live[c.counterparty_id] = (c.entity_id, c.name)
        elif op == "update":
            want[seq] = ("UPDATE_COUNTERPARTY", c.name, mine)
            if mine:
                live[c.counterparty_id] = (c.entity_id, c.name)
        elif op == "delete" and mine:
            want[seq] = ("DELETE", live.pop(c.counterparty_id)[1], True)
    got = jobs.counterparty_audit_events(spark, sf0001, out_dir=str(tmp_path / "events")).collect()
    assert {r.seq: (r.action, r.name, r.applied) for r in got} == want and len(got) == len(want)


def test_a_deleted_record_takes_no_further_changes(spark):
    # Made-up changes: the second delete and the late update find no record; another entity can't edit it.
    rows = [(1, 1, 7, "insert", "A"), (2, 2, 7, "update", "B"), (3, 1, 7, "update", None), (4, 1, 7, "delete", None),
            (5, 1, 7, "delete", None), (6, 1, 7, "update", "C"), (7, 2, 7, "insert", "D"), (8, 2, 7, "delete", None)]
    from sparkledger.sources.counterparties import audit_events
    changes = spark.createDataFrame([(*r, None, None, None, None, None, None) for r in rows + rows[:3]], SCHEMAS["counterparty_changes"])
    got = sorted((r.seq, r.action, r.name, r.applied) for r in audit_events(changes).collect())
    assert got == [(2, "UPDATE_COUNTERPARTY", "B", False), (3, "UPDATE_COUNTERPARTY", None, True), (4, "DELETE", None, True),
                   (6, "UPDATE_COUNTERPARTY", "C", False), (8, "DELETE", "D", True)]


def test_records_are_tied_to_their_accounts(spark, sf0001):
    got = {(r.entity_id, r.area): r for r in jobs.subledger_tie_out(spark, sf0001).collect()}
    parts = {"inventory": (jobs.fifo_stock_valuation, "remaining_value"), "counterparties": (jobs.counterparty_balances, "balance")}
    for area, (job, column) in parts.items():
        want = {r[0]: r[1] for r in job(spark, sf0001).groupBy("entity_id").agg(F.sum(column)).collect()}
        assert {e: r.register for (e, a), r in got.items() if a == area and e in want} == want
    stock = {r[0]: r[1] for r in jobs.trial_balance(spark, sf0001).filter("account_code rlike '^153'").groupBy("entity_id").agg(F.sum("balance")).collect()}
    assert stock and {e: got[e, "inventory"].ledger for e in stock} == stock
    assert all(r.difference == r.ledger - r.register and r.agrees == (r.difference == 0) for r in got.values())
    assert len(got) == 4 * len({e for e, _ in got})
