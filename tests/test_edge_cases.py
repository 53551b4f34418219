"""Worked examples at the edges: late headers, emptied snapshots, large sums and rounding."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from sparkledger.functions.money import percentage
from sparkledger.operators import closing, fifo, posting, vat
from sparkledger.plans import analytics, jobs, reports
from sparkledger.sources import sinks
from sparkledger.sources.journal import build_journal
from sparkledger.sources.tables import SCHEMAS
from sparkledger.streaming import jobs as streams
from sparkledger.streaming.sinks import latest_version, read_batches, write_batch
from tests.helpers import make_docs, make_journal_tables

DAY = datetime(2025, 6, 1)


def journal(spark, rows):
    """Lines given as (entity, account, debit, credit[, posted_at, counterparty])."""
    full = [(i, i, r[0], r[4] if len(r) > 4 else DAY, r[1], D(r[2]), D(r[3]), r[5] if len(r) > 5 else None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, "line_id long, voucher_id long, entity_id long, posted_at timestamp, account_code string, "
                                       "debit decimal(18,2), credit decimal(18,2), counterparty_id long")


@pytest.fixture
def feed(spark, tmp_path):
    """Appends rows, given as dictionaries, to a table of a new folder."""
    base = str(tmp_path / "tables")

    def add(table, *rows):
        names = [f.name for f in spark.createDataFrame([], SCHEMAS[table]).schema]
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")
    return base, add


def head(i):
    return {"voucher_id": i, "entity_id": 1, "posted_at": DAY, "recorded_at": DAY, "source": "simple"}


def line(i, voucher):
    return {"line_id": i, "voucher_id": voucher, "account_code": "100", "debit": D("5.00")}


def test_lines_before_their_header_count_once_it_is_there(spark, feed, tmp_path):
    base, add = feed
    add("ledger_vouchers", head(1))
    add("ledger_lines", line(1, 1), line(2, 2))
    out = [str(tmp_path / x) for x in ("tb", "cash", "ingest")]
    run = lambda: ([r.debit_total for r in streams.stream_trial_balance(spark, base, out[0]).collect()],
                   [r.inflow for r in streams.stream_daily_cash_inflow(spark, base, out[1]).collect()],
                   sorted(r.line_id for r in streams.stream_ledger_ingest(spark, base, out[2]).collect()))
    assert run() == ([D(5)], [D(5)], [1])
    add("ledger_vouchers", head(2))
    add("ledger_lines", line(2, 2))
    assert run() == ([D(10)], [D(10)], [1, 2])
    for i in (3, 4):  # nothing waits any more, and the lines that waited don't come back
        add("ledger_vouchers", head(i))
        assert run() == ([D(10)], [D(10)], [1, 2])
    assert streams.stream_quarantine(spark, out[2]).count() == 0


def test_a_master_stays_empty_after_its_last_delete(spark, feed, tmp_path):
    base, add = feed
    change = lambda seq, op: {"seq": seq, "entity_id": 1, "counterparty_id": 9, "op": op, "name": "A", "kind": "customer", "changed_at": DAY}
    rows = lambda: streams.stream_counterparty_upsert(spark, base, str(tmp_path / "out")).count()
    add("counterparty_changes", change(1, "insert"))
    assert rows() == 1
    add("counterparty_changes", change(2, "delete"))
    assert rows() == 0
    add("counterparty_changes", change(3, "update"))
    assert rows() == 0


def test_percentages_are_rounded_once(spark):
    cases = [("12.34", "100.00", "12.34"), ("1.00", "3.00", "33.33"), ("-1.00", "8.00", "-12.50"), ("123449.99", "1000000.00", "12.34"), ("123450.00", "1000000.00", "12.35"), ("-0.05", "1000.00", "-0.01")]
    rows = spark.createDataFrame([(D(a), D(b)) for a, b, _ in cases], "a decimal(28,2), b decimal(28,2)").select(percentage("a", "b")).collect()
    assert [r[0] for r in rows] == [D(c) for _, _, c in cases]


def test_sums_beyond_a_line_amount_settle_and_close(spark):
    big = "9999999999999999.00"
    j = journal(spark, [(1, "191", big, "0")] * 3 + [(1, "600", "0", big)] * 3)
    assert {r.account_code: r.credit - r.debit for r in vat.vat_settlement(j).collect()} == {"191": 3 * D(big), "190": -3 * D(big)}
    assert {r.account_code: r.debit - r.credit for r in closing.close_income_accounts(j).collect()} == {"600": 3 * D(big), "690": -3 * D(big)}


def test_an_entity_with_only_zero_balances_has_totals(spark):
    rows = reports.balance_sheet_totals(journal(spark, [(4, "100", "5", "0"), (4, "100", "0", "5")])).collect()
    assert [(r.entity_id, r.asset_total, r.balanced) for r in rows] == [(4, D(0), True)]


def test_an_advance_without_action_and_amount_lacks_an_amount(spark):
    names = [f.name for f in spark.createDataFrame([], SCHEMAS["source_docs"]).schema]
    doc = {"doc_id": "a", "entity_id": 1, "kind": "advance", "posted_at": DAY, "received_at": DAY, "amount": D(0)}
    docs = spark.createDataFrame([tuple(doc.get(n) for n in names)], SCHEMAS["source_docs"])
    assert posting.validate_documents(docs, None).first().reason == "non_positive_amount"


def test_receivables_fall_into_their_age_groups(spark):
    day = lambda text: datetime.fromisoformat(text)
    rows = [(1, "120", "1", "0", day("2025-12-01T23:00"), 7), (1, "120", "2", "0", day("2025-11-30"), 7), (1, "121", "4", "0", day("2025-11-01"), 7),
            (1, "120", "8", "0", day("2025-10-31"), 7), (1, "120", "16", "0", day("2025-10-02"), 7), (1, "120", "32", "0", day("2025-10-01"), 7),
            (2, "120", "100", "0", day("2025-09-27"), 8), (2, "120", "50", "0", day("2025-12-21"), 8), (2, "120", "0", "70", day("2025-12-30"), 8),
            (2, "120", "5", "5", DAY, 9), (2, "120", "9", "0", day("2026-01-01"), 9)]
    master = spark.createDataFrame([(1, 7, "Seven")], "entity_id long, counterparty_id long, name string")
    out = analytics.aged_receivables(journal(spark, rows), master, "2025-12-31")
    assert sorted(map(tuple, out.collect())) == [(1, 7, "Seven", D(1), D(6), D(24), D(32), D(63)), (2, 8, None, D(50), D(0), D(0), D(30), D(80))]


def test_account_filters_reach_the_line_scan(spark, data_dir):
    plan = jobs.vat_account_summary(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("account_code"):]
    filters = [x for x in scan.splitlines() if "Filter" in x and "account_code" in x]
    assert filters and "Exchange" not in filters[-1] and plan.rindex("Filter") > plan.index("Exchange")


def test_a_later_asset_sale_waits_for_the_earliest_one(spark):
    docs = make_docs(spark, [
        {"doc_id": "a", "kind": "asset_sale", "asset_id": 1, "amount": D(0), "posted_at": datetime(2024, 1, 1)},
        {"doc_id": "b", "kind": "asset_sale", "asset_id": 1, "amount": D(50), "posted_at": datetime(2024, 1, 2)},
        {"doc_id": "c", "kind": "asset_sale", "asset_id": 2, "amount": D(50), "posted_at": datetime(2024, 1, 2)},
    ])
    assets = spark.createDataFrame([(i, 1, "press", "253", None, D(100), 5, None, "active") for i in (1, 2)], SCHEMAS["fixed_assets"])
    reasons = {r.doc_id: r.reason for r in posting.document_rejects(docs, assets).collect()}
    assert reasons == {"a": "non_positive_amount", "b": "asset_not_available"}


def test_stock_counts_split_purchases_at_the_exact_moment(spark):
    vouchers, lines = make_journal_tables(spark, [
        (1, 1, "2023-12-31T23:59:59", "purchase", [("153", 100, 0)]),
        (2, 1, "2024-01-01T00:00:00", "purchase", [("153.01", 20, 0)]),
        (3, 1, "2024-01-15T10:00:00", "purchase", [("153", 5, 0)]),
        (4, 1, "2024-01-15T10:00:01", "purchase", [("153", 1000, 0)]),
        (5, 2, "2024-01-02T00:00:00", "purchase", [("153", 7, 0)]),
    ])
    count = {"kind": "stock_count", "amount": D(30), "period_start": date(2024, 1, 1)}
    docs = make_docs(spark, [
        {"doc_id": "in", **count}, {"doc_id": "other", "entity_id": 3, **count},
        {"doc_id": "early", **count, "posted_at": datetime(2023, 12, 1)}])
    got = {r.doc_id: (r.opening, r.purchases, r.cogs) for r in posting.periodic_cogs(docs, build_journal(vouchers, lines)).collect()}
    assert got == {"in": (100, 25, 95), "other": (0, 0, -30), "early": (100, 0, 70)}


def test_issues_far_beyond_the_stock_match_only_what_there_is(spark):
    at = datetime(2024, 1, 1)
    moves = [(0, 1, "P", "in", D(5), D(2), at)] + [(i, 1, "P", "out", D(1), None, at) for i in range(1, 201)]
    rows = fifo.fifo_costing(spark.createDataFrame(moves, SCHEMAS["stock_moves"])).collect()
    assert len(rows) == 200
    assert sorted(r.move_id for r in rows if r.matched_qty) == [1, 2, 3, 4, 5]
    assert sum(r.cost for r in rows) == 10 and sum(r.shortfall for r in rows) == 195


def test_a_write_leaves_what_the_folder_held(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for n in (3, 2):
        sinks.write_version(spark.range(n), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"
    assert len(sinks.complete_folders(spark, str(tmp_path))) == 2
    assert spark.read.parquet(sinks.newest_version(spark, str(tmp_path))).count() == 2


def test_a_replayed_batch_counts_once(spark, tmp_path):
    path = str(tmp_path / "log")
    for batch, n in ((0, 3), (1, 2), (1, 2), (2, 0)):
        write_batch(spark.range(n), path, batch)
    assert read_batches(spark, path, "id long").count() == 5
    assert latest_version(spark, path, "id long", 2).count() == 2
    assert latest_version(spark, path, "id long").count() == 0
