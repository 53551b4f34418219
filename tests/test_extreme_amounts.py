"""One odd amount must not keep a job from its other rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkledger.operators import fifo, posting, vat
from sparkledger.plans import jobs, revaluation
from sparkledger.sources import sinks
from sparkledger.sources.journal import build_journal
from sparkledger.sources.tables import SCHEMAS
from tests.helpers import D, make_docs, make_journal_tables


def test_amounts_too_large_for_a_line_are_rejected_and_the_rest_is_posted(spark):
    huge = D("9000000000000000")
    docs = make_docs(spark, [
        {"doc_id": "security", "kind": "security_buy", "quantity": 10 ** 10, "price": D(10) ** 10},
        {"doc_id": "security2", "kind": "security_sell", "quantity": 10 ** 17, "price": D(10) ** 13},
        {"doc_id": "sale", "kind": "sale", "net": huge, "vat_rate": 20},
        {"doc_id": "currency", "kind": "simple", "debit": D(10) ** 15, "credit": D(10) ** 15, "fx_rate": D(35), "debit_account": "100", "credit_account": "600"},
        {"doc_id": "fine", "kind": "sale", "net": D(100), "cost": D(151)},
        {"doc_id": "large", "kind": "sale", "net": huge, "vat_rate": 0},
    ])
    assets = spark.createDataFrame([], SCHEMAS["fixed_assets"])
    assert {r.doc_id: r.reason for r in posting.document_rejects(docs, assets).collect()} == dict.fromkeys(
        ["security", "security2", "sale", "currency"], "amount_too_large")
    heads, lines = make_journal_tables(spark, [])
    posted, _ = posting.post_documents(docs, assets, posting.posting_journal(build_journal(heads, lines)))
    assert {r.doc_id: r.d for r in posted.groupBy("doc_id").agg(F.sum("debit").alias("d")).collect()} == {"fine": 271, "large": huge}


def test_vat_sides_that_nearly_cancel_have_no_share(spark):
    j = build_journal(*make_journal_tables(spark, [
        (1, 1, "2025-01-01", "vat", [("191", D("100000.00"), 0), ("391", D("99999.99"), 0)]),
        (2, 2, "2026-05-01", "vat", [("191", 30, 0), ("391", 0, 10)])]))
    got = {r.entity_id: (r.gap, r.input_share, r.status) for r in vat.vat_position(j).collect()}
    assert got == {1: (D("199999.99"), None, "carried_forward"), 2: (20, 75, "carried_forward")}


def test_settlement_covers_all_lines_and_is_dated_by_the_last(spark, tmp_path):
    heads, lines = make_journal_tables(spark, [(1, 1, "2025-01-01", "vat", [("191", 5, 0)]), (2, 1, "2026-05-01T10:00:00", "vat", [("391", 0, 9)])])
    heads.write.parquet(str(tmp_path / "t" / "ledger_vouchers.parquet"))
    lines.write.parquet(str(tmp_path / "t" / "ledger_lines.parquet"))
    run = lambda **k: {r.account_code: r.debit - r.credit for r in jobs.vat_settlement(spark, str(tmp_path / "t"), out_dir=str(tmp_path / "o"), **k).collect()}
    assert run() == {"391": 9, "191": -5, "360": -4}
    written = spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "o" / "all")))
    assert {r.posted_at for r in written.collect()} == {datetime(2026, 5, 1)}
    assert run(as_of="2025-12-31") == {"191": -5, "190": 5}


@pytest.mark.parametrize("balance, rate, want", [("292.45", "35.123457", "10271.85"), ("-292.45", "35.123457", "-10271.85"), ("0.01", "0.5", "0.01"), ("-0.01", "0.5", "-0.01")])
def test_revalued_balances_are_rounded_once(spark, balance, rate, want):
    row = spark.sql(f"select cast({balance} as decimal(28,2)) b, cast({rate} as decimal(18,6)) r").select(revaluation._at_rate(F.col("b"), F.col("r")))
    assert row.first()[0] == D(want)


def test_stock_at_very_high_unit_prices(spark):
    at = lambda day: datetime(2025, 1, day)
    moves = spark.createDataFrame([
        (1, 1, "A", "in", D(3), D("2000000000000.5"), at(1)), (2, 1, "A", "out", D(2), None, at(2)),
        (3, 2, "B", "in", D(10), D(5), at(1)), (4, 2, "B", "out", D(4), None, at(2))], SCHEMAS["stock_moves"])
    assert {r.move_id: r.cost for r in fifo.fifo_costing(moves).collect()} == {2: D("4000000000001"), 4: 20}
    assert {r.product: r.remaining_value for r in fifo.fifo_stock_valuation(moves).collect()} == {"A": D("2000000000000.5"), "B": 30}


def test_each_depreciation_date_posts_one_more_year(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "runs")
    years = lambda rows: {r.asset_id: r.year_no for r in rows.select("asset_id", "year_no").distinct().collect()}
    first = years(jobs.depreciation_run(spark, base, out_dir=out))
    following = years(jobs.depreciation_next_charge(spark, base, posted_dir=out))
    assert following and all(following[a] == first[a] + 1 for a in following if a in first)
    assert years(jobs.depreciation_run(spark, base, out_dir=out)) == first
    assert years(jobs.depreciation_run(spark, base, out_dir=out, as_of="2026-12-31")) == following


def test_sales_below_cost_are_flagged(spark, data_dir, tmp_path):
    jobs.post_sale(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path))
    flagged = spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "warnings")))
    assert flagged.count() > 0 and flagged.filter("cost <= 1.5 * net").count() == 0
