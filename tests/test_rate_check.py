"""Bulletin files, and vouchers checked against their rates."""

import os
from datetime import datetime
from decimal import ROUND_HALF_UP, localcontext

from pyspark.sql import functions as F

from sparkledger.functions.money import in_proportion
from sparkledger.plans import jobs
from sparkledger.plans.rate_check import checked_rates, fx_rate_check
from sparkledger.sources import fx
from sparkledger.sources.tables import read_table
from sparkledger.streaming.jobs import stream_fx_rates
from tests.helpers import D, make_journal_tables

RATES = "bulletin_id long, currency string, rate decimal(18,6), updated_at timestamp"


def _write(bulletins, folder):
    bulletins.write.mode("append").partitionBy("bulletin_id", "fetched_at").text(folder)


def test_files_give_the_rates_of_the_table_and_broken_ones_are_listed(spark, data_dir, tmp_path):
    base, folder, out = os.path.join(data_dir, "sf0.01"), str(tmp_path / "files"), str(tmp_path / "out")
    bulletins = read_table(spark, base, "fx_bulletins").dropDuplicates(["bulletin_id"]).select("xml", "bulletin_id", "fetched_at").cache()
    want, broken = {tuple(r) for r in jobs.fx_rates_refresh(spark, base, out_dir=str(tmp_path / "table")).collect()}, fx.broken_bulletins(bulletins).count()
    assert broken > 0
    for part in (0, 1):
        _write(bulletins.filter(F.col("bulletin_id") % 2 == part), folder)
        rates, unreadable = stream_fx_rates(spark, folder, out, max_files=5)
    assert {tuple(r) for r in rates.collect()} == want
    assert unreadable.count() == broken


def _check(spark, vouchers, rates):
    """Vouchers are (id, posted_at, currency, fx_rate, debit)."""
    heads, lines = make_journal_tables(spark, [(i, 1, at, "sale", [("100", debit, 0)]) for i, at, _, _, debit in vouchers])
    entered = spark.createDataFrame([(i, c, r and D(r)) for i, _, c, r, _ in vouchers], "voucher_id long, currency string, fx_rate decimal(18,6)")
    found = checked_rates(heads.drop("currency", "fx_rate").join(entered, "voucher_id"), lines.union(lines), spark.createDataFrame(rates, RATES))
    return {r.voucher_id: (r.bank_rate, r.deviation, r.effect) for r in found.collect()}


def test_the_latest_rate_before_a_voucher_counts(spark):
    at = datetime.fromisoformat
    rates = [(1, "USD", D(29), at("2024-01-01 09:00:00")), (2, "USD", D(30), at("2024-01-05 12:00:00")), (3, "USD", D(31), at("2024-01-05 12:00:00")),
             (4, "USD", D(0), at("2024-01-06 12:00:00")), (5, "EUR", D(40), at("2024-02-01 12:00:00"))]
    got = _check(spark, [
        (1, "2024-01-01 08:59:59", "USD", 33, 10), (2, "2024-01-03", " usd ", 29, 10), (3, "2024-01-05 11:59:59", "USD", 33, 3300),
        (4, "2024-01-05 12:00:00", "USD", 31, 5), (5, "2025-06-01", "USD", 1, 5), (6, "2025-06-01", "EUR", 50, 100), (7, "2024-01-09", "GBP", 30, 1)], rates)
    assert got == {1: (None, None, None), 2: (D(29), D(0), D(0)), 3: (D(29), D("13.79"), D(400)), 4: (D(31), D(0), D(0)),
                   5: (D(31), None, None), 6: (D(40), D(25), D(20))}


def test_without_any_rate_all_vouchers_stay(spark):
    assert _check(spark, [(1, "2024-01-01", "EUR", 33, 10)], []) == {1: (None, None, None)}


def test_proportions_are_exact_for_long_amounts(spark):
    cases = [("0.05", "-1.000000", "2.000000"), ("12345678901234567890123456.78", "0.000001", "35.123457"), ("99999999999999.99", "999999999999.000000", "999999999999.999999"),
             ("-100.00", "3.000000", "33.000000"), ("0.00", "1.000000", "3.000000")]
    frame = spark.createDataFrame([tuple(map(D, c)) for c in cases], "a decimal(28,2), p decimal(19,6), w decimal(18,6)")
    with localcontext(prec=80):
        want = [(D(a) * D(p) / D(w)).quantize(D("0.01"), ROUND_HALF_UP) for a, p, w in cases]
    assert [r[0] for r in frame.select(in_proportion("a", "p", "w")).collect()] == want


def test_check_equals_a_plain_search_for_each_voucher(spark, data_dir, tmp_path):
    base, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "files")
    _write(read_table(spark, base, "fx_bulletins").dropDuplicates(["bulletin_id"]).select("xml", "bulletin_id", "fetched_at"), folder)
    rates = jobs.fx_rates_refresh(spark, base, out_dir=str(tmp_path / "table")).filter("rate > 0").collect()
    heads = {r.voucher_id: r for r in read_table(spark, base, "ledger_vouchers").collect()}
    found = fx_rate_check(spark, base, folder, str(tmp_path / "out")).collect()
    assert len(found) == sum((h.currency or "").strip().upper() in ("USD", "EUR") for h in heads.values())
    for r in found:
        known = [x for x in rates if x.currency == r.currency and x.updated_at <= heads[r.voucher_id].posted_at]
        assert r.bank_rate == (max(known, key=lambda x: (x.updated_at, x.bulletin_id)).rate if known else None)
