"""Queries without a SQL statement, checked against plain-Python versions over the sf0.01 tables."""

import math
import os
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sparkledger.plans import analytics, jobs
from sparkledger.sources import fx
from sparkledger.sources.journal import read_journal
from sparkledger.sources.tables import SCHEMAS

RATE_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _rates_by_hand(rows):
    """USD and EUR buying rates of each well-formed bulletin, parsed with the standard library."""
    out, seen = {}, set()
    for r in rows:
        if r["bulletin_id"] in seen:
            continue
        seen.add(r["bulletin_id"])
        try:
            root = ET.fromstring(r["xml"])
        except ET.ParseError:
            continue
        for c in root.iter("Currency"):
            code = c.get("CurrencyCode")
            text = (c.findtext("ForexBuying") or "").strip()
            if code in ("USD", "EUR") and RATE_TEXT.match(text):
                try:
                    out[(r["bulletin_id"], code)] = (Decimal(text).quantize(Decimal("0.000001")), r["fetched_at"])
                except InvalidOperation:
                    pass
    return out


def test_fx_rates_match_a_standard_parser(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "fx_bulletins.parquet")).to_pylist()
    want = _rates_by_hand(rows)
    got = {(r.bulletin_id, r.currency): (r.rate, r.updated_at) for r in jobs.fx_rates_refresh(spark, sf001).collect()}
    assert got == want
    latest = {}
    for (bid, cur), (rate, at) in want.items():
        if cur not in latest or (at, bid) > latest[cur][0]:
            latest[cur] = ((at, bid), rate)
    assert {r.currency: r.rate for r in jobs.fx_rates_latest(spark, sf001).collect()} == {
        c: v[1] for c, v in latest.items()}


def test_malformed_and_comma_bulletins_give_nothing(spark):
    # Made-up bulletins: one well formed, one truncated, one with a comma decimal.
    xml_ok = '<T><Currency CurrencyCode="USD"><ForexBuying>32.5</ForexBuying></Currency></T>'
    xml_cut = '<T><Currency CurrencyCode="EUR"><ForexBuying>35.1</Forex'
    xml_comma = '<T><Currency CurrencyCode="EUR"><ForexBuying>35,1</ForexBuying></Currency></T>'
    t = datetime(2024, 1, 1)
    b = spark.createDataFrame([(1, t, xml_ok), (2, t, xml_cut), (3, t, xml_comma), (1, t, xml_ok)], SCHEMAS["fx_bulletins"])
    assert [(r.bulletin_id, r.currency, r.rate) for r in fx.fx_rates_refresh(b).collect()] == [
        (1, "USD", Decimal("32.500000"))]


def test_approx_counterparty_reach_within_five_percent(spark, sf001):
    v = spark.read.parquet(os.path.join(sf001, "ledger_vouchers.parquet"))
    exact = {(r.entity_id, r.year): r.n for r in v.groupBy("entity_id", F.year("posted_at").alias("year")).agg(
        F.countDistinct("counterparty_id").alias("n")).collect()}
    got = {(r.entity_id, r.year): r.counterparties for r in jobs.approx_counterparty_reach(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_are_amounts_near_the_exact_rank(spark, sf001):
    j = read_journal(spark, sf001)
    amounts = defaultdict(list)
    for r in j.select("entity_id", F.greatest("debit", "credit").alias("a")).filter("a > 0").collect():
        amounts[r.entity_id].append(float(r.a))
    got = analytics.approx_amount_quantiles(j).collect()
    assert {r.entity_id for r in got} == set(amounts)
    for r in got:
        xs = sorted(amounts[r.entity_id])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            target = math.ceil(q * n)
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_a_busy_account_gives_the_same_ledger_hour_by_hour(spark, data_dir, monkeypatch):
    from sparkledger.plans import jobs, reports
    base = f"{data_dir}/sf0.001"
    whole = sorted(map(tuple, jobs.account_ledger(spark, base).collect()))
    monkeypatch.setattr(reports, "ACCOUNT_LINES", 10)
    assert sorted(map(tuple, jobs.account_ledger(spark, base).collect())) == whole
