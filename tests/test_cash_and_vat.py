"""Worked examples of the cash flow statement, VAT returns and statements of account."""

import datetime
import os

from pyspark.sql import functions as F

from sparkledger.operators import vat
from sparkledger.plans import jobs
from sparkledger.plans.cash_flow import cash_flows
from sparkledger.plans.statements import statements
from sparkledger.sources import sinks
from sparkledger.sources.journal import build_journal, read_journal
from tests.helpers import D, make_journal_tables


def _journal(spark, vouchers):
    return build_journal(*make_journal_tables(spark, vouchers))


def test_a_loan_and_a_machine(spark):
    j = _journal(spark, [
        (1, 1, "2023-12-30", "opening", [("100", 50, 0), ("500", 0, 50)]),
        (2, 1, "2024-02-01", "simple", [("102.1", 100, 0), ("300", 0, 100)]),
        (3, 1, "2024-03-01", "simple", [("253", 60, 0), ("100", 0, 60)]),
        (4, 1, "2024-03-02", "sale", [("100", 12, 0), ("600", 0, 10), ("391", 0, 2)]),
        (5, 1, "2024-03-03", "simple", [("100", 5, 0), ("NaN", 0, 4)]),       # one short
        (6, 1, "2025-01-01", "sale", [("120", 9, 0), ("600", 0, 9)]),         # moves no cash
    ])
    rows = [tuple(r) for r in cash_flows(j).orderBy("year").collect()]
    zero = D("0.00")
    assert rows == [(1, 2023, zero, D(50), zero, zero, zero, zero, D(50)),
                    (1, 2024, D(50), zero, D(16), D(-60), D(100), D(1), D(107))]


def test_vat_is_carried_until_it_is_used_up(spark):
    j = _journal(spark, [
        (1, 1, "2024-01-10", "purchase", [("191", 100, 0), ("391", 0, 60), ("320", 0, 40)]),
        (2, 1, "2024-03-10", "sale", [("191", 10, 0), ("391", 0, 80), ("120", 70, 0)]),
        (3, 1, "2024-04-10", "sale", [("391", 5, 0), ("190", 7, 0), ("120", 0, 12)]),
    ])
    returns = vat.monthly_vat_returns(j)
    rows = [tuple(r)[1:] for r in returns.orderBy("month").collect()]
    day, zero = datetime.date, D("0.00")
    assert rows == [(day(2024, 1, 1), D(100), D(60), zero, zero, D(40)), (day(2024, 2, 1), zero, zero, D(40), zero, D(40)),
                    (day(2024, 3, 1), D(10), D(80), D(40), D(30), zero), (day(2024, 4, 1), zero, D(-5), D(7), zero, D(12))]


def test_settlement_vouchers_balance_and_clear_vat_at_every_month_end(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    for _ in range(2):
        returns = jobs.monthly_vat_returns(spark, base, out_dir=str(tmp_path))
    vouchers = spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "vouchers")))
    assert vouchers.groupBy("voucher_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("gap")).filter("gap != 0").count() == 0
    assert vouchers.groupBy("entity_id", "posted_at").agg(F.countDistinct("voucher_id").alias("n")).filter("n != 1").count() == 0
    columns = ["entity_id", "account_code", "posted_at", "debit", "credit"]
    books = read_journal(spark, base).select(columns).unionByName(vouchers.select(columns)).filter("account_code in ('190', '191', '391')")
    left = {(r.entity_id, r.month, r.account_code): r.moved for r in books.groupBy("entity_id", F.trunc("posted_at", "month").alias("month"), "account_code").agg(
        F.sum(F.col("debit") - F.col("credit")).alias("moved")).collect()}
    assert left and all(moved == 0 for (_, _, code), moved in left.items() if code != "190")
    for r in returns.collect():
        assert sum(v for (e, m, c), v in left.items() if e == r.entity_id and m <= r.month and c == "190") == r.carried_out
    position = {r.entity_id: (r.input_vat, r.output_vat) for r in jobs.vat_position(spark, base).collect()}
    sums = returns.groupBy("entity_id").agg(F.sum("input_vat"), F.sum("output_vat")).collect()
    assert all(position[r[0]] == (r[1], r[2]) for r in sums)


def test_statements_open_with_the_balance_before_the_period(spark):
    heads, lines = make_journal_tables(spark, [
        (1, 1, "2024-12-31 23:00:00", "sale", [("120", 10, 0)]),
        (2, 1, "2025-03-01", "sale", [("120", 5, 0), ("600", 0, 5)]),
        (3, 1, "2025-03-01", "simple", [("120", 0, 12)]),
        (4, 1, "2025-12-31 23:00:00", "simple", [("320", 0, 1)]),
        (5, 1, "2026-01-01", "sale", [("120", 99, 0)]),
        (6, 2, "2024-05-01", "sale", [("120", 4, 0)]),          # a balance, but no movement
        (7, 3, "2024-05-01", "sale", [("120", 4, 0), ("121", 0, 4)]),  # neither
    ])
    heads = heads.withColumn("counterparty_id", F.col("entity_id") * 10)
    master = spark.createDataFrame([(1, 10, "Ada")], "entity_id long, counterparty_id long, name string")
    found = statements(build_journal(heads, lines), master, ["120", "121", "320"], "2025-01-01", "2025-12-31")
    rows = [(r.entity_id, r.seq, r.name, r.account_code, r.balance) for r in found.orderBy("entity_id", "seq").collect()]
    assert rows == [(1, 0, "Ada", None, D(10)), (1, 1, "Ada", "120", D(15)), (1, 2, "Ada", "120", D(3)), (1, 3, "Ada", "320", D(2)), (2, 0, None, None, D(4))]
