"""Books closed year by year."""

import os

from pyspark.sql import functions as F

from sparkledger.plans import reports
from sparkledger.plans.yearly_books import read_yearly_books, yearly_closes
from sparkledger.sources import sinks
from tests.helpers import D, make_journal_tables


def test_profits_are_taxed_alone_and_balances_carried(spark, tmp_path):
    heads, lines = make_journal_tables(spark, [
        (1, 1, "2022-05-01", "sale", [("100", 120, 0), ("600", 0, 100), ("391", 0, 20)]),
        (2, 1, "2024-05-01", "purchase", [("770", 50, 0), ("191", 10, 0), ("100", 0, 60)]),
        (3, 2, "2023-01-01", "simple", [("100", 7, 0), ("500", 0, 7)]),
    ])
    base = str(tmp_path / "tables")
    heads.write.parquet(os.path.join(base, "ledger_vouchers.parquet"))
    lines.write.parquet(os.path.join(base, "ledger_lines.parquet"))
    rows = {(r.entity_id, r.year, r.account_code): r for r in yearly_closes(spark, base, str(tmp_path / "out")).collect()}
    carried = {k: r.carried for k, r in rows.items() if r.carried != 0}
    assert carried == {k: D(v) for k, v in {
        (1, 2022, "100"): 120, (1, 2022, "360"): -42, (1, 2022, "590"): -78,
        (1, 2023, "100"): 120, (1, 2023, "360"): -42, (1, 2023, "590"): -78,
        (1, 2024, "100"): 60, (1, 2024, "360"): -42, (1, 2024, "590"): -78, (1, 2024, "190"): 10, (1, 2024, "591"): 50,
        (2, 2023, "100"): 7, (2, 2023, "500"): -7}.items()}
    sale = rows[1, 2022, "600"]
    assert (sale.opening, sale.movement, sale.vat, sale.closing) == (0, -100, 0, 100)
    assert (1, 2023, "600") in rows and (2, 2024, "100") not in rows and (2, 2022, "100") not in rows
    events = spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "out" / "audit")))
    assert sorted((r.entity_id, r.details[-10:]) for r in events.collect()) == [(1, "2022-12-31"), (1, "2024-12-31")]


def test_the_books_give_what_each_year_carries(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    runs = [sorted(map(tuple, yearly_closes(spark, base, out).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    closes, books = yearly_closes(spark, base, out), read_yearly_books(spark, base, out)
    assert closes.filter("carried != opening + movement + vat + closing").count() == 0
    assert closes.filter("carried != 0 and (account_code in ('191', '391') or account_code like '6%')").count() == 0
    for year in (2023, 2024, 2025):
        want = {(r.entity_id, r.account_code): r.carried for r in closes.filter(F.col("year") == year).collect()}
        found = reports.journal_filter(books, end=f"{year + 1}-01-01").groupBy("entity_id", "account_code").agg(F.sum(F.col("debit") - F.col("credit")).alias("b"))
        found = {(r.entity_id, r.account_code): r.b for r in found.collect()}
        assert want and all(found[k] == v for k, v in want.items())


def test_no_lines_at_all(spark, tmp_path):
    heads, lines = make_journal_tables(spark, [])
    heads.write.parquet(str(tmp_path / "ledger_vouchers.parquet"))
    lines.write.parquet(str(tmp_path / "ledger_lines.parquet"))
    assert yearly_closes(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
