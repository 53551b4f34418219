"""Foreign-currency balances at the closing rate."""

from datetime import datetime

from pyspark.sql import functions as F

from sparkledger.plans import revaluation
from sparkledger.sources import sinks
from sparkledger.sources.tables import SCHEMAS
from tests.helpers import D, make_journal_tables


def test_balances_are_revalued_and_the_difference_is_booked(spark, tmp_path):
    # Made-up vouchers: (id, currency, rate, legs).
    cases = [
        (1, " usd ", 30, [("102", 300, 0), ("600", 0, 300)]), (2, "USD", 40, [("102.0", 0, 100), ("320", 0, 100)]),
        (3, "EUR", 35, [("120", 350, 0)]), (4, "USD", None, [("102", 77, 0)]), (5, None, None, [("102", 5, 0)]),
        (6, "USD", 30, [("102", 900, 0)]),
    ]
    heads, lines = make_journal_tables(spark, [
        (i, 1, "2026-01-01" if i == 6 else "2025-12-31T23:00:00", "simple", legs) for i, _, _, legs in cases])
    given = spark.createDataFrame([(i, c, None if r is None else D(r)) for i, c, r, _ in cases], "voucher_id long, currency string, fx_rate decimal(18,6)")
    heads = heads.drop("currency", "fx_rate").join(given, "voucher_id").select(*heads.columns)
    bulletin = '<R><Currency CurrencyCode="USD"><ForexBuying>{}</ForexBuying></Currency></R>'
    rates = spark.createDataFrame([
        (1, datetime(2025, 12, 30), bulletin.format("41.5")), (2, datetime(2025, 12, 31, 15), bulletin.format("42.0")),
        (3, datetime(2026, 1, 1), bulletin.format("99"))], SCHEMAS["fx_bulletins"])
    for name, table in {"ledger_vouchers": heads, "ledger_lines": lines, "fx_bulletins": rates}.items():
        table.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))

    rows = revaluation.fx_revaluation(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "out")).collect()
    assert {(r.account_code, r.currency): tuple(r)[3:] for r in rows} == {
        ("102", "USD"): (D("7.50"), 200, 42, 315, 115),
        ("320", "USD"): (D("-2.50"), -100, 42, -105, -5),
        ("120", "EUR"): (10, 350, None, None, None),
    }
    newest = lambda name: spark.read.parquet(sinks.newest_version(spark, str(tmp_path / "out" / "2025-12-31" / name)))
    booked = newest("vouchers")
    assert {(r.account_code, r.debit, r.credit) for r in booked.collect()} == {("102", 115, 0), ("320", 0, 5), ("646", 0, 115), ("656", 5, 0)}
    assert booked.agg(F.countDistinct("voucher_id"), F.countDistinct("line_id")).first()[:] == (1, 4)
    assert [r.voucher_id for r in newest("unrated").collect()] == [4]
