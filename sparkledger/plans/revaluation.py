"""Foreign-currency balances at the closing rate, and the exchange gains and losses they bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.constants import EXCHANGE_GAIN, EXCHANGE_LOSS, REVALUED_ACCOUNTS
from sparkledger.functions.codes import main_code
from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.plans.year_end import as_vouchers
from sparkledger.session import checkpointed, output_dir
from sparkledger.sources import fx, sinks
from sparkledger.sources.journal import as_of_filter, read_journal
from sparkledger.sources.tables import read_table

_HAS_RATE = "fx_rate > 0 and fx_rate != 1"


def foreign_lines(journal: DataFrame) -> DataFrame:
    """Journal lines in a foreign currency on cash, receivables, payables and loans."""
    return journal.filter(main_code("account_code").isin(*REVALUED_ACCOUNTS) & F.col("currency").isin(*fx.CURRENCIES))


def _at_rate(amount: Column, rate: Column) -> Column:
    """An amount times a rate, rounded half-up to cents once.

    The product of two decimals may already be rounded to fit, so whole cents are
    multiplied by whole millionths. Null for a balance of 10^18 or more.
    """
    exact = F.abs(amount * 100).try_cast("decimal(20,0)") * (rate * 1_000_000).cast("decimal(17,0)") + F.lit(500_000)
    cents = ((exact - exact % 1_000_000) / 1_000_000).try_cast("decimal(28,0)")
    return (F.when(amount < 0, -cents).otherwise(cents) * F.lit("0.01").cast("decimal(2,2)")).try_cast(SUM_MONEY)


def revalue(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Balance of each entity, account and currency at its voucher rates and at the closing rate.

    ``rates`` has one row per currency. Lines whose voucher has no usable rate
    (1, or not above 0) are left out. Without a closing rate the last three
    columns are null.
    """
    net = F.col("debit") - F.col("credit")
    balances = lines.filter(_HAS_RATE).groupBy("entity_id", "account_code", "currency").agg(
        total(F.round(net / F.col("fx_rate"), 2)).cast(SUM_MONEY).alias("foreign_balance"), total(net).cast(SUM_MONEY).alias("book_balance"))
    # The rates are as few as the currencies that foreign_lines lets through.
    closing = rates.select("currency", F.col("rate").alias("closing_rate"))
    revalued = _at_rate(F.col("foreign_balance"), F.col("closing_rate"))
    return balances.join(F.broadcast(closing), "currency", "left").select(
        "entity_id", "account_code", "currency", "foreign_balance", "book_balance", "closing_rate",
        revalued.alias("revalued"), (revalued - F.col("book_balance")).cast(SUM_MONEY).alias("difference"))


def revaluation_lines(revalued: DataFrame) -> DataFrame:
    """One balanced voucher per entity: each difference on its account, against gains and losses."""
    gain, loss = (F.greatest(sign * F.col("difference"), F.lit(0)).cast(SUM_MONEY) for sign in (F.lit(1), F.lit(-1)))
    moved = revalued.filter("difference != 0").select(
        "entity_id", "account_code", F.col("currency").alias("line_no"), gain.alias("debit"), loss.alias("credit"))
    zero = F.lit(0).cast(SUM_MONEY)
    sums = moved.groupBy("entity_id").agg(total("debit").cast(SUM_MONEY).alias("gain"), total("credit").cast(SUM_MONEY).alias("loss"))
    results = sums.select("entity_id", F.inline(F.array(
        F.struct(F.lit(EXCHANGE_GAIN).alias("account_code"), F.lit("").alias("line_no"), zero.alias("debit"), F.col("gain").alias("credit")),
        F.struct(F.lit(EXCHANGE_LOSS).alias("account_code"), F.lit("").alias("line_no"), F.col("loss").alias("debit"), zero.alias("credit")))))
    return moved.unionByName(results.filter("debit != credit"))


def fx_revaluation(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """Revalue foreign-currency balances at the last rates known at ``as_of`` and return them.

    Also writes the vouchers that book the differences (``vouchers``), in the
    journal's columns, and the foreign-currency lines without a rate
    (``unrated``), in a folder named for the date.
    """
    root = sinks.sub(output_dir(spark, "fx_revaluation", out_dir, base), as_of)
    lines = checkpointed(foreign_lines(as_of_filter(read_journal(spark, base, assets=False), as_of)).select(
        "line_id", "voucher_id", "entity_id", "posted_at", "account_code", "currency", "fx_rate", "debit", "credit"))
    bulletins = read_table(spark, base, "fx_bulletins").filter(F.col("fetched_at") < F.date_add(F.lit(as_of).cast("date"), 1))
    rows = sinks.write_version(revalue(lines, fx.fx_rates_latest(fx.fx_rates_refresh(bulletins))), sinks.sub(root, "balances"))
    reference = F.format_string("revaluation:%d:%s", "entity_id", F.lit(as_of))
    sinks.write_version(as_vouchers(revaluation_lines(rows), reference, "revaluation", as_of), sinks.sub(root, "vouchers"))
    sinks.write_version(lines.filter(f"not ({_HAS_RATE})").drop("fx_rate"), sinks.sub(root, "unrated"))
    return rows
