"""Exchange rates that were entered on vouchers, against those of the central bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import RATE, in_proportion, percentage, total, zero_if_null
from sparkledger.session import bounded_broadcast, checkpointed, spread
from sparkledger.sources import fx
from sparkledger.sources.journal import clean_lines
from sparkledger.sources.tables import read_table
from sparkledger.streaming.jobs import stream_fx_rates


def checked_rates(vouchers: DataFrame, lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Every foreign-currency voucher with its own rate, the bank's at that time and what the gap means for the amount.

    Vouchers find their rate by currency and day, so no task has to put all
    vouchers of a currency in order. A rate of 1, or none above 0, counts as not entered.
    """
    in_force = checkpointed(fx.rates_in_force(rates))
    last_day = in_force.agg(F.max("day")).first()[0]
    foreign = vouchers.withColumn("currency", F.upper(F.trim("currency"))).filter(F.col("currency").isin(*fx.CURRENCIES)).select(
        "voucher_id", "entity_id", "posted_at", "currency", F.when(F.expr("fx_rate > 0 and fx_rate != 1"), F.col("fx_rate")).alias("entered_rate"))
    foreign = foreign.withColumn("day", F.least(F.to_date("posted_at"), F.lit(last_day).cast("date")))
    valid = (F.col("posted_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("posted_at") < F.col("until")))
    spans = in_force.select(F.col("currency").alias("of_currency"), F.col("day").alias("on_day"), "since", "until", F.col("rate").cast(RATE).alias("bank_rate"))
    rated = foreign.join(bounded_broadcast(spans), (F.col("currency") == F.col("of_currency")) & (F.col("day") == F.col("on_day")) & valid, "left")
    wanted = spread(clean_lines(lines).select("line_id", "voucher_id", "debit"), lines.count(), "voucher_id").join(foreign.select("voucher_id"), "voucher_id", "left_semi")
    unique = wanted.distinct()
    booked = rated.join(unique.groupBy("voucher_id").agg(total("debit").alias("booked")), "voucher_id", "left")
    entered, bank, amount = F.col("entered_rate"), F.col("bank_rate"), zero_if_null("booked", "decimal(28,2)")
    both = entered.isNotNull() & bank.isNotNull()
    return booked.select(
        "voucher_id", "entity_id", "currency", "entered_rate", "bank_rate", amount.alias("booked"),
        F.when(both, percentage(entered - bank, bank)).alias("deviation"),
        F.when(both, in_proportion(amount, entered - bank, entered)).alias("effect"))


def fx_rate_check(spark: SparkSession, base: str, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check vouchers against the rates in a folder of bulletin files, of which a later run reads only new ones."""
    rates, _ = stream_fx_rates(spark, folder, out_dir)
    return checked_rates(read_table(spark, base, "ledger_vouchers"), read_table(spark, base, "ledger_lines"), rates)
