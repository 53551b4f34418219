"""VAT position, settlement and the cleared check, from journal balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.money import SUM_MONEY, percentage, total
from sparkledger.operators.legs import expand_legs, leg, legs, signed_leg


def _vat_sides(journal: DataFrame) -> DataFrame:
    net = F.col("debit") - F.col("credit")
    code = F.col("account_code")
    return journal.groupBy("entity_id").agg(
        total(F.when(code == "191", net)).alias("input_vat"),
        total(F.when(code == "391", -net)).alias("output_vat"),
        F.max("posted_at").alias("last_posted"),
    )


def vat_position(journal: DataFrame) -> DataFrame:
    """Input and output VAT, the gap, each side's share and carried_forward or payable.

    Where the two sides nearly cancel, a share can have too many digits for its column; it is null then.
    """
    v = _vat_sides(journal)
    s = F.col("input_vat") + F.col("output_vat")

    def share(x):
        return F.when(s != 0, percentage(x, s)).try_cast("decimal(10,2)")

    return v.select(
        "entity_id", "input_vat", "output_vat",
        F.abs(F.col("input_vat") - F.col("output_vat")).cast(SUM_MONEY).alias("gap"),
        share("input_vat").alias("input_share"), share("output_vat").alias("output_share"),
        F.when(F.col("input_vat") > F.col("output_vat"), "carried_forward").otherwise("payable").alias("status"),
    )


def vat_cleared_check(journal: DataFrame) -> DataFrame:
    """Cleared when Dr − Cr over 191 and 391 together is below 0.01; both_zero when each is 0."""
    net = F.col("debit") - F.col("credit")
    code = F.col("account_code")
    v = journal.groupBy("entity_id").agg(
        total(F.when(code.isin("191", "391"), net)).alias("net"),
        total(F.when(code == "191", net)).alias("b191"),
        total(F.when(code == "391", net)).alias("b391"),
    )
    return v.select("entity_id", "net", (F.abs("net") < F.lit(0.01)).alias("cleared"),
                    ((F.col("b191") == 0) & (F.col("b391") == 0)).alias("both_zero"))


def vat_settlement(journal: DataFrame) -> DataFrame:
    """Offset output against input VAT; the gap goes to 190 (carried forward) or 360 (payable).

    Negative amounts post on the other side; zero lines are dropped, so a
    second run over the journal plus these lines posts nothing. ``last_posted`` is
    the time of the entity's latest line.
    """
    v = _vat_sides(journal)
    i, o = F.col("input_vat"), F.col("output_vat")
    arr = legs(
        leg(1, "391", "D", o),
        leg(1, "191", "C", i),
        leg(1, "190", "D", F.when(i > o, i - o).otherwise(F.lit(0))),
        leg(1, "360", "C", F.when(o > i, o - i).otherwise(F.lit(0))),
    )
    out = expand_legs(v.withColumn("legs", arr), "legs", ["entity_id", "last_posted"], SUM_MONEY)
    return out.select("entity_id", "account_code", "debit", "credit", "last_posted")


def monthly_vat_returns(journal: DataFrame) -> DataFrame:
    """VAT due or carried forward at each month end, for all months between an entity's first and last VAT line.

    What is carried out of a month is max(0, carried in + input - output). Over a run
    of months this is the running total less its lowest point so far, or less 0
    if it never fell below, so windows give it without going month by month.
    """
    code, net = F.col("account_code"), F.col("debit") - F.col("credit")
    months = journal.filter(code.isin("190", "191", "391")).groupBy("entity_id", F.trunc("posted_at", "month").cast("date").alias("first")).agg(
        total(F.when(code == "191", net)).alias("input_vat"), total(F.when(code == "391", -net)).alias("output_vat"),
        total(F.when(code == "190", net)).alias("added"))
    next_month = F.lead("first").over(Window.partitionBy("entity_id").orderBy("first"))
    until = F.coalesce(F.add_months(next_month, -1), F.col("first"))
    amounts = ("input_vat", "output_vat", "added")
    every = months.withColumn("until", until).withColumn("month", F.explode(F.expr("sequence(first, until, interval 1 month)"))).select(
        "entity_id", "month", *[F.when(F.col("month") == F.col("first"), F.col(c)).otherwise(0).cast(SUM_MONEY).alias(c) for c in amounts])
    by_month = Window.partitionBy("entity_id").orderBy("month")
    summed = every.withColumn("running", F.sum(F.col("added") + F.col("input_vat") - F.col("output_vat")).over(by_month))
    carried = summed.withColumn("carried_out", (F.col("running") - F.least(F.lit(0), F.min("running").over(by_month))).cast(SUM_MONEY))
    carried = carried.withColumn("carried_in", (F.coalesce(F.lag("carried_out").over(by_month), F.lit(0)) + F.col("added")).cast(SUM_MONEY))
    due = F.col("output_vat") - F.col("input_vat") - F.col("carried_in")
    return carried.select("entity_id", "month", "input_vat", "output_vat", "carried_in", F.greatest(due, F.lit(0)).cast(SUM_MONEY).alias("payable"), "carried_out")


def monthly_settlement_lines(returns: DataFrame) -> DataFrame:
    """One balanced voucher for each return with VAT to settle, dated the month's last day; it clears 191 and 391."""
    arr = legs(
        leg(1, "391", "D", F.col("output_vat")),
        leg(1, "191", "C", F.col("input_vat")),
        signed_leg(1, "190", F.col("carried_out") - F.col("carried_in")),
        signed_leg(1, "360", -F.col("payable")),
    )
    dated = returns.select("entity_id", F.last_day("month").cast("timestamp").alias("posted_at"), arr.alias("legs"))
    return expand_legs(dated, "legs", ["entity_id", "posted_at"], SUM_MONEY).drop("step")
