"""Books kept year by year: each year opens with what the last one carried, and is closed at its end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.operators import closing, vat
from sparkledger.plans.year_end import ACCOUNT, VOUCHER_SCHEMA, as_vouchers
from sparkledger.session import checkpointed, output_dir
from sparkledger.sources import sinks
from sparkledger.sources.journal import LEDGER_COLUMNS, read_journal

PARTS = ("opening", "movement", "vat", "closing")
SCHEMA = "entity_id long, year int, account_code string, " + ", ".join(f"{part} {SUM_MONEY}" for part in (*PARTS, "carried"))


def _as_journal(amounts: DataFrame, year: int) -> DataFrame:
    """Amounts of accounts as lines of the year's last day."""
    day = F.lit(f"{year}-12-31").cast("timestamp")
    return amounts.select(*ACCOUNT, day.alias("posted_at"), F.col("amount").alias("debit"), F.lit(0).cast(SUM_MONEY).alias("credit"))


def _amounts(lines: DataFrame, part: str) -> DataFrame:
    return lines.groupBy(*ACCOUNT).agg(total(F.col("debit") - F.col("credit")).alias("amount")).withColumn("part", F.lit(part))


def close_year(amounts: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Settle VAT and close the period over the accounts' amounts: the balances of the year, and its new vouchers.

    ``amounts`` has the parts ``opening`` and ``movement``, one row per account at most for each.
    """
    lines = _as_journal(amounts, year)
    settled = checkpointed(vat.vat_settlement(lines).drop("last_posted").withColumn("stage", F.lit("vat")))
    # A settlement line has an account of its own, and its amounts are debits and credits already.
    after_vat = lines.unionByName(settled.drop("stage").withColumn("posted_at", F.lit(f"{year}-12-31").cast("timestamp")))
    closed = checkpointed(closing.period_close(after_vat, f"{year}-12-31"))
    parts = [amounts.select(*ACCOUNT, "amount", "part"), _amounts(settled, "vat"), _amounts(closed, "closing")]
    balances = reduce(DataFrame.unionByName, parts).groupBy(*ACCOUNT).agg(
        *[total(F.when(F.col("part") == part, F.col("amount"))).alias(part) for part in PARTS], total("amount").alias("carried"))
    vouchers = as_vouchers(settled.unionByName(closed), F.format_string("books:%d:%d:%s", "entity_id", F.lit(year), "stage"),
                           F.when(F.col("stage") == "vat", "vat").otherwise("closing"), f"{year}-12-31")
    return checkpointed(balances.withColumn("year", F.lit(year))), vouchers


def yearly_closes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every account's balance at the start and end of each year of its entity's books, and what changed it.

    The journal is summed once by account and year; the years then follow one
    after the other over these sums. Also writes the settlement and closing
    ``vouchers`` of all years, which ``read_yearly_books`` adds to the journal, and an
    ``audit`` event for each close. Both are worked out from the tables and take
    the place of earlier versions, so a rerun adds nothing.
    """
    root = output_dir(spark, "yearly_closes", out_dir, base)
    journal = read_journal(spark, base, ("voucher_id", "entity_id", "posted_at"), assets=False)
    moved = checkpointed(journal.groupBy(*ACCOUNT, F.year("posted_at").alias("year")).agg(
        total(F.col("debit") - F.col("credit")).alias("amount")).withColumn("part", F.lit("movement")))
    last_years = checkpointed(moved.groupBy("entity_id").agg(F.max("year").alias("last_year")))
    first, last = moved.agg(F.min("year"), F.max("year")).first()
    balances, vouchers = [], []
    for year in range(first, last + 1) if first is not None else ():
        amounts = moved.filter(F.col("year") == year).select(*ACCOUNT, "amount", "part")
        if balances:
            carried = balances[-1].select(*ACCOUNT, F.col("carried").alias("amount"), F.lit("opening").alias("part"))
            amounts = amounts.unionByName(carried.join(last_years.filter(F.col("last_year") >= year), "entity_id", "left_semi"))
        of_year, new = close_year(checkpointed(amounts), year)
        balances.append(of_year)
        vouchers.append(new)
    written = sinks.write_version(reduce(DataFrame.unionByName, vouchers, spark.createDataFrame([], VOUCHER_SCHEMA).select(*LEDGER_COLUMNS)), sinks.sub(root, "vouchers"))
    events = written.filter("source = 'closing'").select("entity_id", "posted_at").distinct().select(
        "entity_id", F.lit("CLOSE_PERIOD").alias("action"), F.concat(F.lit("closed period ending "), F.to_date("posted_at").cast("string")).alias("details"),
        F.col("posted_at").alias("logged_at"))
    sinks.write_version(events, sinks.sub(root, "audit"))
    columns = spark.createDataFrame([], SCHEMA)
    return reduce(DataFrame.unionByName, balances, columns)


def read_yearly_books(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """The journal with the vouchers of all yearly closes."""
    vouchers = spark.read.schema(VOUCHER_SCHEMA).parquet(sinks.newest_version(spark, sinks.sub(out_dir, "vouchers")))
    columns = ["line_id", "voucher_id", "entity_id", "posted_at", "source", "account_code", "debit", "credit"]
    return read_journal(spark, base, assets=False).select(columns).unionByName(vouchers.select(columns))
