"""Statements of account for customers and vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import MONEY, SUM_MONEY, total
from sparkledger.operators.windows import running_sums
from sparkledger.session import checkpointed
from sparkledger.sources.counterparties import counterparty_master
from sparkledger.sources.journal import read_journal
from sparkledger.sources.tables import read_table

PARTY = ["entity_id", "counterparty_id"]


def statements(journal: DataFrame, master: DataFrame, codes, start: str, end: str) -> DataFrame:
    """Opening balance, movements and running balance of each counterparty from ``start`` to ``end``, both included.

    The opening balance is row 0 of a statement, and its lines follow from 1.
    Counterparties get one if they have a line in the period or a balance before
    it, live record or not. The running balance is summed by day first, so
    that a busy counterparty isn't left to one task.
    """
    since, until = F.lit(start).cast("timestamp"), F.date_add(F.lit(end).cast("date"), 1)
    net = (F.col("debit") - F.col("credit")).cast(SUM_MONEY)
    lines = checkpointed(journal.filter(
        F.col("account_code").isin(*codes) & F.col("counterparty_id").isNotNull() & (F.col("posted_at") < until)).select(
            *PARTY, "voucher_id", "line_id", "posted_at", "account_code", "debit", "credit", net.alias("amount")))
    in_period = F.col("posted_at") >= since
    opening = lines.groupBy(*PARTY).agg(total(F.when(~in_period, F.col("amount"))).alias("amount"), F.max(in_period).alias("moved"))
    opening = opening.filter("moved or amount != 0").drop("moved").withColumns({"debit": F.lit(0).cast(MONEY), "credit": F.lit(0).cast(MONEY)})
    rows = lines.filter(in_period).unionByName(opening, allowMissingColumns=True).withColumn("row", F.lit(1))
    # An opening row has no time, which sorts before all others.
    day = F.coalesce(F.to_date("posted_at"), F.date_sub(F.lit(start).cast("date"), 1))
    run = running_sums(rows, PARTY, day, ["posted_at", "voucher_id", "line_id"], ["amount", "row"])
    return run.join(master.select(*PARTY, "name"), PARTY, "left").select(
        *PARTY, (F.col("row_run") - 1).cast("int").alias("seq"), "name", "line_id", "posted_at", "account_code", "debit", "credit",
        F.col("amount_run").cast(SUM_MONEY).alias("balance"))


def counterparty_statements(spark: SparkSession, base: str, start: str = "2025-01-01", end: str = "2025-12-31",
                            codes=("120", "121", "320", "321")) -> DataFrame:
    """Statement of account of every customer and vendor over a period."""
    journal = read_journal(spark, base, ("voucher_id", "entity_id", "counterparty_id", "posted_at"), assets=False)
    return statements(journal, counterparty_master(read_table(spark, base, "counterparty_changes")), codes, start, end)
