"""Cash flow statement: what changed each year's cash and bank balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.constants import CASH_ACCOUNTS, FINANCING_PREFIXES, INVESTING_PREFIXES
from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.sources.journal import read_journal

FLOWS = ("operating", "investing", "financing")


def cash_flows(journal: DataFrame) -> DataFrame:
    """Opening and closing cash of each entity and year, and the flows between them.

    A voucher that moves cash explains it by its other lines. Opening vouchers
    bring balances in, so they have a column of their own. ``unexplained`` is what
    vouchers that don't balance leave over. A first aggregate leaves one row per
    voucher and keeps the journal's partitioning by voucher.
    """
    main, net = F.substring_index("account_code", ".", 1), F.col("debit") - F.col("credit")
    is_cash = main.isin(*CASH_ACCOUNTS)
    kind = F.when(main.rlike(f"^({'|'.join(INVESTING_PREFIXES)})"), "investing").when(
        main.rlike(f"^({'|'.join(FINANCING_PREFIXES)})"), "financing").otherwise("operating")
    vouchers = journal.groupBy("voucher_id", "entity_id", F.year("posted_at").alias("year"), "source").agg(
        F.max(is_cash).alias("moves_cash"), total(F.when(is_cash, net)).alias("cash"),
        *[total(F.when(~is_cash & (kind == flow), -net)).alias(flow) for flow in FLOWS])
    brings_in = F.col("source") == "opening"
    years = vouchers.filter("moves_cash").groupBy("entity_id", "year").agg(
        total("cash").alias("change"), total(F.when(brings_in, F.col("cash"))).alias("opening_entries"),
        *[total(F.when(~brings_in, F.col(flow))).alias(flow) for flow in FLOWS])
    closing = F.sum("change").over(Window.partitionBy("entity_id").orderBy("year"))
    explained = sum((F.col(flow) for flow in FLOWS), F.col("opening_entries"))
    return years.select(
        "entity_id", "year", (closing - F.col("change")).cast(SUM_MONEY).alias("opening_cash"), "opening_entries", *FLOWS,
        (F.col("change") - explained).cast(SUM_MONEY).alias("unexplained"), closing.cast(SUM_MONEY).alias("closing_cash"))


def cash_flow_statement(spark: SparkSession, base: str) -> DataFrame:
    """Operating, investing and financing flows behind each year's change in cash."""
    return cash_flows(read_journal(spark, base, ("voucher_id", "entity_id", "posted_at", "source"), assets=False))
