"""Customer and vendor records that probably describe the same firm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.functions.text import fold_turkish
from sparkledger.operators.components import components
from sparkledger.plans.analytics import counterparty_balances
from sparkledger.session import checkpointed
from sparkledger.sources.counterparties import counterparty_master
from sparkledger.sources.journal import read_journal
from sparkledger.sources.tables import read_table

#: Columns that tell firms apart; two records of an entity match if they agree in one.
MATCHED = ("tax_no", "email", "name")


def _compared(value: str) -> Column:
    """A value without Turkish letters, case and spare white space; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(fold_turkish(value)), r"\s+", " "))
    return F.when(text != "", text)


def same_firm(master: DataFrame) -> DataFrame:
    """``counterparty_id`` and ``group_id`` of all records in a group of at least two; matches chain.

    Each record is linked to the smallest one with its value, not to all of them,
    so that a value shared by a third of the records adds no more links than records.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind_of_value"), _compared(c).alias("value")) for c in MATCHED]))
    keys = ["entity_id", "kind_of_value", "value"]
    found = checkpointed(master.select("counterparty_id", "entity_id", values.alias("v")).select(
        "counterparty_id", "entity_id", "v.*").filter("value is not null"))
    shared = found.groupBy(*keys).agg(F.min("counterparty_id").alias("first"), F.max("counterparty_id").alias("last")).filter("first < last")
    links = found.join(shared, keys).select(F.col("counterparty_id").alias("a"), F.col("first").alias("b"))
    return components(links).select(F.col("node").alias("counterparty_id"), F.col("root").alias("group_id"))


def duplicate_counterparties(spark: SparkSession, base: str) -> DataFrame:
    """Records of the same firm in an entity's books, with the balance spread over them."""
    master = checkpointed(counterparty_master(read_table(spark, base, "counterparty_changes")))
    journal = read_journal(spark, base, ("voucher_id", "entity_id", "counterparty_id"), assets=False)
    members = checkpointed(same_firm(master).join(counterparty_balances(journal, master), "counterparty_id"))
    groups = members.groupBy("group_id").agg(F.count("*").alias("group_size"), total("balance").alias("group_balance"))
    return members.join(groups, "group_id").select(
        "counterparty_id", "entity_id", "name", "group_id", "group_size", "balance", F.col("group_balance").cast(SUM_MONEY).alias("group_balance"))
