"""Account balances: the aggregate most reports and the close start from.

Each function aggregates the journal first (partial aggregation runs before
the shuffle, so a hot entity or account only sends one row per task) and
attaches names or flags afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.codes import account_class, main_code
from sparkledger.functions.money import SUM_MONEY, total


def account_balances(journal: DataFrame, keys=("entity_id", "account_code")) -> DataFrame:
    """debit_total, credit_total and balance (Dr − Cr) per key."""
    return journal.groupBy(*keys).agg(
        total("debit").alias("debit_total"), total("credit").alias("credit_total")
    ).withColumn("balance", (F.col("debit_total") - F.col("credit_total")).cast(SUM_MONEY))


def classified_balances(journal: DataFrame) -> DataFrame:
    """account_balances with main code and class of each canonical code."""
    b = account_balances(journal)
    return b.withColumn("main_code", main_code("account_code")).withColumn(
        "account_class", account_class("main_code"))


def entities(journal: DataFrame) -> DataFrame:
    """Entities with at least one journal line."""
    return journal.select("entity_id").distinct()
