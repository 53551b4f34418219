"""Chart of accounts: loads, merges and placeholder registration.

The chart arrives as several loads (a first load and later updates). Codes
are compared in canonical form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.functions.codes import canonical_code, classify_code
from sparkledger.session import bounded_broadcast


def _canonical(accounts: DataFrame) -> DataFrame:
    return accounts.select(canonical_code("account_code").alias("account_code"), "name", "loaded_at")


def chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """The base chart: rows of the earliest load, one per canonical code, in code order."""
    acc = _canonical(accounts)
    first = acc.agg(F.min("loaded_at").alias("first_load"))
    base = acc.join(F.broadcast(first), acc.loaded_at == first.first_load).groupBy("account_code").agg(
        F.min("name").alias("name"))
    return classify_code(base).orderBy("main_code", "account_code").select(
        "account_code", "name", "main_code", "group_code", "account_class", "is_contra")


def chart_names(accounts: DataFrame) -> DataFrame:
    """One name per canonical code: from that code's earliest load, smallest name on ties."""
    return _canonical(accounts).groupBy("account_code").agg(
        F.min(F.struct("loaded_at", "name")).getField("name").alias("name"))


def chart_merge(accounts: DataFrame) -> DataFrame:
    """Merge later loads into the base chart; existing names win.

    origin is 'base' or 'added'; added_count and present_count count the
    distinct added codes and the distinct later codes already in the base.
    """
    acc = _canonical(accounts)
    first = acc.agg(F.min("loaded_at").alias("first_load"))
    tagged = acc.join(F.broadcast(first), acc.loaded_at == first.first_load, "left").withColumn(
        "is_base", F.col("first_load").isNotNull())
    per_code = tagged.groupBy("account_code").agg(
        F.max("is_base").alias("in_base"),
        F.max(~F.col("is_base")).alias("in_later"),
        F.min(F.when(F.col("is_base"), F.col("name"))).alias("base_name"),
        F.min(F.when(~F.col("is_base"), F.struct("loaded_at", "name"))).getField("name").alias("later_name"),
    )
    merged = per_code.select(
        "account_code",
        F.when(F.col("in_base"), F.col("base_name")).otherwise(F.col("later_name")).alias("name"),
        F.when(F.col("in_base"), F.lit("base")).otherwise(F.lit("added")).alias("origin"),
        (~F.col("in_base")).cast("int").alias("_added"),
        (F.col("in_base") & F.col("in_later")).cast("int").alias("_present"),
    )
    # The chart is a small fixed dimension (one row per code), so the totals are a whole-table window.
    w = Window.partitionBy()
    return merged.select(
        "account_code", "name", "origin",
        F.sum("_added").over(w).cast("long").alias("added_count"),
        F.sum("_present").over(w).cast("long").alias("present_count"),
    )


def account_autoregister(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Codes posted in the journal but absent from every chart load, with a placeholder name."""
    known = _canonical(accounts).select("account_code").distinct()
    used = journal.select("account_code").distinct()
    return used.join(bounded_broadcast(known), "account_code", "left_anti").select(
        "account_code", F.concat(F.lit("Account "), F.col("account_code")).alias("name"))


def classify_accounts(lines: DataFrame) -> DataFrame:
    """Classify every distinct raw code seen in lines."""
    raw = lines.select(F.col("account_code").alias("raw_code")).distinct()
    out = classify_code(raw.withColumn("code", canonical_code("raw_code")), "code")
    return out.select("raw_code", "code", "main_code", "group_code", "account_class", "is_contra")
