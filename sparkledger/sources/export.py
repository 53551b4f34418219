"""Report export: seven layouts covering every entity, each written as a CSV folder with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.constants import ACCUMULATED_DEPRECIATION, ADVANCE_ACCOUNTS, VAT_ACCOUNTS
from sparkledger.functions.codes import main_code
from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.operators.assets import asset_register, normalise_assets
from sparkledger.session import bounded_broadcast, checkpointed
from sparkledger.sources import sinks
from sparkledger.sources.chart import chart_names

JOURNAL_LAYOUT = ("entity_id", "posted_at", "voucher_id", "line_id", "description", "account_code", "debit", "credit")


def _balances(journal: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per entity and code: totals, balance, line count and chart name; and accumulated
    depreciation per asset. Both come from one staged aggregate of the journal.

    The aggregate is small (entities × codes plus one row per depreciated
    asset), so the five balance layouts, the asset register and the manifest
    read it instead of rescanning the journal.
    """
    names = bounded_broadcast(chart_names(accounts))
    agg = checkpointed(journal.groupBy("entity_id", "account_code", "asset_id").agg(
        total("debit").alias("debit_total"), total("credit").alias("credit_total"),
        F.count(F.lit(1)).alias("line_count")))
    per_code = agg.groupBy("entity_id", "account_code").agg(
        total("debit_total").alias("debit_total"), total("credit_total").alias("credit_total"),
        F.sum("line_count").alias("line_count"))
    bal = per_code.withColumn("balance", (F.col("debit_total") - F.col("credit_total")).cast(SUM_MONEY))
    accumulated = agg.filter(F.col("asset_id").isNotNull() & main_code("account_code").isin(*ACCUMULATED_DEPRECIATION)) \
        .groupBy("asset_id").agg(total(F.col("credit_total") - F.col("debit_total")).alias("accumulated"))
    return bal.join(names, "account_code", "left"), accumulated


def export_layouts(journal: DataFrame, accounts: DataFrame, assets: DataFrame,
                   staged: tuple[DataFrame, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The seven layouts, each with an entity_id column."""
    bal, accumulated = _balances(journal, accounts) if staged is None else staged
    side = F.when(F.col("balance") > 0, "debit").when(F.col("balance") < 0, "credit").otherwise("zero")
    return {
        "trial_balance": bal.select("entity_id", "account_code", "name", "debit_total", "credit_total", "balance",
                                    side.alias("side")),
        "balances": bal.select("entity_id", "account_code", "name", "balance"),
        "vat": bal.filter(F.col("account_code").isin(*VAT_ACCOUNTS)).select(
            "entity_id", "account_code", "name", F.col("debit_total").alias("debit"),
            F.col("credit_total").alias("credit"), F.col("balance").alias("net")),
        "assets": asset_register(assets, None, accumulated).join(
            normalise_assets(assets).select("asset_id", "purchase_date", "life_years", "method"), "asset_id"),
        "inventory": bal.filter(main_code("account_code") == 153).select(
            "entity_id", "account_code", "name", F.col("balance").alias("value")),
        "advances": bal.filter(F.col("account_code").isin(*ADVANCE_ACCOUNTS)).select(
            "entity_id", "account_code", "name", "balance"),
        "journal": journal.select(*JOURNAL_LAYOUT).orderBy(F.desc("posted_at"), F.desc("voucher_id"), "line_id"),
    }


def report_export(journal: DataFrame, accounts: DataFrame, assets: DataFrame, out_root: str) -> DataFrame:
    """Write every layout as CSV with a header and return a manifest of rows per entity and layout.

    Each run writes a new version under ``<out_root>/<layout>/``, found with
    ``sinks.newest_version``. The journal is staged once for the balances and
    its own layout, which is sorted newest first across its files.

    Each layout is one folder whose rows carry entity_id, so a reader selects
    an entity with a filter; one folder per entity would cost a commit per
    entity and layout.

    Row counts come from the balance aggregate (one row per code, and the
    line count for the journal layout) and from the asset table, so the
    written files are never read back.
    """
    journal = checkpointed(journal.select(*JOURNAL_LAYOUT, "asset_id"))
    staged = _balances(journal, accounts)
    bal = staged[0]
    layouts = export_layouts(journal, accounts, assets, staged)
    for layout, df in layouts.items():
        df.write.option("header", "true").csv(sinks.new_folder(sinks.sub(out_root, layout)))

    def per_entity(df: DataFrame, layout: str, rows=F.count(F.lit(1))) -> DataFrame:
        return df.groupBy("entity_id").agg(rows.cast("long").alias("row_count")).withColumn("layout", F.lit(layout))

    parts = [per_entity(layouts[name], name) for name in ("trial_balance", "balances", "vat", "inventory", "advances")]
    parts.append(per_entity(assets, "assets"))
    parts.append(per_entity(bal, "journal", F.sum("line_count")))
    out = parts[0]
    for m in parts[1:]:
        out = out.unionByName(m)
    return out.select("entity_id", "layout", "row_count")
