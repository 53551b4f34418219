"""The journal: voucher headers joined to their lines.

Every ledger report starts from the same cleaned journal: lines without a
header are dropped (and quarantined by ``ledger_load``), a line delivered
twice counts once, account codes are canonical and a null amount is 0.

Plan shape: headers and lines are both hash-partitioned on ``voucher_id``
for the join, and the duplicate-line removal runs on that same partitioning
(its keys contain ``voucher_id``), so the journal costs one shuffle of each
side. Copies of a line always share their voucher, so deduplicating on
(voucher_id, line_id) equals deduplicating on line_id. Duplicates go before
the join, so report filters on header columns are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.codes import canonical_code
from sparkledger.functions.money import MONEY, RATE, zero_if_null
from sparkledger.session import bounded_broadcast, spread
from sparkledger.sources import sinks
from sparkledger.sources.tables import read_table

HEADER_COLUMNS = (
    "voucher_id", "entity_id", "counterparty_id", "posted_at", "recorded_at",
    "description", "currency", "fx_rate", "source",
)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Canonical codes and zero-filled amounts on raw lines."""
    return lines.select(
        "line_id", "voucher_id",
        canonical_code("account_code").alias("account_code"),
        zero_if_null("debit").alias("debit"),
        zero_if_null("credit").alias("credit"),
        "asset_id",
    )


def clean_headers(vouchers: DataFrame) -> DataFrame:
    """Headers with currency upper-cased (null is TRY) and a null rate meaning 1."""
    return vouchers.select(
        "voucher_id", "entity_id", "counterparty_id", "posted_at", "recorded_at", "description",
        F.coalesce(F.upper(F.trim("currency")), F.lit("TRY")).alias("currency"),
        F.coalesce(F.col("fx_rate"), F.lit(1)).cast(RATE).alias("fx_rate"),
        "source",
    )


def build_journal(vouchers: DataFrame, lines: DataFrame, header_cols=HEADER_COLUMNS, assets: bool = True, n_lines: int | None = None) -> DataFrame:
    """Drop repeated lines, then inner-join them to headers; canonical codes, zero-filled amounts.

    Lines are hash-partitioned on voucher_id once: the de-duplication runs
    inside that partitioning and the join reuses it. Repeated lines are exact
    copies, so they go by a plain distinct, which lets filters on accounts
    reach the line scan as those on header columns reach the header scan.
    Without ``assets``, ``asset_id`` is neither read nor compared. ``n_lines``, if
    known, keeps the lines of one task few however long the table is.
    """
    heads = clean_headers(vouchers).select(*header_cols)
    clean = clean_lines(lines) if assets else clean_lines(lines).drop("asset_id")
    unique_lines = spread(clean, n_lines, "voucher_id").distinct()
    return unique_lines.join(heads, "voucher_id", "inner")


def read_journal(spark: SparkSession, base: str, header_cols=HEADER_COLUMNS, assets: bool = True) -> DataFrame:
    lines = read_table(spark, base, "ledger_lines")
    return build_journal(read_table(spark, base, "ledger_vouchers"), lines, header_cols, assets, lines.count())  # counted from the files' footers


LEDGER_COLUMNS = (
    "line_id", "voucher_id", "entity_id", "posted_at", "recorded_at", "account_code", "debit", "credit",
    "asset_id", "counterparty_id", "source", "description", "currency", "fx_rate", "fiscal_year",
)


def ledger_load(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Load headers and lines, write the journal by fiscal year and quarantine orphan lines.

    One left join of the de-duplicated lines to the headers feeds both
    outputs, so the lines are read and shuffled once. Each load writes a new
    version under ``<out_dir>/ledger``, partitioned by part and fiscal_year:
    ``part=journal``, and ``part=quarantine`` for the orphans, with reason
    'orphan'. Readers take the newest complete version, so loading the same
    input twice changes nothing for them. Returns the written journal.

    No repartition by entity precedes the write: one entity may hold a
    third of the lines, and the join's voucher partitioning already spreads
    them. Each task writes one file per fiscal year, sorted by entity and
    date so file statistics prune entity and date filters.
    """
    vouchers = read_table(spark, base, "ledger_vouchers")
    lines = read_table(spark, base, "ledger_lines")
    heads = clean_headers(vouchers).select(*HEADER_COLUMNS).withColumn("_header", F.lit(True))
    unique_lines = spread(clean_lines(lines), lines.count(), "voucher_id").distinct()
    joined = unique_lines.join(heads, "voucher_id", "left").withColumn("fiscal_year", F.year("posted_at"))
    has_header = F.coalesce(F.col("_header"), F.lit(False))
    rows = joined.select(
        *LEDGER_COLUMNS,
        F.when(has_header, F.lit(None).cast("string")).otherwise(F.lit("orphan")).alias("reason"),
        F.when(has_header, "journal").otherwise("quarantine").alias("part"))
    folder = sinks.new_folder(os.path.join(out_dir, "ledger"))
    (rows.sortWithinPartitions("part", "fiscal_year", "entity_id", "posted_at", "voucher_id", "line_id")
     .write.partitionBy("part", "fiscal_year").parquet(folder))
    return _read_part(spark, folder, "journal", JOURNAL_SCHEMA).select(*LEDGER_COLUMNS)


def _read_part(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, part string").parquet(folder).filter(F.col("part") == part).drop("part")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orphan lines written by ``ledger_load``, with their reason."""
    columns = "line_id long, voucher_id long, account_code string, debit decimal(18,2), credit decimal(18,2), asset_id long, reason string"
    return _read_part(spark, sinks.newest_version(spark, os.path.join(out_dir, "ledger")), "quarantine", columns)


JOURNAL_SCHEMA = (
    "line_id long, voucher_id long, entity_id long, posted_at timestamp, recorded_at timestamp, "
    "account_code string, debit decimal(18,2), credit decimal(18,2), asset_id long, counterparty_id long, "
    "source string, description string, currency string, fx_rate decimal(18,6), fiscal_year int"
)


#: Folders beside a loaded journal: markers of deleted vouchers, and fiscal years written anew without them.
DELETIONS, CLEANED = "deletions", "cleaned"


def deleted_vouchers(spark: SparkSession, root: str) -> DataFrame | None:
    """``voucher_id`` of all vouchers marked as deleted under ``root``; None if there are no markers."""
    folders = sinks.complete_folders(spark, os.path.join(root, DELETIONS))
    return spark.read.schema("voucher_id long").parquet(*folders).distinct() if folders else None


def without_deleted(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """Rows of vouchers that aren't marked. Markers are broadcast unless there are too many."""
    return rows.join(bounded_broadcast(marked), "voucher_id", "left_anti").select(*rows.columns)


def loaded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest loaded journal, marked vouchers included unless their fiscal year was cleaned up since."""
    folder = sinks.newest_version(spark, os.path.join(out_dir, "ledger"))
    loaded_at = os.path.basename(folder).split("-")[1]
    cleaned = {}
    for name in sinks.complete_folders(spark, os.path.join(out_dir, CLEANED)):
        year, written_at, _ = os.path.basename(name).split("-")
        if written_at > loaded_at:
            cleaned[int(year)] = name
    lines = _read_part(spark, folder, "journal", JOURNAL_SCHEMA).select(*LEDGER_COLUMNS)
    if not cleaned:
        return lines
    anew = spark.read.schema(JOURNAL_SCHEMA).parquet(*cleaned.values()).select(*LEDGER_COLUMNS)
    return lines.filter(~F.col("fiscal_year").isin(*cleaned)).unionByName(anew)


def read_loaded_journal(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest journal that ``ledger_load`` wrote under ``out_dir``, without deleted vouchers; fiscal_year filters prune folders."""
    lines, marked = loaded_lines(spark, out_dir), deleted_vouchers(spark, out_dir)
    return lines if marked is None else without_deleted(lines, marked)


def as_of_filter(journal: DataFrame, as_of: str | None) -> DataFrame:
    """Lines posted on or before the as_of date (all history when None)."""
    if as_of is None:
        return journal
    return journal.filter(F.col("posted_at") < F.date_add(F.lit(as_of).cast("date"), 1))


__all__ = ["MONEY", "build_journal", "ledger_load", "read_journal"]
