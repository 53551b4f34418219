"""Balances kept at every month end.

A statement for any day reads the balances of one month end and the daily
movements after it, a month of them at most, instead of the whole journal.
Lines come in batches. A back-dated line, or a deleted one, which comes as a
batch of negative amounts, corrects all month ends from its own month on: each
batch adds its share to them, and readers sum the shares.

Both tables lie under one folder, by batch and month: ``days`` and
``month_ends``. A batch counts once it is complete in both.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.functions.money import SUM_MONEY, total
from sparkledger.plans import reports
from sparkledger.session import checkpointed, fresh_dir
from sparkledger.sources import sinks
from sparkledger.sources.journal import read_journal
from sparkledger.sources.tables import read_table

ACCOUNT = ("entity_id", "account_code")
SCHEMA = "entity_id long, account_code string, day date, debit decimal(28,2), credit decimal(28,2), month date"


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month").cast("date")


def _sums() -> list[Column]:
    return [total(c).alias(c) for c in ("debit", "credit")]


def carried_forward(movements: DataFrame, through: datetime.date) -> DataFrame:
    """Debit and credit totals of each account at every month end, from its first movement to ``through`` (the month's first day)."""
    monthly = movements.groupBy(*ACCOUNT, _month("day").alias("first")).agg(*_sums())
    ordered = Window.partitionBy(*ACCOUNT).orderBy("first")
    until = F.coalesce(F.add_months(F.lead("first").over(ordered), -1), F.greatest(F.lit(through).cast("date"), F.col("first")))
    sums = [F.sum(c).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast(SUM_MONEY).alias(c) for c in ("debit", "credit")]
    runs = monthly.select(*ACCOUNT, "first", until.alias("until"), *sums)
    return runs.select(*ACCOUNT, F.explode(F.expr("sequence(first, until, interval 1 month)")).alias("month"), "debit", "credit")


def _batches(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder names of the complete batches, by batch; a batch written twice counts once."""
    names = [f.rstrip("/").rsplit("/", 1)[-1] for f in sinks.complete_folders(spark, sinks.sub(root, "month_ends"))]
    return {name.removeprefix("batch=").rsplit(".", 1)[0]: name for name in reversed(names)}


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    folders = [sinks.sub(root, table, name) for name in _batches(spark, root).values()]
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA + ", batch string").option("basePath", sinks.sub(root, table)).parquet(*folders).drop("batch")


def _write(rows: DataFrame, folder: str) -> None:
    # Few files for each month, and no task with a whole month of a large table.
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(folder)


def last_month(spark: SparkSession, root: str) -> datetime.date | None:
    """First day of the last month whose end is kept."""
    return _read(spark, root, "month_ends").agg(F.max("month")).first()[0]


def add_lines(spark: SparkSession, root: str, lines: DataFrame, batch: str, through: datetime.date | None = None) -> None:
    """Add journal lines to the kept balances, once for each ``batch`` name.

    Balances are kept up to the month of the last line, or up to the month that
    begins on ``through``, if that is later. Batches must not be added at the same time.
    """
    if batch in _batches(spark, root):
        return
    moved = checkpointed(lines.groupBy(*ACCOUNT, F.to_date("posted_at").alias("day")).agg(*_sums()))
    kept, newest = last_month(spark, root), moved.agg(F.max(_month("day"))).first()[0]
    until = max(filter(None, (kept, newest, through)), default=None)
    if until is None:
        return
    carried = moved
    if kept is not None and kept < until:
        # Months that open now begin with what is kept at the last month end.
        opening = _read(spark, root, "month_ends").filter(F.col("month") == F.lit(kept))
        carried = moved.unionByName(opening.select(*ACCOUNT, F.add_months("month", 1).alias("day"), "debit", "credit"))
    name = f"batch={batch}.{uuid.uuid4().hex}"
    _write(moved.withColumn("month", _month("day")), sinks.sub(root, "days", name))
    _write(carried_forward(carried, until), sinks.sub(root, "month_ends", name))


def remove_lines(spark: SparkSession, root: str, lines: DataFrame, batch: str) -> None:
    """Take lines out of the kept balances again, for example those of deleted vouchers."""
    add_lines(spark, root, lines.withColumns({c: -F.col(c) for c in ("debit", "credit")}), batch)


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit totals of every account at each month end; ``month`` is the month's first day."""
    return _read(spark, root, "month_ends").groupBy(*ACCOUNT, "month").agg(*_sums())


def balances_on(spark: SparkSession, root: str, day: datetime.date) -> DataFrame:
    """Totals that stand for all lines posted up to the end of ``day``.

    Rows have the columns of the journal that statements read (``entity_id``,
    ``account_code``, ``posted_at``, ``debit``, ``credit``), so any statement of
    ``plans.reports`` takes them in its place.
    """
    kept, first = last_month(spark, root), day.replace(day=1)
    ends_month = (day + datetime.timedelta(days=1)).day == 1
    start = first if ends_month else (first - datetime.timedelta(days=1)).replace(day=1)
    start = min(start, kept) if kept else start
    ends = _read(spark, root, "month_ends").filter(F.col("month") == F.lit(start))
    after = _read(spark, root, "days").filter((F.col("month") > F.lit(start)) & (F.col("month") <= F.lit(first)) & (F.col("day") <= F.lit(day)))
    return ends.unionByName(after).select(*ACCOUNT, F.lit(day).cast("timestamp").alias("posted_at"), "debit", "credit")


def account_statement(spark: SparkSession, root: str, journal: DataFrame, codes: list[str], start: datetime.date, end: datetime.date) -> DataFrame:
    """Ledger of some accounts from ``start`` to ``end``, both included, with the balance before and after each line.

    The opening balance comes from the kept month ends, so only the period's lines are read.
    """
    opening = balances_on(spark, root, start - datetime.timedelta(days=1)).filter(F.col("account_code").isin(*codes))
    opening = opening.groupBy(*ACCOUNT).agg(total(F.col("debit") - F.col("credit")).alias("opening_balance"))
    period = reports.journal_filter(journal, codes=codes, start=str(start), end=str(end + datetime.timedelta(days=1)))
    ledger = reports.account_ledger(period).join(opening, list(ACCOUNT), "left")
    before = F.coalesce("opening_balance", F.lit(0)).cast(SUM_MONEY)
    return ledger.select(*ACCOUNT, "line_id", "posted_at", "seq", "debit", "credit", before.alias("opening_balance"),
                         (before + F.col("running_balance")).cast(SUM_MONEY).alias("running_balance"))


def dated_trial_balance(spark: SparkSession, base: str, day: str = "2024-08-17", out_dir: str | None = None) -> DataFrame:
    """Trial balance at the end of a day, from month-end balances that a first run keeps in ``out_dir``."""
    root = out_dir or fresh_dir(spark, "month_ends")
    if last_month(spark, root) is None:
        add_lines(spark, root, read_journal(spark, base, assets=False), "journal")
    return reports.trial_balance(balances_on(spark, root, datetime.date.fromisoformat(day)), read_table(spark, base, "accounts"))


def restated_balances(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Month-end balances that changed after the month was reported, because vouchers were recorded late.

    A line is late for each month that ended between its posting date and its
    recording. Lines in time are added to the kept balances first, then the late
    ones correct them. ``restated`` is what is kept in the end, and ``reported``
    what was known when the month ended.
    """
    root = out_dir or fresh_dir(spark, "restated_balances")
    lines = checkpointed(read_journal(spark, base, ("voucher_id", "entity_id", "posted_at", "recorded_at"), assets=False).select(
        *ACCOUNT, "posted_at", _month("posted_at").alias("first"), F.add_months(_month("recorded_at"), -1).alias("until"), "debit", "credit"))
    is_late = F.col("until") >= F.col("first")
    late = lines.filter(is_late).groupBy(*ACCOUNT, "first", "until").agg(
        total(F.col("debit") - F.col("credit")).alias("late_amount"), F.count("*").alias("late_lines"))
    late = late.withColumn("month", F.explode(F.expr("sequence(first, until, interval 1 month)"))).groupBy(*ACCOUNT, "month").agg(
        total("late_amount").alias("late_amount"), F.sum("late_lines").alias("late_lines"))
    last = lines.filter(is_late).agg(F.max("until")).first()[0]
    add_lines(spark, root, lines.filter(~is_late), "in_time", last)
    add_lines(spark, root, lines.filter(is_late), "late", last)
    kept = month_end_balances(spark, root).select(*ACCOUNT, "month", (F.col("debit") - F.col("credit")).cast(SUM_MONEY).alias("restated"))
    return late.join(kept, [*ACCOUNT, "month"]).select(
        *ACCOUNT, "month", (F.col("restated") - F.col("late_amount")).cast(SUM_MONEY).alias("reported"), "late_amount", "restated", "late_lines")
