"""The year end: every waiting voucher goes into the books, and the year is closed.

Four stages follow each other: documents, depreciation, VAT and closing. Each
one sees the loaded journal and the vouchers of the stages before it. VAT and
closing need account totals only, so the journal is aggregated once for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import RATE, SUM_MONEY, total
from sparkledger.operators import assets as assets_ops
from sparkledger.operators import closing, posting, vat
from sparkledger.plans import reports
from sparkledger.session import checkpointed, output_dir
from sparkledger.sources import sinks
from sparkledger.sources.journal import JOURNAL_SCHEMA, LEDGER_COLUMNS, as_of_filter, ledger_load, read_loaded_journal
from sparkledger.sources.tables import read_table

STAGES = ("documents", "depreciation", "vat", "closing")
#: Voucher lines have the journal's columns; their amounts are as wide as the balances they clear.
VOUCHER_SCHEMA = JOURNAL_SCHEMA.replace("debit decimal(18,2), credit decimal(18,2)", "debit decimal(28,2), credit decimal(28,2)")
ACCOUNT = ("entity_id", "account_code")


def _new_id(*parts: str) -> Column:
    """A negative id from a hash, so that it can't meet the positive ids of loaded vouchers and is the same in a rerun."""
    return -1 - F.shiftrightunsigned(F.xxhash64(*parts), 1)


def as_vouchers(lines: DataFrame, reference: Column, source: str | Column, as_of: str | None = None) -> DataFrame:
    """Lines in the journal's columns; ``reference`` names each line's voucher.

    Columns that ``lines`` lacks get the value of a plain voucher in local
    currency, dated ``as_of``, which may be left out if they have their own dates.
    """
    day = F.lit(as_of).cast("timestamp")
    absent = {
        "line_no": F.lit(0), "posted_at": day, "recorded_at": day, "asset_id": F.lit(None), "counterparty_id": F.lit(None),
        "description": reference, "currency": F.lit("TRY"), "fx_rate": F.lit(1).cast(RATE)}
    full = lines.withColumns({name: value for name, value in absent.items() if name not in lines.columns})
    full = full.withColumns({"_reference": reference, "source": source if isinstance(source, Column) else F.lit(source)})
    full = full.withColumns({
        "voucher_id": _new_id("_reference"),
        "line_id": _new_id("_reference", "line_no", "account_code", "debit", "credit"),
        "fiscal_year": F.year("posted_at")})
    types = dict(column.split(" ") for column in VOUCHER_SCHEMA.split(", "))
    return full.select(*[F.col(name).cast(types[name]).alias(name) for name in LEDGER_COLUMNS])


def read_books(spark: SparkSession, out_dir: str, as_of: str, stages=STAGES) -> DataFrame:
    """The loaded journal and the vouchers that the given stages of a year end added to it."""
    loaded = read_loaded_journal(spark, out_dir)
    added = [spark.read.schema(VOUCHER_SCHEMA).parquet(sinks.newest_version(spark, sinks.sub(out_dir, as_of, stage))) for stage in stages]
    return reduce(DataFrame.unionByName, added, loaded)


def _post_documents(docs: DataFrame, assets: DataFrame, journal: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Voucher lines of the accepted documents, and all documents with their reason to be rejected."""
    validated = checkpointed(posting.validate_documents(docs, assets))
    lines, _ = posting.post_documents(docs, assets, checkpointed(posting.posting_journal(journal)), validated)
    heads = validated.select(
        "doc_id", "kind", "counterparty_id", "description", F.col("received_at").alias("recorded_at"),
        F.when(F.col("kind") == "asset_sale", F.col("asset_id")).alias("asset_id"),
        F.coalesce(F.upper(F.trim("currency")), F.lit("TRY")).alias("currency"), F.coalesce("fx_rate", F.lit(1)).alias("fx_rate"))
    lines = lines.withColumnRenamed("voucher_id", "reference").join(heads, "doc_id")
    return as_vouchers(lines, F.col("reference"), F.col("kind"), as_of), validated


def year_end_run(spark: SparkSession, base: str, as_of: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """Post, depreciate, settle VAT and close at ``as_of``; returns each account's balance before, by stage and after.

    Writes under ``out_dir``: the loaded journal (``ledger``), and in a folder
    named for the date one folder of vouchers for each stage, ``rejects``,
    ``audit``, ``income_statement`` (without the closing vouchers) and
    ``balance_sheet``. ``read_books`` reads journal and vouchers together.
    Every stage is worked out from the tables and takes the place of its earlier
    versions, so a rerun for the same date adds nothing. An asset that a posted document sells
    gets no depreciation.
    """
    root = output_dir(spark, "year_end_run", out_dir, base)
    journal = as_of_filter(ledger_load(spark, base, root), as_of)
    docs = as_of_filter(read_table(spark, base, "source_docs"), as_of)
    assets = read_table(spark, base, "fixed_assets")

    written: dict[str, DataFrame] = {}

    def write(df: DataFrame, name: str) -> None:
        written[name] = sinks.write_version(df, sinks.sub(root, as_of, name))

    vouchers, validated = _post_documents(docs, assets, journal, as_of)
    write(vouchers, "documents")
    write(validated.filter("reason is not null").select("doc_id", "entity_id", "kind", "reason"), "rejects")

    sold = validated.filter("kind = 'asset_sale' and reason is null").select("asset_id")
    charges = assets_ops.depreciation_next_charge(assets.join(sold, "asset_id", "left_anti"), journal.unionByName(written["documents"]))
    write(as_vouchers(assets_ops.depreciation_lines(charges), F.format_string("depreciation:%d:%d", "asset_id", "year_no"),
                      "depreciation", as_of), "depreciation")

    def account_totals(lines: DataFrame, stage: str) -> DataFrame:
        return lines.groupBy(*ACCOUNT).agg(total("debit").alias("debit"), total("credit").alias("credit")).withColumns(
            {"stage": F.lit(stage), "posted_at": F.lit(as_of).cast("timestamp")})

    totals = checkpointed(reduce(DataFrame.unionByName, [
        account_totals(journal, "before"), account_totals(written["documents"], "documents"),
        account_totals(written["depreciation"], "depreciation")]))
    write(as_vouchers(vat.vat_settlement(totals).drop("last_posted"), F.format_string("vat:%d:%s", "entity_id", F.lit(as_of)), "vat", as_of), "vat")
    totals = totals.unionByName(account_totals(written["vat"], "vat"))
    write(reports.income_statement(totals), "income_statement")
    write(as_vouchers(closing.period_close(totals, as_of), F.format_string("close:%d:%s:%s", "entity_id", F.lit(as_of), "stage"),
                      "closing", as_of), "closing")
    totals = checkpointed(totals.unionByName(account_totals(written["closing"], "closing")))
    write(reports.balance_sheet(totals), "balance_sheet")

    closed = totals.filter("stage = 'closing'").select("entity_id").distinct().select(
        "entity_id", F.lit("CLOSE_PERIOD").alias("action"), F.lit(f"closed period ending {as_of}").alias("details"),
        F.lit(as_of).cast("timestamp").alias("logged_at"))
    write(posting.audit_events_of(validated).drop("doc_id").unionByName(closed), "audit")

    net = F.col("debit") - F.col("credit")
    columns = {"balance_before": "before"} | {stage: stage for stage in STAGES}
    return totals.groupBy(*ACCOUNT).agg(
        *[total(F.when(F.col("stage") == stage, net)).alias(name) for name, stage in columns.items()],
        total(net).alias("balance_after")).select(*ACCOUNT, *columns, "balance_after").withColumn(
            "balance_after", F.col("balance_after").cast(SUM_MONEY))
