"""Streaming ledger jobs.

Each job reads raw tables as file streams, keeps its state in Spark's
state store or in batch-versioned sinks, and can be stopped and restarted
from its checkpoint. The ``(spark, tables_dir)`` functions drain the
available input (trigger availableNow) and return the final table, which
equals the batch job's result over the same input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.codes import canonical_code
from sparkledger.functions.money import SUM_MONEY, total, zero_if_null
from sparkledger.operators import closing, posting
from sparkledger.session import output_dir
from sparkledger.sources import counterparties, fx, sinks
from sparkledger.sources.journal import clean_headers, clean_lines
from sparkledger.sources.tables import SCHEMAS, read_stream, read_table
from sparkledger.streaming.sinks import append_batch, latest_version, read_batches, read_upserts, upsert_batch, write_batch

CASH_ACCOUNTS = ("100", "102")


# Version of the state and sink layout the streams keep. A change to what a
# stream stores bumps it, so a query never resumes from state written under
# other rules.
STATE_VERSION = 7


def _root(spark: SparkSession, job: str, base: str, out_dir: str | None) -> str:
    """Folder of a stream's checkpoint and sinks: the caller's, or one per input folder and state version."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1(base.encode()).hexdigest()[:12]
    return sinks.sub(output_dir(spark, job), f"v{STATE_VERSION}", tag)


def _keep_latest(spark: SparkSession, rows: DataFrame, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Drain an aggregate that reports changed rows into a log under ``root``; returns the latest row of each key."""
    log = sinks.sub(root, "updates")
    _run(spark, rows.writeStream.outputMode("update").foreachBatch(lambda df, k: upsert_batch(df, log, k, schema, keys)),
         sinks.sub(root, "checkpoint"))
    return read_upserts(spark, log, schema, keys)


#: Keeps state on local disk. Spark's default keeps all of it in memory.
STATE_PROVIDER = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(spark: SparkSession, query_builder, checkpoint: str):
    """Drain the available input; the session keeps its own setting for state."""
    w = query_builder.option("checkpointLocation", checkpoint)
    before = spark.conf.get(STATE_PROVIDER[0])
    spark.conf.set(*STATE_PROVIDER)
    try:
        q = w.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_PROVIDER[0], before)
    q.awaitTermination()
    return q


# Trial balance kept current from the journal stream

BALANCE_SCHEMA = "entity_id long, account_code string, debit_total decimal(28,2), credit_total decimal(28,2)"


def stream_trial_balance(spark: SparkSession, base: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Trial balance totals kept current from the journal stream in update mode.

    It follows the journal that ``stream_ledger_ingest`` appends to, which this job
    brings up to date first. So a line counts once however late it is posted, a line
    that comes before its header counts as soon as the header is there, and the
    state holds one row for each account.
    """
    root = _root(spark, "stream_trial_balance", base, out_dir)
    totals = _followed_journal(spark, base, root, max_files).groupBy("entity_id", "account_code").agg(
        total("debit").alias("debit_total"), total("credit").alias("credit_total"))
    latest = _keep_latest(spark, totals, root, BALANCE_SCHEMA, ["entity_id", "account_code"])
    return latest.withColumn("balance", (F.col("debit_total") - F.col("credit_total")).cast(SUM_MONEY))


# Audit activity counts

AUDIT_SCHEMA = "entity_id long, action string, events long, last_logged_at timestamp"


def stream_audit_activity(spark: SparkSession, base: str, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Audit actions per entity and action kept current from the audit log stream."""
    root = _root(spark, "stream_audit_activity", base, out_dir)
    agg = read_stream(spark, base, "audit_log", max_files).groupBy("entity_id", "action").agg(
        F.count(F.lit(1)).alias("events"), F.max("logged_at").alias("last_logged_at"))
    return _keep_latest(spark, agg, root, AUDIT_SCHEMA, ["entity_id", "action"])


# Closing checklist

STEP_SCHEMA = "entity_id long, step_index int, done boolean, seq long"


def stream_closing_checklist(spark: SparkSession, base: str, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Latest toggle per entity and step, whatever order events arrive in (highest seq wins)."""
    root = _root(spark, "stream_closing_checklist", base, out_dir)
    agg = read_stream(spark, base, "checklist_events", max_files).groupBy("entity_id", "step_index").agg(
        F.max_by("done", "seq").alias("done"), F.max("seq").alias("seq"))
    return closing.closing_checklist(_keep_latest(spark, agg, root, STEP_SCHEMA, ["entity_id", "step_index"]))


# Counterparty master merged per micro-batch

CHANGE_SCHEMA = SCHEMAS["counterparty_changes"]


def stream_counterparty_upsert(spark: SparkSession, base: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Merge each micro-batch of changes into the compacted change log; the master derives from it."""
    root = _root(spark, "stream_counterparty_upsert", base, out_dir)
    state = sinks.sub(root, "state")
    master = sinks.sub(root, "master")

    def merge(batch: DataFrame, k: int) -> None:
        prev = latest_version(spark, state, CHANGE_SCHEMA, k)
        compacted = counterparties.compact_changes(prev.unionByName(batch))
        write_batch(compacted, state, k)
        now = latest_version(spark, state, CHANGE_SCHEMA, k + 1)
        write_batch(counterparties.counterparty_master(now), master, k)

    _run(spark, read_stream(spark, base, "counterparty_changes", max_files).writeStream.foreachBatch(merge),
         sinks.sub(root, "checkpoint"))
    schema = "counterparty_id long, entity_id long, name string, kind string, tax_no string, phone string, " \
             "email string, address string, last_seq long"
    return latest_version(spark, master, schema)


# Ledger ingest from header and line streams

JOURNAL_SCHEMA = (
    "line_id long, voucher_id long, entity_id long, posted_at timestamp, account_code string, "
    "debit decimal(18,2), credit decimal(18,2), fiscal_year int"
)


def matched_lines(vouchers: DataFrame, lines: DataFrame) -> DataFrame:
    """Journal lines from a stream of headers and one of lines, whichever comes first; for update mode.

    The state store keeps one row for each voucher, with its header and lines, so no
    batch reads earlier files again. There is no time limit: a header may follow its
    lines at any time. Each batch gives the lines that it completes: those that are new,
    and all those of a new header. A line that comes again counts once.
    """
    now = F.current_timestamp()  # the same throughout a batch, also when it is replayed
    heads = clean_headers(vouchers).select("voucher_id", F.struct("entity_id", "posted_at", now.alias("came")).alias("head"))
    legs = lines.select("voucher_id", F.struct(
        "line_id", now.alias("came"), canonical_code("account_code").alias("account_code"),
        zero_if_null("debit").alias("debit"), zero_if_null("credit").alias("credit")).alias("line"))
    whole = heads.unionByName(legs, allowMissingColumns=True).filter("voucher_id is not null").groupBy("voucher_id").agg(
        F.collect_list("head").alias("heads"), F.array_sort(F.collect_list("line")).alias("lines"))
    first = F.filter("lines", lambda x, i: (i == 0) | ~x["line_id"].eqNullSafe(F.get("lines", i - 1)["line_id"]))
    pairs = whole.select("voucher_id", F.explode("heads").alias("head"), first.alias("lines")).select("voucher_id", "head", F.explode("lines").alias("line"))
    return pairs.filter((F.col("head.came") == now) | (F.col("line.came") == now)).select(
        "line.line_id", "voucher_id", "head.entity_id", "head.posted_at", "line.account_code", "line.debit", "line.credit",
        F.year("head.posted_at").alias("fiscal_year"))


def stream_ledger_ingest(spark: SparkSession, base: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Join the streams of headers and lines into the journal, in any order of arrival.

    The journal is a table that each batch appends to once, also after a restart,
    and that other streams can follow. ``stream_quarantine`` gives the lines
    that still have no header.
    """
    root = _root(spark, "stream_ledger_ingest", base, out_dir)
    journal = sinks.sub(root, "journal")
    rows = matched_lines(read_stream(spark, base, "ledger_vouchers", max_files), read_stream(spark, base, "ledger_lines", max_files))
    _run(spark, rows.writeStream.outputMode("update").foreachBatch(lambda df, k: append_batch(df, journal, k)), sinks.sub(root, "checkpoint"))
    waiting = clean_lines(read_table(spark, base, "ledger_lines")).join(
        read_table(spark, base, "ledger_vouchers").select("voucher_id"), "voucher_id", "left_anti").distinct()
    sinks.write_version(waiting.select("line_id", "voucher_id", "account_code", "debit", "credit", F.lit("orphan").alias("reason")), sinks.sub(root, "quarantine"))
    return spark.read.schema(f"{JOURNAL_SCHEMA}, batch long").parquet(journal).drop("batch")


def _followed_journal(spark: SparkSession, base: str, root: str, max_files: int | None) -> DataFrame:
    """The journal as a stream, after an ingest under ``root`` has brought it up to date."""
    ingest = sinks.sub(root, "ingest")
    stream_ledger_ingest(spark, base, ingest, max_files)
    reader = spark.readStream.schema(f"{JOURNAL_SCHEMA}, batch long")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(sinks.sub(ingest, "journal")).drop("batch")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a header when the ingest last ran."""
    return spark.read.parquet(sinks.newest_version(spark, sinks.sub(root, "quarantine")))


# Document posting

LINES_SCHEMA = (
    "entity_id long, doc_id string, voucher_id string, line_no int, posted_at timestamp, account_code string, "
    "debit decimal(18,2), credit decimal(18,2)"
)
REJECT_SCHEMA = "doc_id string, entity_id long, kind string, reason string"


def stream_document_posting(spark: SparkSession, base: str, out_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Post documents as they arrive; a doc_id seen before is dropped by the state store.

    Asset sales and stock counts need the asset register and the journal and
    are rejected here with reason 'needs_batch'.
    """
    root = _root(spark, "stream_document_posting", base, out_dir)
    lines_path, rejects_path = sinks.sub(root, "lines"), sinks.sub(root, "rejects")
    docs = read_stream(spark, base, "source_docs", max_files).dropDuplicates(["doc_id"])

    def post(batch: DataFrame, k: int) -> None:
        v = posting.validate_documents(batch, None).persist()
        write_batch(posting.post_row_local(v.filter(F.col("reason").isNull())).select(*posting.LINE_COLUMNS),
                    lines_path, k)
        write_batch(v.filter(F.col("reason").isNotNull()).select("doc_id", "entity_id", "kind", "reason"),
                    rejects_path, k)
        v.unpersist()

    _run(spark, docs.writeStream.foreachBatch(post), sinks.sub(root, "checkpoint"))
    return read_batches(spark, lines_path, LINES_SCHEMA).drop("batch_id")


# Daily cash inflow with a lateness bound

INFLOW_SCHEMA = "entity_id long, day date, inflow decimal(28,2)"


def daily_inflow(journal: DataFrame, lateness_days: int) -> DataFrame:
    """Debits to cash and bank per entity and day of a journal stream.

    A day is closed once a line is posted more than ``lateness_days`` after its end:
    its total leaves the state store, and lines that come later still are left out.
    """
    cash = journal.filter(F.col("account_code").isin(*CASH_ACCOUNTS)).withWatermark("posted_at", f"{lateness_days} days")
    return cash.groupBy("entity_id", F.window("posted_at", "1 day").alias("day")).agg(total("debit").alias("inflow")).select(
        "entity_id", F.to_date("day.start").alias("day"), "inflow")


def stream_daily_cash_inflow(spark: SparkSession, base: str, out_dir: str | None = None,
                             lateness_days: int = 150, max_files: int | None = None) -> DataFrame:
    """Debits to cash and bank per entity and day, kept current from the journal stream.

    It follows the journal that ``stream_ledger_ingest`` appends to, which this job
    brings up to date first. Lines left out here for being late remain in the journal.
    """
    root = _root(spark, "stream_daily_cash_inflow", base, out_dir)
    journal = _followed_journal(spark, base, root, None)
    return _keep_latest(spark, daily_inflow(journal, lateness_days), root, INFLOW_SCHEMA, ["entity_id", "day"])


# Rates from bulletin files

RATE_SCHEMA = "bulletin_id long, currency string, rate decimal(18,6), updated_at timestamp"
BROKEN_SCHEMA = "bulletin_id long, fetched_at timestamp"


def stream_fx_rates(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Buying rates from a folder of bulletin files, and the files that can't be read.

    Each run parses new files only. A broken file is listed and stops nothing.
    """
    root = _root(spark, "stream_fx_rates", folder, out_dir)
    rates, broken = sinks.sub(root, "rates"), sinks.sub(root, "broken")

    def parse(batch: DataFrame, k: int) -> None:
        write_batch(fx.fx_rates_refresh(batch), rates, k)
        write_batch(fx.broken_bulletins(batch), broken, k)

    _run(spark, fx.bulletin_files(spark, folder, max_files).writeStream.foreachBatch(parse), sinks.sub(root, "checkpoint"))
    return (read_batches(spark, rates, RATE_SCHEMA).dropDuplicates(["bulletin_id", "currency"]).drop("batch_id"),
            read_batches(spark, broken, BROKEN_SCHEMA).drop("batch_id"))
