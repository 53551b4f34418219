"""Runnable jobs: each reads the raw tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)`` (plus optional
parameters). Jobs that write take ``out_dir``; by default they write under
``<spark.checkpoint.dir>/sparkledger/<job>``. Returned DataFrames are pure
functions of the input tables, so running a job twice returns the same
rows, and the writers are idempotent by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.money import clean_amounts as clean_amount_columns
from sparkledger.functions.text import fold_turkish
from sparkledger.operators import assets as assets_ops
from sparkledger.operators import closing, fifo, maintenance, posting, reconcile, vat
from sparkledger.plans import analytics, reports
from sparkledger.plans.cash_flow import cash_flow_statement
from sparkledger.plans.duplicate_parties import duplicate_counterparties
from sparkledger.plans.month_ends import dated_trial_balance, restated_balances
from sparkledger.plans.statements import counterparty_statements
from sparkledger.plans.vat_returns import monthly_vat_returns
from sparkledger.session import checkpointed, output_dir
from sparkledger.sources import chart as chart_ops
from sparkledger.sources import counterparties, fx, sinks
from sparkledger.sources import journal as journal_ops
from sparkledger.sources.tables import read_table

CLOSE_AS_OF = "2025-12-31"
CASH_AS_OF = "2025-12-31"


def _t(spark, base, name):
    return read_table(spark, base, name)


def _journal(spark, base, assets=False):
    return journal_ops.read_journal(spark, base, assets=assets)


def _accounts(spark, base):
    return _t(spark, base, "accounts")


# Chart and master data

def chart_of_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The base chart (earliest load) in code order, with main code, group, class and contra flag."""
    return chart_ops.chart_of_accounts(_accounts(spark, base))


def chart_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge later chart loads into the base chart and write the merged chart."""
    merged = chart_ops.chart_merge(_accounts(spark, base))
    return sinks.write_version(merged, sinks.sub(output_dir(spark, "chart_merge", out_dir, base), "chart"))


def account_autoregister(spark: SparkSession, base: str) -> DataFrame:
    """Codes posted in the journal but missing from every chart load, with a placeholder name."""
    return chart_ops.account_autoregister(_journal(spark, base), _accounts(spark, base))


def classify_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw code of the lines: canonical code, main code, group, class and contra flag."""
    return chart_ops.classify_accounts(_t(spark, base, "ledger_lines"))


def counterparty_master_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the counterparty master from its change log and write it as a snapshot."""
    master = counterparties.counterparty_master(_t(spark, base, "counterparty_changes"))
    return sinks.write_version(master, sinks.sub(output_dir(spark, "counterparty_master", out_dir, base), "master"))


def counterparty_audit_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write and return an audit event for every edit and deletion of a customer or vendor."""
    path = sinks.sub(output_dir(spark, "counterparty_audit_events", out_dir, base), "audit")
    return sinks.write_version(counterparties.audit_events(_t(spark, base, "counterparty_changes")), path)


def fold_turkish_text(spark: SparkSession, base: str) -> DataFrame:
    """Counterparty names from the change log with Turkish letters folded to ASCII."""
    ch = _t(spark, base, "counterparty_changes")
    return ch.select("seq", fold_turkish("name").alias("name_folded"))


def clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Every raw line with null amounts as 0.00 and amounts rounded to cents."""
    lines = _t(spark, base, "ledger_lines").select("line_id", "voucher_id", "debit", "credit")
    return clean_amount_columns(lines, ("debit", "credit"))


def fx_rates_refresh(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Parse bulletins and write the USD and EUR rates table."""
    rates = fx.fx_rates_refresh(_t(spark, base, "fx_bulletins"))
    return sinks.write_version(rates, sinks.sub(output_dir(spark, "fx_rates", out_dir, base), "rates"))


def fx_rates_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current buying rate per currency from the parsed bulletins."""
    return fx.fx_rates_latest(fx.fx_rates_refresh(_t(spark, base, "fx_bulletins")))


# Journal loading and maintenance

def ledger_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load, clean and write the journal by fiscal year, quarantining orphan lines."""
    return journal_ops.ledger_load(spark, base, output_dir(spark, "ledger_load", out_dir, base))


def voucher_delete(spark: SparkSession, base: str, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Mark requested vouchers as deleted and write audit events; returns each request's outcome.

    The tables and the markers are the new snapshot; ``maintenance.snapshot`` reads them together.
    """
    return maintenance.voucher_delete(_t(spark, base, "ledger_vouchers"), requests, output_dir(spark, "voucher_delete", out_dir, base))


def complete_audit_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One log of all events: those logged, and those of postings, record changes, voucher deletions and the period close.

    The log is written with the audit log's columns, so ``analytics.audit_trail``
    lists it. Ids of added events are hashes of what they are about, so a rerun gives
    the same events. Deletions are dated by the recording of their voucher.
    """
    docs, vouchers = _docs(spark, base), _t(spark, base, "ledger_vouchers")
    columns = ["origin", "ref", "entity_id", "action", "details", "logged_at"]
    event = lambda df, origin, ref: df.withColumns({"origin": F.lit(origin), "ref": F.col(ref).cast("string")})
    posted = posting.audit_events_of(posting.validate_documents(docs, _t(spark, base, "fixed_assets")))
    changed = counterparties.audit_events(_t(spark, base, "counterparty_changes")).withColumn("details", F.format_string("record %s: %s", "counterparty_id", "name"))
    deleted = maintenance.delete_events(maintenance.delete_outcomes(vouchers, _t(spark, base, "delete_requests")))
    deleted = deleted.join(vouchers.select("voucher_id", F.col("recorded_at").alias("logged_at")), "voucher_id").withColumn(
        "about", F.concat_ws(":", "entity_id", "voucher_id"))
    closed = closing.period_close(_journal(spark, base), CLOSE_AS_OF).select("entity_id").distinct().withColumns({
        "about": F.col("entity_id"), "action": F.lit("CLOSE_PERIOD"), "details": F.lit(f"closed period ending {CLOSE_AS_OF}"),
        "logged_at": F.lit(CLOSE_AS_OF).cast("timestamp")})
    log = event(_t(spark, base, "audit_log"), "log", "log_id").select("log_id", *columns)
    for rows in (event(posted, "document", "doc_id"), event(changed, "counterparty", "seq"), event(deleted, "deletion", "about"), event(closed, "closing", "about")):
        log = log.unionByName(rows.withColumn("log_id", F.shiftrightunsigned(F.xxhash64("origin", "ref"), 1)).select("log_id", *columns))
    written = sinks.write_version(log, sinks.sub(output_dir(spark, "complete_audit_log", out_dir, base), "log"))
    return written.select("origin", "ref", "entity_id", "action", "logged_at")


# Reports

def trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """Debit and credit totals, balance and side per entity and account, unknown codes kept."""
    return reports.trial_balance(_journal(spark, base), _accounts(spark, base))


def trial_balance_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-entity trial balance totals, their gap, the sum of absolute balances and a balanced flag."""
    return reports.trial_balance_totals(_journal(spark, base))


def journal_listing(spark: SparkSession, base: str) -> DataFrame:
    """Every journal line with header fields and account name, newest first."""
    return reports.journal_listing(_journal(spark, base), _accounts(spark, base))


def account_ledger(spark: SparkSession, base: str) -> DataFrame:
    """T-account movements per entity and account with running balance, counts and closing side."""
    return reports.account_ledger(_journal(spark, base))


def balance_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Balance sheet lines of classes 1 to 5 with section, shown and signed amounts."""
    return reports.balance_sheet(_journal(spark, base))


def balance_sheet_levels(spark: SparkSession, base: str) -> DataFrame:
    """Balance sheet amounts by account, group, class and side."""
    return reports.balance_sheet_levels(_journal(spark, base))


def balance_sheet_totals(spark: SparkSession, base: str) -> DataFrame:
    """Class subtotals, both sides, their gap and working capital per entity."""
    return reports.balance_sheet_totals(_journal(spark, base))


def income_statement(spark: SparkSession, base: str) -> DataFrame:
    """The income statement's measures from gross sales to net profit per entity."""
    return reports.income_statement(_journal(spark, base))


def annual_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Sales, profits, sales growth and year-end position per entity and year."""
    return reports.annual_comparison(_journal(spark, base))


def income_statement_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero class 6 accounts per entity with positive, negative and net totals."""
    return reports.income_statement_lines(_journal(spark, base), _accounts(spark, base))


def vat_account_summary(spark: SparkSession, base: str) -> DataFrame:
    """Debit, credit and net of the VAT accounts 190, 191, 360 and 391 per entity."""
    return reports.vat_account_summary(_journal(spark, base))


def advance_balances(spark: SparkSession, base: str) -> DataFrame:
    """Advances and deposits given and received (126, 159, 326, 340) per entity."""
    return reports.advance_balances(_journal(spark, base))


def memo_balances(spark: SparkSession, base: str) -> DataFrame:
    """Debit, credit and net of every memorandum (class 9) account per entity."""
    return reports.memo_balances(_journal(spark, base))


def accrual_balances(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero prepaid, accrued and deferred balances per entity with category and label."""
    return reports.accrual_balances(_journal(spark, base), _accounts(spark, base))


def long_term_liabilities(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero long-term liabilities (class 4) per entity with status and total."""
    return reports.long_term_liabilities(_journal(spark, base))


def asset_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Class 1 and 2 accounts with a positive balance per entity."""
    return reports.asset_distribution(_journal(spark, base))


def inventory_balances(spark: SparkSession, base: str) -> DataFrame:
    """Value of each merchandise (153) sub-account with the entity's in-stock total and count."""
    return reports.inventory_balances(_journal(spark, base))


def voucher_balance_check(spark: SparkSession, base: str) -> DataFrame:
    """Debit and credit totals per voucher, their difference and a balanced flag."""
    return reports.voucher_balance_check(_journal(spark, base))


def journal_filter(spark: SparkSession, base: str, sources=("sale", "purchase"), prefixes=("1",),
                   exclude_prefixes=("12",), start="2024-01-01 00:00:00", end="2025-01-01 00:00:00") -> DataFrame:
    """Journal lines selected by source, code prefix, excluded prefix and a date range."""
    j = reports.journal_filter(_journal(spark, base), prefixes=prefixes, exclude_prefixes=exclude_prefixes,
                               sources=sources, start=start, end=end)
    return j.select("line_id", "voucher_id", "entity_id", "source", "posted_at", "account_code", "debit", "credit")


def invoice_documents(spark: SparkSession, base: str) -> DataFrame:
    """Invoice records per journal line: number, date, plain-ASCII text, account and amount."""
    return reports.invoice_documents(_journal(spark, base))


def period_trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly movements per entity and account with the cumulative closing balance."""
    return reports.period_trial_balance(_journal(spark, base))


def report_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven report layouts and return rows written per entity and layout."""
    from sparkledger.sources.export import report_export as run
    return run(_journal(spark, base, assets=True), _accounts(spark, base), _t(spark, base, "fixed_assets"),
               output_dir(spark, "report_export", out_dir, base))


# VAT and the close

def vat_position(spark: SparkSession, base: str) -> DataFrame:
    """Input and output VAT per entity, the gap, each side's share and the resulting status."""
    return vat.vat_position(_journal(spark, base))


def vat_cleared_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether VAT accounts 191 and 391 are cleared per entity."""
    return vat.vat_cleared_check(_journal(spark, base))


def vat_settlement(spark: SparkSession, base: str, as_of: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Settle VAT per entity and write one settlement voucher per entity.

    It covers all lines and is dated the day of the entity's last one, or covers
    lines up to ``as_of`` and is dated that day.
    """
    lines = vat.vat_settlement(journal_ops.as_of_filter(_journal(spark, base), as_of))
    day = F.to_date("last_posted") if as_of is None else F.lit(as_of).cast("date")
    dated = lines.withColumn("posted_at", day.cast("timestamp")).drop("last_posted").withColumn(
        "voucher_id", F.format_string("vat:%d:%s", F.col("entity_id"), F.date_format("posted_at", "yyyy-MM-dd")))
    written = sinks.write_version(dated, sinks.sub(output_dir(spark, "vat_settlement", out_dir, base), as_of or "all"))
    return written.select("entity_id", "account_code", "debit", "credit")


def closing_preview(spark: SparkSession, base: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    """Non-zero income and cost balances at the closing date, with totals, tax and net result."""
    return closing.closing_preview(_journal(spark, base), as_of)


def close_cost_reflection(spark: SparkSession, base: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    """Lines that reflect cost accounts 760, 770, 780 into 631, 632, 660."""
    return closing.close_cost_reflection(_journal(spark, base), as_of)


def close_income_accounts(spark: SparkSession, base: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    """Lines that close every class 6 balance, after reflection, into 690."""
    return closing.close_income_accounts(_journal(spark, base), as_of)


def close_tax_and_result(spark: SparkSession, base: str, as_of: str = CLOSE_AS_OF) -> DataFrame:
    """Lines booking tax on a profit and moving the result to 590 or 591."""
    return closing.close_tax_and_result(_journal(spark, base), as_of)


def period_close(spark: SparkSession, base: str, as_of: str = CLOSE_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Close every entity at as_of; write the closing vouchers and one audit event per closed entity."""
    # The closing lines are few (entities × accounts); staging them once lets the line sink, the
    # audit events and the returned rows share one evaluation of the staged close.
    lines = checkpointed(closing.period_close(_journal(spark, base), as_of))
    dated = lines.select(
        "*", F.format_string("close:%d:%s:%s", F.col("entity_id"), F.lit(as_of), F.col("stage")).alias("voucher_id"),
        F.lit(as_of).cast("timestamp").alias("posted_at"))
    root = output_dir(spark, "period_close", out_dir, base)
    sinks.write_version(dated, sinks.sub(root, as_of, "lines"))
    events = lines.select("entity_id").distinct().select(
        "entity_id", F.lit("CLOSE_PERIOD").alias("action"),
        F.format_string("closed period ending %s", F.lit(as_of)).alias("details"),
        F.lit(as_of).cast("timestamp").alias("logged_at"))
    sinks.write_version(events, sinks.sub(root, as_of, "audit"))
    return lines


def closing_checklist(spark: SparkSession, base: str) -> DataFrame:
    """Latest checklist state per entity: steps done, progress and stage."""
    return closing.closing_checklist(_t(spark, base, "checklist_events"))


# Analytics

def financial_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Current, quick and debt-to-equity ratios per entity."""
    return analytics.financial_ratios(_journal(spark, base))


def liquidity_status(spark: SparkSession, base: str) -> DataFrame:
    """Liquidity status from the rounded ratios, and working capital, per entity."""
    return analytics.liquidity_status(_journal(spark, base))


def income_vs_expense(spark: SparkSession, base: str) -> DataFrame:
    """Class 6 income, class 7 expense, net and margin per entity."""
    return analytics.income_vs_expense(_journal(spark, base))


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Credits to sales account 600 per entity and calendar month."""
    return analytics.monthly_sales(_journal(spark, base))


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next month's sales from the trend of each entity's latest three sales months."""
    return analytics.sales_forecast(_journal(spark, base))


def sales_trend_model(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares sales trend per entity over its monthly sales, with next month's prediction."""
    return analytics.sales_trend_model(_journal(spark, base))


def weekly_cash_inflow(spark: SparkSession, base: str, as_of: str = CASH_AS_OF) -> DataFrame:
    """Cash and bank debits by weekday over the eight days ending at as_of, zero-filled."""
    return analytics.weekly_cash_inflow(_journal(spark, base), as_of)


def _entity_counts(spark, base, journal):
    changes = _t(spark, base, "counterparty_changes")
    return analytics.entity_counts(journal, _t(spark, base, "ledger_vouchers"),
                                   counterparties.counterparty_master(changes), changes, _t(spark, base, "audit_log"))


def entity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Vouchers with lines, live counterparties and logged actions per entity."""
    return _entity_counts(spark, base, _journal(spark, base))


def entity_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """One row per entity: ratios, status, income and expense, forecast and activity counts."""
    j = _journal(spark, base)
    return analytics.entity_dashboard(j, _entity_counts(spark, base, j))


def audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Full audit history, newest first, with date, time and a padded reference."""
    return analytics.audit_trail(_t(spark, base, "audit_log"))


def recent_activity(spark: SparkSession, base: str) -> DataFrame:
    """The five latest audit events per entity."""
    return analytics.recent_activity(_t(spark, base, "audit_log"))


def text_search(spark: SparkSession, base: str, needle: str = "kira") -> DataFrame:
    """Audit rows whose action and details contain the needle, ignoring case."""
    return analytics.text_search(_t(spark, base, "audit_log"), needle).select("log_id", "entity_id", "action", "details")


def counterparty_balances(spark: SparkSession, base: str) -> DataFrame:
    """Receivable and payable balance of every live customer and vendor."""
    master = counterparties.counterparty_master(_t(spark, base, "counterparty_changes"))
    return analytics.counterparty_balances(_journal(spark, base), master)


def aged_receivables(spark: SparkSession, base: str, report_date: str = CLOSE_AS_OF) -> DataFrame:
    """Open receivables of each counterparty by days since posting: up to 30, 60, 90 and more."""
    master = counterparties.counterparty_master(_t(spark, base, "counterparty_changes"))
    return analytics.aged_receivables(_journal(spark, base), master, report_date)


def approx_counterparty_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counterparties per entity and year."""
    return analytics.approx_counterparty_reach(_t(spark, base, "ledger_vouchers"))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per entity."""
    return analytics.approx_amount_quantiles(_journal(spark, base))


# Fixed assets and inventory

def asset_register(spark: SparkSession, base: str) -> DataFrame:
    """Every fixed asset with accumulated depreciation, net book value and status."""
    return assets_ops.asset_register(_t(spark, base, "fixed_assets"), _journal(spark, base, assets=True))


def _depreciated_journal(spark: SparkSession, base: str, posted_dir: str | None, before: str | None = None) -> DataFrame:
    """The journal and the lines of earlier depreciation runs in ``posted_dir``, those dated before a day if one is given."""
    journal = _journal(spark, base, assets=True).select("asset_id", "voucher_id", "account_code", "debit", "credit", "source", "posted_at")
    if posted_dir is None or not sinks.exists(spark, sinks.sub(posted_dir, "lines")):
        return journal
    lines = spark.read.parquet(sinks.sub(posted_dir, "lines"))
    if before is not None:
        lines = lines.filter(F.col("posted_at") < F.lit(before).cast("timestamp"))
    # Hashed ids below 0 can't meet those of loaded vouchers.
    lines = lines.withColumns({"voucher_id": -1 - F.shiftrightunsigned(F.xxhash64("voucher_id"), 1), "source": F.lit("depreciation")})
    return journal.unionByName(lines.select(*journal.columns))


def depreciation_next_charge(spark: SparkSession, base: str, posted_dir: str | None = None) -> DataFrame:
    """Next year's depreciation charge of every active asset, after the runs that wrote to ``posted_dir``."""
    nc = assets_ops.depreciation_next_charge(_t(spark, base, "fixed_assets"), _depreciated_journal(spark, base, posted_dir))
    return nc.select("asset_id", "entity_id", "year_no", "charge")


def depreciation_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Every asset's full schedule: yearly charge, accumulated amount and net book value."""
    return assets_ops.depreciation_schedule(_t(spark, base, "fixed_assets"))


def depreciation_run(spark: SparkSession, base: str, out_dir: str | None = None, as_of: str = CLOSE_AS_OF) -> DataFrame:
    """Post next year's depreciation at ``as_of``; one voucher per asset and year, appended once.

    A run builds on those for earlier dates in the same folder, so each date posts
    one more year, and a rerun for a date posts nothing more.
    """
    root = output_dir(spark, "depreciation_run", out_dir, base)
    nc = assets_ops.depreciation_next_charge(_t(spark, base, "fixed_assets"), _depreciated_journal(spark, base, root, as_of))
    lines = assets_ops.depreciation_lines(nc)
    keyed = lines.withColumns({"voucher_id": F.format_string("depreciation:%d:%d", F.col("asset_id"), F.col("year_no")),
                               "posted_at": F.lit(as_of).cast("timestamp")})
    sinks.append_new(keyed, sinks.sub(root, "lines"), ["voucher_id"])
    return lines


def stock_lots_fifo_order(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lots per entity and product, oldest first, with FIFO rank and value."""
    return fifo.stock_lots_fifo_order(_t(spark, base, "stock_moves"))


def fifo_costing(spark: SparkSession, base: str) -> DataFrame:
    """FIFO cost, matched quantity, shortfall and back-order flag of every stock issue."""
    return fifo.fifo_costing(_t(spark, base, "stock_moves"))


def fifo_stock_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Remaining quantity and FIFO value per entity and product."""
    return fifo.fifo_stock_valuation(_t(spark, base, "stock_moves"))


def subledger_tie_out(spark: SparkSession, base: str) -> DataFrame:
    """Stock, asset and counterparty records of each entity against their ledger accounts."""
    journal, changes = _journal(spark, base, assets=True), _t(spark, base, "counterparty_changes")
    moves, assets = _t(spark, base, "stock_moves"), _t(spark, base, "fixed_assets")
    entities = _t(spark, base, "ledger_vouchers").select("entity_id")
    for table in (moves, assets, changes):
        entities = entities.unionByName(table.select("entity_id"))
    return reports.subledger_tie_out(
        journal, fifo.fifo_stock_valuation(moves), assets_ops.asset_register(assets, journal),
        analytics.counterparty_balances(journal, counterparties.counterparty_master(changes)), entities)


# Posting

def _docs(spark, base):
    return _t(spark, base, "source_docs")


def document_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid documents, each with the first failing check."""
    return posting.document_rejects(_docs(spark, base), _t(spark, base, "fixed_assets"))


def document_posting(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validate and post every document; write lines, rejects and audit events, once per doc_id."""
    docs = _docs(spark, base)
    assets = _t(spark, base, "fixed_assets")
    # Each document is validated and posted once; every sink reads the checkpointed copies.
    validated = checkpointed(posting.validate_documents(docs, assets))
    # One pass over the journal: the lines posting needs are staged and feed both disposals and counts.
    journal = checkpointed(posting.posting_journal(_journal(spark, base, assets=True)))
    lines, rejects = posting.post_documents(docs, assets, journal, validated)
    lines = checkpointed(lines)
    root = output_dir(spark, "document_posting", out_dir, base)
    sinks.append_new(lines, sinks.sub(root, "lines"), ["doc_id"])
    sinks.append_new(rejects, sinks.sub(root, "rejects"), ["doc_id"])
    sinks.append_new(posting.audit_events_of(validated), sinks.sub(root, "audit"), ["doc_id"])
    sinks.write_version(posting.high_cost_sales(validated), sinks.sub(root, "warnings"))
    return lines


def audit_events(spark: SparkSession, base: str) -> DataFrame:
    """One POST or REJECT audit event per distinct document."""
    docs = _docs(spark, base)
    return posting.audit_events(docs, posting.document_rejects(docs, _t(spark, base, "fixed_assets")))


def _post(spark, base, kinds):
    return posting.post_kinds(_docs(spark, base), kinds).select(*posting.LINE_COLUMNS)


def post_sale(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Lines of accepted sale documents (sale voucher and cost-of-goods voucher).

    Sales whose cost is above 1.5 times their net price are posted too, and written as ``warnings``.
    """
    sales = posting.validate_documents(_docs(spark, base).filter(F.col("kind") == "sale"), None)
    sinks.write_version(posting.high_cost_sales(sales), sinks.sub(output_dir(spark, "post_sale", out_dir, base), "warnings"))
    return _post(spark, base, ["sale"])


def post_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Lines of accepted purchase documents."""
    return _post(spark, base, ["purchase"])


def post_simple(spark: SparkSession, base: str) -> DataFrame:
    """Lines of accepted two-line entries, converted at the document's rate."""
    return _post(spark, base, ["simple"])


def post_compound(spark: SparkSession, base: str) -> DataFrame:
    """Lines of accepted multi-line entries."""
    return _post(spark, base, ["compound"])


def post_opening(spark: SparkSession, base: str) -> DataFrame:
    """Lines of accepted opening-balance documents."""
    return _post(spark, base, ["opening"])


def post_doubtful(spark: SparkSession, base: str) -> DataFrame:
    """Lines of doubtful-receivable provisions, collections and write-offs."""
    return _post(spark, base, ["doubtful_provision", "doubtful_collection", "doubtful_writeoff"])


def post_notes(spark: SparkSession, base: str) -> DataFrame:
    """Lines of promissory-note renewals, hand-overs, collections and endorsements."""
    return _post(spark, base, ["note_receivable_renewal", "note_to_bank", "note_bank_collection",
                               "note_cash_collection", "note_payable_renewal", "note_endorsement"])


def post_securities(spark: SparkSession, base: str) -> DataFrame:
    """Lines of marketable-security purchases and sales."""
    return _post(spark, base, ["security_buy", "security_sell"])


def post_memo(spark: SparkSession, base: str) -> DataFrame:
    """Lines opening and closing memorandum items."""
    return _post(spark, base, ["memo_open", "memo_close"])


def post_accruals(spark: SparkSession, base: str) -> DataFrame:
    """Lines of prepaid and accrued expenses and of deferred and accrued income."""
    return _post(spark, base, ["prepaid_expense", "accrued_expense", "deferred_income", "accrued_income"])


def post_long_term_debt(spark: SparkSession, base: str) -> DataFrame:
    """Lines of long-term loans, reclassifications, severance provisions and repayments."""
    return _post(spark, base, ["long_term_loan", "debt_reclassification", "severance_provision",
                               "long_term_repayment"])


def post_advance(spark: SparkSession, base: str) -> DataFrame:
    """Lines of advances paid and of deliveries settled against them."""
    return _post(spark, base, ["advance"])


def post_deposit(spark: SparkSession, base: str) -> DataFrame:
    """Lines of deposits taken, refunded or forfeited."""
    return _post(spark, base, ["deposit"])


def post_asset_disposal(spark: SparkSession, base: str) -> DataFrame:
    """Lines of accepted fixed-asset sales."""
    docs = _docs(spark, base).filter(F.col("kind") == "asset_sale")
    assets = _t(spark, base, "fixed_assets")
    valid = posting.validate_documents(docs, assets).filter(F.col("reason").isNull())
    return posting.post_asset_sales(valid, assets, _journal(spark, base, assets=True)).select(*posting.LINE_COLUMNS)


def periodic_cogs(spark: SparkSession, base: str) -> DataFrame:
    """Cost of goods sold from each stock count: opening stock plus purchases minus closing stock."""
    counts = posting.prepare_documents(_docs(spark, base).filter(F.col("kind") == "stock_count"))
    return posting.periodic_cogs(counts, _journal(spark, base))


def opening_check(spark: SparkSession, base: str) -> DataFrame:
    """Asset and funding totals, capital gap and openings already posted, per opening document."""
    from sparkledger.operators.opening import opening_check as run
    return run(_docs(spark, base), _t(spark, base, "ledger_vouchers"))


# Grading

def reconcile_entries(spark: SparkSession, base: str) -> DataFrame:
    """Submitted entries against the answer keys per submission, side and account."""
    return reconcile.reconcile_entries(_t(spark, base, "submissions"), _t(spark, base, "answer_keys"))


def score_entries(spark: SparkSession, base: str) -> DataFrame:
    """Points, percentage and band of every submission of a known scenario."""
    return reconcile.score_entries(_t(spark, base, "submissions"), _t(spark, base, "answer_keys"))


def grading_run(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Grade every submission: write line outcomes, scores and rejected unknown scenarios."""
    subs, keys = _t(spark, base, "submissions"), _t(spark, base, "answer_keys")
    root = output_dir(spark, "grading_run", out_dir, base)
    outcomes = sinks.write_version(reconcile.reconcile_entries(subs, keys), sinks.sub(root, "outcomes"))
    scores = sinks.write_version(reconcile.score_entries(subs, keys, outcomes), sinks.sub(root, "scores"))
    sinks.write_version(reconcile.unknown_scenario_submissions(subs, keys), sinks.sub(root, "rejects"))
    return scores

