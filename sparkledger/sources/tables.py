"""Declared schemas of the raw ledger tables and their readers.

Reading with a declared schema avoids inference and fails early when a file
does not match what the operators expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "accounts": "account_code string, name string, loaded_at timestamp",
    "ledger_vouchers": (
        "voucher_id long, entity_id long, counterparty_id long, posted_at timestamp, "
        "recorded_at timestamp, description string, currency string, fx_rate decimal(18,6), source string"
    ),
    "ledger_lines": (
        "line_id long, voucher_id long, account_code string, debit decimal(18,2), "
        "credit decimal(18,2), asset_id long"
    ),
    "source_docs": (
        "doc_id string, entity_id long, kind string, posted_at timestamp, received_at timestamp, "
        "description string, counterparty_id long, amount decimal(18,2), new_amount decimal(18,2), "
        "net decimal(18,2), cost decimal(18,2), vat_rate int, debit_account string, "
        "credit_account string, debit decimal(18,2), credit decimal(18,2), currency string, "
        "fx_rate decimal(18,6), account string, payment_account string, sales_account string, "
        "stock_account string, purchase_account string, security_account string, quantity long, "
        "price decimal(18,4), unit_cost decimal(18,4), commission decimal(18,2), action string, "
        "asset_id long, period_start date, "
        "lines array<struct<account_code: string, side: string, amount: decimal(18,2)>>"
    ),
    "fixed_assets": (
        "asset_id long, entity_id long, name string, account_code string, purchase_date date, "
        "cost decimal(18,2), life_years int, method string, status string"
    ),
    "stock_moves": (
        "move_id long, entity_id long, product string, direction string, quantity decimal(18,4), "
        "unit_price decimal(18,4), moved_at timestamp"
    ),
    "counterparty_changes": (
        "seq long, entity_id long, counterparty_id long, op string, name string, kind string, "
        "tax_no string, phone string, email string, address string, changed_at timestamp"
    ),
    "fx_bulletins": "bulletin_id long, fetched_at timestamp, xml string",
    "checklist_events": "seq long, entity_id long, step_index int, done boolean, changed_at timestamp",
    "delete_requests": "entity_id long, voucher_id long",
    "audit_log": "log_id long, entity_id long, action string, details string, logged_at timestamp",
    "answer_keys": "scenario_id string, side string, account_code string, amount decimal(18,2), tolerance decimal(18,2)",
    "submissions": (
        "submission_id string, entity_id long, scenario_id string, line_no int, side string, "
        "account_code string, amount decimal(18,2), submitted_at timestamp"
    ),
}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base, f"{name}.{fmt}")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from a folder of tables with its declared schema.

    ``fmt`` is 'parquet' (the default), 'json' (one object per line) or
    'csv' (with a header row; tables with array columns cannot be CSV). The
    declared schema is applied in every format, so no file is inferred.
    """
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported table format: {fmt}")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base)
