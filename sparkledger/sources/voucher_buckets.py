"""The journal in buckets by voucher, for jobs that work on whole vouchers.

All lines of a voucher lie in one bucket, so Spark groups or joins them by
voucher without moving them. Spark knows about buckets only from its catalog;
readers declare the folder there as an external table for their session, so no
lasting metastore is needed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from sparkledger.sources import sinks


def _table_name(folder: str) -> str:
    return "journal_" + hashlib.sha1(folder.encode()).hexdigest()[:16]


def write_buckets(journal: DataFrame, path: str, buckets: int) -> None:
    """Write the journal as the newest version under ``path``, one sorted file for each bucket.

    At scale, choose ``buckets`` so that one holds a few hundred megabytes.
    """
    folder = sinks.new_folder(path, f"version{buckets}")
    writer = journal.repartition(buckets, "voucher_id").write.bucketBy(buckets, "voucher_id").sortBy("voucher_id")
    writer.option("path", folder).saveAsTable(_table_name(folder))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The newest bucketed journal under ``path``, also in a session that didn't write it."""
    # Versions are named for their buckets and the time of writing.
    folder = max(sinks.complete_folders(spark, path), key=lambda f: os.path.basename(f).split("-")[1], default=None)
    if folder is None:
        raise FileNotFoundError(f"no complete version under {path}")
    name, buckets = _table_name(folder), int(os.path.basename(folder).split("-")[0].removeprefix("version"))
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
        spark.sql(f"create table {name} ({columns}) using parquet clustered by (voucher_id) sorted by (voucher_id) into {buckets} buckets location '{folder}'")
    return spark.table(name)
