"""Writers for ledger outputs.

Nothing written before is ever removed or changed. ``append_new`` adds only
rows whose key is not yet in the sink. ``write_version`` writes a whole table
into a new folder, and readers take the newest one that is complete, so they
never see half a table. Older versions stay until their owner removes them.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def move(spark: SparkSession, written: str, place: str) -> None:
    """Give a folder that this run wrote its final place, which must be free."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(place)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"can't move {written} to {place}")


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders right under ``path`` whose write was finished, ordered by name."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(re.sub(r"([\\\[\]{}*?])", r"\\\1", path) + "/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def new_folder(path: str, prefix: str = "version") -> str:
    """A folder under ``path`` that no other write uses; later ones of the same prefix sort behind it."""
    return sub(path, f"{prefix}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def newest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest complete version of the table under ``path``."""
    folders = complete_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"no complete version under {path}")
    return folders[-1]


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write df as the newest version of the table under ``path`` and return the written rows."""
    folder = new_folder(path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_new(df: DataFrame, path: str, keys, partition_by=None) -> None:
    """Append the rows of df whose key is not in the sink yet.

    The sink's files are listed when the anti join is planned, before the
    append commits, so the join never reads the files this append writes
    and a retried task sees the same input.
    """
    spark = df.sparkSession
    new = df
    if exists(spark, path):
        have = spark.read.parquet(path).select(*keys).distinct()
        new = df.join(have, list(keys), "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sub(path: str, *parts: str) -> str:
    return os.path.join(path, *parts)
