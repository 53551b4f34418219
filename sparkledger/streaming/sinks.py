"""Restart-safe sinks for foreachBatch.

Each micro-batch writes into a folder of its own that carries its batch id. A
batch replayed after a failure writes the same rows again, and readers take
the first complete folder of each batch, so a restart neither loses nor
repeats output.

A log of upserts is compacted now and then: the latest row of each key goes
into a base table, and readers add only the batches after it.
"""

from __future__ import annotations

import functools
import operator
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.sources import sinks

#: Folder of base tables inside a log of upserts, each named for the last batch in it.
COMPACTED = "compacted"

#: Batches that a log of upserts may hold after its base table before a new one is considered.
RECENT_BATCHES = 8


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch; a batch without rows leaves a complete, empty folder."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(sinks.new_folder(path, f"{batch_id:012d}"))


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a batch to a table that streams can follow; a batch that is there already stays as it is.

    The rows are written apart and then moved in as one folder, so readers see a batch whole or not at all.
    """
    spark, place = df.sparkSession, sinks.sub(path, f"batch={batch_id}")
    if sinks.exists(spark, place):
        return
    written = sinks.new_folder(sinks.sub(path, "_written"), f"{batch_id:012d}")
    df.write.parquet(written)
    sinks.move(spark, written, place)


def _batches(spark: SparkSession, path: str, before: int | None) -> dict[int, str]:
    """The first complete folder of each batch, optionally only those before a batch id."""
    first: dict[int, str] = {}
    for folder in sinks.complete_folders(spark, path):
        first.setdefault(int(os.path.basename(folder).split("-")[0]), folder)
    return {batch: folder for batch, folder in first.items() if before is None or batch < before}


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    full = f"{schema}, batch_id long"
    return spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written by batches (optionally only those before a batch id)."""
    return _read(spark, list(_batches(spark, path, before).values()), schema)


def latest_by_key(df: DataFrame, keys) -> DataFrame:
    """The row of each key from its latest batch (an upsert log read as a table)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "batch_id")


def _base(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch in the newest base table of a log, and its folder; -1 and None before the first one."""
    folders = sinks.complete_folders(spark, sinks.sub(path, COMPACTED))
    return (int(os.path.basename(folders[-1]).split("-")[0]), folders[-1]) if folders else (-1, None)


def _recent(spark: SparkSession, path: str, after: int) -> list[str]:
    return [folder for batch, folder in _batches(spark, path, None).items() if batch > after]


def read_upserts(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The latest row of each key in a log of upserts; null is a key like any other.

    Only the base table and the batches after it are read, and only the batches
    have to be put in order: a row of the base stands unless a later batch has its key.
    """
    upto, folder = _base(spark, path)
    recent = latest_by_key(_read(spark, _recent(spark, path, upto), schema), keys)
    if folder is None:
        return recent
    base, changed = spark.read.schema(schema).parquet(folder), recent.select(*[F.col(k).alias(f"changed_{k}") for k in keys])
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in keys])
    return base.join(changed, same, "left_anti").unionByName(recent)


def upsert_batch(df: DataFrame, path: str, batch_id: int, schema: str, keys: list[str]) -> None:
    """Write a batch of a log of upserts, and a new base table once the batches after the last one outweigh it.

    The base at least doubles what was read since the one before, so all bases together
    cost about as much as the log itself. A batch replayed after a failure changes neither.
    """
    write_batch(df, path, batch_id)
    spark = df.sparkSession
    upto, folder = _base(spark, path)
    recent = _recent(spark, path, upto)
    if len(recent) < RECENT_BATCHES:
        return
    kept = spark.read.schema(schema).parquet(folder).count() if folder else 0
    if _read(spark, recent, schema).count() >= kept:
        read_upserts(spark, path, schema, keys).write.parquet(sinks.new_folder(sinks.sub(path, COMPACTED), f"{batch_id:012d}"))


def latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of the newest batch (older than ``before``), for batches that write a whole table each."""
    batches = _batches(spark, path, before)
    return _read(spark, [batches[max(batches)]] if batches else [], schema).drop("batch_id")
