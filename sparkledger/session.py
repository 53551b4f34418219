"""Session construction and shared-storage helpers.

Jobs that write take their output folder from the caller, or else place it
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000

#: Rows that a task should put together at most, so that its memory doesn't grow with the tables.
TASK_ROWS = 1_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "sparkledger") -> SparkSession:
    """A session with the settings the ledger operators assume (UTC, AQE)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="sparkledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialise df as a Parquet table in the shared checkpoint folder and read it back.

    The copy cuts the lineage and survives the loss of the executors that
    computed it, unlike a cached or locally checkpointed copy; a columnar
    table is also cheaper to write and scan than an RDD checkpoint. The copy
    goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "staged")
    df.write.option("compression", compression).parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None, source: str = "") -> str:
    """Folder a job writes to: the caller's, or one for each job and input under ``<checkpoint dir>/sparkledger``."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1(source.encode()).hexdigest()[:12] if source else ""
    return os.path.join(ensure_checkpoint_dir(spark), "sparkledger", job, tag)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "sparkledger", job, uuid.uuid4().hex)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension only after checking its row count against a limit.

    Larger inputs are returned unchanged so the planner falls back to a
    shuffle join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def spread(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """Repartition by keys; a large table, of which ``rows`` tells the size, gets partitions of ``TASK_ROWS`` or fewer.

    Small ones are left to adaptive execution, which merges partitions by their size on disk.
    """
    if rows is None or rows <= 8 * TASK_ROWS:
        return df.repartition(*keys)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, math.ceil(rows / TASK_ROWS)), *keys)
