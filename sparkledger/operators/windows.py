"""Distributed ordered scans: running sums and as-of lookups without one task per key.

A window over a whole key (one entity's bank account, one hot product)
runs in a single task. These helpers split each key into buckets, scan
inside the buckets in parallel, and add the totals of earlier buckets from a
small per-bucket aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows, anchors and probes together, per as-of bucket.
ASOF_BUCKET_ROWS = 50_000


def running_sums(df: DataFrame, keys, bucket: Column, order, values, suffix: str = "_run") -> DataFrame:
    """Add inclusive running sums of ``values`` per key in ``order``.

    ``bucket`` must be monotone in ``order`` (for example the day of a
    timestamp that leads the order); rows are windowed within (key, bucket)
    and the totals of all earlier buckets come from a per-bucket aggregate.
    """
    keys = list(keys)
    d = df.withColumn("_bucket", bucket)
    per_bucket = d.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_pre_{v}") for v in values])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])
    d = d.join(prefix, [*keys, "_bucket"], "inner")
    for v in values:
        d = d.withColumn(f"{v}{suffix}", F.col(f"_pre_{v}") + F.col(f"_in_{v}"))
    return d.drop("_bucket", *[f"_pre_{v}" for v in values], *[f"_in_{v}" for v in values])


def asof_lookup(probes: DataFrame, anchors: DataFrame, keys, probe_id: str, probe_pos: str, anchor_pos: str,
                payload: str, bucket_rows: int = ASOF_BUCKET_ROWS) -> DataFrame:
    """For each probe (unique ``probe_id``), the ``payload`` struct of the anchor with the greatest position
    strictly below the probe's position (same keys), or null.

    Positions are split into equal-width buckets per key, sized so a bucket
    holds about ``bucket_rows`` anchors and probes; each probe is resolved inside its
    bucket, and a probe with no anchor before it in the bucket takes the
    last anchor of the earlier buckets. Every probe meets only the anchors of
    one bucket, never all anchors of its key.
    """
    keys = list(keys)
    places = anchors.select(*keys, F.col(anchor_pos).alias("_at")).unionByName(probes.select(*keys, F.col(probe_pos).alias("_at")))
    stats = places.groupBy(*keys).agg(F.max("_at").alias("_span"), F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn("_k", F.ceil(F.col("_n") / F.lit(bucket_rows))).withColumn(
        "_w", F.when(F.col("_span") > 0, F.col("_span").cast("double") / F.col("_k")))

    def bucket(pos):
        return F.coalesce(F.least(F.floor(F.col(pos).cast("double") / F.col("_w")), F.col("_k")), F.lit(0)).cast("long")

    a = anchors.join(stats, keys, "inner").select(
        *keys, F.col(anchor_pos).alias("_pos"), bucket(anchor_pos).alias("_b"), F.lit(1).alias("_order"),
        F.col(payload).alias("_payload"), F.lit(None).cast(probes.schema[probe_id].dataType).alias("_probe_id"))
    p = probes.withColumn("_probe_id", F.col(probe_id))
    pb = p.join(stats, keys, "left").select(
        *keys, F.col(probe_pos).alias("_pos"), bucket(probe_pos).alias("_b"), F.lit(0).alias("_order"),
        F.lit(None).cast(a.schema["_payload"].dataType).alias("_payload"), "_probe_id")
    seq = a.unionByName(pb)
    inside = Window.partitionBy(*keys, "_b").orderBy("_pos", "_order").rowsBetween(Window.unboundedPreceding, 0)
    resolved = seq.withColumn("_hit", F.last("_payload", ignorenulls=True).over(inside)).filter(
        F.col("_probe_id").isNotNull()).select("_probe_id", *keys, "_b", "_hit")
    # Last anchor of every bucket, carried forward to the buckets after it.
    last_in_bucket = a.groupBy(*keys, "_b").agg(F.max_by("_payload", "_pos").alias("_last"))
    buckets = a.select(*keys, "_b").unionByName(pb.select(*keys, "_b")).distinct().join(
        last_in_bucket, [*keys, "_b"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*keys, "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    r = resolved.join(carry, [*keys, "_b"], "left").select(
        "_probe_id", F.coalesce("_hit", "_carry").alias("asof"))
    return p.join(r, "_probe_id", "inner").drop("_probe_id")
