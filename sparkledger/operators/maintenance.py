"""Deleting vouchers with all their lines.

A delete only writes markers, one for each voucher. The tables stay as they
are, and readers leave marked vouchers out, so what is deleted decides the work
and not the size of the journal. The tables and the markers together are the
new snapshot. ``clean_up`` later takes marked vouchers out of a loaded journal
for good, rewriting only the fiscal years that hold any.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.session import checkpointed
from sparkledger.sources import journal, sinks


def delete_outcomes(vouchers: DataFrame, requests: DataFrame) -> DataFrame:
    """'deleted' if the voucher exists under the requesting entity, 'forbidden' if only
    under another, 'not_found' otherwise."""
    owners = vouchers.select("voucher_id", F.col("entity_id").alias("owner"))
    r = requests.select("entity_id", "voucher_id").distinct().join(owners, "voucher_id", "left")
    outcome = (F.when(F.col("owner") == F.col("entity_id"), "deleted")
               .when(F.col("owner").isNotNull(), "forbidden").otherwise("not_found"))
    return r.select("entity_id", "voucher_id", outcome.alias("outcome"))


def delete_events(outcomes: DataFrame) -> DataFrame:
    """An audit event for each deletion and each refusal."""
    return outcomes.filter(F.col("outcome") != "not_found").select(
        "entity_id", "voucher_id",
        F.when(F.col("outcome") == "deleted", "DELETE").otherwise("DELETE_REFUSED").alias("action"),
        F.format_string("voucher %d: %s", F.col("voucher_id"), F.col("outcome")).alias("details"))


def voucher_delete(vouchers: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Mark the vouchers that may be deleted under ``root``, write audit events, and return each request's outcome."""
    outcomes = checkpointed(delete_outcomes(vouchers, requests))
    marked = outcomes.filter("outcome = 'deleted'").select("voucher_id").distinct()
    marked.write.parquet(sinks.new_folder(sinks.sub(root, journal.DELETIONS)))
    sinks.write_version(delete_events(outcomes).drop("voucher_id"), sinks.sub(root, "audit"))
    return outcomes


def clean_up(spark: SparkSession, out_dir: str) -> list[int]:
    """Write the fiscal years that hold marked vouchers anew without them; returns these years.

    ``read_loaded_journal`` reads them in place of the loaded ones. Nothing that was written before changes.
    """
    marked = journal.deleted_vouchers(spark, out_dir)
    if marked is None:
        return []
    held = journal.loaded_lines(spark, out_dir)
    years = [r[0] for r in held.join(marked, "voucher_id", "left_semi").select("fiscal_year").distinct().collect()]
    for year in years:
        kept = journal.without_deleted(held.filter(F.col("fiscal_year") == year), marked)
        kept.sortWithinPartitions("entity_id", "posted_at", "voucher_id", "line_id").write.parquet(
            sinks.new_folder(os.path.join(out_dir, journal.CLEANED), str(year)))
    return sorted(years)


def snapshot(spark: SparkSession, root: str, *tables: DataFrame) -> list[DataFrame]:
    """Tables with a ``voucher_id``, without the vouchers marked under ``root``."""
    marked = journal.deleted_vouchers(spark, root)
    return [t if marked is None else journal.without_deleted(t, marked) for t in tables]
