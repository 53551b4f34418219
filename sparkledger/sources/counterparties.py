"""Customer and vendor master built from its change log.

Changes apply in ``seq`` order. A record belongs to the entity of its latest
insert; an insert creates or replaces it, an update from the same entity
replaces every non-key field of a live record, a delete from the same entity
removes it. Updates and deletes from other entities, or for absent ids, do
nothing. So a record is live when no same-entity delete follows its latest
insert, and its fields are those of the latest same-entity update after that
insert, or of the insert itself: three keyed aggregates, no sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("name", "kind", "tax_no", "phone", "email", "address")
MASTER_COLUMNS = ("counterparty_id", "entity_id", *FIELDS, "last_seq")


def _normalised(changes: DataFrame) -> DataFrame:
    return changes.withColumn("op", F.lower(F.trim("op")))


def compact_changes(changes: DataFrame) -> DataFrame:
    """The changes that can still matter, whatever changes arrive later.

    Everything before an id's latest insert is dropped. After it (or for an
    id with no insert yet), only the latest update and the latest delete of
    each entity are kept: a later-arriving insert of any entity can make
    them effective, but never an earlier one of the same kind. Applying the
    compacted log gives the same master as the full log, compacting twice
    changes nothing, and the compacted log of (state + new changes) is the
    state a streaming merge stores.
    """
    ch = _normalised(changes)
    last_insert = ch.filter(F.col("op") == "insert").groupBy("counterparty_id").agg(F.max("seq").alias("ins_seq"))
    tail = ch.filter(F.col("op").isin("update", "delete")).join(last_insert, "counterparty_id", "left").filter(
        F.col("ins_seq").isNull() | (F.col("seq") > F.col("ins_seq")))
    keep_tail = tail.groupBy("counterparty_id", "entity_id", "op").agg(F.max("seq").alias("seq"))
    kept = last_insert.select("counterparty_id", F.col("ins_seq").alias("seq")).unionByName(
        keep_tail.select("counterparty_id", "seq"))
    return ch.join(kept, ["counterparty_id", "seq"], "left_semi")


def counterparty_master(changes: DataFrame) -> DataFrame:
    """Live records with the fields of their last effective insert or update."""
    ch = compact_changes(changes)
    rec = F.struct("entity_id", *FIELDS, F.col("seq").alias("last_seq"))
    inserts = ch.filter(F.col("op") == "insert").select(
        "counterparty_id", F.col("entity_id").alias("owner"), F.col("seq").alias("ins_seq"), rec.alias("ins"))
    after = ch.filter(F.col("op").isin("update", "delete")).join(
        inserts.select("counterparty_id", "owner", "ins_seq"), "counterparty_id", "inner").filter(
        (F.col("entity_id") == F.col("owner")) & (F.col("seq") > F.col("ins_seq")))
    per_id = after.groupBy("counterparty_id").agg(
        F.max(F.col("op") == "delete").alias("deleted"),
        F.max_by(F.when(F.col("op") == "update", rec), F.when(F.col("op") == "update", F.col("seq"))).alias("upd"))
    live = inserts.join(per_id, "counterparty_id", "left").filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    latest = F.coalesce(F.col("upd"), F.col("ins"))
    return live.select("counterparty_id", *[latest[c].alias(c) for c in ("entity_id", *FIELDS, "last_seq")])


def audit_events(changes: DataFrame) -> DataFrame:
    """One event for every update, and for every delete that removes a record.

    ``applied`` tells whether the change altered the master: it did if the
    record was live and of the same entity. A delete names the record as it was
    just before. Repeated changes count once.
    """
    ch = _normalised(changes).repartition("counterparty_id").dropDuplicates(["counterparty_id", "seq"])
    is_insert, is_delete = F.col("op") == "insert", F.col("op") == "delete"
    before = Window.partitionBy("counterparty_id").orderBy("seq")
    ch = ch.withColumn("life", F.last(F.when(is_insert, F.struct("seq", "entity_id")), ignorenulls=True).over(before))
    own = ch.withColumn("own", F.coalesce((F.col("life.entity_id") == F.col("entity_id")) & F.col("counterparty_id").isNotNull(), F.lit(False)))
    earlier = Window.partitionBy("counterparty_id", "life").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    named = F.when(F.col("own") & F.col("op").isin("insert", "update"), F.struct("name"))
    seen = own.withColumns({
        "deleted": F.coalesce(F.max(is_delete & F.col("own")).over(earlier), F.lit(False)),
        "known": F.last(named, ignorenulls=True).over(earlier)})
    seen = seen.withColumn("applied", F.col("own") & ~F.col("deleted"))
    return seen.filter((F.col("op") == "update") | (is_delete & F.col("applied"))).select(
        "seq", "entity_id", "counterparty_id", F.when(is_delete, "DELETE").otherwise("UPDATE_COUNTERPARTY").alias("action"),
        F.when(is_delete, F.col("known.name")).otherwise(F.col("name")).alias("name"), "applied", F.col("changed_at").alias("logged_at"))
