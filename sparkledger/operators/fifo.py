"""FIFO inventory: lot order, issue costing and remaining stock value.

Per (entity, product), lots in (moved_at, move_id) order cover consecutive
quantity intervals from 0, and so do issues. An issue is matched against
the lots its interval overlaps. With F(x) the cost of the first x units of
the lots, an issue over [s, e) costs F(min(e, L)) − F(min(s, L)), where L is
the total lot quantity. F(x) needs only the lot containing x, found with a
bucketed as-of lookup, so the job never pairs an issue with every lot of a
product and a hot product is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.operators.windows import asof_lookup, running_sums
from sparkledger.session import checkpointed

KEYS = ("entity_id", "product")
POS = "decimal(22,4)"
#: Wide enough for the largest quantity at the largest price.
VAL = "decimal(36,8)"


def normalise_moves(moves: DataFrame) -> DataFrame:
    """Products trimmed and upper-cased, directions lower-cased; zero moves dropped."""
    return moves.select(
        "move_id", "entity_id", F.upper(F.trim("product")).alias("product"),
        F.lower(F.trim("direction")).alias("direction"), "quantity", "unit_price", "moved_at",
    ).filter(F.col("quantity") != 0)


def move_positions(moves: DataFrame, stage: bool = True) -> DataFrame:
    """Lots and issues with their FIFO rank and quantity interval [start, end) per (entity, product).

    Both directions are ranked in one pass (direction is part of the key).
    With ``stage`` the result is written once to the shared checkpoint
    folder, so the several lookups built on it scan that table instead of
    recomputing the running sums.
    """
    m = normalise_moves(moves).filter(F.col("direction").isin("in", "out"))
    d = m.withColumn("_one", F.lit(1)).withColumn(
        "_value", (F.col("quantity") * F.coalesce(F.col("unit_price"), F.lit(0))).cast(VAL))
    r = running_sums(d, (*KEYS, "direction"), F.to_date("moved_at"), ["moved_at", "move_id"], ["_one", "quantity", "_value"])
    out = (r.withColumn("rank", F.col("_one_run").cast("int"))
           .withColumn("end", F.col("quantity_run").cast(POS))
           .withColumn("start", (F.col("quantity_run") - F.col("quantity")).cast(POS))
           .withColumn("cost_before", (F.col("_value_run").cast(VAL) - F.col("_value")).cast(VAL))
           .drop("_one", "_value", "_one_run", "quantity_run", "_value_run"))
    return checkpointed(out) if stage else out


def _positions(moves: DataFrame, direction: str) -> DataFrame:
    return move_positions(moves, stage=False).filter(F.col("direction") == direction)


def stock_lots_fifo_order(moves: DataFrame) -> DataFrame:
    """Purchase lots per entity and product, oldest first, with FIFO rank and value."""
    lots = _positions(moves, "in")
    return lots.select(
        "move_id", "entity_id", "product", "moved_at", "quantity", "unit_price",
        F.round(F.col("quantity") * F.col("unit_price"), 2).cast("decimal(28,2)").alias("lot_value"),
        F.col("rank").alias("fifo_rank"),
    )


def _cost_at(probes: DataFrame, lots: DataFrame) -> DataFrame:
    """F(x) for each probe (probe_id, entity_id, product, x): cost of the first x lot units."""
    anchors = lots.select(*KEYS, "start", F.struct(
        F.col("start").alias("start"), F.col("end").alias("end"),
        F.coalesce(F.col("unit_price"), F.lit(0)).cast("decimal(18,4)").alias("price"),
        F.col("cost_before").alias("cost_before"), F.col("moved_at").alias("moved_at")).alias("lot"))
    hit = asof_lookup(probes, anchors, KEYS, "probe_id", "x", "start", "lot")
    cost = F.when(F.col("asof").isNull() | (F.col("x") <= 0), F.lit(0)).otherwise(
        F.col("asof.cost_before") + F.col("asof.price") * (F.col("x") - F.col("asof.start")).cast("decimal(18,4)"))
    return hit.select("probe_id", cost.cast(VAL).alias("f"), F.col("asof.moved_at").alias("lot_moved_at"))


def _lot_totals(lots: DataFrame) -> DataFrame:
    return lots.groupBy(*KEYS).agg(F.max("end").alias("lot_total"))


def fifo_costing(moves: DataFrame) -> DataFrame:
    """Per issue: matched quantity, shortfall, FIFO cost and whether a later lot was used."""
    pos = move_positions(moves)
    lots = pos.filter(F.col("direction") == "in")
    issues = pos.filter(F.col("direction") == "out").join(_lot_totals(lots), list(KEYS), "left")
    lt = F.coalesce(F.col("lot_total"), F.lit(0))
    issues = issues.withColumn("x1", F.least("start", lt).cast(POS)).withColumn("x2", F.least("end", lt).cast(POS))
    # Issues beyond the stock match nothing and cost nothing, so they need no lookup.
    matching = issues.filter(F.col("x2") > F.col("x1"))
    probes = matching.select(F.concat(F.lit("s:"), F.col("move_id").cast("string")).alias("probe_id"), *KEYS,
                             F.col("x1").alias("x")).unionByName(
        matching.select(F.concat(F.lit("e:"), F.col("move_id").cast("string")).alias("probe_id"), *KEYS,
                        F.col("x2").alias("x")))
    f = _cost_at(probes, lots).select(
        F.substring("probe_id", 3, 40).cast("long").alias("move_id"), F.substring("probe_id", 1, 1).alias("end_kind"),
        "f", "lot_moved_at")
    at_end = F.col("end_kind") == "e"
    ends = f.groupBy("move_id").agg(
        F.max(F.when(~at_end, F.col("f"))).alias("f1"), F.max(F.when(at_end, F.col("f"))).alias("f2"),
        F.max(F.when(at_end, F.col("lot_moved_at"))).alias("lot_moved_at"))
    out = issues.join(ends, "move_id", "left")
    matched = (F.col("x2") - F.col("x1")).cast("decimal(18,4)")
    return out.select(
        "move_id", "entity_id", "product", "quantity",
        matched.alias("matched_qty"),
        (F.col("quantity") - matched).cast("decimal(18,4)").alias("shortfall"),
        F.round(F.coalesce("f2", F.lit(0)) - F.coalesce("f1", F.lit(0)), 2).cast("decimal(28,2)").alias("cost"),
        ((matched > 0) & F.coalesce(F.col("lot_moved_at") > F.col("moved_at"), F.lit(False))).alias("backordered"),
    )


def fifo_stock_valuation(moves: DataFrame) -> DataFrame:
    """Remaining quantity and FIFO value per entity and product with at least one lot."""
    pos = move_positions(moves)
    lots = pos.filter(F.col("direction") == "in")
    lot_tot = lots.groupBy(*KEYS).agg(
        F.sum("quantity").cast("decimal(28,4)").alias("lot_qty"),
        F.max("end").alias("lot_total"),
        F.sum((F.col("quantity") * F.coalesce(F.col("unit_price"), F.lit(0))).cast(VAL)).cast(VAL).alias("lot_value"))
    issued = pos.filter(F.col("direction") == "out").groupBy(*KEYS).agg(F.sum("quantity").alias("issue_total"))
    v = lot_tot.join(issued, list(KEYS), "left").withColumn(
        "issued_qty", F.least(F.coalesce("issue_total", F.lit(0)), F.col("lot_total")).cast("decimal(28,4)"))
    probes = v.select(F.concat_ws("|", F.col("entity_id").cast("string"), "product").alias("probe_id"), *KEYS,
                      F.col("issued_qty").cast(POS).alias("x"))
    f = _cost_at(probes, lots)
    out = v.withColumn("probe_id", F.concat_ws("|", F.col("entity_id").cast("string"), "product")).join(
        f.select("probe_id", "f"), "probe_id", "left")
    return out.select(
        "entity_id", "product", "lot_qty", "issued_qty",
        (F.col("lot_qty") - F.col("issued_qty")).cast("decimal(28,4)").alias("remaining_qty"),
        F.round(F.col("lot_value") - F.coalesce("f", F.lit(0)), 2).cast("decimal(28,2)").alias("remaining_value"),
    )
