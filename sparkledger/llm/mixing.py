"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
and 1: 1 keeps the natural shares, 0 weighs all sources alike. Small sources
are repeated to reach their weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkledger.llm.corpus import columns_but, read_corpus
from sparkledger.session import bounded_broadcast, checkpointed

#: Parts into which each source's permutation is cut to find where its last, partial epoch ends.
PARTS_BITS = 12
ADDED = ("mix_epoch", "mix_block", "mix_order", "mix_weight", "mix_words")
_WORD = r"[^\x20\x09-\x0D]+"


def _key(epoch: Column) -> Column:
    """Place of a document in an epoch's permutation of its source."""
    return F.shiftrightunsigned(F.xxhash64("_doc", epoch), 1)


def solve_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float = 2.0, sections: int = 16) -> float:
    """Largest exponent whose weights reach an entropy (in nats) or, without one, the smallest within a repetition limit.

    ``sources`` has ``share``, the sources' parts of all tokens. Each pass
    evaluates a row of exponents in one aggregate and keeps the section that
    holds the answer, so no source is ever collected.
    """
    positive = sources.filter("share > 0")
    low, high = 0.0, 1.0
    while high - low > 1e-7:
        tries = [low + (high - low) * i / sections for i in range(sections + 1)]
        sums = []
        for a in tries:
            power = F.pow("share", F.lit(a))
            if entropy is None:  # the most repeated source against the least repeated one
                sums.append(F.max(power / F.col("share")) / F.min(power / F.col("share")))
            else:
                sums.append(F.log(F.sum(power)) - a * F.sum(power * F.log("share")) / F.sum(power))
        found = positive.agg(F.array(*sums).alias("v")).first().v
        if found[0] is None:
            return 1.0
        # Both measures fall as the exponent rises.
        reached = [v <= max_repeats * (1 + 1e-12) if entropy is None else v < entropy for v in found]
        if reached[0]:
            return tries[0]
        if not reached[-1]:
            return tries[-1]
        first = reached.index(True)
        low, high = tries[first - 1], tries[first]
    return high if entropy is None else low


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float = 2.0, budget: int | None = None,
                block_tokens: int = 1_000_000) -> DataFrame:
    """Documents repeated so that their sources reach tempered weights.

    The exponent is the one that meets ``entropy`` or, by default, flattens the
    weights as far as ``max_repeats`` allows. ``budget`` is the number of words
    of the mixture; by default it is the smallest one that leaves no document
    out. Each epoch of a source is a new permutation of its documents, and the
    last one ends with the document that fills the source's budget.

    Returns the columns of ``docs`` and ``mix_epoch`` (from 0), ``mix_block``
    (a stretch of about ``block_tokens`` words with all sources in proportion),
    ``mix_order`` (the place within the block), ``mix_weight`` (the source's) and
    ``mix_words``. Null sources are a source of their own. Sources without any
    word have weight 0 and pass once. Rows equal in id and text share their
    places. An empty table gives no rows.
    """
    rows = docs.withColumns({
        "mix_words": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
        "_doc": F.xxhash64("doc_id", "text"), "_source": F.struct("source")})
    small = checkpointed(rows.select("_source", "_doc", "mix_words"))
    sizes = checkpointed(small.groupBy("_source").agg(F.sum("mix_words").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shares = sizes.withColumn("share", F.col("size") / F.lit(float(max(total, 1))))
    power = F.pow("share", F.lit(solve_exponent(shares, entropy, max_repeats)))
    norm, least = shares.filter("share > 0").agg(F.sum(power), F.min(power / F.col("share"))).first()
    norm = norm or 1.0
    budget = budget or (total * norm / least if least else 0.0)
    repeats = F.when(F.col("size") > 0, F.col("mix_weight") * budget / F.col("size")).otherwise(1.0)
    plan = shares.withColumn("mix_weight", F.when(F.col("size") > 0, power / norm).otherwise(0.0)).withColumn("repeats", repeats)
    plan = plan.withColumn("epochs", F.floor(F.col("repeats") + 1e-9))
    plan = checkpointed(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("repeats") - F.col("epochs")) * F.col("size")))
    plan = bounded_broadcast(plan)

    # Where the partial epoch ends: first the part of the permutation, then the document in it.
    keyed = small.join(plan.select("_source", "epochs", "rest"), "_source").withColumn("key", _key(F.col("epochs")))
    keyed = keyed.withColumn("part", F.shiftright("key", 63 - PARTS_BITS))
    parts = keyed.groupBy("_source", "part").agg(F.sum("mix_words").alias("words"), F.first("rest").alias("rest"))
    through = F.sum("words").over(Window.partitionBy("_source").orderBy("part"))
    last = parts.withColumn("through", through).filter("through >= rest and through - words < rest")
    last = bounded_broadcast(checkpointed(last.select("_source", "part", (F.col("rest") - F.col("through") + F.col("words")).alias("need"))))
    within = F.sum("mix_words").over(Window.partitionBy("_source").orderBy("key"))
    ends = keyed.join(last, ["_source", "part"]).withColumn("within", within).filter("within - mix_words < need")
    ends = checkpointed(ends.groupBy("_source").agg(F.max("key").alias("end")))

    marks = bounded_broadcast(checkpointed(plan.join(ends, "_source", "left").select("_source", "mix_weight", "repeats", "epochs", "end")))
    copies = rows.join(marks, "_source").withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("epochs"))))
    copies = copies.withColumn("_key", _key(F.col("mix_epoch")))
    copies = copies.filter((F.col("mix_epoch") < F.col("epochs")) | (F.col("_key") <= F.col("end")))
    place = (F.col("mix_epoch") + F.col("_key") / F.lit(float(1 << 63))) / F.greatest("repeats", F.lit(1e-12))
    blocks = max(1, round(budget / block_tokens))
    return copies.select(*columns_but(docs, *ADDED), "mix_epoch",
                         F.least(F.lit(blocks - 1), F.floor(place * blocks)).cast("long").alias("mix_block"),
                         F.col("_key").alias("mix_order"), "mix_weight", "mix_words")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Where each document stands in the mixture of all sources."""
    mixed = mix_sources(read_corpus(spark, base, "documents"))
    return mixed.select("doc_id", "source", "mix_epoch", "mix_block", "mix_order", "mix_weight", "mix_words")
