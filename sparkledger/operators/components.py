"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.session import bounded_broadcast, checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for every node with a link.

    In each pass all neighbours of a node move to the smallest of them, first the
    larger ones and then the smaller ones, until every node hangs on its root.
    The passes grow with the logarithm of the longest chain of links.
    """
    pairs = links.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).filter("big > small").distinct()
    pairs = checkpointed(pairs)
    state = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if found == state:
            return pairs.select(F.col("big").alias("node"), F.col("small").alias("root")).union(
                pairs.select("small", "small")).distinct()
        state = found
        both = pairs.union(pairs.select(F.col("small").alias("big"), F.col("big").alias("small")))
        least = checkpointed(both.groupBy("big").agg(F.least(F.min("small"), F.col("big")).alias("least")))
        pairs = both.filter("small > big").join(bounded_broadcast(least), "big").select(F.col("small").alias("big"), F.col("least").alias("small"))
        pairs = checkpointed(pairs.filter("big > small").distinct())
        least = checkpointed(pairs.groupBy("big").agg(F.min("small").alias("least")))
        joined = pairs.join(bounded_broadcast(least), "big")
        pairs = checkpointed(joined.select(F.explode(F.array(F.struct("big", F.col("least").alias("small")), F.struct(F.col("small").alias("big"), F.col("least").alias("small")))).alias("p"))
                             .select("p.*").filter("big > small").distinct())
