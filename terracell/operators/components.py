"""Connected groups of a link table, by joins that shorten paths until nothing changes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracell.operators.scratch import Scratch


def connected_groups(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``lowest``, the lowest node reachable, for all linked nodes but the lowest ones themselves.

    ``links`` has the columns ``a`` and ``b`` of any type that has an order. Every round first hangs each node's higher
    neighbours, then its lower ones, onto the lowest node among them; a few rounds suffice even for long chains.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lowest")).distinct()
    pairs, state = scratch.save(pairs, f"{name}-0"), None
    for step in count(1):
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "lowest").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs
        state = now
        both = pairs.union(pairs.select("lowest", "node")).toDF("node", "other")
        floors = both.groupBy("node").agg(F.min("other").alias("floor")).select("node", F.least("node", "floor").alias("floor"))
        higher = both.join(floors, "node").where("other > node").select(F.col("other").alias("node"), F.col("floor").alias("other")).distinct()
        higher = scratch.save(higher, f"{name}-higher-{step}")
        floors = higher.groupBy("node").agg(F.min("other").alias("floor"))
        lower = higher.join(floors, "node").where("other != floor").select("other", "floor")
        pairs = scratch.save(lower.union(floors).toDF("node", "lowest").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}", f"{name}-higher-{step}")
