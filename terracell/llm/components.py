"""Connected components of a link table, by joins that shorten paths until nothing changes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracell.operators.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that is not itself the smallest.

    ``links`` has the columns ``a`` and ``b``. Each round points every node at its lowest neighbour's lowest
    neighbour and links its other neighbours to that one. The tables of a round replace those of the last.
    """
    pairs = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .distinct(), f"{name}-0")
    state = None
    for step in count(1):
        now = pairs.agg(F.count("*"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
        floor = scratch.save(pairs.groupBy("high").agg(F.min("low").alias("floor")), f"{name}-floor-{step}")
        others = (pairs.join(floor, "high").where("low != floor")
                  .select(F.col("low").alias("high"), F.col("floor").alias("low")))
        linked = floor.select("high", F.col("floor").alias("low")).union(others).alias("l")
        above = floor.select(F.col("high").alias("_node"), F.col("floor").alias("_floor"))
        pairs = scratch.save(linked.join(above, F.col("low") == F.col("_node"), "left")
                             .select("high", F.coalesce("_floor", "low").alias("low")).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}", f"{name}-floor-{step}")
