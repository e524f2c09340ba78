"""Exact quantiles that need neither a whole group in memory nor in one sorted task.

A sketch first brackets each requested position between two values. Only values inside a bracket can be the answer;
all others matter by their number alone, so they are counted under the bracket edge below them. What is left of a
group, however large, is a few counts and its values near the requested positions. A running count over those finds
the neighbours of each position ``p * (n - 1)``, and the quantile is interpolated linearly between them (the
convention of pandas' ``describe`` and of an even-count median averaging the middle two).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracell.operators.scratch import materialize


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], accuracy: int = 1_000) -> DataFrame:
    """One row per group: ``n`` (non-null values) and one column per named probability.

    Groups without any non-null value do not appear; callers left-join onto their group list. ``accuracy`` sets how
    many values are ranked, never the result: about ``6 n / accuracy`` of a group for each probability, and all values
    of groups up to that size.
    """
    keys = list(keys)
    present = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 3 / accuracy  # the sketch's ranks are off by at most n / accuracy, on either side
    edges = [e for p in probs.values() for e in (max(p - margin, 0.0), min(p + margin, 1.0))]
    sizes = present.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_e"))
    # Written first, a short list of groups is known to be small and goes to the values instead of shuffling them by group.
    sizes = materialize(sizes.select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_n", "_e"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    brackets = [(F.col("_e")[i], F.col("_e")[i + 1]) for i in range(0, len(edges), 2)]
    near = reduce(or_, [F.col("_v").between(lo, hi) for lo, hi in brackets], F.col("_n") <= accuracy)
    below = F.greatest(F.lit(float("-inf")), *[F.when(F.col("_v") > hi, hi) for _, hi in brackets])
    counted = (present.join(sizes, same).withColumn("_near", near)
               .groupBy(*keys, "_n", "_near", F.when(F.col("_near"), F.col("_v")).otherwise(below).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    ordered = (Window.partitionBy(*keys).orderBy("_v", F.col("_near").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_first", F.col("_cum") - F.col("_c"))
    found = F.when(F.col("_near"), F.col("_v")).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (idx >= F.col("_first")) & (idx < F.col("_cum"))
            aggs.append(F.max(F.when(hit, found)).alias(f"_{name}_{side}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_t"))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for name in probs:
        lo, hi, t = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")
        cols.append(F.when(t == 0, lo).otherwise(lo + (hi - lo) * t).alias(name))
    return out.select(*cols)


def melt(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "measure",
         value: str = "value") -> DataFrame:
    """Wide to long: one row per key and listed column (Spark ``unpivot``)."""
    return df.unpivot(list(keys), list(columns), name, value)
