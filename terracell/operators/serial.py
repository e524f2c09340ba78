"""Serial keys 1..N (or from a start value) in a stated order, without a global window over the fact.

Rows are numbered within *chunks*: coarse, order-preserving groups whose size is bounded (for example
``source`` and a block of line numbers). Chunk sizes are counted by an aggregation, their running offsets
come from a window over the small chunk table (per major key, plus one over the major keys), and each row's
key is its chunk offset plus its number within the chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terracell.operators.scratch import materialize


def assign_serial_ids(df: DataFrame, order: Sequence[Column | str], chunks: Sequence[Column],
                      id_col: str, start: int | Column = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    ``chunks`` are expressions whose lexicographic order agrees with ``order`` (every row of an earlier
    chunk sorts before every row of a later one); the first expression is the major key.
    """
    names = [f"_ch{i}" for i in range(len(chunks))]
    keyed = df.withColumns({n: c for n, c in zip(names, chunks)})
    ordered = [F.col(o) if isinstance(o, str) else o for o in order]
    numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(*names).orderBy(*ordered)))
    counts = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_cnt"))
    major, minor = names[0], names[1:]
    majors = counts.groupBy(major).agg(F.sum("_cnt").alias("_mcnt"))
    majors = majors.withColumn("_moff", F.coalesce(
        F.sum("_mcnt").over(Window.orderBy(major).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if minor:
        within = Window.partitionBy(major).orderBy(*minor).rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_coff", F.coalesce(F.sum("_cnt").over(within), F.lit(0)))
    else:
        counts = counts.withColumn("_coff", F.lit(0).cast("long"))
    offsets = (counts.join(majors.select(F.col(major).alias("_major"), "_moff"), F.col(major).eqNullSafe(F.col("_major")))
               .select(*[F.col(n).alias(f"{n}_of") for n in names], (F.col("_moff") + F.col("_coff")).alias("_off")))
    same = [F.col(n).eqNullSafe(F.col(f"{n}_of")) for n in names]
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(offsets, reduce(and_, same)).withColumn(
        id_col, (start_col + F.col("_off") + F.col("_rn") - 1).cast("long"))
    return out.drop(*names, *[f"{n}_of" for n in names], "_rn", "_off")


def number_sorted_rows(df: DataFrame, order: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering all rows ``start, start + 1, ...`` in ``order``, for orders without natural chunks.

    The rows are sorted once, by ranges, and written with their place in their range. Only the sizes of the ranges,
    one row each, are then needed to know how many rows come before a range.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranges.withColumn("_place", F.monotonically_increasing_id())
                         .select("*", F.shiftright("_place", 33).alias("_range")))  # the id holds the range above 33 bits
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    number = F.lit(start) + F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "_range").withColumn(id_col, number.cast("long")).drop("_range", "_place", "_before")
