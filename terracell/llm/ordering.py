"""Positions of rows in a global order, without a window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracell.operators.scratch import Scratch

ROW_BITS = 33  # monotonically_increasing_id keeps the row's number within its partition in the lowest 33 bits


def number_rows(rows: DataFrame, order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in the given order; saved in ``scratch`` under ``name``.

    Rows are range-partitioned and sorted, so each partition's rows need only the number of rows in the partitions
    before it. That table has one row a partition.
    """
    placed = scratch.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_seq", F.monotonically_increasing_id()), name)
    part = F.shiftright("_seq", ROW_BITS).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(part).agg(F.count("*").alias("_n")).select(
        "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.shiftleft("_part", ROW_BITS)).alias("_shift"))
    return (placed.withColumn("_part", part).join(F.broadcast(shifts), "_part")
            .withColumn("position", F.col("_seq") + F.col("_shift")).drop("_part", "_seq", "_shift"))
