"""Prediction of conflict hotspots from the record of earlier reports, and its test on the past.

A cell's monthly reports follow a Poisson law whose rate has a gamma prior: the mean rate of the cell and its
neighbours, weighed as ``prior_months`` months of record. So cells with a short or empty record lean on their surroundings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracell.operators.clean import materialize
from terracell.operators.serial import assign_serial_ids
from terracell.operators.spatial import join_within
from terracell.plans.warehouse import grid_cells
from terracell.sources.tables import read_table

NEIGHBOUR_DEG = 0.027  # cells whose centres differ by at most this in longitude and latitude are neighbours
PRIOR_MONTHS = 12


def month_number(day: Column) -> Column:
    return (F.year(day) * 12 + F.month(day)).cast("int")


def reports_in_cells(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """``report_id``, ``month`` (its first day) and ``grid_id`` of dated reports strictly inside a cell."""
    dated = reports.where(F.col("incident_date").isNotNull()).select("report_id", F.trunc("incident_date", "month").alias("month"), "lon", "lat")
    return join_within(dated, cells.select("grid_id", F.col("geom").alias("_cell")), "lon", "lat", "_cell").select("report_id", "month", "grid_id")


def cell_centres(cells: DataFrame) -> DataFrame:
    return cells.select("grid_id", ((F.col("geom.minx") + F.col("geom.maxx")) / 2).alias("x"), ((F.col("geom.miny") + F.col("geom.maxy")) / 2).alias("y"))


def neighbour_counts(centres: DataFrame, counts: DataFrame, side: float = NEIGHBOUR_DEG) -> tuple[DataFrame, DataFrame]:
    """Per cell: ``neighbours`` (their number, itself included), and per cell and month the reports in all of them.

    Cells are first gathered by centre, so a spot on which many cells lie is compared once. Centres meet their
    neighbours in buckets as wide as the reach.
    """
    spots = centres.groupBy("x", "y").agg(F.count("*").alias("cells"))
    bucket = {axis: F.floor(F.col(axis) / side) for axis in "xy"}
    spread = spots.select("x", "y", F.explode(F.sequence(bucket["x"] - 1, bucket["x"] + 1)).alias("bx"), bucket["y"].alias("by"))
    spread = spread.select("x", "y", "bx", F.explode(F.sequence(F.col("by") - 1, F.col("by") + 1)).alias("by"))
    others = spots.select(F.col("x").alias("ox"), F.col("y").alias("oy"), "cells", bucket["x"].alias("bx"), bucket["y"].alias("by"))
    near = materialize(spread.join(others, ["bx", "by"]).where((F.abs(F.col("x") - F.col("ox")) <= side) & (F.abs(F.col("y") - F.col("oy")) <= side))
                       .select("x", "y", "ox", "oy", "cells"))
    sizes = near.groupBy("x", "y").agg(F.sum("cells").alias("neighbours"))
    at_spot = counts.join(centres, "grid_id").groupBy(F.col("x").alias("ox"), F.col("y").alias("oy"), "month").agg(F.sum("reports").alias("reports"))
    around = near.join(at_spot, ["ox", "oy"]).groupBy("x", "y", "month").agg(F.sum("reports").alias("around"))
    return (centres.join(sizes, ["x", "y"]).select("grid_id", "neighbours"),
            centres.join(around, ["x", "y"]).select("grid_id", "month", "around"))


def posterior(prior_months: float) -> dict[str, Column]:
    """``nearby``, ``expected`` and ``chance`` from the columns reports, around, neighbours and months."""
    nearby = F.coalesce(F.col("around") / F.nullif(F.col("months") * F.col("neighbours"), F.lit(0)), F.lit(0.0))
    shape, rate = F.col("reports") + prior_months * nearby, F.col("months") + F.lit(float(prior_months))
    return {"nearby": nearby, "expected": F.coalesce(shape / F.nullif(rate, F.lit(0.0)), F.lit(0.0)), "chance": 1 - F.pow(rate / (rate + 1), shape)}


def predict_hotspots(cells: DataFrame, reports: DataFrame, prior_months: float = PRIOR_MONTHS) -> DataFrame:
    """Per cell the reports so far and the chance of at least one in a coming month."""
    span = reports.agg(F.min("incident_date").alias("a"), F.max("incident_date").alias("b")).select(month_number(F.col("b")) - month_number(F.col("a")) + 1).first()[0] or 0
    centres = materialize(cell_centres(cells))
    counts = materialize(reports_in_cells(reports, cells).groupBy("grid_id", "month").agg(F.count("*").alias("reports")))
    sizes, around = neighbour_counts(centres, counts)
    own = counts.groupBy("grid_id").agg(F.sum("reports").alias("reports"))
    near = around.groupBy("grid_id").agg(F.sum("around").alias("around"))
    zero = F.lit(0).cast("long")
    known = (sizes.join(own, "grid_id", "left").join(near, "grid_id", "left")
             .select("grid_id", "neighbours", F.coalesce("reports", zero).alias("reports"), F.coalesce("around", zero).alias("around"), F.lit(span).alias("months")))
    return known.withColumns(posterior(prior_months)).select("grid_id", "reports", "months", "nearby", "expected", "chance")


def bayesian_hotspots(spark: SparkSession, data_dir: str, prior_months: float = PRIOR_MONTHS) -> DataFrame:
    """Each cell's chance of a conflict report in a coming month, steadied by its neighbours' record."""
    return predict_hotspots(grid_cells(read_table(spark, data_dir, "env_panel")), read_table(spark, data_dir, "conflict_reports"), prior_months)


def backtest(cells: DataFrame, reports: DataFrame, first_months: int = 12, flagged_share: float = 0.1,
             prior_months: float = PRIOR_MONTHS) -> DataFrame:
    """For each month after the first ones: how many of its reports lie in the cells flagged from earlier months alone.

    The cells expected to have most reports are flagged, up to ``flagged_share`` of all; equal ones go by ``grid_id``.
    """
    cells = materialize(cells)
    hits = materialize(reports_in_cells(reports, cells))
    counts = hits.groupBy("grid_id", "month").agg(F.count("*").alias("reports"))
    sizes, around = neighbour_counts(materialize(cell_centres(cells)), counts)
    ends = reports.agg(F.trunc(F.min("incident_date"), "month").alias("a"), F.trunc(F.max("incident_date"), "month").alias("b")).first()
    month, all_cells = F.explode(F.sequence(F.lit(ends["a"]).cast("date"), F.lit(ends["b"]).cast("date"), F.expr("interval 1 month"))), cells.count()
    flagged = math.ceil(round(all_cells * flagged_share, 6))
    before = Window.partitionBy("grid_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
    months = F.row_number().over(Window.partitionBy("grid_id").orderBy("month")) - 1
    record = (sizes.select("grid_id", "neighbours", month.alias("month")).join(counts, ["grid_id", "month"], "left").join(around, ["grid_id", "month"], "left")
              .select("grid_id", "month", "neighbours", so_far("reports"), so_far("around"), months.alias("months")).where(F.col("months") >= first_months))
    scored = record.select("grid_id", "month", "months", (-F.round(posterior(prior_months)["expected"], 10)).alias("order"))
    ranked = assign_serial_ids(scored, ["months", "order", "grid_id"], [F.col("months"), F.col("order"), F.substring("grid_id", 1, 6)], "place", 0)
    chosen = ranked.where(F.col("place") - (F.col("months") - first_months) * all_cells < flagged).select("grid_id", "month", F.lit(True).alias("hit"))
    caught = hits.join(chosen, ["grid_id", "month"], "left").groupBy("month", "report_id").agg(F.max("hit").alias("hit"))
    per_month = caught.groupBy("month").agg(F.count("*").alias("reports"), F.count("hit").alias("captured"))
    rate = F.col("captured") / F.nullif(F.col("reports"), F.lit(0))
    return (record.select("month").distinct().join(per_month, "month", "left")
            .select("month", F.lit(all_cells).cast("long").alias("cells"), F.lit(flagged).cast("long").alias("flagged"),
                    F.coalesce("reports", F.lit(0)).alias("reports"), F.coalesce("captured", F.lit(0)).alias("captured"))
            .withColumns({"hit_rate": rate, "lift": rate / (F.col("flagged") / F.col("cells"))}))


def hotspot_backtest(spark: SparkSession, data_dir: str, first_months: int = 12, flagged_share: float = 0.1) -> DataFrame:
    """Hotspot prediction tested on the past, month by month."""
    return backtest(grid_cells(read_table(spark, data_dir, "env_panel")), read_table(spark, data_dir, "conflict_reports"), first_months, flagged_share)
