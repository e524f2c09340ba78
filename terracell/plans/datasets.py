"""Gap-free modelling data sets: every cell in every month, and months on a hexagonal grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracell.functions.hexgrid import hex_axial, hex_id
from terracell.operators.clean import materialize
from terracell.plans.features import CROPLAND_CLASS, LANDCOVER_ORIGIN, LANDCOVER_PIXEL_DEG, crop_shares, temporal_rollup
from terracell.plans.hotspots import cell_centres, reports_in_cells
from terracell.plans.warehouse import grid_cells
from terracell.session import work_path
from terracell.sources import sinks
from terracell.sources.schemas import MEASURES
from terracell.sources.tables import read_table

HEX_EDGE_KM = 3.229


def every_month(cells: DataFrame, monthly: DataFrame, measures: list[str]) -> DataFrame:
    """Each cell in each calendar month from the first to the last one in ``monthly``, with all gaps filled.

    A missing value comes from the cell's nearest earlier month that has one, else from the nearest later one.
    ``observed`` tells months that ``monthly`` has for the cell.
    """
    ends = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    months = F.sequence(F.lit(ends["first"]).cast("date"), F.lit(ends["last"]).cast("date"), F.expr("interval 1 month"))
    known = monthly.select("grid_id", "month", *measures, F.lit(True).alias("observed"))
    calendar = cells.select("grid_id", F.explode(months).alias("month")).join(known, ["grid_id", "month"], "left")
    by_month = Window.partitionBy("grid_id").orderBy("month")
    earlier, later = by_month.rowsBetween(Window.unboundedPreceding, 0), by_month.rowsBetween(0, Window.unboundedFollowing)
    filled = [F.coalesce(F.last(m, ignorenulls=True).over(earlier), F.first(m, ignorenulls=True).over(later)).alias(m) for m in measures]
    return calendar.select("grid_id", "month", F.coalesce("observed", F.lit(False)).alias("observed"), *filled)


def run_simulation_export(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the table of all cells and months, partitioned by year."""
    cells = materialize(grid_cells(read_table(spark, data_dir, "env_panel")))
    monthly = materialize(temporal_rollup(spark, data_dir, cells))
    reports = (reports_in_cells(read_table(spark, data_dir, "conflict_reports"), cells).groupBy("grid_id", "month").agg(F.count("*").alias("reports")))
    centres = cell_centres(cells).select("grid_id", F.col("x").alias("centre_lon"), F.col("y").alias("centre_lat"))
    crops = crop_shares(cells, read_table(spark, data_dir, "landcover"))
    terrain = cells.select("grid_id", "avg_elevation", "avg_slope").join(centres, "grid_id").join(crops, "grid_id", "left")
    columns = ["grid_id", "month", "observed", "centre_lon", "centre_lat", *MEASURES, "avg_elevation", "avg_slope", "crop_share"]
    table = (every_month(cells, monthly, MEASURES).join(terrain, "grid_id").join(reports, ["grid_id", "month"], "left")
             .select(*columns, F.coalesce("reports", F.lit(0)).alias("reports"), F.year("month").alias("year")))
    return sinks.replace_table(table, table_path, partition_by=["year"]).drop("year")


def simulation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell in every month with its environment, terrain, cropland and conflict reports."""
    return run_simulation_export(spark, data_dir, work_path(spark, "simulation_export", fresh=True))


def hex_month_dataset(spark: SparkSession, data_dir: str, edge_km: float = HEX_EDGE_KM) -> DataFrame:
    """Environment, terrain, cropland and conflict reports per hexagon and month.

    Each cell counts once in a hexagon's means, however many readings it has. Months without a reading are left out.
    """
    def hexagon(lon, lat):
        return hex_id(hex_axial(lon, lat, edge_km)).alias("hex_id")

    cells = materialize(grid_cells(read_table(spark, data_dir, "env_panel")))
    placed = materialize(cell_centres(cells).select("grid_id", hexagon(F.col("x"), F.col("y"))).join(cells.drop("geom"), "grid_id"))
    monthly = (temporal_rollup(spark, data_dir, cells).join(placed, "grid_id").groupBy("hex_id", "month")
               .agg(F.count("*").alias("cells"), *[F.avg(m).alias(m) for m in MEASURES]))
    terrain = placed.groupBy("hex_id").agg(F.avg("avg_elevation").alias("avg_elevation"), F.avg("avg_slope").alias("avg_slope"))
    x, y = [F.lit(origin) + (F.col(p) + 0.5) * LANDCOVER_PIXEL_DEG for origin, p in zip(LANDCOVER_ORIGIN, ("px", "py"))]
    crops = (read_table(spark, data_dir, "landcover").groupBy(hexagon(x, y))
             .agg(F.avg((F.col("class_code") == CROPLAND_CLASS).cast("double")).alias("crop_share")))
    reports = (read_table(spark, data_dir, "conflict_reports").where("incident_date is not null and lat is not null and lon is not null")
               .groupBy(hexagon(F.col("lon"), F.col("lat")), F.trunc("incident_date", "month").alias("month")).agg(F.count("*").alias("reports")))
    return (monthly.join(terrain, "hex_id").join(crops, "hex_id", "left").join(reports, ["hex_id", "month"], "left")
            .select("hex_id", "month", "cells", *MEASURES, "avg_elevation", "avg_slope", "crop_share", F.coalesce("reports", F.lit(0)).alias("reports")))
