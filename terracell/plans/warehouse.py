"""Warehouse jobs: the grid dimension, the observation fact and the event fact, rebuilt or appended.

Tables are Parquet under the session's work folder. Key checks run before anything is written, and
appends take their starting serial key from the caller.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.operators.scratch import Scratch
from terracell.functions import geometry as GM
from terracell.functions.parsing import parse_decimal, parse_iso_date
from terracell.operators import clean as C
from terracell.operators.keys import KeyViolation, check_primary_key, key_violations, orphan_rows
from terracell.operators.serial import assign_serial_ids, number_sorted_rows
from terracell.operators.spatial import join_within
from terracell.plans.geocoding import located_places
from terracell.session import work_path
from terracell.sources import sinks
from terracell.sources.schemas import MEASURES
from terracell.sources.tables import read_table

log = logging.getLogger("terracell")

POINT_PAD_DEG = 0.0045  # a Point cell becomes its box widened by this on every side
SQUARE_SIDE_DEG = 0.018  # side of the square built around a cell centre
LINE_BLOCK = 65536
EVENT_COLUMNS = ["event_id", "place_id", "district", "range_name", "place_name", "conflict_type",
                 "geom_lon", "geom_lat", "grid_id"]
OBS_COLUMNS = ["obs_id", "grid_id", "obs_date", "year", "month", *MEASURES]


def first_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Each cell's first row (lowest source, then line), reduced by a map-side-combining aggregate."""
    return (raw.where(F.col("grid_id").isNotNull()).groupBy("grid_id")
            .agg(F.min_by(F.struct(*columns), F.struct("source", "line_no")).alias("_first"))
            .select("grid_id", "_first.*"))


def grid_cells(raw: DataFrame) -> DataFrame:
    """``grid_id, avg_elevation, avg_slope, geom``: first rows with parsed and repaired geometry.

    Deduplication runs before parsing, so only one GeoJSON text per cell is parsed.
    """
    first = first_rows(raw, ["geo", "elevation", "slope"])
    cells = first.select("grid_id", F.col("elevation").alias("avg_elevation"), F.col("slope").alias("avg_slope"),
                         GM.geometry_from_geojson("geo", POINT_PAD_DEG).alias("geom"))
    return cells.where(F.col("geom").isNotNull())


def grid_table(cells: DataFrame) -> DataFrame:
    return cells.select("grid_id", "avg_elevation", "avg_slope", F.col("geom.gtype").alias("geom_type"),
                        F.col("geom.minx").alias("min_lon"), F.col("geom.miny").alias("min_lat"),
                        F.col("geom.maxx").alias("max_lon"), F.col("geom.maxy").alias("max_lat"),
                        GM.geometry_to_geojson(F.col("geom")).alias("geom"))


def run_build_grid_master(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    grid = grid_table(grid_cells(read_table(spark, data_dir, "env_panel")))
    check_primary_key(grid, ["grid_id"], "grid dimension")
    return sinks.replace_table(grid, table_path)


def build_grid_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid dimension rebuilt from the raw panel: first row per cell, geometry parsed and repaired."""
    return run_build_grid_master(spark, data_dir, work_path(spark, "warehouse", "grid_master", fresh=True))


def observation_rows(raw: DataFrame) -> DataFrame:
    parsed = raw.select("source", "line_no", "grid_id", parse_iso_date(F.col("date")).alias("obs_date"),
                        "year", "month", *[parse_decimal(F.col(m)).alias(m) for m in MEASURES])
    return parsed


def run_build_observations(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Observation fact from the raw panel with serial keys in (source, line) order; bad rows quarantined."""
    raw = read_table(spark, data_dir, "env_panel")
    rows = observation_rows(raw)
    cells = grid_cells(raw).select("grid_id")
    bad_date = rows.where(F.col("obs_date").isNull())
    dated = rows.where(F.col("obs_date").isNotNull())
    orphans = orphan_rows(dated, cells, ["grid_id"])
    bad_date.write.mode("overwrite").parquet(f"{out_dir}/quarantine_invalid_date")
    orphans.write.mode("overwrite").parquet(f"{out_dir}/quarantine_unknown_cell")
    log.info("quarantined %s rows whose cell is not in the grid",
             spark.read.parquet(f"{out_dir}/quarantine_unknown_cell").count())
    loadable = dated.join(cells, "grid_id", "left_semi").unionByName(dated.where(F.col("grid_id").isNull()))
    keyed = assign_serial_ids(loadable, ["source", "line_no"],
                              [F.col("source"), F.floor(F.col("line_no") / LINE_BLOCK)], "obs_id")
    staged = Scratch(spark, "observations")
    loaded = staged.save(keyed.select(*OBS_COLUMNS), "checked")
    check_primary_key(loaded, ["obs_id"], "observation fact")  # a failed check leaves the old table as it is
    table = sinks.replace_table(loaded, f"{out_dir}/observations", partition_by=["year"])
    staged.drop("checked")
    return table.select(*OBS_COLUMNS)


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_build_observations(spark, data_dir, work_path(spark, "warehouse", "observations", fresh=True))


def observation_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose observations would break the grid key: their first row had no usable geometry."""
    raw = read_table(spark, data_dir, "env_panel")
    counts = raw.where(F.col("grid_id").isNotNull()).groupBy("grid_id").agg(F.count(F.lit(1)).alias("rows"))
    first = first_rows(raw, ["geo"]).withColumnRenamed("geo", "first_geo")
    lost = counts.join(grid_cells(raw).select("grid_id"), "grid_id", "left_anti")
    return lost.join(first, "grid_id").select("grid_id", "rows", "first_geo")


def grid_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometry kinds per source, with the cells whose first row (the one the grid keeps) is of that kind."""
    raw = read_table(spark, data_dir, "env_panel").withColumn("kind", GM.geojson_kind("geo"))
    per_kind = raw.groupBy("source", "kind").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.count_distinct("grid_id").alias("cells"))
    firsts = (raw.where(F.col("grid_id").isNotNull()).groupBy("grid_id")
              .agg(F.min_by(F.struct("source", "kind"), F.struct("source", "line_no")).alias("_f"))
              .groupBy(F.col("_f.source").alias("source"), F.col("_f.kind").alias("kind"))
              .agg(F.count(F.lit(1)).alias("first_rows")))
    return per_kind.join(firsts, ["source", "kind"], "left").select(
        "source", "kind", "rows", "cells", F.coalesce("first_rows", F.lit(0)).alias("first_rows"))


def warehouse_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated key values of the grid snapshot, the places and the gazetteer."""
    checks = [("warehouse_grid", "grid_id"), ("places", "place_id"), ("gazetteer", "query")]
    out = None
    for table, key in checks:
        one = key_violations(read_table(spark, data_dir, table), [key]).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "repeated_values",
            "repeated_rows")
        out = one if out is None else out.unionByName(one)
    return out


def warehouse_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid already in the warehouse, with its WKT polygons parsed."""
    grid = read_table(spark, data_dir, "warehouse_grid")
    return grid.select("grid_id", "avg_elevation", "avg_slope", GM.geometry_from_wkt("geom_wkt").alias("geom"))


def incoming_cells(cleaned: DataFrame) -> DataFrame:
    """Square cells from the cleaned panel's first row per cell (by source, date with NULLs last, line)."""
    order = F.struct("source", F.col("obs_date").isNull(), "obs_date", "line_no")
    first = (cleaned.where(F.col("grid_id").isNotNull()).groupBy("grid_id")
             .agg(F.min_by(F.struct("lon", "lat", "elevation", "slope"), order).alias("_f")).select("grid_id", "_f.*"))
    return first.select("grid_id", F.col("elevation").alias("avg_elevation"), F.col("slope").alias("avg_slope"),
                        GM.square_cell(F.col("lon"), F.col("lat"), SQUARE_SIDE_DEG).alias("geom"))


def merge_grid(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing cells unchanged plus incoming cells they lack (exact ``grid_id`` match)."""
    new = sinks.insert_missing(existing, incoming, ["grid_id"])
    cols = ["grid_id", "avg_elevation", "avg_slope", "geom"]
    return (existing.select(*cols, F.lit(False).alias("is_new"))
            .unionByName(new.select(*cols, F.lit(True).alias("is_new"))))


def _box_columns(df: DataFrame) -> DataFrame:
    return df.select("grid_id", "avg_elevation", "avg_slope", F.col("geom.minx").alias("min_lon"),
                     F.col("geom.miny").alias("min_lat"), F.col("geom.maxx").alias("max_lon"),
                     F.col("geom.maxy").alias("max_lat"), "is_new")


def merged_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = C.parse_panel(read_table(spark, data_dir, "env_panel"))
    return merge_grid(warehouse_cells(spark, data_dir), incoming_cells(cleaned))


def run_append_grid_master(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    merged = merged_grid(spark, data_dir)
    check_primary_key(merged, ["grid_id"], "merged grid")
    written = sinks.replace_table(merged.withColumn("geom_json", GM.geometry_to_geojson(F.col("geom"))), table_path)
    return _box_columns(written)


def append_grid_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse grid plus the cleaned panel's cells it lacks; existing rows win."""
    return run_append_grid_master(spark, data_dir, work_path(spark, "warehouse", "grid_merged", fresh=True))


def run_append_observations(spark: SparkSession, data_dir: str, table_path: str, start_id: int = 1) -> DataFrame:
    """Append the cleaned panel's dated rows with serial keys from ``start_id``; checked against the merged grid."""
    columns = ["source", "line_no", *OBS_COLUMNS]
    cleaned = C.clean_panel(read_table(spark, data_dir, "env_panel"), columns=columns).where(F.col("obs_date").isNotNull())
    grid = merged_grid(spark, data_dir).select("grid_id")
    if orphan_rows(cleaned, grid, ["grid_id"]).limit(1).count():
        raise KeyViolation("observations reference cells missing from the merged grid")
    keyed = number_sorted_rows(cleaned, ["source", "grid_id", "obs_date", "line_no"], "obs_id", start_id)
    sinks.append_table(keyed.select(*OBS_COLUMNS), table_path, partition_by=["year"])
    return spark.read.parquet(table_path).where(F.col("obs_id") >= start_id).select(*OBS_COLUMNS)


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_append_observations(spark, data_dir, work_path(spark, "warehouse", "observations_append", fresh=True))


def place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded places as points (lon, lat); unlocated places keep NULL coordinates."""
    return located_places(spark, data_dir).withColumnRenamed("long", "lon")


def link_places(points: DataFrame, cells: DataFrame) -> DataFrame:
    """(place, cell) pairs where the cell strictly contains the geocoded point."""
    return join_within(points, cells.select("grid_id", F.col("geom").alias("_cell")), "lon", "lat", "_cell").drop("_cell")


def place_cell_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left point-in-polygon join of every place to the cells containing it; unmatched places keep a NULL row."""
    points = place_points(spark, data_dir).select("place_id", "lon", "lat")
    cells = grid_cells(read_table(spark, data_dir, "env_panel"))
    pairs = link_places(points, cells).select("place_id", "grid_id")
    counts = pairs.groupBy("place_id").agg(F.count(F.lit(1)).alias("matches"))
    out = points.join(pairs, "place_id", "left").join(counts, "place_id", "left")
    return out.select("place_id", "lon", "lat", "grid_id", F.coalesce("matches", F.lit(0)).alias("matches"))


def linked_events(points: DataFrame, cells: DataFrame, start_id: int = 1) -> DataFrame:
    pairs = link_places(points, cells)
    events = pairs.select("place_id", "district", F.col("range").alias("range_name"),
                          F.col("place").alias("place_name"), F.col("conflict").alias("conflict_type"),
                          F.col("lon").alias("geom_lon"), F.col("lat").alias("geom_lat"), "grid_id")
    keyed = assign_serial_ids(events, ["place_id", "grid_id"], [F.floor(F.col("place_id") / 1048576)], "event_id",
                              start_id)
    return keyed.select(*EVENT_COLUMNS)


def _report_unlinked(points: DataFrame, events: DataFrame) -> int:
    unlinked = points.join(events.select("place_id").distinct(), "place_id", "left_anti").count()
    log.info("%s places lie outside every cell or have no coordinates", unlinked)
    return unlinked


def run_build_linked_events(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Event fact: each located place linked to every grid cell containing it, keys 1..N."""
    points = place_points(spark, data_dir)
    cells = grid_cells(read_table(spark, data_dir, "env_panel"))
    events = linked_events(points, cells)
    staged = Scratch(spark, "events")
    events = staged.save(events, "checked")
    if orphan_rows(events, cells, ["grid_id"]).limit(1).count():
        raise KeyViolation("events reference cells missing from the grid")
    written = sinks.replace_table(events, table_path)
    staged.drop("checked")
    _report_unlinked(points, written)
    return written.select(*EVENT_COLUMNS)


def build_linked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_build_linked_events(spark, data_dir, work_path(spark, "warehouse", "events", fresh=True))


def run_append_linked_events(spark: SparkSession, data_dir: str, table_path: str, start_id: int = 1) -> DataFrame:
    """Link places to the cells already in the warehouse (read back from its WKT) and append them as events."""
    points = place_points(spark, data_dir)
    cells = warehouse_cells(spark, data_dir)
    events = linked_events(points, cells, start_id)
    sinks.append_table(events, table_path)
    written = spark.read.parquet(table_path).where(F.col("event_id") >= start_id)
    _report_unlinked(points, written)
    return written.select(*EVENT_COLUMNS)


def append_linked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_append_linked_events(spark, data_dir, work_path(spark, "warehouse", "events_append", fresh=True))


def event_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw reported district: places, located, located outside every cell, and linked event rows."""
    points = place_points(spark, data_dir)
    cells = grid_cells(read_table(spark, data_dir, "env_panel"))
    pairs = link_places(points.select("place_id", "lon", "lat"), cells).select("place_id")
    per_place = pairs.groupBy("place_id").agg(F.count(F.lit(1)).alias("_links"))
    flagged = points.join(per_place, "place_id", "left")
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return flagged.groupBy("district").agg(
        F.count(F.lit(1)).alias("places"), F.count_if(F.col("lat").isNotNull()).alias("located"),
        F.count_if(located & F.col("_links").isNull()).alias("outside_grid"),
        F.coalesce(F.sum("_links"), F.lit(0)).alias("linked_rows"))


def cell_event_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells ranked by linked conflict events, with each cell's gap-filled mean land-surface temperature."""
    raw = read_table(spark, data_dir, "env_panel")
    points = place_points(spark, data_dir).select("place_id", "lon", "lat")
    pairs = link_places(points, grid_cells(raw))
    events = pairs.groupBy("grid_id").agg(F.count(F.lit(1)).alias("events"))
    lst = (C.clean_panel(raw, ["lst_celsius"], ["grid_id", "lst_celsius"]).where(F.col("grid_id").isNotNull()).groupBy("grid_id")
           .agg(F.avg("lst_celsius").alias("mean_lst")))
    ranked = events.join(lst, "grid_id", "left")
    return assign_rank(ranked)


def assign_rank(df: DataFrame) -> DataFrame:
    """rank 1..N by events descending, ties by grid_id (chunks: event count, then a grid_id prefix)."""
    keyed = assign_serial_ids(df, [F.col("events").desc(), "grid_id"],
                              [-F.col("events"), F.substring("grid_id", 1, 6)], "rank")
    return keyed.select("grid_id", "events", "mean_lst", F.col("rank").cast("int"))


def overlapping_boxes(cells: DataFrame, side: float = 0.05) -> DataFrame:
    """Pairs of cells whose boxes share an interior, with the shared area; found through buckets of ``side`` degrees.

    A box is listed in every bucket it touches; a pair is reported in the bucket that holds the lower left corner of
    its overlap, so it appears once.
    """
    tile = lambda c: F.floor(F.col(c) / side)
    spread = (cells.select("grid_id", "min_lon", "min_lat", "max_lon", "max_lat")
              .withColumn("bx", F.explode(F.sequence(tile("min_lon"), tile("max_lon"))))
              .withColumn("by", F.explode(F.sequence(tile("min_lat"), tile("max_lat")))))
    a, b = spread.alias("a"), spread.alias("b")
    low = {c: F.greatest(F.col(f"a.min_{c}"), F.col(f"b.min_{c}")) for c in ("lon", "lat")}
    high = {c: F.least(F.col(f"a.max_{c}"), F.col(f"b.max_{c}")) for c in ("lon", "lat")}
    return (a.join(b, (F.col("a.bx") == F.col("b.bx")) & (F.col("a.by") == F.col("b.by")) & (F.col("a.grid_id") < F.col("b.grid_id")))
            .where((high["lon"] > low["lon"]) & (high["lat"] > low["lat"]))
            .where((F.floor(low["lon"] / side) == F.col("a.bx")) & (F.floor(low["lat"] / side) == F.col("a.by")))
            .select(F.col("a.grid_id").alias("grid_a"), F.col("b.grid_id").alias("grid_b"),
                    ((high["lon"] - low["lon"]) * (high["lat"] - low["lat"])).alias("overlap_area")))


def grid_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the merged grid that overlap, so that a point can lie in both."""
    return overlapping_boxes(append_grid_master(spark, data_dir))
