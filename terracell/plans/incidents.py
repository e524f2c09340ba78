"""Conflict reports on the map: incidents merged from several feeds, and hotspots by density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.functions.text import classify_species
from terracell.operators.proximity import AXES, cube_of, cubes, in_space, link_near, near_cubes, near_points
from terracell.operators.scratch import Scratch
from terracell.plans.media import mined_events
from terracell.sources.tables import read_table

REPORT_FEED = "Report"
RECORD = ["feed", "record_id", "item_pos"]


def conflict_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mined media events and official reports in one table, with their day, species and position."""
    media = mined_events(spark, data_dir).select(
        F.col("source_type").alias("feed"), F.col("parent_id").alias("record_id"), "item_pos", "species",
        F.try_to_date("event_date", "yyyy-MM-dd").alias("day"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    reports = read_table(spark, data_dir, "conflict_reports").select(
        F.lit(REPORT_FEED).alias("feed"), F.col("report_id").alias("record_id"), F.lit(0).alias("item_pos"),
        classify_species(F.col("species")).alias("species"), F.col("incident_date").alias("day"), "lat", "lon")
    return media.unionByName(reports)


def merge_incidents(records: DataFrame, radius_km: float = 2.0, days: int = 3) -> DataFrame:
    """Records with the incident they belong to.

    Records of one species are linked if they are at most ``radius_km`` and ``days`` apart; an incident is all records
    joined by a chain of links and takes its name from the lowest of them. A record without a day or position is an
    incident of its own.
    """
    scratch = Scratch(records.sparkSession, "incidents")
    records = scratch.save(records, "records")
    located = F.col("day").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    linked = link_near(records.where(located), "lat", "lon", radius_km, ["species"], "day", days)
    columns = [*RECORD, "species", "day"]
    members = scratch.save(linked.select(*columns, "group"), "linked")
    alone = records.where(~located).select(*columns)
    first = F.min(F.struct(*RECORD))
    name = F.concat_ws(":", "first.feed", "first.record_id", "first.item_pos").alias("incident")
    groups = (members.groupBy("group").agg(first.alias("first"), F.min("day").alias("first_day"), F.count("*").alias("records"),
                                           F.count_distinct("feed").cast("int").alias("feeds"))
              .select("group", name, "first_day", "records", "feeds"))
    merged = members.join(groups, "group").select(*columns, "incident", "first_day", "records", "feeds")
    return merged.unionByName(alone.select(*columns, F.concat_ws(":", *RECORD).alias("incident"), F.col("day").alias("first_day"),
                                           F.lit(1).cast("long").alias("records"), F.lit(1).alias("feeds")))


def conflict_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, news and videos about the same conflict merged into incidents, so that one attack counts once."""
    return merge_incidents(conflict_records(spark, data_dir))


def dense_groups(points: DataFrame, key: str, lat: str, lon: str, radius_km: float, min_points: int) -> DataFrame:
    """``key``, ``hotspot``, ``is_core`` and ``size`` of every point with a position, by density clustering.

    A point with at least ``min_points`` points within the radius, itself included, is a core point. Core points joined
    by a chain of near core points form a hotspot, named by the lowest key among them. Other points join the hotspot of
    their nearest core point within the radius, or none. All points of a small cube are near each other, so a cube with
    enough points has only core points; neighbours are counted for the few points of the other cubes alone.
    """
    scratch = Scratch(points.sparkSession, "density")
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    placed = scratch.save(in_space(located, "lat", "lon").withColumn("cube", cube_of(radius_km)), "placed")
    filled = scratch.save(cubes(placed, ["cube"]), "cubes")
    sparse = filled.where(F.col("points") < min_points)
    sparse_points = placed.join(sparse.select("cube"), "cube", "left_semi")
    near = near_cubes(sparse, filled, radius_km)
    pairs = scratch.save(near.select(F.struct("a.cube").alias("a"), F.struct("b.cube").alias("b"), "sure", F.col("b.points").alias("points")), "pairs")
    whole = pairs.where("sure").groupBy(F.col("a.cube").alias("cube")).agg(F.sum("points").alias("near"))
    tested = near_points(pairs.where("not sure"), sparse_points, placed, ["cube"], radius_km).groupBy("p.key").agg(F.count("*").alias("more"))
    enough = F.coalesce("near", F.lit(0)) + F.coalesce("more", F.lit(0)) >= min_points
    few = sparse_points.join(whole, "cube", "left").join(tested, "key", "left").select("key", enough.alias("is_core"))
    marked = scratch.save(placed.join(few, "key", "left").withColumn("is_core", F.coalesce("is_core", F.lit(True))), "marked")

    cores = scratch.save(link_near(marked.where("is_core").select("key", "lat", "lon"), "lat", "lon", radius_km).select("key", "group"), "cores")
    names = cores.groupBy("group").agg(F.min("key").alias("hotspot"))
    core_hotspots = scratch.save(cores.join(names, "group").select("key", "hotspot"), "core_hotspots")
    others = marked.where("not is_core")
    apart = sum((F.col(f"p.{i}") - F.col(f"q.{i}")) * (F.col(f"p.{i}") - F.col(f"q.{i}")) for i in AXES)
    nearest = (near_points(pairs.select("a", "b"), others, marked.where("is_core"), ["cube"], radius_km)
               .groupBy("p.key").agg(F.min(F.struct(apart.alias("apart"), F.col("q.key").alias("core"))).alias("n")).select("key", "n.core"))
    edge = nearest.join(core_hotspots.withColumnRenamed("key", "core"), "core").select("key", "hotspot")
    grouped = core_hotspots.union(edge)
    sizes = grouped.groupBy("hotspot").agg(F.count("*").alias("size"))
    return (marked.select("key", "is_core").join(grouped.join(sizes, "hotspot"), "key", "left")
            .select(F.col("key").alias(key), "hotspot", "is_core", "size"))


def density_hotspots(spark: SparkSession, data_dir: str, radius_km: float = 1.0, min_points: int = 5) -> DataFrame:
    """Conflict reports grouped into hotspots of any shape and number; isolated reports belong to none."""
    return dense_groups(read_table(spark, data_dir, "conflict_reports"), "report_id", "lat", "lon", radius_km, min_points)
