"""Geocoding jobs: the five-level fallback ladder over the recorded geocoder answers, and its reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracell.operators import geocode as G
from terracell.functions.text import normalize_place
from terracell.operators.clean import materialize
from terracell.operators.fuzzy import similar_names
from terracell.session import work_path
from terracell.sources import sinks
from terracell.sources.tables import read_table

log = logging.getLogger("terracell")


def located_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every places row with the ladder's ``lat``, ``long`` and ``match_level`` (NULL when unresolved)."""
    return G.geocode_fallback(read_table(spark, data_dir, "places"), read_table(spark, data_dir, "gazetteer"))


def success_rate(geocoded: DataFrame) -> DataFrame:
    located = F.col("lat").isNotNull()
    return geocoded.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(located).alias("located"),
        (F.lit(100.0) * F.count_if(located) / F.count(F.lit(1))).alias("success_pct"),
        F.count_distinct(F.when(located, F.struct("lat", "long"))).alias("distinct_points"))


def run_geocode_places(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Geocode the places, write them as headered text and log the success rate."""
    geocoded = materialize(located_places(spark, data_dir))
    sinks.write_csv(geocoded, f"{out_dir}/geocoded_places")
    rate = success_rate(geocoded).first()
    log.info("geocoded %s of %s places (%.2f%%)", rate["located"], rate["rows"], rate["success_pct"] or 0.0)
    return geocoded


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_geocode_places(spark, data_dir, work_path(spark, "geocode_places", fresh=True))


def geocode_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_rate(located_places(spark, data_dir))


def geocode_match_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places resolved per ladder level, with how many distinct points and the largest stack on one point."""
    geo = located_places(spark, data_dir)
    per_point = geo.groupBy("match_level", "lat", "long").agg(F.count(F.lit(1)).alias("_n"))
    return per_point.groupBy("match_level").agg(
        F.sum("_n").alias("places"),
        F.count_if(F.col("lat").isNotNull() & F.col("long").isNotNull()).alias("distinct_points"),
        F.max(F.when(F.col("match_level").isNotNull(), F.col("_n"))).alias("max_stack"))


def unresolved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ladder queries still to send to an external geocoder: tried by some place and never recorded."""
    places = read_table(spark, data_dir, "places")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    norm = G.with_normalized_parts(places)
    weights = norm.groupBy("_p", "_r", "_d").agg(F.count(F.lit(1)).alias("_rows"))
    cand = G.ladder_candidates(norm)
    win = (cand.join(G.answered(gazetteer), "query", "inner")
           .groupBy("_p", "_r", "_d").agg(F.min("match_level").alias("_win")))
    tried = (cand.join(win, ["_p", "_r", "_d"], "left")
             .where(F.col("_win").isNull() | (F.col("match_level") <= F.col("_win")))
             .groupBy("_p", "_r", "_d", "query").agg(F.min("match_level").alias("match_level")))
    unknown = tried.join(gazetteer.select("query"), "query", "left_anti")
    return (unknown.join(weights, ["_p", "_r", "_d"]).groupBy("query")
            .agg(F.min("match_level").alias("level"), F.sum("_rows").alias("places")))


def approx_distinct_places(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct normalised place names per normalised district, estimated with mergeable HLL sketches."""
    norm = G.with_normalized_parts(read_table(spark, data_dir, "places"))
    return norm.groupBy(F.col("_d").alias("district")).agg(
        F.count(F.lit(1)).alias("places"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("_p")), lg_config_k)).alias("distinct_places"))


def geocode_tolerant(places: DataFrame, gazetteer: DataFrame, max_edits: int = 2, max_share: float = 0.2) -> DataFrame:
    """Locate places whose names may be misspelt, before falling back to their range or district.

    ``places`` has ``place_id`` and the normalised parts ``_p`` (place), ``_r`` and ``_d``. The ladder's queries that
    name the place come first. Then a gazetteer name with at most ``max_edits`` typing errors, and no more than
    ``max_share`` of the place's length, is taken (``match_level`` 0): the one with the fewest errors, then one whose
    query names the district. Queries for the range or district alone come last.
    """
    parts = ["_p", "_r", "_d"]
    triples = materialize(places.select(*parts).distinct())
    ladder = (G.ladder_candidates(triples).join(G.answered(gazetteer), "query").groupBy(*parts)
              .agg(F.min_by(F.struct("lat", "lon", "match_level"), "match_level").alias("ladder")))
    ladder = materialize(triples.join(ladder, parts, "left"))
    missed = ladder.where(F.col("ladder").isNull() | (F.col("ladder.match_level") > 3)).select(*parts)
    named = (gazetteer.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("query", "lat", "lon", normalize_place(F.col("name")).alias("known")).where("known != ''"))
    allowed = F.least(F.lit(max_edits), F.length("asked") * max_share + 1e-9)
    similar = similar_names(missed.select(F.col("_p").alias("asked")), named.select("known"), allowed)
    order = F.struct("edits", (~F.lower("query").contains(F.col("_d"))).alias("elsewhere"), "query")
    tolerant = (missed.join(similar, F.col("_p") == F.col("asked")).join(named, "known").groupBy(*parts)
                .agg(F.min_by(F.struct("lat", "lon", F.lit(0).alias("match_level"), F.col("known").alias("found_name"), "edits"), order).alias("tolerant")))
    best = ladder.join(tolerant, parts, "left")
    pick = lambda field: F.coalesce(F.col(f"tolerant.{field}"), F.col(f"ladder.{field}"))
    return places.join(best, parts, "left").select(
        "place_id", F.col("_p").alias("asked"), pick("lat").alias("lat"), pick("lon").alias("long"), pick("match_level").alias("match_level"),
        "tolerant.found_name", "tolerant.edits")
