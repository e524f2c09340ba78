"""Geocoding against a gazetteer of recorded geocoder answers.

The gazetteer holds one row per query string with the answer's coordinates (NULL for a recorded miss).
Lookups are equi-joins on the exact query text. Each distinct normalised place is resolved once, so a
place reported thousands of times costs one lookup, and the answer is joined back to every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracell.functions.text import normalize_place

LADDER_SUFFIX = "Kerala, India"
HINT_SUFFIX = "Kerala"
LADDER_LEVELS = 5


def fallback_queries(p: Column, r: Column, d: Column, suffix: str = LADDER_SUFFIX) -> Column:
    """The five queries of the ladder, most specific first; empty parts are kept."""
    s = F.lit(suffix)
    return F.array(F.concat_ws(", ", p, r, d, s), F.concat_ws(", ", p, d, s), F.concat_ws(", ", p, s),
                   F.concat_ws(", ", r, d, s), F.concat_ws(", ", d, s))


def with_normalized_parts(places: DataFrame, place="place", range_="range", district="district") -> DataFrame:
    return places.withColumns({"_p": normalize_place(F.col(place)), "_r": normalize_place(F.col(range_)),
                               "_d": normalize_place(F.col(district))})


def ladder_candidates(norm: DataFrame) -> DataFrame:
    """Distinct normalised parts with each of their queries and its level (1..5)."""
    triples = norm.select("_p", "_r", "_d").distinct()
    return triples.select("_p", "_r", "_d", F.posexplode(fallback_queries(F.col("_p"), F.col("_r"), F.col("_d")))
                          .alias("_pos", "query")).withColumn("match_level", (F.col("_pos") + 1).cast("int")).drop("_pos")


def answered(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with both coordinates."""
    return gazetteer.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("query", "lat", "lon")


def geocode_fallback(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Places with ``lat``, ``long`` and ``match_level`` of the first ladder query the gazetteer answers."""
    norm = with_normalized_parts(places)
    hits = ladder_candidates(norm).join(answered(gazetteer), "query", "inner")
    best = hits.groupBy("_p", "_r", "_d").agg(
        F.min_by(F.struct("lat", "lon", "match_level"), "match_level").alias("_best"))
    out = norm.join(best, ["_p", "_r", "_d"], "left")
    return out.select(*places.columns, F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("long"),
                      F.col("_best.match_level").alias("match_level"))


def hinted_query(name: Column, district: Column, suffix: str = HINT_SUFFIX) -> Column:
    """The text miner's single query: ``name, district or '', Kerala``."""
    return F.concat(name, F.lit(", "), F.coalesce(district, F.lit("")), F.lit(", " + suffix))
