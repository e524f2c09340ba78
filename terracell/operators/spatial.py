"""Point-in-polygon join as an equi-join on grid buckets.

A bare ``contains(polygon, point)`` join condition plans as a nested loop. Instead every polygon is
registered in the buckets its bounding box touches on a grid whose bucket size is chosen per polygon: the
finest of the power-of-two levels ``base * 2**L`` at which the polygon touches at most ``max_buckets``
buckets. A point is keyed once per level in use (``floor(x / size), floor(y / size)``), so each
``(point, polygon)`` pair meets in exactly one bucket, and the exact strict containment test only runs on
pairs that share a bucket and whose bounding boxes overlap. Small cells live at fine levels and large
boundary polygons at coarse ones; a large polygon is split over many buckets, so the points inside it are
spread over many join keys rather than one. Buckets shared by very many points (stacked geocodes) are
split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracell.functions.geometry import contains_sql

BASE_BUCKET_DEG = 1.0 / 64.0
MAX_LEVEL = 24


def _size(level):
    return F.lit(BASE_BUCKET_DEG) * F.pow(F.lit(2.0), level.cast("double"))


def polygon_level(geom: str, max_buckets: int) -> F.Column:
    """Finest bucket level at which the polygon's bounding box touches at most ``max_buckets`` buckets."""
    g = F.col(geom)
    expr = F.lit(MAX_LEVEL)
    for level in range(MAX_LEVEL, -1, -1):
        size = BASE_BUCKET_DEG * (2.0 ** level)
        nx = F.floor(g["maxx"] / size) - F.floor(g["minx"] / size) + 1
        ny = F.floor(g["maxy"] / size) - F.floor(g["miny"] / size) + 1
        expr = F.when(nx * ny <= max_buckets, F.lit(level)).otherwise(expr)
    return expr


def bucket_polygons(polygons: DataFrame, geom: str, max_buckets: int = 256) -> DataFrame:
    """One row per (polygon, bucket) at the polygon's level; adds ``_sj_level, _sj_bx, _sj_by``."""
    g = F.col(geom)
    lv = polygons.where(g.isNotNull() & g["minx"].isNotNull()).withColumn("_sj_level", polygon_level(geom, max_buckets))
    size = _size(F.col("_sj_level"))
    return (lv.withColumn("_sj_bx", F.explode(F.sequence(F.floor(g["minx"] / size), F.floor(g["maxx"] / size))))
              .withColumn("_sj_by", F.explode(F.sequence(F.floor(g["miny"] / size), F.floor(g["maxy"] / size)))))


def join_within(points: DataFrame, polygons: DataFrame, x: str, y: str, geom: str,
                max_buckets: int = 256) -> DataFrame:
    """Inner join of points to every polygon strictly containing them (edges and holes exclude).

    Points with a NULL coordinate match nothing. Output columns: all of ``points`` and all of ``polygons``.
    """
    buckets = bucket_polygons(polygons, geom, max_buckets)
    levels = sorted(r[0] for r in buckets.select("_sj_level").distinct().collect())
    if not levels:
        return points.join(polygons, F.lit(False), "inner")
    located = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    keyed = located.withColumn("_sj_level", F.explode(F.array(*[F.lit(v) for v in levels])))
    size = _size(F.col("_sj_level"))
    keyed = keyed.withColumn("_sj_bx", F.floor(F.col(x) / size)).withColumn("_sj_by", F.floor(F.col(y) / size))
    pairs = keyed.join(buckets, ["_sj_level", "_sj_bx", "_sj_by"], "inner")
    test = F.expr(contains_sql(f"`{geom}`", f"`{x}`", f"`{y}`"))
    return pairs.where(test).drop("_sj_level", "_sj_bx", "_sj_by")
