"""Groups of points that are linked by short distances on the globe, without comparing all pairs of points.

Points are placed in space (kilometres from the Earth's centre), where a great-circle distance is a chord and neither
the poles nor the date line need care. Small cubes, an eighth of the radius wide, hold points that all lie within the
radius of each other; such points are one node, however many they are. Two nodes are linked without a look at their
points if even the far corners of what they hold are near enough. Only where the corners leave it open, and no chain of
other links has joined the two nodes yet, are their points compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracell.operators.components import connected_groups
from terracell.operators.scratch import Scratch

EARTH_KM = 6371.0
PARTS = 8  # cubes along one radius
AXES = ["x", "y", "z"]


def chord(radius_km: float) -> float:
    """Straight distance between two points whose great-circle distance is ``radius_km``."""
    return 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))


def in_space(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """``df`` with ``x``, ``y`` and ``z`` in kilometres."""
    lat, lon = F.radians(lat), F.radians(lon)
    return df.withColumns({"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)})


def square(distance: Sequence[Column]) -> Column:
    return sum(d * d for d in distance)


def cube_of(radius_km: float) -> Column:
    """struct(x, y, z): the number of the small cube that holds the point."""
    return F.struct(*[F.floor(F.col(axis) * PARTS / chord(radius_km)).alias(axis) for axis in AXES])


def cubes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each of ``keys`` (one of them ``cube``): the extent and number of the points in it."""
    extent = [f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("low", F.min), ("high", F.max))]
    return points.groupBy(*keys).agg(F.count("*").alias("points"), *extent)


def near_cubes(a: DataFrame, b: DataFrame, radius_km: float, same: Sequence[str] = (), day: str | None = None, days: int = 0) -> DataFrame:
    """Pairs of cubes of ``a`` and ``b`` (as structs) that may hold points within the radius; ``sure``: all points are.

    Cubes meet in buckets two radii wide, where those of ``b`` stand once and those of ``a`` wherever they reach.
    """
    side, reach, span = 2 * PARTS, PARTS + 1, 2 * days + 2
    left, right = a.select(F.struct("*").alias("a")), b.select(F.struct("*").alias("b"))
    keys = []
    for axis in AXES:
        at = F.col(f"a.cube.{axis}")
        left = left.withColumn(f"_{axis}", F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))))
        right = right.withColumn(f"_{axis}", F.floor(F.col(f"b.cube.{axis}") / side))
        keys.append(f"_{axis}")
    if day:
        at = F.unix_date(F.col(f"a.{day}"))
        left = left.withColumn("_day", F.explode(F.sequence(F.floor((at - days) / span), F.floor((at + days) / span))))
        right = right.withColumn("_day", F.floor(F.unix_date(F.col(f"b.{day}")) / span))
        keys.append("_day")
    for name in same:
        left, right = left.withColumn(f"_{name}", F.col(f"a.{name}")), right.withColumn(f"_{name}", F.col(f"b.{name}"))
        keys.append(f"_{name}")
    gap = [F.greatest(F.col(f"a.low_{i}") - F.col(f"b.high_{i}"), F.col(f"b.low_{i}") - F.col(f"a.high_{i}"), F.lit(0.0)) for i in AXES]
    most = [F.greatest(F.col(f"a.high_{i}") - F.col(f"b.low_{i}"), F.col(f"b.high_{i}") - F.col(f"a.low_{i}")) for i in AXES]
    limit = chord(radius_km) ** 2
    pairs = left.join(right, keys).where(square(gap) <= limit)
    if day:
        pairs = pairs.where(F.abs(F.datediff(f"a.{day}", f"b.{day}")) <= days)
    return pairs.select("a", "b", (square(most) <= limit).alias("sure"))


def near_points(pairs: DataFrame, a: DataFrame, b: DataFrame, keys: Sequence[str], radius_km: float) -> DataFrame:
    """Pairs of points (as structs ``p`` and ``q``) within the radius, from pairs of cubes given by their ``keys``."""
    left = a.select(F.struct(*keys).alias("a"), F.struct("*").alias("p"))
    right = b.select(F.struct(*keys).alias("b"), F.struct("*").alias("q"))
    apart = [F.col(f"p.{axis}") - F.col(f"q.{axis}") for axis in AXES]
    return pairs.join(left, "a").join(right, "b").where(square(apart) <= chord(radius_km) ** 2)


def link_near(points: DataFrame, lat: str, lon: str, radius_km: float, same: Sequence[str] = (),
              day: str | None = None, days: int = 0) -> DataFrame:
    """``points`` with ``group``, equal for points joined by a chain of links; all of them need a position.

    Two points are linked if they are at most ``radius_km`` apart, equal in the columns ``same`` and, where ``day`` is
    given, at most ``days`` apart in it.
    """
    scratch = Scratch(points.sparkSession, "near")
    keys = [*same, *([day] if day else []), "cube"]
    placed = scratch.save(in_space(points, lat, lon).withColumn("cube", cube_of(radius_km)), "placed")
    nodes = scratch.save(cubes(placed, keys), "nodes")
    node = {side: F.struct(*[F.col(f"{side}.{key}").alias(key) for key in keys]) for side in "ab"}
    pairs = near_cubes(nodes, nodes, radius_km, same, day, days).select(node["a"].alias("a"), node["b"].alias("b"), "sure")
    pairs = scratch.save(pairs.where("a < b"), "pairs")
    groups = connected_groups(pairs.where("sure"), scratch, "sure")

    def named(df: DataFrame, column: str, groups: DataFrame, name: str) -> DataFrame:
        found = groups.select(F.col("node").alias(column), F.col("lowest").alias("_lowest"))
        return df.join(found, column, "left").withColumn(name, F.coalesce("_lowest", column)).drop("_lowest")

    still_open = named(named(pairs.where("not sure"), "a", groups, "group_a"), "b", groups, "group_b").where("group_a != group_b")
    spots = placed.select(*keys, *AXES).distinct()
    found = near_points(still_open, spots, spots, keys, radius_km).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    joined = connected_groups(found, scratch, "found")
    own = named(placed.withColumn("_node", F.struct(*keys)), "_node", groups, "_group")
    return named(own, "_group", joined, "group").drop("_node", "_group", "cube", *AXES)
