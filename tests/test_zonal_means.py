import math
import random

import pytest

from terracell.functions.geometry import geometry_from_wkt
from terracell.plans.features import LANDCOVER_ORIGIN, LANDCOVER_PIXEL_DEG, zonal_means

#: Corners in pixels: a square, a triangle that overlaps it, and a square without pixels.
CORNERS = {"a": [(0, 0), (6, 0), (6, 6), (0, 6)], "b": [(3, 1), (12.2, 2), (4, 11)], "c": [(50, 50), (53, 50), (53, 53), (50, 53)]}


def inside(x, y, corners):
    """Whether a convex outline, given counter-clockwise, holds the point."""
    return all((bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0 for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]))


def test_means_equal_testing_every_pixel_centre(spark):
    rng = random.Random(2)
    rows = [(x, y, month, rng.choice([None, math.nan, rng.uniform(-5, 40)]), None) for x in range(14) for y in range(14) for month in (1, 2)]
    pixels = spark.createDataFrame(rows + rows[:3], "px int, py int, month int, heat double, empty double")
    (x0, y0), d = LANDCOVER_ORIGIN, LANDCOVER_PIXEL_DEG
    outline = lambda corners: ", ".join(f"{x0 + x * d} {y0 + y * d}" for x, y in corners + corners[:1])
    cells = spark.createDataFrame([(k, f"POLYGON (({outline(c)}))") for k, c in CORNERS.items()], "grid_id string, wkt string")
    found = zonal_means(cells.select("grid_id", geometry_from_wkt("wkt").alias("geom")), pixels, ["heat", "empty"], ("month",)).collect()
    assert {(r.grid_id, r.month) for r in found} == {(k, m) for k in "ab" for m in (1, 2)} and len(found) == 4
    for r in found:
        held = [h for x, y, month, h, _ in rows + rows[:3] if month == r.month and inside(x + 0.5, y + 0.5, CORNERS[r.grid_id])]
        known = [h for h in held if h is not None and not math.isnan(h)]
        assert r.pixels == len(held) and r.heat == pytest.approx(sum(known) / len(known)) and r.empty is None
    assert zonal_means(cells.select("grid_id", geometry_from_wkt("wkt").alias("geom")), pixels.limit(0), ["heat"]).count() == 0
