import random

from pyspark.sql import functions as F

from terracell.functions import geometry as G
from terracell.operators.spatial import join_within


def test_geojson_kinds_and_repair(spark):
    rows = ['{"type":"Point","coordinates":[76.0,10.0]}', '{"type":"MultiPoint","coordinates":[]}',
            '{"type":"Polygon","coordinates":[[[0,0],[2,0],[2', None, '{"type":"LineString","coordinates":[[0,0],[1,1]]}']
    df = spark.createDataFrame([(r,) for r in rows], "geo string")
    out = df.select(G.geojson_kind("geo").alias("k"), G.geometry_from_geojson("geo", 0.0045).alias("g")).collect()
    assert [r["k"] for r in out] == ["Point", "empty", "malformed", "null", "malformed"]
    g = out[0]["g"]
    assert (round(g["minx"], 6), round(g["maxx"], 6), round(g["miny"], 6), round(g["maxy"], 6)) == (
        75.9955, 76.0045, 9.9955, 10.0045)
    assert all(r["g"] is None for r in out[1:])


def test_strict_containment_with_hole_and_enclave(spark):
    multi = ('{"type":"MultiPolygon","coordinates":[[[[0,0],[4,0],[4,4],[0,4],[0,0]],[[1,1],[3,1],[3,3],[1,3],[1,1]]],'
             '[[[2,2],[2.5,2],[2.5,2.5],[2,2.5],[2,2]]]]}')
    poly = spark.createDataFrame([(multi,)], "t string").select(G.geometry_from_geojson("t").alias("g"))
    pts = spark.createDataFrame([(0.5, 0.5, True), (1.5, 1.5, False), (2.2, 2.2, True), (4.0, 2.0, False),
                                 (1.0, 2.0, False), (3.5, 3.5, True)], "x double, y double, want boolean")
    got = pts.join(poly, how="left").select("want", G.contains("g", "x", "y").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_wkt_and_mercator(spark):
    df = spark.createDataFrame([("POLYGON((1 2, 3 2, 3 4, 1 4, 1 2))",)], "w string")
    g = df.select(G.geometry_from_wkt("w").alias("g")).first()["g"]
    assert (g["minx"], g["miny"], g["maxx"], g["maxy"]) == (1.0, 2.0, 3.0, 4.0)
    merc = spark.createDataFrame([('{"type":"Polygon","coordinates":[[[0,0],[20037508.342789244,0],[0,1000],[0,0]]]}',)],
                                 "t string")
    m = merc.select(G.mercator_to_wgs84(G.geometry_from_geojson("t")).alias("g")).first()["g"]
    assert abs(m["maxx"] - 180.0) < 1e-9 and abs(m["miny"]) < 1e-12


def test_bucket_join_equals_brute_force(spark):
    rnd = random.Random(3)
    cells = []
    for i in range(60):
        cx, cy = 76 + 0.018 * (i % 10), 10 + 0.018 * (i // 10)
        side = 0.018 if i % 2 else 0.009
        cells.append((f"c{i}", cx - side / 2, cy - side / 2, cx + side / 2, cy + side / 2))
    cells.append(("big", 75.9, 9.9, 77.0, 11.0))
    pts = [(j, 76 + rnd.random() * 0.2, 10 + rnd.random() * 0.12) for j in range(800)]
    pts += [(900, 76.0 + 0.009, 10.0), (901, None, 10.0)]
    cdf = spark.createDataFrame(cells, "grid_id string, a double, b double, c double, d double").select(
        "grid_id", G.box_geometry(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("geom"))
    pdf = spark.createDataFrame(pts, "pid long, x double, y double")
    got = {(r["pid"], r["grid_id"]) for r in join_within(pdf, cdf, "x", "y", "geom").collect()}
    want = {(p, c) for p, x, y in pts if x is not None for c, a, b, cc, d in cells if a < x < cc and b < y < d}
    assert got == want
