"""Planar geometry as Spark columns.

A geometry is a struct ``{gtype, polys, minx, miny, maxx, maxy}`` where ``polys`` is
``array<array<array<struct<x, y>>>>``: polygons, each a list of rings (outer ring first, then holes), each
a list of vertices in degrees (x = longitude). Everything is Spark SQL with array higher-order functions,
so no Python runs per row.

Containment is strict: a point on an edge or vertex is outside, and a point in (or on) a hole is outside.
The bounding-box test runs first, and axis-aligned rectangles (grid cells) never reach the ring walk.

Functions taking a column *name* build SQL text, because nested lambdas read most clearly there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEOM_KINDS = ["Point", "MultiPoint", "Polygon", "MultiPolygon"]

_SCHEMA = {
    "Point": "struct<type:string, coordinates:array<double>>",
    "MultiPoint": "struct<type:string, coordinates:array<array<double>>>",
    "Polygon": "struct<type:string, coordinates:array<array<array<double>>>>",
    "MultiPolygon": "struct<type:string, coordinates:array<array<array<array<double>>>>>",
}

WEB_MERCATOR_HALF_WORLD = 20037508.342789244  # EPSG:3857 x of longitude 180, metres
EARTH_RADIUS_M = 6378137.0  # EPSG:3857 sphere radius, metres


def _q(name: str) -> str:
    return name if name.startswith("`") else f"`{name}`"


def _pt(p: str) -> str:
    return f"named_struct('x', try_element_at({p}, 1), 'y', try_element_at({p}, 2))"


def _parsed(text: str, kind: str) -> str:
    return f"from_json({text}, '{_SCHEMA[kind]}')"


def geojson_kind(text_col: str) -> Column:
    """'null', 'malformed' (not valid JSON or of an unknown type), 'empty' (valid, no coordinates) or the type."""
    return F.expr(geojson_kind_sql(text_col))


def geojson_kind_sql(text_col: str) -> str:
    t = _q(text_col)
    npos = {
        "Point": f"if(size(coalesce({_parsed(t, 'Point')}.coordinates, array())) >= 2, 1, 0)",
        "MultiPoint": f"size(filter(coalesce({_parsed(t, 'MultiPoint')}.coordinates, array()), p -> size(p) >= 2))",
        "Polygon": f"aggregate(coalesce({_parsed(t, 'Polygon')}.coordinates, array()), 0, (a, r) -> a + size(r))",
        "MultiPolygon": (f"aggregate(coalesce({_parsed(t, 'MultiPolygon')}.coordinates, array()), 0, "
                         f"(a, g) -> a + aggregate(g, 0, (b, r) -> b + size(r)))"),
    }
    ok = {k: f"{_parsed(t, k)}.type IS NOT NULL" for k in GEOM_KINDS}
    head = f"from_json({t}, 'struct<type:string>').type"
    cases = " ".join(
        f"WHEN {head} = '{k}' AND NOT ({ok[k]}) THEN 'malformed' "
        f"WHEN {head} = '{k}' AND {npos[k]} = 0 THEN 'empty' "
        f"WHEN {head} = '{k}' THEN '{k}'" for k in GEOM_KINDS)
    return f"(CASE WHEN {t} IS NULL THEN 'null' {cases} ELSE 'malformed' END)"


def _bounds(gtype_sql: str, polys_sql: str) -> str:
    xs = f"flatten(transform(__P__, g -> transform(coalesce(try_element_at(g, 1), array()), p -> p.x)))"
    ys = f"flatten(transform(__P__, g -> transform(coalesce(try_element_at(g, 1), array()), p -> p.y)))"
    return ("aggregate(array({p}), cast(null as {ty}), (acc, __P__) -> named_struct("
            "'gtype', {g}, 'polys', __P__, 'minx', array_min({xs}), 'miny', array_min({ys}), "
            "'maxx', array_max({xs}), 'maxy', array_max({ys})))").format(
        p=polys_sql, ty=GEOM_TYPE, g=gtype_sql, xs=xs, ys=ys)


GEOM_TYPE = ("struct<gtype:string, polys:array<array<array<struct<x:double,y:double>>>>, "
             "minx:double, miny:double, maxx:double, maxy:double>")


def _box_sql(minx: str, miny: str, maxx: str, maxy: str) -> str:
    def p(x, y):
        return f"named_struct('x', {x}, 'y', {y})"
    ring = f"array({p(minx, miny)}, {p(maxx, miny)}, {p(maxx, maxy)}, {p(minx, maxy)}, {p(minx, miny)})"
    return (f"named_struct('gtype', 'Polygon', 'polys', array(array({ring})), "
            f"'minx', {minx}, 'miny', {miny}, 'maxx', {maxx}, 'maxy', {maxy})")


def geometry_from_geojson(text_col: str, repair_points_pad: float | None = None) -> Column:
    """Parse GeoJSON text into a geometry struct.

    Polygon and MultiPolygon keep their rings. With ``repair_points_pad`` set, a Point or MultiPoint becomes
    its bounding box widened by that many degrees on every side (a Polygon); otherwise points give NULL.
    NULL, malformed, unknown or coordinate-free geometry gives NULL.
    """
    t = _q(text_col)
    poly = f"array(transform({_parsed(t, 'Polygon')}.coordinates, r -> transform(r, p -> {_pt('p')})))"
    multi = (f"transform({_parsed(t, 'MultiPolygon')}.coordinates, "
             f"g -> transform(g, r -> transform(r, p -> {_pt('p')})))")
    kind_sql = geojson_kind_sql(text_col)
    parts = [f"WHEN {kind_sql} = 'Polygon' THEN {_bounds(repr('Polygon'), poly)}",
             f"WHEN {kind_sql} = 'MultiPolygon' THEN {_bounds(repr('MultiPolygon'), multi)}"]
    if repair_points_pad is not None:
        pad = repr(float(repair_points_pad))
        pts = (f"CASE WHEN {kind_sql} = 'Point' THEN array({_parsed(t, 'Point')}.coordinates) "
               f"ELSE {_parsed(t, 'MultiPoint')}.coordinates END")
        pts = f"filter({pts}, p -> size(p) >= 2)"
        box = ("aggregate(array({pts}), cast(null as {ty}), (acc, q) -> {box})").format(
            pts=pts, ty=GEOM_TYPE,
            box=_box_sql(f"array_min(transform(q, p -> p[0])) - {pad}", f"array_min(transform(q, p -> p[1])) - {pad}",
                         f"array_max(transform(q, p -> p[0])) + {pad}", f"array_max(transform(q, p -> p[1])) + {pad}"))
        parts.append(f"WHEN {kind_sql} IN ('Point', 'MultiPoint') THEN {box}")
    return F.expr("CASE " + " ".join(parts) + f" ELSE cast(null as {GEOM_TYPE}) END")


def geometry_from_wkt(wkt_col: str) -> Column:
    """POLYGON or MULTIPOLYGON well-known text as a geometry struct; anything else gives NULL."""
    w = _q(wkt_col)
    ring = "transform(split(trim(r), '\\\\s*,\\\\s*'), s -> named_struct('x', try_cast(split(trim(s), '\\\\s+')[0] AS double), 'y', try_cast(split(trim(s), '\\\\s+')[1] AS double)))"
    rings = f"transform(split(b, '\\\\)\\\\s*,\\\\s*\\\\('), r -> {ring})"
    poly_body = f"regexp_extract({w}, '^\\\\s*POLYGON\\\\s*\\\\(\\\\s*\\\\((.*)\\\\)\\\\s*\\\\)\\\\s*$', 1)"
    multi_body = f"regexp_extract({w}, '^\\\\s*MULTIPOLYGON\\\\s*\\\\(\\\\s*\\\\(\\\\s*\\\\((.*)\\\\)\\\\s*\\\\)\\\\s*\\\\)\\\\s*$', 1)"
    poly = f"transform(array({poly_body}), b -> {rings})"
    multi = f"transform(split({multi_body}, '\\\\)\\\\s*\\\\)\\\\s*,\\\\s*\\\\(\\\\s*\\\\('), b -> {rings})"
    up = f"upper(regexp_extract({w}, '^\\\\s*([A-Za-z]+)', 1))"
    body = (f"CASE WHEN {up} = 'POLYGON' AND {poly_body} != '' THEN {_bounds(repr('Polygon'), poly)} "
            f"WHEN {up} = 'MULTIPOLYGON' AND {multi_body} != '' THEN {_bounds(repr('MultiPolygon'), multi)} "
            f"ELSE cast(null as {GEOM_TYPE}) END")
    return F.expr(body)


def box_geometry(minx: Column, miny: Column, maxx: Column, maxy: Column) -> Column:
    """Axis-aligned rectangle as a geometry struct."""
    def p(x, y):
        return F.struct(x.alias("x"), y.alias("y"))
    ring = F.array(p(minx, miny), p(maxx, miny), p(maxx, maxy), p(minx, maxy), p(minx, miny))
    return F.struct(F.lit("Polygon").alias("gtype"), F.array(F.array(ring)).alias("polys"),
                    minx.alias("minx"), miny.alias("miny"), maxx.alias("maxx"), maxy.alias("maxy"))


def square_cell(lon: Column, lat: Column, side: float = 0.018) -> Column:
    """Axis-aligned square of ``side`` degrees centred on (lon, lat)."""
    h = side / 2.0
    return box_geometry(lon - h, lat - h, lon + h, lat + h)


def geometry_to_geojson(geom: Column) -> Column:
    """Geometry struct written back as GeoJSON text."""
    coords = F.transform(geom["polys"], lambda g: F.transform(g, lambda r: F.transform(r, lambda p: F.array(p["x"], p["y"]))))
    return (F.when(geom["gtype"] == "Polygon",
                   F.to_json(F.struct(F.lit("Polygon").alias("type"), F.try_element_at(coords, F.lit(1)).alias("coordinates"))))
            .when(geom["gtype"] == "MultiPolygon",
                  F.to_json(F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))))


def mercator_to_wgs84(geom: Column) -> Column:
    """EPSG:3857 metres to longitude/latitude degrees, vertex by vertex; the bounds are recomputed."""
    def conv(p):
        lon = p["x"] * F.lit(180.0) / F.lit(WEB_MERCATOR_HALF_WORLD)
        lat = F.degrees(F.lit(2.0) * F.atan(F.exp(p["y"] / F.lit(EARTH_RADIUS_M))) - F.lit(3.141592653589793 / 2.0))
        return F.struct(lon.alias("x"), lat.alias("y"))
    polys = F.transform(geom["polys"], lambda g: F.transform(g, lambda r: F.transform(r, conv)))
    outer_x = F.flatten(F.transform(polys, lambda g: F.transform(F.coalesce(F.try_element_at(g, F.lit(1)), F.array()), lambda p: p["x"])))
    outer_y = F.flatten(F.transform(polys, lambda g: F.transform(F.coalesce(F.try_element_at(g, F.lit(1)), F.array()), lambda p: p["y"])))
    return F.when(geom.isNotNull(), F.struct(
        geom["gtype"].alias("gtype"), polys.alias("polys"),
        F.array_min(outer_x).alias("minx"), F.array_min(outer_y).alias("miny"),
        F.array_max(outer_x).alias("maxx"), F.array_max(outer_y).alias("maxy")))


def _ring_inside_sql(ring: str, px: str, py: str, v: str) -> str:
    """Even-odd crossing test of (px, py) against a ring (closed or not)."""
    n = f"size({ring})"
    a = f"{ring}[{v}]"
    b = f"{ring}[pmod({v} + 1, {n})]"
    cross = (f"(({a}.y > {py}) != ({b}.y > {py}) AND "
             f"{px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x)")
    return f"({n} >= 3 AND aggregate(sequence(0, {n} - 1), false, (acc_{v}, {v}) -> acc_{v} != {cross}))"


def _ring_edge_sql(ring: str, px: str, py: str, v: str) -> str:
    """True when (px, py) lies on an edge or vertex of the ring."""
    n = f"size({ring})"
    a = f"{ring}[{v}]"
    b = f"{ring}[pmod({v} + 1, {n})]"
    on = (f"(({b}.x - {a}.x) * ({py} - {a}.y) = ({b}.y - {a}.y) * ({px} - {a}.x) AND "
          f"{px} BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) AND "
          f"{py} BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")
    return f"({n} >= 1 AND exists(sequence(0, {n} - 1), {v} -> {on}))"


def contains_sql(geom: str, px: str, py: str) -> str:
    """SQL text: geometry strictly contains the point (bounding box first, rectangles short-circuit)."""
    g = geom
    bbox = f"({px} > {g}.minx AND {px} < {g}.maxx AND {py} > {g}.miny AND {py} < {g}.maxy)"
    is_box = (f"(size({g}.polys) = 1 AND size({g}.polys[0]) = 1 AND size({g}.polys[0][0]) IN (4, 5) AND "
              f"forall({g}.polys[0][0], q -> (q.x = {g}.minx OR q.x = {g}.maxx) AND (q.y = {g}.miny OR q.y = {g}.maxy)))")
    outer = "pg[0]"
    poly_test = (f"exists({g}.polys, pg -> size(pg) >= 1 AND {_ring_inside_sql(outer, px, py, 'i')} "
                 f"AND NOT {_ring_edge_sql(outer, px, py, 'j')} "
                 f"AND NOT exists(slice(pg, 2, greatest(size(pg) - 1, 0)), h -> "
                 f"{_ring_inside_sql('h', px, py, 'k')} OR {_ring_edge_sql('h', px, py, 'l')}))")
    return f"(coalesce({bbox}, false) AND ({is_box} OR {poly_test}))"


def contains(geom_col: str, px_col: str, py_col: str) -> Column:
    """Column: the geometry strictly contains the point."""
    return F.expr(contains_sql(_q(geom_col), _q(px_col), _q(py_col)))
