"""The library's rules in plain Python over whole tables held in memory, as independent expectations for tests."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime
from functools import cached_property

import pandas as pd
import pyarrow.parquet as pq
import regex

import panel_expectations as R

DISTRICTS = ["Wayanad", "Idukki", "Palakkad", "Kannur", "Pathanamthitta", "Kollam", "Kottayam", "Thrissur", "Malappuram", "Kozhikode", "Kasargod",
             "Thiruvananthapuram"]
NOT_PLACES = {"Kerala", "India", "State", "District", "Forest", "South", "North", "West", "East", "Wild", "News", *DISTRICTS}
SPECIES = [("elephant", "Elephant"), ("tiger", "Tiger"), ("boar", "Wild Boar"), ("gaur", "Gaur"), ("bison", "Gaur"), ("leopard", "Leopard")]


def words(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", text)


def species_of(text):
    return next((label for word, label in SPECIES if word in text.lower()), "Unknown")


def normal(text):
    text = regex.sub(r"\([^)]*\)", "", (text or "").lower())
    return regex.sub(r"\s+", " ", text.replace("-", " ").replace("/", " ")).strip(" ")


def day_text(text):
    try:
        return datetime.strptime(regex.fullmatch(r"\d{8}", (text or "")[:8])[0], "%Y%m%d").strftime("%Y-%m-%d")
    except (TypeError, ValueError):
        return "Unknown"


def points_in(value):
    return [value] if value and not isinstance(value[0], list) else [p for v in value for p in points_in(v)]


def geo_kind(text):
    if text is None:
        return "null"
    try:
        shape = json.loads(text)
        kind = shape["type"]
    except (ValueError, KeyError, TypeError):
        return "malformed"
    if kind not in ("Point", "MultiPoint", "Polygon", "MultiPolygon"):
        return "malformed"
    return kind if points_in(shape["coordinates"]) else "empty"


def polygons(text, pad=0.0045):
    """Polygons as lists of rings; points become the box around them."""
    kind = geo_kind(text)
    if kind in ("null", "malformed", "empty"):
        return None
    shape = json.loads(text)["coordinates"]
    if kind in ("Polygon", "MultiPolygon"):
        return [shape] if kind == "Polygon" else shape
    xs, ys = zip(*points_in(shape))
    a, b, c, d = min(xs) - pad, min(ys) - pad, max(xs) + pad, max(ys) + pad
    return [[[[a, b], [c, b], [c, d], [a, d], [a, b]]]]


def box(polys):
    xs, ys = zip(*[p for rings in polys for p in rings[0]])
    return min(xs), min(ys), max(xs), max(ys)


def side(ring, x, y):
    """1 inside, 0 on the edge, -1 outside, by the winding of the ring around the point."""
    turns = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return 0
        turns += (ay <= y < by and cross > 0) - (by <= y < ay and cross < 0)
    return 1 if turns else -1


def contains(polys, x, y):
    a, b, c, d = box(polys)
    return a < x < c and b < y < d and any(side(rings[0], x, y) > 0 and all(side(hole, x, y) < 0 for hole in rings[1:]) for rings in polys)


class Tables:
    """Lazily read tables of one folder and what the rules make of them."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def panel(self):
        return self.rows("env_panel")

    @cached_property
    def cleaned(self):
        return R.clean(pd.read_parquet(f"{self.folder}/env_panel.parquet"))

    @cached_property
    def first_rows(self):
        first = {}
        for r in self.panel:
            if r["grid_id"] is not None and (r["grid_id"] not in first or (r["source"], r["line_no"]) < (first[r["grid_id"]]["source"], first[r["grid_id"]]["line_no"])):
                first[r["grid_id"]] = r
        return first

    @cached_property
    def cells(self):
        return {c: polygons(r["geo"]) for c, r in self.first_rows.items() if polygons(r["geo"])}

    @cached_property
    def answers(self):
        return {g["query"]: (g["lat"], g["lon"]) for g in self.rows("gazetteer") if g["lat"] is not None and g["lon"] is not None}

    @staticmethod
    def ladder(place):
        p, r, d = (normal(place[k]) for k in ("place", "range", "district"))
        return [", ".join([*parts, "Kerala, India"]) for parts in ([p, r, d], [p, d], [p], [r, d], [d])]

    @cached_property
    def places(self):
        """Places with ``lat``, ``long`` and ``match_level``."""
        out = []
        for place in self.rows("places"):
            level = next((i for i, q in enumerate(self.ladder(place), 1) if q in self.answers), None)
            lat, lon = self.answers[self.ladder(place)[level - 1]] if level else (None, None)
            out.append({**place, "lat": lat, "long": lon, "match_level": level})
        return out

    def cells_at(self, x, y):
        return [] if x is None or y is None else sorted(c for c, polys in self.cells.items() if contains(polys, x, y))

    @cached_property
    def links(self):
        return [(p, c) for p in self.places for c in self.cells_at(p["long"], p["lat"])]

    @cached_property
    def items(self):
        out = []
        for r in self.rows("news_responses"):
            oldest = (pd.Timestamp(r["fetched_at"]).tz_localize(None).normalize() - pd.DateOffset(months=36)).strftime("%Y-%m-%d")
            for i, a in enumerate((r["articles"] or [])[:250], 1):
                text, day = a["title"] or "", day_text(a["seendate"])
                found = set(words(text.lower()))
                if "kerala" in found and found & {"elephant", "tiger", "boar", "gaur"} and found & {"attack", "conflict", "rampage", "destroy"} and (day == "Unknown" or day >= oldest):
                    out.append(("News/Blog", r["response_id"], i, text, day, a["url"] or "", r["fetched_at"]))
        for r in self.rows("video_searches"):
            for i, e in enumerate((r["entries"] or [])[:20], 1):
                url = next((u for u in (e["webpage_url"], e["url"]) if u is not None), "")
                out.append(("Citizen Video", r["search_id"], i, f"{e['title'] or ''} {(e['description'] or '')[:100]}", day_text(e["upload_date"]), url, r["fetched_at"]))
        return out

    @cached_property
    def mentions(self):
        names, out = {g["name"] for g in self.rows("gazetteer")}, []
        for item in self.items:
            tokens, i = words(item[3]), 0
            while i < len(tokens):
                run = next((n for n in (3, 2, 1) if i + n <= len(tokens) and " ".join(tokens[i:i + n]) in names), None)
                if run and " ".join(tokens[i:i + run]) not in NOT_PLACES:
                    out.append((item, i, " ".join(tokens[i:i + run])))
                i += run or 1
        return out

    @cached_property
    def queries(self):
        """Items with their main mention, district and hinted query."""
        counts, out = defaultdict(Counter), []
        for item, _, name in self.mentions:
            counts[item[:3]][name] += 1
        for item in self.items:
            if item[:3] in counts:
                name = min(counts[item[:3]].items(), key=lambda m: (-m[1], m[0]))[0]
                district = next((d for d in DISTRICTS if d in item[3]), None)
                out.append((item, name, district, f"{name}, {district or ''}, Kerala"))
        return out

    @cached_property
    def events(self):
        return [(item, name, district, *self.answers[q]) for item, name, district, q in self.queries if 8 < self.answers.get(q, (0, 0))[0] < 13]

    @cached_property
    def boundaries(self):
        """Boundaries in degrees by their number: level, name and polygons."""
        out = {}
        for b in self.rows("admin_boundaries"):
            polys = polygons(b["geojson"])
            if polys and b["crs"] == "EPSG:3857":
                half = 20037508.342789244
                polys = [[[[x * 180 / half, math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2)] for x, y in ring] for ring in rings] for rings in polys]
            if polys:
                out[b["boundary_id"]] = (b["level"], b["name"], polys)
        return out

    def area(self, level, x, y):
        return next((name for _, (own, name, polys) in sorted(self.boundaries.items()) if own == level and contains(polys, x, y)), None)


def hexagon(lon, lat, edge=0.461):
    """The nearest of the hexagon centres around a point."""
    x, y = lon * 111.32 * math.cos(math.radians(10)), lat * 110.57
    near = round(y / (1.5 * edge))
    options = [(q, r) for r in (near - 1, near, near + 1) for q in range(math.floor(x / (edge * math.sqrt(3)) - r / 2) - 1, math.floor(x / (edge * math.sqrt(3)) - r / 2) + 3)]
    q, r = min(options, key=lambda h: (edge * math.sqrt(3) * (h[0] + h[1] / 2) - x) ** 2 + (1.5 * edge * h[1] - y) ** 2)
    return f"{q}:{r}"


def parsed_day(text):
    day = R.parse_date(text)
    return None if day is pd.NaT else day


def assert_same(found, expected):
    """Equal rows in any order; numbers may differ in the last digits."""
    def grouped(rows):
        groups = defaultdict(list)
        for row in rows:
            row = [None if isinstance(v, float) and math.isnan(v) else v for v in row]
            groups[tuple("number" if isinstance(v, float) else v for v in row)].append(tuple(v for v in row if isinstance(v, float)))
        return {key: sorted(numbers) for key, numbers in groups.items()}
    found, expected = grouped(found), grouped(expected)
    assert found and {k: len(v) for k, v in found.items()} == {k: len(v) for k, v in expected.items()}
    for key, numbers in found.items():
        for own, other in zip(numbers, expected[key]):
            assert all(math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) for a, b in zip(own, other)), (key, own, other)
