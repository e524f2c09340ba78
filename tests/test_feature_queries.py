"""Feature jobs compared with their rules in plain Python."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

import panel_expectations as R
from plain_rules import Tables, assert_same, contains, species_of
from test_core_queries import plain_occurrences
from terracell.functions.text import TAXON_LABELS
from terracell.plans import features, warehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def plain(folder):
    return Tables(folder)


@pytest.fixture(scope="module")
def rollup(plain):
    """Cell and month: readings, the five means and mined events."""
    rows = plain.cleaned[plain.cleaned["grid_id"].notna() & plain.cleaned["obs_date"].notna()].copy()
    rows["m"] = [d.replace(day=1) for d in rows["obs_date"]]
    events = Counter((c, pd.Timestamp(e[0][4]).date().replace(day=1)) for e in plain.events if e[0][4] != "Unknown" for c in plain.cells_at(e[4], e[3]))
    value = lambda v: None if pd.isna(v) else float(v)
    return {key: (len(own), *(value(own[m].mean()) for m in R.MEASURES), events[key]) for key, own in rows.groupby(["grid_id", "m"])}


@pytest.fixture(scope="module")
def cover(plain):
    pixels = defaultdict(Counter)
    for p in plain.rows("landcover"):
        for c in plain.cells_at(74.8 + (p["px"] + 0.5) * 0.006, 8.1 + (p["py"] + 0.5) * 0.006):
            pixels[c][p["class_code"]] += 1
    return pixels


def test_monthly_and_seasonal_means(spark, folder, rollup):
    assert_same(features.temporal_rollup(spark, folder).collect(), [(*key, *own) for key, own in rollup.items()])
    groups = defaultdict(list)
    for (c, month), own in rollup.items():
        groups[c, month.year, features.KERALA_SEASONS[month.month]].append(own)
    mean = lambda own, i: sum(r[i] * r[0] for r in own if r[i] is not None) / sum(r[0] for r in own if r[i] is not None) if any(r[i] is not None for r in own) else None
    want = [(*key, sum(r[0] for r in own), *(mean(own, i) for i in range(1, 6)), sum(r[6] for r in own)) for key, own in groups.items()]
    assert_same(features.seasonal_rollup(spark, folder).collect(), want)


def test_scaled_and_lagged_features(spark, folder, rollup):
    values = np.array([own[1:6] for own in rollup.values()], dtype=float)
    middle, spread = np.nanmean(values, axis=0), np.nanstd(values, axis=0, ddof=1)
    want = [(*key, *map(float, (np.array(own[1:6], dtype=float) - middle) / spread)) for key, own in rollup.items()]
    assert_same(features.normalize_features(spark, folder).collect(), want)
    low, high = np.nanmin(values, axis=0), np.nanmax(values, axis=0)
    want = [(*key, *map(float, (np.array(own[1:6], dtype=float) - low) / (high - low))) for key, own in rollup.items()]
    assert_same(features.normalize_features(spark, folder, "minmax").collect(), want)
    def earlier(key, months, i):
        n = key[1].year * 12 + key[1].month - 1 - months
        return rollup.get((key[0], date(n // 12, n % 12 + 1, 1)), [None] * 7)[i]
    want = [(*key, earlier(key, 1, 1), earlier(key, 12, 1), earlier(key, 1, 5), earlier(key, 12, 5)) for key in rollup]
    assert_same(features.lag_features(spark, folder).collect(), want)


def test_land_cover_and_combined_features(spark, folder, plain, rollup, cover):
    assert_same(features.zonal_landcover(spark, folder).collect(), [(c, code, n, n / own.total()) for c, own in cover.items() for code, n in own.items()])
    links = Counter(c for _, c in plain.links)
    found = features.cell_month_features(spark, folder).collect()
    terrain = lambda c: (plain.first_rows[c]["elevation"], plain.first_rows[c]["slope"]) if c in plain.cells else (None, None)
    want = [(*key, *terrain(key[0]), cover[key[0]][40] / cover[key[0]].total() if key[0] in cover else None, links[key[0]], own[6]) for key, own in rollup.items()]
    assert_same([(r.grid_id, r.month, r.avg_elevation, r.avg_slope, r.crop_share, r.linked_events, r.media_events) for r in found], want)


def test_species_per_cell(spark, folder, plain):
    mined = Counter((c, species_of(e[0][3])) for e in plain.events for c in plain.cells_at(e[4], e[3]))
    seen = Counter((c, TAXON_LABELS.get(species)) for _, r, species, passed in plain_occurrences(plain) if passed == 4
                   for c in plain.cells_at(r["decimal_longitude"], r["decimal_latitude"]))
    assert_same(features.species_cell_counts(spark, folder).collect(), [(*key, mined[key], seen[key]) for key in mined | seen])


def test_hotspot_districts(spark, folder, plain):
    members = features.cluster_hotspots(spark, folder).collect()
    points = sorted((p["long"], p["lat"]) for p, _ in plain.links)
    assert len(members) == len(points)
    centres = {(r.centre_lon, r.centre_lat): r["size"] for r in members}
    nearest = Counter(min(centres, key=lambda c: (c[0] - x) ** 2 + (c[1] - y) ** 2) for x, y in points)
    assert nearest == Counter(centres)
    inside = Counter((min(centres, key=lambda c: (c[0] - x) ** 2 + (c[1] - y) ** 2), plain.area("district", x, y)) for x, y in points)
    want = [(*c, size, plain.area("district", *c), inside[c, plain.area("district", *c)] if plain.area("district", *c) else 0) for c, size in centres.items()]
    assert_same([r[1:] for r in features.hotspot_district_summary(spark, folder).collect()], want)


def test_features_build_the_grid_once(spark, data_root, monkeypatch):
    built, grid_cells = [], warehouse.grid_cells
    monkeypatch.setattr(warehouse, "grid_cells", lambda raw: (built.append(raw), grid_cells(raw))[1])
    found = features.cell_month_features(spark, f"{data_root}/odd")
    assert len(built) == 1
    assert found.count() == found.select("grid_id", "month").distinct().count() > 0
