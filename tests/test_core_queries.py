"""Every job compared with its rule in plain Python, over tables with nulls, repeated rows and repeated keys."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import panel_expectations as R
from plain_rules import Tables, assert_same, box, contains, geo_kind, hexagon, normal, parsed_day, species_of
from terracell.plans import geocoding, media, occurrences, warehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def plain(folder):
    return Tables(folder)


def count_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


# The panel


# Geocoding

def test_geocoding_reports(spark, folder, plain):
    located = [(p["lat"], p["long"]) for p in plain.places if p["lat"] is not None]
    assert_same(geocoding.geocode_success_rate(spark, folder).collect(), [(len(plain.places), len(located), 100 * len(located) / len(plain.places), len(set(located)))])
    levels = count_by(plain.places, lambda p: p["match_level"])
    stacks = {level: Counter((p["lat"], p["long"]) for p in rows) for level, rows in levels.items()}
    want = [(level, len(rows), len(stacks[level]) if level else 0, max(stacks[level].values()) if level else None) for level, rows in levels.items()]
    assert_same(geocoding.geocode_match_levels(spark, folder).collect(), want)
    names = count_by(plain.places, lambda p: normal(p["district"]))
    assert_same(geocoding.approx_distinct_places(spark, folder).collect(), [(d, len(rows), len({normal(p["place"]) for p in rows})) for d, rows in names.items()])


def test_queries_still_to_send(spark, folder, plain):
    recorded, level, places = {g["query"] for g in plain.rows("gazetteer")}, {}, Counter()
    for p in plain.places:
        tried = plain.ladder(p)[:p["match_level"]]
        for query in set(tried) - recorded:
            level[query] = min(level.get(query, 9), tried.index(query) + 1)
            places[query] += 1
    assert_same(geocoding.unresolved_queries(spark, folder).collect(), [(q, level[q], places[q]) for q in level])


# The warehouse

def test_grid_and_its_audits(spark, folder, plain):
    found = warehouse.build_grid_master(spark, folder).select("grid_id", "avg_elevation", "avg_slope", "min_lon", "min_lat", "max_lon", "max_lat").collect()
    assert_same(found, [(c, plain.first_rows[c]["elevation"], plain.first_rows[c]["slope"], *box(polys)) for c, polys in plain.cells.items()])
    rows = Counter(r["grid_id"] for r in plain.panel)
    orphans = [(c, rows[c], r["geo"]) for c, r in plain.first_rows.items() if c not in plain.cells]
    assert_same(warehouse.observation_orphans(spark, folder).collect(), orphans)
    kinds = count_by(plain.panel, lambda r: (r["source"], geo_kind(r["geo"])))
    firsts = Counter((r["source"], geo_kind(r["geo"])) for r in plain.first_rows.values())
    assert_same(warehouse.grid_geometry_audit(spark, folder).collect(),
                [(*key, len(own), len({r["grid_id"] for r in own} - {None}), firsts[key]) for key, own in kinds.items()])


def test_observations_have_serial_keys(spark, folder, plain):
    found = warehouse.build_observations(spark, folder).orderBy("obs_id").collect()
    kept = [r for r in plain.panel if parsed_day(r["date"]) and (r["grid_id"] is None or r["grid_id"] in plain.cells)]
    assert [r.obs_id for r in found] == list(range(1, len(kept) + 1))
    kept.sort(key=lambda r: (r["source"], r["line_no"]))
    assert [(r.grid_id, r.obs_date, r.year, r.month) for r in found] == [(r["grid_id"], parsed_day(r["date"]), r["year"], r["month"]) for r in kept]
    assert_same([tuple(r)[5:] for r in found], [tuple(R.parse_number(r[m]) for m in R.MEASURES) for r in kept])


def test_merged_grid(spark, folder, plain):
    cells = {r["grid_id"]: r for r in plain.rows("warehouse_grid")}
    want = []
    for c, r in cells.items():
        xs, ys = zip(*[map(float, p.split()) for p in r["geom_wkt"].split("((")[1].rstrip(")").split(",")])
        want.append((c, r["avg_elevation"], r["avg_slope"], min(xs), min(ys), max(xs), max(ys), False))
    order = lambda r: (r["source"], parsed_day(r["date"]) is None, str(parsed_day(r["date"])), r["line_no"])
    for c, rows in count_by(plain.panel, lambda r: r["grid_id"]).items():
        if c is not None and c not in cells:
            r = min(rows, key=order)
            want.append((c, r["elevation"], r["slope"], r["lon"] - 0.009, r["lat"] - 0.009, r["lon"] + 0.009, r["lat"] + 0.009, True))
    assert_same(warehouse.append_grid_master(spark, folder).collect(), want)


def test_places_linked_to_cells(spark, folder, plain):
    links = Counter(p["place_id"] for p, _ in plain.links)
    own = lambda p, c: (p["place_id"], p["long"], p["lat"], c, links[p["place_id"]])
    alone = [own(p, None) for p in plain.places if not links[p["place_id"]]]
    assert_same(warehouse.place_cell_links(spark, folder).collect(), [own(*link) for link in plain.links] + alone)
    ordered = sorted(plain.links, key=lambda link: (link[0]["place_id"], link[1]))
    want = [(i, p["place_id"], p["district"], p["range"], p["place"], p["conflict"], p["long"], p["lat"], c) for i, (p, c) in enumerate(ordered, 1)]
    assert_same(warehouse.build_linked_events(spark, folder).collect(), want)
    summary = [(d, len(rows), sum(p["lat"] is not None for p in rows), sum(p["lat"] is not None and not links[p["place_id"]] for p in rows), sum(links[p["place_id"]] for p in rows))
               for d, rows in count_by(plain.places, lambda p: p["district"]).items()]
    assert_same(warehouse.event_link_summary(spark, folder).collect(), summary)
    means, events = plain.cleaned.groupby("grid_id")["lst_celsius"].mean(), Counter(c for _, c in plain.links)
    ranked = sorted(events, key=lambda c: (-events[c], c))
    assert_same(warehouse.cell_event_ranking(spark, folder).collect(), [(c, events[c], float(means[c]), i) for i, c in enumerate(ranked, 1)])


def test_places_linked_to_warehouse_cells(spark, folder, plain):
    found = warehouse.append_linked_events(spark, folder).collect()
    cells = {}
    for r in plain.rows("warehouse_grid"):
        cells[r["grid_id"]] = [[[list(map(float, p.split())) for p in r["geom_wkt"].split("((")[1].rstrip(")").split(",")]]]
    want = [(p["place_id"], c) for p in plain.places if p["lat"] is not None for c, polys in cells.items() if contains(polys, p["long"], p["lat"])]
    assert_same([(r.place_id, r.grid_id) for r in found], want)
    assert sorted(r.event_id for r in found) == list(range(1, len(want) + 1))


# Media and occurrences

def test_media_events(spark, folder, plain):
    assert_same(media.media_items(spark, folder).collect(), [item[:6] for item in plain.items])
    assert_same(media.place_mentions(spark, folder).select("source_type", "parent_id", "item_pos", "token_pos", "mention").collect(),
                [(*item[:3], i, name) for item, i, name in plain.mentions])
    events = [(*item[:3], item[4], hexagon(lon, lat), lat, lon, name, district, species_of(item[3]), item[3][:100], item[5]) for item, name, district, lat, lon in plain.events]
    assert_same(media.mine_media_events(spark, folder).collect(), events)
    assert_same([r[:2] for r in media.hex_bin_events(spark, folder).collect()], Counter(e[4] for e in events).items())
    latest = sorted(sorted(events, key=lambda e: (e[11], *e[:3])), key=lambda e: e[3], reverse=True)[:5]
    assert_same(media.latest_media_events(spark, folder).collect(), [(i, e[3], e[7], e[9], e[0], e[11]) for i, e in enumerate(latest, 1)])
    monthly = count_by((e for e in events if e[3] != "Unknown"), lambda e: (pd.Timestamp(e[3]).replace(day=1).date(), e[9], e[0]))
    assert_same(media.monthly_species_events(spark, folder).collect(), [(*key, len(own), len({e[7] for e in own})) for key, own in monthly.items()])


def test_media_reports(spark, folder, plain):
    same = count_by((i for i in plain.items if i[5]), lambda i: (i[0], i[5]))
    found = [(r.source_type, r.url, r["items"], r.parents) for r in media.repeated_media_items(spark, folder).collect()]
    assert_same(found, [(*key, len(own), len({i[1] for i in own})) for key, own in same.items() if len(own) > 1])
    located, recorded = {e[0][:3] for e in plain.events}, {g["query"] for g in plain.rows("gazetteer")}
    open_queries = Counter(q for item, _, _, q in plain.queries if item[:3] not in located)
    assert_same(media.unresolved_mention_queries(spark, folder).collect(), [(q, n, q in recorded) for q, n in open_queries.items()])
    top = sorted(Counter(name for _, _, name in plain.mentions).items(), key=lambda m: (-m[1], m[0]))[:20]
    assert_same(media.approx_top_mentions(spark, folder).collect(), [(i, *m) for i, m in enumerate(top, 1)])


def plain_occurrences(plain):
    """All result records with the stages they pass, in order."""
    taxa = {t["taxon_key"]: t["species"] for t in plain.rows("taxa")}
    for page in plain.rows("occurrence_pages"):
        for r in page["results"]:
            lon, lat, state = r["decimal_longitude"], r["decimal_latitude"], (r["state_province"] or "").lower()
            stages = [page["taxon_key"] in taxa,
                      None not in (lon, lat, r["year"]) and 74.8 <= lon <= 77.5 and 8.1 <= lat <= 12.8 and occurrences.STUDY_YEARS[0] <= r["year"] <= occurrences.STUDY_YEARS[1],
                      occurrences.KEEP_STATE_WORD in state or not any(w in state for w in occurrences.REJECT_STATE_WORDS), r["basis_of_record"] == "HUMAN_OBSERVATION"]
            yield page, r, taxa.get(page["taxon_key"]), next((i for i, ok in enumerate(stages) if not ok), 4)


def test_occurrence_reports(spark, folder, plain):
    records = list(plain_occurrences(plain))
    kept = [(page, r, species) for page, r, species, passed in records if passed == 4]
    years = count_by(kept, lambda k: (k[2], k[1]["year"]))
    assert_same(occurrences.occurrence_species_years(spark, folder).collect(), [(*key, len(own), len({r["key"] for _, r, _ in own})) for key, own in years.items()])
    cover = {(c["px"], c["py"]) for c in plain.rows("landcover") if c["class_code"] == 40}
    pixel = lambda r: (int((r["decimal_longitude"] - 74.8) // 0.006), int((r["decimal_latitude"] - 8.1) // 0.006))
    found = occurrences.landcover_events(spark, folder)
    assert found.count() == sum(pixel(r) in cover for _, r, _ in kept)
    assert {(r.raw_id, r.px, r.py) for r in found.collect()} == {(r["key"], *pixel(r)) for _, r, _ in kept if pixel(r) in cover}
    stages = {("Occurrence", name): sum(passed >= i for *_, passed in records) for i, name in enumerate(["fetched", "taxon", "bbox_years", "state", "human"])}
    for feed, table, column, cap in [("News/Blog", "news_responses", "articles", 250), ("Citizen Video", "video_searches", "entries", 20)]:
        sizes = [len(r[column] or []) for r in plain.rows(table)]
        own = [sum(sizes), sum(min(n, cap) for n in sizes), *(sum(item[0] == feed for item in items) for items in (plain.items, [q[0] for q in plain.queries], [e[0] for e in plain.events]))]
        stages |= {(feed, name): n for name, n in zip(["fetched", "capped", "kept", "mentioned", "located"], own)}
    assert_same(occurrences.miner_stage_counts(spark, folder).collect(), [(*key, n) for key, n in stages.items()])


# Boundaries
