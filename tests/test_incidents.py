import math
import random
from datetime import date, timedelta

import pytest

from terracell.plans import incidents


def apart_km(a, b):
    """Great-circle distance by the haversine formula; points are (lat, lon)."""
    (la, oa), (lb, ob) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def plain_groups(n, linked):
    """The lowest index reachable from each of ``n`` points by comparing all pairs."""
    lowest = list(range(n))
    def top(i):
        while lowest[i] != i:
            i = lowest[i]
        return i
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = top(i), top(j)
                lowest[max(a, b)] = min(a, b)
    return [top(i) for i in range(n)]


def plain_incidents(rows, km=2.0, days=3):
    rows = sorted(rows)
    near = lambda a, b: (None not in (*a[4:], *b[4:]) and a[3] == b[3] and abs((a[4] - b[4]).days) <= days and apart_km(a[5:], b[5:]) <= km)
    top = plain_groups(len(rows), lambda i, j: near(rows[i], rows[j]))
    groups = {t: [r for r, own in zip(rows, top) if own == t] for t in set(top)}
    return sorted((*r[:3], ":".join(map(str, groups[t][0][:3])), min((m[4] for m in groups[t] if m[4]), default=None), len(groups[t]),
                   len({m[0] for m in groups[t]})) for r, t in zip(rows, top))


def found_incidents(df):
    return sorted((r.feed, r.record_id, r.item_pos, r.incident, r.first_day, r.records, r.feeds) for r in df.collect())


SCHEMA = "feed string, record_id long, item_pos int, species string, day date, lat double, lon double"


def test_incidents_equal_comparing_all_pairs(spark):
    rng, start = random.Random(5), date(2020, 1, 1)
    rows = [(rng.choice(["News", "Report"]), i, 0, rng.choice(["Elephant", "Unknown"]), start + timedelta(rng.randrange(25)),
             10 + rng.random() * 0.12, 76 + rng.random() * 0.12) for i in range(500)]
    rows += [("Report", 1000 + i, 0, "Tiger", start + timedelta(3 * i), 11 + 0.0179 * i, 76.5) for i in range(12)]  # one long chain
    rows += [("News", 2000 + i, i, "Boar", start, 12.0, 77.0) for i in range(40)]  # one place and day
    rows += [("Report", 3000 + i, 0, "Gaur", start, 0.0, lon) for i, lon in enumerate([179.995, -179.995])]  # across the date line
    rows += [("Report", 4000, 0, "Gaur", None, 0.0, 180.0), ("Report", 4001, 0, "Gaur", start, None, 180.0)]
    found = incidents.merge_incidents(spark.createDataFrame(rows, SCHEMA))
    assert found_incidents(found) == plain_incidents(rows)
    assert incidents.merge_incidents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_feeds_merge_like_all_pairs(spark, data_root):
    records = incidents.conflict_records(spark, f"{data_root}/odd")
    rows = [tuple(r) for r in records.collect()]
    assert len({r[0] for r in rows}) == 3
    assert found_incidents(incidents.conflict_incidents(spark, f"{data_root}/odd")) == plain_incidents(rows)


def plain_density(points, km, least):
    near = [[j for j, q in enumerate(points) if apart_km(p[1:], q[1:]) <= km] for p in points]
    core = [len(n) >= least for n in near]
    top = plain_groups(len(points), lambda i, j: core[i] and core[j] and j in near[i])
    hotspot = {}
    for i in range(len(points)):
        owner = i if core[i] else min((j for j in near[i] if core[j]), key=lambda j: (apart_km(points[i][1:], points[j][1:]), points[j][0]), default=None)
        if owner is not None:
            hotspot[i] = min(points[j][0] for j in range(len(points)) if core[j] and top[j] == top[owner])
    sizes = list(hotspot.values())
    return sorted((p[0], hotspot.get(i), core[i], sizes.count(hotspot[i]) if i in hotspot else None) for i, p in enumerate(points))


@pytest.mark.parametrize("spread", [0.03, 0.15])
def test_density_hotspots_equal_comparing_all_pairs(spark, spread):
    rng = random.Random(8)
    points = [(i, 10 + rng.gauss(0, spread), 76 + rng.gauss(0, spread)) for i in rng.sample(range(1000), 350)] + [(2000 + i, 10.5, 76.5) for i in range(6)]
    df = spark.createDataFrame([*points, (5000, None, 76.0)], "id long, lat double, lon double")
    found = incidents.dense_groups(df, "id", "lat", "lon", 1.0, 5)
    assert sorted(map(tuple, found.collect())) == plain_density(points, 1.0, 5)


def test_report_hotspots_equal_comparing_all_pairs(spark, data_root):
    reports = spark.read.parquet(f"{data_root}/odd/conflict_reports.parquet").select("report_id", "lat", "lon").dropna()
    found = incidents.density_hotspots(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found)) == plain_density([tuple(r) for r in reports.collect()], 1.0, 5)
