import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from terracell.functions.geometry import square_cell
from terracell.plans import datasets, features, hotspots
from terracell.sources.schemas import MEASURES

SIDE = 0.018


def lattice(spark, n, extra=()):
    rows = [(f"g{i:03d}", 75 + SIDE * (i % 8), 9 + SIDE * (i // 8)) for i in range(n) if i % 7 != 3] + list(extra)
    df = spark.createDataFrame(rows, "grid_id string, x double, y double")
    return rows, df.select("grid_id", square_cell(F.col("x"), F.col("y"), SIDE).alias("geom"))


def report_rows(n, seed=4):
    rng = random.Random(seed)
    dated = [(i, date(2019 + i % 3, rng.randint(1, 12), rng.randint(1, 28)), 9 + rng.random() ** 2 * 0.13, 75 + rng.random() ** 2 * 0.14) for i in range(n)]
    return [*dated, (n, None, 9.0, 75.0), (n + 1, date(2020, 5, 5), None, 75.0)]


def plain_hotspots(cells, reports, months, prior=12):
    inside = lambda r, c: None not in r and abs(r[3] - c[1]) < SIDE / 2 and abs(r[2] - c[2]) < SIDE / 2
    count = {c[0]: sum(inside(r, c) for r in reports) for c in cells}
    out = {}
    for c in cells:
        around = [count[o[0]] / months if months else 0.0 for o in cells if abs(o[1] - c[1]) <= 0.027 and abs(o[2] - c[2]) <= 0.027]
        nearby = sum(around) / len(around)
        a, b = count[c[0]] + prior * nearby, months + prior
        out[c[0]] = (count[c[0]], months, nearby, a / b, 1 - (b / (b + 1)) ** a)
    return out


REPORTS = "report_id long, incident_date date, lat double, lon double"


def test_chances_equal_plain_python(spark):
    rows, cells = lattice(spark, 60, [("stacked", 75 + SIDE, 9.0), ("far", 80.0, 12.0)])
    reports = report_rows(300)
    found = {r.grid_id: tuple(r)[1:] for r in hotspots.predict_hotspots(cells, spark.createDataFrame(reports, REPORTS)).collect()}
    want = plain_hotspots(rows, reports, 36)
    assert found.keys() == want.keys() and all(found[c] == pytest.approx(want[c]) for c in want)
    more = [*reports, *[(1000 + i, date(2020, 1, 1), rows[5][2], rows[5][1]) for i in range(3)]]
    again = {r.grid_id: r.chance for r in hotspots.predict_hotspots(cells, spark.createDataFrame(more, REPORTS)).collect()}
    assert all(again[c] >= found[c][-1] for c in found) and again[rows[5][0]] > found[rows[5][0]][-1]


def test_no_dated_reports_give_zero(spark):
    _, cells = lattice(spark, 9)
    found = hotspots.predict_hotspots(cells, spark.createDataFrame([(1, None, 9.0, 75.0)], REPORTS)).collect()
    assert len(found) == 8 and {tuple(r)[1:] for r in found} == {(0, 0, 0.0, 0.0, 0.0)}


def test_backtest_equals_plain_python(spark):
    rows, cells = lattice(spark, 60, [("stacked", 75 + SIDE / 2, 9.0)])
    reports = report_rows(250)
    found = {r.month: tuple(r)[1:] for r in hotspots.backtest(cells, spark.createDataFrame(reports, REPORTS)).collect()}
    months = [date(y, m, 1) for y in (2019, 2020, 2021) for m in range(1, 13)]
    assert sorted(found) == months[12:]
    for i, month in enumerate(months[12:], 12):
        past = plain_hotspots(rows, [r for r in reports if r[1] and r[1] < month], i)
        best = sorted(rows, key=lambda c: (-round(past[c[0]][3], 10), c[0]))[:math.ceil(len(rows) / 10)]
        now = [r for r in reports if None not in r and r[1].replace(day=1) == month]
        held = lambda r, cs: any(abs(r[3] - c[1]) < SIDE / 2 and abs(r[2] - c[2]) < SIDE / 2 for c in cs)
        total, caught = sum(held(r, rows) for r in now), sum(held(r, best) for r in now)
        rate = caught / total if total else None
        assert found[month] == pytest.approx((len(rows), len(best), total, caught, rate, rate and rate * len(rows) / len(best)))


def test_gaps_take_the_nearest_earlier_month(spark):
    day = lambda m: date(2020, m, 1)
    monthly = spark.createDataFrame([("a", day(2), 1.0), ("a", day(3), None), ("a", day(5), 5.0), ("b", day(1), None), ("b", day(6), 6.0)], "grid_id string, month date, v double")
    cells = spark.createDataFrame([("a",), ("b",), ("c",)], "grid_id string")
    found = {(r.grid_id, r.month.month): (r.v, r.observed) for r in datasets.every_month(cells, monthly, ["v"]).collect()}
    assert found == ({("a", m): (5.0 if m > 4 else 1.0, m in (2, 3, 5)) for m in range(1, 7)} | {("b", m): (6.0, m in (1, 6)) for m in range(1, 7)}
                     | {("c", m): (None, False) for m in range(1, 7)})


def test_simulation_export_has_every_cell_and_month(spark, data_root):
    data = f"{data_root}/odd"
    table, monthly = datasets.simulation_export(spark, data).collect(), features.temporal_rollup(spark, data).collect()
    seen = Counter((r.grid_id, r.month) for r in table)
    cells, months = {c for c, _ in seen}, {m for _, m in seen}
    assert len(table) == len(cells) * len(months) == len(seen)
    assert (min(months), max(months)) == (min(r.month for r in monthly), max(r.month for r in monthly))
    known = {(r.grid_id, r.month): r for r in monthly}
    for r in table:
        own = known.get((r.grid_id, r.month))
        assert r.observed == (own is not None)
        assert all(own is None or own[m] is None or r[m] == pytest.approx(own[m]) for m in MEASURES)


def test_hexagons_count_each_cell_once(spark, data_root):
    data = f"{data_root}/odd"
    table, monthly = datasets.hex_month_dataset(spark, data).collect(), features.temporal_rollup(spark, data)
    known = {r.grid_id for r in hotspots.grid_cells(spark.read.parquet(f"{data}/env_panel.parquet")).select("grid_id").collect()}
    per_month = Counter(r.month for r in monthly.select("grid_id", "month").collect() if r.grid_id in known)
    cells = Counter()
    for r in table:
        cells[r.month] += r.cells
    assert cells == per_month and len({(r.hex_id, r.month) for r in table}) == len(table)
