import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from terracell.operators.kmeans import cluster_points
from terracell.operators.serial import assign_serial_ids, number_sorted_rows
from terracell.plans import warehouse
from terracell.session import work_path
from terracell.sources.tables import read_table


@pytest.mark.parametrize("distinct", [0, 1, 2, 3, 40])
def test_clusters_are_means_of_their_members(spark, distinct):
    rows = [(i, float(i * i % 37), float(i * 7 % 11)) for i in range(distinct)] * 3 + [(99, None, 1.0)]
    out = cluster_points(spark.createDataFrame(rows, "id long, x double, y double"), "x", "y", k=3).collect()
    assert len(out) == 3 * distinct
    groups = {}
    for r in out:
        groups.setdefault((r.cluster, r.centre_x, r.centre_y, r["size"]), []).append((r.x, r.y))
    assert len(groups) == min(3, distinct)
    for (_, cx, cy, size), own in groups.items():
        assert size == len(own) and abs(sum(p[0] for p in own) / size - cx) < 1e-9 and abs(sum(p[1] for p in own) / size - cy) < 1e-9
        for x, y in own:
            nearest = min((x - g[1]) ** 2 + (y - g[2]) ** 2 for g in groups)
            assert (x - cx) ** 2 + (y - cy) ** 2 <= nearest * (1 + 1e-9) + 1e-12


def test_serial_keys_cover_rows_without_keys(spark):
    rows = [("a", None, 2), ("a", "x", 1), (None, None, 5), (None, "y", 4), ("a", None, 1), ("b", "x", 9)]
    df = spark.createDataFrame(rows, "s string, g string, n int")
    out = assign_serial_ids(df, ["s", "g", "n"], [F.col("s"), F.col("g")], "id", 10).orderBy("id").collect()
    assert [r.id for r in out] == list(range(10, 16))
    assert [(r.s, r.g, r.n) for r in out] == [(None, None, 5), (None, "y", 4), ("a", None, 1), ("a", None, 2), ("a", "x", 1), ("b", "x", 9)]


def test_rows_sorted_by_ranges_are_numbered_without_gaps(spark):
    df = spark.range(1000).selectExpr("if(id % 9 = 0, null, id % 7) as g", "-id as n")
    out = number_sorted_rows(df, ["g", "n"], "id", 5).orderBy("id").collect()
    rows = sorted(((i % 7 if i % 9 else None, -i) for i in range(1000)), key=lambda r: (r[0] is not None, r))
    assert [(r.id, r.g, r.n) for r in out] == [(5 + i, *row) for i, row in enumerate(rows)]


def test_appended_observations_keep_rows_without_a_cell(spark, data_root):
    data = os.path.join(data_root, "odd")
    path = work_path(spark, "test-append", uuid.uuid4().hex)
    dated = warehouse.observation_rows(read_table(spark, data, "env_panel")).where("obs_date is not null")
    expected = {r.g: r["count"] for r in dated.groupBy(F.col("grid_id").isNull().alias("g")).count().collect()}
    first = warehouse.run_append_observations(spark, data, path)
    total = sum(expected.values())
    assert expected[True] and {r.g: r["count"] for r in first.groupBy(F.col("grid_id").isNull().alias("g")).count().collect()} == expected
    assert first.agg(F.min("obs_id"), F.max("obs_id"), F.countDistinct("obs_id")).first()[:] == (1, total, total)
    again = warehouse.run_append_observations(spark, data, path, total + 1)
    assert again.count() == total and spark.read.parquet(path).count() == 2 * total


def test_padded_and_absent_column_names(spark):
    root = work_path(spark, "test-headers", uuid.uuid4().hex)
    taxa = spark.createDataFrame([(7, "s", "c")], "` taxon_key ` long, species string, common_name string")
    taxa.write.parquet(f"{root}/taxa.parquet")
    assert read_table(spark, root, "taxa").first().taxon_key == 7
    taxa.drop("species").write.parquet(f"{root}/less/taxa.parquet")
    with pytest.raises(ValueError, match="species"):
        read_table(spark, f"{root}/less", "taxa")


def test_overlapping_boxes_equal_all_pairs(spark):
    boxes = [(f"g{i:02d}", 75 + 0.017 * (i % 6), 8 + 0.018 * (i // 6)) for i in range(30)] + [("wide", 74.9, 7.9)]
    rows = [(g, x, y, x + (0.2 if g == "wide" else 0.018), y + (0.2 if g == "wide" else 0.018)) for g, x, y in boxes]
    cells = spark.createDataFrame(rows, "grid_id string, min_lon double, min_lat double, max_lon double, max_lat double")
    expected = {}
    for a in rows:
        for b in rows:
            w, h = min(a[3], b[3]) - max(a[1], b[1]), min(a[4], b[4]) - max(a[2], b[2])
            if a[0] < b[0] and w > 0 and h > 0:
                expected[a[0], b[0]] = w * h
    found = warehouse.overlapping_boxes(cells).collect()
    assert len(found) == len(expected) and {(r.grid_a, r.grid_b): r.overlap_area for r in found} == pytest.approx(expected)
