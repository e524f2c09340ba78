import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import panel_expectations as R
from terracell.functions.parsing import compact_date_text, parse_decimal, parse_iso_date
from terracell.operators import clean as C
from terracell.operators.quantiles import exact_quantiles
from terracell.sources.tables import read_table


def _multiset_equal(got: pd.DataFrame, exp: pd.DataFrame, key, cols):
    for m in cols:
        a = got.sort_values(key + [m])[m].to_numpy(float)
        b = exp.sort_values(key + [m])[m].to_numpy(float)
        ok = (np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= 1e-9 * np.maximum(1.0, np.abs(b)))
        assert ok.all(), f"{m}: {(~ok).sum()} mismatches"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_clean_panel_matches_pandas(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = C.clean_panel(read_table(spark, path, "env_panel")).toPandas()
    exp = R.clean(pd.read_parquet(f"{path}/env_panel.parquet"))
    assert len(got) == len(exp)
    _multiset_equal(got, exp, ["source", "line_no"], R.MEASURES)


def test_interpolation_by_position(spark):
    rows = [("s", "g", f"2020-0{i + 1}-01", i + 2, v) for i, v in enumerate([None, "10", None, None, "40", None])]
    raw = spark.createDataFrame(rows, "source string, grid_id string, date string, line_no long, lst_celsius string")
    df = raw.select("source", "grid_id", "line_no", parse_iso_date(F.col("date")).alias("obs_date"),
                    parse_decimal(F.col("lst_celsius")).alias("lst_celsius"))
    out = C.interpolate_positional(df, ["source", "grid_id"], ["lst_celsius"], reuse=lambda d: d)
    vals = [r[0] for r in out.orderBy("line_no").select("lst_celsius").collect()]
    assert vals == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolation_spans_chunks(spark):
    rows = [("s", "g", "2020-01-01", i, float(i) if i in (0, 9) else None) for i in range(10)]
    df = spark.createDataFrame(rows, "source string, grid_id string, d string, line_no long, v double").withColumn(
        "obs_date", F.to_date("d"))
    out = C.interpolate_positional(df, ["source", "grid_id"], ["v"], line_block=3, reuse=lambda d: d)
    assert [r[0] for r in out.orderBy("line_no").select("v").collect()] == [float(i) for i in range(10)]


def test_usual_cells_are_shuffled_once_beside_a_large_one(spark):
    rows = [("s", g, f"2020-01-{i % 7 + 1:02}", i, float(i * i) if i % 4 == 1 else None) for g, n in (("a", 40), ("b", 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "source string, grid_id string, d string, line_no long, v double").withColumn("obs_date", F.to_date("d"))
    whole = C.interpolate_positional(df, ["source", "grid_id"], ["v"])
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    mixed = C.interpolate_positional(df, ["source", "grid_id"], ["v"], line_block=10)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, whole.collect()))


def test_values_stay_in_place_for_quantiles_of_few_groups(spark):
    df = spark.range(1000).selectExpr("id % 3 as k", "cast(id as double) as v")
    plan = exact_quantiles(df, ["k"], "v", {"median": 0.5})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mask_rules_and_numbers(spark):
    texts = ["-999", "9.99", "10", "60", "60.01", "abc", None, " 25.5 ", "1.5d", "31,2", "NaN", "2.5e1"]
    df = spark.createDataFrame([(t,) for t in texts], "lst_celsius string")
    parsed = df.select(parse_decimal(F.col("lst_celsius")).alias("v"))
    masked = C.mask_panel(parsed.withColumnRenamed("v", "lst_celsius"), ["lst_celsius"])
    got = [r[0] for r in masked.select("lst_celsius").collect()]
    assert got == [None, None, 10.0, 60.0, None, None, None, 25.5, None, None, None, 25.0]
    assert masked.where("_masked_lst_celsius").count() == 3


def test_dates(spark):
    df = spark.createDataFrame([("2019-02-30",), ("2019-03-01T00:00:00",), ("01/06/2020",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("d"))).collect()]
    assert [str(g) if g else None for g in got] == [None, "2019-03-01", None, None, None]
    c = spark.createDataFrame([("20240229",), ("20240230",), ("",), ("20240101T101010Z",)], "d string")
    assert [r[0] for r in c.select(compact_date_text(F.col("d"))).collect()] == [
        "2024-02-29", "Unknown", "Unknown", "2024-01-01"]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(m)) for m in range(1, 13) for _ in range(3)], "k string, v double")
    row = exact_quantiles(df, ["k"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    exp = np.percentile(np.repeat(np.arange(1, 13), 3), [25, 50, 75])
    assert [row["q25"], row["q50"], row["q75"]] == pytest.approx(list(exp))


def test_seasonal_then_source_median(spark):
    rows = [("s", "a", 1, 1, "10"), ("s", "b", 1, 2, "20"), ("s", "c", 1, 3, None), ("s", "d", 2, 4, None)]
    raw = spark.createDataFrame(rows, "source string, grid_id string, month int, line_no long, lst_celsius string")
    raw = raw.withColumns({"date": F.lit(None).cast("string"), **{m: F.lit(None).cast("string") for m in C.MEASURES[1:]}})
    out = C.clean_panel_frame(raw).orderBy("line_no").select("lst_celsius").collect()
    assert [r[0] for r in out] == [10.0, 20.0, 15.0, 15.0]


def test_imputation_report_counts_what_cleaning_does(spark, data_root):
    path = f"{data_root}/odd"
    raw = pd.read_parquet(f"{path}/env_panel.parquet")
    before, after = R.masked_panel(raw), R.clean(raw)
    rep = C.imputation_report(read_table(spark, path, "env_panel")).collect()
    assert len(rep) == raw["source"].nunique(dropna=False) * len(R.MEASURES)
    for r in rep:
        own = before[before["source"] == r.source]
        final = after[after["source"] == r.source][r.measure].isna().sum()
        expected = (len(own), own[f"masked_{r.measure}"].sum(), own[f"missing_{r.measure}"].sum())
        assert (r.total_rows, r.masked, r.missing_before) == expected
        assert (r.final_missing, r.imputed) == (final, r.missing_before - final)


def test_imputation_report_of_a_source_without_values(spark):
    rows = [("s", "1", "-999"), ("s", "x", None), ("t", None, "3"), (None, "1", "2"), (None, None, "2")]
    raw = spark.createDataFrame(rows, "source string, ndvi string, ndwi string")
    rep = C.imputation_report(raw.withColumn("date", F.lit(None).cast("string")), ["ndvi", "ndwi"]).collect()
    found = {(r.source, r.measure): (r.total_rows, r.masked, r.missing_before, r.imputed, r.final_missing) for r in rep}
    assert found == {("s", "ndvi"): (2, 0, 1, 1, 0), ("s", "ndwi"): (2, 1, 2, 0, 2), ("t", "ndvi"): (1, 0, 1, 0, 1),
                     ("t", "ndwi"): (1, 0, 0, 0, 0), (None, "ndvi"): (2, 0, 1, 0, 1), (None, "ndwi"): (2, 0, 0, 0, 0)}


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_of_large_and_tied_groups(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {"even": rng.normal(size=5000), "tied": np.round(rng.exponential(size=4001), 1), "one": np.array([2.0]),
              "equal": np.full(900, 7.0), None: rng.integers(0, 9, 303).astype(float), "few": np.array([3.0, 1.0, 2.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("none", None)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["k", "v"]).astype({"k": object}), "k string, v double").where("not isnan(v)")
    probs = {"low": 0.0, "q25": 0.25, "mid": 0.5, "q75": 0.75, "top": 1.0}
    out = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs, accuracy).collect()}
    assert out.keys() == groups.keys()
    for k, values in groups.items():
        assert out[k].n == len(values)
        assert [out[k][name] for name in probs] == pytest.approx(list(np.percentile(values, [100 * p for p in probs.values()])), abs=1e-12)


def test_tasks_that_interpolate_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(C, "TASK_ROWS", 10)
    df = spark.range(900).selectExpr("cast(id % 2 as string) as source", "cast(id % 300 as string) as grid_id", "id as line_no", "date '2020-01-01' as obs_date",
                                     "cast(if(id < 300, null, id) as double) as v")
    out = C.interpolate_positional(df, ["source", "grid_id"], ["v"])
    assert out.rdd.getNumPartitions() >= 90
    assert {r.line_no: r.v for r in out.collect()} == {i: float(i if i >= 300 else i + 300) for i in range(900)}


def test_cleaning_carries_only_the_columns_asked_for(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "env_panel")
    columns = ["grid_id", "obs_date", "ndvi"]
    some = C.clean_panel(raw, columns=columns)
    assert some.columns == columns and "system_index" not in some._jdf.queryExecution().analyzed().toString()
    assert some.exceptAll(C.clean_panel(raw).select(*columns)).isEmpty()


def test_medians_only_where_values_are_missing(spark, monkeypatch):
    asked, quantiles = [], C.exact_quantiles
    monkeypatch.setattr(C, "exact_quantiles", lambda long, *args, **kw: (asked.append({r[0] for r in long.select("measure").distinct().collect()}),
                                                                          quantiles(long, *args, **kw))[1])
    df = spark.createDataFrame([("s", 1.0, 1.0), ("s", None, 3.0), (None, 2.0, None)], "source string, ndvi double, ndwi double")
    assert {tuple(r) for r in C.fill_with_medians(df, ["source"], ["ndvi", "ndwi"]).collect()} == {("s", 1.0, 1.0), ("s", 1.0, 3.0), (None, 2.0, None)}
    assert asked == [{"ndvi"}]


def test_medians_are_taken_one_measure_at_a_time(spark, monkeypatch):
    asked, quantiles = [], C.exact_quantiles
    monkeypatch.setattr(C, "exact_quantiles", lambda long, *args, **kw: (asked.append(long.select("measure").distinct().count()), quantiles(long, *args, **kw))[1])
    df = spark.createDataFrame([("s", 1.0, 5.0), ("s", 3.0, None), ("s", None, 7.0)], "source string, ndvi double, ndwi double")
    assert {tuple(r) for r in C.fill_with_medians(df, ["source"], ["ndvi", "ndwi"]).collect()} == {("s", 1.0, 5.0), ("s", 3.0, 6.0), ("s", 2.0, 7.0)}
    assert asked == [1, 1]


def test_no_task_ranks_several_measures(spark):
    df = spark.createDataFrame([("s", 1.0, 5.0), ("s", 3.0, None), ("t", None, 7.0)], "source string, ndvi double, ndwi double")
    medians = C.measure_medians(df, ["source"], ["ndvi", "ndwi"])
    assert "Window" not in medians._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in medians.collect()} == {("s", "ndvi", 2.0), ("s", "ndwi", 5.0), ("t", "ndwi", 7.0)}
