"""Cell-month modelling features: rollups, scaling, lags, zonal land cover, event counts and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracell.functions.parsing import UNKNOWN_DATE
from terracell.functions.text import taxon_label
from terracell.operators import clean as C
from terracell.operators.spatial import join_within
from terracell.sources.schemas import MEASURES
from terracell.sources.tables import read_table

LANDCOVER_ORIGIN = (74.8, 8.1)
LANDCOVER_PIXEL_DEG = 0.006
CROPLAND_CLASS = 40

# Kerala's seasons by calendar month: winter, summer, south-west and north-east monsoon.
KERALA_SEASONS = {1: "winter", 2: "winter", 3: "summer", 4: "summer", 5: "summer", 6: "southwest_monsoon",
                  7: "southwest_monsoon", 8: "southwest_monsoon", 9: "southwest_monsoon",
                  10: "northeast_monsoon", 11: "northeast_monsoon", 12: "northeast_monsoon"}


def _grid(spark, data_dir):
    """The grid cells, written once: every spatial join reads them twice."""
    from terracell.plans.warehouse import grid_cells
    return C.materialize(grid_cells(read_table(spark, data_dir, "env_panel")))


def media_events_per_cell_month(spark: SparkSession, data_dir: str, cells: DataFrame) -> DataFrame:
    from terracell.plans.media import mined_events
    ev = mined_events(spark, data_dir).where(F.col("event_date") != UNKNOWN_DATE).select(
        "source_type", "parent_id", "item_pos", "longitude", "latitude",
        F.trunc(F.to_date("event_date"), "month").alias("month"))
    hits = join_within(ev, cells.select("grid_id", F.col("geom").alias("_cell")), "longitude", "latitude", "_cell")
    return hits.groupBy("grid_id", "month").agg(F.count(F.lit(1)).alias("media_events"))


def temporal_rollup(spark: SparkSession, data_dir: str, cells: DataFrame | None = None) -> DataFrame:
    """Monthly feature means per cell, with mined media events dated in that month inside the cell.

    ``cells`` are the grid cells, if the caller has them already.
    """
    cleaned = C.clean_panel(read_table(spark, data_dir, "env_panel"), columns=["grid_id", "obs_date", *MEASURES]).where(
        F.col("grid_id").isNotNull() & F.col("obs_date").isNotNull())
    roll = cleaned.groupBy("grid_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in MEASURES])
    media = media_events_per_cell_month(spark, data_dir, _grid(spark, data_dir) if cells is None else cells)
    out = roll.join(media, ["grid_id", "month"], "left")
    return out.select("grid_id", "month", "readings", *MEASURES,
                      F.coalesce("media_events", F.lit(0)).alias("media_events"))


def scale(df: DataFrame, columns: list[str], method: str = "zscore") -> DataFrame:
    """Z-score (sample deviation) or min-max scaling over all rows; a zero divisor gives NULL.

    The statistics are one small aggregate row brought to the driver and applied as literals.
    """
    if method not in ("zscore", "minmax"):
        raise ValueError("method must be 'zscore' or 'minmax'")
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    st = df.agg(*aggs).first()
    out = {}
    for c in columns:
        if method == "zscore":
            centre, div = st[f"{c}__mean"], st[f"{c}__sd"]
        else:
            lo, hi = st[f"{c}__min"], st[f"{c}__max"]
            centre, div = lo, (None if lo is None else hi - lo)
        if centre is None or div is None or div == 0:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = (F.col(c) - F.lit(float(centre))) / F.lit(float(div))
    return df.withColumns(out)


def normalize_features(spark: SparkSession, data_dir: str, method: str = "zscore") -> DataFrame:
    roll = C.materialize(temporal_rollup(spark, data_dir))
    return scale(roll, MEASURES, method).select("grid_id", "month", *MEASURES)


def lags(df: DataFrame, columns: list[str], lag_months: list[int]) -> DataFrame:
    """Values of earlier calendar months per cell (NULL when that cell-month row does not exist)."""
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    keyed = df.withColumn("_mi", idx)
    w = Window.partitionBy("grid_id").orderBy("_mi")
    cols = {}
    for c in columns:
        for k in lag_months:
            cols[f"{c}_lag{k}"] = F.first(c).over(w.rangeBetween(-k, -k))
    return keyed.withColumns(cols).drop("_mi")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    roll = temporal_rollup(spark, data_dir)
    out = lags(roll, ["lst_celsius", "rainfall_mm"], [1, 12])
    return out.select("grid_id", "month", "lst_celsius_lag1", "lst_celsius_lag12", "rainfall_mm_lag1",
                      "rainfall_mm_lag12")


def seasonal(roll: DataFrame, season_of: dict[int, str]) -> DataFrame:
    if sorted(season_of) != list(range(1, 13)):
        raise ValueError("season_of must map every month 1..12")
    pairs = [F.lit(x) for k, v in sorted(season_of.items()) for x in (k, v)]
    season = F.element_at(F.create_map(*pairs), F.month("month"))
    g = roll.withColumns({"year": F.year("month"), "season": season})
    aggs = [F.sum("readings").alias("readings")]
    for m in MEASURES:
        w = F.when(F.col(m).isNotNull(), F.col("readings"))
        aggs.append((F.sum(F.col(m) * w) / F.sum(w)).alias(m))
    aggs.append(F.sum("media_events").alias("media_events"))
    return g.groupBy("grid_id", "year", "season").agg(*aggs)


def seasonal_rollup(spark: SparkSession, data_dir: str, season_of: dict[int, str] | None = None) -> DataFrame:
    """Readings-weighted seasonal means and event counts per cell, year and season."""
    return seasonal(temporal_rollup(spark, data_dir), season_of or KERALA_SEASONS)


def pixels_in_cells(cells: DataFrame, pixels: DataFrame, columns: list[str]) -> DataFrame:
    """``grid_id`` and the given columns of every pixel whose centre lies in a cell."""
    x0, y0 = LANDCOVER_ORIGIN
    d = LANDCOVER_PIXEL_DEG
    px = pixels.select(*columns, (F.lit(x0) + (F.col("px") + 0.5) * d).alias("_x"),
                       (F.lit(y0) + (F.col("py") + 0.5) * d).alias("_y"))
    hits = join_within(px, cells.select("grid_id", F.col("geom").alias("_cell")), "_x", "_y", "_cell")
    return hits.select("grid_id", *columns)


def zonal_means(cells: DataFrame, pixels: DataFrame, measures: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of each pixel measure per cell, and per value of the columns ``by``, such as a month.

    ``pixels`` lie on the land-cover lattice (``px``, ``py``). Missing and NaN values don't count; a measure without
    any value is null. ``pixels`` in the result counts the pixels in the cell; cells without pixels are left out.
    """
    means = [F.avg(F.when(~F.isnan(F.col(m).cast("double")), F.col(m).cast("double"))).alias(m) for m in measures]
    return pixels_in_cells(cells, pixels, [*by, *measures]).groupBy("grid_id", *by).agg(F.count(F.lit(1)).alias("pixels"), *means)


def zonal(cells: DataFrame, landcover: DataFrame) -> DataFrame:
    hits = pixels_in_cells(cells, landcover, ["class_code"])
    counts = hits.groupBy("grid_id", "class_code").agg(F.count(F.lit(1)).alias("pixels"))
    return counts.withColumn("share", F.col("pixels") / F.sum("pixels").over(Window.partitionBy("grid_id")))


def zonal_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-cover class shares per grid cell from the pixels whose centre lies in the cell."""
    return zonal(_grid(spark, data_dir), read_table(spark, data_dir, "landcover"))


def crop_shares(cells: DataFrame, landcover: DataFrame) -> DataFrame:
    """``grid_id`` and ``crop_share``, cropland's share of the pixels in the cell; cells without pixels are left out."""
    share = F.when(F.col("class_code") == CROPLAND_CLASS, F.col("share")).otherwise(F.lit(0.0))
    return zonal(cells, landcover).groupBy("grid_id").agg(F.sum(share).alias("crop_share"))


def linked_event_counts(spark: SparkSession, data_dir: str, cells: DataFrame) -> DataFrame:
    from terracell.plans.warehouse import link_places, place_points
    pairs = link_places(place_points(spark, data_dir).select("place_id", "lon", "lat"), cells)
    return pairs.groupBy("grid_id").agg(F.count(F.lit(1)).alias("linked_events"))


def cell_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled monthly features, lags, terrain, cropland share and conflict counts per cell-month."""
    cells = _grid(spark, data_dir)
    roll = C.materialize(temporal_rollup(spark, data_dir, cells))
    scaled = scale(roll.withColumns({f"_z_{m}": F.col(m) for m in MEASURES}), [f"_z_{m}" for m in MEASURES], "zscore")
    monthly = lags(scaled, ["lst_celsius", "rainfall_mm"], [1, 12])
    crop = crop_shares(cells, read_table(spark, data_dir, "landcover"))
    terrain = cells.select("grid_id", "avg_elevation", "avg_slope")
    linked = linked_event_counts(spark, data_dir, cells)
    out = monthly.join(terrain, "grid_id", "left").join(crop, "grid_id", "left").join(linked, "grid_id", "left")
    zcols = {"lst_celsius": "z_lst", "ndvi": "z_ndvi", "ndwi": "z_ndwi", "radar_vh": "z_radar", "rainfall_mm": "z_rain"}
    return out.select("grid_id", "month", *[F.col(f"_z_{m}").alias(n) for m, n in zcols.items()],
                      F.col("lst_celsius_lag1").alias("lst_lag1"), F.col("rainfall_mm_lag12").alias("rain_lag12"), "avg_elevation", "avg_slope", "crop_share",
                      F.coalesce("linked_events", F.lit(0)).alias("linked_events"), "media_events")


def species_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and species: mined media events and filtered occurrences strictly inside the cell."""
    from terracell.plans.media import mined_events
    from terracell.plans.occurrences import filtered_occurrences
    cells = _grid(spark, data_dir).select("grid_id", F.col("geom").alias("_cell"))
    media = mined_events(spark, data_dir).select("species", F.col("longitude").alias("x"),
                                                  F.col("latitude").alias("y"), F.lit(1).alias("_m"), F.lit(0).alias("_o"))
    occ = filtered_occurrences(spark, data_dir).select(taxon_label(F.col("species")).alias("species"),
                                                        F.col("longitude").alias("x"), F.col("latitude").alias("y"),
                                                        F.lit(0).alias("_m"), F.lit(1).alias("_o"))
    hits = join_within(media.unionByName(occ), cells, "x", "y", "_cell")
    return hits.groupBy("grid_id", "species").agg(F.sum("_m").cast("long").alias("media_events"),
                                                  F.sum("_o").cast("long").alias("occurrences"))


def hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    from terracell.operators.kmeans import cluster_points
    from terracell.plans.warehouse import grid_cells, linked_events, place_points
    events = C.materialize(linked_events(place_points(spark, data_dir), grid_cells(read_table(spark, data_dir, "env_panel"))))
    return cluster_points(events, "geom_lon", "geom_lat", k, seed)


def cluster_hotspots(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Conflict event points grouped into k hotspot clusters, with each cluster's centre and size."""
    out = hotspot_clusters(spark, data_dir, k, seed)
    return out.select("event_id", F.col("cluster").cast("int"), F.col("centre_x").alias("centre_lon"),
                      F.col("centre_y").alias("centre_lat"), "size")


def hotspot_district_summary(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Hotspot clusters tagged with the district containing their centre, and their events in that district."""
    from terracell.plans.boundaries import admin_names, boundary_geometries
    members = C.materialize(hotspot_clusters(spark, data_dir, k, seed))
    bounds = boundary_geometries(spark, data_dir)
    centres = members.select("cluster", "centre_x", "centre_y", "size").distinct()
    centre_d = admin_names(centres, bounds, ["cluster"], "centre_x", "centre_y", "district", "district")
    event_d = admin_names(members, bounds, ["event_id"], "geom_lon", "geom_lat", "district", "_ed")
    tagged = centres.join(centre_d, "cluster", "left")
    per = (members.select("event_id", "cluster").join(event_d, "event_id", "left")
           .join(tagged.select("cluster", "district"), "cluster")
           .groupBy("cluster").agg(F.count_if(F.col("_ed") == F.col("district")).alias("events_in_district")))
    return tagged.join(per, "cluster", "left").select(
        F.col("cluster").cast("int"), F.col("centre_x").alias("centre_lon"), F.col("centre_y").alias("centre_lat"),
        "size", "district", F.coalesce("events_in_district", F.lit(0)).alias("events_in_district"))


RISK_FEATURES = ["z_lst", "z_ndvi", "z_ndwi", "z_radar", "z_rain", "lst_lag1", "rain_lag12", "avg_elevation",
                 "avg_slope", "crop_share"]


def cell_risk_model(spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """Probability of conflict evidence per cell-month from its features, by logistic regression.

    The label is 1 when the cell-month has a mined media event or the cell has a linked conflict place.
    Cells (not cell-months) are split into training and held-out sets by a hash of ``grid_id``, so no cell
    is seen on both sides; missing feature values become 0 with a ``<name>_missing`` indicator.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    feats = C.materialize(cell_month_features(spark, data_dir))
    label = ((F.col("media_events") > 0) | (F.col("linked_events") > 0)).cast("double")
    split = F.when(F.pmod(F.xxhash64("grid_id", F.lit(seed)), F.lit(1000)) < int(test_share * 1000), "test").otherwise("train")
    cols = {}
    for c in RISK_FEATURES:
        cols[f"{c}_missing"] = F.col(c).isNull().cast("double")
        cols[c] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    data = feats.withColumns(cols).withColumns({"label": label, "split": split})
    inputs = RISK_FEATURES + [f"{c}_missing" for c in RISK_FEATURES]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
                            LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=100)])
    train = data.where(F.col("split") == "train")
    if train.select("label").distinct().count() < 2:
        return data.select("grid_id", "month", "label", "split", F.lit(None).cast("double").alias("probability"))
    model = pipe.fit(train)
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array
    return scored.select("grid_id", "month", "label", "split",
                         vector_to_array("probability")[1].alias("probability"))
