"""Species-occurrence jobs: landed pages filtered to tracked taxa, the study box and years, and the state rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.operators.clean import materialize
from terracell.operators.joins import broadcast_if_small
from terracell.plans.media import stage_frame
from terracell.session import work_path
from terracell.sources import landed, sinks
from terracell.sources.tables import read_table

STUDY_BOX = {"lon": (74.8, 77.5), "lat": (8.1, 12.8)}  # inclusive bounds, degrees
STUDY_YEARS = (2018, 2024)  # inclusive
KEEP_STATE_WORD = "kerala"
REJECT_STATE_WORDS = ["tamil", "karnataka"]
HUMAN_BASIS = "HUMAN_OBSERVATION"
OCCURRENCE_SOURCE = "GBIF/iNaturalist"
LANDCOVER_ORIGIN = (74.8, 8.1)  # lower-left corner of pixel (0, 0), degrees
LANDCOVER_PIXEL_DEG = 0.006
CROPLAND_CLASSES = [40]
OCC_COLUMNS = ["page_id", "raw_id", "event_date", "species", "latitude", "longitude", "basis_of_record", "source"]


def flagged_records(pages: DataFrame, taxa: DataFrame) -> DataFrame:
    """Every result record with the stage rules as flags: taxon, bbox_years, state, human."""
    recs = landed.occurrence_records(pages)
    tracked = broadcast_if_small(taxa.select(F.col("taxon_key").alias("page_taxon_key"), "species"))
    joined = recs.join(tracked, "page_taxon_key", "left")
    r = F.col("r")
    lon, lat = r["decimal_longitude"], r["decimal_latitude"]
    in_box = (lon.isNotNull() & lat.isNotNull() & lon.between(*STUDY_BOX["lon"]) & lat.between(*STUDY_BOX["lat"])
              & r["year"].between(*STUDY_YEARS))
    state = F.lower(F.coalesce(r["state_province"], F.lit("")))
    rejected = None
    for w in REJECT_STATE_WORDS:
        rejected = state.contains(w) if rejected is None else (rejected | state.contains(w))
    state_ok = state.contains(KEEP_STATE_WORD) | ~rejected
    return joined.select(
        "page_id", "fetched_at", "rec_pos", "species", r["key"].alias("raw_id"), r["year"].alias("year"),
        F.substring_index(F.coalesce(r["event_date"], F.lit("")), "T", 1).alias("event_date"),
        lat.alias("latitude"), lon.alias("longitude"), r["basis_of_record"].alias("basis_of_record"),
        F.lit(OCCURRENCE_SOURCE).alias("source"),
        F.col("species").isNotNull().alias("f_taxon"), F.coalesce(in_box, F.lit(False)).alias("f_box"),
        state_ok.alias("f_state"), F.coalesce(r["basis_of_record"] == HUMAN_BASIS, F.lit(False)).alias("f_human"))


def passes(df: DataFrame) -> F.Column:
    return F.col("f_taxon") & F.col("f_box") & F.col("f_state") & F.col("f_human")


def filtered_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing records with ``year``, ``fetched_at`` and ``rec_pos`` kept for downstream jobs."""
    flagged = flagged_records(read_table(spark, data_dir, "occurrence_pages"), read_table(spark, data_dir, "taxa"))
    return flagged.where(passes(flagged))


def run_mine_occurrences(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Filter the landed pages and write the occurrences as headered text with a WKT point column."""
    occ = materialize(filtered_occurrences(spark, data_dir).select(*OCC_COLUMNS))
    sinks.write_csv(occ.withColumn("geometry", sinks.csv_point_wkt(F.col("longitude"), F.col("latitude"))),
                    f"{out_dir}/occurrences")
    return occ


def mine_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_mine_occurrences(spark, data_dir, work_path(spark, "mine_occurrences", fresh=True))


def occurrence_record_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys served on several pages (paging drift), with how many copies disagree."""
    recs = landed.occurrence_records(read_table(spark, data_dir, "occurrence_pages"))
    fields = ["taxon_key", "event_date", "year", "state_province", "country_code", "decimal_latitude",
              "decimal_longitude", "coordinate_uncertainty_m", "basis_of_record"]
    out = recs.groupBy(F.col("r.key").alias("key")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("page_id").alias("pages"),
        F.count_distinct(F.struct(*[F.col("r")[f] for f in fields])).alias("variants"))
    return out.where(F.col("copies") > 1)


def occurrence_species_years(spark: SparkSession, data_dir: str) -> DataFrame:
    occ = filtered_occurrences(spark, data_dir)
    return occ.groupBy("species", "year").agg(F.count(F.lit(1)).alias("observations"),
                                              F.count_distinct("raw_id").alias("records"))


def landcover_events(spark: SparkSession, data_dir: str, classes=CROPLAND_CLASSES) -> DataFrame:
    """Filtered sightings whose land-cover pixel is in ``classes`` (cropland by default)."""
    occ = filtered_occurrences(spark, data_dir)
    x0, y0 = LANDCOVER_ORIGIN
    occ = occ.withColumns({
        "px": F.floor((F.col("longitude") - F.lit(x0)) / F.lit(LANDCOVER_PIXEL_DEG)).cast("int"),
        "py": F.floor((F.col("latitude") - F.lit(y0)) / F.lit(LANDCOVER_PIXEL_DEG)).cast("int")})
    cover = read_table(spark, data_dir, "landcover").where(F.col("class_code").isin(list(classes)))
    return occ.join(cover.select("px", "py", "class_code"), ["px", "py"], "inner").select(
        "page_id", "raw_id", "event_date", "species", "latitude", "longitude", "px", "py", "class_code")


def occurrence_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = flagged_records(read_table(spark, data_dir, "occurrence_pages"), read_table(spark, data_dir, "taxa"))
    t, b, s, h = (F.col(c) for c in ("f_taxon", "f_box", "f_state", "f_human"))
    agg = flagged.agg(F.count(F.lit(1)).alias("fetched"), F.count_if(t).alias("taxon"),
                      F.count_if(t & b).alias("bbox_years"), F.count_if(t & b & s).alias("state"),
                      F.count_if(t & b & s & h).alias("human"))
    long = agg.unpivot([], ["fetched", "taxon", "bbox_years", "state", "human"], "stage", "rows")
    return long.select(F.lit("Occurrence").alias("feed"), "stage", "rows")


def miner_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of media and occurrence mining."""
    from terracell.plans.media import stage_counts
    return stage_counts(spark, data_dir).unionByName(occurrence_stage_counts(spark, data_dir))
