"""Media mining jobs: news and video items become located, species-labelled conflict events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terracell.functions.hexgrid import EDGE_KM, REFERENCE_LAT_DEG, hex_axial, hex_centre, hex_id
from terracell.functions.parsing import UNKNOWN_DATE
from terracell.functions.text import classify_species, first_district_in
from terracell.operators.clean import materialize
from terracell.operators.geocode import hinted_query
from terracell.operators.mentions import greedy_mentions, top_mention
from terracell.session import work_path
from terracell.sources import landed, sinks
from terracell.sources.tables import read_table

KEY = landed.ITEM_KEY
LAT_GUARD = (8.0, 13.0)  # hinted geocodes are accepted only strictly inside these latitudes
EVENT_COLUMNS = [*KEY, "event_date", "hex_id", "latitude", "longitude", "location_name", "district_context",
                 "species", "description", "url"]


def items_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.media_items(read_table(spark, data_dir, "news_responses"),
                              read_table(spark, data_dir, "video_searches"))


def media_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """News articles and video entries as one feed of dated, typed text items."""
    return items_of(spark, data_dir).select(*landed.ITEM_COLUMNS)


def mentions_of(items: DataFrame, gazetteer: DataFrame) -> DataFrame:
    return greedy_mentions(items.select(*KEY, "text"), gazetteer.select("name"), KEY)


def place_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-name mentions per item by greedy longest dictionary match against the gazetteer names."""
    return mentions_of(items_of(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def hinted_lookup(items_with_place: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Items with their hinted query answered inside the latitude guard (others dropped)."""
    lo, hi = LAT_GUARD
    good = gazetteer.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                           & (F.col("lat") > lo) & (F.col("lat") < hi)).select(
        "query", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    return items_with_place.join(good, "query", "inner")


def with_place_context(items: DataFrame, mentions: DataFrame) -> DataFrame:
    placed = items.join(top_mention(mentions, KEY), KEY, "inner")
    placed = placed.withColumn("district_context", first_district_in(F.col("text")))
    return placed.withColumn("query", hinted_query(F.col("location_name"), F.col("district_context")))


def mine_events(items: DataFrame, gazetteer: DataFrame, edge_km: float = EDGE_KM,
                ref_lat: float = REFERENCE_LAT_DEG) -> DataFrame:
    """Located, species-labelled events from media items (one row per kept item)."""
    placed = with_place_context(items, mentions_of(items, gazetteer))
    located = hinted_lookup(placed, gazetteer)
    ax = hex_axial(F.col("longitude"), F.col("latitude"), edge_km, ref_lat)
    return located.select(*KEY, "event_date", hex_id(ax).alias("hex_id"), "latitude", "longitude", "location_name",
                          "district_context", classify_species(F.col("text")).alias("species"),
                          F.substring("text", 1, 100).alias("description"), "url")


def mined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_events(items_of(spark, data_dir), read_table(spark, data_dir, "gazetteer"))


def run_mine_media_events(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Mine events and write them as headered text, newest date text first."""
    events = materialize(mined_events(spark, data_dir))
    sinks.write_csv(events, f"{out_dir}/mined_events", sort_by=[F.col("event_date").desc(), "url", *KEY])
    return events


def mine_media_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_mine_media_events(spark, data_dir, work_path(spark, "mine_media_events", fresh=True))


def hex_bin_events(spark: SparkSession, data_dir: str, edge_km: float = EDGE_KM,
                   ref_lat: float = REFERENCE_LAT_DEG) -> DataFrame:
    """Mined events counted per hexagon, with the hexagon centre in degrees."""
    ev = mined_events(spark, data_dir)
    ax = ev.select(hex_axial(F.col("longitude"), F.col("latitude"), edge_km, ref_lat).alias("ax"))
    per = ax.groupBy("ax").agg(F.count(F.lit(1)).alias("events"))
    centre = hex_centre(F.col("ax.q"), F.col("ax.r"), edge_km, ref_lat)
    return per.select(hex_id(F.col("ax")).alias("hex_id"), "events", centre["lon"].alias("centre_lon"),
                      centre["lat"].alias("centre_lat"))


def latest_media_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` mined events by date text descending (so 'Unknown' leads), then url."""
    ev = mined_events(spark, data_dir)
    order = [F.col("event_date").desc(), F.col("url").asc(), "source_type", "parent_id", "item_pos"]
    top = ev.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "event_date", "location_name", "species", "source_type", "url")


def repeated_media_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same article or video served by several responses or searches."""
    items = items_of(spark, data_dir).where(F.col("url") != "")
    out = items.groupBy("source_type", "url").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("parent_id").alias("parents"),
        F.min("fetched_at").alias("first_fetched"))
    return out.where(F.col("items") > 1)


def monthly_species_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mined events per calendar month, species and feed."""
    ev = mined_events(spark, data_dir).where(F.col("event_date") != UNKNOWN_DATE)
    return ev.groupBy(F.trunc(F.to_date("event_date"), "month").alias("month"), "species", "source_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("location_name").alias("places"))


def unresolved_mention_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinted queries of mentioned items that no gazetteer row answers inside the latitude guard."""
    items = items_of(spark, data_dir)
    gazetteer = read_table(spark, data_dir, "gazetteer")
    placed = with_place_context(items, mentions_of(items, gazetteer)).select(*KEY, "query")
    answered = hinted_lookup(placed, gazetteer).select(*KEY)
    unanswered = placed.join(answered, KEY, "left_anti")
    per_query = unanswered.groupBy("query").agg(F.count(F.lit(1)).alias("items"))
    known = gazetteer.select("query", F.lit(True).alias("_known"))
    return per_query.join(known, "query", "left").select(
        "query", "items", F.coalesce("_known", F.lit(False)).alias("cached"))


def approx_top_mentions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most mentioned places with their counts.

    Counts come from a distributed aggregation with map-side combining, so they are exact (an error of
    zero is within any heavy-hitter bound) and hot names cost no more than a partial count per task.
    """
    counts = place_mentions(spark, data_dir).groupBy("mention").agg(F.count(F.lit(1)).alias("mentions"))
    order = [F.col("mentions").desc(), F.col("mention").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "mention", "mentions")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each stage of media mining, per feed."""
    news = read_table(spark, data_dir, "news_responses")
    videos = read_table(spark, data_dir, "video_searches")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    items = materialize(landed.media_items(news, videos))
    mentions = mentions_of(items, gazetteer)
    mentioned = items.join(mentions.select(*KEY).distinct(), KEY, "left_semi")
    located = hinted_lookup(with_place_context(items, mentions), gazetteer)

    def per_feed(df, stage):
        return df.groupBy("source_type").agg(F.count(F.lit(1)).alias("rows")).select(
            F.col("source_type").alias("feed"), F.lit(stage).alias("stage"), "rows")

    arts = landed.news_articles(news).select(F.lit(landed.NEWS_TYPE).alias("source_type"), "item_pos")
    ents = landed.video_entries(videos).select(F.lit(landed.VIDEO_TYPE).alias("source_type"), "item_pos")
    fetched = arts.unionByName(ents)
    cap = F.when(F.col("source_type") == landed.NEWS_TYPE, landed.NEWS_CAP).otherwise(landed.VIDEO_CAP)
    parts = [per_feed(fetched, "fetched"), per_feed(fetched.where(F.col("item_pos") <= cap), "capped"),
             per_feed(items, "kept"), per_feed(mentioned, "mentioned"), per_feed(located, "located")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return stage_frame(spark, out, {f: MEDIA_STAGES for f in (landed.NEWS_TYPE, landed.VIDEO_TYPE)})


MEDIA_STAGES = ["fetched", "capped", "kept", "mentioned", "located"]


def stage_frame(spark: SparkSession, counts: DataFrame, stages: dict[str, list[str]]) -> DataFrame:
    """Every (feed, stage) of the list with its count (0 when no row reached it)."""
    grid = spark.createDataFrame([(f, s) for f, ss in stages.items() for s in ss], "feed string, stage string")
    return grid.join(counts, ["feed", "stage"], "left").select("feed", "stage", F.coalesce("rows", F.lit(0)).alias("rows"))
