"""Flattening of landed API responses into item tables.

News responses, video searches and occurrence pages are stored as they arrived: one row per response with
a nested list. ``posexplode`` turns each list into rows that remember their parent and 1-based position;
a NULL list (an error response) gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracell.functions.parsing import UNKNOWN_DATE, compact_date_text
from terracell.functions.text import NEWS_ANIMAL_WORDS, NEWS_CONFLICT_WORDS, NEWS_REGION_WORD, has_any_word, words

NEWS_TYPE = "News/Blog"
VIDEO_TYPE = "Citizen Video"
NEWS_CAP = 250  # articles kept per response
VIDEO_CAP = 20  # entries kept per search
NEWS_LOOKBACK_MONTHS = 36
ITEM_KEY = ["source_type", "parent_id", "item_pos"]
ITEM_COLUMNS = [*ITEM_KEY, "text", "event_date", "url"]


def news_articles(news: DataFrame) -> DataFrame:
    """One row per article: ``parent_id, fetched_at, item_pos, a`` (the article struct)."""
    return news.select(F.col("response_id").alias("parent_id"), "fetched_at",
                       F.posexplode("articles").alias("_pos", "a")).withColumn(
        "item_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def video_entries(videos: DataFrame) -> DataFrame:
    """One row per video entry: ``parent_id, fetched_at, item_pos, e``."""
    return videos.select(F.col("search_id").alias("parent_id"), "fetched_at",
                         F.posexplode("entries").alias("_pos", "e")).withColumn(
        "item_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def news_filter(text, event_date, fetched_at):
    """Whole-word keyword search (region AND animal AND conflict word) within the look-back window."""
    w = words(F.lower(text))
    recent = (event_date == F.lit(UNKNOWN_DATE)) | (
        F.to_date(event_date) >= F.add_months(F.to_date(fetched_at), -NEWS_LOOKBACK_MONTHS))
    return (F.array_contains(w, NEWS_REGION_WORD) & has_any_word(w, NEWS_ANIMAL_WORDS)
            & has_any_word(w, NEWS_CONFLICT_WORDS) & recent)


def news_items(news: DataFrame, cap: int = NEWS_CAP) -> DataFrame:
    arts = news_articles(news).where(F.col("item_pos") <= cap)
    items = arts.select(F.lit(NEWS_TYPE).alias("source_type"), "parent_id", "item_pos", "fetched_at",
                        F.coalesce(F.col("a.title"), F.lit("")).alias("text"),
                        compact_date_text(F.col("a.seendate")).alias("event_date"),
                        F.coalesce(F.col("a.url"), F.lit("")).alias("url"))
    return items.where(news_filter(F.col("text"), F.col("event_date"), F.col("fetched_at")))


def video_items(videos: DataFrame, cap: int = VIDEO_CAP) -> DataFrame:
    ents = video_entries(videos).where(F.col("item_pos") <= cap)
    text = F.concat(F.coalesce(F.col("e.title"), F.lit("")), F.lit(" "),
                    F.substring(F.coalesce(F.col("e.description"), F.lit("")), 1, 100))
    return ents.select(F.lit(VIDEO_TYPE).alias("source_type"), "parent_id", "item_pos", "fetched_at",
                       text.alias("text"), compact_date_text(F.col("e.upload_date")).alias("event_date"),
                       F.coalesce(F.col("e.webpage_url"), F.col("e.url"), F.lit("")).alias("url"))


def media_items(news: DataFrame, videos: DataFrame) -> DataFrame:
    """One feed of dated, typed text items (bag union; repeats across responses stay).

    Columns: ``ITEM_COLUMNS`` plus ``fetched_at`` of the parent response.
    """
    return news_items(news).unionByName(video_items(videos))


def occurrence_records(pages: DataFrame) -> DataFrame:
    """One row per result record: page columns plus ``rec_pos`` and the record's fields (``r``)."""
    return pages.select("page_id", F.col("taxon_key").alias("page_taxon_key"), "fetched_at",
                        F.posexplode("results").alias("rec_pos", "r"))
