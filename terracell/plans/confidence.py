"""How far a validation event's species label can be trusted, from the agreement of independent feeds.

Events of one hexagon and month describe the same situation, and each feed has one vote on its species: the label most of
its events there carry. How often a feed is right is not known, so it is learned from the votes alone by expectation
maximisation: labels on which reliable feeds agree are likely right, and feeds whose votes are likely right are reliable.
The confidence of an event is the probability of its label given all votes: 0 to 1, higher the more feeds agree with it,
lower the more disagree, and each by its reliability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.functions.hexgrid import hex_axial, hex_id
from terracell.functions.text import SPECIES_RULES, UNKNOWN_SPECIES, taxon_label
from terracell.operators.clean import materialize
from terracell.plans.media import mined_events
from terracell.plans.occurrences import OCCURRENCE_SOURCE, filtered_occurrences

LABELS = [label for _, label in SPECIES_RULES]
SITUATION_EDGE_KM = 3.229
ASSUMED = (8.0, 2.0)  # votes taken as seen before, right and wrong ones: feeds are right more often than not
ROUNDS = 200


def feed_votes(events: DataFrame) -> DataFrame:
    """One row per situation (``place``, ``month``) with ``votes``, a map from feed to the label most of its events carry."""
    named = events.where(F.col("month").isNotNull() & (F.col("label") != UNKNOWN_SPECIES))
    counts = named.groupBy("place", "month", "feed", "label").agg(F.count("*").alias("n"))
    votes = counts.groupBy("place", "month", "feed").agg(F.min_by("label", F.struct(-F.col("n"), "label")).alias("label"))
    return votes.groupBy("place", "month").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("feed", "label")))).alias("votes"))


def chances(votes: dict[str, str], reliability: dict[str, float], labels: Sequence[str]) -> dict[str, float]:
    """The probability of each label given the votes of feeds of known reliability."""
    weight = dict.fromkeys(labels, 1.0)
    for feed, vote in votes.items():
        right = reliability[feed]
        for label in labels:
            weight[label] *= right if label == vote else (1 - right) / (len(labels) - 1)
    total = sum(weight.values())
    return {label: w / total for label, w in weight.items()}


def learn_reliability(situations: DataFrame, labels: Sequence[str]) -> dict[str, float]:
    """The share of each feed's votes that are right, learned from how the feeds agree.

    Equal sets of votes are counted in Spark first. With three feeds and five labels there are at most 215 of them,
    however many situations there are.
    """
    entries = F.map_entries("votes").alias("votes")
    patterns = [(dict(map(tuple, r["votes"])), r["count"]) for r in situations.groupBy(entries).count().collect()]
    start = ASSUMED[0] / sum(ASSUMED)
    reliability = {feed: start for votes, _ in patterns for feed in votes}
    for _ in range(ROUNDS):
        right, cast = dict.fromkeys(reliability, ASSUMED[0]), dict.fromkeys(reliability, sum(ASSUMED))
        for votes, n in patterns:
            found = chances(votes, reliability, labels)
            for feed, vote in votes.items():
                right[feed] += n * found[vote]
                cast[feed] += n
        reliability = {feed: right[feed] / cast[feed] for feed in reliability}
    return reliability


def score_labels(events: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """``events`` with ``agree`` and ``differ`` (other feeds voting for and against the label) and ``confidence``.

    ``events`` has ``feed``, ``place``, ``month`` and ``label``. An event without a month is judged by its feed alone. A
    missing or unknown label has confidence 0.
    """
    situations = materialize(feed_votes(events))
    reliability = learn_reliability(situations, labels)
    table = F.create_map(*[F.lit(x) for pair in reliability.items() for x in pair]) if reliability else F.create_map().cast("map<string,double>")
    own = F.map_from_arrays(F.array("feed"), F.array("label"))
    joined = events.join(situations, ["place", "month"], "left")
    votes = F.map_concat(F.map_filter(F.coalesce("votes", own), lambda feed, vote: feed != F.col("feed")), own)
    others = F.map_values(F.map_filter("_votes", lambda feed, vote: feed != F.col("feed")))

    def weight(label):
        right = lambda feed: F.coalesce(F.try_element_at(table, feed), F.lit(ASSUMED[0] / sum(ASSUMED)))
        return F.aggregate(F.map_entries("_votes"), F.lit(1.0), lambda w, e: w * F.when(e["value"] == label, right(e["key"]))
                           .otherwise((1 - right(e["key"])) / (len(labels) - 1)))

    known = F.col("label").isin(*labels)
    return (joined.withColumn("_votes", F.when(known, votes)).withColumns({
        "agree": F.coalesce(F.size(F.filter(others, lambda vote: vote == F.col("label"))), F.lit(0)),
        "differ": F.coalesce(F.size(F.filter(others, lambda vote: vote != F.col("label"))), F.lit(0)),
        "confidence": F.coalesce(weight(F.col("label")) / sum(weight(F.lit(label)) for label in labels), F.lit(0.0))})
        .drop("votes", "_votes"))


def validation_events(spark: SparkSession, data_dir: str, edge_km: float = SITUATION_EDGE_KM) -> DataFrame:
    """Mined news and video events and species occurrences as labelled evidence of a place and month."""
    place = lambda lon, lat: hex_id(hex_axial(F.col(lon), F.col(lat), edge_km)).alias("place")
    month = F.trunc(F.try_to_date(F.substring("event_date", 1, 10), "yyyy-MM-dd"), "month").alias("month")
    media = mined_events(spark, data_dir).select(F.col("source_type").alias("feed"), F.col("parent_id").alias("record_id"), "item_pos",
                                                 F.col("species").alias("label"), place("longitude", "latitude"), month)
    latest = filtered_occurrences(spark, data_dir).groupBy("raw_id").agg(
        F.max_by(F.struct("species", "longitude", "latitude", "event_date"), F.struct("fetched_at", "page_id", "rec_pos")).alias("r")).select("raw_id", "r.*")
    seen = latest.select(F.lit(OCCURRENCE_SOURCE).alias("feed"), F.col("raw_id").alias("record_id"), F.lit(0).alias("item_pos"),
                         taxon_label(F.col("species")).alias("label"), place("longitude", "latitude"), month)
    return media.unionByName(seen)


def label_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation event with the confidence in its species label."""
    return score_labels(materialize(validation_events(spark, data_dir))).select(
        "feed", "record_id", "item_pos", F.col("label").alias("species"), F.col("place").alias("hex_id"), "month", "agree", "differ", "confidence")
