"""Mixing a corpus from its sources to target weights, exact to the word.

Every document gets a hash-random key. Within a source the keys are sorted by range, and running totals of
words come from two small steps: totals per range of keys first, then the rows inside a range. The mix takes
each source's documents in that order up to its budget, cutting the last one; a budget beyond the source's
size takes whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words, which white space (space, tab to carriage return) separates; 0 for a missing text."""
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(blanks, " +"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Each source's target: ``source``, ``source_size``, ``target``.

    Sources in code point order, missing last, take ``weights`` in turn and divide ``share`` times all words by
    them. No target passes ``epochs`` times its source's size; what is cut off goes to the others by weight. With
    sources sorted by how soon they fill up, that is one running sum.
    """
    alone = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(alone) - 1) % len(weights) + 1
    sized = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
             .withColumn("_most", F.col("source_size") * float(epochs)))
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / F.sum("_weight").over(after))
    fits = F.col("_level") * F.col("_weight") < F.col("_most")
    first = F.first(F.when(F.col("_fits"), F.col("_level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sized.withColumn("_level", level).withColumn("_fits", fits).withColumn("_level", first)
            .select("source", "source_size", F.least("_most", F.col("_level") * F.col("_weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``taken`` counts repeats: whole epochs plus the part of the last one that reaches the budget. A document is
    never taken more than ``epochs`` times, and reruns agree, since keys depend on the rows alone.
    """
    rows = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
            .withColumn("_key", F.xxhash64("doc_id", "size", F.lit(11)))
            .withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGES.bit_length() + 1)))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges, weights, share, epochs)
    starts = (ranges.withColumn("_start", F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("r")
              .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
              .select(F.col("r.source").alias("_source"), F.col("_range").alias("_its"), "_start", "source_size", "target"))
    inside = Window.partitionBy("source", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)).cast("long")
    budget = F.round(F.col("target")).cast("long") - whole * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("_start") - F.col("_within")))
    return (rows.withColumn("_within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_its")))
            .select("doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + last).cast("long").alias("taken")))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, the last time cut to the words taken.

    Rows keep all columns of ``docs``; ``n_chars``, where there is one, follows the cut text. Documents without
    words stay out. Rows that agree in id, source and number of words, such as those without an id, share out what
    the mix takes of them one by one, so that each counts once.
    """
    # Within a structure, missing values are equal.
    same = F.struct("doc_id", "source", "_size")
    shares = (mix.withColumnRenamed("size", "_size").groupBy(same.alias("_its"), F.col("taken").alias("_taken")).agg(F.count("*").alias("_rows"))
              .withColumn("_upto", F.sum("_rows").over(Window.partitionBy("_its").orderBy(F.desc("_taken")))).where("_taken > 0"))
    times = F.transform(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size"))),
                        lambda i: F.least(F.col("_size"), F.col("_taken") - (i - 1) * F.col("_size")))
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("_words"), F.lit("}+"))
    cut = F.regexp_substr(F.col("text"), first_words)
    out = (docs.withColumn("_size", word_count(F.col("text"))).where("_size > 0").withColumn("_same", same)
           .withColumn("_turn", F.row_number().over(Window.partitionBy("_same").orderBy(F.xxhash64("text"))))
           .join(shares, (F.col("_same") == F.col("_its")) & (F.col("_turn") <= F.col("_upto")) & (F.col("_turn") > F.col("_upto") - F.col("_rows")))
           .withColumn("_words", F.explode(times))
           .withColumn("text", F.when(F.col("_words") < F.col("_size"), cut).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_words") < F.col("_size"), F.char_length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
