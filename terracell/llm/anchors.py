"""Document fingerprints from closed syncmers, compared by position.

A 24-byte piece of the text is an anchor when its smallest 8-byte substring (by hash) lies at one of its two
edges. Whether it is one depends on the piece alone, never on what stands around it, so text that two documents
share gives both the same anchors. A fingerprint keeps the 64 anchors with the smallest hashes, in text order;
likeness counts shared anchors that stand in the same order in both texts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE, INNER, KEPT = 24, 8, 64
SLICE = 1 << 20
LOWEST = -(1 << 63)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every closed syncmer of ``data`` (at least ``PIECE`` bytes)."""
    inner = np.ndarray((len(data) - INNER + 1,), "<u8", data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    inner ^= inner >> np.uint64(29)
    inner *= np.uint64(0xBF58476D1CE4E5B9)
    inner ^= inner >> np.uint64(32)
    low, reach = inner, 1
    while 2 * reach <= PIECE - INNER:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:-1], low[1:])
    edge = PIECE - INNER
    at = np.flatnonzero((low == inner[:-edge]) | (low == inner[edge:]))
    mixed = inner[at] ^ (inner[at + INNER] * np.uint64(3)) ^ (inner[at + edge] * np.uint64(5))
    return at, ((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)).astype(np.uint32)


def smallest(at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``KEPT`` smallest distinct hashes, each at its first place."""
    found, first = np.unique(found, return_index=True)
    return at[first[:KEPT]], found[:KEPT]


@lru_cache(maxsize=4)
def fingerprint(text: str) -> str:
    """The text's anchors in text order, eight hexadecimal digits each; empty for an empty text."""
    if not text:
        return ""
    data = text.encode("utf-8", "replace").ljust(PIECE, b"\0")
    at, found = np.zeros(0, np.int64), np.zeros(0, np.uint32)
    for low in range(0, len(data) - PIECE + 1, SLICE):
        here, new = anchors(data[low:low + SLICE + PIECE - 1])
        at, found = smallest(np.append(at, here + low), np.append(found, new))
    if not len(found):  # a short text may have none: its checksum stands for it
        return hashlib.sha256(data).hexdigest()[:8]
    return found[np.argsort(at, kind="stable")].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The estimated share of text that two fingerprints have in common, in the same order (0 to 1)."""
    if one == other:
        return 1.0
    a, b = ([f[i:i + 8] for i in range(0, len(f), 8)] for f in (one, other))
    place = {x: i for i, x in enumerate(b)}
    sample = set(sorted({*a, *b})[:KEPT])
    tails: list[int] = []
    for i in (place[x] for x in a if x in place and x in sample):
        k = bisect_left(tails, i)
        tails[k:k + 1] = [i]
    shared = len(tails) / max(len(sample), 1)
    return 2 * shared / (1 + shared)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the next document by descending id, after the last the first.

    Missing texts count as empty, missing ids come last, and equal ids are ordered by text. The table is cut in
    ranges of ids of about equal size; each range also gets the first document of the range after it, so no
    task sees more than its range.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id"), F.lit(LOWEST)).cast("long").alias("_key"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    edges = np.unique(np.array(cuts, dtype=np.float64).astype(np.int64))

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, keys.to_numpy(), side="left"))

    keyed = keyed.withColumn("_range", range_of("_key"))
    tops = keyed.groupBy("_range").agg(F.max("_key").alias("_key"))
    heads = tops.select("_key", F.coalesce(F.lag("_range").over(Window.orderBy("_range")),
                                           F.max("_range").over(Window.partitionBy())).alias("_to"))
    guests = (keyed.select("_key", "text").join(F.broadcast(heads), "_key").groupBy("_to").agg(F.min("text").alias("text"))
              .select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text",
                      F.lit(LOWEST).alias("_key"), F.col("_to").alias("_range"), F.lit(True).alias("_guest")))
    within = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), "text")
    return (keyed.withColumn("_guest", F.lit(False)).unionByName(guests)
            .withColumn("next_text", F.lead("text").over(within))
            .where(~F.col("_guest")).select("doc_id", "text", "next_text"))


FINGERPRINTS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def compare_with_edit(text: Column | str, next_text: Column | str) -> Column:
    """Fingerprints of a text and of its edited form, whose second half is the start of the next text."""

    @F.pandas_udf(FINGERPRINTS)
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, following in batches:
            rows = []
            for text, after in zip(texts, following):
                half = len(text) // 2
                edited = text[:len(text) - half] + after[:half]
                own, changed = fingerprint(text), fingerprint(edited)
                rows.append((len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own, changed,
                             likeness(own, changed), likeness(own, fingerprint(after))))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in FINGERPRINTS.split(", ")])

    return compare(text, next_text)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and its likeness to the edited and to the next text."""
    return (with_next_text(docs).select("doc_id", compare_with_edit("text", "next_text").alias("_found"))
            .select("doc_id", "_found.*"))
