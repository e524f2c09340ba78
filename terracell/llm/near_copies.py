"""Near copies among documents by order MinHash and banded alignment.

A text is the sequence of its five-word shingles (lower case, without punctuation), each labelled with how often
it has occurred before. A sketch value keeps the two shingles that one hash function ranks lowest, in text order,
so it is shared by texts that agree in both content and order. Texts that share a value are candidates; their
shingle sequences are then aligned within a band, and a similarity (aligned shingles over all shingles of
both) of 0.8 or more links them.

Texts with equal words are folded into one before anything is compared. The others are first compared with the leader
of each group of candidates, the text that shares most values, which joins most classes. Members that are apart even
then may have only a common passage in their shared values. Two of them can be similar enough only if they share one
of their rarest shingles, so each is compared with all texts of other classes that do. This leaves out no candidate.
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracell.llm.components import connected_components
from terracell.operators.scratch import Scratch

WORDS = 5
SKETCHES = 12
SLICE = 1 << 17
ODD = np.random.default_rng(5).integers(1 << 62, size=SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(2 * SLICE, BASE, dtype=np.uint64))
BACK = np.cumprod(np.full(2 * SLICE, pow(BASE, -1, 1 << 64), dtype=np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=2)
def in_word(characters: int) -> np.ndarray:
    """Whether each of the first code points belongs to a word: letters, digits and the marks on them."""
    return np.array([c.isalnum() or category(c)[0] == "M" for c in map(chr, range(characters))])


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word of the lower-cased text, from running polynomial sums over its code points."""
    text = text.lower()
    if text.isascii():
        data, known = np.frombuffer(text.encode("ascii"), dtype=np.uint8), in_word(128)
    else:
        data, known = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4"), in_word(sys.maxunicode + 1)
    inside = np.concatenate([[False], known[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    slices = None
    if len(starts) and (ends - starts).max() > SLICE:  # longer words are summed slice by slice
        slices = -(-(ends - starts) // SLICE)
        firsts = np.cumsum(slices) - slices
        turn = np.arange(slices.sum()) - np.repeat(firsts, slices)
        starts = np.repeat(starts, slices) + turn * SLICE
        ends = np.minimum(np.repeat(ends, slices), starts + SLICE)
    out, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + 2 * SLICE - 1, side="right")))
        part = data[origin:ends[stop - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * POWERS[:len(part)])])
        low, high = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[high] - sums[low]) * BACK[low]
        at = stop
    if slices is not None:
        shift = np.cumprod(np.append(np.uint64(1), np.full(slices.max() - 1, POWERS[SLICE - 1])))
        out = np.add.reduceat(out * shift[turn], firsts)
    return mixed(out)


def shingles(words: np.ndarray) -> np.ndarray:
    """The five-word shingles of a text's words in order, equal ones told apart by their number; one for a shorter text."""
    if not len(words):
        return words
    size = min(WORDS, len(words))
    found = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        found = mixed(found + words[i:i + len(found)]) * np.uint64(0x94D049BB133111EB)
    order = np.sort(found)
    if (order[1:] == order[:-1]).any():
        order = np.argsort(found, kind="stable")
        new = np.append(True, found[order][1:] != found[order][:-1])
        number = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
        found[order] += number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        found = mixed(found)
    return found


def order_sketch(found: np.ndarray) -> np.ndarray:
    """One value per hash function: its two lowest-ranked shingles, combined in text order."""
    picks = np.empty((SKETCHES, 2), dtype=np.int64)
    for i, factor in enumerate(ODD):
        rank = found * factor
        first = rank.argmin()
        rank[first] = ~np.uint64(0)
        picks[i] = first, rank.argmin() if len(found) > 1 else first
    picks.sort(axis=1)
    pairs = found[picks] * np.array([3, 5], dtype=np.uint64)
    return mixed(pairs.sum(axis=1, dtype=np.uint64) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, least: float = 0.8) -> float:
    """Similarity of two shingle sequences: shingles that align, in order and near the diagonal, over all of both."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(left) < least * (total - len(left)):
        return len(left) / (total - len(left))
    right = right[np.argsort(left)]
    left = np.sort(left)
    right = right[np.abs(left - right) <= (1 - least) * total]  # further off, too many shingles would stay unaligned
    length = len(right)
    if (right[1:] < right[:-1]).any():
        tails: list[int] = []
        for i in right.tolist():
            k = bisect_left(tails, i)
            tails[k:k + 1] = [i]
        length = len(tails)
    return length / (total - length)


def sketched(text: Column) -> Column:
    """``content`` (a digest of the text's words, or of the text if it has none) and ``sketch`` of each text."""

    @F.pandas_udf("content string, sketch array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = word_hashes(text)
                key = hashlib.blake2b(words.tobytes() if len(words) else text.encode("utf-8", "replace"), digest_size=16,
                                      person=b"words" if len(words) else b"text")
                rows.append((key.hexdigest(), order_sketch(shingles(words)) if len(words) else None))
            yield pd.DataFrame(rows, columns=["content", "sketch"])

    return sketch(text)


def similarity(one: Column, other: Column) -> Column:
    """The aligned similarity of two texts; a text that comes up again and again is shingled once."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        again = lru_cache(maxsize=8)(lambda text: shingles(word_hashes(text)))
        for ones, others in batches:
            yield pd.Series([aligned(shingles(word_hashes(a)), again(b)) for a, b in zip(ones, others)], dtype="float64")

    return compare(one, other)


def all_shingles(text: Column) -> Column:
    """The shingles of each text."""

    @F.pandas_udf("array<long>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(word_hashes(text)).view(np.int64) for text in texts])

    return found(text)


def possible_pairs(members: DataFrame, texts: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """All pairs ``node`` and ``leader`` of different classes that can be similar enough, by their rarest shingles.

    ``members``: ``node`` and its ``class``. Similar texts share at least ``least`` of the shingles of either. With all
    shingles in one order, rarest first, they then share one before either text has passed more than the rest, and
    enough shingles must follow the first one they share.
    """
    found = scratch.save(texts.join(members, "node").select("node", "class", all_shingles(F.col("text")).alias("found")), "rest")
    values = found.select("node", "class", F.size("found").alias("n"), F.explode("found").alias("value"))
    sizes = scratch.save(values.groupBy("value").agg(F.count("*").alias("size")).where("size > 1"), "rest-sizes")
    ordered = (values.join(sizes, "value").groupBy("node", "class", "n")
               .agg(F.array_sort(F.collect_list(F.struct("size", "value"))).alias("shared")))
    alone = F.col("n") - F.size("shared")  # shingles of this text only come before all others
    first = F.greatest(F.col("n") - F.ceil(F.col("n") * least - 1e-6) + 1 - alone, F.lit(0)).cast("int")
    rare = scratch.save(ordered.select("node", "class", "n", alone.alias("alone"), F.posexplode(F.slice("shared", 1, first)).alias("at", "s"))
                        .select("node", "class", "n", (F.col("n") - F.col("alone") - F.col("at")).alias("left"), F.col("s.value").alias("value")),
                        "rest-rare")
    other = rare.select("value", *[F.col(c).alias(f"_{c}") for c in ("node", "class", "n", "left")])
    needed = (F.col("n") + F.col("_n")) * (least / (1 + least)) - 1e-6
    return (rare.join(other, "value").where("node < _node and class != _class").where(F.least("left", "_left") >= needed)
            .select("node", F.col("_node").alias("leader")).distinct())


def linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``node`` and ``leader`` that are near copies, as ``a`` and ``b``."""
    return (pairs.join(texts, "node").join(texts.select(F.col("node").alias("leader"), F.col("text").alias("_other")), "leader")
            .select(F.col("node").alias("a"), F.col("leader").alias("b"), similarity(F.col("text"), F.col("_other")).alias("s"))
            .where(F.col("s") >= least).select("a", "b"))


def document_key(docs: DataFrame) -> Column:
    """The document's id; one without an id is known by a checksum of its text, above all usual ids."""
    return F.coalesce(docs["doc_id"].cast("long"), F.shiftrightunsigned(F.xxhash64(F.coalesce(docs["text"], F.lit(""))), 2)
                      .bitwiseOR(F.lit(1 << 62)))


def near_copy_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` (the smallest id among its near copies) and ``kept`` (it is that one).

    Documents with equal words are always near copies, empty and missing texts among them. Documents without an
    id count under a checksum of their text. Rows with equal ids form one class.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    keyed = docs.select("doc_id", document_key(docs).alias("node"), F.coalesce("text", F.lit("")).alias("text"))
    seen = scratch.save(keyed.select("doc_id", "node", sketched(F.col("text")).alias("_s")).select("doc_id", "node", "_s.*"), "seen")
    firsts = scratch.save(seen.groupBy("content").agg(F.min(F.struct("node", "sketch")).alias("f"))
                          .select("content", F.col("f.node").alias("first"), F.col("f.sketch").alias("sketch")), "firsts")
    values = firsts.select(F.col("first").alias("node"), F.explode("sketch").alias("value"))
    sizes = scratch.save(values.groupBy("value").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    shared = values.join(sizes, "value")
    reach = scratch.save(shared.groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    groups = scratch.save(shared.join(reach, "node").select("value", "node", "reach"), "groups")
    texts = scratch.save(keyed.join(reach.select("node"), "node", "left_semi").groupBy("node").agg(F.min("text").alias("text")), "texts")
    leaders = groups.groupBy("value").agg(F.max(F.struct("reach", -F.col("node"))).alias("l")).select("value", (-F.col("l.col2")).alias("leader"))
    pairs = scratch.save(groups.join(leaders, "value").where("node != leader").select("node", "leader").distinct(), "pairs")
    links = scratch.save(linked(pairs, texts, least), "links")
    classes = connected_components(links, scratch, "classes")
    # Members of the groups whose texts are not in one class yet, with the class they are in.
    placed = scratch.save(groups.join(classes.withColumnRenamed("component", "class"), "node", "left")
                          .select("value", "node", F.coalesce("class", "node").alias("class")), "placed")
    apart = placed.groupBy("value").agg(F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low != _high")
    members = scratch.save(placed.join(apart, "value", "left_semi").select("node", "class").distinct(), "apart")
    if not members.isEmpty():
        further = scratch.save(possible_pairs(members, texts, scratch, least), "pairs-last")
        found = scratch.save(linked(further, texts, least), "links-last")
        if not found.isEmpty():
            classes = connected_components(links.union(found), scratch, "classes-last")
    # Rows with one id but different texts tie the classes of those texts together.
    ids = seen.join(firsts.select("content", "first"), "content")
    own = ids.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    final = connected_components(own.union(classes.select("node", "component")), scratch, "final")
    scratch.keep_only("seen", "final")
    return (seen.select("doc_id", "node").join(final, "node", "left")
            .select("doc_id", F.coalesce("component", "node").alias("class_id"), F.col("component").isNull().alias("kept")))


def drop_near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near copies, once; all columns stay."""
    kept = near_copy_classes(docs, least).where("kept").select(F.col("class_id").alias("_node")).distinct()
    return (docs.withColumn("_key", document_key(docs)).join(kept, F.col("_key") == F.col("_node"), "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))
