"""Runs of repeated word sequences in texts, found by dyadic square catching.

A square is a word sequence that follows itself directly. Every completed block of 2^k words is a catcher: each word
appended after it closes a stretch of 2^k words, which is compared with the block. If they are equal at distance q,
the words between may be the first half of a square of period q. Each distance has one catcher size (the largest for
which any q words in a row hold a whole block), so no square is missed. The comparisons of all appended words are
made together as array operations. Blocks that match at the same distance one after the other belong to the same
stretch of squares; it is grown word by word at both ends into a run, and a run found under a multiple of its period is
the run of the period itself.

The work grows with n log n for a text of n words, whatever it repeats. Words are separated by ASCII white space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, groupby, repeat

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12  # a run this long, or of two periods if that is longer, is reported
SPACES = b" \t\n\v\f\r"
SLICE = 1 << 20  # bytes of a text split at once, and cells of an array compared at once
RUNS = "array<struct<start:long,length:long,period:long>>"
NO_WORDS, NO_RUNS = np.empty(0, dtype=np.int64), np.empty((0, 3), dtype=np.int64)
FOUND = f"struct<runs:{RUNS},collapsed:string>"


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in slices that end between two words."""
    start = 0
    while start < len(text):
        end = min(start + SLICE, len(text))
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[start:end].split()
        start = end


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names; the order within a pair counts."""
    name = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    name = (name ^ (name >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return name ^ (name >> np.uint64(31))


def equal_words(words: np.ndarray, first: np.ndarray, apart: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from each position ``first`` on, at most ``most``, equal those ``apart`` words later."""
    out, offsets = np.empty(len(first), dtype=np.int64), np.arange(most) * step
    for i in range(0, len(first), max(1, SLICE // most)):
        part = slice(i, i + max(1, SLICE // most))
        here = first[part, None] + offsets
        differ = words[here] != words[here + apart[part, None]]
        out[part] = np.where(differ.any(axis=1), differ.argmax(axis=1), most)
    return out


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in ``words`` as rows of start, end and smallest period, sorted.

    ``longest`` is the length of the longest text in ``words``; separators between texts are numbers that occur once.
    """
    lead, tail, lone = longest // 2 + 1, 2 * longest, int(words.max(initial=0)) + 1
    padded = np.concatenate([np.arange(lone, lone + lead), words, np.arange(lone + lead, lone + lead + tail)])
    names, size = padded.astype(np.uint64), 1
    runs = np.empty((0, 3), dtype=np.int64)
    while True:
        names, size = mixed(names[:-size], names[size:]), 2 * size
        low = 1 if size == 2 else 2 * size - 1
        if 2 * low > longest:
            return runs - [lead, lead, 0]
        apart = min(4 * size - 1, longest // 2 + 1) - low
        catchers = names[lead:lead + len(words):size]
        later = sliding_window_view(names, apart)[lead + low:lead + low + len(words):size]
        block, distance = np.divmod(np.flatnonzero(later == catchers[:, None]), apart)
        if not len(block):
            continue
        order = np.lexsort((block, distance))
        block, q = block[order], distance[order] + low
        opens = np.append(True, (np.diff(q) != 0) | (np.diff(block) != 1))
        first, last, q = lead + size * block[opens], lead + size * (block[np.append(opens[1:], True)] + 1), q[opens]
        if len(runs):  # a stretch inside a run whose period divides its distance belongs to that run
            ends = np.maximum.accumulate(runs[:, 1])
            widest = np.maximum.accumulate(np.where(runs[:, 1] == ends, np.arange(len(runs)), 0))
            near = runs[widest[np.maximum(np.searchsorted(runs[:, 0], first, "right") - 1, 0)]]
            new = (near[:, 0] > first) | (near[:, 1] < first + size + q) | (q % near[:, 2] != 0)
            first, last, q = first[new], last[new], q[new]
        start = first - equal_words(padded, first - 1, q, -1, size)
        end = last + equal_words(padded, last, q, 1, size) + q
        whole = end - start >= np.maximum(min_words, 2 * q)
        runs = np.concatenate([runs, np.column_stack([start, end, q])[whole]])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        again = (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)
        runs = np.delete(runs, np.flatnonzero(again) + 1, axis=0)


def group_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """The runs of each text, searched together; texts are arrays of word numbers."""
    lone = max(int(text.max()) for text in texts) + 1
    joined = np.concatenate([part for i, text in enumerate(texts) for part in (text, [lone + i])])
    ends = np.cumsum([len(text) + 1 for text in texts])
    runs = find_runs(joined, max(map(len, texts)), min_words)
    edges = np.searchsorted(runs[:, 0], ends)
    starts = np.append(0, ends[:-1])
    return [own - [start, start, 0] for own, start in zip(np.split(runs, edges[:-1]), starts)]


def text_runs(texts: list[bytes], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """The runs of each text; texts of like length are searched together."""
    numbers = defaultdict(count().__next__)
    words = [np.concatenate([np.fromiter(map(numbers.__getitem__, part), np.int64, len(part)) for part in split_words(text)] or [NO_WORDS])
             for text in texts]
    found = [NO_RUNS] * len(texts)
    long_enough = sorted((i for i, text in enumerate(words) if len(text) >= min_words), key=lambda i: len(words[i]))
    for _, like in groupby(long_enough, key=lambda i: len(words[i]).bit_length()):
        like = list(like)
        for i, runs in zip(like, group_runs([words[i] for i in like], min_words)):
            found[i] = runs
    return found


def collapse(text: bytes, runs: np.ndarray) -> str:
    """The words of a text that are not repeats within a run (each run keeps its first period), joined by one space."""
    if not len(runs):
        return b" ".join(word for words in split_words(text) for word in words).decode()
    marks = np.zeros(runs[:, 1].max() + 1, dtype=np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 1], -1)
    repeated = chain((np.cumsum(marks) > 0).tolist(), repeat(False))
    return b" ".join(word for words in split_words(text) for word, again in zip(words, repeated) if not again).decode()


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of at most about 4 MB, or one text that is longer."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > 4 * SLICE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """``runs`` (start, length and period in words, by start, then period) and ``collapsed`` (the text without repeats).

    A run is a stretch of at least ``min_words`` words and two periods that no neighbouring word extends. Empty and null
    texts have no run and collapse to an empty text.
    """
    if min_words < 5:
        raise ValueError("runs of fewer than 5 words are not searched for")

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for group in slices([(text or "").encode() for text in texts]):
            for text, own in zip(group, text_runs(group, min_words)):
                own = own[np.lexsort((own[:, 2], own[:, 0]))]
                runs.append([{"start": s, "length": e - s, "period": q} for s, e, q in own.tolist()])
                collapsed.append(collapse(text, own))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return search(text)


def find_repetition(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``runs`` and ``collapsed``, see ``periodic_runs``."""
    return docs.select("doc_id", periodic_runs(F.col("text"), min_words).alias("found")).select("doc_id", "found.*")
