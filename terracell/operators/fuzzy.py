"""Joining names that differ by a few typing errors, as an equi-join.

Two names within ``k`` edits become equal once at most ``k`` characters are deleted from each. So every name is listed
under all its forms with up to two characters deleted, and names meet where a form is the same; the exact edit distance
is then worked out for those pairs alone. Long names have too many such forms. They are cut into three parts instead:
two edits leave one part as it is, at most two characters away from its old place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
SHORT = 42  # names up to this length are listed by deletions, those of SHORT - 3 characters or more by parts


def deletions(text: str) -> str:
    """SQL: all forms of a text with up to two characters deleted."""
    drop = "concat(left({t}, {i} - 1), substring({t}, {i} + 1))"
    places = "sequence(1, greatest(length({t}), 1))"
    one = f"transform({places.format(t=text)}, i -> {drop.format(t=text, i='i')})"
    two = f"flatten(transform({one}, s -> transform({places.format(t='s')}, j -> {drop.format(t='s', i='j')})))"
    return f"array_union(array({text}), array_union({one}, {two}))"


def parts(text: str, length: str, shifts: str) -> str:
    """SQL: the three parts that a text of ``length`` characters would have, moved by each of ``shifts``."""
    start, end = f"({length} * k div 3)", f"({length} * (k + 1) div 3)"
    part = f"concat_ws(':', {length}, k, substring({text}, greatest(1 + {start} + d, 1), {end} - {start} + least({start} + d, 0)))"
    return f"flatten(transform(sequence(0, 2), k -> transform({shifts}, d -> {part})))"


def listed(names: DataFrame, name: str, forms: str) -> DataFrame:
    """``names`` once for every key under which the name is listed; ``forms`` lists the parts of long names."""
    keys = f"concat(if(length({name}) <= {SHORT}, {deletions(name)}, array()), if(length({name}) > {SHORT - 4}, {forms}, array()))"
    return names.withColumn("_key", F.explode(F.array_distinct(F.transform(F.expr(keys), lambda form: F.xxhash64(form)))))


def similar_names(asked: DataFrame, known: DataFrame, edits: Column) -> DataFrame:
    """Pairs of ``asked`` and ``known`` names (one column each) at most ``edits`` apart, with their ``edits``.

    An edit inserts, deletes or replaces one character. ``edits`` may refer to ``asked``; more than two are never allowed.
    """
    a = listed(asked.select("asked").distinct(), "asked", "flatten(transform(sequence(-2, 2), n -> " + parts("asked", "(length(asked) + n)", "sequence(-2, 2)") + "))")
    b = listed(known.select("known").distinct(), "known", parts("known", "length(known)", "array(0)"))
    # A name has up to a thousand keys, which size estimates leave out; neither list may be sent whole to every task.
    pairs = a.join(b.hint("merge"), "_key").select("asked", "known").distinct()
    return pairs.withColumn("edits", F.levenshtein("asked", "known", MOST_EDITS)).where((F.col("edits") >= 0) & (F.col("edits") <= edits))
