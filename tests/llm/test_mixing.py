import math
import re

import pytest
from pyspark.sql import functions as F

from terracell.llm.mixing import apply_mix, mix_sources

SCHEMA = "doc_id long, text string, source string, n_chars long"


def filled_targets(sizes, weights=(3, 1, 2), share=1.5, epochs=2.0):
    """Share out word by word what is above a source's limit until no target is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, free = share * sum(sizes.values()), {}, set(order)
    while True:
        level = left / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > epochs * sizes[s]}
        if not above:
            return out | {s: level * weight[s] for s in free}
        for s in above:
            out[s] = epochs * sizes[s]
            left -= out[s]
        free -= above


def corpus(spark, sizes):
    rows = []
    for source, counts in sizes.items():
        for n in counts:
            rows.append((len(rows), " \t".join(f"w{i}" for i in range(n)), source, None))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("sizes", [
    {"a": [5, 9, 40], "b": [100, 3], "é": [7] * 30, None: [50, 0, 2]},
    {"a": [1000] * 3, "b": [1], "c": [2], "d": [500]},
    {"only": [3, 3, 3, 3]},
])
def test_targets_and_taken_words_are_exact(spark, sizes):
    rows = mix_sources(corpus(spark, sizes)).collect()
    expected = filled_targets({s: sum(c) for s, c in sizes.items()})
    assert len(rows) == sum(map(len, sizes.values()))
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert all(math.isclose(r.target, expected[source], abs_tol=1e-6) for r in own)
        assert abs(sum(r.taken for r in own) - expected[source]) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_words_split_at_ascii_white_space_only(spark):
    texts = ["", None, " \t\n", "a b c", "x\x0by\x0cz\rq", "\x1cone\x1dword", "  lead trail  "]
    docs = spark.createDataFrame([(i, t, "s", None) for i, t in enumerate(texts)], SCHEMA)
    sizes = {r.doc_id: r.size for r in mix_sources(docs).collect()}
    assert sizes == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


def test_mixed_corpus_holds_the_words_taken(spark):
    docs = corpus(spark, {"a": [5, 9, 40], "b": [100, 3], None: [50, 0, 2]}).withColumn("size", F.lit("clash"))
    mix = mix_sources(docs)
    out = apply_mix(docs, mix)
    assert out.columns == docs.columns
    taken = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    found = {}
    for r in out.collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(r.text.split())
    assert found == taken


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == 0 and apply_mix(empty, mix_sources(empty)).count() == 0
    twice = spark.createDataFrame([(1, "a b c", "s", 5)] * 2 + [(None, "d", "s", 1)], SCHEMA)
    rows = mix_sources(twice).collect()
    assert len(rows) == 3 and abs(sum(r.taken for r in rows) - 1.5 * 7) <= 0.5


def test_rows_without_an_id_stay_in_the_mixed_corpus(spark):
    texts = [f"{name} {i} of the rows without id" for i in range(6) for name in ("first", "second")]
    rows = [(None, t, s, None) for t in texts for s in ("a", None)] + [(1, "a b c", "a", 5)] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(docs, weights=(1, 1), share=1.3)
    out = apply_mix(docs, mix).collect()
    for source in ("a", None):
        taken = sum(r.taken for r in mix.collect() if r.source == source)
        assert sum(len(r.text.split()) for r in out if r.source == source) == taken
    assert {r.text for r in out if r.doc_id is None} >= set(texts)
