import random

import pytest
from pyspark.sql import functions as F

from terracell.llm import repetition


def plain_runs(words, min_words=12):
    """Every run by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(min_words, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def test_runs_equal_comparing_all_words():
    rng = random.Random(3)
    texts = [fibonacci(300), ["a"] * 100, (["a"] * 12 + ["b"]) * 9, [], ["one"], list("abcabcabcabc"), list("abcabcabcab")]
    for _ in range(300):
        words = []
        while len(words) < rng.choice([20, 60, 250]):
            words += rng.choices("abc", k=rng.randint(1, 25)) * rng.randint(1, 5)
        texts.append(words)
    found = repetition.text_runs([" \n".join(words).encode() for words in texts])
    for words, runs in zip(texts, found):
        assert sorted((s, e - s, q) for s, e, q in runs.tolist()) == sorted(plain_runs(words))


def test_texts_longer_than_a_slice(monkeypatch):
    words = (["ab", "c", "defg"] * 9 + ["x"]) * 3
    want = sorted(plain_runs(words))
    monkeypatch.setattr(repetition, "SLICE", 16)
    (runs,) = repetition.text_runs([" ".join(words).encode()])
    assert sorted((s, e - s, q) for s, e, q in runs.tolist()) == want
    assert len(repetition.collapse(" ".join(words).encode(), runs).split()) == 3 + 1


def test_odd_texts(spark):
    line = "we use cookies to improve this site"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, f"Begin\n{line}\n{line}\n{line} we use cookies end"), (None, "a " * 40), (1, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(0))
    got = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in repetition.find_repetition(df).collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), None: ([(0, 40, 1)], "a"),
                   4: ([(1, 22, 7)], f"Begin {line} use cookies end")}
    assert repetition.find_repetition(df.limit(0)).count() == 0


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        repetition.periodic_runs(None, 4)
