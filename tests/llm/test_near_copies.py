import random

from terracell.llm.near_copies import aligned, drop_near_copies, near_copy_classes, possible_pairs, shingles, word_hashes
from terracell.operators.scratch import Scratch

SCHEMA = "doc_id long, text string, node string"


def prose(rng, words):
    return ["".join(rng.choice("abcdefghiklmnoprstué") for _ in range(rng.randint(2, 8))) for _ in range(words)]


def corpus():
    rng, rows = random.Random(4), []
    for _ in range(25):
        base = prose(rng, rng.randint(40, 300))
        for edits in range(rng.randint(1, 5)):
            words = list(base)
            for _ in range(edits * len(words) // 90):
                words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
            rows.append(text.upper() + "!" if rng.random() < 0.2 else text)
    rng.shuffle(rows)
    return [*rows, rows[3], "the " * 400, "the " * 390, "a b", "A, b.", "***", None, ""]


def classes_of(texts):
    """Link every pair by comparing sets of numbered shingles, then join what is linked."""
    found = []
    for text in texts:
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        own, seen = set(), {}
        for i in range(max(len(words) - 4, 1)):
            key = tuple(words[i:i + 5]) or (text or "",)
            seen[key] = seen.get(key, 0) + 1
            own.add((key, seen[key]))
        found.append(own)
    group = list(range(len(texts)))
    for i, a in enumerate(found):
        for j, b in enumerate(found[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_classes_equal_comparing_all_pairs(spark):
    texts = corpus()
    rows = near_copy_classes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert [r.class_id for r in sorted(rows)] == classes_of(texts)
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_near_copies_among_texts_with_a_common_passage(spark):
    rng = random.Random(8)
    passage, texts = prose(rng, 240), []
    for _ in range(150):
        own = prose(rng, 60)
        texts += [" ".join([*passage, *own, *prose(rng, 12)]) for _ in range(2)]
    rng.shuffle(texts)
    rows = near_copy_classes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(set(classes_of(texts))) == 150
    assert [r.class_id for r in sorted(rows)] == classes_of(texts)


def test_similar_texts_meet_though_many_others_share_all_their_shingles(spark):
    rng = random.Random(3)
    base, texts = prose(rng, 120), []
    for _ in range(120):
        words = list(base)
        for i in rng.sample(range(120), rng.choice([2, 3, 3, 4])):
            words[i] = prose(rng, 1)[0]
        texts.append(" ".join(words))
    found = [shingles(word_hashes(t)) for t in texts]
    similar = {(i, j) for j in range(120) for i in range(j) if aligned(found[i], found[j]) >= 0.8}
    frame = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    pairs = possible_pairs(frame.selectExpr("node", "node as class"), frame, Scratch(spark, "near-copies"), 0.8)
    assert similar and similar <= {tuple(r) for r in pairs.collect()}


def test_alignment_needs_the_same_order():
    words = prose(random.Random(1), 200)
    a, b = (shingles(word_hashes(" ".join(w))) for w in (words, words[100:] + words[:100]))
    assert aligned(a, a) == 1 and aligned(a, b) < 0.5


def test_words_count_to_their_end_and_split_at_any_punctuation():
    long = "\u6c34" * 300_000
    one, other = word_hashes(long + "\u706b"), word_hashes(long + "\u6728")
    assert len(one) == 1 and one != other and word_hashes("x " + long + "\u706b")[1] == one[0]
    assert len({word_hashes("a" * n)[0] for n in range(131_070, 131_075)}) == 5
    assert word_hashes("L\u2019\u00e9t\u00e9\u2014c'est \u00e7a").tolist() == word_hashes("l'\u00e9t\u00e9 - c\u2019est \u00e7a").tolist()
    assert len(word_hashes("\u4eca\u5929\uff0c\u660e\u5929\u3002")) == 2 and word_hashes("\u0915\u0940") != word_hashes("\u0915\u093e")


def test_odd_rows_and_one_survivor(spark):
    rows = [(1, "one two three four five six", "x"), (1, "one two three four five six", "x"), (None, "alone here", "y"),
            (None, "One two three four five six.", "y"), (7, None, "z"), (8, "", "z")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = drop_near_copies(docs)
    assert out.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in out.collect()) == [("1", rows[0][1]), ("7", None), ("None", "alone here")]
    assert near_copy_classes(docs.limit(0)).count() == 0
