import hashlib
import random

from terracell.llm.anchors import fingerprint, fingerprint_documents, likeness

SCHEMA = "doc_id long, text string, next_text int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijkélmnoprst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_likeness_follows_shared_text():
    one, other = prose(1, 400), prose(2, 400)
    half = one[:len(one) // 2] + other[:len(other) // 2]
    assert likeness(fingerprint(one), fingerprint(one)) == 1
    assert likeness(fingerprint(one), fingerprint(other)) < 0.05
    assert 0.3 < likeness(fingerprint(one), fingerprint(half)) < 0.7
    assert likeness(fingerprint(one), fingerprint("new start " + one)) > 0.9


def test_anchors_do_not_depend_on_context():
    shared = prose(3, 60)
    a, b = (fingerprint(x + shared + y) for x, y in ((prose(4, 3), ""), ("", prose(5, 3))))
    assert likeness(a, b) > 0.6


def test_neighbours_by_descending_id(spark):
    texts = {7: prose(7, 50), 3: "", 12: None, 1: "é", 40: prose(9, 300), 41: "aaaa" * 30, 2: prose(7, 50)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, doc_id in enumerate(order):
        own, after = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        row = rows[doc_id]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == fingerprint(own) and row.edited_fingerprint == fingerprint(edited)
        assert row.near_next == likeness(fingerprint(own), fingerprint(after))
    assert rows[7].fingerprint == rows[2].fingerprint


def test_missing_ids_repeated_rows_and_no_rows(spark):
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "b", 0), (5, "a", 0), (5, "a", 0), (None, "c", 0)], SCHEMA)
    assert sorted(str(r.doc_id) for r in fingerprint_documents(docs).collect()) == ["5", "5", "None", "None"]
