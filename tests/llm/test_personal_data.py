import hashlib
import random
import re

from terracell.llm.personal_data import find_personal_data, mask_personal_data

# All addresses and numbers here are made up for the test.
PARTS = ["a.b", "x%", "@", "mail", ".com", ".", "-", " ", "  ", "+", "+49 ", "4111 1111 1111 1111", "4111111111111111", "12", "3", "0256",
         "10.0.0.1", "1.2.3.4.5.6.7.8", "(030)", "555-1234", "é", "\n", "0", "99999999999999999999"]


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def strict(text):
    count = lambda m: len(re.sub("[^0-9]", "", m[0]))
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= count(m) <= 15]
    return [f"{k}:{m.start()}:{m.end()}" for k, m in found]


def test_strict_formats_equal_plain_patterns(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += ["1 2 " * 20_000, "a" * 50_000, "a@b" + ".c" * 20_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = strict(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert set(expected) <= set(rows[i].spans.split(","))
        assert [rows[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(e.startswith(k) for e in expected) for k in ("email", "ip", "card", "phone")]


def test_classifier_adds_loose_forms_and_masks(spark):
    texts = ["Please call (212) 555-0142 today", "write to jo.doe (at) mail (dot) org", "version 2020-01-05 of page 100 200 300",
             "plain prose, nothing here", "contact +1 (212) 555-0142 or a@b.com", None]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, spans string")
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert spans == {0: "phone:12:26", 1: "email:9:35", 2: "", 3: "", 4: "email:29:36,phone:8:25", 5: ""}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    out = {r.doc_id: r for r in masked.collect()}
    assert out[0].text == "Please call [PHONE] today" and out[0].n_chars == len(out[0].text)
    assert out[4].text == "contact [PHONE] or [EMAIL]" and out[3].text == texts[3] and out[5].text is None


def test_many_matches_in_one_text(spark):
    lines = [f"host 10.{i // 250}.{i % 250}.7 é called (212) 555-0142 or +49 30 {1000000 + i}\n" for i in range(12_000)]
    docs = spark.createDataFrame([(1, "".join(lines)), (2, "".join(lines[:3])), (3, "x" * 3000 + " a@b.com " + "é" * 3000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert (rows[1].n_ip, rows[1].n_phone) == (12_000, 12_000) and rows[1].spans.count("phone") == 24_000
    assert rows[1].base_sha256 == hashlib.sha256(",".join(strict("".join(lines))).encode()).hexdigest()
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1] == "host [IP] é called [PHONE] or [PHONE]\n" * 12_000
    assert masked[3] == "x" * 3000 + " [EMAIL] " + "é" * 3000
