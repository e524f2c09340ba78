import json
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terracell.llm import packing
from terracell.llm.packing import WordTokenizer, pack, pack_documents, slices

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)
BY_WORD = WordTokenizer(open(PATH, encoding="utf-8").read())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=12), st.sampled_from(["it's", "THE.", "a.,", "x...", "ΑΣ", "İ", "é", "\x1d", "don''t", " ", "1,2", "“q”", "ñ,"])), max_size=8)
       .map(" ".join))
def test_words_give_the_tokens_of_the_whole_text(text):
    text = text.encode("utf-8", "replace").decode()
    assert np.frombuffer(BY_WORD.encode([text])[0], "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_every_word_of_the_vocabulary_keeps_its_tokens():
    words = [token.removesuffix("</w>") for token in WHOLE.get_vocab() if token.endswith("</w>") and token.isascii()]
    wrong = [w for w in words if np.frombuffer(BY_WORD.encode([w])[0], "<u4").tolist() != WHOLE.encode(w, add_special_tokens=False).ids]
    assert len(words) > 30_000 and not wrong


def test_other_tokenizers_are_applied_to_whole_texts():
    definition = json.loads(open(PATH, encoding="utf-8").read())
    definition["normalizer"]["normalizers"].pop()  # keeps capital letters
    other = json.dumps(definition)
    text = "Capital Letters, kept AS they are"
    assert np.frombuffer(WordTokenizer(other).encode([text])[0], "<u4").tolist() == Tokenizer.from_str(other).encode(text, add_special_tokens=False).ids


def test_texts_are_split_into_words_a_few_at_a_time():
    texts = pa.array(["abcd"] * 5 + ["x" * 30, "", "ab"])
    assert list(slices(texts, 8)) == [(0, 2), (2, 2), (4, 1), (5, 1), (6, 2)]
    assert list(slices(pa.array([], pa.string()), 8)) == []


def test_windows_are_full_and_cover_every_token_once():
    rng = np.random.default_rng(1)
    docs = [rng.integers(2, 300, n).astype("<u4") for n in (1, 5000, 70, 1, 300, 900, 2048, 33, *rng.integers(1, 400, 60))]
    pieces = list(pack(docs, 512))
    for doc, tokens in enumerate(docs):
        own = sorted((s, n) for d, s, n, _, _ in pieces if d == doc)
        assert [s for s, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) == len(tokens)
    fill = {}
    for _, _, n, window, offset in pieces:
        assert offset == fill.get(window, 0)
        fill[window] = offset + n
    assert all(n & (n - 1) == 0 and n <= 512 for n in fill.values())


def test_similar_documents_share_windows():
    rng = np.random.default_rng(2)
    topics = [np.arange(100 * t + 2, 100 * t + 60) for t in range(8)]
    docs = [rng.choice(topics[i % 8], 64).astype("<u4") for i in range(160)]
    windows = {}
    for doc, _, _, window, _ in pack(docs, 512):
        windows.setdefault(window, set()).add(doc % 8)
    assert np.mean([len(t) for t in windows.values()]) < 2


def test_windows_of_short_documents_keep_to_one_subject():
    rng = np.random.default_rng(4)
    docs = [rng.choice(np.arange(100 * (i % 8) + 2, 100 * (i % 8) + 22), 8).astype("<u4") for i in range(1600)]
    windows = {}
    for doc, _, _, window, _ in pack(docs, 512):
        windows.setdefault(window, []).append(doc % 8)
    assert np.mean([max(np.bincount(w)) / len(w) for w in windows.values()]) > 0.85


def test_similar_documents_meet_across_shards(spark):
    subjects = ["volcano lava crater", "violin sonata orchestra", "penguin iceberg antarctic", "mortgage lender interest",
                "chess bishop gambit", "enzyme protein molecule", "cathedral gothic bishopric", "tractor harvest wheat"]
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.permutation(subjects[i % 8].split() * 6 + ["the", "and", "of", "in"] * 5)) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    windows = {}
    for r in pack_documents(docs, PATH, window=512, shard_bytes=16_000).collect():
        windows.setdefault(r.sequence_id, []).append(r.doc_id % 8)
    assert len({w >> 32 for w in windows}) > 4
    # With a shard for every 100 documents or so, a subject has to stay in few of them.
    shards = {}
    for w, members in windows.items():
        shards.setdefault(w >> 32, set()).update(members)
    assert np.mean([len(s) for s in shards.values()]) < 4


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "some words here", "x"), (5, "long text " * 3000, "x")],
                                 "doc_id long, text string, ids string")
    rows = pack_documents(docs, PATH).collect()
    assert sum(r.length for r in rows) == 3 + 4 + 6001 and all(len(r.ids) == 4 * r.length for r in rows)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_frequent_words_stay_known(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 3)
    tokenizer, asked = packing.WordTokenizer(open(PATH, encoding="utf-8").read()), []
    learn = tokenizer.learn
    monkeypatch.setattr(tokenizer, "learn", lambda words: (asked.append(words), learn(words)))
    tokenizer.encode(["forest river stone"])
    again = tokenizer.encode(["forest lake"])
    assert "forest" not in asked[1] and "stone" not in tokenizer.known
    assert again == [tokenizer.encode_whole("forest lake")]
