"""Packing tokenized documents into fixed windows together with lexically similar ones.

Documents are tokenized first, and the documents that hold each token are counted over the whole corpus. Sorted by their
strongest tokens under BM25, which are frequent in them and rare elsewhere, documents on one subject come to the same
shard of bounded size. Each shard builds an inverted index. A seed document opens a window and asks the index for its
nearest unused neighbours, again and again until the window is full; what does not fit opens the next one. When a shard runs out, its last windows shrink
to powers of two, so no window needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from terracell.operators.scratch import Scratch

END = 1
KNOWN_WORDS = 150_000
TEXT_BYTES = 2 << 20  # how much text is split into words at once
#: Characters that Python takes for white space and the tokenizer does not, and those that lower-case by context.
ODD_SPACE, ODD_CASE = "\x1c\x1d\x1e\x1f", "Σİ"
#: How a tokenizer has to split texts for its words to be tokenized one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
CLOSE = "A"  # stands for the end of a word; lower-case words don't hold it
DOCUMENTS, LENGTH = -1, -2
TOKENS = pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary()), ("spread", pa.list_(pa.struct([("term", pa.int64()), ("n", pa.int64())])))])
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def holds(text: str, characters: str) -> bool:
    return any(map(text.__contains__, characters))


def merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The bytes of every token of a lower-casing word tokenizer with its id, in the order of the merges.

    None if the tokenizer is of another kind, so that its words can't be tokenized one by one.
    """
    model, steps = definition["model"], lambda name, parts: (definition[name] or {}).get(parts, [])
    kinds = [step["type"] for step in steps("normalizer", "normalizers")]
    splits = [step.get("pattern", {}).get("Regex") for step in steps("pre_tokenizer", "pretokenizers")]
    if kinds != ["NFC", "Replace", "Lowercase"] or splits != [SPLIT, None] or model.get("end_of_word_suffix") != "</w>" or model["ignore_merges"]:
        return None
    as_letters, letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), {}
    for char in map(chr, [*range(0x800), *range(0x800, 0x1000), *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x10000)]):
        letters.update(zip(as_letters.pre_tokenize_str(char)[0][0], char.encode()))
    ranks = {}
    for token, number in model["vocab"].items():
        word = token.removesuffix("</w>")
        if all(letter in letters for letter in word):
            ranks[bytes(letters[letter] for letter in word) + (CLOSE.encode() if word != token else b"")] = number
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    return ranks if merged == sorted(set(merged)) else None


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes; each word is tokenized once and then remembered.

    A tokenizer of another kind than ``merge_ranks`` knows is applied to whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer, ranks = Tokenizer.from_str(definition), merge_ranks(json.loads(definition))
        self.known: dict[str, bytes] = {}
        if ranks:
            self.closing = np.zeros(max(ranks.values()) + 1, dtype=bool)
            self.closing[[number for word, number in ranks.items() if word.endswith(CLOSE.encode())]] = True
            self.merges = Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})
        self.by_word = ranks is not None

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [not self.by_word or holds(text, ODD_SPACE) for text in texts]
        if all(whole):
            return list(map(self.encode_whole, texts))
        found = self.encode_words(["" if odd else text if holds(text, ODD_CASE) else text.lower() for text, odd in zip(texts, whole)])
        return [self.encode_whole(text) if odd else ids for text, odd, ids in zip(texts, whole, found)]

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def encode_words(self, texts: list[str]) -> list[bytes]:
        """Look each distinct word of the texts up once, then put the words' ids together in text order."""
        split = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:  # frequent words are among those at hand; rare ones would hardly come again
            self.known = {word: self.known[word] for word in words if word in self.known}
        # A full stop or comma after a letter is a token of its own.
        cut = [word[-1:] in (".", ",") and word[-2:-1].isalpha() for word in words]
        self.learn({word[:-1] if ends else word for word, ends in zip(words, cut)}.union(".,").difference(self.known))
        ids = pa.array([self.known[word[:-1]] + self.known[word[-1]] if ends else self.known[word] for word, ends in zip(words, cut)],
                       pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        edges = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        found = memoryview(data or b"")
        return [found[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    def learn(self, words: set[str]) -> None:
        """Tokenize new words; the merges take all that Python can split together, told apart by their last tokens."""
        plain, pieces, parts = [], [], []
        for word in words:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                pieces.append(word)
                parts.append(1)
            elif word.isascii():
                split = ASCII_SPLIT.findall(word.lower())
                pieces += split
                parts.append(len(split))
            else:
                self.known[word] = self.encode_whole(word)
                continue
            plain.append(word)
        if plain:
            ids = self.merges.encode_to_numpy(" ".join([piece + CLOSE for piece in pieces]), disallowed_special=())
            closed = np.append(0, 4 * np.flatnonzero(self.closing[ids]) + 4)
            edges = closed[np.append(0, np.cumsum(parts))].tolist()
            if len(closed) != len(pieces) + 1:
                raise ValueError("a word has no token for its end")
            data = ids.tobytes()
            self.known.update(zip(plain, [data[a:b] for a, b in zip(edges, edges[1:])]))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words it knows from one task to the next."""
    return WordTokenizer(definition)


def slices(texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive slices of at most ``size`` bytes of text; a longer text is a slice of its own."""
    ends, low = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield low, high - low
        low = high


class Spread:
    """Counts the documents that hold each token."""

    def __init__(self):
        self.held, self.place = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.documents = self.length = 0

    def add(self, doc: np.ndarray) -> None:
        most = int(doc.max()) + 1
        if most > len(self.held):
            self.held = np.append(self.held, np.zeros(most - len(self.held), dtype=np.int64))
            self.place = np.zeros(most, dtype=np.int64)
        at = np.arange(len(doc))
        self.place[doc] = at
        self.held[doc[self.place[doc] == at]] += 1  # each token once, where it stands last
        self.documents += 1
        self.length += len(doc)

    def counts(self) -> list[dict[str, int]]:
        """The counts by token; the number of documents and of all their tokens stand under negative ones."""
        terms = np.flatnonzero(self.held)
        found = [*zip(terms.tolist(), self.held[terms].tolist()), (DOCUMENTS, self.documents), (LENGTH, self.length)]
        return [{"term": term, "n": n} for term, n in found]


class Statistics:
    """What BM25 knows of a corpus: how many documents hold each token, how many there are and their mean length."""

    def __init__(self, spread: np.ndarray, documents: int, mean: float, k1: float = 1.2, b: float = 0.75):
        self.spread, self.mean, self.k1, self.b = spread, mean, k1, b
        self.rarity = np.log1p((documents - spread + 0.5) / (spread + 0.5))

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Statistics:
        spread = np.bincount(np.concatenate([np.unique(d) for d in docs]))
        return cls(spread, len(docs), sum(map(len, docs)) / len(docs))

    def weights(self, term: np.ndarray, count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.rarity[term] * count * (self.k1 + 1) / (count + self.k1 * (1 - self.b + self.b * size / self.mean))).astype(np.float32)

    def place(self, doc: np.ndarray) -> int:
        """The document's three strongest tokens among those it shares with others, as one number."""
        term, count = np.unique(doc, return_counts=True)
        weight = np.where(self.spread[term] > 1, self.weights(term, count, len(doc)), 0)
        first, second, third = [*term[np.argsort(-weight, kind="stable")[:3]].tolist(), 0, 0, 0][:3]
        return first << 42 | second << 21 | third


class Index:
    """A BM25 inverted index over the tokens of one shard's documents."""

    def __init__(self, docs: list[np.ndarray], corpus: Statistics):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        owner = np.repeat(np.arange(len(docs)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        size = np.array([len(d) for d in docs])
        weight = corpus.weights(term, count, size[owner])
        used, term = np.unique(term, return_inverse=True)
        spread = np.bincount(term, minlength=len(used))
        order = np.argsort(term, kind="stable")
        self.first = np.append(0, np.cumsum(spread))
        self.owner, self.weight = owner[order], weight[order]
        self.of = np.append(0, np.cumsum([len(t) for t in terms]))
        self.term, self.worth = term, weight

    def neighbours(self, doc: int, free: np.ndarray, terms: int = 12, most: int = 32) -> np.ndarray:
        """Unused documents that best match the document's strongest terms, best first."""
        own = slice(self.of[doc], self.of[doc + 1])
        pick = np.argsort(-self.worth[own], kind="stable")[:terms]
        score = np.zeros(len(free), dtype=np.float32)
        for t in self.term[own][pick]:
            score[self.owner[self.first[t]:self.first[t + 1]]] += self.weight[self.first[t]:self.first[t + 1]]
        score *= free
        near = np.argpartition(-score, min(most, len(score) - 1))[:most]
        near = near[score[near] > 0]
        return near[np.lexsort((near, -score[near]))]


def pack(docs: list[np.ndarray], window: int, corpus: Statistics | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, window number, offset)`` that cover every token once.

    Without the statistics of a larger ``corpus``, those of ``docs`` count.
    """
    if not docs:
        return
    index, free = Index(docs, corpus or Statistics.of(docs)), np.ones(len(docs), dtype=bool)
    left, following, rest, number = sum(map(len, docs)), 0, None, 0
    while left:
        room = size = min(window, 1 << (left.bit_length() - 1))
        queue: Iterator[int] = iter(())
        while room:
            if rest is None:
                doc = next(queue, None)
                if doc is None and room < size:
                    queue = iter(index.neighbours(seed, free).tolist())
                    doc = next(queue, None)
                if doc is None:  # nothing like the seed is left, so the next document is the new one
                    while not free[following]:
                        following += 1
                    doc = seed = following
                free[doc], rest = False, (doc, 0)
            doc, start = rest
            if room == size:
                seed = doc
            length = min(room, len(docs[doc]) - start)
            yield doc, start, length, number, size - room
            room -= length
            left -= length
            rest = (doc, start + length) if start + length < len(docs[doc]) else None
        number += 1


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048, shard_bytes: int = 8 << 20) -> DataFrame:
    """Pieces of documents and their places in windows of ``window`` tokens.

    A document's tokens are those of its text (none if missing) and an end mark, id 1. Per piece: ``doc_id``,
    ``start`` and ``length`` in the document, the token ``ids`` (little-endian, 32 bits each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that window. Repeated rows are packed as often as they occur. The tokenizer's
    definition defaults to ``word_bpe_49k.json`` in the folder ``$TOKENIZER_DIR`` and is sent along with the tasks.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, spread = np.array([END], dtype="<u4").tobytes(), Spread()
        for batch in batches:
            encoder = word_tokenizer(definition.value)
            for low, length in slices(batch.column(1)):
                part = batch.slice(low, length)
                found = [ids + end for ids in encoder.encode(part.column(1).to_pylist())]
                for ids in found:
                    spread.add(np.frombuffer(ids, dtype="<u4"))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), "tokens": found, "spread": pa.nulls(len(found))}, TOKENS)
            pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pydict({"doc_id": [None], "tokens": [None], "spread": [spread.counts()]}, TOKENS)

    scratch = Scratch(docs.sparkSession, "packing")
    saved = scratch.save(rows.mapInArrow(tokenize, "doc_id long, tokens binary, spread array<struct<term: long, n: long>>"), "tokens")
    tokens = saved.where("tokens is not null").select("doc_id", "tokens")
    counts = {r.term: r.n for r in saved.select(F.inline("spread")).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, total = counts.pop(DOCUMENTS, 0), counts.pop(LENGTH, 0)
    if not documents:
        return docs.sparkSession.createDataFrame([], PIECES)
    held = np.zeros(max(counts) + 1, dtype=np.int64)
    held[list(counts)] = list(counts.values())
    corpus = Statistics(held, documents, total / documents)
    known = docs.sparkSession.sparkContext.broadcast(corpus)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [known.value.place(np.frombuffer(x, dtype="<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=["doc_id", "tokens", "place"])

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, docs_here = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            docs_here += [np.frombuffer(x, dtype="<u4") for x in batch.column(1).to_pylist()]
        base, out = TaskContext.get().partitionId() << 32, []
        for doc, start, length, number, offset in pack(docs_here, window, known.value):
            out.append((ids[doc], start, length, docs_here[doc][start:start + length].tobytes(), len(docs_here[doc]), base + number, offset))
            if len(out) == 512:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    placed = scratch.save(tokens.mapInArrow(place, "doc_id long, tokens binary, place long").withColumn("_order", F.xxhash64("doc_id", "tokens")), "placed")
    scratch.drop("tokens")
    return (placed.repartitionByRange(4 * total // shard_bytes + 1, "place", "_order").sortWithinPartitions("place", "_order", "doc_id")
            .select("doc_id", "tokens").mapInArrow(shard, PIECES))


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
