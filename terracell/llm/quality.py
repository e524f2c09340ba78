"""Text quality as a probability, from a small byte-level convolutional network.

A text's UTF-8 bytes are cut into overlapping chunks (16 bytes, one every 8) that cover all of it. Each byte
has a learned embedding; learned filters score every chunk, each filter keeps its highest response over the
whole text (max-pooling), and a logistic layer turns these into the probability that the text is good. Besides
its bytes a chunk carries one more input channel: how far it repeats the text shortly before it, which a
linear filter can't see by itself.

Training runs in numpy on a bounded, documented sample of labelled rows; scoring runs in vectorised batches
on the executors and needs memory for one slice of text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 8
LAGS = range(1, 33)
REPEAT_BLOCKS = 4
SLICE_BLOCKS = 1 << 14
GROUP = 128


def encode_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array cut in blocks, each followed by blocks of zeros, and each text's first block."""
    parts, starts, at = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        size = (len(data) // BLOCK + REPEAT_BLOCKS) * BLOCK
        parts.append(data.ljust(size, b"\0"))
        starts.append(at)
        at += size // BLOCK
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.array(starts, dtype=np.int64)


def repetition(data: np.ndarray) -> np.ndarray:
    """For each block, the largest share of the 32 bytes from it on that equal the text a few bytes earlier (0 to 1)."""
    blocks = len(data) // BLOCK
    best = np.zeros(blocks, dtype=np.uint8)
    seen = np.packbits(data != 0)
    for lag in LAGS:
        same = np.zeros(len(data), dtype=bool)
        np.equal(data[lag:], data[:-lag], out=same[lag:])
        count = np.bitwise_count(np.packbits(same) & seen)
        count[:-1] += count[1:]
        count[:-2] += count[2:]
        np.maximum(best, count, out=best)
    return best.astype(np.float32) / (REPEAT_BLOCKS * BLOCK)


@dataclass
class QualityNetwork:
    """The learned parameters: byte embeddings, filters over a chunk, and the logistic layer over pooled responses."""

    embedding: np.ndarray
    filters: np.ndarray
    repeat: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float

    @classmethod
    def initial(cls, filters: int = 24, dim: int = 8, seed: int = 7) -> QualityNetwork:
        rng = np.random.default_rng(seed)
        scale = (2 * BLOCK * dim) ** -0.5
        draw = lambda *shape: rng.normal(size=shape).astype(np.float32)
        net = cls(draw(256, dim), draw(2 * BLOCK * dim, filters) * scale, draw(filters) * 0.5,
                  np.zeros(filters, np.float32), draw(filters) * 0.3, 0.0)
        net.filters[:, :2] *= 0.1  # two filters start out looking at repetition
        net.repeat[:2], net.bias[:2] = 6, (-3, -4.5)
        return net

    def responses(self, data: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Each filter's response to each chunk that starts in ``data``, whose last block only closes a chunk."""
        half = len(self.filters) // 2
        blocks = self.embedding[data].reshape(-1, half)
        out = blocks[:-1] @ self.filters[:half]
        out += blocks[1:] @ self.filters[half:]
        out += repeats[:-1, None] * self.repeat
        out += self.bias
        return np.maximum(out, 0, out=out)

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """Each filter's highest response over each whole text, worked out slice by slice."""
        data, starts = encode_texts(texts)
        out = np.zeros((len(texts), len(self.bias)), dtype=np.float32)
        total = len(data) // BLOCK
        for low in range(0, total - 1, SLICE_BLOCKS):
            high = min(low + SLICE_BLOCKS, total - 1)
            back = min(low, max(LAGS) // BLOCK)
            repeats = repetition(data[(low - back) * BLOCK:(high + REPEAT_BLOCKS) * BLOCK])[back:back + high + 1 - low]
            found = self.responses(data[low * BLOCK:(high + 1) * BLOCK], repeats)
            first = np.searchsorted(starts, low, side="right") - 1
            last = np.searchsorted(starts, high, side="left")
            at = np.maximum(starts[first:last] - low, 0)
            out[first:last] = np.maximum(out[first:last], np.maximum.reduceat(found, at, axis=0))
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """The probability of a good text, for each text; missing texts count as empty ones."""
        if not texts:
            return np.zeros(0)
        z = self.pooled(texts).astype(np.float64) @ self.output + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(texts: list[str | None], labels: np.ndarray, weights: np.ndarray | None = None, steps: int = 700,
        batch: int = 48, rate: float = 0.01, seed: int = 7) -> QualityNetwork:
    """Learn a network from labelled texts by Adam; the gradient reaches only each filter's winning chunk."""
    net, rng = QualityNetwork.initial(seed=seed), np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.float64)
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights, dtype=np.float64)
    if not len(labels):
        return net
    encoded = [encode_texts([t])[0] for t in texts]
    repeats = [repetition(d) for d in encoded]
    names = ["embedding", "filters", "repeat", "bias", "output"]
    first = {k: np.zeros_like(getattr(net, k)) for k in names} | {"offset": 0.0}
    second = {k: np.zeros_like(getattr(net, k)) for k in names} | {"offset": 0.0}
    span, dim = np.arange(2 * BLOCK), net.embedding.shape[1]
    classes = [np.flatnonzero(labels == c) for c in (0, 1) if (labels == c).any()]
    share = np.array([weights[c].sum() for c in classes])
    share = share / share.sum() * len(classes)
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(c, batch // len(classes)) for c in classes])
        scale = np.repeat(share, batch // len(classes))
        best, where = np.zeros((len(rows), len(net.bias)), np.float32), np.zeros((len(rows), len(net.bias)), np.int64)
        for i, row in enumerate(rows):
            found = net.responses(encoded[row], repeats[row])
            where[i] = found.argmax(axis=0)
            best[i] = np.take_along_axis(found, where[i][None], 0)[0]
        p = 1 / (1 + np.exp(-np.clip(best @ net.output + net.offset, -30, 30)))
        error = ((p - labels[rows]) * scale / len(rows)).astype(np.float32)
        down = error[:, None] * net.output * (best > 0)
        chunk = np.stack([encoded[row][where[i][:, None] * BLOCK + span] for i, row in enumerate(rows)])
        inputs = net.embedding[chunk].reshape(*chunk.shape[:2], -1)
        back = (down[:, :, None] * net.filters.T[None]).reshape(-1, dim)
        grad = {"embedding": np.zeros_like(net.embedding), "filters": np.einsum("bf,bfx->xf", down, inputs),
                "repeat": (down * np.stack([repeats[r][where[i]] for i, r in enumerate(rows)])).sum(0),
                "bias": down.sum(0), "output": error @ best + 1e-4 * net.output, "offset": float(error.sum())}
        np.add.at(grad["embedding"], chunk.reshape(-1), back)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            move = pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
            setattr(net, k, getattr(net, k) - move)
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, sample_bytes: int = 40_000) -> QualityNetwork:
    """Learn from at most ``sample_rows`` labelled documents outside the held-out quarter.

    The sample takes equally many of either label, in the order of a hash of the id, and weighs them by how
    often their label occurs; texts over ``sample_bytes`` are left out of training (never of scoring). With no
    usable label every score is the untrained network's; with one label only, all scores lean to it.
    """
    marks = (labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_label"))
             .where(F.col("_id").isNotNull() & F.col("_label").isin(0, 1) & ~held_out(F.col("_id"))).distinct())
    counts = {r["_label"]: r["count"] for r in marks.groupBy("_label").count().collect()}
    order = F.xxhash64("_id")
    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").alias("_text"))
    sample = None
    for label in counts:
        some = marks.where(F.col("_label") == label).orderBy(order, "_id").limit(sample_rows // 2)
        sample = some if sample is None else sample.union(some)
    if sample is None:
        return fit([], np.zeros(0))
    rows = (texts.where(F.octet_length("_text") <= sample_bytes)
            .join(F.broadcast(sample), F.col("_doc") == F.col("_id")).select("_id", "_text", "_label")
            .toPandas().sort_values(["_id", "_label", "_text"]))
    taken = rows["_label"].value_counts()
    weights = rows["_label"].map(lambda label: counts[label] / taken[label]).to_numpy()
    return fit(rows["_text"].tolist(), rows["_label"].to_numpy(), weights)


def quality_score(net: QualityNetwork, text: Column | str) -> Column:
    """The network's probability for each text of a column, as a column expression."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            groups = [net.predict(texts[low:low + GROUP].tolist()) for low in range(0, len(texts), GROUP)]
            yield pd.Series(np.concatenate(groups) if groups else [], dtype="float64")

    return score(text)


def classify_quality(docs: DataFrame, net: QualityNetwork, threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` up).

    Every row is scored on its whole text; a missing text scores like an empty one, and repeated rows give
    repeated, equal results.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(net, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
