"""Language of a text by multinomial naive Bayes over hashed character trigrams.

Training counts every trigram of every labelled text in one distributed pass; the resulting matrix of log
probabilities (languages x buckets) has a fixed size and goes to the executors with the scoring function,
which adds up the rows of a text's trigrams in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracell.llm.quality import held_out

BUCKET_BITS = 16
PIECE = 1 << 20
UNKNOWN = "und"


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every character trigram of a lower-cased text padded by spaces, in pieces of bounded size."""
    chars = f" {text.lower()} "
    for at in range(0, len(chars) - 2, PIECE):
        c = np.frombuffer(chars[at:at + PIECE + 2].encode("utf-32-le", "replace"), dtype=np.uint32)
        mixed = c[:-2] * np.uint32(2654435761) ^ c[1:-1] * np.uint32(2246822519) ^ c[2:] * np.uint32(3266489917)
        yield (mixed * np.uint32(668265263)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """Language names, their log prior, and the log probability of each bucket for each language."""

    names: list[str]
    prior: np.ndarray
    logs: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` for a text without any letter."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total = self.prior.copy()
        for buckets in trigram_buckets(text):
            total += self.logs[buckets].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.names[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def train_language(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams over all documents that have a text and a language and are not held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        docs_seen: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                docs_seen[lang] = docs_seen.get(lang, 0) + 1
                for buckets in trigram_buckets(text):
                    own += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(own[used], docs_seen[lang]))],
                names=["lang", "bucket", "n"])

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
            .select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts, seen = np.zeros((1 << BUCKET_BITS, len(names))), np.ones(len(names))
    column = rows["lang"].map({name: i for i, name in enumerate(names)}).to_numpy(dtype=np.int64)
    bucket, n = rows["bucket"].to_numpy(dtype=np.int64), rows["n"].to_numpy(dtype=np.float64)
    counts[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    seen[column[bucket < 0]] = n[bucket < 0]
    logs = np.log(counts + smoothing) - np.log((counts + smoothing).sum(axis=0))
    return LanguageModel(names, np.log(seen / max(seen.sum(), 1)), logs.astype(np.float32))


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text of a column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, from its whole text."""
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(model, "text").alias("_found"))
            .select("doc_id", "held_out", "_found.lang_pred", "_found.score"))
