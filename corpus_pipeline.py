"""A training corpus from raw documents: good texts, one of each group of near copies, without personal data,
mixed by source and packed into token windows.

Each stage takes the session, the documents the stage before it kept, and the folder of tables; all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.llm import mixing, near_copies, packing, personal_data, quality
from terracell.llm.jobs import table
from terracell.operators.scratch import Scratch


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    network = quality.train_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(network, F.col("text")) >= 0.7)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the corpus into token windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_copy),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    scratch, docs = Scratch(spark, "corpus"), table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
        scratch.keep_only(name)
    return docs
