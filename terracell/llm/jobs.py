"""Ready-made jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes the session and the folder, applies one operator of this package with production parameters to the
whole table, and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracell.llm import anchors, archive, language, main_text, mixing, near_copies, neighbours, packing, personal_data, quality, secret_strings

from terracell.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a network learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return quality.classify_quality(docs, quality.train_quality(docs, table(spark, data_dir, "labels")))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language."""
    docs = table(spark, data_dir, "documents")
    return language.identify_language(docs, language.train_language(docs))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare neighbours."""
    return anchors.fingerprint_documents(table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return main_text.extract_pages(table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document."""
    return secret_strings.scan_documents(table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into classes of near copies."""
    return near_copies.near_copy_classes(table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate vectors within their labels and name each one's component."""
    return neighbours.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into windows of 2048 tokens; each piece's ids are given by their checksum."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a web archive in the work folder and list the records that are read back."""
    folder = work_path(spark, "archives", fresh=True)
    archive.write_archive(table(spark, data_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
