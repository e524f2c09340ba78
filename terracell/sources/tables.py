"""Scans of the landed tables.

Each table lives as Parquet under a data folder (``<data_dir>/<name>.parquet``). Scans pass the declared
schema and trim column names, so downstream code addresses columns by stable names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terracell.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names (exports sometimes pad their headers)."""
    names = [c.strip() for c in df.columns]
    return df.toDF(*names) if names != df.columns else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed table; its columns, by their trimmed names, take the declared order and types."""
    df = trim_headers(spark.read.parquet(table_path(data_dir, name)))
    if name not in TABLES:
        return df
    schema = T._parse_datatype_string(TABLES[name]) if isinstance(TABLES[name], str) else TABLES[name]
    absent = [f.name for f in schema if f.name not in df.columns]
    if absent:
        raise ValueError(f"{name} lacks the columns {', '.join(absent)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Headered delimited text; all columns read as text (or by ``schema``), doubled quotes escaped."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    return trim_headers(reader.csv(path))
