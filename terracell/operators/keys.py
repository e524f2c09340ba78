"""Key checks run before a load: primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A primary or foreign key check failed; the load must not be written."""


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``null_keys``, ``repeated_values`` and ``repeated_rows`` of the key."""
    key = list(key)
    null_any = F.lit(False)
    for k in key:
        null_any = null_any | F.col(k).isNull()
    per_value = df.select(*key, null_any.alias("_null")).groupBy(*key, "_null").agg(F.count(F.lit(1)).alias("_n"))
    repeated = ~F.col("_null") & (F.col("_n") > 1)
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(repeated).alias("repeated_values"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).alias("repeated_rows"))


def check_primary_key(df: DataFrame, key: Sequence[str], what: str) -> None:
    """Raise ``KeyViolation`` when the key has NULL or repeated values."""
    row = key_violations(df, key).first()
    if row["null_keys"] or row["repeated_values"]:
        raise KeyViolation(f"{what}: {row['null_keys']} NULL keys, {row['repeated_values']} repeated values")


def orphan_rows(fact: DataFrame, dim: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fact rows whose non-NULL key is missing from the dimension."""
    key = list(key)
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return fact.where(present).join(dim.select(*key).distinct(), key, "left_anti")
