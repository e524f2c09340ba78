"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast only after counting the side; a larger side is left to the planner (sort-merge)."""
    return F.broadcast(df) if df.count() <= max_rows else df
