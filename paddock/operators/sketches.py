"""Frequent items of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values of ``key`` that more than ``share`` of all rows hold, with their number of rows as ``est_rows``.

    Each task counts its own rows first, so a very common value costs no more than a rare one.
    """
    least = share * df.count()  # answered from the files' footers
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") > least)
