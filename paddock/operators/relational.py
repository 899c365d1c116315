"""Relational building blocks: latest versions, membership splits, first-failing tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Stored bytes of input per partition of ``spread``. In memory, rows take ten to twenty times as much.
SPREAD_BYTES = 4 << 20
#: Spark estimates rows of unknown size at about this many bytes.
_UNKNOWN = 1 << 62


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the tables that ``df`` reads, by Spark's estimates; those of unknown size count as nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < _UNKNOWN)


def spread(df: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """``df`` shuffled by ``keys`` into partitions that do not grow with the input.

    There are at least as many as the session shuffles into, and more for large inputs, in proportion to their size
    and to how many rows ``df`` makes of each (``copies``). Their number is given, since adaptive execution would merge
    partitions by their compressed size, a small part of the memory that sorting or grouping them takes.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, copies * stored_bytes(df) // SPREAD_BYTES), *keys)


def latest_versions(df: DataFrame, key: str | Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows are shuffled by key before they are sorted for the row-number-1 window.
    Left to itself, Spark also sorts every input split before the shuffle; a file
    with one large row group is one split, so that sort grows with the table, and
    it removes almost nothing where most keys have one version.  Rows tied on the
    version are copies by contract, so which of them wins does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    df = spread(df, *keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def match_split(source: DataFrame, target: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Source rows with and without a target row of equal ``on`` values (NULL never matches)."""
    keys = target.select(*on).distinct()
    return source.join(keys, list(on), "left_semi"), source.join(keys, list(on), "left_anti")
