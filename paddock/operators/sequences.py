"""Per-key sequence numbers and rolling aggregates that stay balanced when one key is hot.

A window partitioned by an entity alone puts all of that entity's rows into
one task.  ``sequence_within`` numbers each key's rows 1, 2, ... in the order
of a global numeric position without such a window: rows are split into
(key, position bucket) blocks that are numbered locally, and each block's
offset is the running total of the block sizes before it, a table with one
row per block.  ``rolling_mean`` then sends every row to the ``size``
sequence numbers whose window it falls in and averages by (key, sequence),
an aggregation keyed by unique pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def sequence_within(
    df: DataFrame, key: str, order: Sequence[str | Column], block: Column, out: str = "seq"
) -> DataFrame:
    """Adds ``out``: the row's rank (1-based) among the rows of its ``key`` in ``order``.

    ``block`` must not decrease along ``order`` (for example the race date in
    four-week spans); rows of one key and block are numbered in one task, so
    a block bounds the work of the largest task whatever the key's size.
    """
    local = df.withColumn("_blk", block).withColumn(
        "_loc", F.row_number().over(Window.partitionBy(key, "_blk").orderBy(*order))
    )
    sizes = local.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    # one row per (key, block): the running total runs over block counts, not over rows
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        local.join(offsets, [key, "_blk"])
        .withColumn(out, (F.col("_off") + F.col("_loc")).cast("long"))
        .drop("_blk", "_loc", "_off")
    )


def rolling_mean(df: DataFrame, key: str, seq: str, value: str, size: int, mean_col: str, count_col: str) -> DataFrame:
    """Mean and count of ``value`` over each row's own and up to ``size - 1`` previous sequence numbers."""
    spread = df.select(key, F.col(seq), F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_k"), value).select(
        key, (F.col(seq) + F.col("_k")).alias("_target"), value
    )
    win = spread.groupBy(key, "_target").agg(F.avg(value).alias(mean_col), F.count(value).cast("int").alias(count_col))
    return df.join(win.withColumnRenamed("_target", seq), [key, seq])
