"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_avg(col: str | Column) -> Column:
    """Integer average as a SQL engine computes AVG of an int column.

    Sum of the non-NULL values divided by their count, truncated toward zero,
    NULL when there are none.  ``F.avg`` would give a fraction instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    s, n = F.sum(c.cast("long")), F.count(c)
    return F.when(n > 0, (s - s % n) / n).cast("int")


def int_avg_of(total: str | Column, count: str | Column) -> Column:
    """Integer average from a pre-aggregated sum and count: truncated toward zero, NULL for no values."""
    s = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, (s - s % n) / n).cast("int")
