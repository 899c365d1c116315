"""Row predicates used when searching and cleaning hand-typed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_any(col: str | Column, patterns: Sequence[str]) -> Column:
    """True when the text matches any SQL LIKE pattern, case ignored (``%`` any run, ``_`` one character)."""
    c = F.col(col) if isinstance(col, str) else col
    return reduce(lambda a, b: a | b, [c.ilike(p) for p in patterns])


def is_sentinel(col: str | Column, sentinels: Sequence[object]) -> Column:
    """True for placeholder values typed instead of a real one (for example 'Null', '' or 0), or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(sentinels))
