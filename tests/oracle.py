"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "feed_results", "feed_races", "feed_circuits", "feed_constructors", "feed_drivers",
    "roster_sheet", "track_sheet", "manual_results", "corrections", "driver_merge_list", "points_sheet",
]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(_null(x)) for x in rec))
    return out


def _null(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, (list, tuple, dict)):
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"


def planned(spark_df) -> str:
    """The physical plan as Spark prints it."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        spark_df.explain()
    return text.getvalue()
