"""Declared schemas of the input tables and readers that apply them.

Each table is read with the StructType below. A stored table that lacks one of
its columns is refused, since Spark would read that column as all NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # outside historical feed
    "feed_results": _schema(
        ("result_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L),
        ("number", _I), ("grid", _I), ("position", _I), ("position_text", _S),
        ("position_order", _I), ("points", _F), ("laps", _I), ("time", _S),
        ("milliseconds", _I), ("fastest_lap", _I), ("fastest_lap_time", _S),
        ("fastest_lap_speed", _F), ("status", _S), ("loaded_at", _TS),
    ),
    "feed_races": _schema(
        ("race_id", _L), ("year", _I), ("circuit_id", _L), ("name", _S), ("date", _D), ("time", _S),
    ),
    "feed_circuits": _schema(
        ("circuit_id", _L), ("circuit_ref", _S), ("name", _S), ("location", _S), ("country", _S), ("alt", _I),
    ),
    "feed_constructors": _schema(
        ("constructor_id", _L), ("constructor_ref", _S), ("name", _S), ("nationality", _S),
    ),
    "feed_drivers": _schema(
        ("driver_id", _L), ("driver_ref", _S), ("number", _S), ("code", _S), ("forename", _S),
        ("surname", _S), ("dob", _D), ("nationality", _S),
    ),
    # hand-typed sheets of the current season
    "roster_sheet": _schema(("driver_full_name", _S), ("team_assoc", _S)),
    "track_sheet": _schema(("track_no", _L), ("track_name", _S)),
    "manual_results": _schema(
        ("entry_id", _L), ("season_year", _I), ("track_name", _S), ("race_day", _D),
        ("driver_full_name", _S), ("team_name", _S), ("car_number", _I), ("quali_position", _I),
        ("start_position", _I), ("finish_position", _I), ("entered_at", _TS),
    ),
    "corrections": _schema(
        ("driver_full_name", _S), ("field", _S), ("old_value", _S), ("new_value", _S), ("entered_at", _TS),
    ),
    "driver_merge_list": _schema(
        ("duplicate_driver_id", _L), ("survivor_driver_id", _L), ("noted_at", _TS), ("note", _S),
    ),
    "points_sheet": _schema(
        ("finish_position", T.ShortType()), ("driver_full_name", _S), ("fastest_lap", T.BooleanType()),
        ("points_awarded", T.ShortType()),
    ),
}

# first column of each feed table: its declared primary key
FEED_KEYS = {
    "feed_results": "result_id",
    "feed_races": "race_id",
    "feed_drivers": "driver_id",
    "feed_circuits": "circuit_id",
    "feed_constructors": "constructor_id",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema; raises if the stored table lacks a declared column."""
    stored = {c.lower() for c in spark.read.parquet(table_path(base_dir, name)).columns}
    if missing := [c for c in SCHEMAS[name].names if c.lower() not in stored]:
        raise ValueError(f"{name} in {base_dir} has no column {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``t.feed_results`` etc."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
