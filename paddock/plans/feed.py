"""Shared views of the outside feed: current rows, driver names, races with circuits, points scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import full_name
from paddock.operators.relational import latest_versions
from paddock.sources.tables import Tables


def current_results(t: Tables) -> DataFrame:
    """Per result_id the row with the latest loaded_at."""
    return latest_versions(t.feed_results, "result_id", "loaded_at")


def driver_names(t: Tables) -> DataFrame:
    """driver_id and driver_full_name of every feed driver."""
    return t.feed_drivers.select("driver_id", full_name("forename", "surname").alias("driver_full_name"))


def races_with_circuits(t: Tables) -> DataFrame:
    """Feed races whose circuit exists, with the circuit's columns prefixed by circuit_."""
    c = t.feed_circuits.select(
        "circuit_id",
        F.col("circuit_ref"),
        F.col("name").alias("circuit_name"),
        F.col("location").alias("circuit_location"),
        F.col("country").alias("circuit_country"),
        F.col("alt").alias("circuit_alt"),
    )
    return t.feed_races.join(c, "circuit_id", "inner")


def points_scale(points_sheet: DataFrame) -> DataFrame:
    """position_id, finish_points from one race's points sheet.

    Rows with nonzero points are ranked by points descending (ties by finish
    position); the rank is the scoring position.  The sheet's 19 is a second
    place plus a fastest-lap bonus point, so it is stored as 18.  The sheet is
    a fixed one-race table, so the global ordering runs over a bounded input.
    """
    w = Window.orderBy(F.col("points_awarded").desc(), F.col("finish_position").asc())
    return (
        points_sheet.filter(F.col("points_awarded") != 0)
        .withColumn("position_id", F.row_number().over(w).cast("int"))
        .select(
            "position_id",
            F.when(F.col("points_awarded") == 19, F.lit(18)).otherwise(F.col("points_awarded")).cast("smallint").alias("finish_points"),
        )
    )
