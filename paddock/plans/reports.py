"""Star-join reports over the outside feed and the hand-typed results.

Every report starts from the current version of each feed result, joins the
dimensions it needs (inner joins, so rows with unknown references drop out)
and aggregates.  Filters are written on the dimension they constrain, so they
reach that table's Parquet scan; the dimensions are left to the optimizer,
which broadcasts them while they are small and shuffles when they grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import int_avg, int_avg_of, name_key
from paddock.plans.feed import current_results, driver_names, points_scale, races_with_circuits
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

# DuckDB reference SQL below runs over views named after the input tables.
_CURRENT_SQL = """(SELECT * FROM feed_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1)"""
_NAMES_SQL = """(SELECT driver_id, concat(coalesce(forename, ''), ' ', coalesce(surname, '')) AS driver_full_name
  FROM feed_drivers)"""
_SCALE_SQL = """(SELECT CAST(row_number() OVER (ORDER BY points_awarded DESC, finish_position) AS INT) AS position_id,
  CAST(CASE WHEN points_awarded = 19 THEN 18 ELSE points_awarded END AS SMALLINT) AS finish_points
  FROM points_sheet WHERE points_awarded <> 0)"""


#: What reports read of a current result, if it is given to them.
DETAIL_COLUMNS = ["result_id", "driver_id", "race_id", "constructor_id", "grid", "position", "number", "position_order"]


def _scored(t: Tables, results: DataFrame | None = None) -> DataFrame:
    """Current feed rows whose position earns points on the fixed scale, with the points."""
    scale = points_scale(t.points_sheet)
    return (current_results(t) if results is None else results).join(scale, F.col("position") == F.col("position_id"), "inner")


def avg_start_by_track(spark: SparkSession, sf_dir: str, cutoff: str = "2019-01-01") -> DataFrame:
    """Integer average start slot per driver name and track short name, races from ``cutoff`` on.

    Sums and counts are first taken per (driver id, circuit id), a hash
    aggregation on numbers that shrinks the facts to one row per pair before
    any name is attached; names and their keys only meet the reduced rows.
    """
    t = Tables(spark, sf_dir)
    races = races_with_circuits(t).filter(F.col("date") >= F.lit(dt.date.fromisoformat(cutoff)))
    per_pair = (
        current_results(t).select("driver_id", "race_id", "grid")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .groupBy("driver_id", "circuit_id")
        .agg(F.sum(F.col("grid").cast("long")).alias("_s"), F.count("grid").alias("_n"))
    )
    circuits = t.feed_circuits.select("circuit_id", "circuit_ref")
    named = per_pair.join(driver_names(t), "driver_id").join(circuits, "circuit_id")
    return (
        named.groupBy(name_key("driver_full_name").alias("_dk"), name_key("circuit_ref").alias("_tk"))
        .agg(
            F.min("driver_full_name").alias("driver_full_name"),
            F.min("circuit_ref").alias("track_name"),
            int_avg_of(F.sum("_s"), F.sum("_n")).alias("avg_start"),
        )
        .drop("_dk", "_tk")
    )


AVG_START_BY_TRACK_SQL = f"""
SELECT min(d.driver_full_name) AS driver_full_name, min(c.circuit_ref) AS track_name,
       CAST(CASE WHEN count(r.grid) > 0 THEN trunc(sum(r.grid)::DOUBLE / count(r.grid)) END AS INT) AS avg_start
FROM {_CURRENT_SQL} r
JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
JOIN feed_races ra ON r.race_id = ra.race_id
JOIN feed_circuits c ON ra.circuit_id = c.circuit_id
WHERE ra.date >= DATE '2019-01-01'
GROUP BY lower(trim(d.driver_full_name)), lower(trim(c.circuit_ref))
"""


def driver_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entries per driver name key, namesakes added together, most entries first.

    Entries are counted per driver id first (a hash aggregation), so the
    name-key grouping only sees one row per driver.
    """
    t = Tables(spark, sf_dir)
    per_driver = current_results(t).groupBy("driver_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = per_driver.join(driver_names(t), "driver_id")
    return (
        rows.groupBy(name_key("driver_full_name").alias("_k"))
        .agg(F.min("driver_full_name").alias("driver_full_name"), F.sum("_n").alias("driver_starts"))
        .drop("_k")
        .orderBy(F.col("driver_starts").desc(), F.col("driver_full_name"))
    )


DRIVER_STARTS_SQL = f"""
SELECT min(d.driver_full_name) AS driver_full_name, count(*) AS driver_starts
FROM {_CURRENT_SQL} r JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
GROUP BY lower(trim(d.driver_full_name))
ORDER BY driver_starts DESC, driver_full_name
"""


def finish_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Finishing position and driver name of every current entry, ordered by race."""
    t = Tables(spark, sf_dir)
    return (
        current_results(t).select("race_id", "driver_id", F.col("position").alias("finish_position"))
        .join(driver_names(t), "driver_id")
        .select("race_id", "finish_position", "driver_full_name")
        .orderBy("race_id")
    )


FINISH_POSITIONS_SQL = f"""
SELECT r.race_id, r.position AS finish_position, d.driver_full_name
FROM {_CURRENT_SQL} r JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
ORDER BY r.race_id
"""


def points_finishes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per existing driver, the number of current rows finishing in a scoring position."""
    t = Tables(spark, sf_dir)
    return (
        _scored(t).select("driver_id").join(driver_names(t), "driver_id")
        .groupBy("driver_id", "driver_full_name")
        .agg(F.count(F.lit(1)).alias("points_count"))
    )


POINTS_FINISHES_SQL = f"""
SELECT r.driver_id, d.driver_full_name, count(*) AS points_count
FROM {_CURRENT_SQL} r JOIN {_SCALE_SQL} s ON r.position = s.position_id
JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
GROUP BY r.driver_id, d.driver_full_name
"""


def team_points(spark: SparkSession, sf_dir: str, results: DataFrame | None = None) -> DataFrame:
    """Total fixed-scale points per existing constructor over all seasons."""
    t = Tables(spark, sf_dir)
    teams = t.feed_constructors.select("constructor_id", F.col("name").alias("team_name"))
    return (
        _scored(t, results).select("constructor_id", "finish_points").join(teams, "constructor_id")
        .groupBy("constructor_id", "team_name")
        .agg(F.sum("finish_points").cast("bigint").alias("total"))
    )


TEAM_POINTS_SQL = f"""
SELECT r.constructor_id, c.name AS team_name, CAST(sum(s.finish_points) AS BIGINT) AS total
FROM {_CURRENT_SQL} r JOIN {_SCALE_SQL} s ON r.position = s.position_id
JOIN feed_constructors c ON r.constructor_id = c.constructor_id
GROUP BY r.constructor_id, c.name
"""


def driver_points(spark: SparkSession, sf_dir: str, results: DataFrame | None = None) -> DataFrame:
    """Total fixed-scale points per existing driver and constructor."""
    t = Tables(spark, sf_dir)
    return (
        _scored(t, results).select("driver_id", "constructor_id", "finish_points").join(driver_names(t), "driver_id")
        .groupBy("driver_id", "driver_full_name", "constructor_id")
        .agg(F.sum("finish_points").cast("bigint").alias("total"))
    )


DRIVER_POINTS_SQL = f"""
SELECT r.driver_id, d.driver_full_name, r.constructor_id, CAST(sum(s.finish_points) AS BIGINT) AS total
FROM {_CURRENT_SQL} r JOIN {_SCALE_SQL} s ON r.position = s.position_id
JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
GROUP BY r.driver_id, d.driver_full_name, r.constructor_id
"""


def _schedule(t: Tables) -> DataFrame:
    return races_with_circuits(t).select(
        "race_id", "year", F.col("date").alias("race_day"), F.col("time").alias("start_time"),
        F.col("circuit_country").alias("country"),
    )


def race_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Year, race day, start time as written and circuit country of every race with a known circuit."""
    return _schedule(Tables(spark, sf_dir))


RACE_SCHEDULE_SQL = """
SELECT r.race_id, r.year, r.date AS race_day, r.time AS start_time, c.country
FROM feed_races r JOIN feed_circuits c ON r.circuit_id = c.circuit_id
"""


def recent_schedule(spark: SparkSession, sf_dir: str, first_year: int = 2023) -> DataFrame:
    """The race calendar from ``first_year`` on, ordered by race day then race id."""
    return _schedule(Tables(spark, sf_dir)).filter(F.col("year") >= first_year).orderBy("race_day", "race_id")


RECENT_SCHEDULE_SQL = RACE_SCHEDULE_SQL + " WHERE r.year >= 2023 ORDER BY race_day, race_id"


def results_detail(spark: SparkSession, sf_dir: str, results: DataFrame | None = None) -> DataFrame:
    """Every current entry with names, positions, team, year and country; year up, race id down."""
    t = Tables(spark, sf_dir)
    races = races_with_circuits(t).select("race_id", "year", F.col("circuit_country").alias("country"))
    teams = t.feed_constructors.select("constructor_id", F.col("name").alias("team_name"))
    return (
        (current_results(t) if results is None else results)
        .select(*DETAIL_COLUMNS)
        .join(races, "race_id")
        .join(driver_names(t), "driver_id")
        .join(teams, "constructor_id")
        .select(
            "result_id", "driver_full_name", F.col("grid").alias("start_position"),
            F.col("position").alias("finish_position"), F.col("number").alias("car_number"),
            F.col("position_order").alias("classified_position"), "team_name", "year", "race_id", "country",
        )
        .orderBy(F.col("year").asc(), F.col("race_id").desc())
    )


RESULTS_DETAIL_SQL = f"""
SELECT r.result_id, d.driver_full_name, r.grid AS start_position, r.position AS finish_position,
       r.number AS car_number, r.position_order AS classified_position, k.name AS team_name,
       ra.year, r.race_id, c.country
FROM {_CURRENT_SQL} r
JOIN {_NAMES_SQL} d ON r.driver_id = d.driver_id
JOIN feed_races ra ON r.race_id = ra.race_id
JOIN feed_circuits c ON ra.circuit_id = c.circuit_id
JOIN feed_constructors k ON r.constructor_id = k.constructor_id
ORDER BY ra.year, r.race_id DESC
"""


def avg_driver_quali(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hand-typed driver name key: integer average qualifying position and starts."""
    m = Tables(spark, sf_dir).manual_results.dropDuplicates(["entry_id"])
    return (
        m.groupBy(name_key("driver_full_name").alias("_k"))
        .agg(
            F.min("driver_full_name").alias("driver_full_name"),
            int_avg("quali_position").alias("avg_quali"),
            F.count(F.lit(1)).alias("driver_starts"),
        )
        .drop("_k")
    )


AVG_DRIVER_QUALI_SQL = """
SELECT min(driver_full_name) AS driver_full_name,
       CAST(CASE WHEN count(quali_position) > 0 THEN trunc(sum(quali_position)::DOUBLE / count(quali_position)) END AS INT) AS avg_quali,
       count(*) AS driver_starts
FROM (SELECT DISTINCT ON (entry_id) * FROM manual_results)
GROUP BY lower(trim(driver_full_name))
"""


def points_scale_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The positions table built from the points sheet, written to the store."""
    scale = points_scale(Tables(spark, sf_dir).points_sheet)
    return TableStore(spark).write_table("positions", scale)


POINTS_SCALE_SQL = "SELECT * FROM " + _SCALE_SQL
