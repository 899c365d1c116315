"""End-to-end jobs: load the warehouse, re-key to feed ids, publish extracts.

Each job checks its keys before anything is written, then writes all of its
tables as one committed run of the table store: a job stopped part-way leaves
no table that a reader could pick up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import name_key
from paddock.operators import checks
from paddock.operators.keys import dense_ids
from paddock.plans import merging, reports
from paddock.plans.dimensions import keyed_names, require_primary_key, unique_circuits
from paddock.plans.feed import current_results, driver_names, points_scale
from paddock.session import save_rows
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables


def require_unique(df: DataFrame, cols: list[str], table: str) -> None:
    bad = checks.key_violations(df, cols).limit(5).collect()
    if bad:
        raise ValueError(f"{table} breaks unique key {cols}: {[tuple(r[c] for c in cols) for r in bad]}")


def warehouse_frames(t: Tables) -> dict[str, DataFrame]:
    """The keyed local warehouse built from the hand-typed sheets of the current season."""
    manual = t.manual_results.dropDuplicates(["entry_id"])
    drivers = dense_ids(merging.local_driver_names(t), ["_key"], "driver_id")
    teams = dense_ids(merging.local_team_names(t), ["_key"], "team_id")
    track_names = t.track_sheet.select("track_name").unionByName(manual.select("track_name"))
    tracks = dense_ids(keyed_names(track_names, "track_name", "track_name"), ["_key"], "track_id")
    seasons = dense_ids(manual.select("season_year").distinct(), ["season_year"], "season_id")
    race_keys = manual.select("season_year", name_key("track_name").alias("_tkey"), "race_day").distinct()
    races = dense_ids(race_keys, ["season_year", "_tkey", "race_day"], "race_id")
    races = (
        races.join(tracks.select(F.col("_key").alias("_tkey"), "track_id"), "_tkey")
        .join(seasons, "season_year")
        .select("race_id", "season_id", "track_id", "season_year", "_tkey", "race_day")
    )
    r = races.select("race_id", F.col("season_year").alias("_rsy"), F.col("_tkey").alias("_rtk"), F.col("race_day").alias("_rd"))
    same_race = (
        (F.col("season_year") == F.col("_rsy")) & (F.col("_tkey") == F.col("_rtk")) & F.col("race_day").eqNullSafe(F.col("_rd"))
    )
    results = (
        manual.withColumn("_dkey", name_key("driver_full_name")).withColumn("_teamkey", name_key("team_name"))
        .withColumn("_tkey", name_key("track_name"))
        .join(r, same_race, "left")
        .drop("_rsy", "_rtk", "_rd")
        .join(drivers.select(F.col("_key").alias("_dkey"), "driver_id"), "_dkey", "left")
        .join(teams.select(F.col("_key").alias("_teamkey"), "team_id"), "_teamkey", "left")
        .select("entry_id", "race_id", "driver_id", "team_id", "season_year", "track_name", "race_day",
                "driver_full_name", "team_name", "car_number", "quali_position", "start_position", "finish_position")
    )
    return {
        "wh_seasons": seasons,
        "wh_tracks": tracks.drop("_key"),
        "wh_teams": teams.drop("_key"),
        "wh_drivers": drivers.drop("_key"),
        "wh_races": races.drop("_tkey"),
        "wh_positions": points_scale(t.points_sheet),
        "wh_results": results,
    }


def load_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build, check and write the keyed local warehouse; returns the results table."""
    store = TableStore(spark)
    staged = store.stage(warehouse_frames(Tables(spark, sf_dir)))
    frames = staged.frames
    for table, key in [("wh_seasons", "season_id"), ("wh_tracks", "track_id"), ("wh_teams", "team_id"),
                       ("wh_drivers", "driver_id"), ("wh_races", "race_id"), ("wh_positions", "position_id"),
                       ("wh_results", "entry_id")]:
        require_primary_key(frames[table], key, table)
    for table, name in [("wh_seasons", "season_year"), ("wh_tracks", "track_name"), ("wh_teams", "team_name"),
                        ("wh_drivers", "driver_full_name")]:
        require_unique(frames[table], [name], table)
    require_unique(frames["wh_races"], ["season_id", "track_id", "race_day"], "wh_races")
    return store.commit(staged)["wh_results"]


LOAD_WAREHOUSE_SQL = """
WITH m AS (SELECT DISTINCT ON (entry_id) * FROM manual_results),
d AS (SELECT k, row_number() OVER (ORDER BY k)::BIGINT AS driver_id FROM (
      SELECT DISTINCT lower(trim(driver_full_name)) AS k FROM (SELECT driver_full_name FROM roster_sheet UNION ALL SELECT driver_full_name FROM manual_results)
      WHERE driver_full_name IS NOT NULL AND trim(driver_full_name) <> '')),
tm AS (SELECT k, row_number() OVER (ORDER BY k)::BIGINT AS team_id FROM (
      SELECT DISTINCT lower(trim(n)) AS k FROM (SELECT team_assoc AS n FROM roster_sheet UNION ALL SELECT team_name FROM manual_results)
      WHERE n IS NOT NULL AND trim(n) <> '' AND lower(trim(n)) <> 'null')),
r AS (SELECT season_year, k, race_day, row_number() OVER (ORDER BY season_year, k, race_day NULLS FIRST)::BIGINT AS race_id
      FROM (SELECT DISTINCT season_year, lower(trim(track_name)) AS k, race_day FROM m))
SELECT m.entry_id, r.race_id, d.driver_id, tm.team_id, m.season_year, m.track_name, m.race_day, m.driver_full_name, m.team_name,
       m.car_number, m.quali_position, m.start_position, m.finish_position
FROM m LEFT JOIN r ON m.season_year = r.season_year AND lower(trim(m.track_name)) = r.k AND m.race_day IS NOT DISTINCT FROM r.race_day
LEFT JOIN d ON lower(trim(m.driver_full_name)) = d.k LEFT JOIN tm ON lower(trim(m.team_name)) = tm.k
"""


_REKEYED = ["race_id", "track_id", "season_year", "race_day", "driver_full_name", "team_name", "car_number", "quali_position",
            "start_position", "finish_position"]


def rekey_to_feed_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild tracks and races keyed by feed ids and carry the new keys into all results.

    Tracks take the circuit id of their short name, races the feed race id of
    their (season, circuit, day); hand-typed entries and the feed's current
    results are pointed at both in the same run.  Results whose track or race
    is unknown keep NULL keys.  Returns all re-keyed results.
    """
    t = Tables(spark, sf_dir)
    sheet = keyed_names(t.track_sheet, "track_name", "_typed")
    tracks = t.feed_circuits.join(sheet, name_key("circuit_ref") == F.col("_key"), "left").select(
        F.col("circuit_id").alias("track_id"), F.coalesce("_typed", "circuit_ref").alias("short_name"),
        F.col("name").alias("track_full_name"), F.col("location").alias("city"), "country", F.col("alt").alias("altitude"),
    )
    circuits = unique_circuits(t.feed_circuits).select(F.col("_key").alias("_tkey"), F.col("circuit_id").alias("track_id"))
    races = t.feed_races.join(tracks.select("track_id"), F.col("circuit_id") == F.col("track_id"), "left").select(
        "race_id", F.col("year").alias("season_year"), "track_id", F.col("date").alias("race_day"),
        F.when(F.col("time") != F.lit("\\N"), F.col("time")).alias("race_start_time"),
    )
    # a (season, circuit, day) shared by two feed races has no single new key
    race_keys = races.groupBy("season_year", "track_id", "race_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("race_id").alias("race_id")
    ).filter(F.col("_n") == 1).drop("_n")
    entries = (
        t.manual_results.dropDuplicates(["entry_id"]).withColumn("_tkey", name_key("track_name"))
        .join(circuits, "_tkey", "left")
        .join(race_keys, ["season_year", "track_id", "race_day"], "left")
        .select("entry_id", F.lit(None).cast("bigint").alias("result_id"), *_REKEYED)
    )
    teams = t.feed_constructors.select("constructor_id", F.col("name").alias("team_name"))
    history = (
        current_results(t).join(driver_names(t), "driver_id", "left").join(teams, "constructor_id", "left")
        .withColumnRenamed("race_id", "_race").join(races, F.col("_race") == F.col("race_id"), "left")
        .withColumnsRenamed({"number": "car_number", "grid": "start_position", "position": "finish_position"})
        .withColumn("quali_position", F.lit(None).cast("int"))
        .select(F.lit(None).cast("bigint").alias("entry_id"), "result_id", *_REKEYED)
    )
    store = TableStore(spark)
    staged = store.stage({"feed_keyed_tracks": tracks, "feed_keyed_races": races, "feed_keyed_results": entries.unionByName(history)})
    require_primary_key(staged.frames["feed_keyed_tracks"], "track_id", "feed_keyed_tracks")
    require_primary_key(staged.frames["feed_keyed_races"], "race_id", "feed_keyed_races")
    return store.commit(staged)["feed_keyed_results"]


REKEY_TO_FEED_IDS_SQL = """
WITH c AS (SELECT circuit_id, lower(trim(circuit_ref)) AS k FROM feed_circuits
           QUALIFY count(*) OVER (PARTITION BY lower(trim(circuit_ref))) = 1),
r AS (SELECT year, circuit_id, date, min(race_id) AS race_id FROM feed_races GROUP BY ALL HAVING count(*) = 1),
m AS (SELECT DISTINCT ON (entry_id) * FROM manual_results)
SELECT m.entry_id, NULL::BIGINT AS result_id, r.race_id, c.circuit_id AS track_id, m.season_year, m.race_day, m.driver_full_name, m.team_name,
       m.car_number, m.quali_position, m.start_position, m.finish_position
FROM m LEFT JOIN c ON lower(trim(m.track_name)) = c.k
LEFT JOIN r ON r.year = m.season_year AND r.circuit_id = c.circuit_id AND r.date = m.race_day
UNION ALL
SELECT NULL, f.result_id, g.race_id, c.circuit_id, g.year, g.date,
       CASE WHEN d.driver_id IS NOT NULL THEN concat(coalesce(d.forename, ''), ' ', coalesce(d.surname, '')) END, k.name,
       f.number, NULL, f.grid, f.position
FROM (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1) f
LEFT JOIN feed_races g ON f.race_id = g.race_id LEFT JOIN feed_circuits c ON g.circuit_id = c.circuit_id
LEFT JOIN feed_drivers d ON f.driver_id = d.driver_id LEFT JOIN feed_constructors k ON f.constructor_id = k.constructor_id
"""

EXTRACTS = {
    "team_points": reports.team_points,
    "driver_points": reports.driver_points,
    "race_schedule": reports.race_schedule,
    "results_detail": reports.results_detail,
}
#: Reports of current results, which can be given to them.
OF_RESULTS = ["team_points", "driver_points", "results_detail"]


def publish_report_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each report as a delimited extract with a header, one folder per report, replacing earlier ones.

    All four extracts are committed together; the returned row counts are
    taken from the extracts as read back.  Current results are found once and
    stored for all reports of them.
    """
    results = save_rows(current_results(Tables(spark, sf_dir)).select(*reports.DETAIL_COLUMNS))
    frames = {name: fn(spark, sf_dir, *[results] * (name in OF_RESULTS)) for name, fn in EXTRACTS.items()}
    written = TableStore(spark).write_tables({f"extract_{n}": df for n, df in frames.items()}, fmt="csv")
    counts = [
        written[f"extract_{n}"].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("extract_name"), "row_count")
        for n in frames
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


PUBLISH_REPORT_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS extract_name, count(*) AS row_count FROM ({sql})"
    for n, sql in [("team_points", reports.TEAM_POINTS_SQL), ("driver_points", reports.DRIVER_POINTS_SQL),
                   ("race_schedule", reports.RACE_SCHEDULE_SQL), ("results_detail", reports.RESULTS_DETAIL_SQL)]
)
