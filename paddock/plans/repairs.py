"""Repair jobs: fusing duplicate drivers, collapsing repeated entries, applying hand-typed fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import full_name, name_key
from paddock.operators.repair import consolidate, keep_survivor, latest_links, repoint, resolve_chains
from paddock.plans.feed import current_results
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

_CURRENT_SQL = """(SELECT * FROM feed_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1)"""
_MANUAL_SQL = "(SELECT DISTINCT ON (entry_id) * FROM manual_results)"

# DuckDB: final survivor of each listed duplicate, following links with the visited path
_RESOLVED_SQL = """(
WITH RECURSIVE l AS (
  SELECT duplicate_driver_id AS dup, survivor_driver_id AS surv FROM driver_merge_list
  WHERE duplicate_driver_id <> survivor_driver_id
  QUALIFY row_number() OVER (PARTITION BY duplicate_driver_id ORDER BY noted_at DESC, survivor_driver_id) = 1),
walk(dup, cur, hops, path) AS (
  SELECT dup, surv, 1, [dup] FROM l
  UNION ALL
  SELECT w.dup, l.surv, w.hops + 1, list_append(w.path, w.cur) FROM walk w JOIN l ON w.cur = l.dup
  WHERE NOT list_contains(w.path, w.cur)),
last AS (SELECT dup, cur, hops FROM walk QUALIFY row_number() OVER (PARTITION BY dup ORDER BY hops DESC) = 1)
SELECT dup, CASE WHEN cur IN (SELECT dup FROM l) THEN dup ELSE cur END AS final,
       CAST(CASE WHEN cur IN (SELECT dup FROM l) THEN NULL ELSE hops END AS INT) AS hops,
       cur IN (SELECT dup FROM l) AS on_cycle
FROM last)"""


def resolved_merge_list(t: Tables) -> DataFrame:
    """dup, final, hops, on_cycle for every listed duplicate."""
    return resolve_chains(latest_links(t.driver_merge_list))


def resolve_merge_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listed duplicate's final survivor, the links followed, and whether it lies on a cycle."""
    r = resolved_merge_list(Tables(spark, sf_dir))
    return r.select(F.col("dup").alias("duplicate_driver_id"), F.col("final").alias("final_survivor_id"), "hops", "on_cycle")


RESOLVE_MERGE_CHAINS_SQL = f"SELECT dup AS duplicate_driver_id, final AS final_survivor_id, hops, on_cycle FROM {_RESOLVED_SQL}"


def standardize_driver_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of listed duplicates rewritten to their final survivor's spelling, where the survivor exists."""
    t = Tables(spark, sf_dir)
    names = t.feed_drivers.select("driver_id", full_name("forename", "surname").alias("own"))
    final = resolved_merge_list(t).filter(F.col("final") != F.col("dup")).select(F.col("dup").alias("driver_id"), "final")
    survivor_names = names.select(F.col("driver_id").alias("final"), F.col("own").alias("survivor_name"))
    j = names.join(final, "driver_id", "left").join(survivor_names, "final", "left")
    name = F.coalesce(F.col("survivor_name"), F.col("own"))
    return j.select("driver_id", name.alias("driver_full_name"), (name != F.col("own")).alias("changed"))


STANDARDIZE_DRIVER_NAMES_SQL = f"""
WITH n AS (SELECT driver_id, concat(coalesce(forename, ''), ' ', coalesce(surname, '')) AS own FROM feed_drivers),
r AS (SELECT * FROM {_RESOLVED_SQL} WHERE final <> dup)
SELECT n.driver_id, coalesce(s.own, n.own) AS driver_full_name, coalesce(s.own, n.own) <> n.own AS changed
FROM n LEFT JOIN r ON n.driver_id = r.dup LEFT JOIN n s ON s.driver_id = r.final
"""


def repointed_results(t: Tables, resolved: DataFrame) -> DataFrame:
    """Current feed rows with driver_id replaced by its final survivor (old id kept as old_driver_id)."""
    cur = current_results(t).withColumn("old_driver_id", F.col("driver_id"))
    return repoint(cur, "driver_id", resolved)


def _drivers_without_fused(t: Tables, resolved: DataFrame) -> DataFrame:
    fused = resolved.filter(F.col("final") != F.col("dup")).select(F.col("dup").alias("driver_id"))
    return t.feed_drivers.join(fused, "driver_id", "left_anti")


def merge_driver_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every current result repointed from a duplicate driver to its final survivor; writes drivers minus duplicates."""
    t = Tables(spark, sf_dir)
    resolved = resolved_merge_list(t)
    rows = repointed_results(t, resolved).select("result_id", "old_driver_id", "driver_id")
    out = TableStore(spark).write_tables({"entity_results": rows, "entity_drivers": _drivers_without_fused(t, resolved)})
    return out["entity_results"]


MERGE_DRIVER_ENTITIES_SQL = f"""
SELECT c.result_id, c.driver_id AS old_driver_id, coalesce(r.final, c.driver_id) AS driver_id
FROM {_CURRENT_SQL} c LEFT JOIN {_RESOLVED_SQL} r ON c.driver_id = r.dup
"""

_REPAIR_MEASURES = ["grid", "position", "position_order", "laps", "milliseconds", "points"]


def repair_driver_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuse listed duplicate drivers: repoint results, collapse entries that then repeat, drop fused ids.

    Writes the repaired results and the drivers table without fused
    duplicates as one committed run.
    """
    t = Tables(spark, sf_dir)
    resolved = resolved_merge_list(t)
    repaired = consolidate(repointed_results(t, resolved), ["driver_id", "race_id", "constructor_id", "number"], _REPAIR_MEASURES)
    out = TableStore(spark).write_tables({"repaired_results": repaired, "repaired_drivers": _drivers_without_fused(t, resolved)})
    return out["repaired_results"]


REPAIR_DRIVER_DUPLICATES_SQL = f"""
SELECT coalesce(r.final, c.driver_id) AS driver_id, race_id, constructor_id, number,
       max(grid) AS grid, max(position) AS position, max(position_order) AS position_order, max(laps) AS laps,
       max(milliseconds) AS milliseconds, max(points) AS points, count(*) AS entries
FROM {_CURRENT_SQL} c LEFT JOIN {_RESOLVED_SQL} r ON c.driver_id = r.dup
GROUP BY 1, 2, 3, 4
"""


def _entries(t: Tables) -> DataFrame:
    return (
        t.manual_results.dropDuplicates(["entry_id"])
        .withColumn("_dk", name_key("driver_full_name"))
        .withColumn("_tk", name_key("track_name"))
    )


_ENTRY_KEY = ["_dk", "season_year", "_tk", "race_day", "car_number"]


def consolidate_duplicate_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per hand-typed entry key with the largest non-NULL value of each position."""
    e = _entries(Tables(spark, sf_dir))
    g = e.groupBy(*_ENTRY_KEY).agg(
        F.min("driver_full_name").alias("driver_full_name"), F.min("track_name").alias("track_name"),
        F.max("quali_position").alias("quali_position"), F.max("start_position").alias("start_position"),
        F.max("finish_position").alias("finish_position"), F.count(F.lit(1)).alias("entries"),
    )
    return g.select("driver_full_name", "season_year", "track_name", "race_day", "car_number", "quali_position",
                    "start_position", "finish_position", "entries")


CONSOLIDATE_DUPLICATE_ENTRIES_SQL = f"""
SELECT min(driver_full_name) AS driver_full_name, season_year, min(track_name) AS track_name, race_day, car_number,
       max(quali_position) AS quali_position, max(start_position) AS start_position, max(finish_position) AS finish_position,
       count(*) AS entries
FROM {_MANUAL_SQL} GROUP BY lower(trim(driver_full_name)), season_year, lower(trim(track_name)), race_day, car_number
"""


def keep_survivor_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entry key keep the smallest entry_id, fill its gaps from the others, and write the survivors."""
    e = _entries(Tables(spark, sf_dir))
    s = keep_survivor(e, _ENTRY_KEY, ["entry_id"], ["quali_position", "finish_position", "team_name"])
    out = s.select("entry_id", "quali_position", "start_position", "finish_position", "team_name", "car_number")
    return TableStore(spark).write_table("surviving_entries", out)


KEEP_SURVIVOR_ENTRIES_SQL = f"""
SELECT entry_id,
       first(quali_position IGNORE NULLS) OVER w AS quali_position, start_position,
       first(finish_position IGNORE NULLS) OVER w AS finish_position, first(team_name IGNORE NULLS) OVER w AS team_name, car_number
FROM {_MANUAL_SQL}
WINDOW w AS (PARTITION BY lower(trim(driver_full_name)), season_year, lower(trim(track_name)), race_day, car_number
             ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER (PARTITION BY lower(trim(driver_full_name)), season_year, lower(trim(track_name)), race_day, car_number
                           ORDER BY entry_id) = 1
"""


def corrected_entries(t: Tables) -> DataFrame:
    """``entry_id, car_number, team_name, corrected`` of distinct entries after the hand-typed fixes.

    All corrections are matched against the original values in one join, so
    no fix applies to another fix's result.  Per field the latest correction
    wins, ties to the larger new value (numerically for car numbers).
    """
    e = t.manual_results.dropDuplicates(["entry_id"]).select(
        "entry_id", name_key("driver_full_name").alias("_dk"), "car_number", "team_name"
    )
    c = t.corrections.select(name_key("driver_full_name").alias("_dk"), "field", "old_value", "new_value", "entered_at")
    # a car-number fix whose new value is not an integer cannot be applied, so it does not take part
    c = c.filter((F.col("field") != "car_number") | F.col("new_value").try_cast("int").isNotNull())
    hits = e.join(c, "_dk").filter(
        ((F.col("field") == "car_number") & (F.col("old_value") == F.col("car_number").cast("string")))
        | ((F.col("field") == "team_name") & (name_key("old_value") == name_key("team_name")))
    )
    car = F.when(F.col("field") == "car_number", F.struct("entered_at", F.col("new_value").try_cast("int").alias("v")))
    team = F.when(F.col("field") == "team_name", F.struct("entered_at", F.col("new_value").alias("v")))
    wins = hits.groupBy("entry_id").agg(F.max(car).alias("_car"), F.max(team).alias("_team"))
    j = e.join(wins, "entry_id", "left")
    new_car = F.coalesce(F.col("_car.v"), F.col("car_number"))
    new_team = F.when(F.col("_team").isNotNull(), F.col("_team.v")).otherwise(F.col("team_name"))
    return j.select(
        "entry_id", new_car.alias("car_number"), new_team.alias("team_name"),
        (~new_car.eqNullSafe(F.col("car_number")) | ~new_team.eqNullSafe(F.col("team_name"))).alias("corrected"),
    )


def apply_manual_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hand-typed fixes applied to distinct entries, guarded by driver name key and the old value."""
    return TableStore(spark).write_table("corrected_results", corrected_entries(Tables(spark, sf_dir)))


APPLY_MANUAL_CORRECTIONS_SQL = f"""
WITH e AS (SELECT entry_id, lower(trim(driver_full_name)) AS dk, car_number, team_name FROM {_MANUAL_SQL}),
c AS (SELECT lower(trim(driver_full_name)) AS dk, field, old_value, new_value, entered_at FROM corrections),
h AS (SELECT e.entry_id, c.field, c.new_value, c.entered_at FROM e JOIN c ON e.dk = c.dk
      WHERE (c.field = 'car_number' AND c.old_value = CAST(e.car_number AS VARCHAR))
         OR (c.field = 'team_name' AND lower(trim(c.old_value)) = lower(trim(e.team_name)))),
car AS (SELECT entry_id, CAST(new_value AS INT) AS v FROM h WHERE field = 'car_number'
        QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY entered_at DESC, CAST(new_value AS INT) DESC) = 1),
team AS (SELECT entry_id, new_value AS v FROM h WHERE field = 'team_name'
         QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY entered_at DESC, new_value DESC) = 1)
SELECT e.entry_id, coalesce(car.v, e.car_number) AS car_number, CASE WHEN team.entry_id IS NOT NULL THEN team.v ELSE e.team_name END AS team_name,
       (coalesce(car.v, e.car_number) IS DISTINCT FROM e.car_number)
       OR ((CASE WHEN team.entry_id IS NOT NULL THEN team.v ELSE e.team_name END) IS DISTINCT FROM e.team_name) AS corrected
FROM e LEFT JOIN car ON e.entry_id = car.entry_id LEFT JOIN team ON e.entry_id = team.entry_id
"""
