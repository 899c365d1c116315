"""What comes after a merge: the record of what it changed, and one key space for hand-typed and feed results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import full_name, name_key
from paddock.operators.checks import orphan_rows
from paddock.operators.keys import assign_new_ids
from paddock.operators.mutate import count_changes, merge_upsert
from paddock.plans import merging
from paddock.session import save_rows
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

# ---- history --------------------------------------------------------------------------------------

#: New value: the feed column it comes from. Only the finish had a value before the merge.
_NEW = {"new_finish_position": "position", "new_classified_position": "position_order", "new_laps": "laps", "new_milliseconds": "milliseconds",
        "new_fastest_lap": "fastest_lap", "new_fastest_lap_time": "fastest_lap_time", "new_fastest_lap_speed": "fastest_lap_speed"}
_HISTORY_KEY = ["driver_key", "season_year", "track_key", "race_day"]


def merge_changes(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per typed entry and per feed row without one: what the merge did to it, with its values before and after."""
    types = dict(feed.dtypes)
    target = entries.select(
        "entry_id", *_HISTORY_KEY, F.lit(None).cast("bigint").alias("result_id"), F.col("finish_position").alias("old_finish_position"),
        F.col("finish_position").alias("new_finish_position"), *[F.lit(None).cast(types[c]).alias(new) for new, c in list(_NEW.items())[1:]],
    )
    taken = {"result_id": "result_id", **_NEW}
    merged = merge_upsert(target, feed, _HISTORY_KEY, taken, {c: c for c in _HISTORY_KEY} | taken).merged
    action = (
        F.when(F.col("conflict"), "conflict").when(F.col("entry_id").isNull(), "inserted").when(F.col("result_id").isNotNull(), "updated").otherwise("kept")
    )
    before = ["old_finish_position", *[F.lit(None)] * (len(_NEW) - 1)]
    return merged.select(
        "entry_id", "result_id", action.alias("action"), *_HISTORY_KEY, "old_finish_position", *_NEW, count_changes(list(zip(before, _NEW))).alias("changed_values")
    )


def merge_results_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Previous and new values of every merged result, for review; writes them as a table."""
    t = Tables(spark, sf_dir)
    return TableStore(spark).write_table("results_history", merge_changes(merging.manual_target(t), merging.translated_frame(t)))


MERGE_RESULTS_HISTORY_SQL = f"""
WITH s AS ({merging.TRANSLATE_FEED_RESULTS_SQL}),
e AS (SELECT DISTINCT ON (entry_id) entry_id, lower(trim(driver_full_name)) AS driver_key, season_year, lower(trim(track_name)) AS track_key, race_day,
             finish_position AS old FROM manual_results),
n AS (SELECT driver_key, season_year, track_key, race_day, count(*) AS n, min(result_id) AS only FROM s GROUP BY ALL),
h AS (SELECT e.entry_id, s.result_id, CASE WHEN n.n > 1 THEN 'conflict' WHEN n.n = 1 THEN 'updated' ELSE 'kept' END AS action,
             e.driver_key, e.season_year, e.track_key, e.race_day, e.old, CASE WHEN n.n = 1 THEN s.position ELSE e.old END AS finish,
             s.position_order, s.laps, s.milliseconds, s.fastest_lap, s.fastest_lap_time, s.fastest_lap_speed
      FROM e LEFT JOIN n USING (driver_key, season_year, track_key, race_day) LEFT JOIN s ON n.n = 1 AND s.result_id = n.only
      UNION ALL
      SELECT NULL, s.result_id, 'inserted', s.driver_key, s.season_year, s.track_key, s.race_day, NULL, s.position,
             s.position_order, s.laps, s.milliseconds, s.fastest_lap, s.fastest_lap_time, s.fastest_lap_speed
      FROM s ANTI JOIN e USING (driver_key, season_year, track_key, race_day))
SELECT entry_id, result_id, action, driver_key, season_year, track_key, race_day, old AS old_finish_position, finish AS new_finish_position,
       position_order AS new_classified_position, laps AS new_laps, milliseconds AS new_milliseconds, fastest_lap AS new_fastest_lap,
       fastest_lap_time AS new_fastest_lap_time, fastest_lap_speed AS new_fastest_lap_speed,
       ((old IS DISTINCT FROM finish)::INT + (position_order IS NOT NULL)::INT + (laps IS NOT NULL)::INT + (milliseconds IS NOT NULL)::INT
        + (fastest_lap IS NOT NULL)::INT + (fastest_lap_time IS NOT NULL)::INT + (fastest_lap_speed IS NOT NULL)::INT)::INT AS changed_values
FROM h
"""


# ---- one key space --------------------------------------------------------------------------------

def only_match(table: DataFrame, keys: dict[str, Column], id_col: str) -> DataFrame:
    """The keys that exactly one row of ``table`` has, with its ``id_col`` as ``_found``."""
    return table.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(F.count("*").alias("_n"), F.min(id_col).alias("_found")).filter("_n = 1").drop("_n")


def identify(rows: DataFrame, id_col: str, keys: list[str], matches: DataFrame, taken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, new ids by key): rows without ``id_col`` get the id that ``matches`` has for their keys, or else a new one.

    New ids come after all of ``taken`` and are shared by rows with equal keys, NULLs being equal. ``new_`` and the column's kind says
    which rows have one.
    """
    renamed = {k: f"_{k}" for k in keys}
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()])
    open_keys = rows.filter(F.col(id_col).isNull()).select(*keys).distinct()
    found = save_rows(open_keys.join(matches.withColumnsRenamed(renamed), same, "left").select(*keys, "_found"))
    new = assign_new_ids(taken, found.filter("_found IS NULL").drop("_found"), id_col, keys)
    known = found.filter("_found IS NOT NULL").select(*keys, F.col("_found").alias("_id"), F.lit(False).alias("_new"))
    ids = known.unionByName(new.select(*keys, F.col(id_col).alias("_id"), F.lit(True).alias("_new"))).withColumnsRenamed(renamed)
    # rows with an id of their own keep it; the others meet at most one row of ids
    kind = {"constructor_id": "team"}.get(id_col, id_col.removesuffix("_id"))
    out = rows.join(ids, F.col(id_col).isNull() & same, "left").withColumns({id_col: F.coalesce(id_col, "_id"), f"new_{kind}": F.coalesce("_new", F.lit(False))})
    return out.drop("_id", "_new", *renamed.values()), new


def identified_results(t: Tables, taken_drivers: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All merged results with driver, team and race ids in the feed's key space, and the tables that these refer to.

    Rows that came from or met a feed result take its ids. The others are looked up by name, and only a name that fits exactly one
    feed row counts; a race without a day may be on any. What the feed lacks gets new ids, for drivers after ``taken_drivers``.
    """
    merged = merging.merge_results_frame(t, merging.saved_lookups(t)).select(
        "entry_id", "result_id", F.col("feed_driver_id").alias("driver_id"), "constructor_id", F.col("feed_race_id").alias("race_id"),
        "season_year", "car_number", "quali_position", "start_position", "finish_position", "driver_key", "team_key", "track_key", "race_day",
    )
    drivers = t.feed_drivers.select("driver_id", name_key(full_name("forename", "surname")).alias("driver_key"))
    teams = t.feed_constructors.select("constructor_id", name_key("name").alias("team_key"))
    races = merging.feed_races_keyed(t).select("race_id", "season_year", "track_key", F.col("date").alias("race_day"))
    season_track = {c: F.col(c) for c in ("season_year", "track_key")}
    on_day = only_match(races, season_track | {"race_day": F.col("race_day")}, "race_id")
    any_day = only_match(races, season_track, "race_id").withColumn("race_day", F.lit(None).cast("date"))

    rows = save_rows(merged)
    rows, new_drivers = identify(rows, "driver_id", ["driver_key"], only_match(drivers, {"driver_key": F.col("driver_key")}, "driver_id"), taken_drivers)
    rows, new_teams = identify(rows, "constructor_id", ["team_key"], only_match(teams, {"team_key": F.col("team_key")}, "constructor_id"), t.feed_constructors)
    rows, new_races = identify(rows, "race_id", ["season_year", "track_key", "race_day"], on_day.unionByName(any_day), t.feed_races)
    all_races = t.feed_races.join(races.select("race_id", "track_key"), "race_id", "left").select(
        "race_id", F.col("year").alias("season_year"), "track_key", F.col("date").alias("race_day")
    )
    referred = {"drivers": drivers.unionByName(new_drivers), "teams": teams.unionByName(new_teams), "races": all_races.unionByName(new_races)}
    return save_rows(rows.drop("driver_key", "team_key", "track_key", "race_day")), referred


def merged_results_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hand-typed and feed results in one key space, so that any report can run on both.

    Writes the results and the drivers, teams and races that they refer to, and fails if a reference is missing.
    """
    t, store = Tables(spark, sf_dir), TableStore(spark)
    rows, referred = identified_results(t, t.feed_drivers)
    twice = save_rows(rows.groupBy("driver_id", "race_id").count().filter("count > 1").select("driver_id", "race_id", F.lit(True).alias("_twice")))
    results = rows.join(twice, ["driver_id", "race_id"], "left").withColumn("repeated", F.coalesce("_twice", F.lit(False)))
    written = store.stage({f"merged_{name}": table for name, table in referred.items()} | {
        "merged_results": results.select(
            "entry_id", "result_id", "driver_id", "constructor_id", "race_id", "season_year", "start_position", "finish_position",
            "new_driver", "new_team", "new_race", "repeated",
        ),
    })
    for table, id_col in (("merged_drivers", "driver_id"), ("merged_teams", "constructor_id"), ("merged_races", "race_id")):
        made = written.frames["merged_results"]
        if not made.filter(F.col(id_col).isNull()).isEmpty() or not orphan_rows(made, id_col, written.frames[table], id_col).isEmpty():
            raise ValueError(f"merged results refer to rows that {table} lacks")
    return store.commit(written)["merged_results"]


_ENTRIES_SQL = f"""
WITH m AS ({merging.MERGE_RESULTS_SQL}),
e AS (SELECT DISTINCT ON (entry_id) entry_id, lower(trim(team_name)) AS team_key FROM manual_results),
f AS (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1),
d AS (SELECT lower(trim(concat(coalesce(forename, ''), ' ', coalesce(surname, '')))) AS k, min(driver_id) AS id FROM feed_drivers GROUP BY 1 HAVING count(*) = 1),
c AS (SELECT lower(trim(name)) AS k, min(constructor_id) AS id FROM feed_constructors GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT race_id, year, lower(trim(circuit_ref)) AS track_key, date FROM feed_races JOIN feed_circuits USING (circuit_id)),
x AS (SELECT m.*, e.team_key, f.driver_id AS fd, f.constructor_id AS fc, f.race_id AS fr, d.id AS dd, c.id AS cc,
             (SELECT CASE WHEN count(*) = 1 THEN min(r.race_id) END FROM r WHERE r.year = m.season_year AND r.track_key = m.track_key
              AND (m.race_day IS NULL OR r.date = m.race_day)) AS rr
      FROM m LEFT JOIN e ON m.entry_id = e.entry_id LEFT JOIN f ON m.result_id = f.result_id LEFT JOIN d ON m.driver_key = d.k LEFT JOIN c ON e.team_key = c.k)
"""
#: New ids start after the feed's largest, in the order of their keys.
MERGED_RESULTS_BY_ID_SQL = _ENTRIES_SQL + """,
nd AS (SELECT driver_key, (SELECT max(driver_id) FROM feed_drivers) + row_number() OVER (ORDER BY driver_key NULLS FIRST) AS id
       FROM (SELECT DISTINCT driver_key FROM x WHERE result_id IS NULL AND dd IS NULL)),
nc AS (SELECT team_key, (SELECT max(constructor_id) FROM feed_constructors) + row_number() OVER (ORDER BY team_key NULLS FIRST) AS id
       FROM (SELECT DISTINCT team_key FROM x WHERE result_id IS NULL AND cc IS NULL)),
nr AS (SELECT season_year, track_key, race_day,
              (SELECT max(race_id) FROM feed_races) + row_number() OVER (ORDER BY season_year NULLS FIRST, track_key NULLS FIRST, race_day NULLS FIRST) AS id
       FROM (SELECT DISTINCT season_year, track_key, race_day FROM x WHERE result_id IS NULL AND rr IS NULL)),
o AS (SELECT x.entry_id, x.result_id, CASE WHEN x.result_id IS NULL THEN coalesce(dd, nd.id) ELSE fd END AS driver_id,
             CASE WHEN x.result_id IS NULL THEN coalesce(cc, nc.id) ELSE fc END AS constructor_id,
             CASE WHEN x.result_id IS NULL THEN coalesce(rr, nr.id) ELSE fr END AS race_id, x.season_year, start_position, finish_position,
             x.result_id IS NULL AND dd IS NULL AS new_driver, x.result_id IS NULL AND cc IS NULL AS new_team, x.result_id IS NULL AND rr IS NULL AS new_race
      FROM x LEFT JOIN nd ON x.driver_key IS NOT DISTINCT FROM nd.driver_key LEFT JOIN nc ON x.team_key IS NOT DISTINCT FROM nc.team_key
      LEFT JOIN nr ON x.season_year IS NOT DISTINCT FROM nr.season_year AND x.track_key IS NOT DISTINCT FROM nr.track_key
                   AND x.race_day IS NOT DISTINCT FROM nr.race_day)
SELECT *, count(*) OVER (PARTITION BY driver_id, race_id) > 1 AS repeated FROM o
"""
