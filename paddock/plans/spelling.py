"""Names typed in the local sheets, brought to the feed's spelling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import full_name, is_team_placeholder, name_key, replace_text
from paddock.plans.repairs import _RESOLVED_SQL, resolved_merge_list
from paddock.session import save_rows
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

#: Sheet: its columns that hold names, each with the kind of name.
NAME_COLUMNS = {
    "roster_sheet": {"driver_full_name": "driver", "team_assoc": "team"},
    "track_sheet": {"track_name": "track"},
    "manual_results": {"driver_full_name": "driver", "team_name": "team", "track_name": "track"},
}
#: (kind, text, its replacement) for names that the feed does not know as typed.
REPLACEMENTS = (("track", "Old ", ""),)


def feed_spellings(t: Tables) -> DataFrame:
    """``kind, key, feed_id, new_name``: under which name keys the feed knows a driver, team or track; NULL id and name if several share a key.

    A duplicate driver stands for the final survivor, if the feed has that one.
    """
    drivers = t.feed_drivers.select("driver_id", full_name("forename", "surname").alias("name"))
    survivors = resolved_merge_list(t).select(F.col("dup").alias("driver_id"), "final")
    final = drivers.select(F.col("driver_id").alias("final"), F.col("name").alias("final_name"))
    known = drivers.join(survivors, "driver_id", "left").join(final, "final", "left")
    has_final = F.col("final_name").isNotNull()
    named = [
        known.select(F.lit("driver").alias("kind"), name_key("name").alias("key"),
                     F.when(has_final, F.col("final")).otherwise(F.col("driver_id")).alias("id"), F.coalesce("final_name", "name").alias("name")),
        t.feed_constructors.select(F.lit("team").alias("kind"), name_key("name").alias("key"), F.col("constructor_id").alias("id"), "name"),
        t.feed_circuits.select(F.lit("track").alias("kind"), name_key("circuit_ref").alias("key"), F.col("circuit_id").alias("id"), F.col("circuit_ref").alias("name")),
    ]
    single = F.min("id") == F.max("id")
    return reduce(DataFrame.unionByName, named).groupBy("kind", "key").agg(
        F.when(single, F.min("id")).alias("feed_id"), F.when(single, F.min("name")).alias("new_name")
    )


def typed_names(t: Tables) -> DataFrame:
    """``kind, typed_name, uses`` of every name in the sheets, without placeholders."""
    texts = [
        getattr(t, sheet).select(F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("typed_name")) for c, kind in columns.items()])))
        for sheet, columns in NAME_COLUMNS.items()
    ]
    names = reduce(DataFrame.unionByName, texts).filter(~is_team_placeholder("typed_name"))
    return names.groupBy("kind", "typed_name").agg(F.count("*").alias("uses"))


def matched_names(names: DataFrame, spellings: DataFrame, replacements: Sequence[tuple[str, str, str]] = REPLACEMENTS) -> DataFrame:
    """``names`` with the feed's id and spelling. Names that the feed does not know are tried once more after all ``replacements``."""
    changed = F.col("typed_name")
    for kind, old, new in replacements:
        changed = F.when(F.col("kind") == kind, replace_text(changed, old, new)).otherwise(changed)
    again = spellings.select("kind", F.col("key").alias("_again"), F.col("feed_id").alias("_id"), F.col("new_name").alias("_name"))
    tried = names.withColumns({"key": name_key("typed_name"), "_again": name_key(changed)})
    tried = tried.join(spellings.withColumn("_known", F.lit(True)), ["kind", "key"], "left").join(again, ["kind", "_again"], "left")
    known = F.col("_known").isNotNull()
    return tried.select(
        "kind", "typed_name", F.when(known, F.col("feed_id")).otherwise(F.col("_id")).alias("feed_id"),
        F.coalesce(F.when(known, F.col("new_name")).otherwise(F.col("_name")), F.col("typed_name")).alias("new_name"), "uses",
    )


def standardize_typed_names(spark: SparkSession, sf_dir: str, replacements: Sequence[tuple[str, str, str]] = REPLACEMENTS) -> DataFrame:
    """Every typed name with its spelling in the feed; also writes the three sheets with the new names."""
    t = Tables(spark, sf_dir)
    names = save_rows(matched_names(typed_names(t), feed_spellings(t), replacements))
    renamed, sheets = names.filter("typed_name != new_name"), {}
    for sheet, columns in NAME_COLUMNS.items():
        rows = getattr(t, sheet)
        for column, kind in columns.items():
            new = renamed.filter(F.col("kind") == kind).select(F.col("typed_name").alias(column), F.col("new_name").alias("_new"))
            rows = rows.join(new, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
        sheets[f"{sheet}_standardized"] = rows.select(*getattr(t, sheet).columns)
    TableStore(spark).write_tables(sheets)
    return names


STANDARDIZE_TYPED_NAMES_SQL = rf"""
WITH d AS (SELECT driver_id, concat(coalesce(forename, ''), ' ', coalesce(surname, '')) AS name FROM feed_drivers),
f AS (SELECT 'driver' AS kind, d.name AS known, coalesce(s.driver_id, d.driver_id) AS id, coalesce(s.name, d.name) AS name
      FROM d LEFT JOIN {_RESOLVED_SQL} m ON d.driver_id = m.dup LEFT JOIN d s ON s.driver_id = m.final
      UNION ALL SELECT 'team', name, constructor_id, name FROM feed_constructors
      UNION ALL SELECT 'track', circuit_ref, circuit_id, circuit_ref FROM feed_circuits),
k AS (SELECT kind, lower(trim(known, ' ')) AS key, min(id) AS id, min(name) AS name, count(DISTINCT id) AS ids FROM f GROUP BY ALL),
n AS (SELECT 'driver' AS kind, driver_full_name AS typed_name FROM roster_sheet UNION ALL SELECT 'team', team_assoc FROM roster_sheet
      UNION ALL SELECT 'track', track_name FROM track_sheet UNION ALL SELECT 'driver', driver_full_name FROM manual_results
      UNION ALL SELECT 'team', team_name FROM manual_results UNION ALL SELECT 'track', track_name FROM manual_results),
u AS (SELECT kind, typed_name, count(*) AS uses FROM n WHERE lower(trim(typed_name, ' ')) NOT IN ('', 'null') GROUP BY ALL),
m AS (SELECT u.*, coalesce(a.ids, b.ids) AS ids, coalesce(a.id, b.id) AS id, coalesce(a.name, b.name) AS name
      FROM u LEFT JOIN k a ON u.kind = a.kind AND lower(trim(typed_name, ' ')) = a.key
      LEFT JOIN k b ON u.kind = 'track' AND b.kind = 'track' AND lower(trim(regexp_replace(typed_name, 'Old ', '', 'gi'), ' ')) = b.key)
SELECT kind, typed_name, CASE WHEN ids = 1 THEN id END AS feed_id, CASE WHEN ids = 1 THEN name ELSE typed_name END AS new_name, uses FROM m
"""
