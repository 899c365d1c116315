"""Integrity jobs over the feed and the hand-typed results: keys, references, domains, profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import full_name, is_valid_start_time, name_key
from paddock.operators import checks
from paddock.plans.feed import current_results
from paddock.sources.store import TableStore
from paddock.sources.tables import FEED_KEYS, Tables

_CURRENT_SQL = """(SELECT * FROM feed_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1)"""
_MANUAL_SQL = "(SELECT DISTINCT ON (entry_id) * FROM manual_results)"

# largest declared text length, and the declared range of small counts
MAX_TEXT = 50
SMALL_LOW, SMALL_HIGH = 0, 255


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def check_primary_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated or NULL primary-key values in the five feed tables as stored."""
    t = Tables(spark, sf_dir)
    parts = [
        checks.primary_key_violations(getattr(t, table), key).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count"
        )
        for table, key in FEED_KEYS.items()
    ]
    return _union(parts)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, {k} AS key_value, count(*) AS row_count FROM {tb} GROUP BY {k} "
    f"HAVING count(*) > 1 OR {k} IS NULL"
    for tb, k in FEED_KEYS.items()
)

RESULTS_BUSINESS_KEY = ["driver_id", "constructor_id", "race_id", "number"]


def check_unique_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business keys (driver, constructor, race, car number) held by several current rows, NULLs equal."""
    return checks.key_violations(current_results(Tables(spark, sf_dir)), RESULTS_BUSINESS_KEY)


CHECK_UNIQUE_KEYS_SQL = f"""
SELECT driver_id, constructor_id, race_id, number, count(*) AS row_count FROM {_CURRENT_SQL}
GROUP BY driver_id, constructor_id, race_id, number HAVING count(*) > 1
"""

FEED_REQUIRED = ["driver_id", "constructor_id", "race_id", "grid"]
MANUAL_REQUIRED = ["driver_full_name", "team_name", "season_year", "track_name", "start_position"]


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required columns left NULL in current feed results and in distinct hand-typed entries."""
    t = Tables(spark, sf_dir)
    feed = checks.null_violations(current_results(t), "result_id", FEED_REQUIRED).withColumn("table_name", F.lit("feed_results"))
    manual = checks.null_violations(t.manual_results.dropDuplicates(["entry_id"]), "entry_id", MANUAL_REQUIRED).withColumn(
        "table_name", F.lit("manual_results")
    )
    return feed.unionByName(manual).select("table_name", "record_id", "column_name")


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    [f"SELECT 'feed_results' AS table_name, result_id AS record_id, '{c}' AS column_name FROM {_CURRENT_SQL} WHERE {c} IS NULL" for c in FEED_REQUIRED]
    + [f"SELECT 'manual_results', entry_id, '{c}' FROM {_MANUAL_SQL} WHERE {c} IS NULL" for c in MANUAL_REQUIRED]
)

RESULT_REFERENCES = [
    ("driver_id", "feed_drivers", "driver_id"),
    ("constructor_id", "feed_constructors", "constructor_id"),
    ("race_id", "feed_races", "race_id"),
]


def _references(t: Tables) -> list[tuple[str, DataFrame, str]]:
    return [(fk, getattr(t, parent), pk) for fk, parent, pk in RESULT_REFERENCES]


def orphan_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current feed results whose driver, constructor or race is unknown; NULL references pass."""
    t = Tables(spark, sf_dir)
    return checks.orphan_references(current_results(t), "result_id", _references(t))


ORPHAN_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT result_id, '{fk}' AS fk_column, {fk} AS fk_value FROM {_CURRENT_SQL} r "
    f"WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} x WHERE x.{pk} = r.{fk})"
    for fk, p, pk in RESULT_REFERENCES
)

_TEXT_RULES = [
    ("feed_circuits", "circuit_id", ["name", "location"]),
    ("feed_constructors", "constructor_id", ["name"]),
    ("feed_drivers", "driver_id", ["forename", "surname"]),
]
_FEED_RANGE_COLS = ["number", "laps", "fastest_lap", "position_order"]


def check_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text over 50 code points and small counts outside 0..255, per record and column."""
    t = Tables(spark, sf_dir)
    parts = [
        checks.domain_violations(getattr(t, table), key, max_length=MAX_TEXT, text_cols=cols).withColumn(
            "table_name", F.lit(table)
        )
        for table, key, cols in _TEXT_RULES
    ]
    parts.append(
        checks.domain_violations(current_results(t), "result_id", low=SMALL_LOW, high=SMALL_HIGH, range_cols=_FEED_RANGE_COLS)
        .withColumn("table_name", F.lit("feed_results"))
    )
    parts.append(
        checks.domain_violations(
            t.manual_results.dropDuplicates(["entry_id"]), "entry_id", low=SMALL_LOW, high=SMALL_HIGH, range_cols=["car_number"]
        ).withColumn("table_name", F.lit("manual_results"))
    )
    return _union(parts).select("table_name", "record_id", "column_name", "value")


CHECK_DOMAIN_SQL = " UNION ALL ".join(
    [f"SELECT '{tb}' AS table_name, {k} AS record_id, '{c}' AS column_name, {c} AS value FROM {tb} WHERE length({c}) > 50"
     for tb, k, cols in _TEXT_RULES for c in cols]
    + [f"SELECT 'feed_results', result_id, '{c}', CAST({c} AS VARCHAR) FROM {_CURRENT_SQL} WHERE {c} < 0 OR {c} > 255" for c in _FEED_RANGE_COLS]
    + [f"SELECT 'manual_results', entry_id, 'car_number', CAST(car_number AS VARCHAR) FROM {_MANUAL_SQL} WHERE car_number < 0 OR car_number > 255"]
)

CANDIDATE_KEYS = {
    "driver_race": ["driver_id", "race_id"],
    "driver_team_race": ["driver_id", "constructor_id", "race_id"],
    "driver_team_race_car": ["driver_id", "constructor_id", "race_id", "number"],
    "driver_start_finish_race": ["driver_id", "grid", "position", "race_id"],
    "driver_start_finish_race_car": ["driver_id", "grid", "position", "race_id", "number"],
}


def compare_candidate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violating groups and rows for each candidate business key of the current results."""
    cur = current_results(Tables(spark, sf_dir)).select("driver_id", "constructor_id", "race_id", "number", "grid", "position")
    return checks.candidate_key_report(cur, CANDIDATE_KEYS)


COMPARE_CANDIDATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS candidate, count(*) AS violating_groups, coalesce(sum(c), 0)::BIGINT AS violating_rows "
    f"FROM (SELECT count(*) AS c FROM {_CURRENT_SQL} GROUP BY {', '.join(cs)} HAVING count(*) > 1)"
    for n, cs in CANDIDATE_KEYS.items()
)


RULE_TYPES = {
    **{f"pk_{table}": "primary_key" for table in FEED_KEYS},
    "uk_results": "unique",
    "nn_required": "not_null",
    **{f"fk_results_{fk[:-3]}": "foreign_key" for fk, _, _ in RESULT_REFERENCES},
    "fk_races_circuit": "foreign_key",
    "domain": "domain",
}


def _counts(df: DataFrame, counts: dict[str, object]) -> DataFrame:
    """(rule_name, violations) rows from one aggregation over ``df`` with one column per rule."""
    one = df.agg(*[c.alias(name) for name, c in counts.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("rule_name"), F.col(n).cast("bigint").alias("violations")) for n in counts])
    return one.select(F.explode(pairs).alias("p")).select("p.*")


def _count_nulls(cols: Sequence[str]):
    return reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in cols])


def _count_outside(cols: Sequence[str]):
    return reduce(lambda a, b: a + b, [F.count_if((F.col(c) < SMALL_LOW) | (F.col(c) > SMALL_HIGH)) for c in cols])


def _result_violations(t: Tables, cur: DataFrame) -> DataFrame:
    """(rule_name, violations) of the not-NULL, range and foreign-key rules over ``cur``, from one pass.

    Rows are counted per referenced id before the ids are looked up, so a constructor with many results is one row there.
    """
    each = lambda flags: reduce(lambda a, b: a + b, [F.coalesce(f, F.lit(False)).cast("bigint") for f in flags])
    held = {
        **{fk: F.col(fk) for fk, _, _ in RESULT_REFERENCES},
        "nn_required": each(F.col(c).isNull() for c in FEED_REQUIRED),
        "domain": each((F.col(c) < SMALL_LOW) | (F.col(c) > SMALL_HIGH) for c in _FEED_RANGE_COLS),
    }
    pairs = F.array(*[F.struct(F.lit(n).alias("fk_column"), c.alias("fk_value")) for n, c in held.items()])
    tallies = cur.select(F.inline(pairs)).groupBy("fk_column", "fk_value").agg(F.count(F.lit(1)).alias("n"))
    known = checks.reference_values(_references(t)).distinct().withColumn("known", F.lit(True))
    is_reference = F.col("fk_column").isin([fk for fk, _, _ in RESULT_REFERENCES])
    orphans = F.when(F.col("fk_value").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)
    return (
        tallies.join(known, ["fk_column", "fk_value"], "left")
        .groupBy(F.when(is_reference, F.concat(F.lit("fk_results_"), F.regexp_replace("fk_column", "_id$", ""))).otherwise(F.col("fk_column")).alias("rule_name"))
        .agg(F.sum(F.when(is_reference, orphans).otherwise(F.col("fk_value") * F.col("n"))).alias("violations"))
    )


def constraint_report(spark: SparkSession, sf_dir: str, disabled: Sequence[str] = ()) -> DataFrame:
    """One row per integrity rule: type, whether enforced, and its violation count.

    Each rule counts what its check job returns.  The not-NULL, foreign-key
    and range rules over the current feed rows come out of a single
    aggregation; key rules are one grouping each.  Disabled rules are still
    counted.
    """
    t = Tables(spark, sf_dir)
    cur = current_results(t).select("result_id", *FEED_REQUIRED, *_FEED_RANGE_COLS)
    parts = [
        _result_violations(t, cur),
        _counts(checks.key_violations(cur.select(*RESULTS_BUSINESS_KEY), RESULTS_BUSINESS_KEY), {"uk_results": F.count(F.lit(1))}),
        _counts(t.manual_results.dropDuplicates(["entry_id"]), {
            "nn_required": _count_nulls(MANUAL_REQUIRED), "domain": _count_outside(["car_number"]),
        }),
        _counts(checks.orphan_rows(t.feed_races, "circuit_id", t.feed_circuits, "circuit_id"), {"fk_races_circuit": F.count(F.lit(1))}),
    ]
    for table, key in FEED_KEYS.items():
        parts.append(_counts(checks.primary_key_violations(getattr(t, table).select(key), key), {f"pk_{table}": F.count(F.lit(1))}))
    for table, _, cols in _TEXT_RULES:
        parts.append(_counts(getattr(t, table), {"domain": reduce(lambda a, b: a + b, [F.count_if(F.length(c) > MAX_TEXT) for c in cols])}))
    totals = _union(parts).groupBy("rule_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    off = set(disabled)
    rules = spark.createDataFrame(
        [(name, kind, name not in off) for name, kind in RULE_TYPES.items()], "rule_name string, rule_type string, enabled boolean"
    )
    return rules.join(totals, "rule_name", "left").select(
        "rule_name", "rule_type", "enabled", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


CONSTRAINT_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'pk_{tb}' AS rule_name, 'primary_key' AS rule_type, true AS enabled, count(*) AS violations FROM ("
     f"SELECT 1 FROM {tb} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL)" for tb, k in FEED_KEYS.items()]
    + [f"SELECT 'uk_results', 'unique', true, count(*) FROM ({CHECK_UNIQUE_KEYS_SQL})",
       f"SELECT 'nn_required', 'not_null', true, count(*) FROM ({CHECK_NOT_NULL_SQL})"]
    + [f"SELECT 'fk_results_{fk[:-3]}', 'foreign_key', true, count(*) FROM ({ORPHAN_RESULTS_SQL}) WHERE fk_column = '{fk}'"
       for fk, _, _ in RESULT_REFERENCES]
    + ["SELECT 'fk_races_circuit', 'foreign_key', true, count(*) FROM feed_races r WHERE circuit_id IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM feed_circuits c WHERE c.circuit_id = r.circuit_id)",
       f"SELECT 'domain', 'domain', true, count(*) FROM ({CHECK_DOMAIN_SQL})"]
)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, longest text, NULL count and NULL presence of every feed result column over all stored rows."""
    return checks.column_profile(Tables(spark, sf_dir).feed_results)


def _profile_sql() -> str:
    from pyspark.sql import types as T

    from paddock.sources.tables import SCHEMAS

    parts = []
    for f in SCHEMAS["feed_results"].fields:
        longest = f"max(length({f.name}))::INT" if isinstance(f.dataType, T.StringType) else "NULL::INT"
        parts.append(
            f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, {longest} AS max_length, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, count(*) FILTER (WHERE {f.name} IS NULL) > 0 AS has_nulls "
            "FROM feed_results"
        )
    return " UNION ALL ".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def nullability_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts per column among current feed rows, for columns that hold NULLs."""
    return checks.null_counts(current_results(Tables(spark, sf_dir)))


NULLABILITY_GAPS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {_CURRENT_SQL}"
    for c in ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
              "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "fastest_lap_time",
              "fastest_lap_speed", "status", "loaded_at"]
) + ") WHERE null_count > 0"


def duplicate_name_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed drivers per full-name key, spelled as the smallest spelling."""
    d = Tables(spark, sf_dir).feed_drivers.select(full_name("forename", "surname").alias("n"))
    return (
        d.groupBy(name_key("n").alias("_k"))
        .agg(F.min("n").alias("driver_full_name"), F.count(F.lit(1)).alias("name_count"))
        .drop("_k")
    )


DUPLICATE_NAME_AUDIT_SQL = """
SELECT min(n) AS driver_full_name, count(*) AS name_count
FROM (SELECT concat(coalesce(forename, ''), ' ', coalesce(surname, '')) AS n FROM feed_drivers)
GROUP BY lower(trim(n))
"""


def race_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed races sharing (year, circuit) with another race, with the size of that group."""
    r = Tables(spark, sf_dir).feed_races
    w = Window.partitionBy("year", "circuit_id")
    return (
        r.select("race_id", "year", "circuit_id", F.col("date").alias("race_day"))
        .withColumn("group_size", F.count(F.lit(1)).over(w))
        .filter(F.col("group_size") > 1)
    )


RACE_KEY_COLLISIONS_SQL = """
SELECT race_id, year, circuit_id, race_day, group_size FROM (
  SELECT race_id, year, circuit_id, date AS race_day, count(*) OVER (PARTITION BY year, circuit_id) AS group_size
  FROM feed_races) WHERE group_size > 1
"""


def split_layouts(races: DataFrame) -> DataFrame:
    """race_id, year, circuit_id, layout: 0 for the first race of its (year, circuit) by date and id, then 1, 2..."""
    w = Window.partitionBy("year", "circuit_id").orderBy("date", "race_id")
    return races.select(
        "race_id", "year", "circuit_id", (F.row_number().over(w) - 1).cast("int").alias("layout")
    )


def split_layout_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Layout numbers making (season, circuit, layout) unique; writes one new track row per extra layout."""
    t = Tables(spark, sf_dir)
    layouts = split_layouts(t.feed_races)
    new_tracks = (
        layouts.filter(F.col("layout") > 0)
        .select("circuit_id", "layout").distinct()
        .join(t.feed_circuits, "circuit_id", "left")
        .select(
            "circuit_id", "layout",
            F.concat_ws("_", F.col("circuit_ref"), F.concat(F.lit("layout"), F.col("layout").cast("string"))).alias("track_name"),
            F.col("name").alias("full_track_name"), "location", "country", "alt",
        )
    )
    out = TableStore(spark).write_tables({"race_layouts": layouts, "layout_tracks": new_tracks})
    return out["race_layouts"]


SPLIT_LAYOUT_RACES_SQL = """
SELECT race_id, year, circuit_id, CAST(row_number() OVER (PARTITION BY year, circuit_id ORDER BY date, race_id) - 1 AS INT) AS layout
FROM feed_races
"""


def manual_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct hand-typed entries sharing driver and race (season, track, day) with another entry."""
    m = Tables(spark, sf_dir).manual_results.dropDuplicates(["entry_id"])
    keyed = m.select(
        "entry_id", name_key("driver_full_name").alias("dk"), "season_year", name_key("track_name").alias("tk"), "race_day"
    )
    w = Window.partitionBy("dk", "season_year", "tk", "race_day")
    return keyed.withColumn("group_size", F.count(F.lit(1)).over(w)).filter(F.col("group_size") > 1).select(
        "entry_id", "group_size"
    )


MANUAL_KEY_COLLISIONS_SQL = f"""
SELECT entry_id, group_size FROM (
  SELECT entry_id, count(*) OVER (PARTITION BY lower(trim(driver_full_name)), season_year, lower(trim(track_name)), race_day) AS group_size
  FROM {_MANUAL_SQL}) WHERE group_size > 1
"""


# ---- file validation with quarantine -------------------------------------------------------------

def _rule_rows(df: DataFrame, table: str, key: str, rules: list[tuple[str, object]]) -> DataFrame:
    """(table_name, record_id, rule) for every rule whose condition holds, from one pass over ``df``."""
    hits = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        df.select(F.col(key).alias("record_id"), F.explode(hits).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .select(F.lit(table).alias("table_name"), "record_id", "rule")
    )


def feed_violations(t: Tables) -> DataFrame:
    """(table_name, record_id, rule) for every failing feed record, one row per distinct triple.

    All references of a table are looked up in one pass, and the rules on its
    own values in another, which needs no shuffle.
    """
    ranges = [(c + "_range", (F.col(c) < SMALL_LOW) | (F.col(c) > SMALL_HIGH)) for c in ["number", "laps"]]
    parts = [
        _rule_rows(t.feed_results, "feed_results", "result_id", ranges),
        _rule_rows(t.feed_races, "feed_races", "race_id", [("start_time", ~is_valid_start_time("time"))]),
    ]
    for table, key, references in [
        ("feed_results", "result_id", _references(t)),
        ("feed_races", "race_id", [("circuit_id", t.feed_circuits, "circuit_id")]),
    ]:
        rule = F.concat(F.lit("orphan_"), F.regexp_replace("fk_column", "_id$", ""))
        parts.append(checks.stored_orphan_references(getattr(t, table), key, references).select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_id"), rule.alias("rule")
        ))
    for table, key, text in [
        ("feed_circuits", "circuit_id", F.col("name")),
        ("feed_drivers", "driver_id", full_name("forename", "surname")),
        ("feed_constructors", "constructor_id", F.col("name")),
    ]:
        parts.append(_rule_rows(getattr(t, table), table, key, [("name_length", F.length(text) > MAX_TEXT)]))
    return _union(parts).distinct()


def validate_feed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the five feed tables; write clean records per table and the quarantine together; return the quarantine."""
    t = Tables(spark, sf_dir)
    store = TableStore(spark)
    staged = store.stage({"feed_quarantine": feed_violations(t)})
    quarantine = staged.frames["feed_quarantine"]
    clean = {}
    for table, key in FEED_KEYS.items():
        failing = quarantine.filter(F.col("table_name") == table).select(F.col("record_id").alias(key)).distinct()
        clean[f"clean_{table}"] = getattr(t, table).join(failing, key, "left_anti")
    return store.commit(staged, store.stage(clean))["feed_quarantine"]


VALIDATE_FEED_FILES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'feed_results' AS table_name, result_id AS record_id, 'orphan_driver' AS rule FROM feed_results r
    WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM feed_drivers WHERE driver_id IS NOT NULL)
  UNION ALL SELECT 'feed_results', result_id, 'orphan_race' FROM feed_results
    WHERE race_id IS NOT NULL AND race_id NOT IN (SELECT race_id FROM feed_races WHERE race_id IS NOT NULL)
  UNION ALL SELECT 'feed_results', result_id, 'orphan_constructor' FROM feed_results
    WHERE constructor_id IS NOT NULL AND constructor_id NOT IN (SELECT constructor_id FROM feed_constructors WHERE constructor_id IS NOT NULL)
  UNION ALL SELECT 'feed_results', result_id, 'number_range' FROM feed_results WHERE number < 0 OR number > 255
  UNION ALL SELECT 'feed_results', result_id, 'laps_range' FROM feed_results WHERE laps < 0 OR laps > 255
  UNION ALL SELECT 'feed_races', race_id, 'orphan_circuit' FROM feed_races
    WHERE circuit_id IS NOT NULL AND circuit_id NOT IN (SELECT circuit_id FROM feed_circuits WHERE circuit_id IS NOT NULL)
  UNION ALL SELECT 'feed_races', race_id, 'start_time' FROM feed_races
    WHERE time IS NOT NULL AND time <> '\\N' AND NOT regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
  UNION ALL SELECT 'feed_circuits', circuit_id, 'name_length' FROM feed_circuits WHERE length(name) > 50
  UNION ALL SELECT 'feed_drivers', driver_id, 'name_length' FROM feed_drivers
    WHERE length(concat(coalesce(forename, ''), ' ', coalesce(surname, ''))) > 50
  UNION ALL SELECT 'feed_constructors', constructor_id, 'name_length' FROM feed_constructors WHERE length(name) > 50
)
"""
