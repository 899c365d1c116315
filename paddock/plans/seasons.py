"""Season and career analytics over the current feed results.

All windows here are partitioned by an entity (driver, driver-season, season)
after the rows have been reduced to one per entity and race, so no window runs
over the whole fact table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import lap_time_ms
from paddock.operators.relational import spread
from paddock.operators.sequences import rolling_mean, sequence_within
from paddock.plans.feed import current_results
from paddock.session import cut_lineage
from paddock.sources.tables import Tables

_CURRENT_SQL = """(SELECT * FROM feed_results
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1)"""
_ROWS_SQL = f"(SELECT r.*, ra.year, ra.date AS race_day, ra.circuit_id FROM {_CURRENT_SQL} r JOIN feed_races ra ON r.race_id = ra.race_id)"


def _rows(t: Tables, *cols: str) -> DataFrame:
    """Current rows whose race exists, with the race's year, date and circuit."""
    races = t.feed_races.select("race_id", "year", F.col("date").alias("race_day"), "circuit_id")
    cur = current_results(t)
    if cols:
        cur = cur.select(*cols)
    return spread(cur, "race_id").join(races, "race_id")


def standings(rows: DataFrame, entity: str) -> DataFrame:
    """Per (year, entity): points, wins and rank within the year (equal points share a rank)."""
    agg = rows.groupBy("year", entity).agg(
        F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins")
    )
    # points come in halves; ranking on the sum rounded to 1e-6 keeps equal totals equal whatever the
    # order in which floating-point additions happened
    w = Window.partitionBy("year").orderBy(F.round("points", 6).desc())
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def season_driver_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season and driver: feed points, wins and rank (equal points share a rank)."""
    return standings(_rows(Tables(spark, sf_dir), "race_id", "driver_id", "points", "position"), "driver_id")


SEASON_DRIVER_STANDINGS_SQL = f"""
SELECT year, driver_id, points, wins, CAST(rank() OVER (PARTITION BY year ORDER BY points DESC) AS INT) AS rank
FROM (SELECT year, driver_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins
      FROM {_ROWS_SQL} GROUP BY year, driver_id)
"""


def season_team_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season and constructor: feed points over all its cars, wins and rank."""
    return standings(_rows(Tables(spark, sf_dir), "race_id", "constructor_id", "points", "position"), "constructor_id")


SEASON_TEAM_STANDINGS_SQL = SEASON_DRIVER_STANDINGS_SQL.replace("driver_id", "constructor_id")


def _driver_races(t: Tables) -> DataFrame:
    """One row per (driver, race) entered: year, race day, points sum, best classified order."""
    return (
        _rows(t, "race_id", "driver_id", "points", "position_order")
        .groupBy("driver_id", "race_id", "year", "race_day")
        .agg(F.sum("points").alias("race_points"), F.min("position_order").alias("best_order"))
    )


def points_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each driver's cumulative feed points through a season, race by race (race day, then race id)."""
    dr = spread(_driver_races(Tables(spark, sf_dir)), "driver_id", "year")
    w = (
        Window.partitionBy("driver_id", "year").orderBy("race_day", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return dr.select("driver_id", "race_id", "year", "race_points", F.sum("race_points").over(w).alias("running_points"))


POINTS_RUNNING_TOTALS_SQL = f"""
SELECT driver_id, race_id, year, race_points,
       sum(race_points) OVER (PARTITION BY driver_id, year ORDER BY race_day, race_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_points
FROM (SELECT driver_id, race_id, year, race_day, sum(points) AS race_points FROM {_ROWS_SQL}
      GROUP BY driver_id, race_id, year, race_day)
"""


# races of one driver numbered together: one-year spans of race days (a season per piece, ~75 pieces per career)
RACE_BLOCK_DAYS = 365


def race_block() -> Column:
    """One-year span of the race day: non-decreasing in race order, bounding any driver's rows per span."""
    return F.floor(F.datediff(F.col("race_day"), F.lit(dt.date(1900, 1, 1))) / RACE_BLOCK_DAYS)


def driver_rolling_form(spark: SparkSession, sf_dir: str, races: int = 5) -> DataFrame:
    """Mean best classified order over the driver's last ``races`` races, at every race, across seasons.

    Each driver's races are numbered in race order without a per-driver
    window (see ``sequence_within``), and the rolling mean is an aggregation
    keyed by (driver, race number), so a driver with very many races is spread
    over many tasks.
    """
    t = Tables(spark, sf_dir)
    # one row per (driver, race), read by several branches below: materialized once
    dr = cut_lineage(_driver_races(t))
    numbered = cut_lineage(sequence_within(dr, "driver_id", ["race_day", "race_id"], race_block()))
    rolled = rolling_mean(numbered, "driver_id", "seq", "best_order", races, "form", "races_used")
    return rolled.select("driver_id", "race_id", "form", "races_used")


DRIVER_ROLLING_FORM_SQL = f"""
SELECT driver_id, race_id,
       avg(best_order) OVER w AS form, CAST(count(best_order) OVER w AS INT) AS races_used
FROM (SELECT driver_id, race_id, race_day, min(position_order) AS best_order FROM {_ROWS_SQL}
      GROUP BY driver_id, race_id, race_day)
WINDOW w AS (PARTITION BY driver_id ORDER BY race_day, race_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def teammate_head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season, team and pair of teammates: shared races and how often the first finished ahead."""
    t = Tables(spark, sf_dir)
    entries = (
        _rows(t, "race_id", "driver_id", "constructor_id", "position_order")
        .groupBy("year", "constructor_id", "race_id", "driver_id")
        .agg(F.min("position_order").alias("o"))
    )
    a = entries.select("year", "constructor_id", "race_id", F.col("driver_id").alias("driver_a"), F.col("o").alias("oa"))
    b = entries.select("year", "constructor_id", "race_id", F.col("driver_id").alias("driver_b"), F.col("o").alias("ob"))
    pairs = a.join(b, ["year", "constructor_id", "race_id"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("oa") < F.col("ob")).alias("a_ahead")
    )


TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH e AS (SELECT year, constructor_id, race_id, driver_id, min(position_order) AS o FROM {_ROWS_SQL}
           GROUP BY year, constructor_id, race_id, driver_id)
SELECT a.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.o < b.o) AS a_ahead
FROM e a JOIN e b ON a.year = b.year AND a.constructor_id = b.constructor_id AND a.race_id = b.race_id
WHERE a.driver_id < b.driver_id
GROUP BY a.year, a.constructor_id, a.driver_id, b.driver_id
"""


def grid_to_finish_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean places gained (start slot minus classified place) per season and driver; pit-lane starts excluded."""
    rows = _rows(Tables(spark, sf_dir), "race_id", "driver_id", "grid", "position").filter(
        F.col("position").isNotNull() & (F.col("grid") > 0)
    )
    return rows.groupBy("year", "driver_id").agg(
        F.avg(F.col("grid") - F.col("position")).alias("avg_gain"), F.count(F.lit(1)).alias("rows")
    )


GRID_TO_FINISH_GAIN_SQL = f"""
SELECT year, driver_id, avg(grid - position) AS avg_gain, count(*) AS rows
FROM {_ROWS_SQL} WHERE position IS NOT NULL AND grid > 0 GROUP BY year, driver_id
"""


def retirement_rate_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season: entries, unclassified entries and their share."""
    rows = _rows(Tables(spark, sf_dir), "race_id", "position")
    return (
        rows.groupBy("year")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("unclassified"))
        .withColumn("rate", F.col("unclassified") / F.col("entries"))
    )


RETIREMENT_RATE_BY_SEASON_SQL = f"""
SELECT year, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS unclassified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS rate
FROM {_ROWS_SQL} GROUP BY year
"""


def fastest_lap_by_circuit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lap record per circuit, compared in milliseconds; ties go to the smallest result id."""
    rows = (
        _rows(Tables(spark, sf_dir), "race_id", "result_id", "driver_id", "fastest_lap_time")
        .withColumn("ms", lap_time_ms("fastest_lap_time"))
        .filter(F.col("ms").isNotNull())
    )
    best = rows.groupBy("circuit_id").agg(F.min(F.struct("ms", "result_id", "driver_id")).alias("b"))
    return best.select(
        "circuit_id", F.col("b.ms").alias("best_lap_ms"), F.col("b.result_id").alias("result_id"),
        F.col("b.driver_id").alias("driver_id"),
    )


FASTEST_LAP_BY_CIRCUIT_SQL = f"""
WITH l AS (SELECT circuit_id, result_id, driver_id,
             CAST(regexp_extract(fastest_lap_time, '^(\\d+):(\\d{{2}})\\.(\\d{{3}})$', 1) AS BIGINT) * 60000
           + CAST(regexp_extract(fastest_lap_time, '^(\\d+):(\\d{{2}})\\.(\\d{{3}})$', 2) AS BIGINT) * 1000
           + CAST(regexp_extract(fastest_lap_time, '^(\\d+):(\\d{{2}})\\.(\\d{{3}})$', 3) AS BIGINT) AS ms
           FROM {_ROWS_SQL} WHERE regexp_matches(fastest_lap_time, '^(\\d+):(\\d{{2}})\\.(\\d{{3}})$'))
SELECT circuit_id, ms AS best_lap_ms, result_id, driver_id FROM l
QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY ms, result_id) = 1
"""


def points_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Longest run of consecutive races (across seasons) in which each driver scored feed points.

    Gaps and islands: a run of scoring races keeps (race number among all the
    driver's races) minus (race number among the driver's scoring races)
    constant.  Both numbers come from ``sequence_within``, and runs are
    counted by an aggregation with partial counts, so no task holds a whole
    driver.
    """
    t = Tables(spark, sf_dir)
    # one row per (driver, race), read by several branches below: materialized once
    dr = cut_lineage(_driver_races(t).withColumn("scored", F.col("race_points") > 0))
    order = ["race_day", "race_id"]
    all_seq = sequence_within(dr, "driver_id", order, race_block(), "seq_all")
    scored = sequence_within(all_seq.filter(F.col("scored")), "driver_id", order, race_block(), "seq_scored")
    runs = scored.groupBy("driver_id", (F.col("seq_all") - F.col("seq_scored")).alias("grp")).agg(
        F.count(F.lit(1)).alias("n")
    )
    longest = runs.groupBy("driver_id").agg(F.max("n").alias("n"))
    drivers = dr.select("driver_id").distinct()
    return drivers.join(longest, "driver_id", "left").select(
        "driver_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("longest_streak")
    )


POINTS_STREAKS_SQL = f"""
WITH dr AS (SELECT driver_id, race_id, race_day, sum(points) > 0 AS scored FROM {_ROWS_SQL}
            GROUP BY driver_id, race_id, race_day),
i AS (SELECT driver_id, scored,
             row_number() OVER (PARTITION BY driver_id ORDER BY race_day, race_id)
           - row_number() OVER (PARTITION BY driver_id, scored ORDER BY race_day, race_id) AS grp FROM dr),
r AS (SELECT driver_id, scored, grp, count(*) AS n FROM i GROUP BY ALL)
SELECT driver_id, CAST(coalesce(max(CASE WHEN scored THEN n END), 0) AS INT) AS longest_streak FROM r GROUP BY driver_id
"""


def race_winners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every current row in first place whose race exists, with year, day, team and time."""
    rows = _rows(Tables(spark, sf_dir), "race_id", "driver_id", "constructor_id", "milliseconds", "position")
    return rows.filter(F.col("position") == 1).select(
        "race_id", "year", "race_day", "driver_id", "constructor_id", "milliseconds"
    )


RACE_WINNERS_SQL = f"""
SELECT race_id, year, race_day, driver_id, constructor_id, milliseconds FROM {_ROWS_SQL} WHERE position = 1
"""


def driver_team_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drivers with two or more constructors in a season: per constructor, first and last race day and races."""
    rows = _rows(Tables(spark, sf_dir), "race_id", "driver_id", "constructor_id")
    per = rows.groupBy("year", "driver_id", "constructor_id").agg(
        F.min("race_day").alias("first_race_day"), F.max("race_day").alias("last_race_day"),
        F.count_distinct("race_id").alias("races"),
    )
    w = Window.partitionBy("year", "driver_id")
    return per.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") >= 2).drop("_n")


DRIVER_TEAM_CHANGES_SQL = f"""
SELECT year, driver_id, constructor_id, first_race_day, last_race_day, races FROM (
  SELECT year, driver_id, constructor_id, min(race_day) AS first_race_day, max(race_day) AS last_race_day,
         count(DISTINCT race_id) AS races, count(*) OVER (PARTITION BY year, driver_id) AS n
  FROM {_ROWS_SQL} GROUP BY year, driver_id, constructor_id) WHERE n >= 2
"""


def driver_career_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Career totals per existing driver: seasons, starts, wins, podiums, points, unclassified."""
    t = Tables(spark, sf_dir)
    rows = _rows(t, "race_id", "driver_id", "position", "points").join(
        t.feed_drivers.select("driver_id"), "driver_id", "left_semi"
    )
    return rows.groupBy("driver_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("race_id").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count_if(F.col("position").isNull()).alias("unclassified"),
    )


DRIVER_CAREER_SUMMARY_SQL = f"""
SELECT driver_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT race_id) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS points, count(*) FILTER (WHERE position IS NULL) AS unclassified
FROM {_ROWS_SQL} WHERE driver_id IN (SELECT driver_id FROM feed_drivers) GROUP BY driver_id
"""


def late_arrivals(spark: SparkSession, sf_dir: str, days: int = 30) -> DataFrame:
    """Stored rows (repeats included) loaded more than ``days`` days after 00:00 of their race date, per year."""
    t = Tables(spark, sf_dir)
    races = t.feed_races.select("race_id", "year", "date")
    rows = t.feed_results.select("race_id", "loaded_at").join(races, "race_id")
    late = rows.filter(F.col("loaded_at") > F.date_add("date", days).cast("timestamp_ntz"))
    return late.groupBy("year").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff(F.to_date("loaded_at"), F.col("date"))).cast("int").alias("max_delay_days"),
    )


LATE_ARRIVALS_SQL = """
SELECT ra.year, count(*) AS late_rows, CAST(max(datediff('day', ra.date, CAST(r.loaded_at AS DATE))) AS INT) AS max_delay_days
FROM feed_results r JOIN feed_races ra ON r.race_id = ra.race_id
WHERE r.loaded_at > CAST(ra.date AS TIMESTAMP) + INTERVAL 30 DAY
GROUP BY ra.year
"""


def latest_result_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current version of each result with how many versions and deliveries arrived.

    One aggregation keyed by result_id does all three: the newest row by
    ``max_by``, distinct load times, and the row count.
    """
    fr = Tables(spark, sf_dir).feed_results
    keep = ["race_id", "driver_id", "position", "points", "milliseconds", "status", "loaded_at"]
    agg = fr.groupBy("result_id").agg(
        F.max_by(F.struct(*keep), "loaded_at").alias("cur"),
        F.count_distinct("loaded_at").alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        "result_id", *[F.col(f"cur.{c}").alias(c) for c in keep[:-1]],
        F.col("cur.loaded_at").alias("current_loaded_at"), "versions", "deliveries",
    )


LATEST_RESULT_VERSIONS_SQL = """
SELECT c.result_id, c.race_id, c.driver_id, c.position, c.points, c.milliseconds, c.status,
       c.loaded_at AS current_loaded_at, v.versions, v.deliveries
FROM (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1) c
JOIN (SELECT result_id, count(DISTINCT loaded_at) AS versions, count(*) AS deliveries FROM feed_results GROUP BY result_id) v
  ON c.result_id = v.result_id
"""


def exact_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full rows stored more than once (NULLs equal), with their copy count.

    A first, narrow pass counts rows per (result_id, loaded_at, hash of the
    whole row), shuffling three numbers per row instead of every column.  Only
    rows in groups seen more than once are then grouped on every column,
    which keeps the answer exact even if two different rows shared a hash.
    """
    fr = Tables(spark, sf_dir).feed_results
    digest = F.xxhash64(*[F.col(c) for c in fr.columns])
    hashed = fr.withColumn("_h", digest)
    repeated = (
        hashed.groupBy("result_id", "loaded_at", "_h").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1).drop("_n")
    )
    candidates = hashed.join(repeated, ["result_id", "loaded_at", "_h"], "left_semi").drop("_h")
    return (
        candidates.groupBy(*fr.columns).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("result_id", "loaded_at", "copies")
    )


EXACT_DUPLICATE_ROWS_SQL = """
SELECT result_id, loaded_at, count(*) AS copies FROM feed_results GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, fastest_lap_time, fastest_lap_speed, status, loaded_at")


def grid_finish_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per decade, the least-squares line position_order = intercept + slope * grid and its r squared."""
    rows = (
        _rows(Tables(spark, sf_dir), "race_id", "grid", "position_order")
        .filter(F.col("grid") > 0)
        .withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    )
    y, x = F.col("position_order").cast("double"), F.col("grid").cast("double")
    return (
        rows.groupBy("decade")
        .agg(
            F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
            F.count(F.lit(1)).alias("rows"), F.corr(x, y).alias("_r"), F.var_pop(x).alias("_vx"),
        )
        .filter(F.col("_vx") > 0)
        .withColumn("r2", F.col("_r") * F.col("_r"))
        .select("decade", "slope", "intercept", "rows", "r2")
    )


GRID_FINISH_TREND_SQL = f"""
SELECT CAST(floor(year / 10) * 10 AS INT) AS decade,
       regr_slope(position_order, grid) AS slope, regr_intercept(position_order, grid) AS intercept,
       count(*) AS rows, power(corr(grid, position_order), 2) AS r2
FROM {_ROWS_SQL} WHERE grid > 0 GROUP BY 1 HAVING count(DISTINCT grid) >= 2
"""


def constructor_reliability_by_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season and constructor: entries, unclassified entries, their share, and the season's share.

    Shows which teams retired more often than the field in a given year.
    """
    rows = _rows(Tables(spark, sf_dir), "race_id", "constructor_id", "position")
    per = rows.groupBy("year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("unclassified")
    )
    season = per.groupBy("year").agg((F.sum("unclassified") / F.sum("entries")).alias("season_rate"))
    return per.join(season, "year").select(
        "year", "constructor_id", "entries", "unclassified", (F.col("unclassified") / F.col("entries")).alias("rate"),
        "season_rate",
    )


CONSTRUCTOR_RELIABILITY_BY_SEASON_SQL = f"""
WITH p AS (SELECT year, constructor_id, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS unclassified
           FROM {_ROWS_SQL} GROUP BY year, constructor_id)
SELECT year, constructor_id, entries, unclassified, unclassified::DOUBLE / entries AS rate,
       sum(unclassified) OVER (PARTITION BY year)::DOUBLE / sum(entries) OVER (PARTITION BY year) AS season_rate
FROM p
"""


def pole_conversion_by_circuit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per circuit: races with a classified winner, how many were won from the first start slot, and the share."""
    rows = _rows(Tables(spark, sf_dir), "race_id", "grid", "position")
    winners = rows.filter(F.col("position") == 1)
    return winners.groupBy("circuit_id").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct(F.when(F.col("grid") == 1, F.col("race_id"))).alias("won_from_pole"),
    ).withColumn("pole_share", F.col("won_from_pole") / F.col("races"))


POLE_CONVERSION_BY_CIRCUIT_SQL = f"""
SELECT circuit_id, count(DISTINCT race_id) AS races, count(DISTINCT CASE WHEN grid = 1 THEN race_id END) AS won_from_pole,
       count(DISTINCT CASE WHEN grid = 1 THEN race_id END)::DOUBLE / count(DISTINCT race_id) AS pole_share
FROM {_ROWS_SQL} WHERE position = 1 GROUP BY circuit_id
"""


def points_scale_by_era(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per season and classified position: the points the feed most often awarded there, and how often.

    Read next to the fixed sheet scale, it shows how the scale changed over the
    years (ties between values go to the larger one).
    """
    rows = _rows(Tables(spark, sf_dir), "race_id", "position", "points").filter(F.col("position").isNotNull())
    per_value = rows.groupBy("year", "position", "points").agg(F.count(F.lit(1)).alias("n"))
    best = per_value.groupBy("year", "position").agg(
        F.max(F.struct("n", "points")).alias("b"), F.sum("n").alias("rows")
    )
    return best.select(
        "year", "position", F.col("b.points").alias("typical_points"), F.col("b.n").alias("times_awarded"), "rows"
    )


POINTS_SCALE_BY_ERA_SQL = f"""
WITH v AS (SELECT year, position, points, count(*) AS n FROM {_ROWS_SQL} WHERE position IS NOT NULL GROUP BY ALL)
SELECT year, position, points AS typical_points, n AS times_awarded, sum(n) OVER (PARTITION BY year, position) AS rows
FROM v QUALIFY row_number() OVER (PARTITION BY year, position ORDER BY n DESC, points DESC) = 1
"""


def teammate_head_to_head_by_circuit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per circuit and pair of teammates (same constructor, same race): shared races and how often the first was ahead."""
    t = Tables(spark, sf_dir)
    entries = (
        _rows(t, "race_id", "driver_id", "constructor_id", "position_order")
        .groupBy("circuit_id", "constructor_id", "race_id", "driver_id")
        .agg(F.min("position_order").alias("o"))
    )
    on = ["circuit_id", "constructor_id", "race_id"]
    a = entries.select(*on, F.col("driver_id").alias("driver_a"), F.col("o").alias("oa"))
    b = entries.select(*on, F.col("driver_id").alias("driver_b"), F.col("o").alias("ob"))
    pairs = a.join(b, on).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("circuit_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("oa") < F.col("ob")).alias("a_ahead")
    )


TEAMMATE_HEAD_TO_HEAD_BY_CIRCUIT_SQL = f"""
WITH e AS (SELECT circuit_id, constructor_id, race_id, driver_id, min(position_order) AS o FROM {_ROWS_SQL} GROUP BY ALL)
SELECT a.circuit_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead
FROM e a JOIN e b ON a.circuit_id = b.circuit_id AND a.constructor_id = b.constructor_id AND a.race_id = b.race_id
WHERE a.driver_id < b.driver_id GROUP BY a.circuit_id, a.driver_id, b.driver_id
"""


def restated_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drivers whose season points or rank changed because results were corrected after their first delivery.

    Every result's first and current state come from one grouping, so the feed is read once.
    """
    t = Tables(spark, sf_dir)
    state = F.struct("loaded_at", "race_id", "driver_id", "points")
    both = t.feed_results.groupBy("result_id").agg(F.min(state).alias("first"), F.max(state).alias("current"))
    states = both.select(F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.col(f"{s}.race_id"), F.col(f"{s}.driver_id"), F.col(f"{s}.points"))
                                             for s in ("first", "current")])).alias("r")).select("r.*")
    totals = states.join(t.feed_races.select("race_id", "year"), "race_id").groupBy("year", "driver_id").agg(*[
        F.round(F.sum(F.when(F.col("state") == s, F.col("points"))), 2).alias(f"{s}_points") for s in ("first", "current")
    ])
    rank = lambda points: F.when(F.col(points).isNotNull(), F.rank().over(Window.partitionBy("year").orderBy(F.col(points).desc_nulls_last())))
    ranked = totals.withColumns({f"{s}_rank": rank(f"{s}_points") for s in ("first", "current")})
    changed = ~F.struct("first_points", "first_rank").eqNullSafe(F.struct(F.col("current_points").alias("first_points"), F.col("current_rank").alias("first_rank")))
    return ranked.filter(changed).select("year", "driver_id", "first_points", "current_points", "first_rank", "current_rank")


RESTATED_STANDINGS_SQL = """
WITH f AS (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at) = 1),
c AS (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1),
fp AS (SELECT year, driver_id, round(sum(points), 2) AS p FROM f JOIN feed_races USING (race_id) GROUP BY 1, 2),
cp AS (SELECT year, driver_id, round(sum(points), 2) AS p FROM c JOIN feed_races USING (race_id) GROUP BY 1, 2),
fr AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY p DESC)::INT AS r FROM fp),
cr AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY p DESC)::INT AS r FROM cp)
SELECT coalesce(fr.year, cr.year) AS year, coalesce(fr.driver_id, cr.driver_id) AS driver_id, fr.p AS first_points, cr.p AS current_points,
       fr.r AS first_rank, cr.r AS current_rank
FROM fr FULL JOIN cr ON fr.year = cr.year AND fr.driver_id = cr.driver_id
WHERE fr.p IS DISTINCT FROM cr.p OR fr.r IS DISTINCT FROM cr.r
"""
