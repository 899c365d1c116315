"""Hand-built edge cases; all names and values are made up for the tests."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from paddock.functions import full_name, int_avg, is_team_placeholder, name_key
from paddock.plans.feed import points_scale


def test_integer_average_truncates_and_counts_all_starts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", None), ("b", None)], "d string, q int")
    got = {r.d: (r.avg, r.starts) for r in df.groupBy("d").agg(int_avg("q").alias("avg"), F.count(F.lit(1)).alias("starts")).collect()}
    assert got == {"a": (1, 3), "b": (None, 1)}


def test_null_name_part_counts_as_empty(spark):
    df = spark.createDataFrame([("Ada", None), (None, "Vale")], "f string, s string")
    assert [r.n for r in df.select(full_name("f", "s").alias("n")).collect()] == ["Ada ", " Vale"]


def test_team_placeholders(spark):
    df = spark.createDataFrame([("Null",), (None,), ("Apex",), ("Apex",), (" null ",)], "t string")
    teams = df.filter(~is_team_placeholder("t")).select(name_key("t").alias("k")).distinct().collect()
    assert [r.k for r in teams] == ["apex"]


def test_ranked_points_with_bonus_correction(spark):
    sheet = spark.createDataFrame(
        [(1, "x", False, 19), (2, "y", False, 0), (3, "z", True, 25), (4, "w", False, 15)],
        "finish_position smallint, driver_full_name string, fastest_lap boolean, points_awarded smallint",
    )
    got = [(r.position_id, r.finish_points) for r in points_scale(sheet).orderBy("position_id").collect()]
    assert got == [(1, 25), (2, 18), (3, 15)]


def test_guarded_correction(spark, tmp_path):
    # one driver typed with car numbers 12 and 7; the fix 12 -> 10 touches only the first
    from paddock.plans import repairs
    from paddock.sources.tables import SCHEMAS

    ts = dt.datetime(2024, 5, 1)
    manual = spark.createDataFrame(
        [Row(entry_id=1, season_year=2024, track_name="Oakridge", race_day=dt.date(2024, 5, 5), driver_full_name="Ivo Marr",
             team_name="Apex", car_number=12, quali_position=1, start_position=1, finish_position=2, entered_at=ts),
         Row(entry_id=2, season_year=2024, track_name="Oakridge", race_day=dt.date(2024, 5, 5), driver_full_name=" ivo marr",
             team_name="Apex", car_number=7, quali_position=3, start_position=3, finish_position=4, entered_at=ts)],
        SCHEMAS["manual_results"],
    )
    fixes = spark.createDataFrame(
        [Row(driver_full_name="IVO MARR", field="car_number", old_value="12", new_value="10", entered_at=ts)],
        SCHEMAS["corrections"],
    )
    manual.write.parquet(str(tmp_path / "manual_results.parquet"))
    fixes.write.parquet(str(tmp_path / "corrections.parquet"))
    got = {r.entry_id: (r.car_number, r.corrected) for r in repairs.apply_manual_corrections(spark, str(tmp_path)).collect()}
    assert got == {1: (10, True), 2: (7, False)}
