import datetime as dt
import re

import pytest

from paddock.plans import seasons
from paddock.sources.tables import SCHEMAS, Tables
from tests.oracle import assert_same_rows, duck, planned

NAMES = [
    "season_driver_standings", "season_team_standings", "points_running_totals", "driver_rolling_form",
    "teammate_head_to_head", "grid_to_finish_gain", "retirement_rate_by_season", "fastest_lap_by_circuit",
    "points_streaks", "race_winners", "driver_team_changes", "driver_career_summary", "late_arrivals",
    "latest_result_versions", "exact_duplicate_rows", "grid_finish_trend", "constructor_reliability_by_season",
    "pole_conversion_by_circuit", "points_scale_by_era", "teammate_head_to_head_by_circuit",
]


@pytest.mark.parametrize("name", NAMES)
def test_season_query_matches_sql(spark, odd_dir, name):
    fn = getattr(seasons, name)
    sql = getattr(seasons, name.upper() + "_SQL")
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_sequence_within_hot_key(spark):
    from pyspark.sql import functions as F

    from paddock.operators.sequences import rolling_mean, sequence_within

    # one key holds a third of the rows, spread over many blocks
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 2).alias("k"), (F.col("id") * 7).alias("pos"),
        (F.col("id") % 10).alias("v"),
    )
    seq = sequence_within(df, "k", ["pos"], F.floor(F.col("pos") / 64))
    pdf = seq.toPandas().sort_values(["k", "pos"])
    exp = pdf.groupby("k").cumcount() + 1
    assert (pdf.seq.values == exp.values).all()
    rolled = rolling_mean(seq, "k", "seq", "v", 3, "m", "n").toPandas().sort_values(["k", "pos"])
    exp_m = rolled.groupby("k").v.transform(lambda s: s.rolling(3, min_periods=1).mean())
    assert ((rolled.m - exp_m).abs() < 1e-9).all()


def test_duplicates_with_nulls_and_near_copies(spark, tmp_path):
    import datetime as dt

    from paddock.sources.tables import SCHEMAS

    # made-up feed rows: a verbatim copy with NULLs, and a near copy differing in one column
    ts = dt.datetime(2020, 1, 1)
    base = (1, 10, 100, 1, None, 3, None, "R", 5, 0.0, 12, None, None, None, None, None, "Engine", ts)
    near = (1, 10, 100, 1, None, 3, None, "R", 5, 0.5, 12, None, None, None, None, None, "Engine", ts)
    spark.createDataFrame([base, base, near], SCHEMAS["feed_results"]).write.parquet(str(tmp_path / "feed_results.parquet"))
    got = [(r.result_id, r.copies) for r in seasons.exact_duplicate_rows(spark, str(tmp_path)).collect()]
    assert got == [(1, 2)]


def test_results_meet_their_race_in_a_fixed_number_of_partitions(spark, tmp_path):
    for table in ("feed_results", "feed_races"):
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    plan = planned(seasons._rows(Tables(spark, str(tmp_path)), "race_id", "driver_id"))
    assert re.search(r"hashpartitioning\(race_id#\d+L, 8\), REPARTITION_BY_NUM", plan)


def test_running_totals_keep_their_partitions(spark, tmp_path):
    # made-up results: one driver in three races of a season
    rows = {
        "feed_results": [{"result_id": i, "race_id": i, "driver_id": 1, "points": 2.0} for i in range(3)],
        "feed_races": [{"race_id": i, "year": 2000, "date": dt.date(2000, 1, 1 + i)} for i in range(3)],
    }
    for name, values in rows.items():
        spark.createDataFrame([tuple(v.get(c) for c in SCHEMAS[name].names) for v in values], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    totals = seasons.points_running_totals(spark, str(tmp_path))
    assert totals.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(r.running_points for r in totals.collect()) == [2.0, 4.0, 6.0]
