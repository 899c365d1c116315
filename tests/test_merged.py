import datetime as dt

from paddock.plans import merged, seasons
from tests.oracle import assert_same_rows, duck


def test_history_matches_sql(spark, odd_dir):
    assert_same_rows(merged.merge_results_history(spark, odd_dir), duck(odd_dir, merged.MERGE_RESULTS_HISTORY_SQL))


def test_results_by_id_match_sql(spark, odd_dir):
    assert_same_rows(merged.merged_results_by_id(spark, odd_dir), duck(odd_dir, merged.MERGED_RESULTS_BY_ID_SQL))


def test_restated_standings_match_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_same_rows(seasons.restated_standings(spark, folder), duck(folder, seasons.RESTATED_STANDINGS_SQL))


def test_changes_count_nulls(spark):
    """Made-up entries: value to NULL, NULL to value, NULL to NULL, and one that meets two feed rows."""
    day, feed_columns = dt.date(2024, 5, 1), ["position", "position_order", "laps", "milliseconds", "fastest_lap", "fastest_lap_time", "fastest_lap_speed"]
    key = "driver_key string, season_year int, track_key string, race_day date"
    entries = spark.createDataFrame([(i, d, 2024, "t", day, f) for i, (d, f) in enumerate([("a", 3), ("b", None), ("c", None), ("d", 4)])],
                                    f"entry_id bigint, {key}, finish_position int")
    rows = [("a", None, 20), ("b", 5, None), ("c", None, None), ("d", 1, 1), ("d", 2, 2), ("e", 6, None)]
    feed = spark.createDataFrame([(i, d, 2024, "t", day, p, o, None, None, None, None, None) for i, (d, p, o) in enumerate(rows)],
                                 f"result_id bigint, {key}, " + ", ".join(f"{c} {'string' if c.endswith('time') else 'int'}" for c in feed_columns))
    got = {(r.driver_key, r.action, r.new_finish_position, r.changed_values) for r in merged.merge_changes(entries, feed).collect()}
    assert got == {("a", "updated", None, 2), ("b", "updated", 5, 1), ("c", "updated", None, 0), ("d", "conflict", 4, 0), ("e", "inserted", 6, 1)}
