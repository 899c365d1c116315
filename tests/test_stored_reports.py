import datetime as dt

from paddock.plans import stored_reports
from paddock.sources.store import TableStore
from paddock.sources.tables import SCHEMAS, Tables
from tests.oracle import assert_same_rows, duck


def test_totals_match_full_reports_and_repeats_change_nothing(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert_same_rows(stored_reports.refresh_points_reports(spark, odd_dir, store=store), duck(odd_dir, stored_reports.REFRESH_POINTS_REPORTS_SQL))
    run, t = store.latest_run("team_points"), Tables(spark, odd_dir)
    stored_reports.add_to_reports(store, t, t.feed_results.filter("loaded_at >= '2024-01-01'"))
    stored_reports.add_to_reports(store, t, t.feed_results)
    assert store.latest_run("team_points") == run


def test_corrections_move_and_remove_points(spark, tmp_path):
    """Made-up results: one moves to another driver and team, and one loses its place."""
    class Feed:
        feed_drivers = spark.createDataFrame([(1,), (2,)], "driver_id bigint")
        feed_constructors = spark.createDataFrame([(1,), (2,)], "constructor_id bigint")
        points_sheet = spark.createDataFrame([(1, "a", False, 25), (2, "b", False, 18), (3, "c", False, 0)], SCHEMAS["points_sheet"])

    def deliver(day, *rows):
        columns = "result_id bigint, loaded_at timestamp_ntz, driver_id bigint, constructor_id bigint, position int"
        stored_reports.add_to_reports(store, Feed, spark.createDataFrame([(r[0], dt.datetime(2024, 1, day), *r[1:]) for r in rows], columns))
        return {report: sorted(tuple(r)[:-1] for r in store.read_table(report).collect()) for report in stored_reports.REPORTS}

    store = TableStore(spark, str(tmp_path))
    assert deliver(1) == {"team_points": [], "driver_points": []}
    assert deliver(2, (1, 1, 1, 1), (2, 2, 1, 2), (3, 9, 1, 2)) == {"team_points": [(1, 61)], "driver_points": [(1, 1, 25), (2, 1, 18)]}
    assert deliver(4, (1, 2, 2, 1), (2, 2, 1, None)) == {"team_points": [(1, 18), (2, 25)], "driver_points": [(2, 2, 25)]}
    assert deliver(3, (1, 1, 1, 1)) == {"team_points": [(1, 18), (2, 25)], "driver_points": [(2, 2, 25)]}  # older than what is known
