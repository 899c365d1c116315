import pytest

from paddock.plans import reports
from tests.oracle import assert_same_rows, duck

CASES = [
    (reports.avg_start_by_track, reports.AVG_START_BY_TRACK_SQL),
    (reports.driver_starts, reports.DRIVER_STARTS_SQL),
    (reports.finish_positions, reports.FINISH_POSITIONS_SQL),
    (reports.points_finishes, reports.POINTS_FINISHES_SQL),
    (reports.team_points, reports.TEAM_POINTS_SQL),
    (reports.driver_points, reports.DRIVER_POINTS_SQL),
    (reports.race_schedule, reports.RACE_SCHEDULE_SQL),
    (reports.recent_schedule, reports.RECENT_SCHEDULE_SQL),
    (reports.results_detail, reports.RESULTS_DETAIL_SQL),
    (reports.avg_driver_quali, reports.AVG_DRIVER_QUALI_SQL),
    (reports.points_scale_table, reports.POINTS_SCALE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_sorted_reports_keep_order(spark, small_dir):
    rows = reports.results_detail(spark, small_dir).select("year", "race_id").collect()
    keys = [(r.year, -r.race_id) for r in rows]
    assert keys == sorted(keys)
    rows = reports.recent_schedule(spark, small_dir, first_year=2020).collect()
    assert [(r.race_day, r.race_id) for r in rows] == sorted((r.race_day, r.race_id) for r in rows)
    assert all(r.year >= 2020 for r in rows)
