"""Plan checks: pushdown, pruning, no Python in the hot path, no unpartitioned windows over facts."""

import pytest
from paddock.plans import integrity, reports, seasons


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_reaches_races_scan(spark, small_dir):
    plan = _plan(reports.avg_start_by_track(spark, small_dir, cutoff="2019-01-01"))
    races_scan = [line for line in plan.splitlines() if "feed_races.parquet" in line]
    assert races_scan and any("PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2019-01-01)" in l for l in races_scan)


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.avg_start_by_track(spark, small_dir))
    fact = [line for line in plan.splitlines() if "feed_results.parquet" in line]
    assert fact
    for line in fact:
        schema = line[line.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
        assert set(c.split(":")[0] for c in schema.rstrip(">").split(",")) == {"result_id", "race_id", "driver_id", "grid", "loaded_at"}


def _single_partition_inputs(plan: str) -> list[str]:
    """For each exchange of rows into a single partition, the Parquet files its subtree scans."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            if i + 1 < len(lines) and "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1]:
                continue  # partial global aggregates: one row per task
            depth = len(line) - len(line.lstrip(" :+-"))
            files, subtree = [], []
            for child in lines[i + 1:]:
                if len(child) - len(child.lstrip(" :+-")) <= depth:
                    break
                subtree.append(child)
                files += [w.split("/")[-1].rstrip("],") for w in child.split() if ".parquet" in w]
            if any("shiftright(_mid" in c for c in subtree[:5]):
                continue  # dense-id offsets: one row per partition of the numbered rows
            found.append(" ".join(files))
    return found


@pytest.mark.parametrize("fn", [
    reports.results_detail, reports.team_points, reports.driver_points, seasons.season_driver_standings,
    seasons.points_streaks, seasons.driver_rolling_form, integrity.constraint_report,
])
def test_no_python_udf_and_no_single_task_over_facts(spark, small_dir, fn):
    df = fn(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # only the fixed one-race points sheet may be gathered into one task (to rank its awards)
    for files in _single_partition_inputs(plan):
        assert files and all(f.startswith("points_sheet.parquet") for f in files.split()), files


def test_latest_version_limits_rows_before_the_shuffle(spark, small_dir):
    from paddock.plans.feed import current_results
    from paddock.sources.tables import Tables

    plan = _plan(current_results(Tables(spark, small_dir)))
    after, before = plan.split("Exchange hashpartitioning(result_id")
    assert "WindowGroupLimit" in after and "WindowGroupLimit" not in before and "Sort" not in before


def test_map_side_limit_can_be_switched_off(spark, small_dir):
    from paddock.plans.feed import current_results
    from paddock.sources.tables import Tables

    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = sorted(map(tuple, current_results(Tables(spark, small_dir)).collect()), key=str)
    spark.conf.set(key, "-1")
    try:
        df = current_results(Tables(spark, small_dir))
        assert "WindowGroupLimit" not in _plan(df)
        assert sorted(map(tuple, df.collect()), key=str) == before
    finally:
        spark.conf.unset(key)


def test_orphans_come_from_one_scan_of_the_results(spark, small_dir):
    plan = _plan(integrity.orphan_results(spark, small_dir))
    assert sum("FileScan" in line and "feed_results.parquet" in line for line in plan.splitlines()) == 1
