import re

import pytest
from pyspark.sql import Row

from paddock.operators import checks, relational
from paddock.plans import integrity
from tests.oracle import assert_same_rows, duck, planned

NAMES = [
    "check_primary_key", "check_unique_keys", "check_not_null", "orphan_results", "check_domain",
    "compare_candidate_keys", "constraint_report", "duplicate_name_audit", "race_key_collisions",
    "split_layout_races", "manual_key_collisions", "validate_feed_files", "column_profile", "nullability_gaps",
]


@pytest.mark.parametrize("name", NAMES)
def test_integrity_query_matches_sql(spark, odd_dir, name):
    fn = getattr(integrity, name)
    sql = getattr(integrity, name.upper() + "_SQL")
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_column_profile_and_gaps(spark, odd_dir):
    prof = {r.column_name: r for r in integrity.column_profile(spark, odd_dir).collect()}
    assert prof["result_id"].data_type == "bigint" and prof["loaded_at"].data_type == "timestamp_ntz"
    exp = duck(odd_dir, "SELECT max(length(status)) AS m, count(*) FILTER (WHERE position IS NULL) AS n FROM feed_results")
    assert prof["status"].max_length == exp.m[0]
    assert prof["position"].null_count == exp.n[0] and prof["position"].has_nulls
    assert prof["grid"].max_length is None
    gaps = {r.column_name: r.null_count for r in integrity.nullability_gaps(spark, odd_dir).collect()}
    assert "result_id" not in gaps and gaps["position"] > 0


def test_planted_violations(spark):
    # made-up rows for the test: a repeated key, a NULL key, an orphan, and range/length edges
    df = spark.createDataFrame(
        [Row(id=1, fk=10, n=255, s="x" * 50), Row(id=1, fk=11, n=256, s="y" * 51), Row(id=None, fk=None, n=None, s=None)]
    )
    parent = spark.createDataFrame([Row(pk=10)])
    pk = {(r.id, r.row_count) for r in checks.primary_key_violations(df, "id").collect()}
    assert pk == {(1, 2), (None, 1)}
    assert [r.fk for r in checks.orphan_rows(df, "fk", parent, "pk").collect()] == [11]
    dom = {(r.column_name, r.value) for r in checks.domain_violations(df, "id", 50, ["s"], 0, 255, ["n"]).collect()}
    assert dom == {("s", "y" * 51), ("n", "256")}


def test_disabled_rules_still_counted(spark, odd_dir):
    rep = {r.rule_name: r for r in integrity.constraint_report(spark, odd_dir, disabled=["domain"]).collect()}
    assert rep["domain"].enabled is False and rep["uk_results"].enabled is True
    assert rep["domain"].violations > 0


def test_only_unknown_references_meet_the_rows(spark):
    rows = spark.createDataFrame([(1, 7, 1), (1, 7, 1), (2, 8, None), (None, 9, 2), (3, None, 1)], "id long, a long, b long")
    a, b = spark.createDataFrame([(8,), (8,), (None,)], "k long"), spark.createDataFrame([(1,)], "k long")
    orphans = checks.stored_orphan_references(rows, "id", [("a", a, "k"), ("b", b, "k")])
    assert sorted(map(tuple, orphans.collect()), key=str) == [(1, "a", 7), (1, "a", 7), (None, "a", 9), (None, "b", 2)]
    assert "LeftSemi" in planned(orphans) and "REBALANCE" in planned(orphans)


def test_candidate_keys_are_grouped_in_partitions_that_follow_the_input(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, None, 5), (1, None, 6), (1, 2, 5), (1, 2, 5)], "a int, b int, c int").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(relational, "SPREAD_BYTES", relational.stored_bytes(rows) // 10)
    report = checks.candidate_key_report(rows, {"ab": ["a", "b"], "a": ["a"], "abc": ["a", "b", "c"]})
    assert re.search(r"hashpartitioning\(candidate#\d+, a#\d+, b#\d+, c#\d+, (3\d)\), REPARTITION_BY_NUM", planned(report))
    assert sorted(tuple(r) for r in report.collect()) == [("a", 1, 4), ("ab", 2, 4), ("abc", 1, 2)]
