"""Generic operators on small made-up tables."""

from pyspark.sql import Row
from pyspark.sql import types as T

from paddock.operators import relational
from paddock.operators.relational import latest_versions, spread
from paddock.operators.repair import consolidate
from paddock.sources.spec import TableSpec, register_views, source_load
from tests.oracle import planned

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("n", T.ShortType()),
])


def test_conform_and_coerce(spark):
    df = spark.createDataFrame([("1", "a", "7"), ("x", "b", "8"), ("3", None, "300000")], "id string, name string, n string")
    spec = TableSpec("t", SCHEMA)
    ok, bad = spec.coerce(df)
    assert sorted(r.id for r in ok.collect()) == [1] and bad.count() == 2
    assert spec.conform(df.filter("id = '1'")).schema == SCHEMA


def test_spec_violations(spark):
    parent = spark.createDataFrame([Row(pk=1)])
    spec = TableSpec("t", SCHEMA, primary_key="id", unique=[["name"]], required=["name"], max_length={"name": 3},
                     ranges={"n": (0, 255)}, foreign_keys={"id": (parent, "pk")})
    df = spark.createDataFrame([(1, "abc", 5), (1, "abcd", 256), (2, None, 1), (3, "abc", 1)], SCHEMA)
    rules = sorted(r.rule for r in spec.violations(df).collect())
    assert rules == sorted(["pk_t", "uk_t_name", "nn_t_name", "len_t_name", "range_t_n", "fk_t_id", "fk_t_id"])


def test_consolidate_defaults(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, None), (2, 4, None)], "k int, a int, b int")
    got = {r.k: (r.a, r.b) for r in consolidate(df, ["k"], ["a", "b"], defaults={"a": 0}).collect()}
    assert got == {1: (0, 3), 2: (4, None)}


def test_source_load_and_views(spark, odd_dir):
    df = source_load(spark, f"{odd_dir}/feed_circuits.parquet", {"track_id": "circuit_id", "short_name": "circuit_ref"})
    assert df.columns == ["track_id", "short_name"] and df.count() > 0
    register_views(spark, odd_dir, ["feed_races"])
    assert spark.sql("SELECT count(*) AS c FROM feed_races").first().c > 0


def test_latest_versions_sort_after_the_shuffle_only(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 3, "d")], "id long, version int, v string")
    latest = latest_versions(rows, "id", "version")
    assert "Sort" not in planned(latest).split("Exchange hashpartitioning")[-1]
    assert sorted(r.v for r in latest.collect()) == ["b", "c", "d"]


def test_latest_versions_keep_their_partitions(spark):
    latest = latest_versions(spark.range(1000).selectExpr("id", "1 AS version"), "id", "version")
    assert latest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_spread_rows_keep_their_partitions(spark):
    """Joined and grouped by the same key, small partitions are not merged either."""
    rows = spread(spark.range(1000), "id").join(spark.range(0, 1000, 2).hint("merge"), "id").distinct()
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and rows.count() == 500


def test_large_inputs_are_spread_over_more_partitions(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("id", "1 AS version").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    monkeypatch.setattr(relational, "SPREAD_BYTES", relational.stored_bytes(rows) // 50)
    latest = latest_versions(rows, "id", "version")
    assert latest.rdd.getNumPartitions() >= 50 and latest.count() == 1000
