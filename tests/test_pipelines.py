from pyspark.sql import functions as F

from paddock.plans import pipelines
from paddock.sources.store import TableStore
from tests.oracle import assert_same_rows, duck


def test_load_warehouse_matches_sql(spark, odd_dir):
    assert_same_rows(pipelines.load_warehouse(spark, odd_dir), duck(odd_dir, pipelines.LOAD_WAREHOUSE_SQL))
    store = TableStore(spark)
    pos = store.read_table("wh_positions").orderBy("position_id").collect()
    assert [p.finish_points for p in pos] == [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def test_extracts_round_trip(spark, odd_dir):
    counts = {r.extract_name: r.row_count for r in pipelines.publish_report_extracts(spark, odd_dir).collect()}
    store = TableStore(spark)
    for name, fn in pipelines.EXTRACTS.items():
        report = fn(spark, odd_dir)
        back = store.read_table(f"extract_{name}", schema=report.schema)
        assert counts[name] == report.count()
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)
    assert_same_rows(pipelines.publish_report_extracts(spark, odd_dir), duck(odd_dir, pipelines.PUBLISH_REPORT_EXTRACTS_SQL))


def test_extracts_find_current_results_once(spark, small_dir, monkeypatch):
    found = []
    for module in (pipelines, pipelines.reports):
        monkeypatch.setattr(module, "current_results", lambda t, find=module.current_results: found.append(t) or find(t))
    pipelines.publish_report_extracts(spark, small_dir)
    assert len(found) == 1


def test_interrupted_run_leaves_no_table(spark):
    store = TableStore(spark)
    good = spark.range(3)
    store.write_table("probe", good)

    # the second table fails part-way through the run, after the first was written
    bad = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.lit(1)))
    try:
        store.write_tables({"probe": spark.range(10), "probe2": bad})
    except Exception:
        pass
    assert store.read_table("probe").count() == 3
    assert store.latest_run("probe2") is None


def test_rekey_points_all_results_at_feed_ids(spark, odd_dir):
    got = pipelines.rekey_to_feed_ids(spark, odd_dir)
    assert_same_rows(got, duck(odd_dir, pipelines.REKEY_TO_FEED_IDS_SQL))
    store = TableStore(spark)
    for id_col, table in [("track_id", "feed_keyed_tracks"), ("race_id", "feed_keyed_races")]:
        known = store.read_table(table).select(id_col)
        assert got.filter(F.col(id_col).isNotNull()).join(known, id_col, "left_anti").isEmpty()


def test_each_publication_has_a_folder_of_its_own(spark, odd_dir):
    store = TableStore(spark)
    pipelines.publish_report_extracts(spark, odd_dir)
    first = store.table_path("extract_team_points")
    pipelines.publish_report_extracts(spark, odd_dir)
    second = store.table_path("extract_team_points")
    read = lambda path: spark.read.option("header", True).option("recursiveFileLookup", True).csv(path).count()
    assert first != second and read(first) == read(second) == store.read_table("extract_team_points").count()
