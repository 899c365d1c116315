"""Tables stored as folders of part files, and keys that are NULL."""

import pytest
from paddock.sources.tables import read_table
from paddock.streaming.results import results_stream_upsert
from paddock.sources.store import TableStore


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/feed_results.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "feed_results.parquet"))
    got = results_stream_upsert(spark, str(tmp_path))
    assert got.count() == feed.select("result_id").distinct().count() > 0


def test_a_renamed_column_is_refused(spark, small_dir, tmp_path):
    drivers = spark.read.parquet(f"{small_dir}/feed_drivers.parquet")
    drivers.withColumnRenamed("surname", "family_name").write.parquet(str(tmp_path / "feed_drivers.parquet"))
    with pytest.raises(ValueError, match="surname"):
        read_table(spark, str(tmp_path), "feed_drivers")


def test_extracts_keep_null_empty_text_and_line_breaks(spark, tmp_path):
    rows = [("", 1), (None, None), ("two\nlines", 2), ('a "quoted", text', 3), ("\\N", 4), (" ", 5)]
    got = TableStore(spark, str(tmp_path)).write_table("extract", spark.createDataFrame(rows, "name string, n int"), fmt="csv")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
