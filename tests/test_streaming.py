import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from paddock.operators import relational
from paddock.sources.tables import SCHEMAS, Tables
from paddock.streaming import results
from paddock.plans.seasons import SEASON_DRIVER_STANDINGS_SQL
from tests.oracle import assert_same_rows, duck


def test_stream_upsert_matches_batch(spark, odd_dir):
    assert_same_rows(results.results_stream_upsert(spark, odd_dir), duck(odd_dir, results.RESULTS_STREAM_UPSERT_SQL))


def test_live_standings_match_batch(spark, odd_dir):
    assert_same_rows(results.live_standings_stream(spark, odd_dir), duck(odd_dir, SEASON_DRIVER_STANDINGS_SQL))


def test_late_audit_matches_batch(spark, odd_dir):
    assert_same_rows(results.late_row_stream_audit(spark, odd_dir), duck(odd_dir, results.LATE_ROW_STREAM_AUDIT_SQL))


def _split_feed(src_dir, out_dir, parts):
    """Write the feed as several files in load-time order, as it would arrive."""
    con = duckdb.connect()
    src = os.path.join(src_dir, "feed_results.parquet")
    bounds = con.execute(
        f"SELECT quantile_disc(loaded_at, [{', '.join(str((i + 1) / parts) for i in range(parts - 1))}]) FROM '{src}'"
    ).fetchone()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = " AND ".join(c for c in [lo and f"loaded_at > TIMESTAMP '{lo}'", hi and f"loaded_at <= TIMESTAMP '{hi}'"] if c)
        p = os.path.join(out_dir, f"part{i:02d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE {cond or 'true'}) TO '{p}' (FORMAT parquet)")
        paths.append(p)
    return paths


def test_stops_restarts_and_replays_change_nothing(spark, odd_dir):
    staging = tempfile.mkdtemp(prefix="feed-split-")
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    paths = _split_feed(odd_dir, staging, 4)
    races = Tables(spark, odd_dir).feed_races
    for i, p in enumerate(paths):
        os.link(p, os.path.join(landing, os.path.basename(p)))
        if i in (1, 3):  # stop and restart after the second file, and again at the end
            cur = results.stream_current_results(spark, landing, name="restart_test", file_glob="*.parquet", files_per_batch=1)
            audit = results.late_row_audit(spark, landing, races, file_glob="*.parquet", files_per_batch=1)
    # a verbatim replay of already seen rows arrives as a new file
    os.link(paths[0], os.path.join(landing, "replay.parquet"))
    cur = results.stream_current_results(spark, landing, name="restart_test", file_glob="*.parquet", files_per_batch=1)
    assert_same_rows(cur, duck(odd_dir, results.RESULTS_STREAM_UPSERT_SQL))
    audit = results.late_row_audit(spark, landing, races, file_glob="[p]*.parquet", files_per_batch=1)
    assert_same_rows(audit, duck(odd_dir, results.LATE_ROW_STREAM_AUDIT_SQL))


def test_compaction_folds_only_new_batches(spark, odd_dir):
    from paddock.sources.store import TableStore

    staging = tempfile.mkdtemp(prefix="feed-split-")
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    paths = _split_feed(odd_dir, staging, 3)
    log = results.VersionLog(spark, "compaction_test", f"{landing}/*.parquet")
    store = TableStore(spark)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))
        results.run_available(results.feed_stream(spark, landing, "*.parquet", 1), "compaction_test",
                              f"{landing}/*.parquet", log.append)
        cur = log.compact(store)
    assert_same_rows(cur, duck(odd_dir, results.RESULTS_STREAM_UPSERT_SQL))


def test_batches_are_spread_by_their_size(spark, tmp_path, monkeypatch):
    # made-up results, of which only the ids matter
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["feed_results"].fields[1:]]
    spark.range(1000).select(F.col("id").alias("result_id"), *empty).write.parquet(f"{tmp_path}/{results.FEED_FILE}")
    folder, partitions = str(tmp_path), []
    monkeypatch.setattr(relational, "SPREAD_BYTES", relational.stored_bytes(Tables(spark, folder).feed_results) // 20)
    results.run_available(
        results.feed_stream(spark, folder), "sizes", folder, lambda batch, _: partitions.append(relational.spread(batch, "result_id").rdd.getNumPartitions())
    )
    assert partitions and max(partitions) >= 20
