"""Streaming upsert of feed results and the jobs built on it.

The feed lands as Parquet files; a file stream reads them in arrival order
with the declared schema.  Progress is recorded in a checkpoint folder under
``spark.checkpoint.dir``, so a stopped job resumes where it left off.

Each micro-batch is reduced to the newest version of each result_id it holds
and appended to a version log.  The current table is the newest version per
result_id over the log (merge on read), and can be compacted into the table
store at any time.  Because "newest per key" ignores repeated rows, a
micro-batch that is replayed after a failure, or rows delivered twice, change
nothing: the result after any sequence of stops and restarts equals one
uninterrupted run.  Each batch costs work in proportion to its own size.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.relational import latest_versions
from paddock.plans.seasons import SEASON_DRIVER_STANDINGS_SQL, standings
from paddock.session import checkpoint_dir, output_dir
from paddock.sources.store import TableStore
from paddock.sources.tables import SCHEMAS, Tables

FEED_FILE = "feed_results.parquet"


def _slot(name: str, source: str) -> str:
    return f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def feed_stream(spark: SparkSession, folder: str, file_glob: str = FEED_FILE, files_per_batch: int | None = None) -> DataFrame:
    """Feed results arriving in ``folder``, as files or as folders of part files that match ``file_glob``."""
    reader = spark.readStream.schema(SCHEMAS["feed_results"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{{{file_glob}}}")  # in braces even a plain name is a pattern, which may be a file


def run_available(stream: DataFrame, name: str, source: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, then stop; progress goes to the checkpoint folder."""
    ckpt = f"{checkpoint_dir(stream.sparkSession)}/streams/{_slot(name, source)}"
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


class VersionLog:
    """Append-only log of result versions, one folder per micro-batch.

    The current table is the newest version per key.  A compacted snapshot
    remembers the last batch it folded in, so the next compaction reads that
    snapshot plus only the newer batch folders (partition pruning on the
    batch id), not the whole history of versions.
    """

    def __init__(self, spark: SparkSession, name: str, source: str):
        self.spark = spark
        self.slot = _slot(name, source)
        self.path = f"{output_dir(spark)}/streams/{self.slot}/versions"
        self.schema = T.StructType([*SCHEMAS["feed_results"].fields, T.StructField("_batch", T.LongType())])

    def append(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_versions(batch, "result_id", "loaded_at").withColumn("_batch", F.lit(batch_id).cast("long"))
        newest.write.mode("append").partitionBy("_batch").parquet(self.path)

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # no batch has been written yet
            return self.spark.createDataFrame([], self.schema)

    def current(self, snapshot: DataFrame | None = None, through: int | None = None) -> DataFrame:
        """Newest version per result over (snapshot, batches after ``through``), or over the whole log."""
        log = self._log()
        if snapshot is not None and through is not None:
            log = snapshot.select(*self.schema.fieldNames()).unionByName(log.filter(F.col("_batch") > through))
        return latest_versions(log, "result_id", "loaded_at")

    def compact(self, store: TableStore) -> DataFrame:
        """Fold new batches into the stored snapshot of current results and commit it; returns it without _batch."""
        table = f"current_results_{self.slot.rsplit('-', 1)[-1]}"
        snapshot, through = None, None
        if store.latest_run(table) is not None:
            snapshot = store.read_table(table)
            through = snapshot.agg(F.max("_batch")).first()[0]
        cur = self.current(snapshot, through)
        return store.write_table(table, cur).drop("_batch")


def stream_current_results(
    spark: SparkSession, folder: str, name: str = "results_stream_upsert", file_glob: str = FEED_FILE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the upsert stream over what has arrived and return the current results (one row per result_id)."""
    log = VersionLog(spark, name, f"{folder}/{file_glob}")
    run_available(feed_stream(spark, folder, file_glob, files_per_batch), name, f"{folder}/{file_glob}", log.append)
    return log.current().drop("_batch")


def results_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current feed results maintained by a restartable stream and compacted into the table store."""
    source = f"{sf_dir}/{FEED_FILE}"
    log = VersionLog(spark, "results_stream_upsert", source)
    run_available(feed_stream(spark, sf_dir), "results_stream_upsert", source, log.append)
    return log.compact(TableStore(spark))


RESULTS_STREAM_UPSERT_SQL = """
SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1
"""


def live_standings_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Season driver standings over the stream's current results: a newer version replaces the older one."""
    cur = stream_current_results(spark, sf_dir, name="live_standings_stream")
    races = Tables(spark, sf_dir).feed_races.select("race_id", "year")
    rows = cur.select("race_id", "driver_id", "points", "position").join(races, "race_id")
    return standings(rows, "driver_id")


# the stream's final standings equal the batch standings over the whole table
LIVE_STANDINGS_STREAM_SQL = SEASON_DRIVER_STANDINGS_SQL


# ---- late-row audit ---------------------------------------------------------------------------------

_AUDIT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("kind", T.StringType()),  # 'count' rows, or one 'state' row per batch
    T.StructField("max_all", T.DateType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("max_before_last", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])


class LateRowAudit:
    """Counts rows whose race is over ``days`` days older than the newest race already seen.

    "Already seen" means rows with a strictly smaller loaded_at.  The state
    carried between micro-batches is three values (newest race date so far,
    the last load time, and the newest race date before that load time),
    written with each batch's counts in one file, keyed by batch id, so a
    replayed batch is recognised and counted once.  Within a batch the running
    maximum is taken over its distinct load times, in hour blocks.
    """

    def __init__(self, spark: SparkSession, races: DataFrame, source: str, days: int = 30):
        self.spark = spark
        self.days = days
        self.races = races.select("race_id", "year", F.col("date").alias("race_day"))
        self.path = f"{output_dir(spark)}/streams/{_slot('late_row_stream_audit', source)}/audit"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_AUDIT_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # nothing written yet
            return None

    def _state_before(self, batch_id: int):
        log = self._log()
        if log is None:
            return None
        row = (
            log.filter((F.col("kind") == "state") & (F.col("batch_id") < batch_id))
            .orderBy(F.col("batch_id").desc()).select("max_all", "last_ts", "max_before_last").first()
        )
        return row

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        log = self._log()
        if log is not None and not log.filter((F.col("kind") == "state") & (F.col("batch_id") == batch_id)).isEmpty():
            return  # this batch was already recorded before a restart
        st = self._state_before(batch_id)
        max_all = st["max_all"] if st else None
        last_ts = st["last_ts"] if st else None
        before_last = st["max_before_last"] if st else None
        rows = batch.select("race_id", "loaded_at").join(self.races, "race_id")
        per_ts = rows.groupBy("loaded_at").agg(F.max("race_day").alias("mx")).withColumn(
            "_hour", F.date_trunc("hour", "loaded_at")
        )
        # newest race among earlier load times: earlier hours (one row per hour of the batch), then
        # earlier load times within the same hour (a window partitioned by hour)
        hours = per_ts.groupBy("_hour").agg(F.max("mx").alias("_hmx"))
        before_hour = hours.withColumn(
            "_bh", F.max("_hmx").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
        ).select("_hour", "_bh")
        within = Window.partitionBy("_hour").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.lit(max_all) if last_ts is None else F.when(
            F.col("loaded_at") > F.lit(last_ts), F.lit(max_all)
        ).otherwise(F.lit(before_last))
        prev = per_ts.join(before_hour, "_hour").withColumn(
            "prev", F.greatest(F.max("mx").over(within), F.col("_bh"), earlier.cast("date"))
        )
        flagged = rows.join(prev.select("loaded_at", "prev"), "loaded_at")
        late = flagged.filter(F.datediff(F.col("prev"), F.col("race_day")) > self.days)
        counts = late.groupBy("year").agg(F.count(F.lit(1)).alias("late_rows"))
        summary = per_ts.agg(F.max("loaded_at").alias("ts"), F.max("mx").alias("mx")).first()
        if summary["ts"] is None:
            new_state = (max_all, last_ts, before_last)
        else:
            ts, mx = summary["ts"], summary["mx"]
            before = per_ts.filter(F.col("loaded_at") < F.lit(ts)).agg(F.max("mx")).first()[0]
            if last_ts is not None and ts == last_ts:
                before = _max_date(before, before_last)
            else:
                before = _max_date(before, max_all)
            new_state = (_max_date(max_all, mx), ts, before)
        state_row = self.spark.createDataFrame(
            [(None, None, "state", new_state[0], new_state[1], new_state[2], batch_id)], _AUDIT_SCHEMA
        )
        out = counts.select(
            "year", "late_rows", F.lit("count").alias("kind"), F.lit(None).cast("date").alias("max_all"),
            F.lit(None).cast("timestamp_ntz").alias("last_ts"), F.lit(None).cast("date").alias("max_before_last"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        ).unionByName(state_row)
        out.coalesce(1).write.mode("append").parquet(self.path)

    def result(self) -> DataFrame:
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "year int, late_rows bigint")
        counts = log.filter(F.col("kind") == "count").dropDuplicates(["batch_id", "year"])
        return counts.groupBy("year").agg(F.sum("late_rows").alias("late_rows"))


def _max_date(a: dt.date | None, b: dt.date | None) -> dt.date | None:
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


def late_row_audit(
    spark: SparkSession, folder: str, races: DataFrame, days: int = 30, file_glob: str = FEED_FILE,
    files_per_batch: int | None = None,
) -> DataFrame:
    source = f"{folder}/{file_glob}"
    audit = LateRowAudit(spark, races, source, days)
    run_available(feed_stream(spark, folder, file_glob, files_per_batch), "late_row_stream_audit", source, audit.handle)
    return audit.result()


def late_row_stream_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per race year, streamed rows whose race is over 30 days older than the newest race already seen."""
    return late_row_audit(spark, sf_dir, Tables(spark, sf_dir).feed_races)


LATE_ROW_STREAM_AUDIT_SQL = """
WITH r AS (SELECT f.loaded_at, ra.date, ra.year FROM feed_results f JOIN feed_races ra ON f.race_id = ra.race_id),
ts AS (SELECT loaded_at, max(date) AS mx FROM r GROUP BY loaded_at),
p AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM ts)
SELECT r.year, count(*) AS late_rows FROM r JOIN p ON r.loaded_at = p.loaded_at
WHERE datediff('day', r.date, p.prev) > 30 GROUP BY r.year
"""
