"""Points totals that stay stored and are brought up to date by each delivery, without reading all results again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import latest_versions
from paddock.plans.feed import points_scale
from paddock.plans.reports import DRIVER_POINTS_SQL, TEAM_POINTS_SQL
from paddock.session import new_run_id, output_dir, save_rows
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

#: Report: the columns it totals by, and the feed table that has to list its first one.
REPORTS = {"team_points": (["constructor_id"], "feed_constructors"), "driver_points": (["driver_id", "constructor_id"], "feed_drivers")}
_EARNED = ["driver_id", "constructor_id", "position"]


def add_to_reports(store: TableStore, t: Tables, delivery: DataFrame) -> None:
    """Bring the points totals in ``store`` up to date with the feed results of one delivery.

    The store keeps a narrow log of what each result earned. A corrected result gives back what its last version earned, so only the
    results of the delivery are looked up there. The log and the totals become visible together; a delivery that comes
    again finds its results in the log and changes nothing.
    """
    arrived = latest_versions(delivery.select("result_id", "loaded_at", *_EARNED), "result_id", "loaded_at")
    log = store.read_appended("points_log")
    if log is None:
        changed = save_rows(arrived.withColumn("earlier", F.lit(None).cast("struct<driver_id:bigint,constructor_id:bigint,position:int>")))
    else:
        logged = latest_versions(log.join(arrived.select("result_id"), "result_id", "left_semi"), "result_id", "loaded_at")
        logged = logged.select("result_id", F.col("loaded_at").alias("_seen"), F.struct(*_EARNED).alias("earlier"))
        changed = save_rows(arrived.join(logged, "result_id", "left").filter("_seen IS NULL OR loaded_at > _seen").drop("_seen"))
        if changed.isEmpty():
            return

    one = F.lit(1).cast("bigint")
    versions = F.array(F.struct(*_EARNED, one.alias("results")), F.struct(*[F.col(f"earlier.{c}").alias(c) for c in _EARNED], (-one).alias("results")))
    earned = changed.select(F.inline(versions)).join(points_scale(t.points_sheet), F.col("position") == F.col("position_id"))
    tables = {"points_log": changed.drop("earlier")}
    for report, (keys, listed) in REPORTS.items():
        known = earned.join(getattr(t, listed).select(keys[0]), keys[0], "left_semi")
        rows = known.select(*keys, (F.col("finish_points") * F.col("results")).alias("total"), "results")
        if log is not None:
            rows = store.read_table(report).unionByName(rows)
        totals = rows.groupBy(*keys).agg(F.sum("total").cast("bigint").alias("total"), F.sum("results").alias("results"))
        tables[report] = totals.filter("results > 0")
    store.write_tables(tables)


def refresh_points_reports(spark: SparkSession, sf_dir: str, cutoff: str = "2024-01-01 00:00:00", store: TableStore | None = None) -> DataFrame:
    """Total the results that arrived before ``cutoff``, add the later ones as a delivery, and compare every total before and after.

    The reports are new ones unless ``store`` holds some.
    """
    t = Tables(spark, sf_dir)
    store = store or TableStore(spark, f"{output_dir(spark)}/points-{new_run_id()}")
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    states = []
    for when, delivery in (("before", t.feed_results.filter(early)), ("after", t.feed_results.filter(~early))):
        add_to_reports(store, t, delivery)
        for report, (keys, _) in REPORTS.items():
            driver = F.col("driver_id") if "driver_id" in keys else F.lit(None).cast("bigint")
            states.append(store.read_table(report).select(
                F.lit(report).alias("report"), driver.alias("driver_id"), "constructor_id",
                *[(F.col("total") if w == when else F.lit(None).cast("bigint")).alias(f"total_{w}") for w in ("before", "after")],
            ))
    both = reduce(DataFrame.unionByName, states).groupBy("report", "driver_id", "constructor_id")
    return both.agg(F.max("total_before").alias("total_before"), F.max("total_after").alias("total_after"))


def _both_reports(results: str) -> str:
    team, driver = (sql.replace("FROM feed_results", f"FROM {results}") for sql in (TEAM_POINTS_SQL, DRIVER_POINTS_SQL))
    return f"""(SELECT 'team_points' AS report, NULL::BIGINT AS driver_id, constructor_id, total FROM ({team})
      UNION ALL SELECT 'driver_points', driver_id, constructor_id, total FROM ({driver}))"""


REFRESH_POINTS_REPORTS_SQL = f"""
SELECT report, driver_id, constructor_id, max(b) AS total_before, max(a) AS total_after FROM (
  SELECT * EXCLUDE total, total AS b, NULL::BIGINT AS a FROM {_both_reports("(SELECT * FROM feed_results WHERE loaded_at < '2024-01-01')")}
  UNION ALL SELECT * EXCLUDE total, NULL, total FROM {_both_reports("feed_results")})
GROUP BY ALL
"""
