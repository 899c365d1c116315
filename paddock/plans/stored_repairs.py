"""Repairs of the stored merged results: updates and deletes that rewrite only the seasons they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.repair import repoint
from paddock.plans.merged import identified_results
from paddock.plans.repairs import corrected_entries, resolved_merge_list
from paddock.session import save_rows
from paddock.sources.parts import PartedTable
from paddock.sources.store import TableStore
from paddock.sources.tables import Tables

RESULT_KEY = ["driver_id", "constructor_id", "race_id", "car_number"]
_COLUMNS = ["entry_id", "result_id", "driver_id", "constructor_id", "race_id", "season_year", "car_number", "quali_position", "start_position",
            "finish_position", "fused"]


def fuse_results(rows: DataFrame) -> DataFrame:
    """One row per result: rows with equal ``RESULT_KEY`` (NULLs being equal) are the same one.

    The row with the smallest ``result_id`` stays, or else the smallest ``entry_id``. Missing qualifying positions, and missing finishes of rows that no
    feed result backs, are taken from the others. ``moved`` says if any of the rows was.
    """
    first = F.struct(
        F.col("result_id").isNull().alias("without_result"), "result_id", F.col("entry_id").isNull().alias("without_entry"), "entry_id",
        "season_year", "quali_position", "start_position", "finish_position",
    )
    kept = rows.groupBy(*RESULT_KEY).agg(
        F.min(first).alias("first"), F.max("quali_position").alias("quali"), F.max("finish_position").alias("finish"),
        F.sum("fused").alias("fused"), F.max("moved").alias("moved"),
    )
    finish = F.when(F.col("first.result_id").isNull(), F.coalesce("first.finish_position", "finish")).otherwise(F.col("first.finish_position"))
    return kept.select(
        "first.entry_id", "first.result_id", *RESULT_KEY[:3], "first.season_year", "car_number", F.coalesce("first.quali_position", "quali").alias("quali_position"),
        "first.start_position", finish.alias("finish_position"), "fused", "moved",
    )


def repair_merged_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct typing faults, repoint duplicate drivers and fuse rows that turn out to be the same result.

    The merged results are stored by season. Repointing updates rows and fusing deletes some; only seasons with such rows are
    written again. Also writes the drivers without the duplicates.
    """
    t, store = Tables(spark, sf_dir), TableStore(spark)
    typed, fixed = t.manual_results.dropDuplicates(["entry_id"]), corrected_entries(t).drop("corrected")
    t.manual_results = typed.drop("car_number", "team_name").join(fixed, "entry_id")
    resolved = save_rows(resolved_merge_list(t).filter("dup != final"))
    listed = t.driver_merge_list.select(F.greatest("duplicate_driver_id", "survivor_driver_id").alias("driver_id"))
    results, referred = identified_results(t, t.feed_drivers.select("driver_id").unionByName(listed))

    table = PartedTable(store, "repaired_results", "season_year")
    table.write(results.withColumn("fused", F.lit(1).cast("bigint")).select(*_COLUMNS), list(table.versions()))
    repointed = repoint(table.read().withColumn("_old", F.col("driver_id")), "driver_id", resolved).withColumn("moved", F.col("_old") != F.col("driver_id"))
    repaired = save_rows(fuse_results(repointed))
    changed = table.parts_of(repaired.filter("moved OR fused > 1"))
    table.write(repaired.filter(F.coalesce(F.col("season_year").cast("string"), F.lit("none")).isin(changed)).select(*_COLUMNS), changed)
    store.write_table("repaired_drivers", referred["drivers"].join(resolved, F.col("driver_id") == F.col("dup"), "left_anti"))
    return table.read()
