"""Approximate season and circuit statistics: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.sketches import heavy_hitters
from paddock.plans.feed import current_results
from paddock.sources.tables import Tables

# log2 of the HLL sketch's bucket count: about 0.8% relative error on large counts, so 5% is six standard errors.  The DataSketches
# HLL keeps small cardinalities as an exact list of hashed coupons, so tiny seasons (a dozen
# constructors) are counted exactly, where one register collision of a plain HLL would cost 8%.
HLL_LG_K = 14
# rank accuracy of the quantile sketch: rank error at most rows / QUANTILE_ACCURACY
QUANTILE_ACCURACY = 10000


def approx_drivers_per_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct drivers and constructors entered per season, over all stored rows with a known race."""
    t = Tables(spark, sf_dir)
    rows = t.feed_results.select("race_id", "driver_id", "constructor_id").join(t.feed_races.select("race_id", "year"), "race_id")
    return rows.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", HLL_LG_K)).alias("drivers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("constructor_id", HLL_LG_K)).alias("constructors"),
    )


def approx_race_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per circuit: exact row count and approximate median and 90th percentile of race time."""
    t = Tables(spark, sf_dir)
    rows = (
        current_results(t).select("race_id", "milliseconds")
        .filter(F.col("milliseconds").isNotNull())
        .join(t.feed_races.select("race_id", "circuit_id"), "race_id")
    )
    q = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "circuit_id", "rows", F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p90_ms")
    )


def top_constructors_heavy_hitters(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Constructors fielding more than ``share`` of all stored entries."""
    return heavy_hitters(Tables(spark, sf_dir).feed_results, "constructor_id", share)
