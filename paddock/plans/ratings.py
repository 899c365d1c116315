"""Comparisons across seasons: driver strength by chains of teammates, and champions under every season's points scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.repair import latest_links, repoint, resolve_chains
from paddock.plans.feed import current_results
from paddock.session import save_rows
from paddock.sources.tables import Tables

#: The share of a rating that comes from votes; the rest is equal for all.
DAMPING = 0.85
#: Steps of the rating that one job makes before it stores them.
STEPS_PER_JOB = 8


def teammate_votes(results: DataFrame) -> DataFrame:
    """``giver, receiver, votes``: per race and team, every driver votes for each teammate who finished ahead."""
    best = results.groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("place"))
    ahead = best.select("race_id", "constructor_id", F.col("driver_id").alias("receiver"), F.col("place").alias("_ahead"))
    pairs = best.join(ahead, ["race_id", "constructor_id"]).filter("_ahead < place")  # the cars of one team in one race
    return pairs.groupBy(F.col("driver_id").alias("giver"), "receiver").agg(F.count("*").alias("votes"))


def vote_ratings(votes: DataFrame, tolerance: float = 4e-5) -> DataFrame:
    """``driver_id, votes_given, votes_received, rating`` of everyone in ``votes``. Ratings sum to 1.

    A driver hands a fixed share of the own rating on to those voted for, by votes; who gave no vote hands it to all alike.
    That makes ratings proportional to the solution of x = 1 + DAMPING * (votes' shares of x), which is computed by inserting x again
    and again. No term is negative, so once a step changes no x by more than ``tolerance``, every x is within
    that part of its exact value; dividing by the sum at most doubles it.
    """
    ends = votes.select(F.inline(F.array(
        F.struct(F.col("giver").alias("driver_id"), F.col("votes").alias("given"), F.lit(0).cast("bigint").alias("received")),
        F.struct(F.col("receiver").alias("driver_id"), F.lit(0).cast("bigint").alias("given"), F.col("votes").alias("received")),
    )))
    drivers = save_rows(ends.groupBy("driver_id").agg(F.sum("given").alias("votes_given"), F.sum("received").alias("votes_received")))
    totals = drivers.select(F.col("driver_id").alias("giver"), "votes_given")
    shares = save_rows(votes.join(totals, "giver").select("giver", "receiver", (DAMPING * F.col("votes") / F.col("votes_given")).alias("share")))
    alone = drivers.select("driver_id", F.lit(1.0).alias("x"))

    def step(state: DataFrame) -> DataFrame:
        passed = shares.join(state.withColumnRenamed("driver_id", "giver"), "giver").select(F.col("receiver").alias("driver_id"), (F.col("x") * F.col("share")).alias("x"))
        return alone.unionByName(passed).groupBy("driver_id").agg(F.sum("x").alias("x"))

    state, change = alone, 1.0
    while change > tolerance:
        for _ in range(STEPS_PER_JOB):
            state = step(state)
        state = save_rows(state)
        after = save_rows(step(state))
        change = state.withColumnRenamed("x", "_x").join(after, "driver_id").agg(F.max(F.abs(F.col("x") - F.col("_x")))).first()[0] or 0.0
        state = after
    total = state.agg(F.sum("x")).first()[0] or 1.0
    return drivers.join(state, "driver_id").select("driver_id", "votes_given", "votes_received", (F.col("x") / total).alias("rating"))


def driver_strength_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All drivers of all eras on one scale, by who finished ahead of whom in the same team's cars."""
    t = Tables(spark, sf_dir)
    results = repoint(current_results(t).select("race_id", "constructor_id", "driver_id", "position_order"), "driver_id", resolve_chains(latest_links(t.driver_merge_list)))
    return vote_ratings(save_rows(teammate_votes(results)))


def sums_by_scale(seasons: DataFrame, scales: DataFrame) -> DataFrame:
    """``year, driver_id, scale_id, points``: every driver's season under every scale.

    ``seasons`` counts results (``year, driver_id, position, count``) and is partitioned by year and driver; the sums stay where they are.
    """
    return seasons.join(scales.select("scale_id", F.inline("scale")), "position").groupBy("year", "driver_id", "scale_id").agg(
        F.round(F.sum(F.col("count") * F.col("scale_points")), 2).alias("points")
    )


def champions_by_points_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who would have won each season under the points scale of every season.

    Results are first counted per driver, season and position, so only these counts meet the scales. Equal scales are
    applied once. A driver's season stays in one partition while it is scored: only the highest sums leave it.
    """
    t = Tables(spark, sf_dir)
    rows = save_rows(current_results(t).join(t.feed_races.select("race_id", "year"), "race_id").groupBy("year", "driver_id", "position", "points").count())
    awarded = rows.filter("position IS NOT NULL").groupBy("year", "position", "points").agg(F.sum("count").alias("n"))
    usual = F.max(F.struct("n", "points"))["points"].alias("scale_points")
    awards = awarded.groupBy(F.col("year").alias("scale_year"), "position").agg(usual).filter("scale_points <> 0")
    scales = awards.groupBy("scale_year").agg(F.sort_array(F.collect_list(F.struct("position", "scale_points"))).alias("scale"))
    scales = save_rows(scales.groupBy("scale").agg(F.min("scale_year").alias("scale_id"), F.collect_list("scale_year").alias("scale_years")))

    seasons = rows.repartition("year", "driver_id")
    sums = sums_by_scale(seasons, scales)
    most = save_rows(sums.groupBy("year", "scale_id").agg(F.max("points").alias("points")).filter("points > 0"))
    champions = save_rows(sums.join(most, ["year", "scale_id", "points"]))
    real = seasons.groupBy("year", "driver_id").agg(F.round(F.sum(F.col("points") * F.col("count")), 2).alias("_real"))
    best = save_rows(real.groupBy("year").agg(F.max("_real").alias("_best")))
    real = real.join(best, "year").select("year", "driver_id", (F.col("_real") == F.col("_best")).alias("actual_champion"))
    named = champions.join(scales.select("scale_id", F.explode("scale_years").alias("scale_year")), "scale_id")
    return named.join(real, ["year", "driver_id"]).select("year", "scale_year", "driver_id", "points", "actual_champion")


CHAMPIONS_BY_POINTS_SCALE_SQL = """
WITH r AS (SELECT year, driver_id, position, points FROM
             (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1) JOIN feed_races USING (race_id)),
s AS (SELECT year AS scale_year, position, points AS pts FROM r WHERE position IS NOT NULL GROUP BY year, position, points
      QUALIFY row_number() OVER (PARTITION BY year, position ORDER BY count(*) DESC, points DESC) = 1),
p AS (SELECT r.year, scale_year, driver_id, round(sum(pts), 2) AS points FROM r JOIN s USING (position) GROUP BY ALL),
a AS (SELECT year, driver_id, round(sum(points), 2) AS p, rank() OVER (PARTITION BY year ORDER BY round(sum(points), 2) DESC) = 1 AS actual FROM r GROUP BY year, driver_id)
SELECT p.year, scale_year, p.driver_id, p.points, actual AS actual_champion FROM p JOIN a ON p.year = a.year AND p.driver_id = a.driver_id
WHERE p.points > 0 QUALIFY rank() OVER (PARTITION BY p.year, scale_year ORDER BY p.points DESC) = 1
"""
