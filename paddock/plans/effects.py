"""How much of a finishing order is owed to the driver and how much to the car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.repair import repoint
from paddock.plans.feed import current_results
from paddock.plans.repairs import resolved_merge_list
from paddock.session import save_rows
from paddock.sources.tables import Tables

#: A car is what a constructor raced in one year.
CAR = ["constructor_id", "year"]


def finish_scores(results: DataFrame) -> DataFrame:
    """``results`` of races with at least two rows, each with the share of its race's other rows that finished behind it as ``score``."""
    race = Window.partitionBy("race_id")  # a race's field is small
    behind = F.rank().over(race.orderBy(F.col("position_order").desc())) - 1
    return results.withColumns({"_field": F.count("*").over(race), "_behind": behind}).filter("_field > 1").withColumn("score", F.col("_behind") / (F.col("_field") - 1)).drop("_field", "_behind")


def _per_car(pairs: DataFrame, amount) -> DataFrame:
    """The effect of each car that has ``amount`` left to explain; the 1 is the penalty on its square."""
    return pairs.groupBy(*CAR).agg((F.sum(amount) / (F.sum("n") + 1)).alias("effect"), F.sum("n").alias("entries"))


def driver_and_car_scores(scores: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """One row per driver and per car with its number of entries and expected score, from ``driver_id, constructor_id, year, score``.

    With m the mean score, driver effects d and car effects c minimise the sum of (score - m - d - c)^2 plus the squares of all effects.
    Given d, each c follows directly, which leaves a linear system A d = b. It is solved by conjugate gradients, where each step passes
    values from drivers to their cars and back over the table of (driver, car) pairs. The penalty keeps A's eigenvalues at 1 or more, so no effect is
    off by more than the length of what is left of b, which ends the search once it is at most ``tolerance``.
    """
    pairs = save_rows(scores.groupBy("driver_id", *CAR).agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    above = F.col("total") - mean * F.col("n")

    def through_cars(cars: DataFrame) -> DataFrame:
        """Per driver, the sum of the car effects over the own entries."""
        return pairs.join(cars.select(*CAR, "effect"), CAR).groupBy("driver_id").agg(F.sum(F.col("n") * F.col("effect")).alias("by_cars"))

    own = pairs.groupBy("driver_id").agg(F.sum("n").alias("entries"), F.sum(above).alias("above"))
    left = own.join(through_cars(_per_car(pairs, above)), "driver_id").withColumn("left", F.col("above") - F.col("by_cars"))
    scaled = F.col("left") / (F.col("entries") + 1)
    state = save_rows(left.select("driver_id", "entries", F.lit(0.0).alias("d"), "left", scaled.alias("step")))
    while True:
        moved = _per_car(pairs.join(state.select("driver_id", "step"), "driver_id"), F.col("n") * F.col("step"))
        state = state.join(through_cars(moved), "driver_id").withColumn("pull", (F.col("entries") + 1) * F.col("step") - F.col("by_cars")).drop("by_cars")
        state = save_rows(state)
        weight = F.col("entries") + 1
        rest, along, now, cross, square = state.agg(
            F.sum(F.col("left") * F.col("left")), F.sum(F.col("step") * F.col("pull")), F.sum(F.col("left") * F.col("left") / weight),
            F.sum(F.col("left") * F.col("pull") / weight), F.sum(F.col("pull") * F.col("pull") / weight),
        ).first()
        if not rest or rest <= tolerance**2:
            break
        length = now / along
        following = max(now - 2 * length * cross + length**2 * square, 0.0) / now
        state = state.select("driver_id", "entries", (F.col("d") + length * F.col("step")).alias("d"), (F.col("left") - length * F.col("pull")).alias("left"), "step")
        state = state.withColumn("step", scaled + following * F.col("step"))

    cars = _per_car(pairs.join(state.select("driver_id", "d"), "driver_id"), above - F.col("n") * F.col("d"))
    none = F.lit(None).cast("bigint")
    return state.select(
        F.lit("driver").alias("kind"), "driver_id", none.alias("constructor_id"), none.cast("int").alias("year"), "entries", (mean + F.col("d")).alias("expected_score"),
    ).unionByName(cars.select(F.lit("car").alias("kind"), none.alias("driver_id"), *CAR, "entries", (mean + F.col("effect")).alias("expected_score")))


def driver_and_car_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The score to expect of every driver in an average car, and of every team's car of a year with an average driver."""
    t = Tables(spark, sf_dir)
    results = current_results(t).select("race_id", "driver_id", "constructor_id", "position_order").join(t.feed_races.select("race_id", "year"), "race_id")
    return driver_and_car_scores(finish_scores(repoint(results, "driver_id", resolved_merge_list(t))))
