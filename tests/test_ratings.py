import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.plans import ratings, repairs
from tests.oracle import assert_same_rows, duck, planned


def exact_ratings(votes):
    """The rating's own equation, with the votes of those who gave none spread to all, as a dense linear system."""
    drivers = sorted({d for v in votes for d in v[:2]})
    place, n = {d: i for i, d in enumerate(drivers)}, len(drivers)
    given = np.zeros((n, n))
    for giver, receiver, number in votes:
        given[place[receiver], place[giver]] += number
    total = given.sum(0)
    shares = np.where(total > 0, given / np.maximum(total, 1), 1 / n)
    return dict(zip(drivers, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))))


def test_ratings_solve_their_equation(spark, odd_dir):
    got = {r.driver_id: r for r in ratings.driver_strength_ratings(spark, odd_dir).collect()}
    merged = {r.duplicate_driver_id: r.final_survivor_id for r in repairs.resolve_merge_chains(spark, odd_dir).collect()}
    rows = duck(odd_dir, "SELECT DISTINCT ON (result_id) race_id, constructor_id, driver_id, position_order FROM feed_results ORDER BY result_id, loaded_at DESC")
    place = {}
    for race, team, driver, order in rows.itertuples(index=False):
        key = race, team, merged.get(driver, driver)
        place[key] = min(order, place.get(key, order))
    cars = {}
    for (race, team, driver), order in place.items():
        cars.setdefault((race, team), []).append((order, driver))
    votes = [(b, a, 1) for own in cars.values() for p, a in own for q, b in own if p < q]
    expected = exact_ratings(votes)
    assert got.keys() == expected.keys() and sum(r.rating for r in got.values()) == pytest.approx(1)
    assert all(got[d].rating == pytest.approx(x, rel=1e-4) for d, x in expected.items())
    assert sum(r.votes_given for r in got.values()) == sum(r.votes_received for r in got.values()) == len(votes)


def test_no_votes_no_ratings(spark):
    assert ratings.vote_ratings(spark.createDataFrame([], "giver bigint, receiver bigint, votes bigint")).count() == 0


def test_champions_match_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_same_rows(ratings.champions_by_points_scale(spark, folder), duck(folder, ratings.CHAMPIONS_BY_POINTS_SCALE_SQL))


def test_sums_by_scale_are_not_shuffled(spark):
    counts = spark.createDataFrame([(2000, 1, 1, 3), (2000, 1, 2, 1), (2000, 2, 2, 2)], "year int, driver_id bigint, position int, count bigint")
    scales = spark.createDataFrame([(1990, [(1, 9.0), (2, 6.0)]), (1991, [(1, 10.0)])], "scale_id int, scale array<struct<position: int, scale_points: double>>")
    sums = ratings.sums_by_scale(counts.repartition("year", "driver_id"), F.broadcast(scales))
    assert planned(sums).count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in sums.collect()} == {(2000, 1, 1990, 33.0), (2000, 2, 1990, 12.0), (2000, 1, 1991, 30.0)}
