import numpy as np
import pytest

from paddock.plans import effects, repairs
from tests.oracle import duck


def exact_scores(rows):
    """The penalised least squares solved as one dense system. ``rows``: driver, car, score."""
    drivers, cars = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    place = {k: i for i, k in enumerate([*drivers, *cars])}
    design = np.zeros((len(rows), len(place)))
    for i, (driver, car, _) in enumerate(rows):
        design[i, place[driver]] = design[i, place[car]] = 1
    scores = np.array([r[2] for r in rows])
    solved = np.linalg.solve(design.T @ design + np.eye(len(place)), design.T @ (scores - scores.mean()))
    return {k: scores.mean() + solved[i] for k, i in place.items()}


def test_effects_solve_their_equations(spark, odd_dir):
    merged = {r.duplicate_driver_id: r.final_survivor_id for r in repairs.resolve_merge_chains(spark, odd_dir).collect()}
    rows = duck(odd_dir, """
        SELECT driver_id, constructor_id, year, (rank() OVER (PARTITION BY race_id ORDER BY position_order DESC) - 1) / (count(*) OVER (PARTITION BY race_id) - 1) AS score
        FROM (SELECT DISTINCT ON (result_id) * FROM feed_results ORDER BY result_id, loaded_at DESC) JOIN feed_races USING (race_id)
        QUALIFY count(*) OVER (PARTITION BY race_id) > 1""")
    expected = exact_scores([((merged.get(d, d),), (c, y), s) for d, c, y, s in rows.itertuples(index=False)])
    got = {(r.driver_id,) if r.kind == "driver" else (r.constructor_id, r.year): r for r in effects.driver_and_car_effects(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(r.expected_score == pytest.approx(expected[k], rel=1e-3) for k, r in got.items())
    assert sum(r.entries for r in got.values()) == 2 * len(rows)


def test_ties_and_lonely_rows(spark):
    races = spark.createDataFrame([(1, 1), (1, 1), (1, 3), (2, 1)], "race_id bigint, position_order int")
    assert sorted(r.score for r in effects.finish_scores(races).collect()) == [0.0, 0.5, 0.5]


def test_no_results_no_effects(spark):
    assert effects.driver_and_car_scores(spark.createDataFrame([], "driver_id bigint, constructor_id bigint, year int, score double")).count() == 0
