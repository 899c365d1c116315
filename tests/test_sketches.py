import math

from pyspark.sql import functions as F

from paddock.operators.sketches import heavy_hitters
from paddock.plans import sketches
from tests.oracle import duck


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    got = {r.year: r for r in sketches.approx_drivers_per_season(spark, mid_dir).collect()}
    exp = duck(mid_dir, """SELECT ra.year, count(DISTINCT driver_id) AS d, count(DISTINCT constructor_id) AS c
                           FROM feed_results r JOIN feed_races ra ON r.race_id = ra.race_id GROUP BY 1""")
    assert set(got) == set(exp.year)
    for y, d, c in zip(exp.year, exp.d, exp.c):
        assert abs(got[y].drivers - d) <= 0.05 * d and abs(got[y].constructors - c) <= 0.05 * c


def test_quantiles_within_rank_error(spark, mid_dir):
    got = {r.circuit_id: r for r in sketches.approx_race_time_quantiles(spark, mid_dir).collect()}
    vals = duck(mid_dir, """SELECT ra.circuit_id, r.milliseconds FROM
        (SELECT * FROM feed_results QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC) = 1) r
        JOIN feed_races ra ON r.race_id = ra.race_id WHERE r.milliseconds IS NOT NULL""")
    for cid, grp in vals.groupby("circuit_id"):
        xs = sorted(grp.milliseconds)
        n = len(xs)
        assert got[cid].rows == n
        for q, v in [(0.5, got[cid].p50_ms), (0.9, got[cid].p90_ms)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_bounds(spark, mid_dir):
    share = 0.01
    got = {r.constructor_id: r.est_rows for r in sketches.top_constructors_heavy_hitters(spark, mid_dir, share).collect()}
    exp = duck(mid_dir, "SELECT constructor_id, count(*) AS c, sum(count(*)) OVER () AS n FROM feed_results GROUP BY 1")
    n = int(exp.n[0])
    true = dict(zip(exp.constructor_id, exp.c))
    for k, c in true.items():
        if c > share * n:
            assert k in got
        if c < (share - 0.001) * n:
            assert k not in got
    for k, e in got.items():
        assert true[k] - 0.001 * n <= e <= true[k]


def test_heavy_hitters_with_many_items_and_a_hot_one(spark):
    # one item holds a third of the rows among many rare ones
    df = spark.range(0, 300000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).alias("k")
    )
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", 0.01).collect()}
    assert set(got) == {7} and 100000 - 300 <= got[7] <= 100000
