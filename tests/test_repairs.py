import random

import pytest
from pyspark.sql import Row

from paddock.operators.repair import connected_components, keep_survivor, latest_links, resolve_chains
from paddock.plans import repairs
from tests.oracle import assert_same_rows, duck

NAMES = [
    "resolve_merge_chains", "standardize_driver_names", "merge_driver_entities", "repair_driver_duplicates",
    "consolidate_duplicate_entries", "keep_survivor_entries", "apply_manual_corrections",
]


@pytest.mark.parametrize("name", NAMES)
def test_repair_matches_sql(spark, odd_dir, name):
    fn = getattr(repairs, name)
    sql = getattr(repairs, name.upper() + "_SQL")
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir, sql))


def test_chains_and_cycles(spark):
    # made-up merge list: a chain 1->2->3, a cycle 7->8->7 with 6 leading into it, a self pair, a relisted duplicate
    rows = [(1, 2, 1), (2, 3, 1), (7, 8, 1), (8, 7, 1), (6, 7, 1), (5, 5, 1), (4, 9, 1), (4, 10, 2)]
    df = spark.createDataFrame(rows, "duplicate_driver_id long, survivor_driver_id long, noted_at int")
    got = {r.dup: (r.final, r.hops, r.on_cycle) for r in resolve_chains(latest_links(df)).collect()}
    assert got == {1: (3, 2, False), 2: (3, 1, False), 7: (7, None, True), 8: (8, None, True),
                   6: (6, None, True), 4: (10, 1, False)}


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11), (3, 1), (20, 20)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}


def test_survivor_fills_gaps(spark):
    # one entry typed twice: qualifying on one line, the finish on the other
    df = spark.createDataFrame([Row(k=1, id=5, q=None, f=3), Row(k=1, id=4, q=2, f=None)], "k int, id int, q int, f int")
    [r] = keep_survivor(df, ["k"], ["id"], ["q", "f"]).collect()
    assert (r.id, r.q, r.f) == (4, 2, 3)


def test_repair_laws(spark, odd_dir):
    out = repairs.repair_driver_duplicates(spark, odd_dir)
    n = duck(odd_dir, "SELECT count(DISTINCT result_id) AS n FROM feed_results").n[0]
    assert out.agg({"entries": "sum"}).first()[0] == n
    res = repairs.resolve_merge_chains(spark, odd_dir)
    fused = res.filter("final_survivor_id <> duplicate_driver_id").select("duplicate_driver_id")
    assert out.join(fused, out.driver_id == fused.duplicate_driver_id, "left_semi").count() == 0


def test_connected_components_of_a_long_path(spark):
    nodes = list(range(1000))
    random.Random(5).shuffle(nodes)
    path = spark.createDataFrame([*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(path).collect()}
    assert got == dict.fromkeys(range(1000), 0) | {2000: 2000, 2001: 2000}
