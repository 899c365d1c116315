import hashlib
import random

import pytest

from paddock.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string"


def plain_nodes(conversations):
    """Every node of ``{conv_id: [(role, text)]}`` by listing all openings."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = []
    for node, inside in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        children = sum(len(n) == len(node) + 1 for n in under)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(inside), len(node), parent, len(inside), children, len(leaves), saved, digest))
    return sorted(out, key=str)


def made_conversations(seed, n):
    """Made-up turns over a few texts, so that many openings and whole conversations are shared."""
    pick = random.Random(seed)
    turns = [("user", "hi"), ("user", "é"), ("assistant", ""), ("", "hi")]
    out = {c: [pick.choice(turns) for _ in range(pick.choice([0, 1, 2, 3, 7]))] for c in pick.sample(range(-50, 500), n)}
    return out | {c + 1000: out[c] for c in list(out)[: n // 3]} | {c: [turns[0]] * 4 for c in range(2000, 2000 + n // 2)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_nodes_equal_a_plain_listing(spark, partitions):
    conversations = made_conversations(partitions, 60)
    rows = [(c, 10 * k, r or None, t or None, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id bigint, text string")
        got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, got), key=str) == plain_nodes(conversations)


@pytest.mark.parametrize("block", [2, 3, 10])
def test_small_blocks_and_several_parts_give_the_same_trie(block):
    conversations = made_conversations(block, 40)
    path = lambda turns: b"".join(hashlib.md5(repr(t).encode()).digest() for t in turns)
    items = sorted((path(turns), c, [len(t.encode()) for _, t in turns]) for c, turns in conversations.items())
    cut = len(items) // 3
    rows, ways = [], []
    for part in (items[:cut], items[cut : 2 * cut], items[2 * cut :]):
        paths = (trie.Path(p, sizes, [(len(sizes), trie.Totals(1, c, ends=[str(c)]))]) for p, c, sizes in part)
        for done, opened in trie.join_paths(paths, whole=False, block=block):
            rows += done
            ways += opened
    for done, opened in trie.join_paths(iter(ways), whole=True, block=block):
        assert not opened
        rows += done
    parents = {r[-2]: r[0] for r in rows if r[-2]}
    found = [(*r[:2], parents[r[-1]] if r[-1] else r[2], *r[3:8]) for r in rows]
    assert sorted(found, key=str) == plain_nodes(conversations)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a", ""), (1, 2, "user", "b", ""), (1, None, "user", "a", ""), (1, 2, "user", "b", ""), (2, 0, None, None, "")]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 1, 1)]
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
