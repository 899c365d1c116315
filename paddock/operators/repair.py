"""Duplicate repair: chain resolution, connected components, survivors, consolidation.

Iterative algorithms here (pointer doubling, label propagation) run a
bounded number of distributed rounds; each round's state is checkpointed to
the shared checkpoint folder so the plan does not grow with the rounds and a
lost executor only costs the current round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import cut_lineage, save_rows


def latest_links(
    pairs: DataFrame, dup: str = "duplicate_driver_id", surv: str = "survivor_driver_id", noted: str = "noted_at"
) -> DataFrame:
    """One survivor per duplicate: self-pairs dropped, latest note wins, ties to the smallest survivor."""
    w = Window.partitionBy(dup).orderBy(F.col(noted).desc(), F.col(surv).asc())
    return (
        pairs.filter(F.col(dup) != F.col(surv))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(F.col(dup).alias("dup"), F.col(surv).alias("surv"))
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follows survivor links (dup -> surv) to the final survivor, by pointer doubling.

    Returns dup, final, hops, on_cycle.  After round k every chain of up to
    2**k links is resolved, so ceil(log2(n)) + 1 rounds settle every chain
    over n duplicates; a duplicate still pointing at a duplicate after that
    lies on, or leads into, a cycle: it keeps itself and hops is NULL.
    """
    state = cut_lineage(links.select(F.col("dup"), F.col("surv").alias("cur"), F.lit(1).alias("hops")))
    dups = cut_lineage(links.select(F.col("dup").alias("_d")).distinct())
    n = dups.count()
    rounds = math.ceil(math.log2(max(n, 1))) + 1
    for _ in range(rounds):
        nxt = state.alias("b").select(F.col("dup").alias("_bd"), F.col("cur").alias("_bc"), F.col("hops").alias("_bh"))
        state = cut_lineage(
            state.join(nxt, F.col("cur") == F.col("_bd"), "left").select(
                "dup",
                F.coalesce(F.col("_bc"), F.col("cur")).alias("cur"),
                (F.col("hops") + F.coalesce(F.col("_bh"), F.lit(0))).alias("hops"),
            )
        )
        if state.join(dups, F.col("cur") == F.col("_d"), "left_semi").isEmpty():
            break
    flagged = state.join(dups.withColumn("_cyc", F.lit(True)), F.col("cur") == F.col("_d"), "left")
    cyc = F.col("_cyc").isNotNull()
    return flagged.select(
        "dup",
        F.when(cyc, F.col("dup")).otherwise(F.col("cur")).alias("final"),
        F.when(cyc, F.lit(None)).otherwise(F.col("hops")).cast("int").alias("hops"),
        cyc.alias("on_cycle"),
    )


def repoint(df: DataFrame, col: str, resolved: DataFrame, out: str | None = None) -> DataFrame:
    """Replaces ``col`` by its final survivor where one exists (cycles keep themselves)."""
    m = resolved.select(F.col("dup").alias("_dup"), F.col("final").alias("_final"))
    j = df.join(m, F.col(col) == F.col("_dup"), "left")
    return j.withColumn(out or col, F.coalesce(F.col("_final"), F.col(col))).drop("_dup", "_final")


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """node, component (smallest node id in it), for every node with a link to another node.

    Large-star and small-star steps alternate until every component is a star around its smallest node.  A large-star step links each node's
    larger neighbours to the smallest node around it, a small-star step does so for its smaller neighbours and itself.
    Both keep components as they are; chains shorten by a constant factor per round, so long ones need few rounds.  All work is keyed by node, never by component.
    """
    links = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).filter(F.col("u") != F.col("v"))
    links = save_rows(links.distinct())
    while not _only_stars(links):
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # the larger neighbours of u are the links' upper ends, found under their lower end
        large = links.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = save_rows(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _only_stars(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or neighbours on both sides."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("smaller"), F.max("down").alias("larger"))
    return not nodes.agg(F.max((F.col("smaller") + F.col("larger") > 1) & (F.col("smaller") > 0))).first()[0]


def consolidate(
    df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str], count_col: str = "entries",
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Collapses rows sharing ``keys`` (NULLs equal) into one: the largest non-NULL value of each measure.

    A measure that is NULL in every row of a group stays NULL unless ``defaults`` names a value for it.
    """
    defaults = defaults or {}

    def best(m: str) -> Column:
        mx = F.max(m)
        return (F.coalesce(mx, F.lit(defaults[m])) if m in defaults else mx).alias(m)

    return df.groupBy(*keys).agg(*[best(m) for m in measures], F.count(F.lit(1)).alias(count_col))


def keep_survivor(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], fill: Sequence[str]
) -> DataFrame:
    """Keeps the first row per key; each of its NULL ``fill`` columns takes the first non-NULL value in order."""
    w_order = Window.partitionBy(*keys).orderBy(*order_by)
    w_all = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        df.withColumns({c: F.first(c, ignorenulls=True).over(w_all) for c in fill})
        .withColumn("_rn", F.row_number().over(w_order))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def standardize(df: DataFrame, col: str, aliases: DataFrame, variant: str = "variant", canonical: str = "canonical") -> DataFrame:
    """Rewrites spellings listed in ``aliases`` to their canonical form, matching by name key.

    Names without an alias stay as written.  A variant listed with two
    canonical spellings raises inside the plan instead of picking one.
    """
    from paddock.functions import name_key

    a = aliases.groupBy(name_key(variant).alias("_vk")).agg(
        F.count_distinct(canonical).alias("_n"), F.min(canonical).alias("_to")
    )
    a = a.withColumn("_to", F.when(F.col("_n") == 1, F.col("_to")).otherwise(F.raise_error(F.lit("alias with two canonical spellings"))))
    j = df.join(a.drop("_n"), name_key(col) == F.col("_vk"), "left")
    return j.withColumn(col, F.coalesce(F.col("_to"), F.col(col))).drop("_vk", "_to")
