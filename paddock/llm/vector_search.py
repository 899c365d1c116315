"""Exact nearest vectors by inner product: tiles of queries and candidates, partial selection, merged top lists."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import save_rows, ship_library

TILE_CANDIDATES, TILE_QUERIES = 8192, 2048
#: Lists that one merge step joins.
FAN_IN = 32


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros, which add nothing to a product."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point while every sum stays below 2**53."""
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(candidates.astype(float)).max(initial=0)) * width
    if largest < 1 << 53:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    if largest < 1 << 63:
        return queries @ candidates.T
    limits = np.iinfo(np.int64)
    return np.clip(queries.astype(object) @ candidates.astype(object).T, limits.min, limits.max).astype(np.int64)


def merge_lists(lists: DataFrame, k: int, by: list[str | Column]) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id", "candidate")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row of ``vec_id, embedding`` where ``is_query`` holds.

    Components count as ``floor(scale * x)``; ties go to the smaller ``vec_id``. Rows without an id, and vectors that are NULL
    or hold NULL or non-finite components, take no part. Products beyond 64 bits count as the largest or smallest integer.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("bigint"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = save_rows(usable.select("vec_id", whole.alias("vector"), is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(n / TILE_CANDIDATES)), max(1, math.ceil(n_queries / TILE_QUERIES))
    place = F.xxhash64("row")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    own = [F.col(c).alias(c) for c in ("row", "vec_id", "vector")]  # cogroup needs columns of its own on either side
    candidates = rows.select(*own, F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    queries = rows.filter("is_query").select("row", "vec_id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))

    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        columns: dict[str, list] = {name: [] for name in fields.names}
        if len(queries) and len(candidates):
            candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            rows, ids = candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
            scores = products(matrix(queries["vector"]), matrix(candidates["vector"]))
            for query, query_id, own in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), scores):
                others = np.flatnonzero(rows != query)
                found = others
                if len(others) > k:
                    least = np.partition(own[others], len(others) - k)[len(others) - k]
                    above = others[own[others] > least]
                    found = np.concatenate([above, others[own[others] == least][: k - len(above)]])
                for name, values in (("vec_id", ids[found]), ("candidate", rows[found]), ("score", own[found])):
                    columns[name].extend(values.tolist())
                columns["query"].extend([query] * len(found))
                columns["query_id"].extend([query_id] * len(found))
            columns["tile"] = [candidates["shard"][0].as_py()] * len(columns["query"])
        return pa.table(columns, schema=fields)

    fields = pa.schema([(name, pa.int64()) for name in ("query", "query_id", "vec_id", "candidate", "score", "tile")])
    ship_library(spark)
    lists = queries.groupBy("block", "shard").cogroup(candidates.groupBy("block", "shard")).applyInArrow(best, ", ".join(f"{f.name} bigint" for f in fields))
    while shards > FAN_IN:
        lists = merge_lists(lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN)), k, ["query", "tile"]).drop("rank")
        shards = math.ceil(shards / FAN_IN)
    return merge_lists(lists, k, ["query"]).select("query_id", "rank", "vec_id", "score")
