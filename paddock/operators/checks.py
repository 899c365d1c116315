"""Integrity rules evaluated as queries that return the violating rows.

Parquet tables carry no enforced constraints, so each rule a database would
check on write (primary key, unique, not NULL, foreign key, domain) is a plan
that finds its violations.  All of them are aggregations or anti joins, so
they partition by the keys they test and run at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators.relational import spread


def key_violations(df: DataFrame, cols: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Key values held by more than one row (NULLs equal), with the number of rows holding them."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def primary_key_violations(df: DataFrame, key: str, count_col: str = "row_count") -> DataFrame:
    """Repeated key values, plus one row for NULL keys (key NULL) with their count."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return g.filter((F.col(count_col) > 1) | F.col(key).isNull())


def null_violations(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """One row (record_id, column_name) per required column that is NULL."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.select(F.col(id_col).alias("record_id"), F.explode(flags).alias("column_name"))
        .filter(F.col("column_name").isNotNull())
    )


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key is absent from the parent key; NULL references pass.

    The parent keys stay as they are: repeated ones change nothing here, and without a grouping below the join, adaptive
    execution can split the rows of a hot key over several tasks.
    """
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def reference_values(references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(fk_column, fk_value): every value that each foreign key may take, for (foreign key, parent, parent key) triples."""
    return reduce(
        DataFrame.unionByName,
        [parent.select(F.lit(fk).alias("fk_column"), F.col(pk).alias("fk_value")) for fk, parent, pk in references],
    )


def held_references(child: DataFrame, key: str, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(key, fk_column, fk_value) per non-NULL reference of ``child``."""
    pairs = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).alias("fk_value")) for fk, _, _ in references])
    return child.select(key, F.inline(pairs)).filter(F.col("fk_value").isNotNull())


def orphan_references(child: DataFrame, key: str, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(key, fk_column, fk_value) per unknown non-NULL reference: ``orphan_rows`` for several keys in one pass over ``child``."""
    held = held_references(child, key, references)
    return held.join(reference_values(references), ["fk_column", "fk_value"], "left_anti").select(key, "fk_column", "fk_value")


def stored_orphan_references(child: DataFrame, key: str, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``orphan_references`` of a stored table, which is read twice: each value is looked up once, then the unknown ones, mostly few, meet the rows."""
    held = held_references(child, key, references)
    unknown = held.select("fk_column", "fk_value").distinct().join(reference_values(references), ["fk_column", "fk_value"], "left_anti")
    # after a shuffle of its own their size is known, so that few of them are broadcast and the rows need no sorting
    return held.join(unknown.hint("rebalance"), ["fk_column", "fk_value"], "left_semi").select(key, "fk_column", "fk_value")


def domain_violations(
    df: DataFrame,
    id_col: str,
    max_length: int | None = None,
    text_cols: Sequence[str] = (),
    low: int | None = None,
    high: int | None = None,
    range_cols: Sequence[str] = (),
) -> DataFrame:
    """One row (record_id, column_name, value) per value over ``max_length`` code points or outside [low, high].

    NULL values pass both rules.
    """
    checks: list[Column] = []
    for c in text_cols:
        bad = F.length(F.col(c)) > max_length
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))))
    for c in range_cols:
        bad = (F.col(c) < low) | (F.col(c) > high)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))))
    return (
        df.select(F.col(id_col).alias("record_id"), F.explode(F.array(*checks)).alias("v"))
        .filter(F.col("v").isNotNull())
        .select("record_id", "v.column_name", "v.value")
    )


def candidate_key_report(df: DataFrame, candidates: dict[str, Sequence[str]]) -> DataFrame:
    """Per candidate key: violating groups and the rows in them, counted in a single pass.

    Every row stands once for each candidate key, with the key's columns only; the candidate's name tells a NULL key
    value from a column that the key lacks.
    """
    cols = sorted({c for cs in candidates.values() for c in cs})
    each = df.select(*cols, F.explode(F.array(*[F.lit(n) for n in candidates])).alias("candidate"))
    keys = each.select("candidate", *[F.when(F.col("candidate").isin([n for n, cs in candidates.items() if c in cs]), F.col(c)).alias(c) for c in cols])
    per = (
        spread(keys, "candidate", *cols, copies=3).groupBy("candidate", *cols).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("candidate")
        .agg(F.count(F.lit(1)).alias("violating_groups"), F.sum("n").alias("violating_rows"))
    )
    names = df.sparkSession.createDataFrame([(n,) for n in candidates], "candidate string")
    return names.join(per, "candidate", "left").select(
        "candidate",
        F.coalesce("violating_groups", F.lit(0)).cast("bigint").alias("violating_groups"),
        F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, longest text, NULL count and whether NULLs occur, in one aggregation."""
    aggs = []
    for f in df.schema.fields:
        is_text = isinstance(f.dataType, T.StringType)
        longest = F.max(F.length(F.col(f.name))) if is_text else F.lit(None).cast("int")
        aggs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                longest.cast("int").alias("max_length"),
                F.count_if(F.col(f.name).isNull()).alias("null_count"),
            )
        )
    one = df.agg(F.array(*aggs).alias("p"))
    return (
        one.select(F.explode("p").alias("p"))
        .select("p.*")
        .withColumn("has_nulls", F.col("null_count") > 0)
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column holding NULLs: the number of NULL rows, from one aggregation."""
    counts = df.agg(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count")) for c in df.columns]).alias("p")
    )
    return counts.select(F.explode("p").alias("p")).select("p.*").filter(F.col("null_count") > 0)
