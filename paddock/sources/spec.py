"""Declared tables: a schema plus the rules a database would enforce on write.

``TableSpec.conform`` casts rows to the declared types (ANSI casts raise on
values a type cannot hold); ``TableSpec.coerce`` does the same with
``try_cast`` and returns the rows that would not convert as rejects.
``TableSpec.violations`` evaluates every key, not-NULL, length and range rule
as one union of queries that return the offending rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.operators import checks


@dataclass
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: str | None = None
    unique: Sequence[Sequence[str]] = ()
    required: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: Mapping[str, tuple[DataFrame, str]] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """The declared columns in declared order and types; missing columns become NULL."""
        have = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema.fields
        ])

    def coerce(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(rows that convert, rows with a value that does not) under ``try_cast`` to the declared types."""
        have = set(df.columns)
        cast = {f.name: F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)
                for f in self.schema.fields}
        lost = [F.col(c).isNotNull() & cast[c].isNull() for c in cast if c in have]
        bad = reduce(lambda a, b: a | b, lost) if lost else F.lit(False)
        flagged = df.withColumn("_bad", bad)
        ok = flagged.filter(~F.col("_bad")).select(*[cast[c].alias(c) for c in cast])
        return ok, flagged.filter(F.col("_bad")).drop("_bad")

    def violations(self, df: DataFrame) -> DataFrame:
        """(rule, record_id, detail) for every violated rule; record_id is the primary key as text."""
        rid = F.col(self.primary_key).cast("string") if self.primary_key else F.lit(None).cast("string")
        parts = []
        if self.primary_key:
            parts.append(checks.primary_key_violations(df, self.primary_key).select(
                F.lit(f"pk_{self.name}").alias("rule"), F.col(self.primary_key).cast("string").alias("record_id"),
                F.concat(F.col("row_count").cast("string"), F.lit(" rows")).alias("detail")))
        for cols in self.unique:
            parts.append(checks.key_violations(df, cols).select(
                F.lit(f"uk_{self.name}_{'_'.join(cols)}").alias("rule"), F.lit(None).cast("string").alias("record_id"),
                F.to_json(F.struct(*cols)).alias("detail")))
        for c in self.required:
            parts.append(df.filter(F.col(c).isNull()).select(
                F.lit(f"nn_{self.name}_{c}").alias("rule"), rid.alias("record_id"), F.lit(c).alias("detail")))
        for c, n in self.max_length.items():
            parts.append(df.filter(F.length(c) > n).select(
                F.lit(f"len_{self.name}_{c}").alias("rule"), rid.alias("record_id"), F.col(c).cast("string").alias("detail")))
        for c, (lo, hi) in self.ranges.items():
            parts.append(df.filter((F.col(c) < lo) | (F.col(c) > hi)).select(
                F.lit(f"range_{self.name}_{c}").alias("rule"), rid.alias("record_id"), F.col(c).cast("string").alias("detail")))
        for c, (parent, pk) in self.foreign_keys.items():
            parts.append(checks.orphan_rows(df, c, parent, pk).select(
                F.lit(f"fk_{self.name}_{c}").alias("rule"), rid.alias("record_id"), F.col(c).cast("string").alias("detail")))
        if not parts:
            return df.sparkSession.createDataFrame([], "rule string, record_id string, detail string")
        return reduce(lambda a, b: a.unionByName(b), parts)


def source_load(spark: SparkSession, path: str, mapping: Mapping[str, str], fmt: str = "parquet",
                schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Reads a table of another system and renames its columns to ours (``mapping``: ours -> theirs)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[F.col(theirs).alias(ours) for ours, theirs in mapping.items()])


def register_views(spark: SparkSession, base_dir: str, names: Sequence[str] | None = None) -> list[str]:
    """Registers the input tables of a folder as temporary views, for use from Spark SQL."""
    from paddock.sources.tables import SCHEMAS, read_table

    done = []
    for name in names or list(SCHEMAS):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
        done.append(name)
    return done
