"""Schema evolution and re-keying.

A Parquet table's schema changes by projection: new columns are typed NULL
literals, dropped columns are left out, retyped columns are cast, and
relaxed columns are declared nullable.  The result is written to a new
version of the table; rows and existing values are untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(df: DataFrame, fields: Mapping[str, str | T.DataType]) -> DataFrame:
    """Adds typed columns holding NULL in every existing row."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in fields.items()})


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def change_type(df: DataFrame, col: str, to: str | T.DataType) -> DataFrame:
    """Retypes one column; ANSI casts raise on values the new type cannot hold."""
    return df.withColumn(col, F.col(col).cast(to))


def relax_nullability(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Declares ``cols`` nullable so later loads may leave them NULL."""
    relaxed = set(cols)
    schema = T.StructType([
        T.StructField(f.name, f.dataType, True if f.name in relaxed else f.nullable, f.metadata) for f in df.schema.fields
    ])
    return df.to(schema)


def remap_column(df: DataFrame, col: str, mapping: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Rewrites ``col`` through ``mapping`` in one simultaneous step.

    Every value is looked up once against the original mapping, so an id that
    is both an old and a new value is not carried twice (1->2, 2->3 gives 2, 3).
    Values without a mapping stay.  Raises inside the plan if an old value maps
    to several new ones.
    """
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    dup = m.groupBy("_old").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
    guarded = m.join(dup, "_old", "left_anti").unionByName(
        dup.select("_old", F.raise_error(F.lit("ambiguous key mapping")).cast(m.schema["_new"].dataType).alias("_new"))
    )
    return (
        df.join(guarded, F.col(col) == F.col("_old"), "left")
        .withColumn(col, F.coalesce(F.col("_new"), F.col(col)))
        .drop("_old", "_new")
    )
