"""Run a Python function over Arrow batches of a DataFrame, with the library available on every executor."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paddock.session import save_rows, ship_library

#: Bytes of rows that a Python function gets at once.
BATCH_BYTES = 6 << 20
#: Columns in, columns out: lists by column name.
ColumnsFunction = Callable[[dict[str, list]], dict[str, list]]


def as_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def small_batches(batches: Iterator[pa.RecordBatch], most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about ``most`` bytes. Spark cuts batches by rows, so those of long texts can be large."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``function`` gets the rows of one partition in small Arrow batches and yields columns (lists or arrays by name)."""
    ship_library(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(small_batches(batches)):
            yield pa.RecordBatch.from_arrays([as_array(columns[f.name], f.type) for f in fields], schema=fields)
        pa.default_memory_pool().release_unused()  # Spark keeps the process for later tasks

    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, function: ColumnsFunction, schema: str) -> DataFrame:
    """Apply ``function`` to each batch on its own; rows may be dropped or added."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield function(batch.to_pydict())

    return map_batches(df, each, schema)


def identified_texts(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the id and the text (NULL counts as empty), as ``doc_id`` and ``text``: other columns cannot clash."""
    return df.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def numbered_rows(df: DataFrame) -> DataFrame:
    """``row, document``: each row's number and all its columns, stored together.

    Spark numbers rows by file splits, which may differ in the next reading, so whatever is joined by ``row`` must come
    from this one table.
    """
    return save_rows(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))


def numbered_texts(numbered: DataFrame, text_column: str = "text") -> DataFrame:
    """``row, text`` of ``numbered_rows``; NULL counts as empty."""
    return numbered.select("row", F.coalesce(F.col("document").getField(text_column), F.lit("")).alias("text"))


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, read on the driver (a few MB) and shipped with the job, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
