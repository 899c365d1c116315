"""A versioned table store with an append-only commit log.

Each job run writes its tables into fresh folders ``<root>/run=<id>/<table>``
and, only after every table of the run is written, appends one row per table
to ``<root>/_commits``.  So a table's folder never holds more than one version.  Readers take the newest committed run of a table.  A
run that stops part-way leaves folders that no commit names, so no reader
ever sees a partial table, and nothing is deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.session import new_run_id, output_dir

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


# extracts keep text exactly: no trimming of blanks on write or read, and quotes doubled as most tools expect
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# NULL is written as nothing and empty text as "". The reader takes nothing for its own mark of NULL, which no text holds
_READ_CSV = {**_CSV, "nullValue": "\u0001", "multiLine": True}


def _nullable(schema: T.StructType) -> T.StructType:
    """Parquet files read back as nullable columns, whatever the writer declared."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


@dataclass
class StagedRun:
    run_id: str
    fmt: str
    frames: dict[str, DataFrame]


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_dir(spark)).rstrip("/")

    def _path(self, name: str, run_id: str) -> str:
        return f"{self.root}/run={run_id}/{name}"

    def _write(self, name: str, df: DataFrame, run_id: str, fmt: str) -> None:
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.options(**_CSV).csv(self._path(name, run_id))
        else:
            writer.parquet(self._path(name, run_id))

    def stage(self, tables: dict[str, DataFrame], fmt: str = "parquet") -> "StagedRun":
        """Write the tables of one run without committing them; returns them read back from storage."""
        run_id = new_run_id()
        for name, df in tables.items():
            self._write(name, df, run_id, fmt)
        frames = {name: self._read_run(name, run_id, fmt, tables[name].schema) for name in tables}
        return StagedRun(run_id, fmt, frames)

    def commit(self, *runs: "StagedRun") -> dict[str, DataFrame]:
        """Make every table of the staged runs visible at once, by one append to the commit log."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, run.run_id, run.fmt, now) for run in runs for name in run.frames]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        return {name: df for run in runs for name, df in run.frames.items()}

    def write_tables(self, tables: dict[str, DataFrame], fmt: str = "parquet") -> dict[str, DataFrame]:
        """Write all tables of one run, then commit them together; return them read back."""
        return self.commit(self.stage(tables, fmt))

    def write_table(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        return self.write_tables({name: df}, fmt)[name]

    def _read_run(self, name: str, run_id: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
        path = self._path(name, run_id)
        if fmt == "csv":
            reader = self.spark.read.options(**_READ_CSV)
            if schema is not None:
                reader = reader.schema(schema)
            return reader.csv(path)
        if schema is not None:
            # the schema is known from the written frame: no footer-reading job is needed
            return self.spark.read.schema(_nullable(schema)).parquet(path)
        return self.spark.read.parquet(path)

    def latest_run(self, name: str) -> tuple[str, str] | None:
        """(run_id, fmt) of the newest commit of a table; the log is small metadata."""
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:  # nothing has been committed under this root yet
            return None
        row = (
            log.filter(F.col("table_name") == name)
            .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
            .select("run_id", "fmt")
            .first()
        )
        return (row["run_id"], row["fmt"]) if row else None

    def read_table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        found = self.latest_run(name)
        if found is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        return self._read_run(name, found[0], found[1], schema)

    def commits(self) -> DataFrame:
        """The commit log: table, run, format and time of every commit. Fails if nothing has been committed yet."""
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")

    def read_appended(self, name: str) -> DataFrame | None:
        """The rows of every committed run of a table whose runs add to each other; None before the first."""
        if self.latest_run(name) is None:
            return None
        log = self.commits().filter(F.col("table_name") == name)
        return self.spark.read.parquet(*[self._path(name, row["run_id"]) for row in log.select("run_id").collect()])

    def table_path(self, name: str) -> str:
        found = self.latest_run(name)
        if found is None:
            raise FileNotFoundError(name)
        return self._path(name, found[0])
