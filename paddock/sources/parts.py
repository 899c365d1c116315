"""Stored tables in parts by a column, of which updates and deletes replace only the parts that hold affected rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import new_run_id
from paddock.sources.store import StagedRun, TableStore


class PartedTable:
    """A table kept as one folder per value of ``by``. Each part is committed on its own; readers take its newest version.

    ``by`` has few values, like seasons: their number is that of the commit log's rows, which the driver reads.
    """

    def __init__(self, store: TableStore, name: str, by: str):
        self.store, self.name, self.by = store, name, by

    def versions(self) -> dict[str, tuple[str, str]]:
        """Part: (run, format) of its newest version; the format says if the part has become empty."""
        newest = Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
        try:
            log = self.store.commits().filter(F.col("table_name").startswith(f"{self.name}/part="))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        rows = log.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").collect()
        return {r["table_name"].split("=", 1)[1]: (r["run_id"], r["fmt"]) for r in rows}

    def write(self, rows: DataFrame, parts: list[str] | None = None) -> None:
        """Store ``rows``, which replace the parts they fall into. ``parts`` are replaced too, and emptied if no row falls into them."""
        run, there = new_run_id(), self.parts_of(rows)
        stored = rows.withColumn("part", F.coalesce(F.col(self.by).cast("string"), F.lit("none")))
        # rows of a part come together into few files; a part larger than others is spread over several tasks
        stored.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.store.root}/run={run}/{self.name}")
        named = lambda parts: {f"{self.name}/part={p}": None for p in parts}
        self.store.commit(StagedRun(run, "parquet", named(there)), StagedRun(run, "empty", named(set(parts or []) - set(there))))

    def read(self) -> DataFrame:
        """All parts in their newest versions."""
        paths = [f"{self.store.root}/run={run}/{self.name}/part={part}" for part, (run, fmt) in self.versions().items() if fmt != "empty"]
        if not paths:
            raise FileNotFoundError(f"no committed part of {self.name!r} under {self.store.root}")
        return self.store.spark.read.parquet(*paths)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that hold ``rows``."""
        return [r[0] for r in rows.select(F.coalesce(F.col(self.by).cast("string"), F.lit("none"))).distinct().collect()]
