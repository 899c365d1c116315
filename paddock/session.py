"""Session helpers: building a session and finding durable scratch space."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.paddock.outputDir"
#: Applications whose executors have been sent the library.
_shipped: set[str] = set()


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "paddock",
    advisory_partition_mb: int = 256,
    max_partition_mb: int = 256,
    map_side_group_limit: bool = True,
) -> SparkSession:
    """A session tuned for the library: AQE with coalescing and skew splitting, UTC clock, UI off.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it towards ``advisory_partition_mb`` per task and splits skewed
    join partitions, so on a large cluster set it generously (for example the
    shuffled bytes divided by the advisory size) rather than exactly.

    ``map_side_group_limit=False`` stops Spark from sorting every input split
    to keep one row per key before the shuffle of a "latest version" step.
    That sort only pays when a split holds several versions of the same key;
    for a feed where most results arrive once it is pure cost.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{advisory_partition_mb}m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.files.maxPartitionBytes", f"{max_partition_mb}m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if not map_side_group_limit:
        builder = builder.config("spark.sql.optimizer.windowGroupLimitThreshold", "-1")
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    folder is made and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running paddock jobs")
    path = tempfile.mkdtemp(prefix="paddock-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.paddock.outputDir``, else under the checkpoint folder."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/paddock-tables"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a DataFrame reading it.

    The rows are cached first, so the checkpoint write reads them from the
    cache instead of computing the plan a second time; the cache is dropped
    once the checkpoint exists.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python functions of it can run there.

    It travels through Spark's own file service; nothing needs to be installed on the workers.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="paddock-library-"), os.path.basename(package))
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)


def save_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and return a DataFrame reading it.

    Cuts the lineage like ``cut_lineage``, in compressed columns and without caching: for large or wide tables.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_rows(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``save_rows``, but the table is removed when the block ends: whatever reads it has to be stored within the block."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/rows-{new_run_id()}"
    df.write.parquet(path)  # fails if the folder exists, so only this call's own folder is ever removed
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
