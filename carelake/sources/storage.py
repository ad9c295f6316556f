"""Write-once table storage: versioned publishing and idempotent micro-batch outputs.

Nothing here deletes or overwrites a folder. A published table is a series of version folders,
`<table>/version=<utc time>-<id>`; a refresh writes a new version and readers take the latest
committed one (Spark marks a committed write with `_SUCCESS`), so a rerun replaces what readers
see without appending to, or removing, an earlier version. A stream's per-batch output goes to
`<root>/batch_id=<n>/attempt=<id>`; a replayed batch that already committed is skipped, and
readers take one committed attempt per batch, so a restart never counts a batch twice.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.session import work_folder

VERSION = "version"
ATTEMPT = "attempt"
COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` completed."""
    fs, _ = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        os.path.join(path, COMMIT_MARKER)))


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names of the sub-folders of `path` whose names start with `prefix=`."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)
             if status.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix + "="))


def new_version_name() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{VERSION}={stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of the table at `table_root`; returns the version folder."""
    path = os.path.join(table_root, new_version_name())
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the latest committed version of a published table, or None."""
    for name in reversed(child_folders(spark, table_root, VERSION)):
        path = os.path.join(table_root, name)
        if is_committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed version of a published table."""
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(path)


def write_batch_once(df: DataFrame, root: str, batch_id: int, column: str = "batch_id",
                     partition_by: list[str] | None = None) -> str:
    """Write one micro-batch's rows under `root/<column>=<batch_id>` unless already committed.

    Returns the committed attempt's folder (the earlier one when the batch was already written).

    `partition_by` lays the rows out in sub-folders by those columns, so later reads that join
    on them can skip the folders they do not need.
    """
    spark = df.sparkSession
    folder = os.path.join(root, f"{column}={batch_id}")
    for name in child_folders(spark, folder, ATTEMPT):
        if is_committed(spark, os.path.join(folder, name)):
            return os.path.join(folder, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = os.path.join(folder, f"{ATTEMPT}={uuid.uuid4().hex}")
    writer.parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str, column: str = "batch_id") -> list[str]:
    """Folders of the committed attempt of every batch under `root` (one per batch)."""
    paths = []
    for batch in child_folders(spark, root, column):
        folder = os.path.join(root, batch)
        attempts = [os.path.join(folder, a) for a in child_folders(spark, folder, ATTEMPT)
                    if is_committed(spark, os.path.join(folder, a))]
        if attempts:
            paths.append(attempts[0])
    return paths


def read_batch_paths(spark: SparkSession, root: str, paths: list[str]) -> DataFrame | None:
    """The given batch attempt folders under `root`, with the batch id as a column."""
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop(ATTEMPT)


def read_batches(spark: SparkSession, root: str, column: str = "batch_id") -> DataFrame | None:
    """All batches under `root` (one committed attempt each) with the batch id as a column."""
    return read_batch_paths(spark, root, committed_batches(spark, root, column))


class Scratch:
    """Intermediate tables of one run, written under the shared checkpoint folder.

    Writing a table computes it once, cuts the lineage behind it and keeps it safe when an
    executor is lost. `drop` removes a table of this same run that no later step reads.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = work_folder(spark, "scratch", uuid.uuid4().hex)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as table `name` of this run and return it read back."""
        path = os.path.join(self._root, name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        fs, path = _fs(self._spark, os.path.join(self._root, name))
        fs.delete(path, True)
