"""Exactly-once result tables for streaming jobs.

Each micro-batch's output is written once under its own folder, `batch_id=<n>` (see
`storage.write_batch_once`). When a query restarts from its checkpoint, Spark replays the
batches that were not committed; a replayed batch whose output already committed is skipped,
and readers take one committed attempt per batch, so no batch counts twice. The current result
is read back as, for every key, the rows of the latest batch that wrote that key. Streaming
state itself lives in the query's checkpoint folder.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.session import work_folder
from carelake.sources.storage import (
    committed_batches,
    current_version,
    publish,
    read_batch_paths,
    read_batches,
    write_batch_once,
)

BATCH_COLUMN = "batch_id"
# Suffix of the folder holding compacted snapshots of a result log.
SNAPSHOT_SUFFIX = "_snapshot"


def stream_paths(spark: SparkSession, name: str, run: str) -> dict[str, str]:
    """Checkpoint and output folders of one streaming job run under the shared folder."""
    base = work_folder(spark, "streams", name, run)
    return {"base": base, "checkpoint": os.path.join(base, "checkpoint"),
            "output": os.path.join(base, "output")}


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, once."""
    write_batch_once(df, output, batch_id, BATCH_COLUMN)


def run_changelog(stream: DataFrame, output: str, checkpoint: str, mode: str = "update",
                  transform: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Run a streaming query until the source has no new data, logging each batch's rows.

    `transform(batch_df, batch_id)` may turn a batch into the rows to log (for example a
    recomputation for the keys the batch touched). The query stops once every available input
    file is processed (trigger availableNow) and can be started again later on the same
    checkpoint to pick up new files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        write_batch(rows, output, batch_id)

    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_rows(spark: SparkSession, output: str, keys: list[str],
                schema: StructType) -> DataFrame:
    """The current result: for each key, the rows written by the latest batch holding that key.

    The latest batch per key is a grouped maximum (a partial aggregate, so a key logged by many
    batches costs one row per task), joined back null-safely (a NULL key is a group of its own).
    When the log was compacted, reading starts from the snapshot and adds only later batches.
    Without any batch the result is empty with the given schema.
    """
    snapshot_path = current_version(spark, output + SNAPSHOT_SUFFIX)
    paths = committed_batches(spark, output, BATCH_COLUMN)
    parts = []
    if snapshot_path is not None:
        snapshot = spark.read.parquet(snapshot_path)
        through = snapshot.agg(F.max("through_batch")).first()[0]
        parts.append(snapshot.drop("through_batch"))
        if through is not None:
            paths = [p for p in paths if _batch_of(p) > through]
    later = read_batch_paths(spark, output, paths)
    if later is not None:
        parts.append(later)
    if not parts:
        return spark.createDataFrame([], schema)
    logged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_of(logged, keys).select(*schema.fieldNames())


def compact_changelog(spark: SparkSession, output: str, keys: list[str]) -> str | None:
    """Fold the logged batches into a snapshot of the latest rows per key, as a new version.

    The snapshot keeps each row's batch id and records the newest batch it covers, so readers
    start from it and list only later batches. Nothing is deleted; the folded batch folders stay
    where they are. Returns the snapshot folder, or None when nothing was logged.
    """
    snapshot_path = current_version(spark, output + SNAPSHOT_SUFFIX)
    logged = read_batches(spark, output, BATCH_COLUMN)
    if logged is None:
        return None
    through = logged.agg(F.max(BATCH_COLUMN)).first()[0]
    base = logged
    if snapshot_path is not None:
        base = logged.unionByName(spark.read.parquet(snapshot_path).drop("through_batch"))
    snapshot = latest_of(base, keys).withColumn("through_batch", F.lit(through))
    return publish(snapshot, output + SNAPSHOT_SUFFIX)


def _batch_of(path: str) -> int:
    """Batch id of a `.../batch_id=<n>/attempt=<id>` folder."""
    folder = os.path.basename(os.path.dirname(path.rstrip("/")))
    return int(folder.split("=", 1)[1])


def latest_of(logged: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `logged` whose batch is the latest batch logged for their key."""
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    newest = logged.groupBy(*renamed).agg(F.max(BATCH_COLUMN).alias("_newest"))
    on = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    on.append(F.col(BATCH_COLUMN) == F.col("_newest"))
    condition = on[0]
    for clause in on[1:]:
        condition = condition & clause
    return logged.join(newest, condition, "left_semi")
