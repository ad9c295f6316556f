"""Spark session settings the library is tuned for, and access to the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans joins from
# measured sizes (a small side becomes a broadcast only once its size is known), splits skewed
# join partitions and merges tiny shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for large runs, sized by the cluster's total executor cores.

    Shuffles start with several partitions per core and adaptive execution merges them towards
    the advisory size, so a shuffle of a few GB and one of many TB both end up with tasks of a
    size that fits executor memory; a partition several times larger than the median is split
    when it feeds a join. Scan splits stay at 256 MB so a task's input fits comfortably, and
    streaming state lives in RocksDB rather than on the JVM heap.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 4 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        # Streaming state (distinct patients per unit, daily charges, unbilled encounters) can
        # outgrow memory; RocksDB keeps it on local disk with checkpointed changelogs.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str | None = "local[*]", app_name: str = "carelake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    Pass `master=None` under spark-submit, so the cluster manager it names is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables.

    It is read from the session (`spark.checkpoint.dir`, or a folder set on the SparkContext).
    The library never invents a machine-local folder: on a cluster every executor must reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a shared location")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for tables this library writes."""
    return os.path.join(checkpoint_root(spark), "carelake", *parts)
