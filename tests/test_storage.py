"""Versioned publishing and write-once batches: nothing is overwritten or deleted."""

import os

from carelake.sources import storage


def test_publish_keeps_versions_and_reads_the_latest(spark, scratch):
    root = os.path.join(scratch, "table")
    first = storage.publish(spark.createDataFrame([(1,)], "x int"), root)
    second = storage.publish(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert os.path.isdir(first) and os.path.isdir(second)
    assert sorted(r.x for r in storage.read_current(spark, root).collect()) == [2, 3]


def test_replayed_batch_is_written_once(spark, scratch):
    root = os.path.join(scratch, "log")
    storage.write_batch_once(spark.createDataFrame([(1,)], "x int"), root, 0)
    storage.write_batch_once(spark.createDataFrame([(1,)], "x int"), root, 0)
    storage.write_batch_once(spark.createDataFrame([(5,)], "x int"), root, 1)
    rows = sorted((r.batch_id, r.x) for r in storage.read_batches(spark, root).collect())
    assert rows == [(0, 1), (1, 5)]
    assert storage.read_batches(spark, os.path.join(scratch, "missing")) is None
