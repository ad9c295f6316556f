"""Near-duplicate embeddings through an index of pivot permutations.

A vector is described by the reference points (pivots) that are nearest to it, in order. It is
entered in the inverted lists of these pivots; two vectors of a list that share enough of their
pivots are candidates, and their cosine decides. Every pair is judged in one list only, that of the
smallest pivot that both have, so nothing is counted twice.

Equal vectors are reduced to one with their number, so copies need no pairs. A list hands on a sum
for each vector and links that connect what belongs together, never all its pairs. Long lists are
cut into blocks that meet each other in separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.graph import connected_components
from carelake.sources.storage import Scratch

#: Vectors link from this cosine on.
COSINE = 0.98

#: Nearest pivots kept of each vector, and how many of them candidates share.
NEAREST, SHARED = 10, 2

#: One pivot for so many different vectors, between these bounds; the pivots, a sample of the
#: vectors, are all that the driver holds.
VECTORS_PER_PIVOT, FEWEST_PIVOTS, MOST_PIVOTS = 64, 32, 4096

#: No two pivots have a larger cosine. A large group of near copies would else supply many pivots,
#: and its members, each near to other ones of them, would share too few.
APART = 0.8

#: Vectors of a list that are compared with each other in one step.
BLOCK = 1500


def _fingerprints(vectors: DataFrame) -> DataFrame:
    """vec_id, label and a digest of the vector, NULL for one that can't link."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for vector in batch.column("embedding").to_pylist():
                row = np.array([np.nan if x is None else x for x in vector or []], np.float64) + 0.0
                usable = len(row) and np.isfinite(row).all() and row.any()
                digests.append(hashlib.sha1(row.tobytes()).hexdigest() if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(digests, pa.string())],
                ["vec_id", "label", "digest"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>")).mapInArrow(
        read, "vec_id long, label string, digest string")


def _unit(rows: list[list[float]]) -> np.ndarray:
    matrix = np.array(rows, np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)  # very large or small values stay finite
    return matrix / np.sqrt((matrix ** 2).sum(1, keepdims=True))


def _postings(distinct: DataFrame, pivots: np.ndarray) -> DataFrame:
    """One row for each vector and pivot near it: pivot, the vector's pivots and the vector."""
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, near = batch.column("embedding").to_pylist(), []
            for vector in vectors:
                size = min(len(vector), shared.value.shape[1])
                closeness = shared.value[:, :size] @ _unit([vector])[0, :size]
                near.append(np.argsort(-closeness, kind="stable")[:NEAREST].tolist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near, pa.list_(pa.int32()))],
                [*batch.schema.names, "near"])

    described = distinct.mapInArrow(
        describe, "vec_id long, copies long, label string, embedding array<double>, near array<int>")
    return described.withColumn("pivot", F.explode("near"))


def _thinned(pivots: np.ndarray) -> np.ndarray:
    """The pivots without those that are closer than APART to an earlier one."""
    kept = np.empty_like(pivots)
    n = 0
    for pivot in pivots:
        if not (kept[:n] @ pivot > APART).any():
            kept[n] = pivot
            n += 1
    return kept[:n]


def _judged_here(pivot: int, near_a: np.ndarray, near_b: np.ndarray) -> np.ndarray:
    """Which pairs share enough pivots, and none smaller than this list's own."""
    names, codes = np.unique(np.concatenate((near_a, near_b)), return_inverse=True)
    marks = np.zeros((len(near_a) + len(near_b), len(names)), np.float32)
    np.put_along_axis(marks, codes.reshape(len(marks), -1), 1, 1)
    # A smaller pivot weighs more than all others together.
    weights = np.where(names < pivot, NEAREST + 1, 1).astype(np.float32)
    shared = marks[:len(near_a)] @ (marks[len(near_a):] * weights).T
    return (shared >= min(SHARED, near_a.shape[1])) & (shared <= NEAREST)


def _compare(pivot: int, sides: tuple[list[dict], list[dict]]) -> pa.RecordBatch:
    """Links between two blocks of a list (or within one, if the second is empty)."""
    left, right = sides[0], sides[1] or sides[0]
    a, b = (_unit([r["embedding"] for r in side]) for side in (left, right))
    found = a @ b.T >= COSINE
    if not sides[1]:
        found = np.triu(found, 1)
    i, j = np.flatnonzero(found.any(1)), np.flatnonzero(found.any(0))
    ids, copies, near = ([np.array([side[k][name] for k in at], np.int64)
                          for side, at in ((left, i), (right, j))]
                         for name in ("vec_id", "copies", "near"))
    names, sums, links = np.concatenate(ids), np.zeros(0), []
    if len(i):
        found = found[np.ix_(i, j)] & _judged_here(pivot, *near)
        sums = np.concatenate((found @ copies[1].astype(float), copies[0].astype(float) @ found))
    open_rows = found.any(1) if len(i) else np.zeros(0, bool)
    while open_rows.any():
        first = open_rows.argmax()
        rows, more = np.zeros(len(i), bool), found[:, found[first]].any(1)
        while (more != rows).any():
            rows, columns = more, found[more].any(0)
            more = found[:, columns].any(1)
        links += [(ids[0][first], x) for x in (*ids[0][rows], *ids[1][columns])
                  if x != ids[0][first]]
        open_rows &= ~rows
    some = sums > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate((names[some], np.array([x for x, _ in links], np.int64)))),
         pa.array([*sums[some].astype(np.int64).tolist(), *[0] * len(links)], pa.int64()),
         pa.array([*[None] * int(some.sum()), *(int(y) for _, y in links)], pa.int64())],
        ["vec_id", "n", "other"])


def _links(postings: DataFrame) -> DataFrame:
    """Sums and links of all lists: vec_id, n (vectors linked there) and other (a link)."""
    key = ["label", "size", "pivot"]
    postings = postings.withColumn("size", F.size("embedding"))
    blocks = postings.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("n")).cast("int")
    dealt = (postings.join(blocks.where("n > 0"), key).withColumn("own", own)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .withColumn("task", F.xxhash64(*key, F.least("own", "with"), F.greatest("own", "with")))
             .withColumn("side", (F.col("own") > F.col("with")).cast("int")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sides, pivot = None, ([], []), 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["task"] != current:
                    if sides[0]:
                        yield _compare(pivot, sides)
                    current, sides, pivot = row["task"], ([], []), row["pivot"]
                sides[row["side"]].append(row)
        if sides[0]:
            yield _compare(pivot, sides)

    return (dealt.select("task", "side", "pivot", "vec_id", "copies", "near", "embedding")
            .repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "vec_id long, n long, other long"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    Vectors link when their labels are equal and their cosine is COSINE or more. Those without a
    label, NULL, empty, zero or with a part that is NULL or not finite link with nothing, nor do
    vectors of different length. component_id is the smallest vec_id that links reach, the own one
    included; rows that repeat an id count as copies, a NULL id is never the smallest.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    prints = scratch.keep(_fingerprints(vectors), "prints")
    same = (prints.where("digest is not null and label is not null and vec_id is not null")
            .groupBy("label", "digest")
            .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    same = scratch.keep(same, "same")
    plain = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                           F.col("embedding").cast("array<double>"))
    distinct = scratch.keep(
        same.select(F.col("first").alias("vec_id"), "copies", "label").join(
            plain, ["vec_id", "label"]).dropDuplicates(["vec_id", "label"])
        .select("vec_id", "copies", "label", "embedding"), "distinct")
    wanted = int(np.clip(distinct.count() // VECTORS_PER_PIVOT, FEWEST_PIVOTS, MOST_PIVOTS))
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    links = None
    if sample:
        length = max(len(r["embedding"]) for r in sample)
        pivots = _thinned(_unit([r["embedding"] + [0.0] * (length - len(r["embedding"]))
                                 for r in sample]))
        links = scratch.keep(_links(_postings(distinct, pivots)), "links")
    else:
        links = spark.createDataFrame([], "vec_id long, n long, other long")
    nodes = same.select(F.col("first").alias("node")).distinct()
    groups = connected_components(nodes, links.where("other is not null").select(
        F.col("vec_id").alias("src"), F.col("other").alias("dst")))
    sums = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    named = (same.join(groups, same["first"] == groups["node"])
             .join(sums, same["first"] == sums["vec_id"], "left")
             .select("label", "digest", "component",
                     (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n")))
    found = prints.join(scratch.keep(named, "named"), ["label", "digest"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return found.select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0)))
        .cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
