"""Connected components: patient identity groups and the clinician referral network.

Components are found by contraction on DataFrames. First each task turns the links that it holds
anyway into stars around their smallest nodes, so what lies in one task needs a single round more.
In every round each node moves to the neighbour (or itself) that comes first in a fresh
pseudo-random order, then to that node's own choice, and the links are redrawn between the places
the nodes moved to. From the second round on, about half of the linked nodes or more vanish each
time, so the number of rounds grows with the logarithm of the graph's size whatever its shape, long
chains included. Each round is written to the shared checkpoint folder, so lineage stays short and a
lost executor recomputes at most one round.

Links are never enumerated as all pairs: rows sharing a value are linked to that value's
smallest id only (a star), which keeps the same components with one edge per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.storage import Scratch

# Identity document columns that link registrations of one person.
IDENTITY_COLUMNS = ["ssn", "drivers", "passport"]

# Links that a task joins at a time.
LINKS_AT_ONCE = 200_000


def connected_components(nodes: DataFrame, edges: DataFrame,
                         on_round: Callable[[int], None] | None = None) -> DataFrame:
    """Smallest node id of each node's component.

    `nodes` has a column `node`; `edges` has `src` and `dst` (undirected, between nodes). Returns
    node, component. `on_round` is called with the number of each round that begins.
    """
    scratch = Scratch(nodes.sparkSession)
    links = scratch.keep(_stars(_links(edges)), "links_0")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves)
        if on_round:
            on_round(turn + 1)
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = (both.groupBy("src").agg(F.min(_ranked(turn, "dst")).alias("_to"))
                 .select("src", F.least("_to", _ranked(turn, "src"))["id"].alias("to")))
        step = first.select(F.col("src").alias("to"), F.col("to").alias("_next"))
        moved = scratch.keep(first.join(step, "to").select("src", F.col("_next").alias("to")),
                             f"moves_{turn}")
        moves.append(moved)
        redrawn = (links.join(moved, "src").select("dst", F.col("to").alias("_a"))
                   .join(moved.withColumnRenamed("src", "dst"), "dst")
                   .select(F.col("_a").alias("src"), F.col("to").alias("dst")))
        links = scratch.keep(_links(redrawn), f"links_{turn + 1}")
        scratch.drop(f"links_{turn}")
    labels = nodes.select("node").distinct()
    if not moves:
        return labels.withColumn("component", F.col("node"))
    ends = moves.pop()
    if moves:
        while moves:
            later = ends.select(F.col("src").alias("to"), F.col("to").alias("_end"))
            ends = moves.pop().join(later, "to", "left").select(
                "src", F.coalesce("_end", "to").alias("to"))
        ends = scratch.keep(ends, "ends")
    smallest = ends.groupBy("to").agg(F.min("src").alias("_least"))
    named = ends.join(smallest, "to").select(
        F.col("src").alias("node"), F.least("_least", "to").alias("_component"))
    return labels.join(named, "node", "left").select(
        "node", F.coalesce("_component", "node").alias("component"))


def _ranked(turn: int, name: str) -> Column:
    """A node with its place in the pseudo-random order of one round; the first goes by id."""
    place = F.xxhash64(F.lit(turn), F.col(name)) if turn else F.lit(0).cast("long")
    return F.struct(place.alias("place"), F.col(name).alias("id"))


def _links(edges: DataFrame) -> DataFrame:
    """Distinct links between different nodes, the smaller id first."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def _stars(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, each task's drawn from the smallest node it connects."""
    at_once = LINKS_AT_ONCE

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, held, kind = {}, 0, None

        def root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        def stars() -> pa.RecordBatch:
            found = [(r, node) for node in list(parents) if (r := root(node)) != node]
            return pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in found], kind) for i in (0, 1)], ["src", "dst"])

        for batch in batches:
            kind = batch.column("src").type
            for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
                a, b = root(a), root(b)
                parents[max(a, b)] = min(a, b)
            held += len(batch)
            if held >= at_once:
                yield stars()
                parents, held = {}, 0
        if parents:
            yield stars()

    return links.mapInArrow(join, links.schema)


def with_component_size(components: DataFrame) -> DataFrame:
    """Add the number of nodes in each component (aggregated, then joined per component)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")


def patient_identity_groups(patients: DataFrame) -> DataFrame:
    """Registrations linked transitively through a shared ssn, driver licence or passport.

    Values are trimmed and compared exactly within the same column; blank values link nothing.
    Returns patient_key, group_key (smallest id of the group) and group_size (ids in it).
    """
    ids = patients.select(F.col("id").alias("node")).distinct()
    stars = []
    for column in IDENTITY_COLUMNS:
        value = F.trim(F.col(column))
        holders = (patients.select(F.lit(column).alias("_kind"), value.alias("_value"),
                                   F.col("id").alias("src"))
                   .where(F.col("_value").isNotNull() & (F.col("_value") != "")))
        centre = holders.groupBy("_kind", "_value").agg(F.min("src").alias("dst"))
        stars.append(holders.join(centre, ["_kind", "_value"]).select("src", "dst"))
    edges = reduce(DataFrame.unionByName, stars)
    groups = with_component_size(connected_components(ids, edges))
    return groups.select(F.col("node").alias("patient_key"),
                         F.col("component").alias("group_key"),
                         F.col("size").alias("group_size"))


def referral_network_components(claims: DataFrame) -> DataFrame:
    """Connected communities of clinicians linked by a referral on a claim.

    Edges join the referring provider and the claim's provider when both are present and
    differ. Returns provider_key, component_key (smallest id) and component_size.
    """
    edges = (claims.select(F.col("referringprovider").alias("src"),
                           F.col("providerid").alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
             .distinct())
    nodes = (edges.select(F.col("src").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))).distinct())
    groups = with_component_size(connected_components(nodes, edges))
    return groups.select(F.col("node").alias("provider_key"),
                         F.col("component").alias("component_key"),
                         F.col("size").alias("component_size"))
