"""Connected components against a brute-force union-find on small built inputs."""

import random

import pytest

from carelake.operators import graph
from carelake.sources.layouts import layout_schema


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_identity_groups_are_transitive(spark):
    # Made-up identity numbers for the test.
    rows = [("a", "111", None, None), ("b", "111 ", "D1", None), ("c", None, "D1", "X9"),
            ("d", None, None, "X9"), ("e", "", "", None), ("f", "222", None, None),
            ("a", "333", None, None), ("g", "333", None, "X9")]
    cols = len(layout_schema("stg_patients").fields)
    full = [(i, None, None, s, d, p) + (None,) * (cols - 6) for i, s, d, p in rows]
    patients = spark.createDataFrame(full, layout_schema("stg_patients"))
    got = {r.patient_key: (r.group_key, r.group_size)
           for r in graph.patient_identity_groups(patients).collect()}
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "g"), ("g", "c")]
    assert got == union_find(["a", "b", "c", "d", "e", "f", "g"], edges)


def test_referral_components_on_a_long_chain(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y"), ("y", "x")]
    cols = len(layout_schema("stg_claims").fields)
    full = [(f"c{i}", None, dst) + (None,) * 12 + (src,) + (None,) * (cols - 16)
            for i, (src, dst) in enumerate(chain + [("z", None), ("w", "w")])]
    claims = spark.createDataFrame(full, layout_schema("stg_claims"))
    got = {r.provider_key: (r.component_key, r.component_size)
           for r in graph.referral_network_components(claims).collect()}
    nodes = sorted({n for e in chain for n in e})
    assert got == union_find(nodes, chain)


@pytest.fixture(params=[True, False], ids=["one task", "several tasks"])
def tasks(spark, request):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param).lower())
    yield request.param
    spark.conf.set(name, before)


def test_badly_ordered_long_chain_needs_few_rounds(spark, tasks):
    order = list(range(3000))
    random.Random(7).shuffle(order)
    chain = list(zip(order, order[1:]))
    rounds = []
    nodes = spark.range(3000).withColumnRenamed("id", "node")
    edges = spark.createDataFrame(chain, "src long, dst long")
    got = graph.connected_components(nodes, edges, rounds.append)
    assert {r.component for r in got.collect()} == {0}
    assert len(rounds) <= (1 if tasks else 12)


def test_components_match_union_find_on_random_graphs(spark, tasks):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    nodes = spark.range(300).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in graph.connected_components(
        nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {n: c for n, (c, _) in union_find(range(300), edges).items()}
