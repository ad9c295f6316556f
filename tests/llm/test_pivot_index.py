"""Links and groups against the cosines of all pairs."""

import math

import numpy as np
import pytest

from carelake.llm import pivot_index

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    links = {i: set() for i, _, _ in rows}
    usable = [(i, np.array(v, np.float64), y) for i, v, y in rows
              if v and y is not None and None not in v and np.isfinite(v).all() and any(v)]
    for k, (i, a, y) in enumerate(usable):
        for j, b, z in usable[:k]:
            if y == z and len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    group = {}
    for i in sorted(links):
        stack = [i]
        while stack:
            at = stack.pop()
            if at not in group:
                group[at] = i
                stack += links[at]
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("block", [1500, 20])
def test_finds_nearly_all_links_and_no_others(spark, monkeypatch, block):
    monkeypatch.setattr(pivot_index, "BLOCK", block)  # small blocks: several for each list
    rng = np.random.default_rng(6)
    rows = []
    for centre in rng.normal(size=(60, 32)):
        for _ in range(rng.integers(1, 9)):
            noise = rng.normal(size=32) * rng.choice([0, 0.05, 0.12])
            rows.append((len(rows), np.float32(centre + noise).tolist(), int(rng.integers(2))))
    odd = [None, [], [0.0] * 32, [None, *[1.0] * 31], [math.nan] * 32, [math.inf] * 32, [1.0] * 8,
           [2.0] * 8]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([got[i].component_id == c for i, (_, c) in want.items()]) >= 0.98
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_large_group_of_different_near_copies(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(24000, 64))
    vectors[:8000] = vectors[0] + rng.normal(size=(8000, 64)) * rng.uniform(0.03, 0.14, (8000, 1))
    vectors = vectors.astype(np.float32)
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    got = {r.vec_id: r for r in pivot_index.near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors[:8000].astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[i].n_links for i in range(8000)])
    assert (found <= want).all()
    assert found.sum() >= 0.98 * want.sum() > 10 ** 7
    assert np.mean([got[i].component_id == 0 for i in np.flatnonzero(want)]) >= 0.98


def test_empty_table(spark):
    assert pivot_index.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
