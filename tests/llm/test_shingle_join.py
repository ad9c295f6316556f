"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from carelake.llm import shingle_join


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        k = min(5, len(w))
        sets[doc_id] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_texts(rng):
    base = [[rng.choice("abcdefghijkl") * rng.randrange(1, 4) for _ in range(n)]
            for n in (3, 5, 8, 30, 60, 61, 200)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c d e", "a\x00b", "é É"]
    for _ in range(110):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", "Z"])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("block", [4_000_000, 900])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)  # small blocks: several a group
    rows = made_up_texts(random.Random(8))
    docs = spark.createDataFrame([*rows, rows[-1], (None, "a b")], "doc_id long, text string")
    got = shingle_join.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} \
        == brute_force(rows)


def test_one_of_each_group_stays_and_empty_table(spark):
    rows = [(3, "a b c", "old"), (1, "A b  c", None), (2, None, "x"), (4, "", "y"), (None, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = shingle_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 4, None}
    assert shingle_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    copy, near, own = "a b c d e f g h", "A b c d e f g h", "one two three four five six"
    rows = [(1, copy, 0), (2, copy, 1), (2, own, 2), (3, own + " x y", 3), (4, near, 4), (4, near, 5),
            (None, copy, 6), (5, None, 7), (5, None, 8), (6, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int")
    kept = shingle_join.keep_one_of_each_group(docs.repartition(3))
    assert kept.columns == docs.columns
    assert sorted(r._row for r in kept.collect()) == [0, 2, 3, 7, 8, 9]
