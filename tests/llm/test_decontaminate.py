"""Marked words and items against a brute-force search."""

import hashlib
import random
import re

from carelake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    w, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(w), len(hit), len(found), digest, bool(hit)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    pick = lambda n: " ".join(rng.choices(["a", "B", "É", "é", "x1", "日本", "Zz"], k=n))
    long = pick(30)
    items = [(1, long), (12, long + "!"), (2, "É x1, a"), (3, None), (4, "--"), (5, pick(12)),
             (5, pick(10))]
    texts = [None, "", "..", long.upper(), f"q {long[:40]} q {long}. {long}", "é x1 a", "É--X1\na"]
    texts += [pick(rng.randrange(60)) for _ in range(30)] + [pick(5) + " " + items[5][1] + " z"] * 2
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(3, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination_report(docs, benchmark).collect()
    assert sorted(map(tuple, got)) == sorted((i, *brute_force(t, items)) for i, t, _ in rows)
    passes = decontaminate.find_contamination(docs, benchmark, pass_windows=7)
    assert sorted((r.doc_id, r.n_words, len(r.hit_words)) for r in passes.collect()) == sorted(
        (i, *brute_force(t, items)[:2]) for i, t, _ in rows)
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(tuple(r) for r in clean.collect()) == sorted(
        r for r in rows if not brute_force(r[1], items)[-1])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination_report(docs, none).first().contaminated is False
    assert decontaminate.contamination_report(docs.limit(0), none).count() == 0
