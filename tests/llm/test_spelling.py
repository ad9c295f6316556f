"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from carelake.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= 7
    words = {w: n for w, n in counts.items() if n >= 2}
    around = {w: [o for o in words if near(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in around.items() if o}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), words.get(form.get(w)))
            for w, n in words.items()}


def made_up_texts():
    rng = random.Random(5)
    stems = ["aabbccdd", "Straßenbahn", "ÉCOLIERES", "éeeeeee", "keyboard", "b" * 40]
    texts = [None, "", "1234 %", "short words only"]
    for _ in range(400):
        words = []
        for _ in range(20):
            word = rng.choice(stems)
            for _ in range(rng.choice([0] * 12 + [1, 2])):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", "x", "ÿ", word[i] * 2]) + word[i + 1:]
            words.append(word)
        texts.append("-".join(words))
    return list(enumerate(texts)) + [(7, "keyboard keyboarc"), (7, "keyboard keyboarc")]


def test_equals_a_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    got = {tuple(r) for r in spelling.group_variants(docs.repartition(3)).collect()}
    want = brute_force(rows)
    assert got == want
    assert any(r[1] and r[1] != r[2] for r in want), "no chain of forms"


def test_several_passes_find_the_same_pairs(spark):
    words = spelling.vocabulary(spark.createDataFrame(made_up_texts(), "doc_id long, text string"))
    once = sorted(spelling.near_pairs(words).collect())
    assert once and sorted(spelling.near_pairs(words, pass_words=20).collect()) == once


def test_empty_table(spark):
    assert spelling.group_variants(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0
