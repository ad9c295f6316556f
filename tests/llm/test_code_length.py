"""Language-model scores against the same model written plainly for one text at a time."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import code_length

TEXTS = [None, "", " \n", "The cat sat", "the cat sat on the mat", "THE dog sat on a cat", "é É ß",
         "a\x00b", "cat " * 3000, "zebra", "the cat sat on the mat", "x" * 50000]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class PlainModel:
    """Counts of what followed each context, and prices by escaping from long contexts to short."""

    def __init__(self, texts, order=code_length.ORDER):
        self.order, self.after = order, defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for n in range(order + 1):
                    self.after[context[order - n:]][byte] += 1

    def steps(self, text):
        data = b"\xff" * self.order + lowered(text).encode() + b"\xff"
        return [(data[i - self.order:i], data[i]) for i in range(self.order, len(data))]

    def chance(self, context, byte):
        chance, excluded = 1.0, set()
        for n in range(self.order, -1, -1):
            seen = {b: c for b, c in self.after[context[self.order - n:]].items()
                    if b not in excluded}
            if not seen:
                continue
            total = sum(seen.values())
            if byte in seen:
                return chance * (seen[byte] - 0.5) / total
            chance *= len(seen) / 2 / total
            excluded |= set(seen)
        return chance / (256 - len(excluded))


def test_scores_equal_a_plain_model(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    got = code_length.score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    assert len(got) == len(TEXTS)
    learnt = [t for i, t in enumerate(TEXTS) if i % 4 != 1]
    model = PlainModel(learnt)
    words = lambda t: re.findall("[^\x20\x09-\x0D]+", lowered(t)) + [""]
    counts = Counter(w for t in learnt for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    for row in got:
        text = TEXTS[row.doc_id]
        own = words(text)
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(w in counts for w in own)
        assert row.base_score == pytest.approx(sum(
            math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own), abs=1e-6)
        assert row.score == pytest.approx(sum(
            math.log10(model.chance(*step)) for step in model.steps(text)), rel=1e-9, abs=1e-6)


def test_chances_of_all_next_bytes_add_up_to_one():
    model = PlainModel(TEXTS[3:7])
    for context in (b"\xff" * 5, b"e cat", b"zzzat", b"zzzzz"):
        assert sum(model.chance(context, b) for b in range(256)) == pytest.approx(1)


def test_folds_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "some words here") for i in range(40)] + [(None, "some more")],
                                 "doc_id long, text string")
    got = code_length.held_out_scores(docs).collect()
    held = {r.doc_id for r in got if r.held_out}
    assert 0 < len(held) < 20 and None not in held
    assert got[0].train_tokens == 4 * (40 - len(held))
    assert code_length.held_out_scores(docs.limit(0)).count() == 0


def test_parts_merge_block_after_block(spark):
    blocks = [(i % 2, b"\n".join(b"w%d" % j for j in range(i, i + 9)), np.full(9, i).tobytes())
              for i in range(40)]
    listed = spark.createDataFrame(blocks, "part long, words binary, counts binary")
    wanted = Counter()
    for part, words, counts in blocks:
        for word, n in zip(words.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
            wanted[part, word] += n
    for merge_bytes in (0, 1 << 20):
        got = code_length.merge_parts(listed, "words", code_length._merge_words, merge_bytes).collect()
        assert len(got) == 2
        assert {(r.part, w): n for r in got for w, n in zip(
            bytes(r.words).split(b"\n"), np.frombuffer(r.counts, np.int64).tolist())} == dict(wanted)


def test_counting_contexts_takes_little_memory():
    letters = np.random.default_rng(5).choice(list(b"etaoin shrdlu"), (16, 1 << 20), p=[0.04] * 12 + [0.52])
    texts = [row.astype(np.uint8).tobytes() for row in letters]
    tracemalloc.start()
    try:
        total = sum(int(n.sum()) for _, _, counts in code_length.count_contexts(texts, np.ones(16, bool))
                    for n in counts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 16 * ((1 << 20) + 1)
    assert peak < 8 * sum(map(len, texts))
