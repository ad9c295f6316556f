"""Held-out accuracy of the toxicity classifier on texts that the test makes up."""

import random

import numpy as np
import pytest

from carelake.llm import toxicity

PLAIN = "river market window garden letter morning paper bridge music winter".split()
# Invented words that stand for insults.
RUDE = ["zorkhead", "zorkheads", "blatface"]


def made_up(rng, toxic):
    words = rng.choices(PLAIN, k=rng.randrange(3, 80))
    if toxic:
        words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    toxic = [int(rng.random() < 0.4) for _ in range(1500)]
    rows = [(i, made_up(rng, t), rng.choice(["en", "de", None]), "kept")
            for i, t in enumerate(toxic)]
    odd = [(2001, None, "en", None), (2002, "", None, None), (2003, "...", "xx", None),
           (2004, "river " * 30000 + RUDE[0], "en", None), (None, "river", "en", None),
           (0, rows[0][1], rows[0][2], "kept")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    labels = spark.createDataFrame([*enumerate(toxic), (5, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    return docs, labels, dict(enumerate(toxic))


def test_held_out_accuracy_and_odd_rows(tables):
    docs, labels, truth = tables
    got = toxicity.toxicity_scores(docs, labels).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 200
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    by_id = {r.doc_id: r for r in got}
    assert by_id[2001].score == by_id[2002].score == by_id[2003].score
    assert by_id[2004].predicted == 1  # the last word of a very long text counts
    assert not by_id[None].held_out


def test_held_out_labels_and_other_columns_change_nothing(tables):
    from pyspark.sql import functions as F
    docs, labels, _ = tables
    turned = labels.withColumn("toxic", F.when(toxicity.is_held_out(), 1 - F.col("toxic"))
                               .otherwise(F.col("toxic")))
    pick = lambda df: sorted((r.doc_id or -1, r.score) for r in df.collect())
    moved = docs.withColumn("lang", F.lit("fr"))
    assert pick(toxicity.toxicity_scores(docs, labels)) == pick(
        toxicity.toxicity_scores(moved, turned))


def test_columns_stay_and_empty_tables_work(tables):
    docs, labels, _ = tables
    model = toxicity.fit_on_labels(docs.limit(0), labels)
    scored = toxicity.score_documents(docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "score", "rejected"]
    assert scored.count() == docs.count()
    assert toxicity.toxicity_scores(docs.limit(0), labels.limit(0)).count() == 0
