"""The whole corpus pipeline on a small folder with one document of each kind."""

import os
import random

import corpus_pipeline
from carelake.llm import bpe
from carelake.llm.queries import vocabulary_path

WORDS = [a + b for a in "ba de fi go lu me ni po ra su".split() for b in "lan mor tis ven".split()]


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    item, base = prose(25), prose(60)
    # "zorkhead" is an invented insult; the address is made up as well.
    toxic = [(i, f"{prose(15)} zorkhead {prose(15)}") for i in range(100, 250)]
    clean = [(i, prose(40)) for i in range(300, 600)]
    planted = [(1, base), (2, base), (3, base + " end"), (4, f"{prose(20)} {item} {prose(20)}"),
               (5, f"{prose(20)} write to jo.doe@example.org {prose(5)}"), (6, None), (7, "")]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in planted + toxic + clean]
    folder = lambda name: os.path.join(scratch, f"{name}.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(folder("documents"))
    spark.createDataFrame([(i, 1, 1) for i, _ in toxic] + [(i, 1, 0) for i, _ in clean],
                          "doc_id long, quality int, toxic int").write.parquet(folder("labels"))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(
        folder("benchmark"))

    result = corpus_pipeline.run(spark, scratch)
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    got = {r.doc_id: r for r in result.collect()}
    assert not set(got) & {i for i, _ in toxic}
    assert set(got) & set(range(10)) == {1, 5, 6, 7}
    assert set(got) >= {i for i, _ in clean}
    assert "jo.doe@" not in got[5].text and "@" in got[5].text
    assert all(r.n_tokens == len(r.ids) and r.n_chars == len(r.text or "") for r in got.values()
               if r.text is not None)
    decoded = bpe.decode_documents(result.drop("text"), vocabulary_path())
    assert {r.doc_id: r.text for r in decoded.collect()} == {
        i: r.text or "" for i, r in got.items()}


def test_odd_tables_pass_every_stage(spark, scratch):
    """Repeated ids, columns that stages use themselves, and tables without rows."""
    text = "ba lan de mor fi tis go ven lu lan"
    rows = [(1, text, "en", 1, 0.5, 7), (1, text, "en", 1, 0.5, 7), (1, None, None, None, None, None),
            (2, "another text about nothing much at all", "en", 1, 0.25, 8)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars long, score double, n_words int")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    for given, expected in ((docs, [(1, None), (1, 0.5), (2, 0.25)]), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES:
            given = stage(spark, given, scratch)
            assert given.columns[:6] == docs.columns
        assert sorted(((r.doc_id, r.score) for r in given.collect()),
                      key=lambda r: (r[0], r[1] or 0)) == sorted(expected, key=lambda r: (r[0], r[1] or 0))
