"""Collocations against SQL that counts every phrase by itself."""

import os
import random

import duckdb
import pyarrow as pa
from conftest import data_dir

from carelake.llm import collocations
from carelake.llm.queries import collocations_sql


def by_sql(table):
    with duckdb.connect() as db:
        db.register("documents", table)
        return sorted(db.execute(collocations_sql()).fetchall())


def mined(docs):
    return sorted(tuple(r) for r in collocations.mine_collocations(docs).collect())


def test_equals_sql_on_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    assert mined(docs) == by_sql(docs.toArrow())


def test_odd_rows(spark):
    rng = random.Random(4)
    signs = [" ", "  ", "\t", ", ", ".", "\n", "\x0b", "\x00"]
    texts = ["".join(rng.choice(["New York", "new york", "éa b c d", "a", "b"]) + rng.choice(signs)
                     for _ in range(60)) for _ in range(60)]
    rows = [(rng.choice(["en", None, "und", ""]), t, 1) for t in [None, "", " ", "a " * 2000, *texts]]
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    got = mined(docs.repartition(4))
    assert got and got == by_sql(docs.toArrow())


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], "lang string, text string")) == []


def test_few_texts_are_counted_at_once():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3000, "text": ["some words here " * 250] * 3000})
    sizes = [len(words.ids) for words, _ in collocations._read(iter([batch]))]
    assert sum(sizes) == 3000 * 750 and max(sizes) < 1 << 20
