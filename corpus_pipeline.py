"""Prepare a training corpus: filter, deduplicate, decontaminate, pseudonymise and tokenize it.

Each stage takes `(spark, docs, folder)`: the documents that the stage before it kept, and the
folder of the tables it may need besides (`labels`, `benchmark`). It returns documents with the
same columns; the last stage adds their token ids. `run` writes every stage's result to the shared
checkpoint folder and reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, decontaminate, pii, shingle_join, toxicity
from carelake.llm.columns import keep_columns
from carelake.llm.queries import surrogate_key, vocabulary_path
from carelake.sources.storage import Scratch


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject at their language's threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.reject_toxic(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return shingle_join.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.remove_contaminated(docs, benchmark)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates in place of personal data and n_chars brought up to date."""
    replaced = keep_columns(docs, ["n_entities"], lambda own: pii.replace_personal_data(
        own, surrogate_key(spark)))
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids and the number of them."""
    encoded = bpe.encode_documents(docs, vocabulary_path())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, folder), f"stage_{number}")
        if number:
            scratch.drop(f"stage_{number - 1}")
    return docs
