"""Jobs over a folder of tables: one function for each operator, `(spark, folder) -> DataFrame`.

`folder` holds `documents`, `pages`, `embeddings`, `benchmark` and `labels` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import (bpe, code_length, collocations, decontaminate, html_wrapper, pii,
                          pivot_index, shingle_join, spelling, token_counts, url_filter, warc)
from carelake.llm import toxicity as toxicity_model

#: Name of the session setting that holds the secret key of the surrogates.
SURROGATE_KEY = "spark.carelake.surrogateKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def surrogate_key(spark: SparkSession) -> str:
    """The key from the session; a fixed one where none is set, fit for trials only."""
    return spark.conf.get(SURROGATE_KEY, "trial key")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, url_filter.PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text encoded and decoded again."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), vocabulary_path())


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(documents, surrogate_key(spark))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_wrapper.extract_main_text(_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"),
                                              _table(spark, folder, "benchmark"))


def token_counts_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_path(),
                                     ["text"])


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_model.toxicity_scores(_table(spark, folder, "documents"),
                                          _table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicate_groups(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return pivot_index.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of the others."""
    return code_length.held_out_scores(_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with its more frequent spelling."""
    return spelling.group_variants(_table(spark, folder, "documents"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.mine_collocations(_table(spark, folder, "documents"))


def collocations_sql() -> str:
    """The phrases of `frequent_phrases` as plain SQL over `documents`."""
    with open(os.path.join(os.path.dirname(__file__), "collocations.sql"), encoding="utf-8") as query:
        return query.read()
