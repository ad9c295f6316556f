"""The filterable report model: three facts, five dimensions and one shared day calendar.

The model is a release of nine tables and a catalogue of the links between them. A link leads from a
fact's column to the key of a dimension, and publishing checks that this key is one-to-many. Filters
pass from dimensions to facts only: `filter_facts` keeps, in every fact that has a link to the
filtered dimension, the rows of the dimension rows that are left. One filter on the calendar thus
reaches all three facts, and reads only their files of the years concerned.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import reports, warehouse
from carelake.plans.warehouse_build import FACT_DATES
from carelake.sources.storage import publish, read_current

CALENDAR = "dim_date"


class Link(NamedTuple):
    """A fact's column and the dimension that it points to."""

    fact: str
    column: str
    dimension: str


LINKS = [
    Link("fact_clinical_events", "patient_key", "dim_patients"),
    Link("fact_clinical_events", "provider_key", "dim_providers"),
    Link("fact_clinical_events", "organization_key", "dim_organizations"),
    Link("fact_clinical_events", "event_date", CALENDAR),
    Link("fact_clinical_events", "medical_code", "dim_medical_codes"),
    Link("fact_claims_financials", "patient_key", "dim_patients"),
    Link("fact_claims_financials", "provider_key", "dim_providers"),
    Link("fact_claims_financials", "payer_key", "dim_payers"),
    Link("fact_claims_financials", "service_date", CALENDAR),
    Link("fact_observations", "patient_key", "dim_patients"),
    Link("fact_observations", "observation_date", CALENDAR),
]


def _fact_key(link: Link) -> Column:
    """What a fact row looks up in the dimension, as text; NULL finds nothing."""
    if link.dimension == CALENDAR:
        return F.to_date(link.column).cast("string")
    if link.dimension == "dim_medical_codes":
        types = F.create_map(*[F.lit(x) for kv in warehouse.EVENT_CODE_TYPES.items() for x in kv])
        return _code_key(F.try_element_at(types, F.col("event_type")), F.col(link.column))
    return F.col(link.column)


def _code_key(code_type: Column, code: Column) -> Column:
    """Code and code type as one key; NULL when either is."""
    return F.concat(code_type, F.lit(":"), code)


def _dimension_key(dimension: str) -> Column:
    return {
        "dim_patients": lambda: F.col("patient_key"),
        "dim_providers": lambda: F.col("provider_key"),
        "dim_organizations": lambda: F.col("organization_key"),
        "dim_payers": lambda: F.col("payer_key"),
        "dim_medical_codes": lambda: _code_key(F.col("code_type"), F.col("code_key")),
        CALENDAR: lambda: F.col("date").cast("string"),
    }[dimension]()


def model_tables(star: dict[str, DataFrame], claims: DataFrame) -> dict[str, DataFrame]:
    """The nine tables: the star with ledger lines that have their claim's insurer, and a calendar."""
    ledger = star["fact_claims_financials"]
    return star | {
        "fact_claims_financials": warehouse.backfill_claim_payer(ledger, claims)
        .select(*ledger.columns),
        CALENDAR: reports.calendar_dim(*(star[fact] for fact in FACT_DATES))}


def check_links(tables: dict[str, DataFrame], links: list[Link] = LINKS) -> DataFrame:
    """Every link with the rows on both sides, those that meet, and whether it is one-to-many.

    Columns: fact_table, fact_column, dimension_table, dimension_rows, fact_rows, linked_rows and
    is_one_to_many (no key of the dimension is NULL or repeated). Each fact is read once and reduced
    to a count for each key before it meets the dimensions.
    """
    used = []
    for fact in dict.fromkeys(link.fact for link in links):
        own = [F.struct(F.lit(link.column).alias("fact_column"),
                        F.lit(link.dimension).alias("dimension_table"), _fact_key(link).alias("key"))
               for link in links if link.fact == fact]
        used.append(tables[fact].select(F.lit(fact).alias("fact_table"),
                                        F.explode(F.array(*own)).alias("k"))
                    .groupBy("fact_table", "k").agg(F.count(F.lit(1)).alias("n"))
                    .select("fact_table", "k.*", "n"))
    keys = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("dimension_table"), _dimension_key(name).alias("key"))
        for name in dict.fromkeys(link.dimension for link in links)])
    keys = keys.groupBy("dimension_table", "key").agg(F.count(F.lit(1)).alias("copies"))
    sizes = keys.groupBy("dimension_table").agg(
        F.sum("copies").alias("dimension_rows"),
        F.bool_and(F.col("key").isNotNull() & (F.col("copies") == 1)).alias("is_one_to_many"))
    met = (reduce(DataFrame.unionByName, used).join(keys, ["dimension_table", "key"], "left")
           .groupBy("fact_table", "fact_column", "dimension_table")
           .agg(F.sum("n").alias("fact_rows"),
                F.sum(F.when(F.col("copies").isNotNull(), F.col("n"))).alias("linked_rows")))
    listed = tables[links[0].fact].sparkSession.createDataFrame(
        links, "fact_table string, fact_column string, dimension_table string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (listed.join(met, listed.columns, "left").join(sizes, "dimension_table", "left")
            .select("fact_table", "fact_column", "dimension_table", count("dimension_rows"),
                    count("fact_rows"), count("linked_rows"),
                    F.coalesce("is_one_to_many", F.lit(True)).alias("is_one_to_many")))


MODEL_SCHEMA = "table_name string, path string, columns string"


def publish_report_model(spark: SparkSession, star: dict[str, DataFrame], claims: DataFrame,
                         target: str) -> DataFrame:
    """Publish the nine tables and their links under `target`; returns the links.

    Facts keep their full grain and their layout by year. Readers follow a table that names all
    versions and is written last, so a rerun replaces the whole model at once.
    """
    release, tables = [], {}

    def write(name: str, table: DataFrame) -> None:
        by_year = name in FACT_DATES
        moved = by_year and table is not star[name]  # the star's own facts lie by year already
        path = publish(table.hint("rebalance", "year") if moved else table,
                       os.path.join(target, name), ["year"] if by_year else None)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
        release.append((name, path, columns))
        tables[name] = spark.read.schema(columns).parquet(path)

    for name, table in model_tables(star, claims).items():
        write(name, table)
    write("links", check_links(tables).coalesce(1))
    publish(spark.createDataFrame(release, MODEL_SCHEMA).coalesce(1), os.path.join(target, "release"))
    return tables["links"]


def read_report_model(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the latest published model and its `links`."""
    return {r["table_name"]: spark.read.schema(r["columns"]).parquet(r["path"])
            for r in read_current(spark, os.path.join(target, "release")).collect()}


def filter_facts(model: dict[str, DataFrame], dimension: str, condition: Column) -> dict[str, DataFrame]:
    """The model with one dimension filtered, and with it every fact that has a link to it.

    Other dimensions keep their rows. Filters of several dimensions are applied one after another.
    """
    left = model[dimension].where(condition)
    filtered = model | {dimension: left}
    keys = left.select(_dimension_key(dimension).alias("_key")).distinct()
    for link in LINKS:
        if link.dimension == dimension:
            rows = filtered[link.fact]
            if dimension == CALENDAR:  # first by folder, so that other years aren't read
                rows = rows.join(left.select("year").distinct(), "year", "left_semi")
            rows = rows.withColumn("_key", _fact_key(link)).join(keys, "_key", "left_semi")
            filtered[link.fact] = rows.select(*model[link.fact].columns)
    return filtered
