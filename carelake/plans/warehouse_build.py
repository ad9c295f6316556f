"""Build, check and publish the star schema from staging.

Dimensions are settled first, then facts are checked against the dimension rows that survived.
A candidate row is quarantined when a required column is NULL, when its primary key occurs more
than once (every copy goes) or when a non-null link finds no surviving parent. In strict mode any
violation stops the build before anything is written.

Each row is written once, into a new version of its table that is split by outcome: published rows,
and quarantined ones with their reason. Facts are split by year besides, so a report on one year
reads that year's files alone. The counts come from the write itself. A last small table, the release,
names the version of all eight tables, and readers follow it: until it is written they see the earlier
tables, so a stopped build never shows new dimensions with old facts.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup
from carelake.operators import warehouse
from carelake.sources.contracts import (
    STAR_CONTRACTS,
    conformed_columns,
    contract_schema,
    required_columns,
)
from carelake.sources.staging import read_staging
from carelake.sources.storage import Scratch, publish, read_current

DIMENSIONS = ["dim_patients", "dim_providers", "dim_organizations", "dim_payers",
              "dim_medical_codes"]
FACTS = ["fact_clinical_events", "fact_claims_financials", "fact_observations"]

# Required columns per star table, from the star contracts (dimension keys; fact columns).
REQUIRED = {name: required_columns(name) for name in STAR_CONTRACTS}

# Primary keys whose repeats are quarantined (generated fact ids are unique by construction).
UNIQUE_KEYS = {
    "dim_patients": ["patient_key"], "dim_providers": ["provider_key"],
    "dim_organizations": ["organization_key"], "dim_payers": ["payer_key"],
    "dim_medical_codes": ["code_key", "code_type"],
    "fact_claims_financials": ["transaction_id"],
}

# Links that quarantine a fact row when a non-null key has no surviving parent.
LINKS = {
    "fact_clinical_events": [("patient_key", "dim_patients", "patient_key"),
                             ("provider_key", "dim_providers", "provider_key"),
                             ("organization_key", "dim_organizations", "organization_key")],
    "fact_claims_financials": [("patient_key", "dim_patients", "patient_key"),
                               ("provider_key", "dim_providers", "provider_key"),
                               ("payer_key", "dim_payers", "payer_key")],
    "fact_observations": [("patient_key", "dim_patients", "patient_key")],
}


def candidate_tables(spark: SparkSession, staging: str) -> dict[str, DataFrame]:
    """The eight star tables as loaded from the staging folder, before any check."""
    def t(name: str) -> DataFrame:
        return read_staging(spark, staging, name)

    return {
        "dim_patients": warehouse.dim_patients(t("stg_patients")),
        "dim_providers": warehouse.dim_providers(t("stg_providers")),
        "dim_organizations": warehouse.dim_organizations(t("stg_organizations")),
        "dim_payers": warehouse.dim_payers(t("stg_payers")),
        "dim_medical_codes": warehouse.dim_medical_codes(
            t("stg_conditions"), t("stg_procedures"), t("stg_medications"),
            t("stg_immunizations")),
        "fact_clinical_events": warehouse.fact_clinical_events(
            t("stg_encounters"), t("stg_conditions"), t("stg_procedures"),
            t("stg_immunizations")),
        "fact_claims_financials": warehouse.fact_claims_financials(t("stg_claims_transactions")),
        "fact_observations": warehouse.fact_observations(t("stg_observations")),
    }


def _reasons(name: str, df: DataFrame, parents: dict[str, DataFrame],
             scratch: Scratch | None = None) -> DataFrame:
    """Add `_reasons`: the array of reasons the row breaks a rule (empty when it is valid).

    With `scratch`, repeated keys are written there first. As they are few and their size is then
    known, the rows of the table needn't be shuffled to meet them.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(f"NULL {c}")) for c in REQUIRED[name]]
    out = df
    keys = UNIQUE_KEYS.get(name)
    if keys:
        renamed = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
        repeated = df.groupBy(*renamed).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
        if scratch:
            repeated = scratch.keep(repeated, f"repeated_{name}")
        on = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
        out = out.join(repeated, reduce(lambda a, b: a & b, on), "left").select(
            *df.columns, "_copies")
        checks.append(F.when(F.col("_copies") > 1, F.lit("DUPLICATE " + "|".join(keys))))
    for column, parent, parent_key in LINKS.get(name, []):
        flag = f"_has_{column}"
        present = parents[parent].select(F.col(parent_key).alias(column)).distinct().withColumn(
            flag, F.lit(True))
        out = join_lookup(out, present, [column])
        checks.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(),
                             F.lit(f"ORPHAN {column}")))
    return out.withColumn("_reasons", F.array_compact(F.array(*checks)))


def check_tables(candidates: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each candidate table with its rule violations, dimensions checked before facts."""
    checked: dict[str, DataFrame] = {}
    survivors: dict[str, DataFrame] = {}
    for name in DIMENSIONS + FACTS:
        df = candidates[name]
        flagged = _reasons(name, df, survivors)
        checked[name] = flagged
        if name in DIMENSIONS:
            survivors[name] = flagged.where(F.size("_reasons") == 0).select(*df.columns)
    return checked


def build_warehouse(spark: SparkSession, staging: str, target: str,
                    on_violation: str = "quarantine") -> DataFrame:
    """Publish the eight star tables under `target` and return the load summary.

    on_violation 'quarantine' sets broken rows aside with their reasons (`read_quarantined`);
    'strict' raises when any row breaks a rule, before anything is written. Dimensions are written
    first, and facts are checked against the dimension rows that were published. Repeated keys are
    kept in the shared checkpoint folder meanwhile.
    Summary columns: table_name, rows_published, rows_quarantined.
    """
    candidates = candidate_tables(spark, staging)
    if on_violation == "strict":
        broken = reduce(DataFrame.unionByName, [
            df.where(F.size("_reasons") > 0).select(F.lit(name).alias("t")).limit(1)
            for name, df in check_tables(candidates).items()])
        if not broken.isEmpty():
            raise ValueError("star tables break key, required-column or link rules")
    release, survivors, scratch = [], {}, Scratch(spark)
    for name in DIMENSIONS + FACTS:
        counts = Observation(name)
        flagged = _reasons(name, candidates[name], survivors, scratch).observe(
            counts, F.count_if(F.size("_reasons") == 0).alias("published"),
            F.count_if(F.size("_reasons") > 0).alias("quarantined"))
        path = publish(_laid_out(name, flagged), os.path.join(target, name), _split_by(name))
        if name in DIMENSIONS:
            survivors[name] = _read_version(spark, name, path, PUBLISHED)
        release.append((name, path, counts.get["published"], counts.get["quarantined"]))
    published = publish(spark.createDataFrame(release, RELEASE_SCHEMA).coalesce(1),
                        os.path.join(target, RELEASE))
    return spark.read.schema(RELEASE_SCHEMA).parquet(published).select(
        "table_name", "rows_published", "rows_quarantined")


RELEASE = "release"
RELEASE_SCHEMA = "table_name string, path string, rows_published long, rows_quarantined long"
PUBLISHED, QUARANTINED = "published", "quarantined"

#: The date that lays out each fact by year.
FACT_DATES = {"fact_clinical_events": "event_date", "fact_claims_financials": "service_date",
              "fact_observations": "observation_date"}


def _split_by(name: str) -> list[str]:
    """The columns that name a table's folders."""
    return ["outcome", "year"] if name in FACT_DATES else ["outcome"]


def _laid_out(name: str, flagged: DataFrame) -> DataFrame:
    """The rows through their contract, with reason, outcome and, for facts, year.

    Rows of one folder are brought together in files of the advisory size, however large a year is.
    """
    outcome = F.when(F.size("_reasons") == 0, PUBLISHED).otherwise(QUARANTINED)
    contract = STAR_CONTRACTS[name]
    shaped = flagged.select(
        *conformed_columns(flagged, contract), F.array_join("_reasons", "; ").alias("reason"),
        outcome.alias("outcome"), *([F.year(FACT_DATES[name]).alias("year")]
                                    if name in FACT_DATES else []))
    return shaped.hint("rebalance", *_split_by(name)) if name in FACT_DATES else shaped


def _read_version(spark: SparkSession, name: str, path: str, outcome: str) -> DataFrame:
    """Rows of one outcome from a written version; facts keep `year`, by which they are laid out."""
    more = ", ".join(f"{c} {'int' if c == 'year' else 'string'}" for c in ["reason", *_split_by(name)])
    rows = spark.read.schema(contract_schema(STAR_CONTRACTS[name], more)).parquet(path)
    rows = rows.where(F.col("outcome") == outcome).drop("outcome")
    return rows.drop("reason") if outcome == PUBLISHED else rows


def released_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """The version folder of each star table in the latest release."""
    return {r["table_name"]: r["path"]
            for r in read_current(spark, os.path.join(target, RELEASE)).collect()}


def read_published(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The star tables of the latest release; facts have a column `year` besides their own."""
    return {name: _read_version(spark, name, path, PUBLISHED)
            for name, path in released_paths(spark, target).items()}


def read_quarantined(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rows of a table that the latest release left out, with the reason."""
    return _read_version(spark, name, released_paths(spark, target)[name], QUARANTINED)
