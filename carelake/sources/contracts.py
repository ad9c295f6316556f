"""Typed contracts of the eight star tables, and publishing a DataFrame through a contract.

A contract lists each column in table order with its Spark type, its declared text width (None
for non-text, -1 for unbounded), whether it is required and an optional default used when a
load omits the column. Publishing selects the contract's columns by name, in contract order,
casts them and fills omitted columns with their default (or NULL); explicit NULLs stay NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.storage import publish


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    width: int | None = None
    required: bool = False
    default: str | None = None


MONEY = "decimal(18,2)"

# Star table contracts: table -> columns in table order.
STAR_CONTRACTS: dict[str, list[Column]] = {
    "dim_patients": [
        Column("patient_key", "string", 100, True), Column("birth_date", "date"),
        Column("death_date", "date"), Column("ssn", "string", 50),
        Column("first_name", "string", 255), Column("last_name", "string", 255),
        Column("marital_status", "string", 50), Column("race", "string", 100),
        Column("ethnicity", "string", 100), Column("gender", "string", 50),
        Column("income", MONEY), Column("city", "string", 255), Column("state", "string", 100),
        Column("county", "string", 255)],
    "dim_providers": [
        Column("provider_key", "string", 100, True), Column("organization_id", "string", 100),
        Column("provider_name", "string", 255), Column("gender", "string", 50),
        Column("specialty", "string", 255)],
    "dim_organizations": [
        Column("organization_key", "string", 100, True), Column("facility_name", "string", 255),
        Column("city", "string", 255), Column("state", "string", 100),
        Column("zip", "string", 50), Column("location_wkt", "string", 255)],
    "dim_payers": [
        Column("payer_key", "string", 100, True), Column("payer_name", "string", 255),
        Column("ownership_type", "string", 100), Column("revenue", MONEY),
        Column("unique_customers", "int")],
    "dim_medical_codes": [
        Column("code_key", "string", 50, True), Column("code_type", "string", 50, True),
        Column("code_description", "string", -1)],
    "fact_clinical_events": [
        Column("event_id", "bigint", None, True), Column("encounter_id", "string", 100, True),
        Column("patient_key", "string", 100, True), Column("provider_key", "string", 100),
        Column("organization_key", "string", 100),
        Column("event_date", "timestamp_ntz", None, True),
        Column("event_type", "string", 50, True), Column("medical_code", "string", 50),
        Column("base_cost", MONEY, default="0.00")],
    "fact_claims_financials": [
        Column("transaction_id", "string", 100, True), Column("claim_id", "string", 100, True),
        Column("patient_key", "string", 100, True), Column("provider_key", "string", 100),
        Column("payer_key", "string", 100), Column("service_date", "date"),
        Column("transaction_type", "string", 50),
        Column("transaction_amount", MONEY, default="0.00"),
        Column("outstanding_balance", MONEY, default="0.00")],
    "fact_observations": [
        Column("observation_id", "bigint", None, True), Column("encounter_id", "string", 100, True),
        Column("patient_key", "string", 100, True),
        Column("observation_date", "timestamp_ntz", None, True),
        Column("observation_code", "string", 50, True), Column("result_value", "string", -1),
        Column("result_numeric", "decimal(18,4)"), Column("measurement_units", "string", 50)],
}


def conformed_columns(df: DataFrame, contract: list[Column]) -> list[SparkColumn]:
    """A contract's columns taken from `df` by name, typed, with defaults for omitted ones."""
    present = set(df.columns)
    return [(F.col(c.name) if c.name in present
             else F.lit(c.default) if c.default is not None else F.lit(None))
            .cast(c.type).alias(c.name) for c in contract]


def conform(df: DataFrame, contract: list[Column]) -> DataFrame:
    """`df` shaped to a contract: columns by name in contract order, typed, defaults filled."""
    return df.select(*conformed_columns(df, contract))


def publish_table(df: DataFrame, contract: list[Column], target: str) -> str:
    """Publish `df` through a contract as a new version of the table at `target`."""
    return publish(conform(df, contract), target)


def required_columns(table: str) -> list[str]:
    return [c.name for c in STAR_CONTRACTS[table] if c.required]


def contract_schema(contract: list[Column], more: str = "") -> StructType:
    """The schema of a table that was published through a contract, with further columns as DDL."""
    return StructType.fromDDL(", ".join([*(f"{c.name} {c.type}" for c in contract), *filter(
        None, [more])]))
