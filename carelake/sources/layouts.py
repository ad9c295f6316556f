"""Positional layouts of the raw health-record and billing extracts.

Each extract is a comma-delimited CSV whose columns bind by position. Every staging column is
nullable text: codes, ids and ZIPs must never be turned into numbers. The declared width is the
widest value the staging table was sized for, in characters; `MAX` means unbounded.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

MAX = -1

# Staging layouts: table -> [(column, declared width)], in file order.
LAYOUTS: dict[str, list[tuple[str, int]]] = {
    "stg_allergies": [
        ("start", 50), ("stop", 50), ("patient", 100), ("encounter", 100), ("code", 50),
        ("system", 100), ("description", 255), ("type", 50), ("category", 50),
        ("reaction1", 50), ("description1", 255), ("severity1", 50), ("reaction2", 50),
        ("description2", 255), ("severity2", 50)],
    "stg_careplans": [
        ("id", 100), ("start", 50), ("stop", 50), ("patient", 100), ("encounter", 100),
        ("code", 50), ("description", MAX), ("reasoncode", 50), ("reasondescr", MAX)],
    "stg_claims": [
        ("id", 100), ("patientid", 100), ("providerid", 100), ("primarypayer", 100),
        ("secondarypayer", 100), ("departmentid", 100), ("patientdepartmentid", 100),
        ("diagnosis1", 50), ("diagnosis2", 50), ("diagnosis3", 50), ("diagnosis4", 50),
        ("diagnosis5", 50), ("diagnosis6", 50), ("diagnosis7", 50), ("diagnosis8", 50),
        ("referringprovider", 100), ("appointmentid", 100), ("currentstatus", 50),
        ("servicedate", 50), ("supervisingprovider", 100), ("status1", 50), ("status2", 50),
        ("statusp", 50), ("outstanding1", 100), ("outstanding2", 100), ("outstandingp", 100),
        ("lastbilleddate1", 50), ("lastbilleddate2", 50), ("lastbilleddatep", 50),
        ("healthcareclaimtypeid1", 50), ("claimtypeid2", 50)],
    "stg_claims_transactions": [
        ("id", 100), ("claimid", 100), ("chargeid", 100), ("patientid", 100), ("type", 50),
        ("amount", 100), ("method", 50), ("fromdate", 50), ("todate", 50),
        ("placeofservice", 100), ("procedure", MAX), ("modifier1", 50), ("modifier2", 50),
        ("diagnosisr1", 50), ("diagnosisr2", 50), ("diagnosisr3", 50), ("diagnosisr4", 50),
        ("units", 50), ("department", 100), ("notes", MAX), ("unitamount", 100),
        ("transferout", 100), ("transferin", 100), ("paymentin", 100), ("adjustment", 100),
        ("transferout2", 100), ("outstanding", 100), ("appointmentid", 100),
        ("linenumber", 50), ("patientinsuranceid", 100), ("feeschedule", 100),
        ("providerid", 100), ("supervisingproviderid", 100)],
    "stg_conditions": [
        ("start", 50), ("stop", 50), ("patient", 100), ("encounter", 100), ("code", 50),
        ("description", MAX)],
    "stg_devices": [
        ("start", 50), ("stop", 50), ("patient", 100), ("encounter", 100), ("code", 50),
        ("description", MAX), ("udi", 255)],
    "stg_encounters": [
        ("id", 100), ("start", 50), ("stop", 50), ("patient", 100), ("organization", 100),
        ("provider", 100), ("payer", 100), ("encounterclass", 50), ("code", 50),
        ("description", MAX), ("base_encounter_cost", 50), ("total_claim_cost", 50),
        ("payer_coverage", 50), ("reasoncode", 50), ("reasondescription", MAX)],
    "stg_imaging_studies": [
        ("id", 100), ("date", 50), ("patient", 100), ("encounter", 100), ("series_uid", 100),
        ("bodysite_code", 50), ("bodysite_desc", MAX), ("modality_code", 50),
        ("modality_desc", MAX), ("instance_uid", 100), ("sop_code", 50), ("sop_desc", MAX),
        ("procedure_code", 50)],
    "stg_immunizations": [
        ("date", 50), ("patient", 100), ("encounter", 100), ("code", 50), ("description", MAX),
        ("base_cost", 50)],
    "stg_medications": [
        ("start", 50), ("stop", 50), ("patient", 100), ("payer", 100), ("encounter", 100),
        ("code", 50), ("description", MAX), ("base_cost", 50), ("payer_coverage", 50),
        ("dispenses", 50), ("totalcost", 50), ("reasoncode", 50), ("reasondescription", MAX)],
    "stg_observations": [
        ("date", 50), ("patient", 100), ("encounter", 100), ("category", 50), ("code", 50),
        ("description", MAX), ("value", MAX), ("units", 50), ("type", 50)],
    "stg_organizations": [
        ("id", 100), ("name", 255), ("address", MAX), ("city", 255), ("state", 100),
        ("zip", 50), ("lat", 100), ("lon", 100), ("phone", 50), ("revenue", 100),
        ("utilization", 100), ("location", 255)],
    "stg_patients": [
        ("id", 100), ("birthdate", 50), ("deathdate", 50), ("ssn", 50), ("drivers", 100),
        ("passport", 100), ("prefix", 50), ("first", 255), ("last", 255), ("suffix", 50),
        ("maiden", 255), ("marital", 50), ("race", 100), ("ethnicity", 100), ("gender", 50),
        ("birthplace", MAX), ("address", MAX), ("city", 255), ("state", 100), ("county", 255),
        ("fips", 50), ("zip", 50), ("lat", 100), ("lon", 100), ("healthcare", 100),
        ("healthcare_coverage", 100), ("income", 100), ("location", 255)],
    "stg_payer_transitions": [
        ("patient", 100), ("memberid", 100), ("start_date", 50), ("end_date", 50),
        ("payer", 100), ("secondary", 100), ("plan_ownership", 100), ("owner_name", 255)],
    "stg_payers": [
        ("id", 100), ("name", 255), ("ownership", 100), ("address", MAX), ("city", 255),
        ("state_headquarters", 100), ("zip", 50), ("phone", 50), ("amount_contracted", 100),
        ("amount_unreimbursed", 100), ("revenue", 100), ("covered_encounters", 100),
        ("uncovered_encounters", 100), ("covered_medications", 100),
        ("uncovered_medications", 100), ("covered_procedures", 100),
        ("uncovered_procedures", 100), ("covered_immunizations", 100),
        ("uncovered_immunizations", 100), ("unique_customers", 100), ("qols_avg", 50),
        ("member_months", 50)],
    "stg_procedures": [
        ("start", 50), ("stop", 50), ("patient", 100), ("encounter", 100), ("code", 50),
        ("description", MAX), ("base_cost", 50), ("reasoncode", 50),
        ("reasondescription", MAX)],
    "stg_providers": [
        ("id", 100), ("organization", 100), ("name", 255), ("gender", 50), ("specialty", 255),
        ("address", MAX), ("city", 255), ("state", 100), ("zip", 50), ("lat", 100),
        ("lon", 100), ("utilization", 100), ("location", 255)],
    "stg_supplies": [
        ("date", 50), ("patient", 100), ("encounter", 100), ("code", 50), ("description", MAX),
        ("quantity", 50)],
}

# The twelve extracts the warehouse and reports are built from.
CORE_TABLES = [
    "stg_patients", "stg_organizations", "stg_providers", "stg_payers", "stg_encounters",
    "stg_conditions", "stg_procedures", "stg_immunizations", "stg_medications",
    "stg_observations", "stg_claims", "stg_claims_transactions",
]


def layout_schema(table: str) -> StructType:
    """All-text nullable schema of a staging table; each field records its declared width."""
    return StructType([
        StructField(name, StringType(), True, {"declared_length": width})
        for name, width in LAYOUTS[table]])


def columns(table: str) -> list[str]:
    return [name for name, _ in LAYOUTS[table]]


def widen(table: str, column: str, width: int) -> list[tuple[str, int]]:
    """A copy of a layout with one column's declared width raised (never lowered).

    Used after `column_width_audit` finds values longer than a column was sized for;
    `staging.load_within_widths` takes the result.
    """
    return widened(LAYOUTS[table], {column: width})


def widened(layout: list[tuple[str, int]], widths: dict[str, int]) -> list[tuple[str, int]]:
    """A copy of a layout with the declared widths of some columns raised (never lowered)."""
    out = []
    for name, declared in layout:
        width = widths.get(name, declared)
        if declared != MAX and (width == MAX or width > declared):
            declared = width
        out.append((name, declared))
    return out
