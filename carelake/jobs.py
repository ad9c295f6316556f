"""Runnable jobs: one function per report or table, each taking (spark, folder).

`folder` holds the staging extracts as Parquet files named `<table>.parquet`. Every job reads
only the tables it needs (Spark prunes the columns it does not use) and returns a DataFrame;
nothing is collected to the driver. Jobs that publish tables or keep streaming state write
under the session's shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import (
    approx,
    billing,
    care,
    coverage,
    graph,
    quality,
    readmissions,
    reports,
    risk,
    warehouse,
)
from carelake.plans import dashboard, exceptions, measures, report_model, warehouse_build
from carelake.session import work_folder
from carelake.sources.layouts import CORE_TABLES
from carelake.sources.staging import read_staging


def _t(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_staging(spark, folder, table)


# Star schema -------------------------------------------------------------------------------

def dim_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patient dimension shaped from registrations."""
    return warehouse.dim_patients(_t(spark, folder, "stg_patients"))


def dim_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Clinician dimension."""
    return warehouse.dim_providers(_t(spark, folder, "stg_providers"))


def dim_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension."""
    return warehouse.dim_organizations(_t(spark, folder, "stg_organizations"))


def dim_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Insurer dimension."""
    return warehouse.dim_payers(_t(spark, folder, "stg_payers"))


def dim_medical_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code dimension from diagnoses, procedures, medications and vaccines."""
    return warehouse.dim_medical_codes(
        _t(spark, folder, "stg_conditions"), _t(spark, folder, "stg_procedures"),
        _t(spark, folder, "stg_medications"), _t(spark, folder, "stg_immunizations"))


def clinical_events(spark: SparkSession, folder: str) -> DataFrame:
    """The clinical timeline without generated ids."""
    return warehouse.clinical_events(
        _t(spark, folder, "stg_encounters"), _t(spark, folder, "stg_conditions"),
        _t(spark, folder, "stg_procedures"), _t(spark, folder, "stg_immunizations"))


def fact_clinical_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical event fact with event ids 1..n."""
    return warehouse.dense_ids(clinical_events(spark, folder), "event_id")


def fact_claims_financials(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger fact."""
    return warehouse.fact_claims_financials(_t(spark, folder, "stg_claims_transactions"))


def fact_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation fact with observation ids 1..n."""
    return warehouse.fact_observations(_t(spark, folder, "stg_observations"))


def typed_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Raw encounters with typed times and money."""
    return warehouse.typed_encounters(_t(spark, folder, "stg_encounters"))


def inherit_encounter_context(spark: SparkSession, folder: str) -> DataFrame:
    """Child events take provider and facility from their encounter."""
    return warehouse.inherit_encounter_context(clinical_events(spark, folder))


def describe_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Events with their code description."""
    return warehouse.describe_event_codes(clinical_events(spark, folder),
                                          dim_medical_codes(spark, folder))


def backfill_claim_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines with the claim's primary payer."""
    return warehouse.backfilled_payer_lines(fact_claims_financials(spark, folder),
                                            _t(spark, folder, "stg_claims"))


# Readmissions ------------------------------------------------------------------------------

def readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide 30-day readmission rate."""
    return readmissions.readmission_rate(_t(spark, folder, "stg_encounters"))


def visit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Previous visit and day gap of every repeat visit."""
    return readmissions.visit_gaps(_t(spark, folder, "stg_encounters"))


def readmission_flags(spark: SparkSession, folder: str) -> DataFrame:
    """30-day flag of every repeat visit."""
    return readmissions.readmission_flags(_t(spark, folder, "stg_encounters"))


def post_discharge_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate measured from the latest earlier discharge."""
    return readmissions.post_discharge_readmissions(_t(spark, folder, "stg_encounters"))


def readmission_rate_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per facility of the returning visit."""
    return readmissions.readmission_rate_by_facility(_t(spark, folder, "stg_encounters"),
                                                     _t(spark, folder, "stg_organizations"))


def readmission_rate_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per clinician of the returning visit."""
    return readmissions.readmission_rate_by_provider(_t(spark, folder, "stg_encounters"),
                                                     _t(spark, folder, "stg_providers"))


def readmission_rate_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per encounter class of the returning visit."""
    return readmissions.readmission_rate_by_class(_t(spark, folder, "stg_encounters"))


def monthly_readmission_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly encounters, readmissions and rate."""
    return readmissions.monthly_readmission_trend(_t(spark, folder, "stg_encounters"))


def readmission_rate_by_payer_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per insurer ownership type."""
    return readmissions.readmission_rate_by_payer_ownership(_t(spark, folder, "stg_encounters"),
                                                            _t(spark, folder, "stg_payers"))


def readmission_rate_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission rate per age band at the visit."""
    return readmissions.readmission_rate_by_age_group(_t(spark, folder, "stg_encounters"),
                                                      _t(spark, folder, "stg_patients"))


def readmission_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Care episodes chained from readmissions."""
    return readmissions.readmission_episodes(_t(spark, folder, "stg_encounters"))


def patient_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient visits, readmissions, charges and outstanding balance."""
    return readmissions.patient_activity_summary(_t(spark, folder, "stg_encounters"),
                                                 _t(spark, folder, "stg_claims_transactions"))


# Revenue cycle -----------------------------------------------------------------------------

def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Collections diagnostic per method and transaction type."""
    return billing.collection_summary(_t(spark, folder, "stg_claims_transactions"))


def ledger_method_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized collection-method labels."""
    return billing.ledger_method_labels(_t(spark, folder, "stg_claims_transactions"))


def unbilled_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Completed encounters without a claim."""
    return billing.unbilled_encounters(_t(spark, folder, "stg_encounters"),
                                       _t(spark, folder, "stg_claims"))


def unbilled_amount_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Unbilled encounters and amount at risk per facility."""
    return billing.unbilled_amount_by_facility(unbilled_encounters(spark, folder))


def unbilled_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures of completed encounters without a charge line."""
    return billing.unbilled_procedures(_t(spark, folder, "stg_procedures"),
                                       _t(spark, folder, "stg_encounters"),
                                       _t(spark, folder, "stg_claims_transactions"))


def unbilled_procedures_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Unbilled procedures and cost at risk per procedure code."""
    return billing.unbilled_procedures_by_code(unbilled_procedures(spark, folder))


def encounter_payout_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Completed encounters paid less than their claim cost."""
    return billing.encounter_payout_gap(_t(spark, folder, "stg_encounters"),
                                        _t(spark, folder, "stg_claims_transactions"))


def billing_imbalances(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed encounters whose billed amount does not reconcile."""
    return billing.billing_imbalances(_t(spark, folder, "stg_encounters"),
                                      _t(spark, folder, "stg_claims"),
                                      _t(spark, folder, "stg_claims_transactions"))


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Open charge balances by age."""
    return billing.receivables_aging(_t(spark, folder, "stg_claims_transactions"))


def transaction_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines, claims and money per transaction type."""
    return billing.transaction_type_summary(fact_claims_financials(spark, folder))


def outstanding_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, payments and outstanding balance per insurer."""
    return billing.outstanding_by_payer(fact_claims_financials(spark, folder),
                                        _t(spark, folder, "stg_claims"),
                                        _t(spark, folder, "stg_payers"))


def collection_rate_by_facility_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly collection rate per place of service."""
    return billing.collection_rate_by_facility_month(_t(spark, folder, "stg_claims_transactions"))


def top_procedures_by_charge(spark: SparkSession, folder: str) -> DataFrame:
    """The ten procedure codes with the largest charged amount."""
    return billing.top_procedures_by_charge(_t(spark, folder, "stg_claims_transactions"))


def claim_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, rows and patient balances per current claim status."""
    return billing.claim_status_summary(_t(spark, folder, "stg_claims"))


def daily_facility_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charge lines and charged amount per place of service and service day."""
    return billing.daily_facility_charges(_t(spark, folder, "stg_claims_transactions"))


def medication_coverage_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Prescription cost and covered share per payer."""
    return billing.medication_coverage_by_payer(_t(spark, folder, "stg_medications"),
                                                _t(spark, folder, "stg_payers"))


# Quality ------------------------------------------------------------------------------------

def star_tables(spark: SparkSession, folder: str, with_ids: bool = True) -> dict[str, DataFrame]:
    """The eight star tables as candidate DataFrames, built from staging.

    Audits that never look at the generated fact ids (row counts, NULL counts, links) pass
    `with_ids=False` and skip the extra counting pass the ids need; the ids are never NULL, so
    those audits' results are the same.
    """
    events = fact_clinical_events if with_ids else clinical_events
    observations = fact_observations if with_ids else observation_rows
    return {
        "dim_patients": dim_patients(spark, folder),
        "dim_providers": dim_providers(spark, folder),
        "dim_organizations": dim_organizations(spark, folder),
        "dim_payers": dim_payers(spark, folder),
        "dim_medical_codes": dim_medical_codes(spark, folder),
        "fact_clinical_events": events(spark, folder),
        "fact_claims_financials": fact_claims_financials(spark, folder),
        "fact_observations": observations(spark, folder),
    }


def staging_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The twelve staging extracts."""
    return {name: _t(spark, folder, name) for name in CORE_TABLES}


def warehouse_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row and key counts of the eight star tables."""
    return quality.warehouse_load_audit(star_tables(spark, folder, with_ids=False))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per star-table column."""
    return quality.column_null_profile(star_tables(spark, folder, with_ids=False))


def staging_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Layout and observed profile of every staging column."""
    return quality.staging_data_dictionary(staging_tables(spark, folder))


def column_width_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded staging columns whose values overflow their width."""
    return quality.column_width_audit(staging_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys of the star tables."""
    return quality.primary_key_violations(star_tables(spark, folder))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Child key values without a parent row."""
    return quality.foreign_key_orphans(star_tables(spark, folder, with_ids=False))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with NULL required columns."""
    return quality.not_null_violations({
        "fact_clinical_events": clinical_events(spark, folder),
        "fact_claims_financials": fact_claims_financials(spark, folder),
        "fact_observations": warehouse.observation_rows(_t(spark, folder, "stg_observations")),
    })


def code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that appear under several code types."""
    return quality.code_collisions(dim_medical_codes(spark, folder))


def invalid_event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis, procedure and vaccine events with blank or malformed codes."""
    return quality.invalid_event_codes(clinical_events(spark, folder))


def repair_broken_patient_links(spark: SparkSession, folder: str) -> DataFrame:
    """Events with missing or unknown patients relabelled Unknown."""
    return quality.repair_broken_patient_links(clinical_events(spark, folder),
                                               _t(spark, folder, "stg_patients"))


# Reports ------------------------------------------------------------------------------------

def encounter_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Events, patients and cost per month and event type."""
    return reports.encounter_volume_by_month(clinical_events(spark, folder))


def facility_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients, cost and share per facility."""
    return reports.facility_utilization(clinical_events(spark, folder),
                                        _t(spark, folder, "stg_organizations"))


def encounter_class_mix_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each encounter class per facility and year."""
    return reports.encounter_class_mix(_t(spark, folder, "stg_encounters"),
                                       _t(spark, folder, "stg_organizations"))


def provider_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters and patients per clinician."""
    return reports.provider_workload(clinical_events(spark, folder),
                                     _t(spark, folder, "stg_providers"))


def payer_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Insurers, members and revenue per ownership type."""
    return reports.payer_mix(dim_payers(spark, folder))


def decoded_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Readable marital status per registration."""
    return reports.decoded_marital_status(_t(spark, folder, "stg_patients"))


def marital_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Patients and share per marital status."""
    return reports.marital_profile(_t(spark, folder, "stg_patients"))


def patient_age_and_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Age, age band and birth cohort per patient."""
    return reports.patient_age_and_cohort(_t(spark, folder, "stg_patients"))


def age_cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Patients per age band and birth cohort."""
    return reports.age_cohort_profile(_t(spark, folder, "stg_patients"))


def patients_blanks_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Patient dimension with blank text as NULL."""
    return reports.patients_blanks_to_null(dim_patients(spark, folder))


def top_patient_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the most patients."""
    return reports.top_patient_cities(_t(spark, folder, "stg_patients"))


def observations_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows, patients and numeric range per unit."""
    return reports.observations_by_unit(observation_rows(spark, folder))


def observation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Observation fact rows without generated ids."""
    return warehouse.observation_rows(_t(spark, folder, "stg_observations"))


def vital_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly numeric result statistics per code and unit."""
    return reports.vital_trend_by_month(observation_rows(spark, folder))


def observation_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation codes recorded in several units."""
    return reports.observation_unit_conflicts(observation_rows(spark, folder))


def latest_vitals_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Latest numeric result per patient, code and unit."""
    return reports.latest_vitals_per_patient(observation_rows(spark, folder))


def calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Day calendar over whole years of all fact dates."""
    return reports.calendar_dim(clinical_events(spark, folder), fact_claims_financials(spark, folder),
                                observation_rows(spark, folder))


def conformed_monthly_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Events, ledger and observations per calendar month."""
    return reports.conformed_monthly_timeline(clinical_events(spark, folder),
                                              fact_claims_financials(spark, folder),
                                              observation_rows(spark, folder))


def encounter_cost_by_state_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients and cost per facility state and year."""
    return reports.encounter_cost_by_state_and_year(clinical_events(spark, folder),
                                                    _t(spark, folder, "stg_organizations"))


def length_of_stay_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and stay hours per encounter class."""
    return reports.length_of_stay_by_class(_t(spark, folder, "stg_encounters"))


# Approximate and graph ------------------------------------------------------------------------

def approx_distinct_patients_by_facility_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per facility and month."""
    return approx.approx_distinct_patients_by_facility_month(clinical_events(spark, folder))


def approx_claim_cost_quantiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile claim cost per class."""
    return approx.approx_claim_cost_quantiles_by_class(_t(spark, folder, "stg_encounters"))


def approx_top_condition_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent diagnosis codes."""
    return approx.approx_top_condition_codes(_t(spark, folder, "stg_conditions"))


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations grouped by shared identity documents."""
    return graph.patient_identity_groups(_t(spark, folder, "stg_patients"))


def referral_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected communities of the referral network."""
    return graph.referral_network_components(_t(spark, folder, "stg_claims"))


# Coverage and care -------------------------------------------------------------------------

def payer_transition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Insurer changes per patient over time."""
    return coverage.payer_transition_history(_t(spark, folder, "stg_payer_transitions"),
                                             _t(spark, folder, "stg_payers"))


def claims_outside_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Claims billed to an insurer that didn't cover the patient at the time."""
    return coverage.claims_outside_coverage(_t(spark, folder, "stg_claims"),
                                            _t(spark, folder, "stg_payer_transitions"))


def days_to_payment_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """How long each insurer takes to pay."""
    return coverage.days_to_payment_by_payer(_t(spark, folder, "stg_claims_transactions"),
                                             _t(spark, folder, "stg_claims"),
                                             _t(spark, folder, "stg_payers"))


def transfer_imbalances(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose transfers out and in differ."""
    return billing.transfer_imbalances(_t(spark, folder, "stg_claims_transactions"))


def active_care_summary(spark: SparkSession, folder: str,
                        as_of: str = care.DEFAULT_AS_OF) -> DataFrame:
    """Active diagnoses, medications, allergies, care plans and devices of each patient."""
    return care.active_care_summary({
        "DIAGNOSIS": _t(spark, folder, "stg_conditions"),
        "MEDICATION": _t(spark, folder, "stg_medications"),
        "ALLERGY": _t(spark, folder, "stg_allergies"),
        "CARE_PLAN": _t(spark, folder, "stg_careplans"),
        "DEVICE": _t(spark, folder, "stg_devices")}, as_of)


def device_recall_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Which patient carries each identified device."""
    return care.device_recall_trace(_t(spark, folder, "stg_devices"))


def discharges_without_care_plan(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Inpatient discharges that no care plan follows."""
    return care.discharges_without_care_plan(_t(spark, folder, "stg_encounters"),
                                             _t(spark, folder, "stg_careplans"), days)


def resent_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records that were sent again with other values."""
    return quality.resent_record_conflicts({name: _t(spark, folder, name) for name in [
        "stg_patients", "stg_encounters", "stg_claims", "stg_claims_transactions",
        "stg_careplans"]})


# Multi-step jobs ------------------------------------------------------------------------------

def _run_folder(spark: SparkSession, kind: str, folder: str) -> str:
    """A stable output folder per input folder; a rerun adds a new version of each table there."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return work_folder(spark, kind, digest)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Check and publish the star schema, quarantining broken rows; returns the load summary."""
    return warehouse_build.build_warehouse(spark, folder, _run_folder(spark, "warehouse", folder))


def _published_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star tables of a folder's extracts, built anew."""
    target = _run_folder(spark, "warehouse", folder)
    warehouse_build.build_warehouse(spark, folder, target)
    return warehouse_build.read_published(spark, target)


def report_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and evaluate the report's measures over the published tables."""
    return measures.report_measures(_published_star(spark, folder))


def publish_report_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema as a filterable report model; returns its checked links."""
    return report_model.publish_report_model(
        spark, _published_star(spark, folder), _t(spark, folder, "stg_claims"),
        _run_folder(spark, "report-model", folder))


def utilization_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters, patients and cost with totals by place and period over the published star."""
    star = _published_star(spark, folder)
    return reports.utilization_rollup(star["fact_clinical_events"], star["dim_organizations"])


def exception_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid codes, billing imbalances and broken patient links in one table."""
    return exceptions.exception_report(
        _t(spark, folder, "stg_encounters"), _t(spark, folder, "stg_conditions"),
        _t(spark, folder, "stg_procedures"), _t(spark, folder, "stg_immunizations"),
        _t(spark, folder, "stg_claims"), _t(spark, folder, "stg_claims_transactions"),
        _t(spark, folder, "stg_patients"))


def dashboard_pages(spark: SparkSession, folder: str) -> dict[str, dict[str, DataFrame]]:
    """The tables behind each report page."""
    return {
        "clinical": {
            "encounter_volume_by_month": encounter_volume_by_month(spark, folder),
            "facility_utilization": facility_utilization(spark, folder),
            "provider_workload": provider_workload(spark, folder),
        },
        "financial": {
            "transaction_type_summary": transaction_type_summary(spark, folder),
            "collection_summary": collection_summary(spark, folder),
            "outstanding_by_payer": outstanding_by_payer(spark, folder),
            "collection_rate_by_facility_month": collection_rate_by_facility_month(spark, folder),
        },
        "demographic": {
            "marital_profile": marital_profile(spark, folder),
            "age_cohort_profile": age_cohort_profile(spark, folder),
            "top_patient_cities": top_patient_cities(spark, folder),
            "payer_mix": payer_mix(spark, folder),
        },
        "observations": {
            "observations_by_unit": observations_by_unit(spark, folder),
            "vital_trend_by_month": vital_trend_by_month(spark, folder),
        },
    }


def dashboard_model_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report-page tables, calendar and measures; returns the manifest."""
    return dashboard.export_dashboard_model(spark, dashboard_pages(spark, folder),
                                            calendar_dim(spark, folder),
                                            _run_folder(spark, "dashboard", folder))


def readmission_risk_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled features of completed encounters."""
    return risk.encounter_features(
        _t(spark, folder, "stg_encounters"), _t(spark, folder, "stg_patients"),
        _t(spark, folder, "stg_conditions"), _t(spark, folder, "stg_procedures"),
        _t(spark, folder, "stg_medications"), _t(spark, folder, "stg_observations"))


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the readmission risk model and score every completed encounter."""
    return risk.readmission_risk_model(readmission_risk_features(spark, folder))
