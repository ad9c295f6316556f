"""Data-quality checks and star loads on small built tables, including odd rows."""

from decimal import Decimal

from carelake import jobs
from carelake.operators import quality, warehouse
from carelake.sources.layouts import layout_schema
from conftest import data_dir


def staged(spark, table, rows):
    cols = len(layout_schema(table).fields)
    return spark.createDataFrame([tuple(r) + (None,) * (cols - len(r)) for r in rows],
                                 layout_schema(table))


def test_code_dimension_prefers_lower_cased_description(spark):
    conditions = staged(spark, "stg_conditions", [
        (None, None, "p", "e", "42", "Banana"), (None, None, "p", "e", "42", "apple"),
        (None, None, "p", "e", "42", None), (None, None, "p", "e", None, "ignored")])
    procedures = staged(spark, "stg_procedures", [(None, None, "p", "e", "42", None)])
    empty_meds = staged(spark, "stg_medications", [])
    empty_imm = staged(spark, "stg_immunizations", [])
    codes = {(r.code_key, r.code_type): r.code_description for r in
             warehouse.dim_medical_codes(conditions, procedures, empty_meds, empty_imm).collect()}
    assert codes == {("42", "DIAGNOSIS"): "apple", ("42", "PROCEDURE"): None}
    collisions = quality.code_collisions(
        warehouse.dim_medical_codes(conditions, procedures, empty_meds, empty_imm)).collect()
    assert [(r.code_key, r.code_types, r.type_count) for r in collisions] == \
        [("42", "DIAGNOSIS, PROCEDURE", 2)]


def test_event_branches_and_costs(spark):
    enc = staged(spark, "stg_encounters", [("e1", "2021-01-01T00:00:00Z", None, None)])
    cond = staged(spark, "stg_conditions", [("2021-01-01", None, None, "e1", "1", "x"),
                                            ("2021-01-01", None, "p", "e1", "1", "x")])
    proc = staged(spark, "stg_procedures", [("2021-01-01", None, "p", "e1", "2", "y", "n/a")])
    imm = staged(spark, "stg_immunizations", [])
    events = warehouse.fact_clinical_events(enc, cond, proc, imm).collect()
    by_type = {r.event_type: r for r in events}
    assert len(events) == 3
    assert by_type["ENCOUNTER"].patient_key is None
    assert by_type["CONDITION"].base_cost == Decimal("0.00")
    assert by_type["PROCEDURE"].base_cost is None
    assert sorted(r.event_id for r in events) == [1, 2, 3]
    missing = quality.not_null_violations({
        "fact_clinical_events": warehouse.clinical_events(enc, cond, proc, imm),
        "fact_claims_financials": warehouse.fact_claims_financials(
            staged(spark, "stg_claims_transactions", [])),
        "fact_observations": warehouse.observation_rows(staged(spark, "stg_observations", [])),
    }).collect()
    assert [(r.table_name, r.row_ref, r.missing_columns) for r in missing] == \
        [("fact_clinical_events", "e1", "patient_key")]


def test_null_profile_and_orphans(spark):
    df = spark.createDataFrame([("a", "x"), ("", "y"), (None, "z")], "v string, w string")
    empty = spark.createDataFrame([], "v string")
    tables = {name: empty for name in quality.STAR_KEYS}
    tables["dim_patients"] = df
    rows = quality.column_null_profile(tables).collect()
    assert [(r.table_name, r.column_name, r.total_rows, r.null_count, str(r.null_pct))
            for r in rows] == [("dim_patients", "v", 3, 1, "33.33")]
    child = spark.createDataFrame([(None,), ("ghost",), ("d1",)], "provider_key string")
    parent = spark.createDataFrame([("d1",)], "provider_key string")
    orphans = quality.foreign_key_orphans(
        {"c": child, "p": parent}, [("c", "provider_key", "p", "provider_key")]).collect()
    assert [(r.orphan_key, r.row_count) for r in orphans] == [("ghost", 1)]


def test_primary_keys_and_audit_on_odd_rows(spark):
    folder = data_dir("odd")
    violations = jobs.primary_key_violations(spark, folder)
    kinds = {r.table_name for r in violations.where("violation = 'DUPLICATE_KEY'").collect()}
    assert "dim_payers" in kinds
    ids = violations.where("table_name in ('fact_clinical_events', 'fact_observations')")
    assert ids.count() == 0
    audit = {r.table_name: (r.row_count, r.unique_keys)
             for r in jobs.warehouse_load_audit(spark, folder).collect()}
    assert audit["dim_medical_codes"][0] == audit["dim_medical_codes"][1]
    assert audit["fact_clinical_events"][1] is None


def test_dictionary_and_width_audit_cover_every_column(spark):
    folder = data_dir("odd")
    dictionary = jobs.staging_data_dictionary(spark, folder)
    assert dictionary.count() == sum(len(layout_schema(t).fields)
                                     for t in jobs.staging_tables(spark, folder))
    notes = dictionary.where("table_name = 'stg_claims_transactions' and column_name = 'notes'")
    assert notes.collect()[0].declared_length == -1
    widths = jobs.column_width_audit(spark, folder)
    assert widths.where("column_name = 'notes'").count() == 0
    assert widths.where("overflow_rows > 0 and max_bytes <= declared_width").count() == 0


def test_invalid_codes_with_a_valid_list(spark):
    events = spark.createDataFrame([
        ("CONDITION", "e", "p", "123"), ("PROCEDURE", "e", "p", "1.23E+08"),
        ("IMMUNIZATION", "e", "p", " "), ("CONDITION", "e", "p", "999"),
        ("ENCOUNTER", "e", "p", "x")],
        "event_type string, encounter_id string, patient_key string, medical_code string")
    valid = spark.createDataFrame([("123", "DIAGNOSIS"), ("999", "PROCEDURE")],
                                  "code_key string, code_type string")
    reasons = sorted((r.medical_code, r.reason)
                     for r in quality.invalid_event_codes(events, valid).collect())
    assert reasons == [(" ", "BLANK"), ("1.23E+08", "MALFORMED"), ("999", "UNKNOWN")]
