"""Physical plans stay JVM-side, scan once where they should, and survive a hot patient."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.functions.frames import join_lookup
from carelake.operators import readmissions
from carelake.sources.layouts import layout_schema
from compare import normalize
from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "readmission_rate", "visit_gaps", "collection_summary", "billing_imbalances",
    "fact_clinical_events", "column_null_profile", "readmission_rate_by_age_group",
    "post_discharge_readmissions", "outstanding_by_payer"])
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_readmission_rate_scans_encounters_once_and_prunes_columns(spark):
    df = jobs.readmission_rate(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<id:string,start:string,patient:string>" in text


def test_visit_gaps_read_encounters_once_and_join_nothing(spark):
    df = jobs.visit_gaps(spark, data_dir("sf0.001"))
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
    assert "Join" not in final


def test_lookup_join_spreads_rows_without_a_key(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 4 = 0, string(id), null) AS k")
    lookup = rows.where("id % 8 = 0").selectExpr("k", "id AS found")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_lookup(rows, lookup, ["k"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1000
        assert joined.where("found is not null").count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def hot_patient_extract(spark, folder):
    """Encounters where one made-up patient holds a third of all visits, several per day."""
    rng = random.Random(7)
    rows = []
    start = datetime.datetime(2020, 1, 1)
    for i in range(3000):
        patient = "hot" if i % 3 == 0 else f"p{rng.randrange(200)}"
        when = start + datetime.timedelta(days=rng.randrange(900), minutes=rng.randrange(1440))
        text = when.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((f"e{i}", text, None, patient, f"o{i % 3}", None, None,
                     rng.choice(["inpatient", "Emergency ", "wellness"])) + (None,) * 7)
    df = spark.createDataFrame(rows, layout_schema("stg_encounters"))
    df.write.parquet(f"{folder}/stg_encounters.parquet")
    return df


def test_patient_day_summary_has_one_row_per_patient_day(spark, scratch):
    df = hot_patient_extract(spark, scratch)
    rows = readmissions.encounter_rows(df)
    summary = readmissions.patient_days(rows)
    assert summary.count() == rows.select("patient_key", "visit_day").distinct().count()
    assert summary.agg({"visits": "sum"}).collect()[0][0] == rows.count()


def test_per_patient_window_runs_over_the_patient_day_summary(spark):
    text = plan_text(jobs.readmission_rate(spark, data_dir("sf0.001")))
    lines = text.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    below = "\n".join(lines[window:])
    # Under the patient window: an exchange by patient, fed by the (patient, day) aggregate.
    assert below.index("hashpartitioning(patient_key") < below.index(
        "HashAggregate(keys=[patient_key")


def test_repartitioned_inputs_give_the_same_results(spark):
    from carelake.operators import billing, quality, warehouse
    from carelake.sources.staging import read_staging
    folder = data_dir("odd")
    ledger = read_staging(spark, folder, "stg_claims_transactions")
    enc = read_staging(spark, folder, "stg_encounters")
    claims = read_staging(spark, folder, "stg_claims")
    for fn, args in [
        (billing.collection_summary, (ledger,)),
        (billing.billing_imbalances, (enc, claims, ledger)),
        (billing.unbilled_encounters, (enc, claims)),
        (readmissions.readmission_rate_by_facility,
         (enc, read_staging(spark, folder, "stg_organizations"))),
    ]:
        a = sorted(map(tuple, fn(*args).collect()), key=repr)
        b = sorted(map(tuple, fn(*[x.repartition(7) for x in args]).collect()), key=repr)
        assert a == b
    codes = warehouse.dim_medical_codes(*[read_staging(spark, folder, t).repartition(5) for t in
                                          ["stg_conditions", "stg_procedures", "stg_medications",
                                           "stg_immunizations"]])
    assert quality.code_collisions(codes).count() == jobs.code_collisions(spark, folder).count()
