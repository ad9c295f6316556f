"""Approximate aggregates against exact answers, report laws, the model and published outputs."""

import math
import os

from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators import reports
from carelake.plans import dashboard
from conftest import data_dir


def test_distinct_patient_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {(r.organization_key, r.month): r.distinct_patients_estimate
           for r in jobs.approx_distinct_patients_by_facility_month(spark, folder).collect()}
    events = jobs.clinical_events(spark, folder).where(
        "event_type = 'ENCOUNTER' and event_date is not null and patient_key is not null")
    exact = {(r.organization_key, r.month): r.n for r in events.groupBy(
        "organization_key", F.trunc(F.to_date("event_date"), "month").alias("month"))
        .agg(F.count_distinct("patient_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_present_costs_near_the_right_rank(spark):
    folder = data_dir("odd")
    got = jobs.approx_claim_cost_quantiles_by_class(spark, folder).collect()
    typed = jobs.typed_encounters(spark, folder).where("total_claim_cost is not null")
    cls = F.lower(F.trim("encounterclass"))
    typed = typed.withColumn("c", F.when(cls != "", cls))
    for row in got:
        costs = sorted(r.total_claim_cost for r in typed.where(
            F.col("c").eqNullSafe(F.lit(row.encounter_class))).collect())
        n = len(costs)
        assert n == row.encounters
        slack = max(1, 0.01 * n)
        for value, q in [(row.median_cost, 0.5), (row.p90_cost, 0.9)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(costs) if c == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_condition_codes_are_the_most_frequent(spark):
    folder = data_dir("sf0.01")
    top = jobs.approx_top_condition_codes(spark, folder).collect()
    conditions = spark.read.parquet(os.path.join(folder, "stg_conditions.parquet"))
    exact = {r.code: r.n for r in conditions.where("code is not null and trim(code) <> ''")
             .groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(top) == min(20, len(exact))
    assert all(exact[r.code] == r.estimated_count for r in top)
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    listed = {r.code for r in top}
    assert all(code in listed for code, n in exact.items() if n > kth)


def test_report_laws(spark):
    folder = data_dir("odd")
    ids = spark.read.parquet(os.path.join(folder, "stg_patients.parquet")).select("id").distinct()
    cohorts = jobs.age_cohort_profile(spark, folder).agg(F.sum("patients")).collect()[0][0]
    assert cohorts == ids.count()
    aging = jobs.receivables_aging(spark, folder).agg(F.sum("outstanding_total")).collect()[0][0]
    assert aging > 0
    unbilled = jobs.unbilled_encounters(spark, folder).count()
    by_facility = jobs.unbilled_amount_by_facility(spark, folder).agg(
        F.sum("unbilled_encounters")).collect()[0][0]
    assert unbilled == by_facility
    timeline = jobs.conformed_monthly_timeline(spark, folder)
    events = jobs.clinical_events(spark, folder).where("event_date is not null").count()
    assert timeline.agg(F.sum("events")).collect()[0][0] == events
    calendar = jobs.calendar_dim(spark, folder)
    first = calendar.orderBy("date").first()
    assert (first.month, first.day) == (1, 1)
    assert calendar.count() == calendar.select("date").distinct().count()


def test_star_slice_filters_flow_from_dimension_to_fact(spark):
    fact = spark.createDataFrame([("o1", 10), ("o2", 5), ("o3", 1), (None, 7)],
                                 "organization_key string, cost int")
    orgs = spark.createDataFrame([("o1", "NY"), ("o2", "CA"), ("o9", "NY")], "id string, state string")
    out = reports.star_slice(
        fact, {"encounters": F.count(F.lit(1)), "cost": F.sum("cost")}, by=["state"],
        filters=[(orgs.where("state = 'NY'"), "id", "organization_key")],
        dimensions=[(orgs, "id", "organization_key")])
    assert [tuple(r) for r in out.collect()] == [("NY", 1, 10)]
    repaired = reports.repair_unknown(fact, "organization_key", orgs, "id")
    assert sorted(r.organization_key for r in repaired.collect()) == \
        ["Unknown", "Unknown", "o1", "o2"]
    kept = reports.repair_unknown(fact, "organization_key", orgs, "id", mode="drop")
    assert kept.count() == 2


def test_risk_model_scores_every_completed_encounter(spark):
    folder = data_dir("sf0.01")
    scored = jobs.readmission_risk_model(spark, folder)
    features = jobs.readmission_risk_features(spark, folder)
    assert scored.count() == features.count()
    assert scored.where("risk_score < 0 or risk_score > 1 or risk_score is null").count() == 0
    test = scored.where("split = 'test'").select("readmitted_30d", "risk_score").collect()
    positives = [r.risk_score for r in test if r.readmitted_30d == 1]
    negatives = [r.risk_score for r in test if r.readmitted_30d == 0]
    assert positives and negatives
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    held_out_auc = wins / (len(positives) * len(negatives))
    from carelake.operators.risk import evaluate_risk_model
    report = {r.split: r for r in evaluate_risk_model(scored).collect()}
    assert abs(report["test"].auc - held_out_auc) < 1e-6
    assert report["test"].encounters == len(test)


def test_dashboard_export_and_exception_report(spark, scratch):
    folder = data_dir("odd")
    pages = jobs.dashboard_pages(spark, folder)
    manifest = dashboard.export_dashboard_model(spark, pages, jobs.calendar_dim(spark, folder),
                                                os.path.join(scratch, "model"))
    rows = {(r.page, r.table_name): r.row_count for r in manifest.collect()}
    assert rows[("shared", "measures")] == len(dashboard.MEASURES)
    assert rows[("financial", "collection_summary")] == jobs.collection_summary(spark, folder).count()
    report = jobs.exception_report(spark, folder)
    kinds = {r.exception_type for r in report.select("exception_type").distinct().collect()}
    assert {"BILLING_IMBALANCE", "BROKEN_PATIENT_LINK"} <= kinds
    assert report.where("exception_type = 'BILLING_IMBALANCE'").count() == \
        jobs.billing_imbalances(spark, folder).count()
