"""The filterable report model, its links, and totals at every level."""

import os
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators import reports
from carelake.plans import report_model, warehouse_build
from carelake.sources.staging import read_staging
from carelake.sources.storage import Scratch, publish


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("star"))
    warehouse_build.build_warehouse(spark, data_dir("sf0.001"), target)
    return warehouse_build.read_published(spark, target)


def test_links_and_filters(spark, star, scratch):
    claims = read_staging(spark, data_dir("sf0.001"), "stg_claims")
    links = report_model.publish_report_model(spark, star, claims, scratch).collect()
    assert {(r.fact_table, r.fact_column, r.dimension_table) for r in links} == set(report_model.LINKS)
    assert all(r.is_one_to_many and r.linked_rows <= r.fact_rows for r in links)
    model = report_model.read_report_model(spark, scratch)
    for link in links:
        assert link.fact_rows == model[link.fact_table].count() == star[link.fact_table].count()
        assert link.dimension_rows == model[link.dimension_table].count()
        if link.dimension_table == "dim_date":
            assert link.linked_rows == model[link.fact_table].where(
                F.col(link.fact_column).isNotNull()).count()
    described = jobs.describe_event_codes(spark, data_dir("sf0.001"))
    assert any(r.fact_column == "medical_code" and 0 < r.linked_rows <= described.count() for r in links)

    day = F.col("date").between("2021-03-01", "2021-08-31")
    filtered = report_model.filter_facts(model, "dim_date", day)
    for fact, date in warehouse_build.FACT_DATES.items():
        expected = model[fact].where(F.to_date(date).between("2021-03-01", "2021-08-31")).count()
        assert 0 < filtered[fact].count() == expected < model[fact].count()
    assert filtered["dim_patients"].count() == model["dim_patients"].count()
    plan = filtered["fact_observations"]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "dynamicpruning" in plan


def test_repeated_and_missing_dimension_keys_show_in_the_links(spark, star):
    payers = star["dim_payers"]
    tables = star | {"dim_payers": payers.union(payers.limit(1))}
    links = [link for link in report_model.LINKS if link.dimension == "dim_payers"]
    row, = report_model.check_links(tables, links).collect()
    assert not row.is_one_to_many and row.linked_rows == 0


def test_only_repeated_keys_move_and_facts_are_written_as_they_lie(spark, star, scratch, monkeypatch):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "patient_key string")
    flagged = warehouse_build._reasons("dim_patients", rows, {}, Scratch(spark))
    assert "hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.patient_key or "", r._reasons) for r in flagged.collect())
    repeated = "DUPLICATE patient_key"
    assert found == [("", ["NULL patient_key", repeated])] * 2 + [("a", [repeated])] * 2 + [("b", [])]

    plans = {}

    def keep_plan(table, root, partition_by=None):
        plans[os.path.basename(root)] = table._jdf.queryExecution().optimizedPlan().toString()
        return publish(table, root, partition_by)

    monkeypatch.setattr(report_model, "publish", keep_plan)
    claims = read_staging(spark, data_dir("sf0.001"), "stg_claims")
    report_model.publish_report_model(spark, star, claims, scratch)
    assert "Rebalance" in plans["fact_claims_financials"]
    assert "Rebalance" not in plans["fact_observations"] + plans["fact_clinical_events"]


def test_a_stopped_build_leaves_the_last_release(spark, scratch, monkeypatch):
    folder = data_dir("odd")
    warehouse_build.build_warehouse(spark, folder, scratch)
    before = warehouse_build.released_paths(spark, scratch)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(spark, "createDataFrame", stop)
    with pytest.raises(RuntimeError):
        warehouse_build.build_warehouse(spark, folder, scratch)
    monkeypatch.undo()
    assert len(os.listdir(os.path.join(scratch, "dim_payers"))) == 2
    assert warehouse_build.released_paths(spark, scratch) == before


def test_totals_at_every_level(spark):
    events = [("f1", "2021-01-05 10:00:00", "p1", "ENCOUNTER", 1.5),
              ("f1", "2021-01-06 10:00:00", "p1", "ENCOUNTER", None),
              ("f2", "2021-02-01 00:00:00", "p1", "ENCOUNTER", 2.0),
              ("f3", "2021-04-01 00:00:00", "p2", "ENCOUNTER", 3.0),
              (None, "2022-01-01 00:00:00", "p1", "ENCOUNTER", None),
              ("f1", "2021-01-06 10:00:00", "p9", "PROCEDURE", 9.0)]
    facilities = {"f1": " ma ", "f2": "MA", "f3": " "}
    table = spark.createDataFrame(events, "organization_key string, event_date string,"
                                  " patient_key string, event_type string, base_cost double")
    table = table.withColumn("event_date", F.col("event_date").cast("timestamp_ntz")).withColumn(
        "base_cost", F.col("base_cost").cast("decimal(18,2)"))
    organizations = spark.createDataFrame(list(facilities.items()),
                                          "organization_key string, state string")
    want = defaultdict(lambda: [0, set(), 0.0])
    for place, time, patient, kind, cost in events:
        if kind == "ENCOUNTER":
            year, month = time[:4], int(time[5:7])
            periods = [("MONTH", time[:8] + "01"), ("QUARTER", f"{year}-{(month - 1) // 3 * 3 + 1:02}-01"),
                       ("YEAR", f"{year}-01-01"), ("ALL", None)]
            state = facilities.get(place, "").strip().upper() or "UNKNOWN"
            for period in periods:
                for level in (("FACILITY", place), ("STATE", state), ("NETWORK", None)):
                    cell = want[period + level]
                    cell[0] += 1
                    cell[1].add(patient)
                    cell[2] += cost or 0
    got = {(r.period_level, r.period_start and str(r.period_start), r.place_level, r.place):
           (r.encounters, r.distinct_patients, float(r.base_cost))
           for r in reports.utilization_rollup(table, organizations).collect()}
    assert got == {k: (n, len(p), c) for k, (n, p, c) in want.items()}
