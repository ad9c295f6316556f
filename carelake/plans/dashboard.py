"""Publish the tables behind the four report pages with a shared calendar and named measures.

Pages: clinical (volume, facility utilization, clinician workload), financial (transaction
types, collections, payer balances, monthly collection rates), demographic (marital status, age
and cohort, top cities, payer mix) and observations (unit profile, monthly vital trends). Each
table is published as a new version of `<target>/<page>/<table>` (a full refresh that keeps
earlier versions); the shared calendar and a measure catalog sit beside them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.storage import publish

# Named measures of the report model: (measure, page, table, definition).
MEASURES = [
    ("Total Encounters", "clinical", "facility_utilization", "sum of encounters"),
    ("Distinct Patients", "clinical", "encounter_volume_by_month", "distinct_patients of one month and event type; not additive"),
    ("Base Cost", "clinical", "encounter_volume_by_month", "sum of total_base_cost"),
    ("Encounter Share %", "clinical", "facility_utilization", "encounter_share_pct"),
    ("Ledger Lines", "financial", "transaction_type_summary", "sum of line_items"),
    ("Gross Volume", "financial", "collection_summary", "sum of gross_volume"),
    ("Outstanding Balance", "financial", "collection_summary", "sum of outstanding_balance"),
    ("Collection Rate %", "financial", "collection_rate_by_facility_month",
     "100 * sum of payments / sum of charges"),
    ("Patients", "demographic", "age_cohort_profile", "sum of patients"),
    ("Marital Share %", "demographic", "marital_profile", "share_pct"),
    ("Observations", "observations", "observations_by_unit", "sum of observations"),
    ("Mean Result", "observations", "vital_trend_by_month", "avg_result per code and unit"),
]


def export_dashboard_model(spark: SparkSession, pages: dict[str, dict[str, DataFrame]],
                           calendar: DataFrame, target: str) -> DataFrame:
    """Write every page table, the calendar and the measure catalog; return a manifest.

    Manifest columns: page, table_name, row_count (counted from the written tables).
    """
    written = []
    for page, tables in pages.items():
        for name, df in tables.items():
            written.append((page, name, publish(df, os.path.join(target, page, name))))
    shared = [("shared", "calendar_dim", calendar),
              ("shared", "measures", spark.createDataFrame(
                  MEASURES, "measure string, page string, table_name string, definition string"))]
    for page, name, df in shared:
        written.append((page, name, publish(df, os.path.join(target, page, name))))
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(page).alias("page"), F.lit(name).alias("table_name"), "row_count")
              for page, name, path in written]
    return reduce(DataFrame.unionByName, counts)
