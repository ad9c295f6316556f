"""Daily audit exception report: one reviewed table of data and billing exceptions.

It stacks three checks under one layout so reviewers work from a single list:
invalid medical codes on clinical events, claimed encounters whose billing does not reconcile,
and clinical events whose patient is missing or unknown.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup
from carelake.operators import billing, quality, warehouse


def exception_report(encounters: DataFrame, conditions: DataFrame, procedures: DataFrame,
                     immunizations: DataFrame, claims: DataFrame, ledger: DataFrame,
                     patients: DataFrame) -> DataFrame:
    """Columns: exception_type, source_table, record_key, patient_key, detail, amount."""
    events = warehouse.clinical_events(encounters, conditions, procedures, immunizations)
    codes = quality.invalid_event_codes(events).select(
        F.concat(F.lit("INVALID_CODE_"), F.col("reason")).alias("exception_type"),
        F.lit("fact_clinical_events").alias("source_table"),
        F.col("encounter_id").alias("record_key"), "patient_key",
        F.concat_ws(" ", F.col("event_type"), F.coalesce(F.col("medical_code"), F.lit("NULL")))
        .alias("detail"),
        F.lit(None).cast("decimal(28,2)").alias("amount"))
    imbalances = billing.billing_imbalances(encounters, claims, ledger).select(
        F.lit("BILLING_IMBALANCE").alias("exception_type"),
        F.lit("stg_encounters").alias("source_table"),
        F.col("encounter_id").alias("record_key"),
        F.lit(None).cast("string").alias("patient_key"),
        F.concat(F.lit("billed "), F.col("billed_amount").cast("string"), F.lit(", insurer "),
                 F.col("insurer_paid").cast("string"), F.lit(", patient "),
                 F.col("patient_responsibility").cast("string")).alias("detail"),
        F.col("difference").alias("amount"))
    known = patients.select(F.col("id").alias("patient_key")).distinct().withColumn(
        "_known", F.lit(True))
    broken = (join_lookup(events, known, ["patient_key"]).where(F.col("_known").isNull())
              .select(F.lit("BROKEN_PATIENT_LINK").alias("exception_type"),
                      F.lit("fact_clinical_events").alias("source_table"),
                      F.col("encounter_id").alias("record_key"), "patient_key",
                      F.concat_ws(" ", F.col("event_type"),
                                  F.when(F.col("patient_key").isNull(), F.lit("patient NULL"))
                                  .otherwise(F.lit("patient unknown"))).alias("detail"),
                      F.lit(None).cast("decimal(28,2)").alias("amount")))
    return reduce(DataFrame.unionByName, [codes, imbalances, broken])
