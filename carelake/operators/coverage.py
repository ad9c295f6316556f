"""Insurance coverage: changes of insurer, claims outside coverage and days to payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import type_is, valid_day, valid_time
from carelake.functions.parsing import blank_to_null
from carelake.operators.billing import PATIENT_PAYMENT_METHODS
from carelake.operators.warehouse import claim_primary_payer


def _payer_names(payers: DataFrame, key: str, name: str) -> DataFrame:
    """One row per insurer id with its smallest name."""
    return payers.groupBy(F.col("id").alias(key)).agg(F.min("name").alias(name))


def _spells(transitions: DataFrame) -> DataFrame:
    """Coverage rows that name a patient, an insurer and a valid start."""
    return (transitions.where(F.col("patient").isNotNull() & blank_to_null("payer").isNotNull())
            .select(F.col("patient").alias("patient_key"), F.col("payer").alias("payer_key"),
                    valid_time("start_date").alias("starts"), valid_time("end_date").alias("ends"))
            .where(F.col("starts").isNotNull()))


def payer_transition_history(transitions: DataFrame, payers: DataFrame) -> DataFrame:
    """One row for each time that a patient's coverage passes to another insurer.

    Renewals with the same insurer and a patient's first coverage are no changes. The windows
    read a patient's spells in order and hold one row at a time, so a patient with very many
    spells needs no more memory.
    """
    in_order = Window.partitionBy("patient_key").orderBy("starts", "payer_key")
    spells = _spells(transitions).select("patient_key", "payer_key", "starts").distinct()
    changes = (spells.withColumn("previous_payer_key", F.lag("payer_key").over(in_order))
               .where(F.col("previous_payer_key") != F.col("payer_key"))
               .withColumn("change_number", F.row_number().over(in_order).cast("long")))
    return (changes
            .join(_payer_names(payers, "previous_payer_key", "previous_payer_name"),
                  "previous_payer_key", "left")
            .join(_payer_names(payers, "payer_key", "payer_name"), "payer_key", "left")
            .select("patient_key", "change_number", F.to_date("starts").alias("change_date"),
                    "previous_payer_key", "previous_payer_name", "payer_key", "payer_name"))


def claims_outside_coverage(claims: DataFrame, transitions: DataFrame) -> DataFrame:
    """Claims whose primary insurer didn't cover the patient at the time of service.

    Coverage runs from its start up to, but not including, its end. `covering_payer_key` is the
    smallest insurer that did cover the patient then; finding is OTHER_PAYER or NOT_COVERED.
    """
    billed = (claims.where(F.col("patientid").isNotNull()
                           & blank_to_null("primarypayer").isNotNull())
              .select(F.col("id").alias("claim_id"), F.col("patientid").alias("patient_key"),
                      valid_time("servicedate").alias("service_time"),
                      F.col("primarypayer").alias("billed_payer_key"))
              .where(F.col("service_time").isNotNull()).distinct())
    spells = _spells(transitions).distinct().withColumnRenamed("patient_key", "_patient")
    in_force = ((F.col("patient_key") == F.col("_patient"))
                & (F.col("starts") <= F.col("service_time"))
                & (F.col("ends").isNull() | (F.col("ends") > F.col("service_time"))))
    return (billed.join(spells, in_force, "left").groupBy(*billed.columns)
            .agg(F.min("payer_key").alias("covering_payer_key"),
                 F.coalesce(F.bool_or(F.col("payer_key") == F.col("billed_payer_key")),
                            F.lit(False)).alias("_covered"))
            .where(~F.col("_covered")).drop("_covered")
            .withColumn("finding", F.when(F.col("covering_payer_key").isNull(), "NOT_COVERED")
                        .otherwise("OTHER_PAYER")))


def _insurer_paid() -> Column:
    method = F.upper(F.trim("method"))
    return (type_is("type", "PAYMENT") & blank_to_null("method").isNotNull()
            & ~method.isin(PATIENT_PAYMENT_METHODS))


def days_to_payment_by_payer(ledger: DataFrame, claims: DataFrame,
                             payers: DataFrame) -> DataFrame:
    """Claims, paid claims, and average and median days to the insurer's first payment.

    The ledger is reduced to one row per claim before it meets claims and insurers. The exact
    median counts equal numbers of days together, so it needs little memory.
    """
    per_claim = (ledger.where(F.col("claimid").isNotNull())
                 .select(F.col("claimid").alias("id"), "type", "method",
                         valid_day("fromdate").alias("_day"))
                 .groupBy("id").agg(F.min(F.when(type_is("type", "CHARGE"), F.col("_day")))
                                    .alias("served"),
                                    F.min(F.when(_insurer_paid(), F.col("_day"))).alias("paid"))
                 .where(F.col("served").isNotNull()))
    days = F.date_diff("paid", "served")
    return (per_claim.join(claim_primary_payer(claims), "id", "left")
            .groupBy("payer_key").agg(F.count(F.lit(1)).alias("claims"),
                                      F.count("paid").alias("paid_claims"),
                                      F.avg(days).alias("avg_days"),
                                      F.median(days).alias("median_days"))
            .join(_payer_names(payers, "payer_key", "payer_name"), "payer_key", "left")
            .select("payer_key", "payer_name", "claims", "paid_claims", "avg_days",
                    "median_days"))
