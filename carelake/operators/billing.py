"""Revenue cycle: collections, revenue leakage, reconciliation and receivables.

The ledger (claims transactions) is the largest table. Every operator here reduces it to one row
per join key (encounter, claim or group) with a partial aggregate before any join, so ledger
lines are never multiplied and the shuffles carry aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import (
    label_key,
    money,
    month_start,
    percent,
    ratio_half_up,
    standardize_label,
    type_is,
    valid_day,
    valid_time,
)
from carelake.operators.warehouse import claim_primary_payer

# Payment methods by which the patient pays (the insurer pays by ECHECK or SYSTEM).
PATIENT_PAYMENT_METHODS = ["COPAY", "CASH", "CHECK", "CC"]

# Receivables aging buckets as (label, lowest age in days, highest age in days).
AGING_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-180", 91, 180)]
OLDEST_AGING_BUCKET = "181+"
FUTURE_BUCKET = "FUTURE"
DEFAULT_AS_OF = "2024-12-31"

def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def _sum_or_zero(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), _zero()).cast("decimal(28,2)")


def collection_summary_parts(ledger: DataFrame) -> DataFrame:
    """Additive parts of the collections diagnostic, per raw (method, type) key.

    Groups compare method and type ignoring case and trailing spaces; a NULL method is a group
    apart from an empty one. Columns: method_key, type_key, line_items, gross_volume,
    valid_amounts, outstanding_balance. Every part is a sum or count, so parts computed on
    separate slices of the ledger (for example stream micro-batches) add up.
    """
    amount = money("amount")
    return (ledger.where(F.col("id").isNotNull())
            .groupBy(label_key("method").alias("method_key"), label_key("type").alias("type_key"))
            .agg(F.count(F.lit(1)).alias("line_items"),
                 F.sum(amount).alias("gross_volume"),
                 F.count(amount).alias("valid_amounts"),
                 F.sum(money("outstanding")).alias("outstanding_balance")))


def collection_summary_from_parts(parts: DataFrame) -> DataFrame:
    """Labels, average and order of the collections diagnostic from its additive parts."""
    return (parts.select(
        standardize_label("method_key").alias("collection_method"),
        standardize_label("type_key").alias("transaction_type"),
        F.col("line_items").cast("long").alias("line_items"),
        F.col("gross_volume").cast("decimal(28,2)").alias("gross_volume"),
        ratio_half_up("gross_volume", "valid_amounts", 6, 22).alias("avg_line_value"),
        F.col("outstanding_balance").cast("decimal(28,2)").alias("outstanding_balance"))
        .orderBy(F.col("outstanding_balance").desc_nulls_last(),
                 F.col("gross_volume").desc_nulls_last()))


def collection_summary(ledger: DataFrame) -> DataFrame:
    """Collections diagnostic per collection method and transaction type, largest balance first.

    Lines need an id; repeats count. Labels are upper-cased without trailing spaces, and a NULL
    or empty method or type reads UNSPECIFIED / RECONCILING, so a NULL and an empty method give
    two rows with one label. Invalid amounts count as lines but not in the sums or the average.
    The outstanding balance is the sum of the per-line unpaid amounts.
    """
    return collection_summary_from_parts(collection_summary_parts(ledger))


def ledger_method_labels(ledger: DataFrame) -> DataFrame:
    """Each distinct raw method value with its standardized label and number of ledger rows."""
    trimmed = F.trim("raw_method")
    label = F.when(F.col("raw_method").isNull() | (trimmed == ""),
                   F.lit("UNSPECIFIED / RECONCILING")).otherwise(label_key("raw_method"))
    return (ledger.groupBy(F.col("method").alias("raw_method"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("raw_method", label.alias("method_label"), "line_count"))


def completed_encounters(encounters: DataFrame) -> DataFrame:
    """Encounter rows with an id and a valid stop, typed."""
    return (encounters.where(F.col("id").isNotNull())
            .select(F.col("id").alias("encounter_id"), F.col("patient").alias("patient_key"),
                    F.col("organization").alias("organization_key"),
                    valid_time("start").alias("encounter_start"),
                    valid_time("stop").alias("encounter_stop"),
                    money("total_claim_cost").alias("amount_at_risk"),
                    money("payer_coverage").alias("payer_coverage"))
            .where(F.col("encounter_stop").isNotNull()))


def billed_encounter_ids(claims: DataFrame) -> DataFrame:
    """Distinct encounter ids that some claim names in appointmentid."""
    return (claims.where(F.col("appointmentid").isNotNull())
            .select(F.col("appointmentid").alias("encounter_id")).distinct())


def unbilled_encounters(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Completed encounters that never produced a claim, with the claim cost at risk.

    Exact repeated rows collapse; an id re-sent with other values gives one row per version.
    """
    done = completed_encounters(encounters).drop("payer_coverage")
    return done.join(billed_encounter_ids(claims), "encounter_id", "left_anti").distinct()


def unbilled_amount_by_facility(unbilled: DataFrame) -> DataFrame:
    """Unbilled completed encounters and claim cost at risk per facility (NULL its own group)."""
    return unbilled.groupBy("organization_key").agg(
        F.count(F.lit(1)).alias("unbilled_encounters"),
        F.sum("amount_at_risk").cast("decimal(28,2)").alias("amount_at_risk"))


def unbilled_procedures(procedures: DataFrame, encounters: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """Procedures of completed encounters with no CHARGE line for that encounter and code.

    A line matches on appointmentid = encounter and procedure = code, exactly; a NULL code never
    matches. Exact repeated rows collapse.
    """
    done_ids = (encounters.where(valid_time("stop").isNotNull())
                .select(F.col("id").alias("encounter")).distinct())
    charged = (ledger.where(type_is("type", "CHARGE"))
               .select(F.col("appointmentid").alias("encounter"), F.col("procedure").alias("code"))
               .where(F.col("encounter").isNotNull() & F.col("code").isNotNull())
               .distinct())
    candidates = procedures.join(done_ids, "encounter", "left_semi")
    unbilled = candidates.join(charged, ["encounter", "code"], "left_anti")
    return unbilled.select(
        F.col("encounter").alias("encounter_id"), F.col("patient").alias("patient_key"),
        F.col("code").alias("procedure_code"), valid_time("start").alias("procedure_start"),
        money("base_cost").alias("base_cost")).distinct()


def unbilled_procedures_by_code(unbilled: DataFrame) -> DataFrame:
    """Unbilled procedures and their base cost at risk per procedure code, largest first."""
    return (unbilled.groupBy("procedure_code")
            .agg(F.count(F.lit(1)).alias("unbilled_procedures"),
                 F.count_distinct("encounter_id").alias("encounters"),
                 F.sum("base_cost").cast("decimal(28,2)").alias("cost_at_risk"))
            .orderBy(F.col("cost_at_risk").desc_nulls_last(), F.col("procedure_code")))


def payments_by_encounter(ledger: DataFrame, methods: list[str] | None = None) -> DataFrame:
    """Summed valid paymentin of PAYMENT lines per appointmentid, optionally by payment method."""
    lines = ledger.where(type_is("type", "PAYMENT") & F.col("appointmentid").isNotNull())
    if methods:
        lines = lines.where(F.upper(F.trim("method")).isin([m.upper() for m in methods]))
    return lines.groupBy(F.col("appointmentid").alias("encounter_id")).agg(
        F.sum(money("paymentin")).alias("paid"))


def encounter_payout_gap(encounters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed encounters whose recorded payments fall short of the claim cost.

    paid_amount sums paymentin of PAYMENT lines of the encounter (0.00 when none) and
    payout_gap = total_claim_cost - paid_amount; only positive gaps are kept.
    """
    done = (completed_encounters(encounters)
            .select("encounter_id", F.col("amount_at_risk").alias("total_claim_cost")).distinct())
    paid = payments_by_encounter(ledger)
    joined = done.join(paid, "encounter_id", "left")
    paid_amount = F.coalesce("paid", _zero()).cast("decimal(28,2)")
    gap = (F.col("total_claim_cost") - paid_amount).cast("decimal(28,2)")
    return (joined.select("encounter_id", "total_claim_cost", paid_amount.alias("paid_amount"),
                          gap.alias("payout_gap"))
            .where(F.col("payout_gap") > 0))


def billing_imbalances(encounters: DataFrame, claims: DataFrame, ledger: DataFrame,
                       patient_methods: list[str] | None = None,
                       tolerance: float | None = None) -> DataFrame:
    """Claimed encounters where billed differs from insurer paid plus patient responsibility.

    billed = total_claim_cost; insurer_paid = payer_coverage; patient_responsibility = the sum
    over the encounter's distinct claims of each claim's largest valid outstandingp, plus the
    patient's payments (PAYMENT lines by COPAY, CASH, CHECK or CC). NULL parts count as 0.00.
    Rows whose difference is not exactly zero are kept, or, with a `tolerance`, those whose
    absolute difference exceeds it.
    """
    methods = patient_methods or PATIENT_PAYMENT_METHODS
    claimed = (encounters.where(F.col("id").isNotNull())
               .select(F.col("id").alias("encounter_id"),
                       money("total_claim_cost").alias("billed"),
                       money("payer_coverage").alias("insurer"))
               .distinct()
               .join(billed_encounter_ids(claims), "encounter_id", "left_semi"))
    owed_per_claim = (claims.where(F.col("appointmentid").isNotNull())
                      .groupBy(F.col("appointmentid").alias("encounter_id"), "id")
                      .agg(F.max(money("outstandingp")).alias("_owed")))
    owed = owed_per_claim.groupBy("encounter_id").agg(F.sum("_owed").alias("owed"))
    paid = payments_by_encounter(ledger, methods)
    joined = claimed.join(owed, "encounter_id", "left").join(paid, "encounter_id", "left")
    billed = F.coalesce("billed", F.lit(0).cast("decimal(18,2)"))
    insurer = F.coalesce("insurer", F.lit(0).cast("decimal(18,2)"))
    patient = (F.coalesce("owed", _zero()) + F.coalesce("paid", _zero())).cast("decimal(28,2)")
    out = joined.select("encounter_id", billed.alias("billed_amount"),
                        insurer.alias("insurer_paid"), patient.alias("patient_responsibility"))
    diff = (F.col("billed_amount") - F.col("insurer_paid")
            - F.col("patient_responsibility")).cast("decimal(28,2)")
    out = out.withColumn("difference", diff)
    if tolerance:
        return out.where(F.abs("difference") > F.lit(tolerance))
    return out.where(F.col("difference") != 0)


def aging_bucket(age_days: F.Column) -> F.Column:
    expr = F.when(age_days < 0, F.lit(FUTURE_BUCKET))
    for label, low, high in AGING_BUCKETS:
        expr = expr.when(age_days.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(OLDEST_AGING_BUCKET))


def receivables_aging(ledger: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open charge balances by days from the service day to `as_of`."""
    open_charges = (ledger.select(
        "claimid", "type", money("outstanding").alias("_open"),
        valid_day("fromdate").alias("_day"))
        .where(type_is("type", "CHARGE") & (F.col("_open") > 0) & F.col("_day").isNotNull()))
    age = F.datediff(F.lit(as_of).cast("date"), "_day")
    return (open_charges.groupBy(aging_bucket(age).alias("aging_bucket"))
            .agg(F.count(F.lit(1)).alias("open_lines"),
                 F.sum("_open").cast("decimal(28,2)").alias("outstanding_total"),
                 F.count_distinct("claimid").alias("distinct_claims")))


def transaction_type_summary(financials: DataFrame) -> DataFrame:
    """Lines, distinct claims, amount and outstanding per ledger fact transaction type."""
    return financials.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("claim_id").alias("distinct_claims"),
        F.sum("transaction_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("outstanding_balance").cast("decimal(28,2)").alias("total_outstanding"))


def outstanding_by_payer(financials: DataFrame, claims: DataFrame,
                         payers: DataFrame) -> DataFrame:
    """Charges, payments and outstanding balance per claim primary payer.

    Ledger fact lines are first aggregated per claim (one row per claim), then joined to the
    claim's payer (one row per claim), then aggregated per payer; names come last.
    """
    ttype = F.trim("transaction_type")
    per_claim = financials.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.when(ttype == "CHARGE", F.col("transaction_amount"))).alias("_charged"),
        F.sum(F.when(ttype == "PAYMENT", F.col("transaction_amount"))).alias("_paid"),
        F.sum("outstanding_balance").alias("_outstanding"))
    with_payer = per_claim.join(
        claim_primary_payer(claims).withColumnRenamed("id", "claim_id"), "claim_id", "left")
    per_payer = with_payer.groupBy("payer_key").agg(
        F.sum("_lines").cast("long").alias("line_items"),
        _sum_or_zero(F.col("_charged")).alias("charged"),
        _sum_or_zero(F.col("_paid")).alias("paid"),
        _sum_or_zero(F.col("_outstanding")).alias("outstanding"))
    names = payers.groupBy(F.col("id").alias("payer_key")).agg(F.min("name").alias("payer_name"))
    return per_payer.join(names, "payer_key", "left").select(
        "payer_key", "payer_name", "line_items", "charged", "paid", "outstanding")


def collection_rate_by_facility_month(ledger: DataFrame) -> DataFrame:
    """Monthly charges, payments and collection rate per place of service.

    Only CHARGE and PAYMENT lines with a valid service day count; the rate is NULL when a month
    has no charges.
    """
    kind = F.upper(F.trim("type"))
    lines = (ledger.select(F.col("placeofservice").alias("facility_key"),
                           valid_day("fromdate").alias("_day"), kind.alias("_kind"),
                           money("amount").alias("_amount"))
             .where(F.col("_day").isNotNull() & F.col("_kind").isin("CHARGE", "PAYMENT")))
    monthly = lines.groupBy("facility_key", month_start("_day").alias("month")).agg(
        _sum_or_zero(F.when(F.col("_kind") == "CHARGE", F.col("_amount"))).alias("charges"),
        _sum_or_zero(F.when(F.col("_kind") == "PAYMENT", F.col("_amount"))).alias("payments"))
    return monthly.withColumn("collection_rate_pct", percent("payments", "charges"))


def top_procedures_by_charge(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k procedure codes with the largest charged amount; ties by code ascending.

    The limit is the point of this report. Spark computes it as a per-task top-k merged once,
    so only k rows per task move.
    """
    charges = ledger.where(type_is("type", "CHARGE") & (F.trim("procedure") != ""))
    per_code = charges.groupBy(F.col("procedure").alias("procedure_code")).agg(
        F.count(F.lit(1)).alias("charge_lines"),
        _sum_or_zero(money("amount")).alias("charged_amount"))
    top = per_code.orderBy(F.col("charged_amount").desc(), F.col("procedure_code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("charged_amount").desc(),
                                              F.col("procedure_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "procedure_code", "charge_lines",
                      "charged_amount")


def medication_coverage_by_payer(medications: DataFrame, payers: DataFrame) -> DataFrame:
    """Prescription cost and insurer-covered share per payer (NULL payer its own group)."""
    per_payer = medications.groupBy(F.col("payer").alias("payer_key")).agg(
        F.count(F.lit(1)).alias("prescriptions"),
        _sum_or_zero(money("totalcost")).alias("total_cost"),
        _sum_or_zero(money("payer_coverage")).alias("covered"))
    names = payers.groupBy(F.col("id").alias("payer_key")).agg(F.min("name").alias("payer_name"))
    return (per_payer.join(names, "payer_key", "left")
            .select("payer_key", "payer_name", "prescriptions", "total_cost", "covered",
                    percent("covered", "total_cost").alias("coverage_pct")))


def claim_status_summary(claims: DataFrame) -> DataFrame:
    """Claims, rows and patient balances per current claim status.

    Status is currentstatus trimmed and upper-cased (blank or NULL is UNKNOWN). A claim id whose
    re-sent rows carry different statuses counts under each. Per status and claim, the patient
    balance is the claim's largest valid outstandingp; claims are first reduced to one row per
    (status, claim id), so the per-status totals never count a re-sent claim twice.
    """
    status = F.upper(F.trim("currentstatus"))
    per_claim = (claims.where(F.col("id").isNotNull())
                 .select(F.when(status.isNull() | (status == ""), F.lit("UNKNOWN"))
                         .otherwise(status).alias("claim_status"), "id",
                         money("outstandingp").alias("_owed"))
                 .groupBy("claim_status", "id")
                 .agg(F.count(F.lit(1)).alias("_rows"), F.max("_owed").alias("_owed")))
    return per_claim.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("_rows").cast("long").alias("claim_rows"),
        _sum_or_zero(F.col("_owed")).alias("patient_balance"),
        F.count_if(F.col("_owed") > 0).alias("claims_with_patient_balance"))


def daily_facility_charges(ledger: DataFrame) -> DataFrame:
    """Charge lines and charged amount per place of service and service day.

    Lines with type CHARGE (trimmed, any case) and a valid service day count, repeats included;
    a NULL place of service is a group of its own; the amount is 0.00 when no value is valid.
    """
    charges = (ledger.select(F.col("placeofservice").alias("facility_key"),
                             valid_day("fromdate").alias("service_day"),
                             money("amount").alias("_amount"), "type")
               .where(type_is("type", "CHARGE") & F.col("service_day").isNotNull()))
    return charges.groupBy("facility_key", "service_day").agg(
        F.count(F.lit(1)).alias("charge_lines"), _sum_or_zero(F.col("_amount")).alias("charged_amount"))


def transfer_imbalances(ledger: DataFrame) -> DataFrame:
    """Claims whose amounts transferred out and in differ, as a double-entry check.

    Lines that are equal in every column count once. A line without a valid amount adds nothing
    to the sums; invalid_lines counts those.
    """
    goes_out, comes_in = type_is("type", "TRANSFEROUT"), type_is("type", "TRANSFERIN")
    lines = (ledger.where(F.col("claimid").isNotNull() & (goes_out | comes_in)).distinct()
             .select(F.col("claimid").alias("claim_id"), goes_out.alias("_out"),
                     money("amount").alias("_amount")))
    sums = lines.groupBy("claim_id").agg(
        _sum_or_zero(F.when(F.col("_out"), F.col("_amount"))).alias("transferred_out"),
        _sum_or_zero(F.when(~F.col("_out"), F.col("_amount"))).alias("transferred_in"),
        F.count_if(F.col("_amount").isNull()).alias("invalid_lines"))
    return sums.where("transferred_out != transferred_in").select(
        "claim_id", "transferred_out", "transferred_in",
        (F.col("transferred_out") - F.col("transferred_in")).cast("decimal(28,2)")
        .alias("difference"), "invalid_lines")
