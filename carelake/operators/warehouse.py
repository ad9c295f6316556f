"""Star-schema loads: five dimensions and three facts shaped from the staging extracts.

Each load is a narrow projection of one or more staging tables (no shuffle), except the code
dimension, which groups codes, and the generated ids of the event and observation facts.
Bad values become NULL through the safe parsers; loads never fail on dirty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import int_value, label_key, money, numeric_result, valid_day, valid_time
from carelake.functions.frames import join_lookup

# Event types of the clinical timeline and the code type each one's codes belong to.
EVENT_CODE_TYPES = {"CONDITION": "DIAGNOSIS", "PROCEDURE": "PROCEDURE", "IMMUNIZATION": "VACCINE"}


def null_text() -> F.Column:
    return F.lit(None).cast("string")


#: Buckets in which rows are numbered; fixed, so that ids don't depend on the cluster.
ID_BUCKETS = 4096


def dense_ids(df: DataFrame, name: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """Add a column numbering the rows 1..n, each value exactly once, without a global sort.

    A row's id depends on the rows alone: a hash of all its columns names its bucket, rows are
    numbered within their bucket in the order of all columns, and each bucket begins where the
    one before it ends. So a rerun, another split of the files or more executors give the same
    ids. The offsets have one row per bucket. Raise `buckets` (for every run of a table alike)
    when a bucket no longer sorts well in one task.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).alias("_bucket")
    marked = df.select(bucket, "*")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*df.columns))
    return (marked.withColumn("_place", place).join(F.broadcast(offsets), "_bucket")
            .select((F.col("_offset") + F.col("_place")).cast("long").alias(name), *df.columns))


def dim_patients(stg_patients: DataFrame) -> DataFrame:
    """Patient dimension: one row per registration row, fourteen columns, dates and income typed."""
    p = stg_patients
    return p.select(
        p["id"].alias("patient_key"),
        valid_day(p["birthdate"]).alias("birth_date"),
        valid_day(p["deathdate"]).alias("death_date"),
        p["ssn"],
        p["first"].alias("first_name"),
        p["last"].alias("last_name"),
        p["marital"].alias("marital_status"),
        p["race"], p["ethnicity"], p["gender"],
        money(p["income"]).alias("income"),
        p["city"], p["state"], p["county"])


def dim_providers(stg_providers: DataFrame) -> DataFrame:
    """Clinician dimension: five provider columns renamed, values unchanged."""
    p = stg_providers
    return p.select(p["id"].alias("provider_key"), p["organization"].alias("organization_id"),
                    p["name"].alias("provider_name"), p["gender"], p["specialty"])


def dim_organizations(stg_organizations: DataFrame) -> DataFrame:
    """Facility dimension: six columns renamed; ZIP and the WKT location stay text."""
    o = stg_organizations
    return o.select(o["id"].alias("organization_key"), o["name"].alias("facility_name"),
                    o["city"], o["state"], o["zip"], o["location"].alias("location_wkt"))


def dim_payers(stg_payers: DataFrame) -> DataFrame:
    """Insurer dimension: id, name, ownership, typed revenue and member count."""
    p = stg_payers
    return p.select(p["id"].alias("payer_key"), p["name"].alias("payer_name"),
                    p["ownership"].alias("ownership_type"), money(p["revenue"]).alias("revenue"),
                    int_value(p["unique_customers"]).alias("unique_customers"))


def dim_medical_codes(conditions: DataFrame, procedures: DataFrame, medications: DataFrame,
                      immunizations: DataFrame) -> DataFrame:
    """Code dimension: one row per (code, code type), with one description per pair.

    The description is the smallest non-null one comparing lower-cased text first, then the
    exact text. Codes compare exactly. The grouping runs as a partial aggregate in every scan
    task before the shuffle, so a very frequent code costs one row per task.
    """
    tagged = [
        src.where(F.col("code").isNotNull()).select(
            F.col("code").alias("code_key"), F.lit(code_type).alias("code_type"),
            F.col("description"))
        for src, code_type in [(conditions, "DIAGNOSIS"), (procedures, "PROCEDURE"),
                               (medications, "MEDICATION"), (immunizations, "VACCINE")]]
    codes = reduce(DataFrame.unionByName, tagged)
    best = F.min(F.when(F.col("description").isNotNull(),
                        F.struct(F.lower("description").alias("k"), F.col("description").alias("d"))))
    return (codes.groupBy("code_key", "code_type").agg(best.alias("_best"))
            .select("code_key", "code_type", F.col("_best.d").alias("code_description")))


def clinical_events(encounters: DataFrame, conditions: DataFrame, procedures: DataFrame,
                    immunizations: DataFrame) -> DataFrame:
    """The clinical timeline without its generated id: four sources stacked, repeats kept.

    Encounters need an id; diagnoses, procedures and vaccinations need an encounter and a
    patient. Child events carry no provider or facility (see `inherit_encounter_context`).
    """
    enc = encounters.where(F.col("id").isNotNull()).select(
        F.col("id").alias("encounter_id"), F.col("patient").alias("patient_key"),
        F.col("provider").alias("provider_key"), F.col("organization").alias("organization_key"),
        valid_time("start").alias("event_date"), F.lit("ENCOUNTER").alias("event_type"),
        F.col("code").alias("medical_code"), money("base_encounter_cost").alias("base_cost"))

    def child(df: DataFrame, event_type: str, date_col: str, cost: F.Column) -> DataFrame:
        return df.where(F.col("encounter").isNotNull() & F.col("patient").isNotNull()).select(
            F.col("encounter").alias("encounter_id"), F.col("patient").alias("patient_key"),
            null_text().alias("provider_key"), null_text().alias("organization_key"),
            valid_time(date_col).alias("event_date"), F.lit(event_type).alias("event_type"),
            F.col("code").alias("medical_code"), cost.alias("base_cost"))

    return reduce(DataFrame.unionByName, [
        enc,
        child(conditions, "CONDITION", "start", F.lit(0).cast("decimal(18,2)")),
        child(procedures, "PROCEDURE", "start", money("base_cost")),
        child(immunizations, "IMMUNIZATION", "date", money("base_cost")),
    ])


def fact_clinical_events(encounters: DataFrame, conditions: DataFrame, procedures: DataFrame,
                         immunizations: DataFrame) -> DataFrame:
    """Clinical event fact: the stacked timeline with event_id numbered 1..n."""
    return dense_ids(clinical_events(encounters, conditions, procedures, immunizations), "event_id")


def fact_claims_financials(ledger: DataFrame) -> DataFrame:
    """Ledger fact: identified lines, typed day and money, transaction type upper-cased.

    The payer is left NULL here; `backfill_claim_payer` fills it from the claim.
    """
    t = ledger.where(F.col("id").isNotNull() & F.col("claimid").isNotNull()
                     & F.col("patientid").isNotNull())
    return t.select(
        F.col("id").alias("transaction_id"), F.col("claimid").alias("claim_id"),
        F.col("patientid").alias("patient_key"), F.col("providerid").alias("provider_key"),
        null_text().alias("payer_key"), valid_day("fromdate").alias("service_date"),
        F.upper("type").alias("transaction_type"), money("amount").alias("transaction_amount"),
        money("outstanding").alias("outstanding_balance"))


def observation_rows(observations: DataFrame) -> DataFrame:
    """Observation fact rows without the generated id."""
    o = observations.where(F.col("encounter").isNotNull() & F.col("patient").isNotNull()
                           & F.col("code").isNotNull())
    return o.select(
        F.col("encounter").alias("encounter_id"), F.col("patient").alias("patient_key"),
        valid_time("date").alias("observation_date"), F.col("code").alias("observation_code"),
        F.col("value").alias("result_value"),
        F.when(label_key("type") == "NUMERIC", numeric_result("value")).alias("result_numeric"),
        F.col("units").alias("measurement_units"))


def fact_observations(observations: DataFrame) -> DataFrame:
    """Observation fact: linked results, raw value kept, numeric results parsed to 4 places."""
    return dense_ids(observation_rows(observations), "observation_id")


def typed_encounters(encounters: DataFrame) -> DataFrame:
    """The raw encounter extract with times and money typed; bad values become NULL."""
    return encounters.select(
        "id", "patient", "encounterclass",
        valid_time("start").alias("start_time"), valid_time("stop").alias("stop_time"),
        money("base_encounter_cost").alias("base_encounter_cost"),
        money("total_claim_cost").alias("total_claim_cost"),
        money("payer_coverage").alias("payer_coverage"))


def inherit_encounter_context(events: DataFrame) -> DataFrame:
    """Fill missing provider and facility of events from their encounter's ENCOUNTER rows.

    Each column takes the smallest non-null value among ENCOUNTER rows of the same encounter id,
    independently; non-null values never change and the row count is kept. The encounter side
    is first reduced to one row per id, so the join multiplies nothing.
    """
    context = (events.where(F.col("event_type") == "ENCOUNTER")
               .groupBy("encounter_id")
               .agg(F.min("provider_key").alias("_provider"),
                    F.min("organization_key").alias("_organization")))
    joined = events.join(context, "encounter_id", "left")
    return joined.select(
        "encounter_id", "patient_key",
        F.coalesce("provider_key", "_provider").alias("provider_key"),
        F.coalesce("organization_key", "_organization").alias("organization_key"),
        "event_date", "event_type", "medical_code", "base_cost")


def describe_event_codes(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach each event's code description through the code and its code type.

    Event types translate to code types (CONDITION to DIAGNOSIS, IMMUNIZATION to VACCINE);
    encounters have no code rows. The code dimension has one row per (code, type), so the left
    join keeps every event exactly once.
    """
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_CODE_TYPES.items() for x in kv])
    keyed = events.withColumn("_code_type", F.try_element_at(mapping, F.col("event_type")))
    lookup = codes.select(F.col("code_key").alias("medical_code"),
                          F.col("code_type").alias("_code_type"), "code_description")
    return join_lookup(keyed, lookup, ["medical_code", "_code_type"]).select(
        "encounter_id", "patient_key", "event_date", "event_type", "medical_code",
        "code_description")


def claim_primary_payer(claims: DataFrame) -> DataFrame:
    """One row per claim id: its smallest non-null primary payer."""
    return claims.groupBy("id").agg(F.min("primarypayer").alias("payer_key"))


def backfill_claim_payer(financials: DataFrame, claims: DataFrame) -> DataFrame:
    """Ledger fact lines with payer_key taken from their claim's primary payer.

    Claims are reduced to one row per id before the join, so ledger lines are never multiplied.
    """
    payer = claim_primary_payer(claims).withColumnRenamed("id", "claim_id")
    return financials.drop("payer_key").join(payer, "claim_id", "left")


def backfilled_payer_lines(financials: DataFrame, claims: DataFrame) -> DataFrame:
    """transaction_id, claim_id, payer_key per ledger fact line."""
    return backfill_claim_payer(financials, claims).select("transaction_id", "claim_id",
                                                           "payer_key")
