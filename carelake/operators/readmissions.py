"""30-day readmissions: visit gaps, flags, rates, breakdowns and care episodes.

Visits of a patient are ordered by start time, then encounter id; a visit's gap is the number of
calendar days between its start day and the previous visit's start day, and a gap of at most
`days` (30) is a readmission. Every encounter row with an id, a patient and a valid start counts,
whatever its class, and repeated rows count as visits.

Scale design. A plain `lag` over a window partitioned by patient puts all of a patient's visits
in one task, and one patient (for example a placeholder record that collects unidentified
emergency visits) can hold a large share of all rows. Here work is split by (patient, day):

* Rows of the same patient and day follow each other, so every row after the first row of its
  day has a gap of 0 and is a readmission.
* Only the first row of each patient-day needs the previous visit, which is the last visit of the
  patient's previous active day. That comes from a per-patient window over the patient-day
  summary: one row per patient and day, whatever the number of visits.

Rates and breakdowns are aggregates of the summary plus row-level counts, which Spark computes
with map-side partial aggregation, so the rows themselves are never sorted per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import (
    age_band,
    completed_years,
    money,
    month_start,
    percent,
    type_is,
    valid_day,
    valid_time,
)

READMISSION_DAYS = 30


def encounter_rows(encounters: DataFrame, *extra: str) -> DataFrame:
    """Encounter rows that take part in readmission measures.

    Rows need a non-null id and patient and a valid start; repeated rows and ids all count.
    Columns: patient_key, encounter_id, visit_start, visit_day, plus the raw `extra` columns.
    """
    start = valid_time("start")
    return (encounters.select("id", "patient", start.alias("visit_start"), *extra)
            .where(F.col("id").isNotNull() & F.col("patient").isNotNull()
                   & F.col("visit_start").isNotNull())
            .select(F.col("patient").alias("patient_key"), F.col("id").alias("encounter_id"),
                    "visit_start", F.to_date("visit_start").alias("visit_day"), *extra))


def patient_days(rows: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """One row per (patient, visit day) with the readmission state of its first visit.

    Columns: patient_key, visit_day, visits (rows that day), first_start and first_id (the first
    row of the day in visit order), last_start (start of the day's last row), prev_day and
    prev_last_start (the patient's previous visit day and its last start), gap_days (days from
    prev_day), first_is_readmission (0/1; 0 for a patient's first visit) and readmissions (rows of
    the day that are readmissions: every row after the first, plus the first when flagged).
    """
    summary = rows.groupBy("patient_key", "visit_day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min(F.struct("visit_start", "encounter_id")).alias("_first"),
        F.max("visit_start").alias("last_start"))
    by_patient = Window.partitionBy("patient_key").orderBy("visit_day")
    with_prev = summary.select(
        "patient_key", "visit_day", "visits",
        F.col("_first.visit_start").alias("first_start"),
        F.col("_first.encounter_id").alias("first_id"),
        "last_start",
        F.lag("visit_day").over(by_patient).alias("prev_day"),
        F.lag("last_start").over(by_patient).alias("prev_last_start"))
    gap = F.datediff("visit_day", "prev_day")
    flag = F.when(gap <= days, 1).otherwise(0)
    return with_prev.select(
        "*", gap.alias("gap_days"), flag.alias("first_is_readmission"),
        (F.col("visits") - 1 + flag).cast("long").alias("readmissions"))


def readmission_rate(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Network-wide rate: one row of total_encounters, total_readmissions, readmission_rate_pct.

    The denominator includes first visits. With no repeat visit anywhere, the readmission count
    and rate are NULL rather than 0.
    """
    pd_ = patient_days(encounter_rows(encounters), days)
    totals = pd_.agg(
        F.coalesce(F.sum("visits"), F.lit(0)).cast("long").alias("total_encounters"),
        F.sum("readmissions").cast("long").alias("_readmissions"),
        (F.coalesce(F.sum("visits"), F.lit(0)) - F.count_if(F.col("prev_day").isNull()))
        .alias("_repeats"))
    readmissions = F.when(F.col("_repeats") > 0, F.col("_readmissions"))
    return totals.select(
        "total_encounters",
        readmissions.alias("total_readmissions"),
        F.when(F.col("_repeats") > 0, percent(F.col("_readmissions"), F.col("total_encounters")))
        .alias("readmission_rate_pct"))


def visit_gaps(encounters: DataFrame) -> DataFrame:
    """One row per repeat visit: the previous visit's start and the calendar days since it.

    Within a patient-day the previous row comes from a window over that day's rows. For the first
    row of a day it is the last row of the patient's previous active day, found by a window over
    the first and last rows alone: two for each patient and day, whatever the number of visits.
    Both parts read one shuffle of the encounters by patient and day.
    """
    rows = encounter_rows(encounters)
    in_day = Window.partitionBy("patient_key", "visit_day").orderBy("visit_start", "encounter_id")
    placed = rows.select("*", F.lag("visit_start").over(in_day).alias("_previous"),
                         F.lead("visit_start").over(in_day).isNull().alias("_is_last"))
    is_first = F.col("_previous").isNull()
    across_days = Window.partitionBy("patient_key").orderBy("visit_day", ~is_first)
    firsts = (placed.where(is_first | F.col("_is_last"))
              .withColumn("_earlier", F.lag("visit_start").over(across_days))
              .where(is_first & F.col("_earlier").isNotNull())
              .withColumn("_previous", F.col("_earlier")).drop("_earlier"))
    return placed.where(~is_first).unionByName(firsts).select(
        "patient_key", "encounter_id", F.col("visit_start").alias("current_visit_date"),
        F.col("_previous").alias("previous_visit_date"),
        F.datediff("visit_day", F.to_date("_previous")).cast("int").alias("days_between_visits"))


def readmission_flags(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Each repeat visit flagged 1 when its gap is at most `days` (same day included), else 0."""
    gaps = visit_gaps(encounters)
    return gaps.select("encounter_id", "days_between_visits",
                       F.when(F.col("days_between_visits") <= days, 1).otherwise(0)
                       .cast("int").alias("is_readmission"))


def _breakdown(rows: DataFrame, group_col: str, days: int) -> DataFrame:
    """Encounters and readmissions per value of a row attribute `group_col`.

    Readmissions in a group are its rows, less the first rows of patient-days that fall in it,
    plus those first rows that are flagged. The first row of a patient-day is the smallest in
    (start, id, group value) order. Both parts are plain aggregates.
    """
    summary_input = rows.groupBy("patient_key", "visit_day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min(F.struct("visit_start", "encounter_id", group_col)).alias("_first"),
        F.max("visit_start").alias("last_start"))
    by_patient = Window.partitionBy("patient_key").orderBy("visit_day")
    firsts = summary_input.select(
        F.col(f"_first.{group_col}").alias(group_col),
        F.when(F.datediff("visit_day", F.lag("visit_day").over(by_patient)) <= days, 1)
        .otherwise(0).alias("_flag"))
    first_counts = firsts.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_firsts"), F.sum("_flag").alias("_flagged"))
    row_counts = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("encounters"))
    # Group values may be NULL, a group of its own, so the two parts join null-safely.
    joined = row_counts.join(first_counts,
                             row_counts[group_col].eqNullSafe(first_counts[group_col]), "left")
    readmissions = (F.col("encounters") - F.coalesce("_firsts", F.lit(0))
                    + F.coalesce("_flagged", F.lit(0))).cast("long")
    return joined.select(row_counts[group_col], "encounters", readmissions.alias("readmissions"))


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate_pct", percent("readmissions", "encounters"))


def readmission_rate_by_facility(encounters: DataFrame, organizations: DataFrame,
                                 days: int = READMISSION_DAYS) -> DataFrame:
    """Encounters, readmissions and rate per facility of the returning visit.

    Facility names are the smallest name per facility id; they are joined after aggregation,
    so the join sees one row per facility.
    """
    rows = encounter_rows(encounters, "organization")
    counts = _breakdown(rows, "organization", days).withColumnRenamed(
        "organization", "organization_key")
    names = organizations.groupBy(F.col("id").alias("organization_key")).agg(
        F.min("name").alias("facility_name"))
    return _with_rate(counts.join(names, "organization_key", "left").select(
        "organization_key", "facility_name", "encounters", "readmissions"))


def readmission_rate_by_provider(encounters: DataFrame, providers: DataFrame,
                                 days: int = READMISSION_DAYS) -> DataFrame:
    """Encounters, readmissions and rate per clinician of the returning visit.

    Names and specialties are the smallest non-null values per clinician id, joined after
    aggregation, so the join sees one row per clinician. NULL provider is a group of its own.
    """
    rows = encounter_rows(encounters, "provider")
    counts = _breakdown(rows, "provider", days).withColumnRenamed("provider", "provider_key")
    attrs = providers.groupBy(F.col("id").alias("provider_key")).agg(
        F.min("name").alias("provider_name"), F.min("specialty").alias("specialty"))
    return _with_rate(counts.join(attrs, "provider_key", "left").select(
        "provider_key", "provider_name", "specialty", "encounters", "readmissions"))


def readmission_rate_by_class(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per encounter class (trimmed, lower case; blank is NULL) of the returning visit."""
    rows = encounter_rows(encounters, "encounterclass").withColumn(
        "encounter_class", encounter_class())
    return _with_rate(_breakdown(rows, "encounter_class", days))


def monthly_readmission_trend(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per calendar month of the visit's own start; gaps may cross month ends."""
    rows = encounter_rows(encounters).withColumn("month", month_start("visit_day"))
    return _with_rate(_breakdown(rows, "month", days))


def readmission_rate_by_payer_ownership(encounters: DataFrame, payers: DataFrame,
                                        days: int = READMISSION_DAYS) -> DataFrame:
    """Per insurer ownership type of the returning visit (trimmed, upper case; else UNKNOWN).

    Rows are first reduced to counts per payer id, then the insurer table (one row per id) is
    joined to those counts, so the lookup never touches encounter rows.
    """
    rows = encounter_rows(encounters, "payer")
    per_payer = _breakdown(rows, "payer", days)
    own = F.upper(F.trim("ownership"))
    ownership = payers.groupBy(F.col("id").alias("payer")).agg(
        F.min(F.when(own != "", own)).alias("_ownership"))
    joined = per_payer.join(ownership, "payer", "left")
    return _with_rate(joined.groupBy(
        F.coalesce("_ownership", F.lit("UNKNOWN")).alias("ownership_type")).agg(
        F.sum("encounters").cast("long").alias("encounters"),
        F.sum("readmissions").cast("long").alias("readmissions")))


def patient_birth_dates(patients: DataFrame) -> DataFrame:
    """One row per patient id with its earliest valid birth and death dates."""
    return patients.groupBy(F.col("id").alias("patient_key")).agg(
        F.min(valid_day("birthdate")).alias("birth_date"),
        F.min(valid_day("deathdate")).alias("death_date"))


def readmission_rate_by_age_group(encounters: DataFrame, patients: DataFrame,
                                  days: int = READMISSION_DAYS) -> DataFrame:
    """Per age band at the returning visit's start day.

    Age depends only on the patient and the visit day, so the patient-day summary (one row per
    patient and day) is joined to birth dates instead of the encounter rows.
    """
    summary = patient_days(encounter_rows(encounters), days)
    births = patient_birth_dates(patients).select("patient_key", "birth_date")
    aged = summary.join(births, "patient_key", "left").withColumn(
        "age_group", age_band(completed_years("birth_date", "visit_day")))
    return _with_rate(aged.groupBy("age_group").agg(
        F.sum("visits").cast("long").alias("encounters"),
        F.sum("readmissions").cast("long").alias("readmissions")))


def readmission_episodes(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Chain visits into care episodes; each readmission joins the episode of the visit before it.

    A visit that is not a readmission opens an episode. Since every visit after the first of its
    day is a readmission, episodes open only at the first visit of a patient-day, and episode
    numbers are a running count over the patient-day summary.
    """
    summary = patient_days(encounter_rows(encounters), days)
    opens = F.when(F.col("first_is_readmission") == 1, 0).otherwise(1)
    running = Window.partitionBy("patient_key").orderBy("visit_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = summary.withColumn("_episode", F.sum(opens).over(running))
    episodes = numbered.groupBy("patient_key", "_episode").agg(
        F.min(F.struct("first_start", "first_id")).alias("_open"),
        F.max("last_start").alias("last_visit_start"),
        F.sum("visits").cast("long").alias("visit_count"))
    return episodes.select(
        "patient_key", F.col("_open.first_id").alias("first_encounter_id"),
        F.col("_open.first_start").alias("episode_start"), "last_visit_start", "visit_count")


def post_discharge_readmissions(encounters: DataFrame, days: int = READMISSION_DAYS,
                                classes: list[str] | None = None) -> DataFrame:
    """Readmission rate measured from discharge rather than from the previous start.

    A visit's prior discharge is the latest valid stop among the patient's earlier visits (start,
    then id order). It is a readmission when it starts at or after that stop and within `days`
    calendar days of the stop's day. An optional set of encounter classes (trimmed, any case)
    filters rows first. The running maximum is split like the gaps: within a patient-day by a
    window over that day's rows, and across days by a running maximum over the patient-day
    summary.
    """
    rows = encounter_rows(encounters, "encounterclass", "stop").withColumn(
        "visit_stop", valid_time("stop"))
    if classes:
        wanted = [c.strip().lower() for c in classes]
        rows = rows.where(F.lower(F.trim("encounterclass")).isin(wanted))
    in_day = (Window.partitionBy("patient_key", "visit_day")
              .orderBy("visit_start", "encounter_id", "visit_stop")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = rows.withColumn("_prior_in_day", F.max("visit_stop").over(in_day))
    day_max = rows.groupBy("patient_key", "visit_day").agg(F.max("visit_stop").alias("_day_stop"))
    earlier = Window.partitionBy("patient_key").orderBy("visit_day").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_days = day_max.select("patient_key", "visit_day",
                                F.max("_day_stop").over(earlier).alias("_prior_days"))
    joined = ranked.join(prior_days, ["patient_key", "visit_day"], "left")
    prior = F.greatest("_prior_in_day", "_prior_days")
    is_readmission = (prior.isNotNull() & (F.col("visit_start") >= prior)
                      & (F.datediff("visit_day", F.to_date(prior)) <= days))
    totals = joined.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count(prior).alias("_with_prior"),
        F.count_if(is_readmission).alias("_readmissions"))
    has_prior = F.col("_with_prior") > 0
    return totals.select(
        "total_encounters",
        F.when(has_prior, F.col("_readmissions")).alias("total_readmissions"),
        F.when(has_prior, percent("_readmissions", "total_encounters"))
        .alias("readmission_rate_pct"))


def patient_activity_summary(encounters: DataFrame, ledger: DataFrame,
                             days: int = READMISSION_DAYS) -> DataFrame:
    """Per patient: visits, first and last visit, readmissions, charged and outstanding money.

    Both sides are aggregated to one row per patient before a full outer join.
    """
    summary = patient_days(encounter_rows(encounters), days)
    visits = summary.groupBy("patient_key").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.min("first_start").alias("first_visit"),
        F.max("last_start").alias("last_visit"),
        F.sum("readmissions").cast("long").alias("readmissions"))
    amount = money("amount")
    billed = (ledger.where(F.col("patientid").isNotNull())
              .groupBy(F.col("patientid").alias("patient_key"))
              .agg(F.sum(F.when(type_is("type", "CHARGE"), amount)).alias("charged"),
                   F.sum(money("outstanding")).alias("outstanding")))
    zero = F.lit(0).cast("decimal(28,2)")
    return visits.join(billed, "patient_key", "full").select(
        "patient_key",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        "first_visit", "last_visit",
        F.coalesce("readmissions", F.lit(0)).cast("long").alias("readmissions"),
        F.coalesce("charged", zero).cast("decimal(28,2)").alias("charged"),
        F.coalesce("outstanding", zero).cast("decimal(28,2)").alias("outstanding"))


def encounter_class(c: str = "encounterclass") -> F.Column:
    """Encounter class trimmed and lower-cased; NULL or blank becomes NULL."""
    cls = F.lower(F.trim(c))
    return F.when(cls != "", cls)
