"""Tables behind the clinical, financial, demographic and observation report pages.

Each report aggregates one fact first and joins dimension attributes afterwards, so joins see
one row per group rather than fact rows. Dimension lookups are reduced to one row per key
(smallest value) so they never multiply facts; adaptive execution broadcasts them once their
measured size is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import (
    age_band,
    birth_cohort,
    blank_to_null,
    completed_years,
    decode_marital,
    month_start,
    percent,
    ratio_half_up,
    standardize_label,
    valid_day,
    valid_time,
)
from carelake.functions.frames import join_lookup

DEFAULT_AS_OF = "2024-12-31"


def _unit(c: str = "measurement_units") -> F.Column:
    """Measurement unit compared trimmed and case-insensitively; blank becomes NULL."""
    u = F.upper(F.trim(c))
    return F.when(u != "", u)


def encounter_volume_by_month(events: DataFrame) -> DataFrame:
    """Events, distinct patients and base cost per month and event type."""
    return (events.where(F.col("event_date").isNotNull())
            .groupBy(month_start("event_date").alias("month"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("patient_key").alias("distinct_patients"),
                 F.sum("base_cost").cast("decimal(28,2)").alias("total_base_cost")))


def smallest_per_key(df: DataFrame, key: str, alias: str, **columns: str) -> DataFrame:
    """One row per key value with the smallest non-null value of each named column."""
    return df.groupBy(F.col(key).alias(alias)).agg(
        *[F.min(src).alias(out) for out, src in columns.items()])


def facility_utilization(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per facility: encounters, distinct patients, base cost and share of all encounters.

    The share's denominator is the number of all encounter rows, a scalar subquery.
    """
    enc = events.where(F.col("event_type") == "ENCOUNTER")
    per_facility = enc.groupBy("organization_key").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_key").alias("distinct_patients"),
        F.sum("base_cost").cast("decimal(28,2)").alias("total_base_cost"))
    names = smallest_per_key(organizations, "id", "organization_key", facility_name="name")
    total = enc.agg(F.count(F.lit(1))).scalar()
    return (per_facility.join(names, "organization_key", "left")
            .select("organization_key", "facility_name", "encounters", "distinct_patients",
                    "total_base_cost", percent("encounters", total).alias("encounter_share_pct")))


def encounter_class_mix(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Share of each encounter class among a facility's encounter rows of a year.

    Classes are compared trimmed and in lower case; a blank one counts as NULL. A NULL facility
    is a facility of its own. Rows without an id or a valid start aren't counted.
    """
    name = F.lower(F.trim("encounterclass"))
    counts = (encounters.where(F.col("id").isNotNull())
              .select(F.col("organization").alias("organization_key"),
                      F.year(valid_time("start")).alias("year"),
                      F.when(name != "", name).alias("encounter_class"))
              .where(F.col("year").isNotNull())
              .groupBy("organization_key", "year", "encounter_class")
              .agg(F.count(F.lit(1)).alias("encounters")))
    total = F.sum("encounters").over(Window.partitionBy("organization_key", "year"))
    names = smallest_per_key(organizations, "id", "organization_key", facility_name="name")
    return (counts.withColumn("_total", total).join(names, "organization_key", "left")
            .select("organization_key", "facility_name", "year", "encounter_class", "encounters",
                    percent("encounters", F.col("_total")).alias("class_share_pct")))


def provider_workload(events: DataFrame, providers: DataFrame) -> DataFrame:
    """Encounters and distinct patients per clinician, with specialty and organization."""
    enc = events.where(F.col("event_type") == "ENCOUNTER")
    per_provider = enc.groupBy("provider_key").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_key").alias("distinct_patients"))
    attrs = smallest_per_key(providers, "id", "provider_key", provider_name="name",
                             specialty="specialty", organization_id="organization")
    return per_provider.join(attrs, "provider_key", "left").select(
        "provider_key", "provider_name", "specialty", "organization_id", "encounters",
        "distinct_patients")


def payer_mix(payers_dim: DataFrame) -> DataFrame:
    """Insurers, members and revenue per ownership type (trimmed, upper case; else UNKNOWN)."""
    own = F.upper(F.trim("ownership_type"))
    return (payers_dim.distinct()
            .groupBy(F.when(own.isNull() | (own == ""), F.lit("UNKNOWN")).otherwise(own)
                     .alias("ownership_type"))
            .agg(F.count_distinct("payer_key").alias("payers"),
                 F.sum("unique_customers").cast("long").alias("members"),
                 F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")))


def decoded_marital_status(patients: DataFrame) -> DataFrame:
    """Each registration row with its marital code and readable status."""
    return patients.select(F.col("id").alias("patient_key"), F.col("marital").alias("marital_code"),
                           decode_marital("marital").alias("marital_status"))


def marital_profile(patients: DataFrame) -> DataFrame:
    """Patients and share per decoded marital status.

    An id whose rows disagree counts under each of its statuses; the share's base is the number
    of distinct ids overall, a scalar subquery evaluated once.
    """
    statuses = patients.select(F.col("id"), decode_marital("marital").alias("marital_status"))
    per_status = statuses.groupBy("marital_status").agg(F.count_distinct("id").alias("patients"))
    total = patients.agg(F.count_distinct("id")).scalar()
    return per_status.select("marital_status", "patients",
                             percent("patients", total).alias("share_pct"))


def patient_age_and_cohort(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per patient id: earliest valid birth and death dates, age, age band and birth cohort.

    Age is in completed years at the earlier of death and `as_of`.
    """
    per_patient = patients.groupBy(F.col("id").alias("patient_key")).agg(
        F.min(valid_day("birthdate")).alias("birth_date"),
        F.min(valid_day("deathdate")).alias("death_date"))
    until = F.least(F.col("death_date"), F.lit(as_of).cast("date"))
    age = completed_years("birth_date", until)
    return per_patient.select(
        "patient_key", "birth_date", "death_date", age.alias("age_years"),
        age_band(age).alias("age_group"), birth_cohort("birth_date").alias("birth_cohort"))


def age_cohort_profile(patients: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients per age band and five-year birth cohort."""
    return (patient_age_and_cohort(patients, as_of)
            .groupBy("age_group", "birth_cohort")
            .agg(F.count(F.lit(1)).alias("patients")))


def patients_blanks_to_null(patients_dim: DataFrame) -> DataFrame:
    """The patient dimension with empty or white-space-only text turned into NULL."""
    text = {f.name for f in patients_dim.schema.fields if f.dataType.typeName() == "string"}
    return patients_dim.select(*[
        blank_to_null(c).alias(c) if c in text else F.col(c) for c in patients_dim.columns])


def top_patient_cities(patients: DataFrame, k: int = 10) -> DataFrame:
    """The k (city, state) pairs with the most distinct patients; ties by city, then state.

    The limit is the point of this report; Spark keeps a top-k per task and merges them once.
    """
    city, state = F.upper(F.trim("city")), F.upper(F.trim("state"))
    pairs = (patients.select(city.alias("city"), state.alias("state"), "id")
             .where(F.col("city").isNotNull() & (F.col("city") != "")
                    & F.col("state").isNotNull() & (F.col("state") != "")))
    counted = pairs.groupBy("city", "state").agg(F.count_distinct("id").alias("patients"))
    order = [F.col("patients").desc(), F.col("city").asc(), F.col("state").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "city", "state", "patients")


def observations_by_unit(observations: DataFrame) -> DataFrame:
    """Per measurement unit (trimmed, upper case): rows, patients and numeric result range."""
    rows = observations.withColumn("_unit", _unit()).where(F.col("_unit").isNotNull())
    return rows.groupBy(F.col("_unit").alias("measurement_units")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("patient_key").alias("distinct_patients"),
        F.count("result_numeric").alias("numeric_observations"),
        F.min("result_numeric").alias("min_result"),
        ratio_half_up(F.sum("result_numeric"), F.count("result_numeric"), 8, 22)
        .alias("avg_result"),
        F.max("result_numeric").alias("max_result"))


def vital_trend_by_month(observations: DataFrame) -> DataFrame:
    """Monthly count, min, mean and max of numeric results per code and unit; units never mix."""
    rows = observations.where(F.col("result_numeric").isNotNull()
                              & F.col("observation_date").isNotNull())
    return rows.groupBy("observation_code", _unit().alias("measurement_units"),
                        month_start("observation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("results"),
        F.min("result_numeric").alias("min_result"),
        ratio_half_up(F.sum("result_numeric"), F.count("result_numeric"), 8, 22)
        .alias("avg_result"),
        F.max("result_numeric").alias("max_result"))


def observation_unit_conflicts(observations: DataFrame) -> DataFrame:
    """Observation codes recorded in two or more units, with the rows per unit.

    Rows are first counted per (code, unit); the unit count per code is a window over those
    counted rows, which are few per code.
    """
    rows = observations.withColumn("_unit", _unit()).where(F.col("_unit").isNotNull())
    counted = rows.groupBy("observation_code", F.col("_unit").alias("measurement_units")).agg(
        F.count(F.lit(1)).alias("observations"))
    units = F.count(F.lit(1)).over(Window.partitionBy("observation_code"))
    return (counted.withColumn("_units", units).where(F.col("_units") >= 2)
            .select("observation_code", "measurement_units", "observations"))


def latest_vitals_per_patient(observations: DataFrame) -> DataFrame:
    """Each patient's latest numeric result per observation code and unit.

    The latest row is the maximum of (date, result), a plain aggregate: ties on the date take
    the largest result.
    """
    rows = observations.where(F.col("result_numeric").isNotNull()
                              & F.col("observation_date").isNotNull())
    latest = rows.groupBy("patient_key", "observation_code",
                          _unit().alias("measurement_units")).agg(
        F.max(F.struct("observation_date", "result_numeric")).alias("_latest"))
    return latest.select("patient_key", "observation_code", "measurement_units",
                         F.col("_latest.observation_date").alias("observed_at"),
                         F.col("_latest.result_numeric").alias("result"))


def fact_dates(events: DataFrame, financials: DataFrame, observations: DataFrame) -> DataFrame:
    """Earliest and latest day over the three facts' dates, as one row (a global aggregate)."""
    bounds = [
        events.agg(F.min(F.to_date("event_date")).alias("lo"), F.max(F.to_date("event_date")).alias("hi")),
        financials.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi")),
        observations.agg(F.min(F.to_date("observation_date")).alias("lo"),
                         F.max(F.to_date("observation_date")).alias("hi")),
    ]
    return reduce(DataFrame.unionByName, bounds).agg(F.min("lo").alias("lo"),
                                                      F.max("hi").alias("hi"))


def calendar_dim(events: DataFrame, financials: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per day from January 1 of the earliest fact year to December 31 of the latest.

    Columns: date, year, quarter, month, day, iso_weekday (Monday 1 to Sunday 7). The calendar's
    size depends on the span of years only, never on the number of fact rows.
    """
    bounds = fact_dates(events, financials, observations).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date"))
    return days.select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                       F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                       (F.weekday("date") + 1).alias("iso_weekday"))


def conformed_monthly_timeline(events: DataFrame, financials: DataFrame,
                               observations: DataFrame) -> DataFrame:
    """Events, ledger lines and amount, and observations side by side per calendar month.

    Months run from January of the earliest fact year to December of the latest; those without
    rows show 0 and 0.00. Each fact is read once: its monthly counts also give the span of years.
    They are looked up in a map of one entry per month, whatever the number of fact rows.
    """
    ev = (events.where(F.col("event_date").isNotNull())
          .groupBy(month_start("event_date").alias("month"))
          .agg(F.count(F.lit(1)).alias("events")))
    led = (financials.where(F.col("service_date").isNotNull())
           .groupBy(month_start("service_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("ledger_lines"),
                F.sum("transaction_amount").alias("ledger_amount")))
    obs = (observations.where(F.col("observation_date").isNotNull())
           .groupBy(month_start("observation_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("observations")))
    counts = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [ev, led, obs])
    names = ["events", "ledger_lines", "ledger_amount", "observations"]
    monthly = counts.groupBy("month").agg(F.struct(*[F.sum(c).alias(c) for c in names]).alias("n"))
    whole = monthly.agg(F.year(F.min("month")).alias("lo"), F.year(F.max("month")).alias("hi"),
                        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("found"))
    months = F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(1)),
                        F.expr("interval 1 month"))
    joined = (whole.where("lo is not null").select("found", F.explode(months).alias("month"))
              .select("month", F.try_element_at("found", "month").alias("n")).select("month", "n.*"))
    return joined.select(
        "month",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("ledger_lines", F.lit(0)).cast("long").alias("ledger_lines"),
        F.coalesce("ledger_amount", F.lit(0)).cast("decimal(28,2)").alias("ledger_amount"),
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"))


def facility_states(organizations: DataFrame) -> DataFrame:
    """One row per facility id with its smallest non-null state, trimmed and upper-cased."""
    return organizations.groupBy(F.col("id").alias("organization_key")).agg(
        F.min(F.upper(F.trim("state"))).alias("facility_state"))


def encounter_cost_by_state_and_year(events: DataFrame, organizations: DataFrame,
                                     states: list[str] | None = None) -> DataFrame:
    """Encounters, patients and base cost per facility state and year.

    An optional list of states filters from the facility dimension to the events (a semi-join
    on the facilities of those states), as a report filter on a dimension would.
    """
    enc = events.where((F.col("event_type") == "ENCOUNTER") & F.col("event_date").isNotNull())
    per_facility = facility_states(organizations)
    if states:
        wanted = [s.strip().upper() for s in states]
        per_facility = per_facility.where(F.col("facility_state").isin(wanted))
        enc = enc.join(per_facility.select("organization_key"), "organization_key", "left_semi")
    located = enc.join(per_facility, "organization_key", "left")
    return located.groupBy("facility_state", F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("patient_key").alias("distinct_patients"),
        F.sum("base_cost").cast("decimal(28,2)").alias("total_base_cost"))


def length_of_stay_by_class(encounters: DataFrame) -> DataFrame:
    """Visits, average and longest stay in hours per encounter class (trimmed, lower case)."""
    start, stop = valid_time("start"), valid_time("stop")
    cls = F.lower(F.trim("encounterclass"))
    rows = (encounters.select(F.when(cls != "", cls).alias("encounter_class"),
                              start.alias("_start"), stop.alias("_stop"))
            .where(F.col("_start").isNotNull() & F.col("_stop").isNotNull()
                   & (F.col("_stop") >= F.col("_start"))))
    hours = F.timestamp_diff("SECOND", F.col("_start"), F.col("_stop")) / F.lit(3600.0)
    return rows.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(hours).alias("avg_stay_hours"),
        F.max(hours).alias("max_stay_hours"))


def star_slice(fact: DataFrame, measures: dict[str, F.Column], by: list[str] | None = None,
               filters: list[tuple[DataFrame, str, str]] | None = None,
               dimensions: list[tuple[DataFrame, str, str]] | None = None) -> DataFrame:
    """Evaluate named measures on one fact, filtered and grouped by dimension attributes.

    `filters` are (dimension rows that pass, dimension key, fact key): each keeps the fact rows
    whose key is among the passing keys (a semi-join, so filters flow from dimension to fact
    only). `dimensions` are (dimension with one row per key, dimension key, fact key) whose
    attributes become available for grouping. `measures` maps names to aggregate Columns.
    """
    out = fact
    for dim, dim_key, fact_key in filters or []:
        out = out.join(dim.select(F.col(dim_key).alias(fact_key)).distinct(), fact_key, "left_semi")
    for dim, dim_key, fact_key in dimensions or []:
        out = out.join(dim.withColumnRenamed(dim_key, fact_key), fact_key, "left")
    grouped = out.groupBy(*(by or []))
    return grouped.agg(*[m.alias(name) for name, m in measures.items()])


def repair_unknown(df: DataFrame, column: str, valid: DataFrame, valid_key: str,
                   mode: str = "relabel", label: str = "Unknown") -> DataFrame:
    """Handle rows whose key is NULL or has no match: drop them, or relabel the key.

    mode 'drop' keeps only rows with a matching key (a semi-join); 'relabel' replaces a NULL or
    unmatched key with `label` and keeps every row.
    """
    keys = valid.select(F.col(valid_key).alias(column)).distinct()
    if mode == "drop":
        return df.join(keys, column, "left_semi")
    flagged = keys.withColumn("_match", F.lit(True))
    joined = join_lookup(df, flagged, [column])
    return joined.select(*[
        F.when(F.col("_match").isNull(), F.lit(label)).otherwise(F.col(c)).alias(c)
        if c == column else F.col(c) for c in df.columns])


def utilization_rollup(events: DataFrame, organizations: DataFrame) -> DataFrame:
    """Encounters, patients and base cost with true totals at twelve levels.

    Places are FACILITY, STATE and NETWORK, periods MONTH, QUARTER, YEAR and ALL. Patients are
    distinct at each level, so they don't add up. Facilities without a state, and encounters without
    a facility, count under UNKNOWN. Rows are first reduced to
    one for each patient, facility and month, and again for each patient and level, so a very busy facility is counted by many tasks.
    """
    known = organizations.select("organization_key", standardize_label(
        F.trim("state"), "UNKNOWN").alias("state"))
    cells = (events.where(F.col("event_type") == "ENCOUNTER")
             .groupBy("organization_key", F.trunc("event_date", "month").alias("month"), "patient_key")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("base_cost").alias("cost"))
             .join(known, "organization_key", "left")
             .withColumn("state", F.coalesce("state", F.lit("UNKNOWN"))))
    periods = {"MONTH": F.col("month"), "QUARTER": F.trunc("month", "quarter"),
               "YEAR": F.trunc("month", "year"), "ALL": F.lit(None).cast("date")}
    places = {"FACILITY": F.col("organization_key"), "STATE": F.col("state"),
              "NETWORK": F.lit(None).cast("string")}
    levels = [F.struct(F.lit(period).alias("period_level"), start.alias("period_start"),
                       F.lit(place).alias("place_level"), name.alias("place"))
              for period, start in periods.items() for place, name in places.items()]
    keys = ["period_level", "period_start", "place_level", "place"]
    per_patient = (cells.select(F.explode(F.array(*levels)).alias("level"), "patient_key", "n", "cost")
                   .select("level.*", "patient_key", "n", "cost").groupBy(*keys, "patient_key")
                   .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")))
    return per_patient.groupBy(*keys).agg(
        F.sum("n").alias("encounters"), F.count("patient_key").alias("distinct_patients"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,2)").alias("base_cost"))
