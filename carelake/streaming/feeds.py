"""Streaming versions of the collections, charges, observation and encounter reports.

Each job reads a landing folder of Parquet files (one extract layout per folder) as an
unbounded stream in arrival order and keeps a result table current. No row is dropped for
lateness: aggregates have no watermark because a late ledger line or visit must still count
toward its own day. Each job can be stopped and started again on the same run name; the
checkpoint holds the stream's progress and state, and the batch-keyed result log (see
`changelog`) makes replays idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from carelake.functions import ratio_half_up
from carelake.operators import billing, readmissions, warehouse
from carelake.sources.layouts import layout_schema
from carelake.sources.storage import (
    committed_batches,
    read_batch_paths,
    read_batches,
    write_batch_once,
)
from carelake.streaming.changelog import latest_of, latest_rows, run_changelog, stream_paths


def read_landing(spark: SparkSession, landing: str, table: str,
                 files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of Parquet extract files as a stream, in file arrival order."""
    return (spark.readStream.schema(layout_schema(table))
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def ledger_stream_collection_summary(spark: SparkSession, landing: str, run: str) -> DataFrame:
    """The collections diagnostic kept current from a stream of ledger lines.

    The stream keeps the additive parts per (method, type) key in state; labels, averages and
    order are applied when the result is read.
    """
    paths = stream_paths(spark, "ledger_collection_summary", run)
    parts = billing.collection_summary_parts(
        read_landing(spark, landing, "stg_claims_transactions"))
    run_changelog(parts, paths["output"], paths["checkpoint"])
    current = latest_rows(spark, paths["output"], ["method_key", "type_key"], parts.schema)
    return billing.collection_summary_from_parts(current)


def ledger_stream_daily_facility_charges(spark: SparkSession, landing: str,
                                         run: str) -> DataFrame:
    """Charge lines and charged amount per place of service and service day, from the stream."""
    paths = stream_paths(spark, "ledger_daily_facility_charges", run)
    daily = billing.daily_facility_charges(
        read_landing(spark, landing, "stg_claims_transactions"))
    run_changelog(daily, paths["output"], paths["checkpoint"])
    return latest_rows(spark, paths["output"], ["facility_key", "service_day"], daily.schema)


def observation_stream_unit_profile(spark: SparkSession, landing: str, run: str) -> DataFrame:
    """The per-unit observation profile kept current from a stream of results.

    Two queries share the source: one keeps counts, extremes and sums per unit; the other keeps
    the distinct (unit, patient) pairs and counts new pairs per unit.
    """
    raw = read_landing(spark, landing, "stg_observations")
    rows = warehouse.observation_rows(raw)
    unit = F.upper(F.trim("measurement_units"))
    keyed = rows.withColumn("measurement_units", F.when(unit != "", unit)).where(
        F.col("measurement_units").isNotNull())
    stats = keyed.groupBy("measurement_units").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("result_numeric").alias("numeric_observations"),
        F.min("result_numeric").alias("min_result"),
        F.max("result_numeric").alias("max_result"),
        F.sum("result_numeric").alias("_sum"))
    patients = (keyed.select("measurement_units", "patient_key")
                .where(F.col("patient_key").isNotNull())
                .dropDuplicates(["measurement_units", "patient_key"])
                .groupBy("measurement_units").agg(F.count(F.lit(1)).alias("distinct_patients")))
    stats_paths = stream_paths(spark, "observation_unit_stats", run)
    patient_paths = stream_paths(spark, "observation_unit_patients", run)
    run_changelog(stats, stats_paths["output"], stats_paths["checkpoint"])
    run_changelog(patients, patient_paths["output"], patient_paths["checkpoint"])
    current = latest_rows(spark, stats_paths["output"], ["measurement_units"], stats.schema)
    seen = latest_rows(spark, patient_paths["output"], ["measurement_units"], patients.schema)
    joined = current.join(seen, "measurement_units", "left")
    return joined.select(
        "measurement_units", "observations",
        F.coalesce("distinct_patients", F.lit(0)).cast("long").alias("distinct_patients"),
        "numeric_observations", "min_result",
        ratio_half_up("_sum", "numeric_observations", 8, 22).alias("avg_result"),
        "max_result")


def encounter_stream_unbilled_watch(spark: SparkSession, encounter_landing: str,
                                    claim_landing: str, run: str) -> DataFrame:
    """Completed encounters that still have no claim, kept current from two streams.

    A claim may arrive long before or after its encounter, so neither side can ever be forgotten.
    Instead of holding both in streaming state for good, each stream only logs what the comparison
    needs: typed completed encounters, and the encounter ids that claims name. Reading the result
    sets one log against the other, so an encounter leaves the list once its claim has arrived.
    """
    paths = stream_paths(spark, "encounter_unbilled_watch", run)

    def logged(rows: DataFrame, name: str) -> DataFrame:
        output = f"{paths['output']}_{name}"
        run_changelog(rows, output, f"{paths['checkpoint']}_{name}", mode="append")
        found = read_batches(spark, output)
        return spark.createDataFrame([], rows.schema) if found is None else found.select(*rows.columns)

    done = logged(billing.completed_encounters(
        read_landing(spark, encounter_landing, "stg_encounters")).drop("payer_coverage"), "encounters")
    billed = logged(read_landing(spark, claim_landing, "stg_claims")
                    .where(F.col("appointmentid").isNotNull())
                    .select(F.col("appointmentid").alias("encounter_id")), "claims")
    return done.join(billed, "encounter_id", "left_anti").distinct()


# Number of patient hash buckets the streaming day table is laid out in.
PATIENT_BUCKETS = 64

FLAG_SCHEMA = StructType([
    StructField("patient_key", StringType()), StructField("visit_day", DateType()),
    StructField("encounter_id", StringType()), StructField("days_between_visits", LongType()),
    StructField("is_readmission", LongType())])


def encounter_stream_readmission_flags(spark: SparkSession, landing: str, run: str,
                                       days: int = readmissions.READMISSION_DAYS) -> DataFrame:
    """30-day readmission flags kept current while encounters stream in, late ones included.

    State is kept per patient and day, like the batch report: a visit table of every valid
    visit and a day table (one row per patient and visit day with the day's last start). For
    each micro-batch:

    * its visits are appended, and the days it touched are summarized again;
    * the affected days are the touched days plus, for each, the patient's next visit day,
      whose first visit now may follow a different previous visit;
    * only the visits of affected days get new gaps and flags, logged under the batch id.

    Work per batch follows the days the batch touched, never a patient's whole history, so a
    patient with a very long history (a placeholder record, say) costs no more than others. The
    visit table is laid out by month and the day table by patient bucket; each batch lists the
    few months and buckets it affects and reads only those folders. The current result keeps,
    per patient and day, the rows of the latest batch that logged it. The logs grow with the
    stream; a periodic compaction into a new version would bound the folders a batch lists.
    """
    paths = stream_paths(spark, "encounter_readmission_flags", run)
    visits_path, days_path = paths["base"] + "/visits", paths["base"] + "/days"
    stream = read_landing(spark, landing, "stg_encounters").select("id", "patient", "start")
    keys = ["patient_key", "visit_day"]
    bucket = F.pmod(F.xxhash64("patient_key"), F.lit(PATIENT_BUCKETS)).cast("int")
    # Committed batch folders of the two logs, listed once per run and extended as batches
    # commit, so a batch never lists the whole log again.
    logs = {"visits": committed_batches(spark, visits_path),
            "days": committed_batches(spark, days_path)}

    def remember(kind: str, path: str) -> None:
        if path not in logs[kind]:
            logs[kind].append(path)

    def refresh(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = readmissions.encounter_rows(batch).select(
            "patient_key", "encounter_id", "visit_start", "visit_day").withColumn(
            "visit_month", F.trunc("visit_day", "month"))
        # Visits are laid out by month and days by patient bucket. A batch's touched months and
        # buckets are few (bounded by the calendar and the bucket count), so they are listed and
        # used as partition filters: each batch reads only the folders it can affect.
        remember("visits", write_batch_once(rows, visits_path, batch_id,
                                            partition_by=["visit_month"]))
        touched = (rows.select(*keys, "visit_month").distinct()
                   .withColumn("patient_bucket", bucket))
        months = [r[0] for r in touched.select("visit_month").distinct().collect()]
        buckets = [r[0] for r in touched.select("patient_bucket").distinct().collect()]
        visits = read_batch_paths(spark, visits_path, logs["visits"]).where(
            F.col("batch_id") <= batch_id)
        day_rows = (visits.where(F.col("visit_month").isin(months))
                    .join(touched.select(*keys, "visit_month"), keys + ["visit_month"],
                          "left_semi"))
        remember("days", write_batch_once(
            day_rows.groupBy(*keys).agg(F.max("visit_start").alias("last_start"))
            .withColumn("patient_bucket", bucket), days_path, batch_id,
            partition_by=["patient_bucket"]))
        logged_days = read_batch_paths(spark, days_path, logs["days"]).where(
            (F.col("batch_id") <= batch_id) & F.col("patient_bucket").isin(buckets))
        patients = touched.select("patient_key", "patient_bucket").distinct()
        patient_days = latest_of(
            logged_days.join(patients, ["patient_key", "patient_bucket"], "left_semi"), keys)
        by_patient = Window.partitionBy("patient_key").orderBy("visit_day")
        marked = patient_days.join(touched.select(*keys).withColumn("_touched", F.lit(True)),
                                   keys, "left")
        ordered = marked.select(
            *keys, F.lag("last_start").over(by_patient).alias("prev_last_start"),
            (F.col("_touched").isNotNull()
             | F.coalesce(F.lag("_touched").over(by_patient), F.lit(False))).alias("_affected"))
        affected = (ordered.where("_affected").select(*keys, "prev_last_start")
                    .withColumn("visit_month", F.trunc("visit_day", "month"))).checkpoint()
        affected_months = [r[0] for r in affected.select("visit_month").distinct().collect()]
        in_day = Window.partitionBy(*keys).orderBy("visit_start", "encounter_id")
        redo = (visits.where(F.col("visit_month").isin(affected_months))
                .join(affected, keys + ["visit_month"])
                .withColumn("_prev", F.coalesce(F.lag("visit_start").over(in_day),
                                                F.col("prev_last_start")))
                .where(F.col("_prev").isNotNull()))
        gap = F.datediff("visit_day", F.to_date("_prev"))
        return redo.select(*keys, "encounter_id", gap.cast("long").alias("days_between_visits"),
                           F.when(gap <= days, 1).otherwise(0).cast("long").alias("is_readmission"))

    run_changelog(stream, paths["output"], paths["checkpoint"], mode="append", transform=refresh)
    current = latest_rows(spark, paths["output"], keys, FLAG_SCHEMA)
    return current.select("encounter_id",
                          F.col("days_between_visits").cast("int").alias("days_between_visits"),
                          F.col("is_readmission").cast("int").alias("is_readmission"))
