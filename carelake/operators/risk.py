"""A readmission risk model for care-management outreach.

Every completed encounter (valid start and stop) is labelled 1 when the patient's next visit
starts within 30 calendar days of its start day, the same rule as the readmission rate, and
described by features known at discharge: age, encounter class, length of stay, costs, the
diagnoses, procedures, medications and observations recorded in the encounter, and the patient's
visit history: earlier visit days, visits in the past year and month, and days since the
previous visit. A logistic regression is trained with Spark ML on patients
in the training split (patients, not visits, are split, so no patient is in both) and every
encounter is scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import completed_years, money, valid_time
from carelake.operators.readmissions import (
    READMISSION_DAYS,
    encounter_class,
    encounter_rows,
    patient_birth_dates,
)
from carelake.sources.storage import Scratch

# Share of patients held out for evaluation, as buckets out of 10 by a hash of the patient id.
TEST_BUCKETS = 2
NUMERIC_FEATURES = ["age", "stay_hours", "claim_cost", "base_cost", "diagnoses", "procedures",
                    "medications", "observations", "prior_visit_days", "visits_past_year",
                    "visits_past_month", "days_since_previous"]
# Stand-in gap for a patient's first visit day (no previous visit), in days.
NO_PREVIOUS_VISIT_DAYS = 3650


def latest_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter id: of rows sent again, the one with the latest stop."""
    order = F.struct(valid_time("stop").alias("_stop"), *encounters.columns)
    return (encounters.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id"))
            .agg(F.max(order).alias("_row")).select("_row.*").drop("_stop"))


def readmission_labels(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Per encounter row: 1 when the patient's next visit starts within `days` days, else 0.

    `window_complete` is false where the data ends before the `days` days do and no readmission
    has come yet, so the 0 isn't certain.

    A row that is not the last of its patient-day is followed the same day (label 1). The last
    row of a day looks at the patient's next visit day, from a window over the patient-day
    summary, so no window spans all of one patient's rows.
    """
    rows = encounter_rows(encounters)
    in_day = Window.partitionBy("patient_key", "visit_day").orderBy(
        F.col("visit_start").desc(), F.col("encounter_id").desc())
    ranked = rows.withColumn("_from_end", F.row_number().over(in_day))
    summary = rows.groupBy("patient_key", "visit_day").agg(F.count(F.lit(1)).alias("_n"))
    by_patient = Window.partitionBy("patient_key").orderBy("visit_day")
    day_number = F.datediff("visit_day", F.lit("1970-01-01").cast("date"))
    past_year = (Window.partitionBy("patient_key").orderBy(day_number)
                 .rangeBetween(-365, -1))
    past_month = (Window.partitionBy("patient_key").orderBy(day_number)
                  .rangeBetween(-30, -1))
    days_table = summary.select(
        "patient_key", "visit_day",
        F.lead("visit_day").over(by_patient).alias("_next_day"),
        (F.count(F.lit(1)).over(by_patient.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("prior_visit_days"),
        F.coalesce(F.sum("_n").over(past_year), F.lit(0)).alias("visits_past_year"),
        F.coalesce(F.sum("_n").over(past_month), F.lit(0)).alias("visits_past_month"),
        F.coalesce(F.datediff("visit_day", F.lag("visit_day").over(by_patient)),
                   F.lit(NO_PREVIOUS_VISIT_DAYS)).alias("days_since_previous"))
    joined = ranked.join(days_table, ["patient_key", "visit_day"], "left")
    label = F.when(F.col("_from_end") > 1, 1).when(
        F.datediff("_next_day", "visit_day") <= days, 1).otherwise(0)
    last_day = rows.agg(F.max("visit_day")).scalar()
    complete = (label == 1) | (F.datediff(last_day, "visit_day") >= days)
    return joined.select("patient_key", "encounter_id", "visit_start", "visit_day",
                         complete.alias("window_complete"),
                         "prior_visit_days", "visits_past_year", "visits_past_month",
                         "days_since_previous",
                         label.cast("double").alias("label"))


def _per_encounter_counts(table: DataFrame, name: str) -> DataFrame:
    return (table.where(F.col("encounter").isNotNull())
            .groupBy(F.col("encounter").alias("encounter_id"))
            .agg(F.count(F.lit(1)).alias(name)))


def encounter_features(encounters: DataFrame, patients: DataFrame, conditions: DataFrame,
                       procedures: DataFrame, medications: DataFrame,
                       observations: DataFrame) -> DataFrame:
    """Labelled feature rows, one per completed encounter.

    Left out are encounters that can't be placed in a patient's history: those without a patient
    or a valid start, and those that stop before they start.
    """
    encounters = latest_encounters(encounters)
    labels = readmission_labels(encounters)
    enc = (encounters.select(
        F.col("id").alias("encounter_id"), F.col("patient").alias("patient_key"),
        valid_time("start").alias("visit_start"), valid_time("stop").alias("_stop"),
        encounter_class().alias("encounter_class"),
        money("total_claim_cost").cast("double").alias("claim_cost"),
        money("base_encounter_cost").cast("double").alias("base_cost"))
        .where(F.col("_stop").isNotNull() & (F.col("_stop") >= F.col("visit_start")))
        .withColumn("stay_hours",
                    F.timestamp_diff("SECOND", F.col("visit_start"), F.col("_stop")) / 3600.0)
        .drop("_stop"))
    counts = [_per_encounter_counts(conditions, "diagnoses"),
              _per_encounter_counts(procedures, "procedures"),
              _per_encounter_counts(medications, "medications"),
              _per_encounter_counts(observations, "observations")]
    births = patient_birth_dates(patients).select("patient_key", "birth_date")
    labelled = labels.join(enc, ["encounter_id", "patient_key", "visit_start"])
    featured = reduce(lambda df, c: df.join(c, "encounter_id", "left"), counts, labelled)
    featured = featured.join(births, "patient_key", "left").withColumn(
        "age", completed_years("birth_date", "visit_day").cast("double"))
    fill = {c: 0.0 for c in NUMERIC_FEATURES}
    return (featured.select("encounter_id", "patient_key", "label", "window_complete",
                            F.coalesce("encounter_class", F.lit("unknown")).alias("encounter_class"),
                            *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
            .fillna(fill))


def readmission_risk_model(features: DataFrame, max_iter: int = 50) -> DataFrame:
    """Train on the training patients and score every encounter that has features.

    Encounters whose 30 days aren't over when the data ends are scored but not learnt from. The
    features are written once and read for every step of the training.

    Columns: encounter_id, patient_key, split (train or test), readmitted_30d (the label) and
    risk_score (the predicted probability of a 30-day readmission).
    """
    split = F.when(F.pmod(F.xxhash64("patient_key"), F.lit(10)) < TEST_BUCKETS, "test") \
        .otherwise("train")
    data = Scratch(features.sparkSession).keep(features.withColumn("split", split), "features")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="encounter_class", outputCol="_class_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_class_idx"], outputCols=["_class_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["_class_vec"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=max_iter,
                           regParam=0.01),
    ])
    model = pipeline.fit(data.where((F.col("split") == "train") & F.col("window_complete")))
    scored = model.transform(data)
    return scored.select("encounter_id", "patient_key", "split",
                         F.col("label").cast("int").alias("readmitted_30d"),
                         vector_to_array("probability")[1].alias("risk_score"))


def evaluate_risk_model(scored: DataFrame) -> DataFrame:
    """Per split: encounters, readmissions and the area under the ROC curve of the scores.

    The area is computed by Spark's evaluator as a distributed job over the scored rows; only
    one number per split reaches the driver.
    """
    spark = scored.sparkSession
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="_label",
                                              metricName="areaUnderROC")
    rows = []
    for split in ["train", "test"]:
        part = scored.where(F.col("split") == split).select(
            "risk_score", F.col("readmitted_30d").cast("double").alias("_label"))
        counts = part.agg(F.count(F.lit(1)).alias("n"), F.sum("_label").alias("pos")).first()
        positives = int(counts.pos or 0)
        auc = (evaluator.evaluate(part) if 0 < positives < counts.n else None)
        rows.append((split, int(counts.n), positives, auc))
    return spark.createDataFrame(
        rows, "split string, encounters bigint, readmissions bigint, auc double")
