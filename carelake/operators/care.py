"""Care management: what a patient is treated with, device recalls and follow-up after discharge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import type_is, valid_day, valid_time
from carelake.functions.parsing import blank_to_null

DEFAULT_AS_OF = "2024-12-31"


def active_care_summary(sections: dict[str, DataFrame], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each patient's active entries on a day, one row per patient, section and code.

    `sections` maps a section's name (such as DIAGNOSIS) to its extract. An entry without a valid
    stop is ongoing. The description is the smallest one, lower-cased text compared first.
    """
    day = F.lit(as_of).cast("date")
    rows = reduce(DataFrame.unionByName, [
        df.where(F.col("patient").isNotNull() & blank_to_null("code").isNotNull())
        .select(F.col("patient").alias("patient_key"), F.lit(name).alias("section"), "code",
                "description", valid_day("start").alias("_start"), valid_day("stop").alias("_stop"))
        for name, df in sections.items()])
    named = F.when(F.col("description").isNotNull(),
                   F.struct(F.lower("description").alias("folded"), "description"))
    return (rows.where((F.col("_start") <= day) & (F.col("_stop").isNull() | (F.col("_stop") > day)))
            .groupBy("patient_key", "section", "code")
            .agg(F.min(named)["description"].alias("description"),
                 F.min("_start").alias("active_since")))


def device_recall_trace(devices: DataFrame) -> DataFrame:
    """Who carries each identified device now: TRACED to one patient, UNTRACED or REMOVED."""
    rows = devices.where(blank_to_null("udi").isNotNull()).select(
        F.trim("udi").alias("udi"), "code", "patient", valid_time("start").alias("_start"),
        valid_time("stop").isNull().alias("_in_place"))
    carrier = F.when(F.col("_in_place"), F.col("patient"))
    per_device = rows.groupBy("udi").agg(
        F.min("code").alias("device_code"), F.count_distinct(carrier).alias("carriers"),
        F.min(carrier).alias("_patient"),
        F.max(F.when(F.col("_in_place"), F.col("_start"))).alias("implanted_at"),
        F.bool_or("_in_place").alias("_in_place"))
    one = F.col("carriers") == 1
    return per_device.select(
        "udi", "device_code", "carriers", F.when(one, F.col("_patient")).alias("patient_key"),
        "implanted_at", F.when(~F.col("_in_place"), "REMOVED").when(one, "TRACED")
        .otherwise("UNTRACED").alias("status"))


def discharges_without_care_plan(encounters: DataFrame, plans: DataFrame,
                                 days: int = 30) -> DataFrame:
    """Inpatient discharges whose patient has no care plan running in the days after them.

    A plan counts when it runs on any day from the discharge day through `days` days later.
    """
    discharges = (encounters.where(F.col("patient").isNotNull()
                                   & type_is("encounterclass", "inpatient"))
                  .select(F.col("id").alias("encounter_id"), F.col("patient").alias("patient_key"),
                          F.col("organization").alias("organization_key"),
                          valid_time("stop").alias("discharged_at"))
                  .where(F.col("discharged_at").isNotNull()).distinct())
    running = (plans.select(F.col("patient").alias("_patient"), valid_day("start").alias("_from"),
                            valid_day("stop").alias("_to"))
               .where(F.col("_patient").isNotNull() & F.col("_from").isNotNull()
                      & (F.col("_to").isNull() | (F.col("_to") >= F.col("_from")))).distinct())
    left = F.to_date("discharged_at")
    return discharges.join(running, (F.col("patient_key") == F.col("_patient"))
                           & (F.col("_from") <= F.date_add(left, days))
                           & (F.col("_to").isNull() | (F.col("_to") >= left)), "left_anti")
