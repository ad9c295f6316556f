"""Approximate aggregates for fast dashboards over very large tables.

Spark's sketches run as partial aggregates: every task builds a small sketch per group and only
sketches are shuffled and merged, so memory per group stays fixed however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import money, month_start
from carelake.operators.readmissions import encounter_class

# Size of the distinct-count sketch (2**14 registers at most). It starts as a short list, so small
# groups are counted nearly exactly and stay small, and large ones are well within 5%.
DISTINCT_SKETCH = 14
# Accuracy of the quantile sketch: the rank error is at most about 1/accuracy of the group.
QUANTILE_ACCURACY = 10000


def approx_distinct_patients_by_facility_month(events: DataFrame) -> DataFrame:
    """Estimated distinct patients per facility and month of encounter rows."""
    enc = events.where((F.col("event_type") == "ENCOUNTER") & F.col("event_date").isNotNull()
                       & F.col("patient_key").isNotNull())
    return enc.groupBy("organization_key", month_start("event_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_key", DISTINCT_SKETCH)).cast("double")
        .alias("distinct_patients_estimate"))


def approx_claim_cost_quantiles_by_class(encounters: DataFrame) -> DataFrame:
    """Exact row count and estimated median and 90th percentile claim cost per class."""
    rows = (encounters.select(encounter_class().alias("encounter_class"),
                              money("total_claim_cost").alias("_cost"))
            .where(F.col("_cost").isNotNull()))
    q = F.percentile_approx("_cost", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("encounter_class")
            .agg(F.count(F.lit(1)).alias("encounters"), q.alias("_q"))
            .select("encounter_class", "encounters",
                    F.col("_q")[0].cast("decimal(18,2)").alias("median_cost"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90_cost")))


def approx_top_condition_codes(conditions: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent diagnosis codes with their counts, in one pass over diagnoses.

    Codes form a bounded vocabulary, so the per-code count is a partial aggregate in every scan
    task (one row per code and task is shuffled, even for a code on a third of all rows), and
    the final top-k keeps k rows per task. The counts are exact, well inside the error a
    frequency sketch would be allowed.
    """
    rows = conditions.where(F.col("code").isNotNull() & (F.trim("code") != ""))
    counted = rows.groupBy("code").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counted.orderBy(F.col("estimated_count").desc(), F.col("code").asc()).limit(k)
