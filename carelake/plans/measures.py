"""Named measures of the report model and their values over the published star.

Every measure is an aggregate over one table. `evaluate` computes those of a group for any slice:
by columns of the table itself or of a dimension joined to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import standardize_label
from carelake.operators.reports import star_slice

# The table that each group of measures is computed on, and its column that gives the year.
GROUPS = {
    "clinical": ("fact_clinical_events", "event_date"),
    "financial": ("fact_claims_financials", "service_date"),
    "observations": ("fact_observations", "observation_date"),
    "demographic": ("dim_patients", None),
}


def _total(value: Column | str) -> Column:
    return F.sum(value).cast("decimal(28,2)")


def _amount_of(transaction_type: str) -> Column:
    return _total(F.when(F.trim("transaction_type") == transaction_type,
                         F.col("transaction_amount")))


def measures(group: str) -> dict[str, Column]:
    """The aggregates of a group by name."""
    visit = F.col("event_type") == "ENCOUNTER"
    return {
        "clinical": lambda: {
            "encounters": F.count_if(visit),
            "patients_seen": F.count_distinct(F.when(visit, F.col("patient_key"))),
            "base_cost": _total("base_cost")},
        "financial": lambda: {
            "gross_charges": _amount_of("CHARGE"),
            "payments": _amount_of("PAYMENT"),
            "transfers": _amount_of("TRANSFEROUT"),
            "outstanding": _total("outstanding_balance")},
        "observations": lambda: {"numeric_results": F.count("result_numeric")},
        "demographic": lambda: {"registered_patients": F.count(F.lit(1))},
    }[group]()


def evaluate(star: dict[str, DataFrame], group: str, by: list[str],
             dimensions: list[tuple[DataFrame, str, str]] | None = None) -> DataFrame:
    """The measures of a group for each slice; `dimensions` are as in `star_slice`.

    `year` can be sliced by wherever the group's table has a date.
    """
    table, date = GROUPS[group]
    rows = star[table].withColumn("year", F.year(date)) if date else star[table]
    return star_slice(rows, measures(group), by, dimensions=dimensions)


def report_measures(star: dict[str, DataFrame]) -> DataFrame:
    """All measures by calendar year and patient state, for every pair that any fact row has.

    States are trimmed and upper-cased, UNKNOWN where missing; undated rows have a NULL year.
    registered_patients counts a state's patients whatever the year, as a filter on a date reaches
    facts only. Each fact is aggregated by itself, so no fact multiplies another's rows.
    """
    state = standardize_label(F.trim("state"), "UNKNOWN").alias("patient_state")
    patients = star["dim_patients"].select("patient_key", state)
    by, own = ["year", "patient_state"], [(patients, "patient_key", "patient_key")]
    facts = [g for g, (_, date) in GROUPS.items() if date]
    sliced = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [evaluate(star, g, by, own) for g in facts])
    names = [name for g in facts for name in measures(g)]
    merged = sliced.groupBy(*by).agg(*[F.max(name).alias(name) for name in names])
    registered = evaluate({"dim_patients": patients}, "demographic", ["patient_state"])
    zero = {f.name: F.lit(0).cast(f.dataType) for f in merged.schema.fields}
    return merged.join(registered, "patient_state", "left").select(
        *by, *[F.coalesce(name, zero[name]).alias(name) for name in names],
        F.coalesce("registered_patients", F.lit(0)).cast("long").alias("registered_patients"))
