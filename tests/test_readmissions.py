"""Readmission gaps, flags, rates and episodes on small hand-built visit histories."""

from pyspark.sql import functions as F

from carelake.operators import readmissions
from carelake.sources.layouts import layout_schema


def encounters(spark, rows):
    """Encounter extract rows (id, start, stop, patient, organization, class, payer)."""
    full = [(i, s, e, p, o, None, pay, c, None, None, None, None, None, None, None)
            for i, s, e, p, o, c, pay in rows]
    return spark.createDataFrame(full, layout_schema("stg_encounters"))


GOLDEN = [
    ("e1", "2021-01-01T23:59:00Z", "2021-01-02T01:00:00Z", "p1", "o1", "inpatient", "y1"),
    ("e2", "2021-02-01T00:01:00Z", None, "p1", "o1", "Inpatient ", "y1"),
    ("e3", "2021-03-03 23:00:00", None, "p1", "o2", "emergency", "y2"),
    ("e4", "2021-03-03T23:00:00", None, "p1", "o2", "emergency", "y2"),
    ("e5", "2021-03-04T08:00:00Z", None, "p2", None, None, None),
    ("e6", "2021-03-05T08:00:00Z", None, "p3", "o1", "", "y1"),
    # Rows that do not take part: bad start, NULL patient, NULL id.
    ("e7", "03/05/2021 08:00", None, "p1", "o1", "inpatient", "y1"),
    ("e8", "2021-03-05T08:00:00Z", None, None, "o1", "inpatient", "y1"),
    (None, "2021-03-05T08:00:00Z", None, "p1", "o1", "inpatient", "y1"),
]


def test_rate_counts_first_visits_and_calendar_days(spark):
    row = readmissions.readmission_rate(encounters(spark, GOLDEN)).collect()[0]
    assert (row.total_encounters, row.total_readmissions, str(row.readmission_rate_pct)) == \
        (6, 2, "33.33")


def test_rate_is_null_without_any_repeat_visit(spark):
    single = [r for r in GOLDEN if r[3] in ("p2", "p3")]
    row = readmissions.readmission_rate(encounters(spark, single)).collect()[0]
    assert (row.total_encounters, row.total_readmissions, row.readmission_rate_pct) == \
        (2, None, None)
    empty = readmissions.readmission_rate(encounters(spark, [])).collect()[0]
    assert (empty.total_encounters, empty.total_readmissions) == (0, None)


def test_gaps_and_flags(spark):
    flags = {r.encounter_id: (r.days_between_visits, r.is_readmission)
             for r in readmissions.readmission_flags(encounters(spark, GOLDEN)).collect()}
    assert flags == {"e2": (31, 0), "e3": (30, 1), "e4": (0, 1)}
    gaps = readmissions.visit_gaps(encounters(spark, GOLDEN))
    assert gaps.count() == 6 - 3


def test_breakdowns_sum_to_totals(spark):
    df = encounters(spark, GOLDEN)
    by_class = {r.encounter_class: (r.encounters, r.readmissions)
                for r in readmissions.readmission_rate_by_class(df).collect()}
    assert by_class == {"inpatient": (2, 0), "emergency": (2, 2), None: (2, 0)}
    by_org = readmissions.readmission_rate_by_facility(
        df, spark.createDataFrame([("o1", "North"), ("o1", "Aaa")], "id string, name string"))
    rows = {r.organization_key: (r.facility_name, r.encounters, r.readmissions)
            for r in by_org.collect()}
    assert rows == {"o1": ("Aaa", 3, 0), "o2": (None, 2, 2), None: (None, 1, 0)}
    monthly = readmissions.monthly_readmission_trend(df).agg(
        F.sum("encounters"), F.sum("readmissions")).collect()[0]
    assert tuple(monthly) == (6, 2)


def test_episodes_chain_readmissions(spark):
    eps = readmissions.readmission_episodes(encounters(spark, GOLDEN)).collect()
    by_first = {r.first_encounter_id: r.visit_count for r in eps}
    assert by_first == {"e1": 1, "e2": 3, "e5": 1, "e6": 1}
    assert sum(by_first.values()) == 6


def test_post_discharge_uses_latest_earlier_stop(spark):
    rows = [
        ("a", "2021-01-01T08:00:00", "2021-01-10T08:00:00", "p", None, "inpatient", None),
        ("b", "2021-01-05T08:00:00", "2021-01-06T08:00:00", "p", None, "inpatient", None),
        ("c", "2021-02-08T08:00:00", None, "p", None, "inpatient", None),
        ("d", "2021-02-09T08:00:00", None, "p", None, "emergency", None),
    ]
    out = readmissions.post_discharge_readmissions(encounters(spark, rows)).collect()[0]
    # b starts before a's stop; c is 29 days after the 01-10 stop; d has no later stop than 01-10.
    assert (out.total_encounters, out.total_readmissions) == (4, 2)
    only = readmissions.post_discharge_readmissions(encounters(spark, rows),
                                                    classes=[" INPATIENT"]).collect()[0]
    assert (only.total_encounters, only.total_readmissions) == (3, 1)


def test_raising_the_limit_never_lowers_a_flag(spark):
    df = encounters(spark, GOLDEN)
    low = {r.encounter_id: r.is_readmission for r in readmissions.readmission_flags(df, 10).collect()}
    high = {r.encounter_id: r.is_readmission
            for r in readmissions.readmission_flags(df, 40).collect()}
    assert all(high[k] >= v for k, v in low.items())


def test_repartitioning_changes_nothing(spark):
    df = encounters(spark, GOLDEN)
    a = sorted(readmissions.visit_gaps(df).collect())
    b = sorted(readmissions.visit_gaps(df.repartition(5)).collect())
    assert a == b
