"""Safe parsers, labels and exact rounding."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions import (
    age_band,
    birth_cohort,
    completed_years,
    money,
    percent,
    ratio_half_up,
    standardize_label,
    valid_day,
    valid_time,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).collect()[0].x


def test_valid_time_shapes(spark):
    ok = datetime.datetime(2020, 3, 15, 10, 0)
    assert one(spark, valid_time("v"), "2020-03-15T10:00:00Z") == ok
    assert one(spark, valid_time("v"), " 2020-03-15 10:00:00 ") == ok
    assert one(spark, valid_time("v"), "2020-03-15") == datetime.datetime(2020, 3, 15)
    for bad in ["03/15/2020 10:00", "n/a", "", "2020-03-15T10:00:00-05:00", "2020-02-30"]:
        assert one(spark, valid_time("v"), bad) is None


def test_valid_day(spark):
    assert one(spark, valid_day("v"), "2020-03-15T10:00:00Z") == datetime.date(2020, 3, 15)
    assert one(spark, valid_day("v"), "2021-02-29") is None
    assert one(spark, valid_day("v"), "n/a") is None


def test_money(spark):
    assert one(spark, money("v"), "12.345") == Decimal("12.35")
    assert one(spark, money("v"), "-0.005") == Decimal("-0.01")
    for bad in ["1,234.50", "1.2E+02", "n/a", "", None]:
        assert one(spark, money("v"), bad) is None


def test_labels(spark):
    assert one(spark, standardize_label("v"), " cash ") == " CASH"
    assert one(spark, standardize_label("v"), "") == "UNSPECIFIED / RECONCILING"
    assert one(spark, standardize_label("v"), None) == "UNSPECIFIED / RECONCILING"


def test_exact_half_up_ratios(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (-1, 8), (1, 0)], "a long, b long")
    got = [r.p for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("-12.50"), None]
    six = df.select(ratio_half_up(F.col("a").cast("decimal(28,2)"), "b", 6, 22).alias("r"))
    assert [r.r for r in six.collect()][:2] == [Decimal("0.125000"), Decimal("0.666667")]


def test_age_and_cohort(spark):
    df = spark.createDataFrame([(datetime.date(2000, 2, 29), datetime.date(2018, 2, 28))],
                               "b date, d date")
    row = df.select(completed_years("b", "d").alias("age"),
                    age_band(completed_years("b", "d")).alias("band"),
                    birth_cohort("b").alias("cohort")).collect()[0]
    assert (row.age, row.band, row.cohort) == (17, "0-17", "2000-2004")


def test_frame_helpers(spark):
    from carelake.functions.frames import clean_blanks, decode_values, safe_cast
    df = spark.createDataFrame([("2020-01-02", "12.345", " m ", "  "), ("bad", "n/a", None, "x")],
                               "d string, amt string, code string, note string")
    typed = safe_cast(df, {"d": "date", "amt": "money"}).collect()
    assert typed[0].d == datetime.date(2020, 1, 2) and typed[0].amt == Decimal("12.35")
    assert typed[1].d is None and typed[1].amt is None
    decoded = decode_values(df, "code", {"M": "Married"}, "Unknown", "label").collect()
    assert [r.label for r in decoded] == ["Married", "Unknown"]
    assert [r.note for r in clean_blanks(df).collect()] == [None, "x"]
    assert clean_blanks(df, ["note"], drop=True).count() == 1


def test_contract_publishing_fills_defaults_and_keeps_nulls(spark, scratch):
    import os

    from carelake.sources.contracts import STAR_CONTRACTS, publish_table
    from carelake.sources.layouts import widen
    from carelake.sources.storage import read_current
    rows = spark.createDataFrame([("t1", "c1", "p1", None)],
                                 "transaction_id string, claim_id string, patient_key string, "
                                 "transaction_amount decimal(18,2)")
    target = os.path.join(scratch, "fact_claims_financials")
    publish_table(rows, STAR_CONTRACTS["fact_claims_financials"], target)
    out = read_current(spark, target).collect()[0]
    assert out.transaction_amount is None
    assert out.outstanding_balance == Decimal("0.00")
    assert read_current(spark, target).columns[-1] == "outstanding_balance"
    assert dict(widen("stg_encounters", "code", 80))["code"] == 80
    assert dict(widen("stg_encounters", "code", 10))["code"] == 50
