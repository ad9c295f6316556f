"""Class shares of a small made-up table, worked out by hand."""

from decimal import Decimal

from carelake.operators.reports import encounter_class_mix


def test_shares_per_facility_and_year(spark):
    rows = [("1", "2020-01-01T00:00:00Z", "A", "Inpatient"), ("2", "2020-05-01", "A", "inpatient "),
            ("2", "2020-05-01", "A", "wellness"), ("3", "2021-01-01", "A", ""),
            ("4", "2020-01-01", None, None), (None, "2020-01-01", "A", "x"), ("5", "n/a", "A", "x"),
            ("6", "2020-01-01\n", "A", "x")]
    encounters = spark.createDataFrame(
        rows, "id string, start string, organization string, encounterclass string")
    organizations = spark.createDataFrame([("A", "West"), ("A", "East")], "id string, name string")
    got = {tuple(r) for r in encounter_class_mix(encounters, organizations).collect()}
    assert got == {("A", "East", 2020, "inpatient", 2, Decimal("66.67")),
                   ("A", "East", 2020, "wellness", 1, Decimal("33.33")),
                   ("A", "East", 2021, None, 1, Decimal("100.00")),
                   (None, None, 2020, None, 1, Decimal("100.00"))}
