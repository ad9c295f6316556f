"""Coverage, care, transfer and re-sent record reports on small made-up rows, worked by hand."""

import datetime
from decimal import Decimal

from carelake.operators import billing, care, coverage, quality
from carelake.plans import measures


def frame(spark, columns, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"`{c}` string" for c in columns.split()))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def spells(spark):
    return frame(spark, "patient payer start_date end_date",
                 ("p", "A", "2020-01-01", "2021-01-01"), ("p", "A", "2020-01-01", "2021-01-01"),
                 ("p", "A", "2021-01-01", "2022-01-01"), ("p", "B", "2022-01-01T00:00:00Z", None),
                 ("p", "A", "01/02/2023", None), ("p", " ", "2023-01-01", None),
                 (None, "A", "2020-01-01", None), ("q", "B", "2020-01-01", "n/a"))


def test_insurer_changes_skip_renewals(spark):
    payers = frame(spark, "id name", ("A", "Zeta"), ("A", "Alpha"), ("C", "Other"))
    assert rows(coverage.payer_transition_history(spells(spark), payers)) == [
        ("p", 1, datetime.date(2022, 1, 1), "A", "Alpha", "B", None)]


def test_claims_outside_coverage(spark):
    claims = frame(spark, "id patientid primarypayer servicedate",
                   ("1", "p", "A", "2021-12-31T23:59:59Z"), ("2", "p", "A", "2022-01-01"),
                   ("3", "p", "B", "2019-12-31"), ("3", "p", "B", "2019-12-31T00:00:00"),
                   ("4", "r", "A", "2020-05-05"), ("5", None, "A", "2020-05-05"),
                   ("6", "p", "", "2022-01-01"), ("7", "q", "B", "2030-01-01"))
    at = datetime.datetime
    assert rows(coverage.claims_outside_coverage(claims, spells(spark))) == [
        ("2", "p", at(2022, 1, 1), "A", "B", "OTHER_PAYER"),
        ("3", "p", at(2019, 12, 31), "B", None, "NOT_COVERED"),
        ("4", "r", at(2020, 5, 5), "A", None, "NOT_COVERED")]


def test_days_to_payment(spark):
    ledger = frame(spark, "claimid type method fromdate",
                   ("1", "CHARGE", None, "2020-01-05"), ("1", " charge", None, "2020-01-01"),
                   ("1", "PAYMENT", "copay ", "2020-01-02"), ("1", "PAYMENT", "ECHECK", "2020-01-11"),
                   ("1", "PAYMENT", "ECHECK", "2020-01-11"), ("2", "CHARGE", "", "2020-01-01"),
                   ("2", "PAYMENT", "SYSTEM", "2020-01-04"), ("3", "CHARGE", None, "2020-01-01"),
                   ("3", "PAYMENT", " ", "2020-01-09"), ("4", "PAYMENT", "ECHECK", "2020-01-09"),
                   ("5", "CHARGE", None, "2020-01-01"), (None, "CHARGE", None, "2020-01-01"))
    claims = frame(spark, "id primarypayer", ("1", "A"), ("1", "B"), ("2", "A"), ("3", "A"))
    got = coverage.days_to_payment_by_payer(ledger, claims, frame(spark, "id name", ("A", "Alpha")))
    assert rows(got) == [("A", "Alpha", 3, 2, 6.5, 6.5), (None, None, 1, 0, None, None)]


def test_active_care(spark):
    entries = frame(spark, "start stop patient code description",
                    ("2020-03-01", None, "p", "c", "beta"), ("2020-02-01T08:00", "n/a", "p", "c", "Alpha"),
                    ("2019-01-01", "2020-06-30", "p", "c", "a"), ("2020-07-01", None, "p", "c", "a"),
                    ("2020-06-30", "2020-07-01", "p", "d", None), ("2020-01-01", None, "p", " ", "x"),
                    ("2020-01-01", None, None, "c", "x"))
    got = care.active_care_summary({"DIAGNOSIS": entries, "DEVICE": entries.limit(0)}, "2020-06-30")
    assert rows(got) == [("p", "DIAGNOSIS", "c", "Alpha", datetime.date(2020, 2, 1)),
                         ("p", "DIAGNOSIS", "d", None, datetime.date(2020, 6, 30))]


def test_device_recall(spark):
    devices = frame(spark, "start stop patient code udi",
                    ("2020-01-01", None, "p", "9", " u1"), ("2020-01-01", None, "p", "9", "u1"),
                    ("2021-01-01", "2022-01-01", "q", "8", "u1"), ("2020-01-01", "", "p", None, "u2"),
                    ("bad", None, "q", None, "u2"), ("2020-01-01", "2020-02-01", "p", "9", "u3"),
                    ("bad", None, None, "9", "u4"), ("2020-01-01", None, "p", "9", ""))
    day = datetime.datetime(2020, 1, 1)
    assert rows(care.device_recall_trace(devices)) == [
        ("u1", "8", 1, "p", day, "TRACED"), ("u2", None, 2, None, day, "UNTRACED"),
        ("u3", "9", 0, None, None, "REMOVED"), ("u4", "9", 0, None, None, "UNTRACED")]


def test_discharges_without_care_plan(spark):
    stay = lambda i, p, stop, kind="inpatient": (i, p, "o", kind, stop)
    encounters = frame(spark, "id patient organization encounterclass stop",
                       stay("1", "p", "2020-01-01T10:00:00Z"), stay("1", "p", "2020-01-01T10:00:00"),
                       stay("2", "p", "2020-01-02", " Inpatient"), stay("3", "p", "2020-04-01"),
                       stay("4", "q", "2020-01-01"), stay("5", "q", None), stay("6", None, "2020-01-01"),
                       stay("7", "q", "2020-01-01", "wellness"))
    plans = frame(spark, "patient start stop", ("p", "2020-02-01", "2020-03-31"),
                  ("q", "2020-01-05", "2020-01-04"), (None, "2020-01-01", None))
    got = care.discharges_without_care_plan(encounters, plans)
    assert [r[0] for r in rows(got)] == ["1", "3", "4"]


def test_transfer_imbalances(spark):
    ledger = frame(spark, "id claimid type amount",
                   ("1", "a", "TRANSFEROUT", "10.005"), ("1", "a", "TRANSFEROUT", "10.005"),
                   ("2", "a", " transferin", "4"), ("3", "a", "TRANSFERIN", "n/a"),
                   ("4", "b", "TRANSFEROUT", "5"), ("5", "b", "TRANSFERIN", "5.00"),
                   ("6", "c", "CHARGE", "7"), ("7", None, "TRANSFERIN", "7"))
    assert rows(billing.transfer_imbalances(ledger)) == [
        ("a", Decimal("10.01"), Decimal("4.00"), Decimal("6.01"), 1)]


def test_resent_record_conflicts(spark):
    table = frame(spark, "id x y", ("1", "a", None), ("1", "a", ""), ("1", "b", "k"), ("1", "b", "k"),
                  ("2", "a", "a"), ("2", "a", "a"), (None, "a", "b"), (None, "c", "d"))
    assert rows(quality.resent_record_conflicts({"t": table})) == [
        ("t", "1", "x", 2, 3), ("t", "1", "y", 3, 3)]


def test_measures_by_year_and_state(spark):
    at, money = datetime.datetime(2020, 5, 5), Decimal("2.50")
    star = {
        "dim_patients": frame(spark, "patient_key state", ("p", " ab"), ("q", ""), ("r", "AB")),
        "fact_clinical_events": spark.createDataFrame(
            [("p", at, "ENCOUNTER", money), ("p", at, "ENCOUNTER", money), ("r", at, "PROCEDURE", None)],
            "patient_key string, event_date timestamp_ntz, event_type string, base_cost decimal(18,2)"),
        "fact_claims_financials": spark.createDataFrame(
            [("q", None, "CHARGE ", money, money), ("q", None, "PAYMENT", money, None)],
            "patient_key string, service_date date, transaction_type string, "
            "transaction_amount decimal(18,2), outstanding_balance decimal(18,2)"),
        "fact_observations": spark.createDataFrame(
            [("r", at, money), ("r", at, None)],
            "patient_key string, observation_date timestamp_ntz, result_numeric decimal(18,4)"),
    }
    none = Decimal("0.00")
    assert rows(measures.report_measures(star)) == [
        (2020, "AB", 2, 1, Decimal("5.00"), none, none, none, none, 1, 2),
        (None, "UNKNOWN", 0, 0, none, money, money, none, money, 0, 1)]
