"""Billing reports on a few visits whose expected values are worked out by hand."""

from decimal import Decimal as D

import pytest

from carelake.operators import billing
from carelake.sources.layouts import layout_schema


def table(spark, name, rows):
    """Rows of an extract given as {column: value}; the other columns are NULL."""
    schema = layout_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def visits(spark):
    stop = "2024-05-01T12:00:00Z"
    return table(spark, "stg_encounters", [
        {"id": "e1", "stop": stop, "total_claim_cost": "100.00", "payer_coverage": "60.00"},
        {"id": "e2", "stop": stop, "total_claim_cost": "50.00", "payer_coverage": "50.00"},
        {"id": "e3", "total_claim_cost": "70.00", "payer_coverage": "0.00"},
        {"id": "e4", "stop": stop, "total_claim_cost": "30.00", "payer_coverage": "n/a"}])


@pytest.fixture(scope="module")
def ledger(spark):
    def paid(visit, method, amount, kind="PAYMENT"):
        return {"appointmentid": visit, "type": kind, "method": method, "paymentin": amount}
    return table(spark, "stg_claims_transactions", [
        paid("e1", "COPAY", "18.00"), paid("e1", " cash", "5.00", "payment"),
        paid("e1", "ECHECK", "60.00"), paid("e2", "SYSTEM", "50.00"), paid(None, "CASH", "9.00"),
        {"appointmentid": "e1", "type": "CHARGE", "procedure": "101"},
        {"appointmentid": "e2", "type": "CHARGE", "procedure": "102"},
        {"appointmentid": "e1", "type": "PAYMENT", "procedure": "102"}])


def test_billing_imbalances(spark, visits, ledger):
    claims = table(spark, "stg_claims", [
        {"id": "c1", "appointmentid": "e1", "outstandingp": "10.00"},
        {"id": "c1", "appointmentid": "e1", "outstandingp": "15.00"},
        {"id": "c2", "appointmentid": "e1", "outstandingp": "n/a"},
        {"id": "c3", "appointmentid": "e2", "outstandingp": "0.00"}])
    # e1: the patient owes 15 and paid 18 + 5, so 100 - 60 - 38 is left; e2 balances.
    assert rows(billing.billing_imbalances(visits, claims, ledger)) == [
        ("e1", D("100.00"), D("60.00"), D("38.00"), D("2.00"))]


def test_encounter_payout_gap(visits, ledger):
    assert rows(billing.encounter_payout_gap(visits, ledger)) == [
        ("e1", D("100.00"), D("83.00"), D("17.00")), ("e4", D("30.00"), D("0.00"), D("30.00"))]


def test_unbilled_procedures(spark, visits, ledger):
    done = [("e1", "101"), ("e1", "102"), ("e1", "102"), ("e1", None), ("e2", "102"), ("e3", "103")]
    procedures = table(spark, "stg_procedures", [
        {"encounter": e, "code": c, "patient": "p", "base_cost": "20.00"} for e, c in done])
    assert rows(billing.unbilled_procedures(procedures, visits, ledger)) == [
        ("e1", "p", "102", None, D("20.00")), ("e1", "p", None, None, D("20.00"))]


def test_receivables_aging(spark):
    days = ["2025-01-01", "2024-12-31", "2024-12-01", "2024-11-30", "2024-07-04", "2024-07-03"]
    charges = [{"type": "CHARGE", "claimid": "c", "outstanding": "10.00", "fromdate": f"{d}T00:00:00Z"}
               for d in days]
    others = [charges[0] | {"outstanding": "0.00"}, charges[0] | {"type": "PAYMENT"},
              charges[0] | {"fromdate": "n/a"}]
    got = billing.receivables_aging(table(spark, "stg_claims_transactions", charges + others))
    assert rows(got) == [
        ("0-30", 2, D("20.00"), 1), ("181+", 1, D("10.00"), 1), ("31-60", 1, D("10.00"), 1),
        ("91-180", 1, D("10.00"), 1), ("FUTURE", 1, D("10.00"), 1)]


def test_outstanding_by_payer(spark):
    facts = spark.createDataFrame(
        [("c1", "CHARGE", D("80.00"), D("30.00")), ("c1", "PAYMENT", D("50.00"), D("0.00")),
         ("c2", "CHARGE", D("20.00"), D("20.00")), ("c9", "ADJUSTMENT", D("-5.00"), None)],
        "claim_id string, transaction_type string, transaction_amount decimal(18,2), "
        "outstanding_balance decimal(18,2)")
    claims = table(spark, "stg_claims", [{"id": "c1", "primarypayer": "p1"}, {"id": "c1"},
                                         {"id": "c2", "primarypayer": "p1"}])
    payers = table(spark, "stg_payers", [{"id": "p1", "name": "Alpha"}])
    assert rows(billing.outstanding_by_payer(facts, claims, payers)) == [
        ("p1", "Alpha", 3, D("100.00"), D("50.00"), D("50.00")),
        (None, None, 1, D("0.00"), D("0.00"), D("0.00"))]
