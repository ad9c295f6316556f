"""Small worked cases: the collections diagnostic, ledger filtering and numeric results."""

from decimal import Decimal

from carelake.operators import billing, warehouse
from carelake.sources.layouts import layout_schema


def ledger(spark, rows):
    """Ledger rows (id, claimid, patientid, type, amount, method, outstanding)."""
    cols = len(layout_schema("stg_claims_transactions").fields)
    full = [(i, c, None, p, t, a, m) + (None,) * 19 + (o,) + (None,) * (cols - 27)
            for i, c, p, t, a, m, o in rows]
    return spark.createDataFrame(full, layout_schema("stg_claims_transactions"))


ROWS = [
    ("t1", "c1", "p1", "CHARGE", "100.00", None, "100.00"),
    ("t2", "c1", "p1", "CHARGE", "50.00", "", "50.00"),
    ("t3", "c1", "p1", "payment", "1.005", "cash", "0"),
    ("t4", "c1", "p1", "PAYMENT", "2.00", "CASH", "0"),
    ("t5", "c1", "p1", "PAYMENT", "n/a", "CASH", "5"),
    ("t6", "c1", "p1", "PAYMENT", None, "CARD", None),
    (None, "c1", "p1", "PAYMENT", "999", "CASH", "999"),
    ("t7", None, "p1", "CHARGE", "1.00", "CASH", "0"),
]


def test_collection_summary_worked_case(spark):
    got = [tuple(r) for r in billing.collection_summary(ledger(spark, ROWS[:7])).collect()]
    fallback = "UNSPECIFIED / RECONCILING"
    assert got[:2] == [
        (fallback, "CHARGE", 1, Decimal("100.00"), Decimal("100.000000"), Decimal("100.00")),
        (fallback, "CHARGE", 1, Decimal("50.00"), Decimal("50.000000"), Decimal("50.00")),
    ]
    assert got[2:] == [
        ("CASH", "PAYMENT", 3, Decimal("3.01"), Decimal("1.505000"), Decimal("5.00")),
        ("CARD", "PAYMENT", 1, None, None, None),
    ]


def test_ledger_fact_drops_unidentified_lines_the_diagnostic_counts(spark):
    df = ledger(spark, ROWS)
    fact_ids = {r.transaction_id for r in warehouse.fact_claims_financials(df).collect()}
    assert "t7" not in fact_ids and None not in fact_ids
    cash = [r for r in billing.collection_summary(df).collect()
            if r.collection_method == "CASH" and r.transaction_type == "CHARGE"]
    assert cash[0].line_items == 1


def test_numeric_results_round_half_up_and_keep_raw_text(spark):
    cols = len(layout_schema("stg_observations").fields)
    rows = [("2021-01-01", "p", "e", "vital", "x", None, value, "kg", kind) + (None,) * (cols - 9)
            for value, kind in [("98.60005", "numeric"), ("120", "text"), ("high", "numeric"),
                                ("98,6", "NUMERIC "), ("<5.1", "numeric")]]
    df = spark.createDataFrame(rows, layout_schema("stg_observations"))
    got = [(r.result_value, r.result_numeric) for r in warehouse.observation_rows(df).collect()]
    assert got == [("98.60005", Decimal("98.6001")), ("120", None), ("high", None),
                   ("98,6", None), ("<5.1", None)]
