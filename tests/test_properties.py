"""Property tests: random visit histories against a plain-Python reading of the rules."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.operators import readmissions
from carelake.sources.layouts import layout_schema

START = datetime.datetime(2021, 1, 1)

visits = st.lists(
    st.tuples(st.sampled_from(["p1", "p2", "p3"]),      # patient
              st.integers(0, 120),                      # day offset
              st.integers(0, 3),                        # hour
              st.sampled_from(["a", "b", "c", "d"])),   # id suffix
    min_size=0, max_size=25)


def extract(spark, rows):
    full = []
    for i, (patient, day, hour, suffix) in enumerate(rows):
        when = START + datetime.timedelta(days=day, hours=hour * 7)
        full.append((f"{suffix}{i % 3}", when.strftime("%Y-%m-%dT%H:%M:%SZ"), None, patient)
                    + (None,) * 11)
    return spark.createDataFrame(full, layout_schema("stg_encounters"))


def brute_force(rows, days=30):
    by_patient = {}
    for i, (patient, day, hour, suffix) in enumerate(rows):
        when = START + datetime.timedelta(days=day, hours=hour * 7)
        by_patient.setdefault(patient, []).append((when, f"{suffix}{i % 3}"))
    flags = []
    for history in by_patient.values():
        history.sort()
        for (prev, _), (cur, enc) in zip(history, history[1:]):
            gap = (cur.date() - prev.date()).days
            flags.append((enc, gap, 1 if gap <= days else 0))
    return sorted(flags)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(visits)
def test_flags_and_rate_match_brute_force(spark, rows):
    df = extract(spark, rows)
    got = sorted(tuple(r) for r in readmissions.readmission_flags(df).collect())
    want = brute_force(rows)
    assert got == want
    rate = readmissions.readmission_rate(df.repartition(3)).collect()[0]
    assert rate.total_encounters == len(rows)
    expected = sum(f for _, _, f in want) if want else None
    assert rate.total_readmissions == expected
    episodes = readmissions.readmission_episodes(df).collect()
    assert sum(e.visit_count for e in episodes) == len(rows)
    assert len(episodes) == len(rows) - (expected or 0)


ledger_lines = st.lists(
    st.tuples(st.sampled_from([None, "t1", "t2"]),                          # id
              st.sampled_from([None, "", " ", "cash", "CASH ", " cash", "CC"]),  # method
              st.sampled_from([None, "", "charge", "CHARGE", "Payment "]),       # type
              st.sampled_from([None, "", "n/a", "1,234.50", "2.64E+02", "10", "-3.5",
                               "0.005", "12.345"]),                              # amount
              st.sampled_from([None, "0.00", "5", "x"])),                        # outstanding
    min_size=0, max_size=30)


def money_or_none(text):
    import re
    from decimal import ROUND_HALF_UP, Decimal
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip(" ")):
        return None
    return Decimal(text.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _label(value):
    return "UNSPECIFIED / RECONCILING" if value is None or value == "" else value


def collection_brute_force(lines):
    from decimal import ROUND_HALF_UP, Decimal
    groups = {}
    for line_id, method, ttype, amount, outstanding in lines:
        if line_id is None:
            continue
        key = (None if method is None else method.rstrip(" ").upper(),
               None if ttype is None else ttype.rstrip(" ").upper())
        groups.setdefault(key, []).append((money_or_none(amount), money_or_none(outstanding)))
    out = []
    for (m, t), rows in groups.items():
        amounts = [a for a, _ in rows if a is not None]
        owed = [o for _, o in rows if o is not None]
        gross = sum(amounts) if amounts else None
        avg = ((gross / len(amounts)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
               if amounts else None)
        out.append((_label(m), _label(t), len(rows), gross, avg, sum(owed) if owed else None))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledger_lines)
def test_collection_summary_matches_brute_force(spark, lines):
    from carelake.operators import billing
    cols = len(layout_schema("stg_claims_transactions").fields)
    rows = [(i, None, None, None, t, a, m) + (None,) * 19 + (o,) + (None,) * (cols - 27)
            for i, m, t, a, o in lines]
    df = spark.createDataFrame(rows, layout_schema("stg_claims_transactions"))
    got = sorted((tuple(r) for r in billing.collection_summary(df).collect()), key=repr)
    assert got == collection_brute_force(lines)
