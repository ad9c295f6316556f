"""Streaming jobs: restart from the checkpoint and equal the batch reports at the end."""

import os
import uuid

from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators import billing, readmissions
from carelake.sources.staging import read_staging
from carelake.streaming import feeds
from conftest import data_dir


def land(df, landing, parts):
    """Append `df` to a landing folder in `parts` appends, in its row order."""
    rows = df.checkpoint().withColumn("_pos", F.monotonically_increasing_id())
    cuts = rows.approxQuantile("_pos", [k / parts for k in range(1, parts)], 0.001)
    bounds = [None] + cuts + [None]
    for low, high in zip(bounds, bounds[1:]):
        part = rows
        if low is not None:
            part = part.where(F.col("_pos") >= low)
        if high is not None:
            part = part.where(F.col("_pos") < high)
        part.drop("_pos").write.mode("append").parquet(landing)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_summary_survives_a_restart(spark, scratch):
    ledger = read_staging(spark, data_dir("odd"), "stg_claims_transactions")
    first, second = ledger.limit(4000), ledger.subtract(ledger.limit(4000))
    landing, run = os.path.join(scratch, "ledger"), uuid.uuid4().hex
    land(first, landing, 2)
    feeds.ledger_stream_collection_summary(spark, landing, run)
    land(ledger.exceptAll(first), landing, 2)
    again = feeds.ledger_stream_collection_summary(spark, landing, run)
    assert second is not None
    assert as_set(again) == as_set(billing.collection_summary(ledger))


def test_late_visits_revise_flags(spark, scratch):
    enc = read_staging(spark, data_dir("odd"), "stg_encounters")
    ordered = enc.orderBy(F.col("start").desc_nulls_last())
    landing, run = os.path.join(scratch, "enc"), uuid.uuid4().hex
    land(ordered, landing, 3)
    got = feeds.encounter_stream_readmission_flags(spark, landing, run)
    assert as_set(got) == as_set(readmissions.readmission_flags(enc))


def test_unbilled_watch_retracts_when_claims_arrive(spark, scratch):
    folder = data_dir("odd")
    enc = read_staging(spark, folder, "stg_encounters")
    claims = read_staging(spark, folder, "stg_claims")
    enc_landing, claim_landing = os.path.join(scratch, "enc"), os.path.join(scratch, "claims")
    run = uuid.uuid4().hex
    land(enc, enc_landing, 2)
    land(claims.limit(0), claim_landing, 1)
    before = feeds.encounter_stream_unbilled_watch(spark, enc_landing, claim_landing, run)
    assert before.count() > jobs.unbilled_encounters(spark, folder).count()
    land(claims, claim_landing, 2)
    after = feeds.encounter_stream_unbilled_watch(spark, enc_landing, claim_landing, run)
    assert as_set(after) == as_set(jobs.unbilled_encounters(spark, folder))


def test_observation_profile_and_daily_charges(spark, scratch):
    folder = data_dir("odd")
    obs_landing, run = os.path.join(scratch, "obs"), uuid.uuid4().hex
    land(read_staging(spark, folder, "stg_observations"), obs_landing, 3)
    got = feeds.observation_stream_unit_profile(spark, obs_landing, run)
    assert as_set(got) == as_set(jobs.observations_by_unit(spark, folder))
    led_landing = os.path.join(scratch, "led")
    ledger = read_staging(spark, folder, "stg_claims_transactions")
    land(ledger, led_landing, 3)
    daily = feeds.ledger_stream_daily_facility_charges(spark, led_landing, run)
    assert as_set(daily) == as_set(billing.daily_facility_charges(ledger))


def test_stream_flags_with_a_hot_patient(spark, scratch):
    from test_plans_and_skew import hot_patient_extract
    enc = hot_patient_extract(spark, os.path.join(scratch, "src"))
    landing, run = os.path.join(scratch, "hot"), uuid.uuid4().hex
    land(enc.orderBy(F.rand(3)), landing, 5)
    got = feeds.encounter_stream_readmission_flags(spark, landing, run)
    assert as_set(got) == as_set(readmissions.readmission_flags(enc))


def test_stream_flags_survive_a_restart(spark, scratch):
    enc = read_staging(spark, data_dir("odd"), "stg_encounters")
    ordered = enc.orderBy(F.col("start").desc_nulls_last()).checkpoint()
    first = ordered.limit(800).checkpoint()
    landing, run = os.path.join(scratch, "enc"), uuid.uuid4().hex
    land(first, landing, 2)
    feeds.encounter_stream_readmission_flags(spark, landing, run)
    land(ordered.exceptAll(first), landing, 2)
    got = feeds.encounter_stream_readmission_flags(spark, landing, run)
    assert as_set(got) == as_set(readmissions.readmission_flags(enc))


def test_compacted_log_reads_the_same(spark, scratch):
    from carelake.streaming.changelog import compact_changelog, stream_paths
    ledger = read_staging(spark, data_dir("odd"), "stg_claims_transactions").checkpoint()
    first = ledger.limit(5000).checkpoint()
    landing, run = os.path.join(scratch, "ledger"), uuid.uuid4().hex
    land(first, landing, 2)
    before = feeds.ledger_stream_collection_summary(spark, landing, run)
    output = stream_paths(spark, "ledger_collection_summary", run)["output"]
    assert compact_changelog(spark, output, ["method_key", "type_key"]) is not None
    assert as_set(feeds.ledger_stream_collection_summary(spark, landing, run)) == as_set(before)
    land(ledger.exceptAll(first), landing, 2)
    got = feeds.ledger_stream_collection_summary(spark, landing, run)
    assert as_set(got) == as_set(billing.collection_summary(ledger))
