"""Cohort drift and the daily activity stream, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dialtone.plans import contacts
from dialtone.plans.drift import cohort_drift
from dialtone.sources.schemas import TABLE_SCHEMAS
from dialtone.streaming.daily_activity import current_activity, daily_activity_stream
from dialtone.streaming.ingest import ingest_stream


def test_drift_equals_the_distance_over_all_values(spark):
    rng = random.Random(5)
    split = {f"u{i:03d}": rng.choice(["train", "train", "test_a", "test_b"]) for i in range(300)}
    rows = [(u, float(rng.randint(0, 4)), rng.gauss(s == "test_b", 1.0), 0.1 + 0.2 if s == "train" else 0.3)
            for u, s in split.items()]
    features = spark.createDataFrame(rows, "uid string, few double, many double, same double").repartition(5)
    subscribers = spark.createDataFrame(list(split.items()), "uid string, split string")
    got = {(r["split"], r["feature"]): r for r in cohort_drift(features, subscribers).collect()}
    assert len(got) == 6
    for (cohort, feature), row in got.items():
        i = ("few", "many", "same").index(feature) + 1
        base = np.array([r[i] for r in rows if split[r[0]] == "train"])
        other = np.array([r[i] for r in rows if split[r[0]] == cohort])
        want = 0.0 if feature == "same" else max(
            abs((base <= x).mean() - (other <= x).mean()) for x in np.concatenate([base, other]))
        assert row["ks"] == pytest.approx(want)
        assert (row["baseline_mean"], row["cohort_mean"]) == pytest.approx((base.mean(), other.mean()))


def test_drift_without_baseline_has_no_distance(spark):
    features = spark.createDataFrame([("a", 1.0)], "uid string, f double")
    row = cohort_drift(features, spark.createDataFrame([("a", "test_a")], "uid string, split string")).first()
    assert (row["baseline_mean"], row["cohort_mean"], row["ks"]) == (None, 1.0, None)


def test_exposure_leaves_out_the_own_label(spark):
    calls = spark.createDataFrame([("u1", "A"), ("u2", "A"), ("u3", "A"), ("u1", "B"), ("u1", None)],
                                  "uid string, call_opp_num string")
    sms = spark.createDataFrame([("u1", "A")], "uid string, sms_opp_num string")
    roster = spark.createDataFrame([("u1",), ("u4",)], "uid string")
    for own in (0, 1):
        labels = spark.createDataFrame([("u1", own), ("u2", 1), ("u3", 0)], "uid string, label int")
        rows = {r["uid"]: tuple(r)[1:] for r in contacts.contact_risk_exposure(calls, sms, roster, labels).collect()}
        assert rows == {"u1": (2, 1, 1, 0.5), "u4": (0, 0, 0, None)}


def _add(spark, folder, table, *rows):
    names = TABLE_SCHEMAS[table].fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_SCHEMAS[table]).coalesce(1).write.mode(
        "append").parquet(f"{folder}/{table}")


def test_late_rows_correct_their_day_after_a_restart(spark, tmp_path):
    folders = {t: f"{tmp_path}/{t}" for t in ("call_log", "sms_log", "web_log")}

    def update():
        daily_activity_stream(spark, folders, f"{tmp_path}/table", f"{tmp_path}/state").awaitTermination()
        return {(r["uid"], r["day"]): r for r in current_activity(spark, f"{tmp_path}/table").collect()}

    call = {"uid": "u1", "call_start_time": 1235950, "call_end_time": 2000010, "call_in_out": 0}
    _add(spark, tmp_path, "call_log", call, call)
    _add(spark, tmp_path, "sms_log", {"uid": "u1", "sms_start_time": 2090000, "sms_in_out": 1})
    _add(spark, tmp_path, "web_log", {"uid": "u2", "date": None, "visit_dura": 5}, {"uid": "u2", "date": 3, "up_flow": 7})
    first = update()
    assert set(first) == {("u1", 1), ("u1", 2), ("u2", 3)}
    assert (first["u1", 1]["calls"], first["u1", 1]["out_calls"], first["u1", 1]["call_seconds"]) == (2, 2, 40)
    assert (first["u2", 3]["web_rows"], first["u2", 3]["visit_dura"], first["u2", 3]["up_flow"]) == (1, 0, 7)
    _add(spark, tmp_path, "call_log", call | {"call_in_out": 1})
    late = update()
    assert (late["u1", 1]["calls"], late["u1", 1]["out_calls"], late["u1", 1]["call_seconds"]) == (3, 2, 60)
    assert late["u1", 2] == first["u1", 2]
    assert update() == late


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    _add(spark, tmp_path, "sms_log", *[{"uid": f"u{i:08d}", "sms_start_time": 2090000, "sms_in_out": 1} for i in range(5)])

    def ingested():
        ingest_stream(spark, "sms_log", f"{tmp_path}/sms_log", f"{tmp_path}/valid", f"{tmp_path}/quarantine",
                      f"{tmp_path}/state").awaitTermination()
        return sorted(r["uid"] for r in spark.read.parquet(f"{tmp_path}/valid").collect())

    first = ingested()
    assert len(first) == 5
    # As if the query had failed after writing the batch, before it was marked as done.
    for name in ("0", ".0.crc"):
        (tmp_path / "state" / "commits" / name).unlink()
    assert ingested() == first
    assert (tmp_path / "state" / "commits" / "0").exists()
