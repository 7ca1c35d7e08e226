"""Hand-sized inputs that pin the value rules: NULL versus 0 versus -1, ties, day 0, smoothing, popularity.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from dialtone.plans import runners
from dialtone.sources.schemas import TABLE_SCHEMAS


def _t(day, hour=0, minute=0, second=0):
    return day * 1000000 + hour * 10000 + minute * 100 + second


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tiny")
    subscribers = [("u1", "train"), ("u2", "train"), ("u3", "test_a"), ("u4", "test_b"), ("u5", "test_b")]
    calls = [
        # u1: starts 115200, 115200, 345590, 907200 seconds; durations 90, 10, 30, 120
        ("u1", "A", "13", 11, _t(1, 8), _t(1, 8, 1, 30), 1, 0),
        ("u1", "A", "13", 11, _t(1, 8), _t(1, 8, 0, 10), 1, 0),
        ("u1", "B", "01", 12, _t(4), _t(4, 0, 0, 30), 2, 1),
        ("u1", "C", "1", 5, _t(10, 12), _t(10, 12, 2, 0), 4, 0),
        # u2: one call on day 0 that crosses midnight
        ("u2", "A", None, None, _t(0, 23, 59, 0), _t(1, 0, 1, 0), None, 1),
        # u4: a call with no counterparty
        ("u4", None, None, 8, _t(3, 5), _t(3, 5), 3, 1),
    ]
    sms = [
        ("u1", "X", 13, 11, _t(2, 9), 0), ("u1", "X", 13, 11, _t(2, 9), 0), ("u1", "Y", 0, None, _t(2, 9, 30), 1),
        ("u2", "X", 13, 11, _t(5, 1), 1), ("u2", "X", 13, 9, _t(6, 1), 1), ("u2", "Z", 150, 13, _t(6, 2), 0),
    ]
    web = [
        ("u1", "maps", 2, 10, 5, 50, 1, 1), ("u1", "maps", 1, 20, 5, 30, 1, 2), ("u1", "news", 3, 30, 1, 10, 0, 2),
        ("u2", "maps", None, None, None, None, 1, None),
    ]
    labels = [("u1", 1), ("u2", 0)]
    carriers = [(130, 1), (150, 2)]
    for name, rows in (("subscribers", subscribers), ("call_log", calls), ("sms_log", sms), ("web_log", web),
                       ("risk_labels", labels), ("carrier_prefixes", carriers)):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def _by_uid(df):
    return {r["uid"]: r for r in df.collect()}


def test_gap_statistics_keep_ties_and_mark_single_events(spark, tiny_dir):
    # u1 starts at 115200, 115200, 345600, 907200 s (the third is day 4 00:00:00)
    got = _by_uid(runners.call_gap_stats(spark, tiny_dir))
    u1 = got["u1"]
    assert u1["user_call_during_min"] == 0
    assert u1["user_call_during_zero"] == 2
    assert u1["user_call_during_max"] == 907200 - 345600
    assert u1["user_call_during_mean"] == pytest.approx((907200 - 115200) / 3)
    assert u1["user_call_during_median"] == pytest.approx(230400)
    assert all(got["u2"][c] == -1 for c in got["u2"].asDict() if c != "uid")
    assert all(got["u3"][c] is None for c in got["u3"].asDict() if c != "uid")


def test_durations_cross_midnight_and_median_is_interpolated(spark, tiny_dir):
    got = _by_uid(runners.call_duration_features(spark, tiny_dir))
    assert got["u1"]["user_call_total_time"] == 90 + 10 + 30 + 120
    assert got["u1"]["user_call_median_time"] == pytest.approx(60.0)
    assert got["u2"]["user_call_total_time"] == 120
    assert got["u2"]["user_call_out_total_time"] is None
    assert got["u3"]["user_call_mean_time"] == pytest.approx(1.0)


def test_active_day_gaps_single_day_uses_horizon(spark, tiny_dir):
    got = _by_uid(runners.call_active_day_gaps(spark, tiny_dir))
    assert got["u1"]["user_call_max_time_delta"] == 6
    assert got["u1"]["user_call_mean_time_delta"] == pytest.approx(4.5)
    assert got["u2"]["user_call_max_time_delta"] == 45
    assert got["u4"]["user_call_mean_time_delta"] == pytest.approx(42.0)
    assert got["u3"]["user_call_max_time_delta"] is None


def test_counterparty_share_is_summed_per_call(spark, tiny_dir):
    got = _by_uid(runners.call_popularity_features(spark, tiny_dir))
    # A: 3 of 5 numbered calls, B and C: 1 each; u1 calls A twice, B, C
    assert got["u1"]["user_call_opp_num_hot_value"] == pytest.approx((3 + 3 + 1 + 1) / 5)
    # u4's only call has no number: present, so 0 rather than NULL
    assert got["u4"]["user_call_opp_num_hot_value"] == 0.0
    assert got["u4"]["user_call_max_day_num_one_opp_num"] is None
    assert got["u3"]["user_call_opp_num_hot_value"] is None


def test_raw_counts_sum_over_distinct_counterparties(spark, tiny_dir):
    got = _by_uid(runners.call_popularity_raw_counts(spark, tiny_dir))
    assert got["u1"]["user_call_opp_num_hot_value"] == 3 + 1 + 1
    assert got["u1"]["user_call_in_opp_num_hot_value"] == 1


def test_counts_null_when_scope_empty_and_ratio_of_zeros_is_one(spark, tiny_dir):
    got = _by_uid(runners.call_activity_counts(spark, tiny_dir))
    assert got["u2"]["user_call_out_num"] is None
    assert got["u2"]["user_call_out_num_ratio"] == pytest.approx(0.001 / 1.001)
    assert got["u3"]["user_call_num"] is None
    assert got["u3"]["user_call_out_num_ratio"] == pytest.approx(1.0)
    # prefixes '1' and the null prefix: only the one-character text counts
    assert got["u1"]["user_call_in_opp_head_cate_1"] == 1
    assert got["u2"]["user_call_in_opp_head_cate_1"] == 0
    assert got["u1"]["user_call_type_3"] == 1
    assert got["u4"]["user_call_opp_len_8"] == 1 and got["u4"]["user_call_opp_len_other"] is None
    assert got["u2"]["user_call_opp_len_other"] == 1


def test_prefixes_compare_as_text(spark, tiny_dir):
    got = _by_uid(runners.call_contact_diversity(spark, tiny_dir))
    assert got["u1"]["user_call_opp_num_cate_num"] == 3
    assert got["u4"]["user_call_different_opp_num"] == 0
    assert got["u4"]["user_call_max_num_one_opp_num"] is None


def test_daily_profile_day_zero_has_no_cell_but_counts_as_present(spark, tiny_dir):
    got = _by_uid(runners.call_daily_count_profile(spark, tiny_dir))
    u2 = got["u2"]
    assert u2["user_call_2_num_at_day_1"] == 0.0 and u2["user_call_2_num_at_day_mean"] == 0.0
    u1 = got["u1"]
    assert u1["user_call_2_num_at_day_1"] == 2.0
    assert u1["user_call_2_num_at_day_mean"] == pytest.approx(4 / 45)
    cells = [u1[f"user_call_2_num_at_day_{d}"] for d in range(1, 46)]
    mean = sum(cells) / 45
    assert u1["user_call_2_num_at_day_var"] == pytest.approx(sum((c - mean) ** 2 for c in cells) / 45)
    assert got["u3"]["user_call_2_num_at_day_max"] is None


def test_weekday_of_day_zero_and_day_one(spark, tiny_dir):
    rows = runners.call_time_decode(spark, tiny_dir).collect()
    by_day = {r["start_day"]: r for r in rows}
    assert by_day[0]["weekday"] == 6 and by_day[1]["weekday"] == 5 and by_day[3]["weekday"] == 7
    assert by_day[0]["week"] == 1 and by_day[10]["week"] == 2
    assert by_day[0]["duration"] == 120


def test_sms_share_is_summed_per_distinct_number(spark, tiny_dir):
    got = _by_uid(runners.sms_contact_features(spark, tiny_dir))
    # X 4 of 6 numbered messages, Y 1, Z 1
    assert got["u1"]["user_sms_opp_num_hot_value"] == pytest.approx(5 / 6)
    assert got["u1"]["user_sms_max_num_one_opp_num"] == 2
    assert got["u2"]["user_sms_max_day_num_one_opp_num"] == 2


def test_sms_peaks_count_rows_with_a_length(spark, tiny_dir):
    got = _by_uid(runners.sms_peak_counts(spark, tiny_dir))
    assert got["u1"]["user_sms_max_num_one_time"] == 2
    assert got["u1"]["user_sms_max_num_one_hour"] == 3
    assert got["u1"]["user_sms_max_num_one_day"] == 2
    assert got["u1"]["user_sms_in_max_num_one_day"] == 0
    assert got["u1"]["user_sms_min_num_one_opp_head"] == 0


def test_sms_total_is_never_null(spark, tiny_dir):
    got = _by_uid(runners.sms_counts_and_ratios(spark, tiny_dir))
    assert got["u3"]["user_sms_num"] == 0
    assert got["u3"]["user_sms_out_num"] is None
    assert got["u1"]["user_sms_opp_head_0_num"] == 1


def test_web_profiles_need_a_dated_row(spark, tiny_dir):
    long = runners.web_daily_profiles(spark, tiny_dir)
    vals = {(r["uid"], r["feature"]): r["value"] for r in long.collect()}
    assert vals[("u1", "user_visit_1_num_at_day_1")] == 1.0
    assert vals[("u1", "user_visit_2_up_flow_at_day_2")] == 6.0
    assert vals[("u2", "user_visit_1_num_at_day_1")] is None
    usage = _by_uid(runners.web_usage_features(spark, tiny_dir))
    assert usage["u2"]["user_visit_num"] == 0
    assert usage["u1"]["user_visit_app_max_cnt"] == 3
    # every app row with a name is "maps" (u2 has one too), so each of u1's two rows adds 1
    assert usage["u1"]["user_visit_app_hot_value"] == pytest.approx(2.0)


def test_carrier_tagging_falls_back_to_zero(spark, tiny_dir):
    got = {(r["uid"], r["carrier"]): r for r in runners.sms_carrier_tagging(spark, tiny_dir).collect()}
    assert got[("u1", 0)]["messages"] == 3
    assert got[("u2", 2)]["sent"] == 1


def test_contact_edges_merge_calls_and_messages(spark, tiny_dir):
    got = {(r["uid"], r["opp_num"]): r for r in runners.user_contact_edges(spark, tiny_dir).collect()}
    a = got[("u2", "A")]
    assert (a["calls"], a["messages"], a["first_day"], a["active_days"]) == (1, 0, 0, 1)
    x = got[("u2", "X")]
    assert (x["messages"], x["sent_messages"], x["first_day"], x["last_day"]) == (2, 0, 5, 6)


def test_older_ratios_use_the_other_epsilon(spark, tiny_dir):
    got = _by_uid(runners.call_direction_ratios_older(spark, tiny_dir))
    assert got["u3"]["user_call_out_num_ratio"] == 0.0
    assert got["u1"]["user_call_out_in_ratio"] == pytest.approx(3 / 1.1)
    assert math.isfinite(got["u2"]["user_call_mean_time"])


def test_streaming_ingest_matches_batch_ingest(spark, tiny_dir, tmp_path):
    from dialtone.sources import ingest
    from dialtone.sources.readers import TableSource
    from dialtone.streaming.ingest import ingest_stream

    query = ingest_stream(spark, "call_log", f"{tiny_dir}/call_log.parquet", str(tmp_path / "valid"),
                          str(tmp_path / "bad"), str(tmp_path / "checkpoint"))
    query.awaitTermination(120)
    streamed = spark.read.parquet(str(tmp_path / "valid")).drop("batch")
    batch, _ = ingest.validate_call_log(TableSource(spark, tiny_dir).calls())
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_cohorts_split_by_roster_and_logs_union(spark, tiny_dir):
    from dialtone.operators.roster import split_cohorts, union_logs
    from dialtone.sources.readers import TableSource

    src = TableSource(spark, tiny_dir)
    parts = split_cohorts(runners.call_activity_counts(spark, tiny_dir), src.subscribers())
    assert sorted(r["uid"] for r in parts["test_b"].collect()) == ["u4", "u5"]
    assert "split" not in parts["train"].columns
    calls = src.calls()
    assert union_logs(calls, calls).count() == 2 * calls.count()


def test_headerless_exports_read_with_declared_schema(spark, tiny_dir, tmp_path):
    from dialtone.sources.readers import TableSource, read_call_log, read_labels

    calls = TableSource(spark, tiny_dir).calls()
    first, second = str(tmp_path / "calls_a"), str(tmp_path / "calls_b")
    calls.where("uid = 'u1'").write.option("sep", "\t").csv(first)
    calls.where("uid != 'u1'").write.option("sep", "\t").csv(second)
    back = read_call_log(spark, [first, second], fmt="tsv")
    assert back.schema == calls.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, calls.collect()))
    # pseudo-labels are written as CSV with a header
    labels_path = str(tmp_path / "pseudo")
    spark.createDataFrame([("u9", 1)], "uid string, label int").write.option("header", True).csv(labels_path)
    assert read_labels(spark, labels_path, fmt="csv", sep=",", header=True).collect()[0]["uid"] == "u9"


def test_generated_roster_and_wide_long_round_trip(spark, tiny_dir):
    from dialtone.operators.roster import melt_features, widen_features
    from dialtone.sources.ingest import generated_roster

    labels = spark.createDataFrame([("u0001", 1)], "uid string, label int")
    roster = generated_roster(spark, {"test_a": (5, 8)}, labels)
    assert sorted((r["uid"], r["split"]) for r in roster.collect()) == [
        ("u0001", "train"), ("u0005", "test_a"), ("u0006", "test_a"), ("u0007", "test_a")]
    wide = runners.call_activity_counts(spark, tiny_dir).select("uid", "user_call_num", "user_call_out_num_ratio")
    back = widen_features(melt_features(wide), ["user_call_num", "user_call_out_num_ratio"])
    got = {r["uid"]: (r["user_call_num"], r["user_call_out_num_ratio"]) for r in back.collect()}
    want = {r["uid"]: (r["user_call_num"], r["user_call_out_num_ratio"]) for r in wide.collect()}
    assert got == {u: (None if a is None else float(a), b) for u, (a, b) in want.items()}
