"""Whole jobs agree with the queries they are made of, and storage steps round-trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dialtone.operators.roster import melt_features
from dialtone.plans import runners
from dialtone.sources.readers import TableSource

from helpers import frame_differences


def _wide(df):
    return df.toPandas()


def test_call_features_job_is_the_join_of_its_blocks(spark, small_dir):
    job = runners.call_features_job(spark, small_dir)
    assert len(job.columns) == 55
    parts = None
    for block in (runners.call_activity_counts, runners.call_contact_diversity, runners.call_popularity_features,
                  runners.call_duration_features, runners.call_gap_stats):
        b = block(spark, small_dir)
        parts = b if parts is None else parts.join(b, "uid")
    assert frame_differences(_wide(job), _wide(parts.select(*job.columns))) == []


@pytest.mark.parametrize("job, blocks, width", [
    (runners.call_profile_features_job,
     (runners.call_daily_count_profile, runners.call_weekly_profile, runners.call_active_day_gaps,
      runners.call_hourly_profile, runners.call_daily_contacts_profile, runners.call_weekday_profile), 150),
    (runners.sms_features_job,
     (runners.sms_counts_and_ratios, runners.sms_contact_features, runners.sms_peak_counts,
      runners.sms_time_profiles, runners.sms_gap_stats), 169),
    (runners.web_features_job, (runners.web_usage_features, runners.web_daily_profiles), 371),
])
def test_long_feature_jobs_are_their_blocks(spark, small_dir, job, blocks, width):
    got = job(spark, small_dir)
    pieces = []
    for block in blocks:
        b = block(spark, small_dir)
        pieces.append(b if "feature" in b.columns else melt_features(b))
    want = pieces[0]
    for p in pieces[1:]:
        want = want.unionByName(p)
    assert got.select("feature").distinct().count() == width
    assert frame_differences(got.toPandas(), want.toPandas(), keys=["uid", "feature"]) == []


def test_matrix_has_every_feature_and_no_nulls(spark, small_dir):
    long = runners.user_feature_matrix_job(spark, small_dir)
    users = TableSource(spark, small_dir).subscribers().count()
    assert long.select("feature").distinct().count() == 594
    assert long.count() == 594 * users
    assert long.where(F.col("value").isNull()).count() == 0


def test_training_rows_carry_labels(spark, small_dir):
    rows = runners.training_set_assembly(spark, small_dir)
    src = TableSource(spark, small_dir)
    labelled = src.labels().join(src.subscribers(), "uid", "left_semi").count()
    assert rows.count() == 594 * labelled
    assert rows.where(F.col("label").isNull() | F.col("value").isNull()).count() == 0


def test_ingest_splits_every_row(spark, odd_dir):
    from dialtone.session import table_path
    from dialtone.sources.schemas import CALL_LOG
    valid = runners.call_log_ingest(spark, odd_dir)
    bad = spark.read.parquet(table_path(spark, odd_dir, "call_log_quarantine"))
    total = TableSource(spark, odd_dir).calls().count()
    assert valid.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert valid.columns == [f.name for f in CALL_LOG.fields] + ["start_day"]


def test_roundtrip_overwrites(spark, small_dir):
    first = runners.feature_table_roundtrip(spark, small_dir).count()
    again = runners.feature_table_roundtrip(spark, small_dir)
    assert again.count() == first == TableSource(spark, small_dir).subscribers().count()


def test_folds_are_balanced_and_reproducible(spark, mid_dir):
    folds = runners.stratified_folds(spark, mid_dir)
    sizes = folds.groupBy("label", "fold").count().toPandas()
    for _, g in sizes.groupby("label"):
        assert len(g) == 5 and g["count"].max() - g["count"].min() <= 1
    labels = TableSource(spark, mid_dir).labels().repartition(7)
    from dialtone.plans.evaluation import stratified_folds
    again = stratified_folds(labels, 5, 2018)
    a = {r["uid"]: r["fold"] for r in folds.collect()}
    b = {r["uid"]: r["fold"] for r in again.collect()}
    assert a == b


def test_older_extended_recipes_extend_the_base_ones(spark, odd_dir):
    base = runners.call_features_older_recipe(spark, odd_dir)
    ext = runners.call_features_older_extended(spark, odd_dir)
    assert len(base.columns) == 29 and len(ext.columns) == 47
    assert ext.columns[:29] == base.columns
    assert frame_differences(ext.select(*base.columns).toPandas(), base.toPandas()) == []
    ratios = runners.call_direction_ratios_older(spark, odd_dir)
    shared = [c for c in ratios.columns if c in ext.columns]
    assert len(shared) >= 6
    assert frame_differences(ext.select(*shared).toPandas(), ratios.select(*shared).toPandas()) == []
    sms_base = runners.sms_features_older_recipe(spark, odd_dir)
    sms_ext = runners.sms_features_older_extended(spark, odd_dir)
    assert len(sms_base.columns) == 22 and sms_ext.columns[:22] == sms_base.columns
    assert frame_differences(sms_ext.select(*sms_base.columns).toPandas(), sms_base.toPandas()) == []


def test_older_call_recipe_agrees_with_the_current_counts(spark, odd_dir):
    older = runners.call_features_older_recipe(spark, odd_dir).select(
        "uid", "user_call_num", "user_call_out_num", "user_call_opp_len_11", "user_call_different_people_num")
    current = runners.call_activity_counts(spark, odd_dir).join(
        runners.call_contact_diversity(spark, odd_dir), "uid").select(
        "uid", "user_call_num", "user_call_out_num", "user_call_opp_len_11",
        F.col("user_call_different_opp_num").alias("user_call_different_people_num"))
    assert frame_differences(older.toPandas(), current.toPandas()) == []
