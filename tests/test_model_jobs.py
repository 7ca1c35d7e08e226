"""Whole model jobs, with few boosting rounds: what they return agrees with what they store."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from dialtone.plans import evaluation, matrix, models, runners
from dialtone.session import table_path
from dialtone.sources.readers import TableSource

BUILD = matrix.build_feature_tables
LEARNERS = ("weighted_boosted_trees", "boosted_trees", "shallow_boosted_trees", "sampled_shallow_boosted_trees")


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return matrix.build_feature_tables(spark, TableSource(spark, small_dir), with_profiles=True)


@pytest.fixture(autouse=True)
def quick(monkeypatch, tables):
    """Three rounds per fit, and feature tables that are computed once for all tests."""
    for name in LEARNERS:
        monkeypatch.setattr(models, name, partial(getattr(models, name), 3))
    monkeypatch.setattr(models, "random_forest", partial(models.random_forest, 5))
    monkeypatch.setattr(matrix, "build_feature_tables", lambda spark, src, with_profiles=False: {
        k: v for k, v in tables.items() if with_profiles or k in matrix.FEATURE_TABLES})


def _metrics(scores, threshold):
    return evaluation.composite_score(scores, threshold).select("f1", "auc", "score").first()


def _stored(spark, base_dir, name):
    return spark.read.parquet(table_path(spark, base_dir, name))


def test_matrix_with_profiles_has_744_features(spark, small_dir):
    assert runners.user_feature_matrix_job(spark, small_dir, with_profiles=True).select("feature").distinct().count() == 744


def test_evaluation_metrics_come_from_the_stored_scores(spark, small_dir):
    row = runners.feature_set_evaluation_job(spark, small_dir).first()
    scores = _stored(spark, small_dir, "evaluation_oof_scores")
    assert scores.count() == TableSource(spark, small_dir).labels().count()
    assert row["auc"] == pytest.approx(_metrics(scores, 0.5)["auc"])
    assert _stored(spark, small_dir, "evaluation_feature_ranking").count() == 594


def test_comparison_ensemble_is_the_mean_of_different_models(spark, small_dir):
    rows = {r["model"]: r for r in runners.model_comparison_job(spark, small_dir).collect()}
    assert set(rows) == {"blend", "shallow_boosted_trees", "random_forest", "ensemble"}
    for name, row in rows.items():
        found = _metrics(_stored(spark, small_dir, f"comparison_{name}"), 0.5 if name == "blend" else 0.4)
        assert (row["f1"], row["auc"]) == pytest.approx((found["f1"], found["auc"]))
    parts = [_stored(spark, small_dir, f"comparison_{name}") for name in (
        "blend", "shallow_boosted_trees", "sampled_shallow_boosted_trees", "random_forest")]
    by_user = [{r["uid"]: r["proba"] for r in part.collect()} for part in parts]
    assert len({tuple(sorted(scores.items())) for scores in by_user}) > 1
    for row in _stored(spark, small_dir, "comparison_ensemble").collect():
        assert row["proba"] == pytest.approx(sum(scores[row["uid"]] for scores in by_user) / 4)


def test_selection_protocols_keep_k_features_per_fold(spark, small_dir):
    rows = {r["protocol"]: r for r in runners.selected_feature_evaluation(spark, small_dir, k=20).collect()}
    assert set(rows) == {"in_fold", "before_cv"}
    for protocol, row in rows.items():
        found = _metrics(_stored(spark, small_dir, f"selected_features_{protocol}_scores"), 0.5)
        assert row["score"] == pytest.approx(found["score"])
        kept = _stored(spark, small_dir, f"selected_features_{protocol}").groupBy("fold").count().collect()
        assert {(r["fold"], r["count"]) for r in kept} == {(f, 20) for f in range(5)}
    once = _stored(spark, small_dir, "selected_features_before_cv")
    assert once.select("feature").distinct().count() == 20


def test_channels_are_compared_on_their_own_features(spark, small_dir):
    rows = {r["feature_set"]: r for r in runners.feature_channel_comparison_job(spark, small_dir).collect()}
    assert {n: r["features"] for n, r in rows.items()} == {
        "call": 54, "sms": 169, "web": 371, "all": 594, "all_with_profiles": 744}
    labelled = TableSource(spark, small_dir).labels().count()
    for name, row in rows.items():
        scores = _stored(spark, small_dir, f"channel_{name}_scores")
        assert row["users"] == scores.count() == labelled
        assert row["auc"] == pytest.approx(_metrics(scores, 0.5)["auc"])


def test_selection_for_a_fold_ignores_labels_inside_it(spark, mid_dir, monkeypatch):
    labels = TableSource(spark, mid_dir).labels()
    folds = models.make_folds(labels).select("uid", "fold")

    def ranking(turned):
        """The ten best features for fold 0 after the labels of one fold are turned around."""
        inside = folds.where(F.col("fold") == turned).select("uid", F.lit(1).alias("turn"))
        changed = labels.join(inside, "uid", "left").select(
            "uid", F.when(F.col("turn") == 1, 1 - F.col("label")).otherwise(F.col("label")).alias("label"))
        monkeypatch.setattr(TableSource, "labels", lambda self: changed)
        return [tuple(r) for r in runners.top_feature_selection(spark, mid_dir, 10, 0, folds).orderBy("rank").collect()]

    monkeypatch.setattr(matrix, "build_feature_tables", BUILD)
    monkeypatch.setattr(matrix, "materialized_matrix", lambda *_, stored=matrix.materialized_matrix(
        spark, TableSource(spark, mid_dir)): stored)
    before = ranking(None)
    assert [r[2] for r in before] == list(range(1, 11)) and before[0][1] > 0
    assert ranking(0) == before != ranking(1)


def test_scored_cohort_is_ranked_and_filed_in_rank_order(spark, small_dir):
    ranked = runners.risk_scoring_job(spark, small_dir).orderBy("rank").collect()
    cohort = TableSource(spark, small_dir).subscribers().where("split = 'test_b'").count()
    assert [r["rank"] for r in ranked] == list(range(1, cohort + 1))
    assert [(-r["proba"], r["uid"]) for r in ranked] == sorted((-r["proba"], r["uid"]) for r in ranked)
    lines = [line for (line,) in spark.read.text(table_path(spark, small_dir, "risk_submission")).collect()]
    assert sorted(lines) == sorted(f"{r['uid']},{r['label']}" for r in ranked)


def test_pseudo_labels_mark_exactly_the_kept_users(spark, small_dir, monkeypatch):
    monkeypatch.setattr(evaluation, "select_pseudo_labels", partial(evaluation.select_pseudo_labels, lo=0.3, hi=0.7))
    for name in ("weighted_boosted_trees", "boosted_trees"):  # the smallest table has too few rows for whole leaves
        monkeypatch.setattr(models, name, partial(models.Boosting, rounds=10, fewest_rows=2))
    out = runners.pseudo_label_retraining_job(spark, small_dir)
    kept = {r["uid"] for r in spark.read.option("header", True).csv(table_path(spark, small_dir, "pseudo_labels")).collect()}
    assert kept
    assert all(r["is_pseudo"] == int(r["uid"] in kept) for r in out.collect())
    assert out.where((F.col("proba") >= 0.45) != (F.col("label") == 1)).count() == 0
