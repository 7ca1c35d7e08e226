"""Held-out accuracy on the largest tables: the class-weighted boosted trees find the risk signal,
and lose it when the labels are shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dialtone.operators.ranking import shuffle_key
from dialtone.plans import evaluation, matrix, models, runners
from dialtone.sources.readers import TableSource


@pytest.fixture(scope="module")
def large_training(spark, large_dir):
    src = TableSource(spark, large_dir)
    m = matrix.materialized_matrix(spark, src)
    names = matrix.feature_names(m)
    return src, m, names


def test_weighted_boosted_trees_out_of_fold_auc(spark, large_training):
    src, m, names = large_training
    data = models.assemble(matrix.training_rows(m, src.labels()), names)
    oof = models.out_of_fold(models.weighted_boosted_trees(), data, models.make_folds(src.labels()))
    assert evaluation.roc_auc(oof).collect()[0]["auc"] >= 0.80


def test_shuffled_labels_carry_no_signal(spark, large_training):
    src, m, names = large_training
    labels = src.labels()
    # Pair the i-th user in one seeded order with the i-th label in another: a random permutation.
    by_user = labels.select("uid", F.row_number().over(Window.orderBy(shuffle_key(1))).alias("i"))
    by_label = labels.select("label", F.row_number().over(Window.orderBy(shuffle_key(2))).alias("i"))
    shuffled = by_user.join(by_label, "i").select("uid", "label")
    data = models.assemble(matrix.training_rows(m, shuffled), names)
    oof = models.out_of_fold(models.weighted_boosted_trees(), data, models.make_folds(shuffled))
    assert evaluation.roc_auc(oof).collect()[0]["auc"] < 0.65


def test_users_who_mostly_call_out_score_higher(spark, mid_dir):
    shares = TableSource(spark, mid_dir).calls().groupBy("uid").agg((1 - F.avg("call_in_out")).alias("share"))
    scored = runners.risk_scoring_job(spark, mid_dir).join(shares, "uid", "left")
    means = {r["high"]: r["proba"] for r in scored.groupBy(F.coalesce(F.col("share") > 0.8, F.lit(False)).alias("high")).agg(
        F.avg("proba").alias("proba")).collect()}
    assert means[True] > means[False]
