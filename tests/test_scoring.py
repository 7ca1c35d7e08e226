"""Scores to metrics, ranks, files and labels; models on a planted signal.

All scores and features here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dialtone.plans import evaluation, models
from dialtone.session import table_path
from dialtone.sources.tables import read_delimited_in_file_order, write_delimited

EXAMPLE = [("a", 1, 0.9), ("b", 1, 0.5), ("c", 0, 0.5), ("d", 0, 0.4), ("e", 1, 0.3), ("f", 0, 0.1)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame(EXAMPLE, "uid string, label int, proba double")


def test_confusion_and_f1_use_inclusive_threshold(example):
    row = evaluation.confusion(evaluation.apply_threshold(example, 0.5)).collect()[0]
    assert (row["tp"], row["fp"], row["fn"], row["tn"]) == (2, 1, 1, 2)
    assert row["f1"] == pytest.approx(2 / 3)


def test_auc_counts_ties_as_half(example):
    row = evaluation.roc_auc(example).collect()[0]
    assert row["auc"] == pytest.approx(6.5 / 9)
    assert (row["positives"], row["negatives"]) == (3, 3)


def test_auc_is_null_with_one_class(spark):
    one = spark.createDataFrame([("a", 1, 0.2), ("b", 1, 0.3)], "uid string, label int, proba double")
    assert evaluation.roc_auc(one).collect()[0]["auc"] is None


def test_auc_matches_pair_count_on_many_ties(spark):
    rng = random.Random(7)
    rows = [(f"u{i}", rng.randint(0, 1), rng.choice([0.0, 0.25, 0.5, 0.7, 1.0, rng.random()])) for i in range(400)]
    df = spark.createDataFrame(rows, "uid string, label int, proba double")
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert evaluation.roc_auc(df).collect()[0]["auc"] == pytest.approx(want)


def test_composite_score(example):
    row = evaluation.composite_score(example, 0.5).collect()[0]
    assert row["score"] == pytest.approx(0.7)
    assert row["predicted_positives"] == 3


def test_classification_report_rows(example):
    rep = {r["class"]: r for r in evaluation.classification_report(evaluation.apply_threshold(example)).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3) and rep["1"]["recall"] == pytest.approx(2 / 3)
    assert rep["weighted"]["support"] == 6


def test_rank_is_dense_and_ties_break_by_uid(spark):
    rows = [(f"u{i:03d}", float(i % 7) / 7) for i in range(300)]
    df = spark.createDataFrame(rows, "uid string, proba double").repartition(5)
    ranked = evaluation.rank_by_risk(df, 0.45).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 301))
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r["uid"] for r in ranked] == [u for u, _ in want]
    assert all(r["label"] == int(r["proba"] >= 0.45) for r in ranked)


def test_ordered_file_reads_back_in_order(spark):
    rows = [(f"u{i:04d}", i % 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "uid string, label int").repartition(6)
    path = table_path(spark, "ordered", "file_test")
    write_delimited(df.orderBy(F.col("uid").desc()), path)
    back = [r["uid"] for r in read_delimited_in_file_order(spark, path, "uid string, label int").collect()]
    assert back == sorted((u for u, _ in rows), reverse=True)


def test_pseudo_labels_and_augmentation(spark):
    scores = spark.createDataFrame([("x", 0.995), ("y", 0.5), ("z", 0.005), ("w", 0.999)], "uid string, proba double")
    kept = evaluation.select_pseudo_labels(scores)
    assert {(r["uid"], r["label"]) for r in kept.collect()} == {("x", 1), ("z", 0), ("w", 1)}
    labels = spark.createDataFrame([("w", 0), ("v", 1)], "uid string, label int")
    aug = {r["uid"]: (r["label"], r["is_pseudo"]) for r in evaluation.augment_labels(labels, kept).collect()}
    assert aug == {"w": (0, 0), "v": (1, 0), "x": (1, 1), "z": (0, 1)}


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(11)
    rows = []
    for i in range(240):
        y = 1 if i % 4 == 0 else 0
        signal = rng.gauss(2.0 if y else 0.0, 0.7)
        rows.append((f"u{i:04d}", y, signal, rng.random(), rng.random()))
    df = spark.createDataFrame(rows, "uid string, label int, f_signal double, f_noise1 double, f_noise2 double")
    return df


def _oof(spark, data_df, estimator):
    labels = data_df.select("uid", "label")
    data = models.assemble(data_df, ["f_signal", "f_noise1", "f_noise2"])
    folds = models.make_folds(labels)
    return models.out_of_fold(estimator, data, folds)


@pytest.mark.parametrize("factory", [lambda: models.weighted_boosted_trees(max_iter=10),
                                     lambda: models.random_forest(num_trees=20),
                                     lambda: models.Logistic()])
def test_out_of_fold_scores_learn_a_planted_signal(spark, planted, factory):
    oof = _oof(spark, planted, factory()).persist()
    assert oof.count() == 240 and oof.select("uid").distinct().count() == 240
    assert oof.where((F.col("proba") < 0) | (F.col("proba") > 1)).count() == 0
    assert evaluation.roc_auc(oof).collect()[0]["auc"] > 0.85
    shuffled_labels = [r["label"] for r in planted.select("label").collect()]
    random.Random(3).shuffle(shuffled_labels)
    uids = [r["uid"] for r in planted.select("uid").collect()]
    relabel = spark.createDataFrame(list(zip(uids, shuffled_labels)), "uid string, label int")
    permuted = planted.drop("label").join(relabel, "uid")
    auc = evaluation.roc_auc(_oof(spark, permuted, factory())).collect()[0]["auc"]
    assert auc < 0.7


def test_importance_ranks_the_signal_first_and_constant_scores_zero(spark, planted):
    df = planted.withColumn("f_const", F.lit(1.0))
    names = ["f_signal", "f_noise1", "f_noise2", "f_const"]
    model = models.weighted_boosted_trees(max_iter=10).fit(models.assemble(df, names))
    table = {r["feature"]: r for r in models.importance_table(spark, model, names).collect()}
    assert table["f_signal"]["rank"] == 1
    assert table["f_const"]["score"] == 0.0
    assert sorted(r["rank"] for r in table.values()) == [1, 2, 3, 4]


@pytest.mark.parametrize("protocol", ["in_fold", "before_cv"])
def test_selection_keeps_the_signal_within_each_fold(spark, planted, protocol):
    names = ["f_signal", "f_noise1", "f_noise2"]
    data = models.assemble(planted, names)
    folds = models.make_folds(planted.select("uid", "label"))
    (oof,) = models.out_of_fold_with_selection([models.boosted_trees(max_iter=5)], data, folds, names, k=1,
                                               protocol=protocol, n_folds=5,
                                               ranker=lambda: models.weighted_boosted_trees(max_iter=5))
    assert oof.count() == 240 and oof.select("uid").distinct().count() == 240
    assert evaluation.roc_auc(oof).collect()[0]["auc"] > 0.8


def test_top_indices_keep_the_most_important_features_in_input_order(spark, planted):
    names = ["f_noise1", "f_signal", "f_noise2"]
    model = models.weighted_boosted_trees(max_iter=5).fit(models.assemble(planted, names))
    assert models.top_indices(model, names, 1) == [1]
    assert models.top_indices(model, names, 3) == [0, 1, 2]
