"""Classifiers on the feature matrix: out-of-fold scores, importances, blends and final scoring.

All boosted trees of a job, for every fold, setting and feature set, are fitted
together by ``dialtone.operators.boosting``.  The random forest and the logistic
regression are ``pyspark.ml`` estimators, whose folds are fitted concurrently from
a thread pool (the same mechanism as ``CrossValidator``'s ``parallelism``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from dialtone.operators.boosting import BoostedModel, Boosting, Fit, fit_models, probabilities, rows_of
from dialtone.plans.evaluation import stratified_folds
from dialtone.session import materialize

SEED = 2018
POSITIVE_WEIGHT = 20.0
TOP_K = 150
FEATURES = "features"


def weighted_boosted_trees(max_iter: int = 100, seed: int = SEED) -> Boosting:
    """Class-weighted boosting: 32 leaves, L2 penalty 10, each tree on 70% of the rows and half of the features."""
    return Boosting(rounds=max_iter, leaves=32, l2=10.0, positive_weight=POSITIVE_WEIGHT, rows=0.7, columns=0.5,
                    least_curvature=1.5, seed=seed)


def boosted_trees(max_iter: int = 100, seed: int = SEED) -> Boosting:
    """Default boosting: 100 trees of up to 31 leaves with at least 20 rows each, rate 0.1."""
    return Boosting(rounds=max_iter, seed=seed)


def shallow_boosted_trees(max_iter: int = 100, seed: int = SEED) -> Boosting:
    """Shallow boosting: 100 trees of depth 3, rate 0.1."""
    return Boosting(rounds=max_iter, depth=3, fewest_rows=1, seed=seed)


def sampled_shallow_boosted_trees(max_iter: int = 100, seed: int = SEED) -> Boosting:
    """Second shallow setting: as the first, but each tree sees 80% of the rows and a third of the features."""
    return Boosting(rounds=max_iter, depth=3, fewest_rows=1, rows=0.8, columns=1 / 3, seed=seed)


def random_forest(num_trees: int = 100, seed: int = SEED) -> RandomForestClassifier:
    """Random forest with square-root feature sampling per split."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol="label", numTrees=num_trees,
                                  featureSubsetStrategy="sqrt", seed=seed)


class Logistic:
    """L2 logistic regression with inverse strength ``C`` on unstandardized features.

    ``regParam`` depends on the training size (``1 / (C * n)``), so the
    estimator is built at fit time.
    """

    def __init__(self, C: float = 10.0, max_iter: int = 100):
        self.C, self.max_iter = C, max_iter

    def fit(self, df: DataFrame):
        n = df.count()
        lr = LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=1.0 / (self.C * max(n, 1)),
                                elasticNetParam=0.0, standardization=False, maxIter=self.max_iter)
        return lr.fit(df)


def assemble(df: DataFrame, features: Sequence[str], positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Vector column of ``features`` plus a ``weight`` column for class weighting."""
    va = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep")
    out = va.transform(df.select("uid", *(["label"] if "label" in df.columns else []),
                                 *[F.col(c).cast("double") for c in features]))
    keep = ["uid", FEATURES] + (["label"] if "label" in df.columns else [])
    out = out.select(*keep)
    if "label" in df.columns:
        out = out.withColumn("label", F.col("label").cast("double")).withColumn(
            "weight", F.when(F.col("label") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0)))
    return out


def probability_of_one(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("proba", vector_to_array("probability").getItem(1))


TRAINING_PARTITIONS = 8


def training_set(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Labelled rows dealt out by user and sorted, ready for an iterative fit.

    The shuffle keeps the scan of the whole matrix parallel whatever the number
    of labelled rows.  Tree learners draw their row samples per partition, so a
    fixed dealing and order make a fit repeatable.  Raise ``partitions`` to the
    cluster's cores for large label sets.
    """
    return df.repartition(partitions, "uid").sortWithinPartitions("uid")


def out_of_fold_by_mllib(estimator, data: DataFrame, k: int = 5) -> DataFrame:
    """``uid, label, fold, proba`` by a ``pyspark.ml`` estimator; ``data`` has a ``fold``."""
    def fit_fold(f: int) -> DataFrame:
        model = estimator.fit(data.where(F.col("fold") != f))
        pred = probability_of_one(model.transform(data.where(F.col("fold") == f)))
        return pred.select("uid", F.col("label").cast("int").alias("label"), F.col("fold").cast("int"), "proba")

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(fit_fold, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialize(out)


Kept = Sequence[Sequence[int]]


def cross_validate(data: DataFrame, folds: DataFrame, variants: Sequence[tuple[Boosting, Kept | None]],
                   whole: Sequence[Fit] = (), k: int = 5) -> tuple[list[DataFrame], list[BoostedModel]]:
    """Out-of-fold scores (``uid, label, fold, proba``) of each variant, and the models ``whole`` fitted on all rows.

    A variant is a booster and, if it isn't to use all features, the positions
    that it may use for each held-out fold.  All models are fitted together.
    """
    d = training_set(data.join(folds.select("uid", "fold"), "uid")).persist()
    fits = [Fit(booster, f, None if kept is None else tuple(kept[f])) for booster, kept in variants for f in range(k)]
    models = fit_models(rows_of(d), [*fits, *whole])
    scores = []
    if variants:
        by_fold = [models[i * k:(i + 1) * k] for i in range(len(variants))]
        scored = materialize(probabilities(rows_of(d, "uid"), by_fold, "uid string, label int, fold int"))
        scores = [scored.select("uid", "label", "fold", F.col("probas")[i].alias("proba")) for i in range(len(variants))]
    d.unpersist()
    return scores, models[len(fits):]


def out_of_fold_many(estimators: Sequence, data: DataFrame, folds: DataFrame, k: int = 5) -> list[DataFrame]:
    """``uid, label, fold, proba`` of each estimator: every user scored by the model fitted without its fold."""
    boosters = [e for e in estimators if isinstance(e, Boosting)]
    others = [e for e in estimators if not isinstance(e, Boosting)]
    boosted = iter(cross_validate(data, folds, [(b, None) for b in boosters], k=k)[0] if boosters else ())
    rest = iter(())
    if others:
        d = training_set(data.join(folds.select("uid", "fold"), "uid")).persist()
        rest = iter([out_of_fold_by_mllib(e, d, k) for e in others])
        d.unpersist()
    return [next(boosted if isinstance(e, Boosting) else rest) for e in estimators]


def out_of_fold(estimator, data: DataFrame, folds: DataFrame, k: int = 5) -> DataFrame:
    """``out_of_fold_many`` for a single estimator."""
    return out_of_fold_many([estimator], data, folds, k)[0]


def importances(model, by: str = "gain") -> np.ndarray:
    """What each feature's splits gain in boosted trees, or their number (``by="splits"``).

    For ``pyspark.ml`` trees always their normalized gains.
    """
    return model.importances(by) if isinstance(model, BoostedModel) else model.featureImportances.toArray()


def top_indices(model, names: Sequence[str], k: int = TOP_K) -> list[int]:
    """Positions of the ``k`` most important features (importance descending, then name), in input order."""
    imp = importances(model)
    ranked = sorted(range(len(names)), key=lambda i: (-float(imp[i]), names[i]))[:k]
    return sorted(ranked)


PROTOCOLS = ("in_fold", "before_cv")


def kept_per_fold(data: DataFrame, folds: DataFrame, names: Sequence[str], k: int = TOP_K,
                  protocols: Sequence[str] = PROTOCOLS, n_folds: int = 5, ranker: Boosting | None = None) -> list[Kept]:
    """Positions of the ``k`` features to use for each held-out fold, by each protocol.

    ``in_fold`` ranks features by the class-weighted boosted trees fitted on
    each fold's training part only, so the held-out users never influence
    which features are kept.  ``before_cv`` ranks once on all labelled users
    before cross-validation, the older protocol; its scores are optimistic.
    ``ranker`` takes the place of the class-weighted boosted trees.
    """
    if unknown := set(protocols) - set(PROTOCOLS):
        raise ValueError(f"unknown selection protocols {sorted(unknown)}")
    ranker = ranker or weighted_boosted_trees()
    fits = [Fit(ranker, f) for p in protocols for f in (range(n_folds) if p == "in_fold" else [-1])]
    ranked = iter([top_indices(model, names, k) for model in cross_validate(data, folds, [], fits)[1]])
    return [[next(ranked) for _ in range(n_folds)] if p == "in_fold" else [next(ranked)] * n_folds for p in protocols]


def out_of_fold_with_selection(estimators: Sequence[Boosting], data: DataFrame, folds: DataFrame, names: Sequence[str],
                               k: int = TOP_K, protocol: str = "in_fold", n_folds: int = 5,
                               ranker=None) -> list[DataFrame]:
    """Out-of-fold scores of several boosters on the ``k`` features that ``kept_per_fold`` chooses."""
    (kept,) = kept_per_fold(data, folds, names, k, [protocol], n_folds, ranker() if ranker else None)
    return cross_validate(data, folds, [(e, kept) for e in estimators], k=n_folds)[0]


def importance_table(spark: SparkSession, model, names: Sequence[str], features: Sequence[int] | None = None,
                     by: str = "gain") -> DataFrame:
    """``feature, score, rank`` from a fitted tree model (rank by score desc, then name), of all or some positions.

    The importances are model metadata with one entry per feature column, so
    they are ranked where they already are.
    """
    imp = importances(model, by)
    rows = sorted(((names[i], float(imp[i])) for i in features or range(len(names))), key=lambda r: (-r[1], r[0]))
    data = [(n, s, i + 1) for i, (n, s) in enumerate(rows)]
    schema = StructType([StructField("feature", StringType()), StructField("score", DoubleType()),
                         StructField("rank", LongType())])
    return spark.createDataFrame(data, schema)


def top_features(importance: DataFrame, k: int = TOP_K) -> DataFrame:
    return importance.where(F.col("rank") <= k)


def fit_and_score(boosters: Sequence[Boosting], data: DataFrame, cohort: DataFrame,
                  features: Sequence[int] | None = None) -> list[DataFrame]:
    """``uid, proba`` of the cohort by each booster, fitted on all of ``data`` (on the given feature positions)."""
    d = training_set(data).persist()
    models = fit_models(rows_of(d), [Fit(b, features=None if features is None else tuple(features)) for b in boosters])
    d.unpersist()
    scored = materialize(probabilities(rows_of(cohort, "uid"), [[m] for m in models], "uid string"))
    return [scored.select("uid", F.col("probas")[i].alias("proba")) for i in range(len(boosters))]


def make_folds(labels: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    return stratified_folds(labels, k, seed)

