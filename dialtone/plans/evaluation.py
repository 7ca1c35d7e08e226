"""Scoring utilities: thresholds, blends, metrics, ranking, folds and pseudo-labels.

All functions take score tables ``(uid, label, proba)`` (``label`` may
be absent for unlabelled cohorts) and return DataFrames; no metric is
computed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.operators.ranking import global_rank, hash_bucket, shuffle_key, total_before, totals_before

BLEND_WEIGHTS = (0.55, 0.45)
BLEND_THRESHOLD = 0.5
MODEL_THRESHOLD = 0.4
FINAL_THRESHOLD = 0.45
PSEUDO_LOW, PSEUDO_HIGH = 0.01, 0.99


def apply_threshold(scores: DataFrame, t: float = BLEND_THRESHOLD, col: str = "proba", out: str = "pred") -> DataFrame:
    """``pred = 1`` when ``proba >= t`` (inclusive)."""
    return scores.withColumn(out, (F.col(col) >= F.lit(t)).cast("int"))


def weighted_blend(a: DataFrame, b: DataFrame, weights: Sequence[float] = BLEND_WEIGHTS,
                   key: str = "uid") -> DataFrame:
    """``proba = w_a * a.proba + w_b * b.proba`` per user; keeps ``label`` from ``a`` when present."""
    wa, wb = weights
    left = a.select(key, *(["label"] if "label" in a.columns else []), F.col("proba").alias("score_a"))
    right = b.select(key, F.col("proba").alias("score_b"))
    j = left.join(right, key)
    return j.withColumn("proba", F.lit(wa) * F.col("score_a") + F.lit(wb) * F.col("score_b"))


def mean_ensemble(scores: Sequence[DataFrame], key: str = "uid") -> DataFrame:
    """Equal-weight mean of several score tables."""
    first = scores[0]
    out = first.select(key, *(["label"] if "label" in first.columns else []), F.col("proba").alias("_s0"))
    for i, s in enumerate(scores[1:], start=1):
        out = out.join(s.select(key, F.col("proba").alias(f"_s{i}")), key)
    total = F.col("_s0")
    for i in range(1, len(scores)):
        total = total + F.col(f"_s{i}")
    keep = [key] + (["label"] if "label" in first.columns else [])
    return out.select(*keep, (total / F.lit(float(len(scores)))).alias("proba"))


def confusion(scored: DataFrame, pred: str = "pred") -> DataFrame:
    """One row: tp, fp, fn, tn and F1 of class 1 (0 when undefined)."""
    y, p = F.col("label"), F.col(pred)

    def cnt(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    c = scored.agg(cnt((y == 1) & (p == 1)).alias("tp"), cnt((y == 0) & (p == 1)).alias("fp"),
                   cnt((y == 1) & (p == 0)).alias("fn"), cnt((y == 0) & (p == 0)).alias("tn"))
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return c.withColumn("f1", F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0)))


def roc_auc(scores: DataFrame, col: str = "proba") -> DataFrame:
    """One row: exact ROC AUC (ties count one half), positives, negatives.

    Scores are reduced to one row per distinct value with its positives
    and negatives; each positive then scores the negatives strictly below
    its value plus half the negatives tied with it.  The count of
    negatives below comes from a global running total over the distinct
    scores, computed by range partitions rather than one window.
    """
    per_score = scores.groupBy(col).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).alias("neg"))
    below = total_before(per_score, col, "neg", "neg_below")
    agg = below.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_num"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(auc.alias("auc"), "positives", "negatives")


def threshold_curve(scores: DataFrame) -> DataFrame:
    """Precision, recall and F1 at every distinct probability, taken as an inclusive threshold.

    ``is_best`` marks the highest F1; among ties, the highest threshold.
    Recall is NULL when no user has label 1.
    """
    per_score = scores.groupBy((-F.col("proba")).alias("_order")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum((F.col("label") == 1).cast("int")).alias("_pos"))
    above = totals_before(per_score, "_order", {"_n_above": "_n", "_pos_above": "_pos"})
    positives = per_score.select(F.coalesce(F.sum("_pos"), F.lit(0))).scalar()
    predicted, hits = F.col("predicted_positives"), F.col("true_positives")
    curve = above.select(
        (F.col("_n_above") + F.col("_n")).cast("bigint").alias("predicted_positives"),
        (-F.col("_order")).alias("threshold"),
        (F.col("_pos_above") + F.col("_pos")).cast("bigint").alias("true_positives"))
    curve = curve.select("*", (hits / predicted).alias("precision"),
                         F.when(positives > 0, hits / positives).alias("recall"),
                         (2 * hits / (predicted + positives)).alias("f1"))
    best = curve.select(F.max(F.struct("f1", "threshold"))["threshold"]).scalar()
    return curve.select("*", (F.col("threshold") == best).alias("is_best"))


def composite_score(scores: DataFrame, t: float = BLEND_THRESHOLD) -> DataFrame:
    """One row: F1 at ``t``, AUC, ``0.4*F1 + 0.6*AUC`` and predicted positives."""
    scored = apply_threshold(scores, t)
    conf = confusion(scored)
    auc = roc_auc(scores).select("auc").scalar()
    return conf.select(
        F.col("f1"), auc.alias("auc"),
        (F.lit(0.4) * F.col("f1") + F.lit(0.6) * auc).alias("score"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("predicted_positives"))


def classification_report(scored: DataFrame, pred: str = "pred") -> DataFrame:
    """Precision, recall, F1 and support per true class, plus a support-weighted row."""
    cells = scored.groupBy("label", pred).agg(F.count(F.lit(1)).alias("n"))
    per_class = []
    for c in (0, 1):
        per_class.append(cells.agg(
            F.lit(str(c)).alias("class"),
            F.coalesce(F.sum(F.when((F.col("label") == c) & (F.col(pred) == c), F.col("n"))), F.lit(0)).alias("hit"),
            F.coalesce(F.sum(F.when(F.col(pred) == c, F.col("n"))), F.lit(0)).alias("predicted"),
            F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias("support")))
    rows = per_class[0].unionByName(per_class[1])

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    rows = rows.select("class", safe(F.col("hit"), F.col("predicted")).alias("precision"),
                       safe(F.col("hit"), F.col("support")).alias("recall"),
                       F.col("support").cast("bigint").alias("support"))
    rows = rows.withColumn("f1", safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    total = F.sum("support")
    weighted = rows.agg(
        F.lit("weighted").alias("class"),
        safe(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        safe(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        total.cast("bigint").alias("support"),
        safe(F.sum(F.col("f1") * F.col("support")), total).alias("f1"))
    return rows.unionByName(weighted).select("class", "precision", "recall", "f1", "support")


def label_distribution(scored: DataFrame, pred: str = "pred") -> DataFrame:
    return scored.groupBy(F.col(pred).cast("int").alias("pred")).agg(F.count(F.lit(1)).alias("users"))


def rank_by_risk(scores: DataFrame, t: float = FINAL_THRESHOLD) -> DataFrame:
    """``rank, uid, proba, label`` by descending probability, ties by uid; ``label = proba >= t``."""
    s = scores.select("uid", "proba", (F.col("proba") >= F.lit(t)).cast("int").alias("label"))
    ranked = global_rank(s, [F.col("proba").desc(), F.col("uid").asc()])
    return ranked.select("rank", "uid", "proba", "label")


def select_pseudo_labels(scores: DataFrame, lo: float = PSEUDO_LOW, hi: float = PSEUDO_HIGH) -> DataFrame:
    """Confident predictions as labels: ``proba >= hi`` or ``proba <= lo``; label = proba >= 0.5."""
    kept = scores.where((F.col("proba") >= hi) | (F.col("proba") <= lo))
    return kept.select("uid", (F.col("proba") >= 0.5).cast("int").alias("label"), "proba")


def augment_labels(labels: DataFrame, pseudo: DataFrame) -> DataFrame:
    """True labels (``is_pseudo`` 0) plus pseudo-labels of users without a true label (1)."""
    true = labels.select("uid", F.col("label").cast("int").alias("label"), F.lit(0).alias("is_pseudo"))
    extra = (pseudo.join(labels.select("uid"), "uid", "left_anti")
                   .select("uid", F.col("label").cast("int").alias("label"), F.lit(1).alias("is_pseudo")))
    return true.unionByName(extra)


def stratified_folds(labels: DataFrame, k: int = 5, seed: int = 2018) -> DataFrame:
    """Fold 0..k-1 per labelled user; within each class fold sizes differ by at most 1.

    Users are ordered by a seeded hash; positions within a class come from
    hash-bucket offsets plus a row number inside each bucket, so no window
    spans a whole class.
    """
    h = labels.select("uid", "label", shuffle_key(seed).alias("_h"))
    h = h.withColumn("_b", hash_bucket(F.col("_h")))
    sizes = h.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("label", "_b", F.coalesce(F.sum("_n").over(
        Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    rn = F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "uid"))
    pos = h.select("uid", "label", "_b", (rn - 1).alias("_r")).join(offsets, ["label", "_b"])
    return pos.select("uid", F.col("label").cast("int").alias("label"),
                      F.pmod(F.col("_off") + F.col("_r"), F.lit(k)).cast("int").alias("fold"))
