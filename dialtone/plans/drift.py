"""How the feature distributions of the cohorts to be scored differ from the training cohort's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.operators.ranking import totals_before
from dialtone.plans.matrix import feature_names
from dialtone.session import materialize

SAME_VALUE = 1e-9


def cohort_drift(matrix: DataFrame, subscribers: DataFrame, baseline: str = "train") -> DataFrame:
    """One row per cohort other than ``baseline`` and feature: both means and the Kolmogorov-Smirnov distance.

    Subscribers are counted per (feature, value) and cohort, and one global
    sort gives the running counts of all features together, so no task holds
    a whole feature.  Values closer than ``SAME_VALUE`` relative to their
    size count as equal.  Cohort names are a handful and are listed up front.
    Without baseline subscribers, their mean and the distance are NULL.
    """
    names = feature_names(matrix)
    sizes = {r["split"]: r["count"] for r in subscribers.groupBy("split").count().collect()}
    cohorts = sorted(c for c in sizes if c != baseline)
    n_base = sizes.get(baseline, 0)
    members = {"_c0": baseline} | {f"_c{i}": c for i, c in enumerate(cohorts, start=1)}
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in names])
    cells = (matrix.join(subscribers.select("uid", "split"), "uid")
             .select("split", F.posexplode(values).alias("position", "value")))
    per_value = materialize(cells.groupBy("position", "value").agg(
        *[F.count(F.when(F.col("split") == c, 1)).alias(k) for k, c in members.items()]))
    at = F.struct("position", "value")
    running = totals_before(per_value.select(at.alias("at"), *members), "at", {f"{k}_before": k for k in members},
                            following="then")
    position, value = F.col("at.position"), F.col("at.value")
    near = (F.col("then.position") == position) & (
        F.col("then.value") - value < SAME_VALUE * F.greatest(F.abs(value), F.abs("then.value")))

    def share(k: str, size: int):
        """Share of a cohort with at most this value; every earlier feature has counted the whole cohort once."""
        return (F.col(f"{k}_before") + F.col(k) - position * F.lit(size)) / F.lit(float(size))

    def mean(k: str, size: int):
        return F.sum(value * F.col(k)) / F.lit(float(size)) if size else F.lit(None).cast("double")

    feature = F.element_at(F.array(*[F.lit(c) for c in names]), position + 1)
    distances = [F.max(F.when(~F.coalesce(near, F.lit(False)), F.abs(share("_c0", n_base) - share(k, sizes[c]))))
                 if n_base else F.lit(None).cast("double") for k, c in members.items() if k != "_c0"]
    per_feature = running.groupBy(feature.alias("feature")).agg(
        mean("_c0", n_base).alias("baseline_mean"),
        F.array(*[F.struct(F.lit(c).alias("split"), mean(k, sizes[c]).alias("cohort_mean"), d.alias("ks"))
                  for (k, c), d in zip(list(members.items())[1:], distances)]).alias("cohorts"))
    return per_feature.select("feature", "baseline_mean", F.explode("cohorts").alias("c")).select(
        "c.split", "feature", "baseline_mean", "c.cohort_mean", "c.ks")
