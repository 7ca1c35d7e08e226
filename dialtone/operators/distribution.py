"""Exact order statistics from value histograms.

A user's values are first reduced to ``(user, value, weight)`` rows, so
a window per user holds at most one row per distinct value: its size is
bounded by the value domain, not by the number of events, and a heavy
user never buffers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """``(keys..., value, w)``: how often each value occurs per key (nulls dropped)."""
    w = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    return (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(w.alias("w"))
              .where(F.col("w") > 0))


def histogram_stats(hist: DataFrame, keys: Sequence[str], value: str, weight: str = "w") -> DataFrame:
    """Per key: n, min, max, mean, population var and std, exact median, zero count."""
    keys = list(keys)
    spec = (Window.partitionBy(*keys).orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cum_spec = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v, w = F.col(value).cast("double"), F.col(weight)
    h = hist.select(
        *keys, value, weight,
        F.sum(w).over(cum_spec).alias("_cum"),
        F.sum(w).over(spec).alias("_n"),
        (F.sum(w * v).over(spec) / F.sum(w).over(spec)).alias("_mean"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col(weight)

    def pick(pos):
        return F.max(F.when((start < pos) & (pos <= F.col("_cum")), F.col(value)))

    dev = F.col(value).cast("double") - F.col("_mean")
    return h.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.first("_mean").alias("mean"),
        (F.sum(F.col(weight) * dev * dev) / F.first("_n")).alias("var"),
        ((pick(lo) + pick(hi)) / F.lit(2.0)).alias("median"),
        F.coalesce(F.sum(F.when(F.col(value) == 0, F.col(weight))), F.lit(0)).alias("zeros"),
    ).withColumn("std", F.sqrt("var"))
