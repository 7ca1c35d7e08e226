"""Gaps between consecutive events and between active days.

Events are first reduced to distinct ``(user, second)`` rows with a multiplicity,
and each second is paired with the one before it.  A user has at most as many
rows there as the logs' days have seconds, however many events fall on them.
Repeated times become zero gaps.  Every step groups by the user first, so rows
that are dealt out by user are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.operators.distribution import histogram_stats


def gap_histogram(events: DataFrame, key: str = "uid", sec: str = "sec") -> tuple[DataFrame, DataFrame]:
    """Return ``(hist, counts)``: gap histogram per user and events per user."""
    times = events.groupBy(key, sec).agg(F.count(F.lit(1)).alias("c"))
    gap = F.col(sec) - F.lag(sec).over(Window.partitionBy(key).orderBy(sec))
    gaps = times.select(key, "c", gap.cast("long").alias("gap"))
    found = F.array(F.when(F.col("gap").isNotNull(), F.struct("gap", F.lit(1).cast("long").alias("w"))),
                    F.when(F.col("c") > 1, F.struct(F.lit(0).cast("long").alias("gap"), (F.col("c") - 1).alias("w"))))
    hist = gaps.select(key, F.inline(F.array_compact(found))).groupBy(key, "gap").agg(F.sum("w").alias("w"))
    return hist, events.groupBy(key).agg(F.count(F.lit(1)).alias("events"))


def inter_event_gaps(events: DataFrame, prefix: str, key: str = "uid", sec: str = "sec") -> DataFrame:
    """``<prefix>during_{min,max,zero,mean,median,std}`` per user with events.

    A one-event user gets -1 in all six; ``during_zero`` is the number of
    zero gaps plus one.  Statistics are population statistics and the
    median is exact.
    """
    hist, counts = gap_histogram(events, key, sec)
    stats = histogram_stats(hist, [key], "gap")
    j = counts.join(stats, key, "left")
    one = F.col("events") == 1

    def pick(expr, typ):
        return F.when(one, F.lit(-1).cast(typ)).otherwise(expr.cast(typ))

    return j.select(
        key,
        pick(F.col("min"), "bigint").alias(f"{prefix}during_min"),
        pick(F.col("max"), "bigint").alias(f"{prefix}during_max"),
        pick(F.col("zeros") + 1, "bigint").alias(f"{prefix}during_zero"),
        pick(F.col("mean"), "double").alias(f"{prefix}during_mean"),
        pick(F.col("median"), "double").alias(f"{prefix}during_median"),
        pick(F.col("std"), "double").alias(f"{prefix}during_std"),
    )


def active_day_gaps(events: DataFrame, prefix: str, horizon: int = 45, key: str = "uid", day: str = "day") -> DataFrame:
    """Largest and mean gap between consecutive distinct active days.

    With one active day ``d`` both are ``max(horizon - d, d - 1)``.
    """
    days = events.select(key, day).distinct()
    spec = Window.partitionBy(key).orderBy(day)
    g = days.select(key, day, (F.col(day) - F.lag(day).over(spec)).alias("gap"))
    agg = g.groupBy(key).agg(
        F.max("gap").alias("mx"), F.avg("gap").alias("mn"),
        F.count(F.lit(1)).alias("ndays"), F.max(day).alias("d"))
    single = F.greatest(F.lit(horizon) - F.col("d"), F.col("d") - 1)
    return agg.select(
        key,
        F.when(F.col("ndays") == 1, single).otherwise(F.col("mx")).cast("bigint").alias(f"{prefix}max_time_delta"),
        F.when(F.col("ndays") == 1, single).otherwise(F.col("mn")).cast("double").alias(f"{prefix}mean_time_delta"),
    )
