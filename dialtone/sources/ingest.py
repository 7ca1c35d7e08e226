"""Validation of raw logs and labels: keep valid rows, quarantine the rest with a reason.

Each validator returns ``(valid, quarantine)``.  The two outputs
partition the input: every row lands in exactly one of them.  Optional
columns being NULL never invalidates a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.timecode import packed_day, packed_hour, packed_minute, packed_second

UID_PATTERN = r"^u[0-9]+\z"


def _time_ok(t: Column, max_day: int) -> Column:
    return (t.isNotNull() & (t >= 0) & (packed_hour(t) < 24) & (packed_minute(t) < 60)
            & (packed_second(t) < 60) & (packed_day(t) <= max_day))


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def _uid_ok(c: Column) -> Column:
    return c.isNotNull() & c.rlike(UID_PATTERN)


def validate_call_log(calls: DataFrame, max_day: int = 46, max_start_day: int = 45) -> tuple[DataFrame, DataFrame]:
    s, e = F.col("call_start_time"), F.col("call_end_time")
    reason = (F.when(~_uid_ok(F.col("uid")) | F.col("uid").isNull(), F.lit("bad uid"))
               .when(F.col("call_in_out").isNull() | ~F.col("call_in_out").isin(0, 1), F.lit("bad direction"))
               .when(~_time_ok(s, max_day), F.lit("bad start time"))
               .when(~_time_ok(e, max_day), F.lit("bad end time"))
               .when(packed_day(s) > max_start_day, F.lit("start after horizon")))
    valid, bad = _split(calls, reason)
    return valid.withColumn("start_day", packed_day("call_start_time")), bad


def validate_sms_log(sms: DataFrame, max_day: int = 45) -> tuple[DataFrame, DataFrame]:
    reason = (F.when(~_uid_ok(F.col("uid")) | F.col("uid").isNull(), F.lit("bad uid"))
               .when(F.col("sms_in_out").isNull() | ~F.col("sms_in_out").isin(0, 1), F.lit("bad direction"))
               .when(~_time_ok(F.col("sms_start_time"), max_day), F.lit("bad time")))
    valid, bad = _split(sms, reason)
    return valid.withColumn("day", packed_day("sms_start_time")), bad


WEB_MEASURES = ("visit_cnt", "visit_dura", "up_flow", "down_flow")


def validate_web_log(web: DataFrame, horizon: int = 45) -> tuple[DataFrame, DataFrame]:
    others = [c for c in web.columns if c != "uid"]
    empty = F.lit(True)
    for c in others:
        empty = empty & F.col(c).isNull()
    t, d = F.col("wa_type"), F.col("date")
    negative = F.lit(False)
    for m in WEB_MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    reason = (F.when(empty, F.lit("empty"))
               .when(F.coalesce(~t.isin(0, 1), F.lit(False)), F.lit("invalid type"))
               .when(F.coalesce((d < 1) | (d > horizon), F.lit(False)), F.lit("invalid date"))
               .when(negative, F.lit("invalid negative measure")))
    return _split(web, reason)


def validate_labels(labels: DataFrame, subscribers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels must be 0/1, name a roster subscriber and appear once per uid.

    When a uid repeats, the copies are all quarantined: no copy is
    preferred over another.
    """
    roster = subscribers.select("uid", F.lit(True).alias("_known")).distinct()
    counted = labels.groupBy("uid", "label").agg(F.count(F.lit(1)).alias("_copies"))
    per_uid = counted.groupBy("uid").agg(F.sum("_copies").alias("_n"))
    j = labels.join(per_uid, "uid", "left").join(roster, "uid", "left")
    reason = (F.when(F.col("label").isNull() | ~F.col("label").isin(0, 1), F.lit("bad label"))
               .when(F.col("_known").isNull(), F.lit("unknown uid"))
               .when(F.col("_n") > 1, F.lit("repeated uid")))
    tagged = j.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select("uid", "label")
    bad = tagged.where(F.col("reason").isNotNull()).select("uid", "label", "reason")
    return valid, bad


def class_counts(labels: DataFrame) -> DataFrame:
    """One row: positives and negatives."""
    return labels.agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("bigint").alias("negatives"))


def build_roster(subscribers: DataFrame, labels: DataFrame) -> DataFrame:
    """Every subscriber once, with cohort, label (NULL if unlabelled) and a training flag."""
    lab = labels.groupBy("uid").agg(F.min("label").alias("label"))
    return (subscribers.select("uid", "split").join(lab, "uid", "left")
            .select("uid", "split", F.col("label").cast("int").alias("label"),
                    F.col("label").isNotNull().cast("int").alias("is_train")))


def generated_roster(spark, ranges: dict[str, tuple[int, int]], labels: DataFrame | None = None,
                     id_format: str = "u%04d") -> DataFrame:
    """Roster of generated ids per cohort, e.g. ``{"test_a": (5000, 7000)}``, plus labelled users as train."""
    parts = [spark.range(lo, hi).select(F.format_string(id_format, F.col("id")).alias("uid"),
                                        F.lit(split).alias("split"))
             for split, (lo, hi) in ranges.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if labels is not None:
        out = out.unionByName(labels.select("uid", F.lit("train").alias("split")))
    return out
