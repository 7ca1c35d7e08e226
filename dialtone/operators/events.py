"""Row-level derivations on the event logs (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.timecode import (
    packed_day,
    packed_hour,
    packed_seconds,
    week_of_day,
    weekday_of_day,
)

SECONDS = "seconds"
MINUTES = "minutes"


def decode_call_times(calls: DataFrame, unit: str = SECONDS, day0_weekday: int | None = 6) -> DataFrame:
    """Add start day, hour, day-hour, absolute seconds, duration, weekday and week.

    ``duration`` is end minus start in absolute seconds (or minutes), so
    calls crossing midnight are right; zero and negative values are kept.
    """
    start, end = F.col("call_start_time"), F.col("call_end_time")
    dur = packed_seconds(end) - packed_seconds(start)
    if unit == MINUTES:
        dur = dur / F.lit(60.0)
    elif unit != SECONDS:
        raise ValueError(f"unknown duration unit {unit!r}")
    return calls.select(
        "*",
        packed_day(start).alias("start_day"),
        packed_hour(start).alias("start_hour"),
        (packed_day(start) * 100 + packed_hour(start)).alias("day_hour"),
        packed_seconds(start).alias("start_sec"),
        packed_seconds(end).alias("end_sec"),
        dur.alias("duration"),
        weekday_of_day(packed_day(start), day0_weekday=day0_weekday).alias("weekday"),
        week_of_day(packed_day(start)).alias("week"),
    )


def decode_sms_times(sms: DataFrame, day0_weekday: int | None = 6) -> DataFrame:
    """Add day, hour, day-hour, absolute seconds, weekday and week of each message."""
    t = F.col("sms_start_time")
    return sms.select(
        "*",
        packed_day(t).alias("day"),
        packed_hour(t).alias("hour"),
        (packed_day(t) * 100 + packed_hour(t)).alias("day_hour"),
        packed_seconds(t).alias("start_sec"),
        weekday_of_day(packed_day(t), day0_weekday=day0_weekday).alias("weekday"),
        week_of_day(packed_day(t)).alias("week"),
    )


def call_events(calls: DataFrame, unit: str = SECONDS) -> DataFrame:
    """Calls with decoded times under short names used by the recipes."""
    d = decode_call_times(calls, unit)
    return d.select(
        "uid",
        F.col("call_opp_num").alias("opp"),
        F.col("call_opp_head").alias("head"),
        F.col("call_opp_len").alias("len"),
        F.col("call_type").alias("ctype"),
        F.col("call_in_out").alias("io"),
        F.col("start_day").alias("day"),
        F.col("start_hour").alias("hour"),
        "day_hour",
        F.col("start_sec").alias("sec"),
        "duration",
        "weekday",
        "week",
    )


def sms_events(sms: DataFrame) -> DataFrame:
    """Messages with decoded times under short names used by the recipes."""
    d = decode_sms_times(sms)
    return d.select(
        "uid",
        F.col("sms_opp_num").alias("opp"),
        F.col("sms_opp_head").alias("head"),
        F.col("sms_opp_len").alias("len"),
        F.col("sms_in_out").alias("io"),
        F.col("sms_start_time").alias("t"),
        "day",
        "hour",
        "day_hour",
        F.col("start_sec").alias("sec"),
        "weekday",
        "week",
    )
