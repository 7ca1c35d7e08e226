"""Decoding of packed relative times.

Log times are integers laid out as ``DDHHMMSS`` without leading zeros:
day of the 45-day window, hour, minute and second.  There is no month,
year or time zone.  Everything here is integer arithmetic on the packed
value, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 1 of the window is a Friday; weekdays run 1 (Monday) .. 7 (Sunday).
FIRST_WEEKDAY = 5
# Weekday assigned to the lead-in day 0.
DAY0_WEEKDAY = 6


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def packed_day(t: str | Column) -> Column:
    """Day number: ``t div 1000000``."""
    return F.floor(_c(t) / 1000000).cast("int")


def packed_hour(t: str | Column) -> Column:
    """Hour of day: ``(t div 10000) mod 100``."""
    return F.pmod(F.floor(_c(t) / 10000), F.lit(100)).cast("int")


def packed_minute(t: str | Column) -> Column:
    return F.pmod(F.floor(_c(t) / 100), F.lit(100)).cast("int")


def packed_second(t: str | Column) -> Column:
    return F.pmod(_c(t), F.lit(100)).cast("int")


def packed_seconds(t: str | Column) -> Column:
    """Absolute seconds since the start of day 0."""
    c = _c(t)
    return (
        packed_day(c).cast("long") * 86400
        + packed_hour(c).cast("long") * 3600
        + packed_minute(c).cast("long") * 60
        + packed_second(c).cast("long")
    )


def day_hour(t: str | Column) -> Column:
    """Day and hour together, ``day*100 + hour`` (equal to ``t div 10000``)."""
    return (packed_day(t) * 100 + packed_hour(t)).cast("int")


def weekday_of_day(day: str | Column, first_weekday: int = FIRST_WEEKDAY,
                   day0_weekday: int | None = DAY0_WEEKDAY) -> Column:
    """Weekday 1..7 of a window day, given the weekday of day 1.

    Day 0 gets ``day0_weekday`` (NULL when that is None, so it is not counted).
    """
    d = _c(day)
    wd = (F.pmod(d + (first_weekday - 2), F.lit(7)) + 1).cast("int")
    zero = F.lit(day0_weekday).cast("int") if day0_weekday is not None else F.lit(None).cast("int")
    return F.when(d == 0, zero).otherwise(wd)


def week_of_day(day: str | Column) -> Column:
    """Week number, ``day div 7 + 1``: week 1 holds days 0..6."""
    return (F.floor(_c(day) / 7) + 1).cast("int")
