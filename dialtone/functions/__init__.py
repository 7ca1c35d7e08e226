"""Column-level helpers built only from Spark's built-in expressions."""

from dialtone.functions.timecode import (
    packed_day,
    packed_hour,
    packed_minute,
    packed_second,
    packed_seconds,
    day_hour,
    weekday_of_day,
    week_of_day,
)
from dialtone.functions.ratios import smoothed_ratio, ratio_b, ratio_a, null_safe_total
from dialtone.functions.rowstats import cell_statistics

__all__ = [
    "packed_day",
    "packed_hour",
    "packed_minute",
    "packed_second",
    "packed_seconds",
    "day_hour",
    "weekday_of_day",
    "week_of_day",
    "smoothed_ratio",
    "ratio_b",
    "ratio_a",
    "null_safe_total",
    "cell_statistics",
]
