"""Null-safe ratios and totals.

Two smoothing conventions are in use:

* ``ratio_b(a, b) = (a + 0.001) / (b + 0.001)``: 0/0 gives 1.0.
* ``ratio_a(a, b) = a / (b + 0.1)``: 0/0 gives 0.

Missing operands count as 0, so neither ratio is ever NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_B_EPSILON = 0.001
RATIO_A_EPSILON = 0.1


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def smoothed_ratio(a: str | Column, b: str | Column, eps_num: float, eps_den: float) -> Column:
    """``(coalesce(a, 0) + eps_num) / (coalesce(b, 0) + eps_den)`` as a double."""
    num = F.coalesce(_c(a).cast("double"), F.lit(0.0)) + F.lit(float(eps_num))
    den = F.coalesce(_c(b).cast("double"), F.lit(0.0)) + F.lit(float(eps_den))
    return num / den


def ratio_b(a: str | Column, b: str | Column) -> Column:
    return smoothed_ratio(a, b, RATIO_B_EPSILON, RATIO_B_EPSILON)


def ratio_a(a: str | Column, b: str | Column) -> Column:
    return smoothed_ratio(a, b, 0.0, RATIO_A_EPSILON)


def null_safe_total(*cols: str | Column) -> Column:
    """Sum of columns with missing values counted as 0 (never NULL)."""
    total = None
    for c in cols:
        term = F.coalesce(_c(c), F.lit(0))
        total = term if total is None else total + term
    return total
