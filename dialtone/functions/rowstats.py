"""Statistics across the cells of a wide profile row.

A profile has one column per bucket (day, hour, week, ...).  Its summary
statistics are taken over all cells, empty ones included, with population
variance and an exact median.  The expressions are generated as SQL text
and applied in two projections (means first, then the statistics that
use them), so a wide profile costs two plan steps however many cells it
has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED = ("mean", "max", "min", "median", "std", "var", "sum")


def _q(name: str) -> str:
    return f"`{name}`"


def stat_sql(cells: Sequence[str], stat: str, mean_col: str) -> str:
    """SQL for one statistic across ``cells``; ``mean_col`` names their precomputed mean."""
    n = len(cells)
    qs = [_q(c) for c in cells]
    if stat == "mean":
        return _q(mean_col)
    if stat == "sum":
        return "(" + " + ".join(qs) + ")"
    if stat == "max":
        return f"greatest({', '.join(qs)})" if n > 1 else qs[0]
    if stat == "min":
        return f"least({', '.join(qs)})" if n > 1 else qs[0]
    if stat == "median":
        lo, hi = (n + 1) // 2, n // 2 + 1
        arr = f"array_sort(array({', '.join(qs)}))"
        return f"(element_at({arr}, {lo}) + element_at({arr}, {hi})) / 2.0"
    if stat in ("var", "std"):
        m = _q(mean_col)
        var = "(" + " + ".join(f"({c} - {m}) * ({c} - {m})" for c in qs) + f") / {float(n)}"
        return var if stat == "var" else f"sqrt({var})"
    raise ValueError(f"unsupported statistic {stat!r}")


def profile_statistics(df: DataFrame, groups: Sequence[tuple[Sequence[str], str, Sequence[str]]]) -> DataFrame:
    """Append ``<prefix>_<stat>`` for each ``(cells, prefix, stats)`` group.

    Rows whose cells are NULL (a user absent from the scope) get NULL
    statistics.
    """
    for _, _, stats in groups:
        unknown = set(stats) - set(SUPPORTED)
        if unknown:
            raise ValueError(f"unsupported statistics: {sorted(unknown)}")
    means = [f"({' + '.join(_q(c) for c in cells)}) / {float(len(cells))} AS {_q('__mean_' + prefix)}"
             for cells, prefix, _ in groups]
    with_means = df.selectExpr("*", *means)
    stats = [f"CAST({stat_sql(cells, s, '__mean_' + prefix)} AS DOUBLE) AS {_q(prefix + '_' + s)}"
             for cells, prefix, st in groups for s in st]
    keep = [_q(c) for c in df.columns]
    return with_means.selectExpr(*keep, *stats)


def cell_statistics(df: DataFrame, cells: Sequence[str], prefix: str,
                    stats: Sequence[str] = ("mean", "max", "std", "var")) -> DataFrame:
    """Append ``<prefix>_<stat>`` columns computed across ``cells``."""
    return profile_statistics(df, [(cells, prefix, stats)])


def array_with_statistics(df: DataFrame, groups: Sequence[tuple[str, int, Sequence[str]]]) -> DataFrame:
    """Append the statistics to each array column of ``(column, size, stats)``; NULL arrays stay NULL.

    The same values as from ``profile_statistics``, for cells that are kept in an array.
    """
    for _, _, stats in groups:
        unknown = set(stats) - set(SUPPORTED)
        if unknown:
            raise ValueError(f"unsupported statistics: {sorted(unknown)}")
    arrays = {column for column, _, _ in groups}
    others = [c for c in df.columns if c not in arrays]

    def total(column: str, term=lambda x: x) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda done, x: done + term(x))

    def squares(column: str) -> Column:
        mean = F.col(f"__mean_{column}")
        return total(column, lambda x: (x - mean) * (x - mean))

    def statistic(column: str, size: int, stat: str) -> Column:
        if stat == "median":
            in_order = F.array_sort(column)
            return (in_order[(size + 1) // 2 - 1] + in_order[size // 2]) / 2.0
        return {"mean": F.col(f"__mean_{column}"), "sum": total(column), "max": F.array_max(column),
                "min": F.array_min(column), "var": F.col(f"__var_{column}"), "std": F.sqrt(f"__var_{column}")}[stat]

    # Each step is a projection of its own, so what several statistics need is computed once.
    out = df.select("*", *[(total(c) / float(n)).alias(f"__mean_{c}") for c, n, _ in groups])
    out = out.select("*", *[(squares(c) / float(n)).alias(f"__var_{c}") for c, n, _ in groups])
    return out.select(*others, *[F.concat(c, F.array(*[statistic(c, n, s) for s in stats])).alias(c) for c, n, stats in groups])
