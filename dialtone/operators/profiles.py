"""Dense per-user time profiles (pivots) with summary statistics.

A profile has a fixed bucket domain (days 1..45, hours 0..23, ...).
Events are first reduced to one row per (user, bucket) with map-side
partial aggregation, so the per-event work is a handful of sums however
many cells the profiles have.  A user's buckets then become one map, from which
each profile takes its cells as an array.  The statistics are folded over that
array, and single columns appear only in the last projection (``spread``): plans
with hundreds of columns cost each task more than the rows do.  Users present in the input get 0 in empty cells;
users absent from it get NULL after the roster join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.rowstats import array_with_statistics

DAYS = list(range(1, 46))
HOURS = list(range(24))
WEEKS = list(range(1, 8))
WEEKDAYS = list(range(1, 8))
DEFAULT_STATS = ("mean", "max", "std", "var")


def bucket_profile(events: DataFrame, bucket: str, value: Column | str | None, domain: Sequence[int], prefix: str,
                   stats: Sequence[str] = DEFAULT_STATS, key: str = "uid") -> DataFrame:
    """One ``<prefix>_<b>`` cell per bucket ``b`` plus ``<prefix>_<stat>`` columns.

    ``value`` is summed per cell; None counts rows.  Every user with a
    row in ``events`` is present, including users whose rows all fall
    outside the domain.
    """
    return multi_profile(events, [ProfileSpec(bucket, value, domain, prefix, stats)], key)


class ProfileSpec:
    """One profile: bucket column, summed value (None counts rows; a string is a SQL expression), domain, name prefix, statistics.

    With ``null_without_values`` all columns are NULL for users whose values are all NULL.
    """

    def __init__(self, bucket: str, value: Column | str | None, domain: Sequence[int], prefix: str,
                 stats: Sequence[str] = DEFAULT_STATS, null_without_values: bool = False):
        self.bucket, self.value, self.domain, self.prefix, self.stats = bucket, value, list(domain), prefix, tuple(stats)
        self.null_without_values = null_without_values

    def value_aggregate(self) -> Column:
        """The per-(user, bucket) aggregate feeding the cells: a row count or a sum of the value."""
        if self.value is None:
            return F.count(F.lit(1))
        if isinstance(self.value, Column):
            return F.sum(self.value)
        return F.expr(f"sum({self.value})")

    def columns(self) -> list[str]:
        return profile_columns(self.prefix, self.domain, self.stats)


def profile_arrays(events: DataFrame, specs: Sequence[ProfileSpec], key: str = "uid") -> DataFrame:
    """``key`` and one array per profile, named by its prefix, with the values of ``ProfileSpec.columns``."""
    buckets = sorted({s.bucket for s in specs})
    values = [f"_v{i}" for i in range(len(specs))]
    rows = events.groupBy(key, *buckets).agg(*[s.value_aggregate().alias(v) for s, v in zip(specs, values, strict=True)])
    # One map holds the buckets of all columns: bucket b of column number k is found at b * len(buckets) + k.
    places = [F.col(bucket).cast("long") * len(buckets) + k for k, bucket in enumerate(buckets)]
    if len(buckets) == 1:
        rows = rows.select(key, places[0].alias("_place"), *values)
    else:
        rows = rows.select(key, F.explode(F.array(*places)).alias("_place"), *values)
        rows = rows.groupBy(key, "_place").agg(*[F.sum(v).alias(v) for v in values])
    entry = F.when(F.col("_place").isNotNull(), F.struct("_place", F.struct(*values)))
    seen = [F.max(F.col(v).isNotNull()).alias(f"_seen{v}") for s, v in zip(specs, values, strict=True) if s.null_without_values]
    found = rows.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("_at"), *seen)

    # Profiles over the same buckets share one look into the map.
    domains = sorted({(buckets.index(s.bucket), tuple(s.domain)) for s in specs})
    looked_up = [F.transform(F.array(*[F.lit(b * len(buckets) + k).cast("long") for b in domain]), lambda place: F.col("_at")[place])
                 .alias(f"_in{i}") for i, (k, domain) in enumerate(domains)]

    def cells(spec: ProfileSpec, value: str) -> Column:
        entries = f"_in{domains.index((buckets.index(spec.bucket), tuple(spec.domain)))}"
        out = F.transform(entries, lambda entry: F.coalesce(entry[value].cast("double"), F.lit(0.0)))
        return F.when(F.col(f"_seen{value}"), out) if spec.null_without_values else out

    out = found.select("*", *looked_up).select(key, *[cells(s, v).alias(s.prefix) for s, v in zip(specs, values, strict=True)])
    return array_with_statistics(out, [(s.prefix, len(s.domain), s.stats) for s in specs])


def spread(df: DataFrame, specs: Sequence[ProfileSpec]) -> DataFrame:
    """``df`` with the arrays of ``profile_arrays`` replaced by one column per value."""
    by_name = {s.prefix: s.columns() for s in specs}
    return df.select(*[c for name in df.columns for c in (
        [F.col(name)[i].alias(column) for i, column in enumerate(by_name[name])] if name in by_name else [F.col(name)])])


def multi_profile(events: DataFrame, specs: Sequence[ProfileSpec], key: str = "uid") -> DataFrame:
    """Several profiles over the same rows from a single aggregation pass."""
    return spread(profile_arrays(events, specs, key), specs)


def profile_columns(prefix: str, domain: Sequence[int], stats: Sequence[str] = DEFAULT_STATS) -> list[str]:
    return [f"{prefix}_{b}" for b in domain] + [f"{prefix}_{s}" for s in stats]
