"""Attaching per-user feature blocks to the roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_features(roster: DataFrame, blocks: Sequence[DataFrame], key: str = "uid") -> DataFrame:
    """Left-join each one-row-per-user block onto the roster.

    Users without events keep their row with NULL features.  Blocks are
    aggregated by ``key``, so they arrive hash-partitioned on it and the
    joins reuse that partitioning.
    """
    out = roster.select(key).distinct() if roster.columns != [key] else roster
    for b in blocks:
        out = out.join(b, key, "left")
    return out


def fill_missing(df: DataFrame, value: float = 0, exclude: Sequence[str] = ("uid", "label", "split")) -> DataFrame:
    """Replace NULL in every feature column by ``value``."""
    cols = [c for c in df.columns if c not in exclude]
    return df.na.fill(value, subset=cols)


def melt_features(wide: DataFrame, id_cols: Sequence[str] = ("uid",), feature_cols: Sequence[str] | None = None,
                  value_type: str = "double") -> DataFrame:
    """Turn a wide feature table into ``(id..., feature, value)`` rows, NULLs kept.

    The values of a row become one array that is exploded with positions,
    and each position looks up its feature name: a single generator over
    a narrow projection, which stays fast for hundreds of columns.
    """
    ids = list(id_cols)
    feats = list(feature_cols) if feature_cols is not None else [c for c in wide.columns if c not in ids]
    names = F.array(*[F.lit(c) for c in feats])
    values = F.array(*[F.col(f"`{c}`").cast(value_type) for c in feats])
    exploded = wide.select(*ids, F.posexplode(values).alias("_pos", "value"))
    return exploded.select(*ids, F.element_at(names, F.col("_pos") + 1).alias("feature"), "value")


def widen_features(long: DataFrame, feature_names: Sequence[str], key: str = "uid") -> DataFrame:
    """Pivot ``(key, feature, value)`` rows back to one column per feature."""
    return long.groupBy(key).pivot("feature", list(feature_names)).agg(F.first("value"))


def split_cohorts(features: DataFrame, roster: DataFrame, key: str = "uid",
                  cohorts: Sequence[str] = ("train", "test_a", "test_b")) -> dict[str, DataFrame]:
    """Feature rows of each cohort, chosen by the roster's ``split`` column (a join, not row positions)."""
    tagged = features.join(roster.select(key, "split"), key, "inner")
    return {c: tagged.where(F.col("split") == c).drop("split") for c in cohorts}


def union_logs(*logs: DataFrame) -> DataFrame:
    """UNION ALL of several exports of one log (for example the training and test periods)."""
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out
