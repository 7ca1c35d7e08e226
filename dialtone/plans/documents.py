"""One nested document of all features per subscriber, for services that look up single subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.operators.roster import attach_features


def feature_documents(roster: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """``uid, document`` and per member the number of features that aren't NULL.

    ``document`` is a VARIANT with one object per member, which holds every feature of its table, NULLs included.
    """
    tables, parts, counts = [], [], []
    for name, table in members.items():
        features = [c for c in table.columns if c != "uid"]
        # Subscribers that a table lacks get an object of NULLs, so the features are packed after the join.
        tables.append(table.select("uid", *[F.col(c).alias(f"{name}.{c}") for c in features]))
        values = [F.col(f"`{name}.{c}`") for c in features]
        parts.append(F.struct(*[v.alias(c) for v, c in zip(values, features, strict=True)]).alias(name))
        filled = F.array_compact(F.array(*[v.cast("double") for v in values]))
        counts.append(F.size(filled).cast("bigint").alias(f"{name}_values"))
    wide = attach_features(roster.select("uid"), tables)
    return wide.select("uid", F.to_variant_object(F.struct(*parts)).alias("document"), *counts)


def feature(member: str, name: str, document: str = "document") -> Column:
    """A single feature of a stored document; NULL if it is null or missing."""
    return F.try_variant_get(document, f"$.{member}['{name}']", "double")
