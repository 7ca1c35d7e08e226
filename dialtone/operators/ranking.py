"""Global ranks and cumulative counts without a single-partition window.

``global_rank`` sorts by range partitioning, materializes the sorted
partitions once (so partition ids and in-partition positions are
stable), counts rows per partition, and adds each partition's offset: a
window over one row per partition, not per input row.

``hash_bucket`` gives a reproducible, order-independent bucket in
``[0, 65536)`` used to spread per-class ranking (stratified folds) over
many small windows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.session import ensure_checkpoint_dir

BUCKETS = 65536


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n in the order given; ties must be broken by ``order`` itself."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.select(*df.columns, (F.col("_offset") + local + 1).cast("bigint").alias(name))


def totals_before(df: DataFrame, order: str, measures: Mapping[str, str], following: str | None = None) -> DataFrame:
    """Add, per ``name: measure`` of ``measures``, the sum of ``measure`` over all rows strictly before each row.

    ``order`` must be unique per row.  The rows are range-partitioned and
    sorted (sampling keeps the partitions even), materialized once; each
    partition's totals become offsets (a window over one row per partition)
    and running sums inside the partition do the rest.  ``following`` names
    a column that takes the next row's ``order`` value (NULL in the last row).
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"))
    parts = Window.orderBy("_pid")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(
        F.min(order).alias("_first"), *[F.sum(m).alias(f"_part_{n}") for n, m in measures.items()])
    offsets = offsets.select("_pid", F.lead("_first").over(parts).alias("_next"), *[
        F.coalesce(F.sum(f"_part_{n}").over(earlier), F.lit(0)).alias(f"_offset_{n}") for n in measures])
    rows = Window.partitionBy("_pid").orderBy(order)
    before = rows.rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.select("*", F.lead(order).over(rows).alias("_lead"), *[
        F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_inside_{n}") for n, m in measures.items()])
    after = [F.coalesce("_lead", "_next").alias(following)] if following else []
    return inside.join(F.broadcast(offsets), "_pid").select(
        *df.columns, *[(F.col(f"_offset_{n}") + F.col(f"_inside_{n}")).alias(n) for n in measures], *after)


def total_before(df: DataFrame, order: str, measure: str, name: str) -> DataFrame:
    """``totals_before`` for a single measure."""
    return totals_before(df, order, {name: measure})


def hash_bucket(*parts: Column | str, buckets_bits: int = 16) -> Column:
    """Reproducible bucket from an md5 of the parts."""
    h = F.md5(F.concat_ws(":", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]))
    return F.conv(F.substring(h, 1, buckets_bits // 4), 16, 10).cast("int")


def shuffle_key(seed: int, uid: str = "uid") -> Column:
    """Reproducible pseudo-random order key for a seed."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(uid)))
