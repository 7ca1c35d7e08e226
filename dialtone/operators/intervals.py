"""Joins by time without forming pairs: the next matching row, runs of intervals, and how many overlap.

Keys are split by time into chunks wherever an answer can be put together from
them, so that a very common key isn't held by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = Window.unboundedPreceding


def next_match(rows: DataFrame, by: Sequence[str], at: str, matches: Column, name: str, chunk: int = 86_400) -> DataFrame:
    """Add ``name``: the earliest ``at``, not before the row's own, of a row with the same ``by`` that ``matches``.

    Both sides of the join are rows of one table, sorted together.  The search runs
    inside chunks of time; where a chunk has no match left, the first one of a later chunk
    answers, found among one row per key and chunk.  NULL if there is none.
    """
    keys = [*by, "_chunk"]
    rows = rows.withColumn("_chunk", F.floor(F.col(at) / chunk)).withColumn("_match", F.when(matches, F.col(at)))
    later = Window.partitionBy(*by).orderBy(F.desc("_chunk")).rowsBetween(START, -1)
    firsts = rows.groupBy(*keys).agg(F.min("_match").alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.min("_first").over(later).alias("_later"))
    inside = Window.partitionBy(*keys).orderBy(F.desc(at)).rangeBetween(START, Window.currentRow)
    found = rows.withColumn("_inside", F.min("_match").over(inside))
    found = found.join(firsts, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return found.withColumn(name, F.coalesce("_inside", "_later")).drop(
        *[f"_{k}" for k in keys], "_chunk", "_match", "_inside", "_later")


def number_runs(rows: DataFrame, by: Sequence[str], start: str, end: str, apart: int) -> DataFrame:
    """Add ``run``, which numbers the runs of each key: a new one starts ``apart`` or more after all earlier ends."""
    in_order = Window.partitionBy(*by).orderBy(start)
    reached = F.max(end).over(in_order.rowsBetween(START, -1))
    rows = rows.withColumn("_new", F.coalesce(F.col(start) - reached >= apart, F.lit(True)).cast("int"))
    return rows.withColumn("run", F.sum("_new").over(in_order.rowsBetween(START, Window.currentRow))).drop("_new")


def overlaps(rows: DataFrame, who: str, where: str, start: str, end: str, chunk: int = 3_600) -> DataFrame:
    """Per ``who`` and ``where``: ``covered`` time, the part ``shared`` with others, and ``most`` present at once.

    Intervals include their start but not their end; empty ones are left out.  They
    are cut at the borders of chunks of time and swept within each, from one start
    or end to the next.  ``most`` is taken while this ``who`` is present or leaves, so its
    maximum over all of them is that of ``where``.
    """
    rows = rows.where(F.col(end) > F.col(start)).select(who, where, start, end, F.explode(F.sequence(
        F.floor(F.col(start) / chunk), F.floor((F.col(end) - 1) / chunk))).alias("_chunk"))
    rows = rows.select(who, where, "_chunk", F.greatest(start, F.col("_chunk") * chunk).alias("_from"),
                       F.least(end, (F.col("_chunk") + 1) * chunk).alias("_to"))
    present = number_runs(rows, [who, where, "_chunk"], "_from", "_to", apart=1).groupBy(
        who, where, "_chunk", "run").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    changes = present.select(who, where, "_chunk", F.explode(F.array(
        F.struct(F.col("_from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("_to").alias("at"), F.lit(-1).alias("change")))).alias("_c")).select(
            who, where, "_chunk", "_c.at", "_c.change")
    sweep = Window.partitionBy(where, "_chunk").orderBy("at")
    counted = changes.select("*", F.sum("change").over(sweep.rangeBetween(START, Window.currentRow)).alias("now"),
                             (F.lead("at").over(sweep) - F.col("at")).alias("lasts"))
    # Shared time so far, at each start and end: the difference between the two is the interval's own.
    so_far = F.coalesce(F.sum(F.when(F.col("now") > 1, F.col("lasts"))).over(sweep.rangeBetween(START, -1)), F.lit(0))
    timed = counted.select("*", so_far.alias("so_far"))
    return timed.groupBy(who, where).agg(
        F.sum(-F.col("change") * F.col("at")).alias("covered"), F.sum(-F.col("change") * F.col("so_far")).alias("shared"),
        F.max("now").alias("most"))
