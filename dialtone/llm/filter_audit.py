"""How the filters of a corpus interact: what each removes, in every order they could run in.

A document is described by the set of filters that it fails.  With ``k``
filters there are at most ``2**k`` sets, so the corpus shrinks to one count per
set, and the orders are worked out on those counts.

The step that removes a document is the smallest position, in the order, of any
filter that it fails.  ``removal_steps`` takes this minimum for all sets and all
orders at once: a matrix of sets by filters (0 where a filter fails, infinity
where not) times one of filters by orders (each filter's position), with plus in
place of times and minimum in place of sum.

Defined results: a null text is empty; a null part is the empty string; a row
without doc_id is nobody's copy; rows that repeat a doc_id are documents of
their own, and copies only of smaller ids; a document is good or toxic if any of
its label rows says so; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtone.llm.texts import WORD

#: The filters' letters; a document's failures are a number with one bit per letter, A the lowest.
FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the characters
MARKS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails: too short, repetitive, shouting, or with symbols of markup."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    failed = [F.size(words) < FEWEST_WORDS,
              100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
              100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS * F.length(text),
              text.rlike(MARKS)]
    return sum((f.cast("int") * (1 << bit) for bit, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents of each part by the set of filters that they fail.

    Only a digest of each text is shuffled.  Copies are first counted per digest and
    part, so the window that finds a text's smallest id sees a few rows even if a third of
    the corpus has the same text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("digest"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       text_failures(text).alias("failed"))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["part", "failed", "good", "toxic"]
    each = (rows.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
                .groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n")))
    same = each.groupBy("digest", F.col("doc_id").isNull().alias("nameless"), *kind).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"))
    least = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("nameless"), F.col("n")).when(F.col("first") == least, F.col("n_first")).otherwise(0)
    split = same.select("*", originals.alias("originals")).select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")),
        F.struct(F.lit(COPY).alias("copy"), (F.col("n") - F.col("originals")).alias("n")))).alias("c"))
    n = F.col("c.n")
    return (split.where(n > 0).groupBy("part", (F.col("failed") + F.col("c.copy")).alias("failed"))
                 .agg(F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"),
                      F.sum(n * F.col("toxic")).alias("toxic")))


def removal_steps(orders: Iterable[str], filters: str = FILTERS) -> np.ndarray:
    """For each set of failed filters and each order the step (from 1) that removes it; infinity if none does."""
    sets = np.arange(1 << len(filters))[:, None] >> np.arange(len(filters)) & 1
    failures = np.where(sets == 1, 0.0, np.inf)
    positions = np.array([[order.index(f) + 1.0 for order in orders] for f in filters])
    return (failures[:, :, None] + positions[None, :, :]).min(axis=1)


def step_effects(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """What each step of each order does to a document, by the set of filters that it fails.

    A fixed table: ``2**k * k! * k`` rows for ``k`` filters, whatever the corpus.
    """
    orders = ["".join(p) for p in permutations(filters)]
    removal = removal_steps(orders, filters)
    rows = [(failed, order, step, int(at > step), int(at == step), int(at < step and failed >> bit & 1),
             int(failed == 1 << bit))
            for failed in range(len(removal)) for order, at in zip(orders, removal[failed].tolist(), strict=True)
            for step, bit in enumerate(map(filters.index, order), start=1)]
    return spark.createDataFrame(rows, "failed int, filter_order string, step int, keeps int, removes int, "
                                       "repeats int, alone int")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, and failing in vain.

    ``redundant`` fail the step's filter but were removed before, ``unique_fails`` fail no
    other filter, ``good_lost`` and ``toxic_lost`` are removed here, and ``shapley`` adds up
    what the filter removes over all orders: its share of the removals, times their number.
    """
    counts = failure_counts(docs, labels)
    effects = F.broadcast(step_effects(docs.sparkSession))
    totals = counts.join(effects, "failed").groupBy("part", "filter_order", "step").agg(*[
        F.sum(F.col(weight) * F.col(effect)).cast("long").alias(name) for name, weight, effect in (
            ("kept", "documents", "keeps"), ("removed", "documents", "removes"), ("redundant", "documents", "repeats"),
            ("unique_fails", "documents", "alone"), ("good_lost", "good", "removes"),
            ("toxic_lost", "toxic", "removes"))])
    its_filter = F.substring("filter_order", F.col("step"), F.lit(1))
    return totals.select("*", F.sum("removed").over(Window.partitionBy("part", its_filter)).alias("shapley"))
