"""Frequency encoding: global key popularity joined back onto users.

Popularity dictionaries are aggregates per key (counterparty, prefix,
site).  A handful of keys (a service number, a popular app) touch most
users, so the dictionary join splits them off: keys holding at least
``1/max_hot_keys`` of the fact rows are few by construction (at most
``max_hot_keys``) and go through a broadcast join; the rest use an
ordinary shuffle join in which no key holds more than that share, and
adaptive execution splits any partition that still comes out skewed
(``spark.sql.adaptive.skewJoin.enabled``, on in the session defaults).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10000


def lookup_join(facts: DataFrame, dictionary: DataFrame, key: str, fact_rows: str,
                max_hot_keys: int = MAX_HOT_KEYS, total=None) -> DataFrame:
    """Left-join ``dictionary`` (one row per key) onto ``facts`` by ``key``.

    ``fact_rows`` is the dictionary column counting fact rows per key; it
    decides which keys are hot.  ``total`` may pass its sum, or any upper
    bound of it (such as the number of raw rows with a non-null key): a
    key is hot when it holds at least ``total / max_hot_keys`` fact rows,
    so there are never more than ``max_hot_keys`` hot keys.
    """
    if total is None:
        total = dictionary.select(F.sum(fact_rows)).scalar()
    is_hot = F.col(fact_rows) * F.lit(max_hot_keys) >= total
    hot = dictionary.where(is_hot)
    cold = dictionary.where(~is_hot)
    via_broadcast = facts.join(F.broadcast(hot), key, "inner")
    rest = facts.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, "left")
    return via_broadcast.unionByName(rest)


def row_totals(events: DataFrame, *conditions: Column) -> list[Column]:
    """Scalar subqueries: how many event rows satisfy each condition (share denominators).

    They are taken from the rows themselves, a scan with a one-row partial
    aggregate per task, so a denominator never recomputes a dictionary.
    """
    return [events.select(F.sum(F.when(c, 1).otherwise(0)).cast("double")).scalar() for c in conditions]
