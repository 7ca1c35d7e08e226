"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.storage import stored


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger, then its smaller neighbours on the smallest of them.

    Each half needs one minimum per node and one join; neighbours are never
    gathered in a list, so a node with very many links is no problem.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    links = (both.join(least, F.col("high") == F.col("node")).where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    near = links.join(least, F.col("high") == F.col("node"))
    return (near.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
                .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct())


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link, where ``root`` is its component's smallest node.

    ``links`` holds ``high, low`` with ``high > low``.  A root itself has no
    row.  The rounds end when the links no longer change; their number
    grows with the logarithm of a component's width.
    """
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    links = stored(links.select("high", "low").distinct(), "links")
    before = links.agg(*mark).first()
    while True:
        links = stored(_toward_smallest(links), "links")
        now = links.agg(*mark).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
