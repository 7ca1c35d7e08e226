"""Mix the sources of a corpus to target weights by repeating documents.

Word counts are summed per source, each source gets a target number of
words, and the ratio of target and size is the rate at which its documents
repeat: ``floor(rate)`` copies each, plus one more for the documents whose
hash falls below the fraction.  The draw depends on the document's id and
the seed alone, so a rerun or a recomputed task makes the same choice.

Defined results: null texts have size 0; null is a source of its own, the
last one; rows that repeat a doc_id share its draw; an empty table gives an
empty mix.  Columns of the input are kept whatever their names are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.storage import stored
from dialtone.llm.texts import share_of, word_count
from dialtone.operators.ranking import global_rank

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, size`` rows.

    Sources in code point order, null last, take the ``weights`` in turn
    and divide ``share`` times all sizes among them.  No target exceeds
    ``most`` times its source's size: what is above goes to the others by
    weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "position")
    turn = (F.col("position") - 1) % len(weights) + 1
    table = stored(ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("ceiling"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight")), "sources")
    budget = table.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight.  Each pass finds the sources that it would lift above their ceiling and
    # spreads the rest over the others; the level only rises, so the passes end.
    level, full = 0.0, -1
    while True:
        above = F.col("ceiling") <= F.lit(level) * F.col("weight")
        row = table.agg(F.count_if(above), F.sum(F.when(above, F.col("ceiling"))),
                        F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (share * budget - (row[1] or 0.0)) / row[2]
    return table.select("source", "source_size",
                        F.least("ceiling", F.lit(level) * F.col("weight")).alias("target"))


def draw_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
                seed: int = 42) -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``size``, ``source_size``, ``target``, ``copies``."""
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), weights, share, most)
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    extra = share_of(F.col("doc.doc_id"), seed) < rate - F.floor(rate)
    return (rows.join(targets, F.col("doc.source").eqNullSafe(F.col("source")), "left")
                .select("doc", "size", "source_size", "target",
                        (F.floor(rate) + extra.cast("long")).alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as its draw says, with the columns of ``docs``."""
    drawn = draw_copies(docs, **options).where(F.col("copies") > 0)
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
