"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.texts import share_of

#: With more labels than this, each gets fewer rows, but never fewer than LEAST_ROWS.
LABELS_IN_FULL = 200
LEAST_ROWS = 20


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 7, size: str | None = None,
                    mean_size: int = 20_000) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), picked by a hash of ``key``.

    Every label takes part.  Where there are many, each gives fewer rows, which
    keeps the sample small.  ``size`` names a column of sizes: a label whose rows are larger
    than ``mean_size`` on average gives fewer of them, but never fewer than LEAST_ROWS.
    """
    total = F.sum(size) if size else F.lit(0)
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"), total.alias("size")).collect()
    if not counts:
        return rows.limit(0)
    wanted = min(per_label, max(LEAST_ROWS, per_label * LABELS_IN_FULL / len(counts)))
    rates = {row[label]: max(min(LEAST_ROWS, wanted), wanted / max(1.0, row["size"] / row["n"] / mean_size)) / row["n"]
             for row in counts}
    return rows.where(share_of(F.col(key), seed) < F.create_map(*[F.lit(v) for pair in rates.items() for v in pair])[F.col(label)])
