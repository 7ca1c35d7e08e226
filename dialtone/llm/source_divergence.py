"""How much the sources of each language differ in their terms.

Every task folds whole documents into stripes: per language and term the number
of documents with it and its count in each source.  A task that holds MOST_STRIPES
of them sends them on and starts anew.  The partial stripes are sorted by key
and merged as they stream past, so neither a task's memory nor a very common
term sets a limit.  Divergences come straight from the merged stripes.

A term's smoothed share of a source is ``1 + floor(SCALE * (count + 1) / (N + V))``
for N term occurrences in the source and V terms in the language; a term adds
``floor((p - q)**2 / q)`` to the divergence of a source with shares p from one with
shares q.  All numbers are integers.

Defined results: null texts, languages and sources are read as empty strings;
rows that repeat a doc_id are documents of their own; a source without terms
still has its pairs; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.storage import stored
from dialtone.llm.texts import slices

FEWEST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
MOST_STRIPES = 300_000
CELLS_AT_ONCE = 1 << 20

STRIPES = "lang string, term string, documents long, sources array<string>, counts array<long>"
STRIPE_TYPES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()),
                          ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
#: Terms are runs of letters and of all characters beyond ASCII; only A to Z are lower-cased.  In UTF-8 each byte
#: of a character beyond ASCII is beyond 127, so one table of bytes does both.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def folded_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a partition's documents (``lang, source, text``); a key can come several times."""
    stripes: dict[tuple[str, bytes], list] = {}
    for part in slices(batches):
        for lang, source, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            for term, count in Counter(text.translate(LETTERS).split()).items():
                stripe = stripes.get((lang, term))
                if stripe is None:
                    stripes[lang, term] = [1, {source: count}]
                else:
                    stripe[0] += 1
                    stripe[1][source] = stripe[1].get(source, 0) + count
            if len(stripes) >= MOST_STRIPES:
                yield from _as_batches(stripes)
                stripes = {}
    yield from _as_batches(stripes)


def _as_batches(stripes: dict[tuple[str, bytes], list], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    keys = list(stripes)
    for start in range(0, len(keys), rows):
        some = keys[start:start + rows]
        found = [stripes[key] for key in some]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang for lang, _ in some], pa.string()),
            pa.array([term for _, term in some], pa.binary()).cast(pa.string()),
            pa.array([documents for documents, _ in found], pa.int64()),
            pa.array([list(counts) for _, counts in found], pa.list_(pa.string())),
            pa.array([list(counts.values()) for _, counts in found], pa.list_(pa.int64()))], schema=STRIPE_TYPES)


def _merge(rows: pa.Table) -> pa.Table:
    """One stripe per key from rows sorted by key."""
    rows = rows.combine_chunks()
    new = np.ones(rows.num_rows, bool)
    new[1:] = ~np.logical_and(*[pc.equal(rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1)).to_numpy()
                                for c in ("lang", "term")])
    starts, key = np.flatnonzero(new), np.cumsum(new) - 1
    cells = pa.table({"key": np.repeat(key, pc.list_value_length(rows["counts"]).to_numpy()),
                      "source": pc.list_flatten(rows["sources"]), "count": pc.list_flatten(rows["counts"])})
    cells = cells.group_by(["key", "source"]).aggregate([("count", "sum")]).sort_by("key").combine_chunks()
    ends = np.cumsum(np.bincount(cells["key"].to_numpy(), minlength=len(starts)))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, cells[c].combine_chunks()) for c in ("source", "count_sum")]
    return pa.table([rows["lang"].take(starts), rows["term"].take(starts),
                     pa.array(np.add.reduceat(rows["documents"].to_numpy(), starts)), *lists], schema=STRIPE_TYPES)


def merged_stripes(batches: Iterator[pa.RecordBatch], fewest: int = FEWEST_DOCUMENTS) -> Iterator[pa.RecordBatch]:
    """Whole stripes of the terms in at least ``fewest`` documents, from partial ones sorted by key."""
    open_stripe = STRIPE_TYPES.empty_table()  # the last key's, which may go on in the next batch
    for batch in batches:
        if batch.num_rows:
            merged = _merge(pa.concat_tables([open_stripe, pa.table(batch.columns, schema=STRIPE_TYPES)]))
            done, open_stripe = merged.slice(0, merged.num_rows - 1), merged.slice(merged.num_rows - 1)
            yield from done.filter(pc.greater_equal(done["documents"], fewest)).to_batches()
    yield from open_stripe.filter(pc.greater_equal(open_stripe["documents"], fewest)).to_batches()


def term_stripes(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS) -> DataFrame:
    """``lang, term, documents, sources, counts``: the terms of at least ``fewest`` documents of a language.

    ``docs`` has the columns ``lang, source, text`` without nulls.
    """
    partial = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(folded_stripes, STRIPES)
    return (partial.repartition("lang", "term").sortWithinPartitions("lang", "term")
                   .mapInArrow(lambda batches: merged_stripes(batches, fewest), STRIPES))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)`` without overflow, a thousandth at a time."""
    whole, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):  # SCALE is 1000 ** 3
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def _pair_sums(groups: dict[str, tuple[list[str], list[int]]]):
    """Sums of a partition's stripes for each two sources; ``groups`` has each language's sources and their N + V."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                names, totals = groups[lang]
                rows = batch.filter(pc.equal(langs, lang))
                step = max(1, CELLS_AT_ONCE // len(names))
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for start in range(0, rows.num_rows, step):
                    some = rows.slice(start, step)
                    counts = np.zeros((len(names), some.num_rows), np.int64)
                    at = pc.index_in(some.column("sources").flatten(), pa.array(names, pa.string())).to_numpy()
                    row = np.repeat(np.arange(some.num_rows), pc.list_value_length(some.column("counts")).to_numpy())
                    counts[at, row] = some.column("counts").flatten().to_numpy()
                    p = shares(counts, np.array(totals)[:, None])
                    for i, own in enumerate(p):
                        total[i] += ((own - p) ** 2 // p).sum(axis=1)
        for lang, total in sums.items():
            names = np.array(groups[lang][0], object)
            for name, row in zip(names, total, strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(row)), pa.array([name] * len(row)), pa.array(names), pa.array(row)],
                    ["lang", "source", "item", "value"])
    return run


def _share(count: Column, total: Column) -> Column:
    """As ``shares``, for columns; wide decimals keep the product exact."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * SCALE, total.cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs, and by which terms.

    Part ``pair`` has the divergence from each other source of the language, and part
    ``term`` the ``top`` terms that are commoner in the source than in its language.  The result
    has a row for every two sources of a language, so the list of sources itself is
    small beside it and is sent to all tasks.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = stored(term_stripes(docs, fewest), "term-stripes")
    cells = stripes.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("all"),
                           F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    cells = cells.select("lang", "term", "all", F.col("cell.sources").alias("source"), F.col("cell.counts").alias("count"))
    size = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    known = docs.select("lang", "source").distinct()
    groups = stored(known.join(cells.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
                         .join(size, "lang", "left")
                         .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"),
                                 F.coalesce("terms", F.lit(0)).alias("terms")), "source-sizes")
    by_lang: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.orderBy("lang", "source").collect():
        names, totals = by_lang.setdefault(row["lang"], ([], []))
        names.append(row["source"])
        totals.append(row["n"] + row["terms"])

    # Every two sources start from zero, also in languages whose terms are all too rare.
    other = groups.select("lang", F.col("source").alias("item"))
    zeros = groups.join(other, "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    sums = stripes.mapInArrow(_pair_sums(by_lang), "lang string, source string, item string, value long")
    pairs = (zeros.unionByName(sums).where(F.col("source") != F.col("item"))
                  .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    whole = groups.groupBy("lang").agg((F.sum("n") + F.max("terms")).alias("whole"))
    sized = groups.join(whole, "lang").select("lang", "source", (F.col("n") + F.col("terms")).alias("total"), "whole")
    p, q = F.col("p"), F.col("q")
    terms = (cells.join(F.broadcast(sized), ["lang", "source"])
                  .select("lang", "source", F.col("term").alias("item"), _share(F.col("count"), F.col("total")).alias("p"),
                          _share(F.col("all"), F.col("whole")).alias("q"))
                  .where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
              for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
