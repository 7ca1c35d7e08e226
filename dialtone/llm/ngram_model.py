"""Character n-gram models with modified Kneser-Ney smoothing, one per language.

Texts become streams of 64 symbols: white space, the letters a-z in either
case, digits, sentence marks, other ASCII, and folded UTF-8 bytes for all other
scripts.  Four symbols fit 24 bits, which bounds a model's size however large
the corpus is, so models can be sent to all tasks.  Spark counts the 4-grams of
all distinct texts; everything else follows from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.texts import slices

ORDER = 4
BITS = 6
GRAMS_AT_ONCE = 1 << 22


def _symbols() -> np.ndarray:
    table = np.full(256, 29, np.uint32)
    table[list(b" \t\n\v\f\r")] = 0
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = 1 + i
    table[list(b"0123456789")] = 27
    table[list(b".,;:!?'\"()-")] = 28
    table[0x80:0xC0] = 46 + np.arange(64) % 18
    table[0xC0:] = 30 + np.arange(64) % 16
    return table


SYMBOLS = _symbols()


def grams(text: bytes) -> np.ndarray:
    """The 4-gram that ends at each byte; white space stands before the text."""
    symbols = SYMBOLS[np.frombuffer(text, np.uint8)]
    out = symbols.copy()
    for back in range(1, ORDER):
        out[back:] |= symbols[:-back] << np.uint32(BITS * back)
    return out


def _runs(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts (1 each if not given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts)
    return keys[starts], sums


class _Tally:
    """Counts of a task's grams; the buffer is merged into the distinct ones when it is full."""

    def __init__(self) -> None:
        self.keys, self.counts, self.buffer, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

    def add(self, found: np.ndarray) -> None:
        self.buffer.append(found)
        self.size += len(found)
        if self.size >= GRAMS_AT_ONCE:
            self.merge()

    def merge(self) -> None:
        if self.size:
            keys, counts = _runs(np.concatenate(self.buffer))
            self.keys, self.counts = _runs(np.append(self.keys, keys), np.append(self.counts, counts))
            self.buffer, self.size = [], 0


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, count`` over all texts; a task sends each of its distinct grams once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[str | None, _Tally] = {}
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if text:
                    tallies.setdefault(lang, _Tally()).add(grams(text.encode("utf-8", "replace")))
        for lang, tally in tallies.items():
            tally.merge()
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(tally.keys), pa.string()), pa.array(tally.keys.astype(np.int32)),
                 pa.array(tally.counts)], ["lang", "gram", "count"])

    counted = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(
        run, "lang string, gram int, count long")
    return counted.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from grams seen once, twice and more often."""
    n = np.bincount(np.minimum(counts, 5), minlength=5)[1:5].astype(float)
    if not n.all():
        return np.array([0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.95, 2.95])


class KneserNey:
    """Log probabilities in sorted arrays, one pair per order: keys of the grams, keys of their contexts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        by_order = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # a shorter gram counts once for each symbol seen before it
            by_order.insert(0, _runs(by_order[0][0] & np.uint32((1 << BITS * order) - 1)))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        chance = np.array([1.0 / (1 << BITS)])
        for order, (keys, counts) in enumerate(by_order, 1):
            contexts, at = np.unique(keys >> np.uint32(BITS), return_inverse=True)
            taken = _discounts(counts)[np.minimum(counts, 3) - 1]
            totals = np.bincount(at, counts)
            spare = np.bincount(at, taken) / totals
            suffix = keys & np.uint32((1 << BITS * (order - 1)) - 1)
            lower = chance[np.searchsorted(by_order[order - 2][0], suffix)] if order > 1 else chance[0]
            chance = (counts - taken) / totals[at] + spare[at] * lower
            self.levels.append((keys, np.log(chance).astype(np.float32), contexts, np.log(spare).astype(np.float32)))

    def log_chances(self, found: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last symbol after the symbols before it."""
        out, open_ = np.zeros(len(found), np.float32), np.arange(len(found))
        for order in range(ORDER, 0, -1):
            keys, logs, contexts, spare = self.levels[order - 1]
            wanted = found[open_] & np.uint32((1 << BITS * order) - 1)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            out[open_[known]] += logs[at[known]]
            if known.all():
                return out
            open_, wanted = open_[~known], wanted[~known] >> np.uint32(BITS)
            at = np.minimum(np.searchsorted(contexts, wanted), len(contexts) - 1)
            out[open_] += np.where(contexts[at] == wanted, spare[at], np.float32(0))
        out[open_] -= np.float32(np.log(1 << BITS))
        return out

    def log_perplexity(self, text: bytes) -> float:
        return -float(self.log_chances(grams(text)).mean(dtype=np.float64)) if text else 0.0


def language_models(texts: DataFrame) -> dict[str | None, KneserNey]:
    """A model of spelling per value of ``lang``, null included, from the counts of all ``texts``.

    Give each text once, so that it is not taken for degenerate because many documents hold it.
    """
    counts = gram_counts(texts).toArrow()
    lang = np.array(counts.column("lang").to_pylist(), object)
    keys, sums = (counts.column(c).to_numpy() for c in ("gram", "count"))
    models = {}
    for value in set(lang.tolist()):
        own = np.flatnonzero(lang == value)
        own = own[np.argsort(keys[own])]
        models[value] = KneserNey(keys[own].astype(np.uint32), sums[own])
    return models
