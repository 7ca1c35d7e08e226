"""Pack tokenized documents into training sequences of fixed length with little padding.

A document's ids are cut into pieces that fill a sequence and a remainder.
The histogram of piece lengths, one number per length however large the
corpus, is packed longest length first, each piece into the shortest pack so
far.  This yields packing patterns with counts.  Pieces of equal length are
then numbered, and the number decides which copy of which pattern takes a piece.

Defined results: a null or empty text has only the closing id; rows that
repeat a document are packed as often as they occur; an empty table gives no
sequences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.storage import stored
from dialtone.llm.texts import slices
from dialtone.llm.tokenizing import text_encoder

ROOM = 2048
END = 1
#: Equal lengths are numbered in so many groups at least, and in more where a corpus has more pieces than fit them.
GROUPS = 256
ROWS_PER_GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, room: int = ROOM, end: int = END) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's ids, closed by ``end``, in pieces of ``room`` at most.

    ``ids`` holds little-endian 32-bit integers; ``start`` counts the document's ids before the piece.
    """
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file)
        for part in slices(batches, 128):
            rows = []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = encode(text or "") + closing
                total = len(ids) // 4
                rows += [(key, s, min(room, total - s), total, ids[4 * s:4 * (s + room)]) for s in range(0, total, room)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names, kinds = ["doc_id", "start", "length", "doc_tokens", "ids"], [pa.int64()] * 4 + [pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_lengths(histogram: dict[int, int], room: int = ROOM) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns, each the lengths in a sequence, and how many sequences follow each."""
    open_packs: list[tuple[int, tuple[int, ...], int]] = []  # by -room left: the shortest pack comes first
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and open_packs and -open_packs[0][0] >= length:
            space, pattern, count = heapq.heappop(open_packs)
            used = min(left, count)
            heapq.heappush(open_packs, (space + length, (*pattern, length), used))
            if count > used:
                heapq.heappush(open_packs, (space, pattern, count - used))
            left -= used
        most = room // length
        for size, count in ((most, left // most), (left % most, 1)):
            if size and count:
                heapq.heappush(open_packs, (size * length - room, (length,) * size, count))
    return [(pattern, count) for _, pattern, count in open_packs]


class Places:
    """Where the n-th piece of a length goes: ranges of n, each with its first sequence and its offset there."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for pattern, count in patterns:
            offset = 0
            for length in pattern:
                number = taken.get(length, 0)
                rows.append((self.key(length, number), number, sequence, offset))
                taken[length], offset = number + count, offset + length
            sequence += count
        self.keys, self.numbers, self.sequences, self.offsets = np.array(sorted(rows) or [(0, 0, 0, 0)], np.int64).T

    @staticmethod
    def key(length, number):
        return (length << 44) + number

    def column(self, length: Column, number: Column) -> Column:
        @F.pandas_udf("sequence_id long, offset long")
        def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
            at = np.searchsorted(self.keys, self.key(length.to_numpy(), number.to_numpy()), "right") - 1
            return pd.DataFrame({"sequence_id": self.sequences[at] + number.to_numpy() - self.numbers[at],
                                 "offset": self.offsets[at]})
        return place(length, number)


def place_pieces(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``start`` and ``length``."""
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = max(GROUPS, sum(histogram.values()) // ROWS_PER_GROUP)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    # A piece's number among those of its length: the pieces in earlier groups and the earlier ones in its own.
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start")) - 1
    numbered = grouped.withColumn("_inside", inside).join(before, ["length", "_group"])
    place = Places(pack_lengths(histogram, room)).column(F.col("length"), F.col("_before") + F.col("_inside"))
    return numbered.select(*pieces.columns, place.alias("_place")).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, room: int = ROOM, end: int = END) -> DataFrame:
    """All pieces with their ids and places; ordered by ``offset``, those of one ``sequence_id`` make a sequence."""
    return place_pieces(token_pieces(docs, tokenizer_file, room, end), room)
