"""Word order: how far a text's neighbouring words stand in the order that they have in other texts.

Every pair of neighbouring words of every text is counted in both orders.  The
chance of an order is its share of the other texts that hold the pair; a text
with shuffled words does worse than a coin.  How often a word is used, or
whether a pair is new, makes no difference.

The counts grow with the corpus, so they never come together: pairs are dealt
out to parts by a hash, each part looks up its own pairs, and only sums per text
come back.  Within a part 31 bits of hash stand for a pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.texts import slices

#: Texts are read in blocks of about this size; a part gets the pairs of about BYTES_IN_A_PART.
BYTES_IN_A_BLOCK = 1 << 20
TEXTS_IN_A_BLOCK = 1 << 14
BYTES_IN_A_PART = 64 << 20
FEWEST_PARTS, MOST_PARTS = 32, 1 << 16
#: Added to the count of each order, as is usual for the chance of one of two outcomes.
PRIOR = 0.5
#: Log chances are summed as multiples of 1 / STEPS, so that sums don't depend on their order.
STEPS = 1024
SEPARATOR = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_CODES = np.where(SEPARATOR, 0, np.random.default_rng(5).integers(1, 1 << 63, 256)).astype(np.uint64)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64."""
    codes = (codes ^ (codes >> np.uint64(30))) * FACTORS[2]
    codes = (codes ^ (codes >> np.uint64(27))) * FACTORS[3]
    return codes ^ (codes >> np.uint64(31))


def word_codes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the bytes starts, and a hash of the word."""
    blank = SEPARATOR[raw]
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(raw)))
    powers = np.cumprod(np.full(lengths.max(), FACTORS[0]))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    return starts, _mixed(np.add.reduceat(BYTE_CODES[raw[starts[0]:]] * powers[place], starts - starts[0]))


def ordered_pairs(texts: list[bytes], languages: np.ndarray, parts: int) -> np.ndarray:
    """The different pairs of neighbouring words of each text, sorted: part (16 bits), text (16), pair (31), order (1).

    Pairs that a text has in both orders tell nothing and are left out.
    """
    starts, codes = word_codes(np.frombuffer(b" ".join(texts), np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    text = np.searchsorted(ends, starts, side="right")
    one, two = codes[:-1], codes[1:]
    near = (text[:-1] == text[1:]) & (one != two)
    one, two, text = one[near], two[near], text[:-1][near]
    pair = _mixed(np.maximum(one, two) * FACTORS[0] + np.minimum(one, two) * FACTORS[1] + languages[text])
    part = (pair >> np.uint64(32)) % np.uint64(parts)
    packed = np.unique(part << np.uint64(48) | text.astype(np.uint64) << np.uint64(32)
                       | (pair & np.uint64(0x7FFFFFFF)) << np.uint64(1) | (one < two).astype(np.uint64))
    both = np.flatnonzero((packed[1:] ^ packed[:-1]) == 1)
    return np.delete(packed, np.append(both, both + 1))


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Language codes, keys and texts of some rows at a time, which reach ``most`` bytes."""
    rows, size = [], 0
    for part in slices(batches):
        for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
            rows.append((*row[:2], row[2].encode("utf-8", "replace")))
            size += len(rows[-1][2])
            if size >= most or len(rows) == TEXTS_IN_A_BLOCK:
                yield tuple(map(list, zip(*rows, strict=True)))
                rows, size = [], 0
    if rows:
        yield tuple(map(list, zip(*rows, strict=True)))


def dealt_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """A row per block of texts and part: how many pairs each text has there, and the pairs.

    One row of each block also holds the keys of its texts and their numbers of pairs.
    """
    most = BYTES_IN_A_BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages, keys, raw in _blocks(batches, most):
            packed = ordered_pairs(raw, np.array(languages, np.int64).view(np.uint64), parts)
            text = (packed >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
            limits = np.searchsorted(packed, np.arange(1, parts, dtype=np.uint64) << np.uint64(48))
            keys = np.array([languages, keys], np.int64).tobytes()
            block = int.from_bytes(hashlib.blake2b(keys, digest_size=8).digest(), "little", signed=True)
            known = keys + np.bincount(text, minlength=len(raw)).tobytes()
            pairs = np.split(packed.astype(np.uint32), limits)
            sizes = [np.bincount(own, minlength=len(raw)).astype(np.uint32).tobytes() for own in np.split(text, limits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * parts), pa.array(range(parts), pa.int32()), pa.array(sizes, pa.binary()),
                 pa.array([p.tobytes() for p in pairs], pa.binary()),
                 pa.array([known if p == block % parts else None for p in range(parts)], pa.binary())],
                ["block", "part", "sizes", "pairs", "texts"])

    return texts.mapInArrow(run, "block long, part int, sizes binary, pairs binary, texts binary")


def order_chances(pairs: np.ndarray) -> np.ndarray:
    """For each pair, how much likelier than a coin the other texts make its order (log, in steps)."""
    known = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, known[1:] != known[:-1])) if len(known) else np.zeros(0, np.int64)
    same = np.diff(np.append(starts, len(known))).astype(np.float32)
    known, turned = known[starts], np.zeros(len(starts), np.float32)
    twins = np.flatnonzero((known[1:] ^ known[:-1]) == 1)
    turned[twins], turned[twins + 1] = same[twins + 1], same[twins]
    same -= 1  # the text itself
    chances = np.rint(STEPS * np.log((same + PRIOR) / (same + turned + 2 * PRIOR) * 2)).astype(np.int16)
    return chances[np.searchsorted(known, pairs)]


def _look_up(part: pa.Table) -> pa.Table:
    """The sum of the log chances of each text's pairs in this part, for all texts of each block."""
    found = [np.frombuffer(p.as_buffer(), np.uint32) for p in part.column("pairs")]
    pairs = np.concatenate(found)
    chances, group = np.zeros(len(pairs), np.int16), (pairs >> np.uint32(28)).astype(np.uint8)
    for number in range(16):  # a sixteenth at a time takes less memory
        some = np.flatnonzero(group == number)
        chances[some] = order_chances(pairs[some])
    sums, ends = [], np.cumsum([len(own) for own in found])
    for own, sizes in zip(np.split(chances, ends[:-1]), part.column("sizes"), strict=True):
        sizes = np.frombuffer(sizes.as_buffer(), np.uint32)
        text = np.repeat(np.arange(len(sizes)), sizes)
        sums.append(np.bincount(text, own, len(sizes)).astype(np.int32).tobytes())
    return pa.table({"block": part.column("block"), "sums": pa.array(sums, pa.binary()), "texts": part.column("texts")})


def _add_up(block: pa.Table) -> pa.Table:
    """The texts of a block with the sums of all parts."""
    sums = sum(np.frombuffer(s.as_buffer(), np.int32).astype(np.int64) for s in block.column("sums"))
    (known,) = block.column("texts").drop_null()
    languages, keys, pairs = np.frombuffer(known.as_buffer(), np.int64).reshape(3, -1)
    return pa.table({"lang_hash": languages, "text_hash": keys, "n_pairs": pairs,
                     "word_order": sums / (STEPS * np.maximum(pairs, 1))})


def word_order(texts: DataFrame) -> DataFrame:
    """``lang_hash, text_hash, n_pairs, word_order`` of different texts, given as ``lang, text_hash, text``.

    ``word_order`` is the mean log chance of the order of a text's pairs, compared with a coin: above 0 for
    prose, below 0 for shuffled words, and 0 if no other text of the language has the pairs.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(FEWEST_PARTS, size // BYTES_IN_A_PART), MOST_PARTS)
    dealt = dealt_pairs(texts.select(F.xxhash64("lang").alias("lang_hash"), "text_hash", "text"), parts)
    sums = dealt.groupBy("part").applyInArrow(_look_up, "block long, sums binary, texts binary")
    return sums.groupBy("block").applyInArrow(
        _add_up, "lang_hash long, text_hash long, n_pairs long, word_order double")
