"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

Documents with equal fingerprints are one node from the start, so copies
never become pairs.  Links between different fingerprints come from a forest
of vantage-point trees.  Distances between whole 64-bit fingerprints all lie
close to 32, where triangle bounds prune nothing; the fingerprint is therefore
cut into three parts with a tree each.  Two fingerprints that differ in at
most four bits differ in at most one bit of some part, and within one part the
bounds do prune.

A tree splits at the median distance from a vantage point.  A part just
outside a boundary also goes to the inner side, so that every close pair meets
in some leaf, where the whole fingerprints are compared.

Defined results: null and empty texts have fingerprint zero and link like any
other; rows that repeat a text share a component, and different texts with one
doc_id are documents of their own; a component of rows without ids has a null id;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.components import component_roots
from dialtone.llm.storage import stored
from dialtone.llm.texts import share_of, slices
from dialtone.operators.popularity import lookup_join

SHINGLE = 4
MOST_BITS = 4
SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Fingerprints that set the trees' radii, and those that a leaf should and may hold.
SAMPLE = 10_000
LEAF = 2_000
LEAF_MOST = 8_000


def simhash(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """64 bits, each 1 if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, count, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), seed)
                           for i in range(start, min(start + HASHES_AT_ONCE, count))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _identity() -> list[Column]:
    """What tells documents apart: ids may repeat with different texts."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash")]


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, seed: int = SEED) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` of every document; the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            marks = np.array([simhash(t, shingle, seed) for t in part.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(marks.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    return docs.select(*_identity(), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


class VantageTree:
    """A vantage-point tree over one part of the fingerprints; the nodes of a level share a vantage point.

    ``leaves`` gives the leaves that hold a part: its own and, where it lies
    less than ``reach`` outside a boundary, those on the inner side.
    """

    def __init__(self, shift: int, width: int, reach: int, levels: int, sample: np.ndarray, seed: int):
        self.shift, self.mask, self.reach = np.uint64(shift), np.uint64((1 << width) - 1), reach
        self.points = np.random.default_rng(seed).integers(0, 1 << width, levels, dtype=np.uint64)
        part = self.part(sample)
        self.radii = [int(np.median(np.bitwise_count(part ^ p))) if len(part) else width // 2 for p in self.points]

    def part(self, marks: np.ndarray) -> np.ndarray:
        return (marks >> self.shift) & self.mask

    def leaves(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``marks`` and the leaf of each."""
        part, at, leaf = self.part(marks), np.arange(len(marks)), np.zeros(len(marks), np.int64)
        for point, radius in zip(self.points, self.radii, strict=True):
            distance = np.bitwise_count(part[at] ^ point)
            outside = distance > radius
            near = outside & (distance <= radius + self.reach)
            at, leaf = np.concatenate([at, at[near]]), np.concatenate([2 * leaf + outside, 2 * leaf[near]])
        return at, leaf


def plant_trees(count: int, sample: np.ndarray, most_bits: int = MOST_BITS, leaf: int = LEAF) -> list[VantageTree]:
    """Trees over as many parts as leave one differing bit a part, deep enough for leaves of about ``leaf``."""
    parts = most_bits // 2 + 1
    reach, edges = most_bits // parts, [round(i * 64 / parts) for i in range(parts + 1)]
    # A level halves a leaf, but a sixth of the fingerprints also goes to the other side.
    levels = max(0, math.ceil(math.log(max(count, 1) / leaf) / math.log(1.71)))
    return [VantageTree(a, b - a, reach, levels, sample, seed=i)
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]


def linked_groups(marks: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint the first one of its group, by position; groups are linked by close pairs."""
    first, rest = np.arange(len(marks)), np.arange(len(marks))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(marks[rest] ^ marks[reached.pop()]) <= most_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                first[found] = root
                reached.extend(found)
    return first


def _leaf_rows(trees: list[VantageTree]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, signed = batch.column("node").to_numpy(), batch.column("fingerprint").to_numpy()
            for number, tree in enumerate(trees):
                at, leaf = tree.leaves(signed.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(trees) + number), pa.array(node[at]), pa.array(signed[at])],
                    ["leaf", "node", "fingerprint"])
    return run


def _leaf_links(most_bits: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        node, marks = table.column("node").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(node)
        node, marks = node[order], marks[order]
        first = linked_groups(marks, most_bits)
        tied = first != np.arange(len(first))
        return pa.table({"high": node[tied], "low": node[first[tied]]})
    return run


def close_links(nodes: DataFrame, most_bits: int = MOST_BITS, leaf: int = LEAF, leaf_most: int = LEAF_MOST) -> DataFrame:
    """``high, low``: links that join all distinct fingerprints within ``most_bits`` of each other.

    A leaf returns a spanning forest of its close pairs, at most one link a
    row.  A leaf with more than ``leaf_most`` rows is dealt into blocks, and
    each pair of blocks is compared in a group of its own.
    """
    count = nodes.count()
    picked = nodes.where(share_of(F.col("fingerprint")) < SAMPLE / max(count, 1)).select("fingerprint").toArrow()
    sample = picked.column(0).to_numpy().view(np.uint64)
    rows = nodes.mapInArrow(_leaf_rows(plant_trees(count, sample, most_bits, leaf)),
                            "leaf long, node long, fingerprint long")
    large = (rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > leaf_most)
                 .select("leaf", F.ceil(F.col("rows") * 2 / leaf_most).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (rows.join(stored(large, "large-leaves"), "leaf", "left")
                 .select("leaf", "node", "fingerprint", block.alias("block"),
                         F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")))
    return (dealt.groupBy("leaf", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
                 .applyInArrow(_leaf_links(most_bits), "high long, low long"))


def near_duplicate_components(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, first`` of every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches, and ``first`` the
    smallest pair of doc_id and text_hash in the component; both are null if none has an id.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(named).alias("first")), "nodes")
    roots = component_roots(close_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), most_bits))
    members = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("component"))
    members = stored(members, "members")
    leaders = stored(members.groupBy("component").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("nodes")),
                     "leaders")
    found = stored(lookup_join(members.drop("first"), leaders, "component", "nodes").select("fingerprint", "first"),
                   "components")
    return marked.join(found, "fingerprint").select("doc_id", "text_hash", "fingerprint",
                                                    F.col("first.doc_id").alias("component_id"), "first")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without their near duplicates: of each component the row with the smallest doc_id stays.

    Different texts that share an id are judged on their own; of exact repeats of
    the row that stays there is one.  Rows without an id can't be told apart, so they all stay.
    """
    found = near_duplicate_components(docs, shingle, most_bits)
    kept = found.where(F.struct("doc_id", "text_hash") == F.col("first")).select(F.col("first").alias("kept")).distinct()
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.struct("*").alias("doc"), F.struct(*_identity()).alias("key"))
    named = rows.join(kept, F.col("key") == F.col("kept"), "left_semi").dropDuplicates(["key"])
    return docs.where(F.col("doc_id").isNull()).unionByName(named.select("doc.*"))
