"""Exact search for the vectors with the largest inner products, by branch and bound over dimensions.

Components are rounded to integers, so scores are exact and ties are real.
Vectors are packed into blocks that hold one dimension after the other.  For each
query, partial products grow by a group of dimensions at a time; the lengths of
what remains bound the rest of the product, and candidates that can't reach the
best ones any more are dropped from the block.

Defined results: vectors that are null or hold null or non-finite components
take no part; shorter vectors count as if filled with zeros; of equal scores the
smaller id comes first; a query with fewer candidates gets all; rows that repeat
an id are candidates of their own, but never for a query with that id.  Scores
are exact while the products' sums stay below 2 to the 53rd.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtone.llm.storage import new_folder, stored

SCALE = 256
QUERIES_AT_ONCE = 1024
CANDIDATES_AT_ONCE = 4096
DIMENSIONS_AT_ONCE = 16
#: Bytes of queries that go to every task at a time.
BROADCAST_BYTES = 64 << 20
MATCHES = "query_id long, vec_id long, score long"


def _packed(number: np.ndarray, vectors: list[list[float]]) -> pa.RecordBatch:
    width = max(map(len, vectors), default=0)
    block = np.zeros((width, len(vectors)))
    for i, vector in enumerate(vectors):
        block[:len(vector), i] = vector
    return pa.RecordBatch.from_arrays([pa.array([number.astype("<i8").tobytes()], pa.binary()),
                                       pa.array([np.floor(SCALE * block).tobytes()], pa.binary())], ["ids", "columns"])


def _packer(rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if vector is not None and None not in vector and all(map(math.isfinite, vector)):
                    ids.append(key)
                    vectors.append(vector)
                    if len(ids) == rows:
                        yield _packed(np.array(ids), vectors)
                        ids, vectors = [], []
        if ids:
            yield _packed(np.array(ids), vectors)
    return run


def pack_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """``ids, columns``: blocks of up to ``rows`` vectors, stored dimension by dimension."""
    usable = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return usable.mapInArrow(_packer(rows), "ids binary, columns binary")


def best_candidates(query: np.ndarray, block: np.ndarray, ids: np.ndarray, own: np.ndarray, count: int
                    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query (a column of ``query``) the positions and scores of its ``count`` best vectors in ``block``.

    ``own`` are the queries' ids, which are no candidates of theirs.
    """
    width = max(len(query), len(block))
    query, block = (np.pad(m, ((0, width - len(m)), (0, 0))) for m in (query, block))
    edges = [*range(DIMENSIONS_AT_ONCE, width, DIMENSIONS_AT_ONCE), width]
    left, asked = ([np.sqrt((m[e:] ** 2).sum(0)) for e in edges] for m in (block, query))
    start = query[:edges[0]].T @ block[:edges[0]]
    for q in range(query.shape[1]):
        alive = np.flatnonzero(ids != own[q])
        score = start[q, alive]
        for step, edge in enumerate(edges):
            if len(alive) > count:
                # What remains adds at most the product of the remaining lengths, and takes away as much.
                spread = asked[step][q] * left[step][alive]
                floor = np.partition(score - spread, -count)[-count]
                possible = score + spread >= floor - 1
                alive, score = alive[possible], score[possible]
            if edge < width:
                score = score + query[edge:edges[step + 1], q] @ block[edge:edges[step + 1], alive]
        order = np.lexsort((ids[alive], -score))[:count]
        yield alive[order], score[order]


def _first_of_each(place: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best entries of each query, by its place in the block."""
    order = np.lexsort((ids, -scores, place))
    place = place[order]
    best = np.arange(len(place)) - np.searchsorted(place, place) < count
    return place[best], ids[order][best], scores[order][best]


def _searcher(count: int) -> Callable:
    """Compares all blocks of a task and returns each query's best matches among them once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                mark = batch.column("mark")[row].as_py()
                own, ids = (np.frombuffer(batch.column(c)[row].as_py(), "<i8") for c in ("own", "ids"))
                query, block = (np.frombuffer(batch.column(c)[row].as_py(), float).reshape(-1, len(n))
                                for c, n in (("queries", own), ("columns", ids)))
                found = list(best_candidates(query, block, ids, own, count))
                new = (np.repeat(np.arange(len(own)), [len(a) for a, _ in found]), ids[np.concatenate([a for a, _ in found])],
                       np.concatenate([s for _, s in found]))
                if mark in best:
                    new = _first_of_each(*(np.concatenate(pair) for pair in zip(best[mark][1], new, strict=True)), count)
                best[mark] = own, new
        for own, (place, ids, scores) in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(own[place]), pa.array(ids), pa.array(scores.astype(np.int64))],
                                             ["query_id", "vec_id", "score"])
    return run


def _rounds(sizes: list[tuple[int, int]], most: int) -> list[list[int]]:
    """Deal the marks of (mark, bytes) into rounds of at most ``most`` bytes, or of one block."""
    rounds, room = [], 0
    for mark, size in sizes:
        if not rounds or size > room:
            rounds.append([])
            room = most
        rounds[-1].append(mark)
        room -= size
    return rounds


def search_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its best matches among all ``vectors``.

    The queries go to all tasks, up to ``broadcast_bytes`` at a time.  If they are larger, the packed
    vectors are stored and read once for each such part of the queries; vectors are never shuffled.
    """
    spark = vectors.sparkSession
    groups = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    asked = stored(pack_vectors(queries.repartition(groups), 2 * QUERIES_AT_ONCE).select(
        F.monotonically_increasing_id().alias("mark"), F.col("ids").alias("own"), F.col("columns").alias("queries")),
        "query-blocks")
    # One entry per block of queries: a thousandth of the query set.
    sizes = asked.select("mark", F.octet_length("own") + F.octet_length("queries")).orderBy("mark").collect()
    rounds = _rounds([tuple(r) for r in sizes], broadcast_bytes)
    blocks = pack_vectors(vectors, CANDIDATES_AT_ONCE)

    def matches(blocks: DataFrame, marks: list[int]) -> DataFrame:
        each = blocks.withColumn("mark", F.explode(F.array(*map(F.lit, marks)).cast("array<long>")))
        pairs = each.join(F.broadcast(asked.where(F.col("mark").isin(marks))), "mark")
        return pairs.select("mark", "own", "queries", "ids", "columns").mapInArrow(_searcher(count), MATCHES)

    if len(rounds) <= 1:
        found = matches(blocks, rounds[0] if rounds else [])
    else:
        blocks, path = stored(blocks, "vector-blocks"), new_folder(spark, "vector-matches")
        for marks in rounds:
            matches(blocks, marks).write.mode("append").parquet(path)
        found = spark.read.schema(MATCHES).parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
