"""Nearest vectors by a block matrix join on 8-bit codes.

Queries and candidates are cut into blocks, and every pair of blocks is a tile of one
matrix product.  It runs on 8-bit codes, whose rounding errors are known, so each product
bounds the true cosine from both sides.  Only pairs that may still be among the nearest are
computed again on the original vectors, and heaps merge what the tiles find.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import stored
from roadwatch.llm.vectors import each_length, matrix, norms, row_products, usable_vectors

FOUND = "query_id long, vec_id long, score double"


class Block:
    """Vectors with their 8-bit codes: ``scale * codes`` is within ``error`` of the unit vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, norms(vectors)
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.scale[:, None] * codes) ** 2).sum(axis=1)) + 1e-9
        self.codes = codes.astype(np.float32)  # products of such whole numbers are exact

    def bounds(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """The approximate cosine of every pair and how far it may be off."""
        near = (self.codes @ other.codes.T) * self.scale[:, None] * other.scale
        return near, self.error[:, None] + other.error + self.error[:, None] * other.error


def _push(heap: list, score: float, vec_id: int, k: int) -> None:
    """Keep the k largest scores, of equal ones those with the smallest ids."""
    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))


def _search(queries: Block, candidates: Block, heaps: list[list], k: int) -> None:
    near, off = queries.bounds(candidates)
    near[queries.ids[:, None] == candidates.ids] = -9
    least = near - off
    kept = min(k, least.shape[1])
    floor = np.partition(least, -kept, axis=1)[:, -kept] if kept == k else np.full(len(least), -3.0)
    floor = np.maximum(floor, [h[0][0] - 1e-12 if len(h) == k else -3.0 for h in heaps])
    i, j = np.nonzero((near + off >= floor[:, None]) & (near > -5))
    for at in range(0, len(i), 100_000):
        q, c = i[at : at + 100_000], j[at : at + 100_000]
        scores = row_products(queries.vectors[q], candidates.vectors[c]) / (queries.norms[q] * candidates.norms[c])
        for row, score, vec_id in zip(q.tolist(), scores.tolist(), candidates.ids[c].tolist()):
            _push(heaps[row], score, vec_id, k)


def _answers(ids: np.ndarray | list, heaps: list[list]) -> pa.RecordBatch:
    found = [(q, -v, s) for q, heap in zip(ids, heaps) for s, v in heap]
    return pa.record_batch({"query_id": pa.array([int(f[0]) for f in found], pa.int64()),
                            "vec_id": pa.array([f[1] for f in found], pa.int64()),
                            "score": pa.array([f[2] for f in found], pa.float64())})


def _tiles(k: int):
    """Each tile comes as its queries, then its candidates, which are read in passing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, waiting, queries, heaps = None, [], None, []
        for batch in batches:
            tiles, sides = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            change = np.flatnonzero((tiles[1:] != tiles[:-1]) | (sides[1:] != sides[:-1])) + 1
            edges = [0, *change.tolist(), len(tiles)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                if hi == lo:
                    continue
                if tiles[lo] != tile:
                    if queries:
                        yield _answers(queries.ids, heaps)
                    tile, waiting, queries, heaps = tiles[lo], [], None, []
                ids, vectors = batch.column(2)[lo:hi].to_numpy(), matrix(batch.column(3)[lo:hi])
                if sides[lo] == 0:
                    waiting.append((ids, vectors))
                    continue
                if waiting:
                    queries = Block(*(np.concatenate(x) for x in zip(*waiting)))
                    waiting, heaps = [], [[] for _ in queries.ids]
                if queries:
                    for at in range(lo, hi, 2048):
                        cut = slice(at - lo, min(at + 2048, hi) - lo)
                        _search(queries, Block(ids[cut], vectors[cut]), heaps, k)
        if queries:
            yield _answers(queries.ids, heaps)
    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, vec_id, score in zip(*(c.to_pylist() for c in batch.columns)):
                _push(heaps.setdefault(query, []), score, vec_id, k)
        found = [(q, r + 1, -v, s) for q, heap in heaps.items() for r, (s, v) in enumerate(sorted(heap, reverse=True))]
        for at in range(0, len(found), 10_000):
            query, rank, vec_id, score = zip(*found[at : at + 10_000])
            yield pa.record_batch({"query_id": pa.array(query, pa.int64()), "rank": pa.array(rank, pa.int32()),
                                   "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 2048,
                    candidate_block: int = 4096) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, its own id aside.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  ``is_query``
    is a condition on ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the cosine in double precision; of equal scores the smaller vec_id comes
    first.  With fewer candidates a query gets them all.  Vectors without a direction (see
    :func:`usable_vectors`) take no part, and only equally long ones compare.  An empty table gives an empty result.

    The result is exact.  The work is that of comparing each query with each vector, in
    even tiles.  Each task holds ``query_block`` queries and reads candidates in passing.
    """
    rows = stored(usable_vectors(vectors).withColumn("asks", is_query), "vectors")
    return each_length(rows, lambda alike: _nearest(alike, k, query_block, candidate_block))


def _nearest(rows: DataFrame, k: int, query_block: int, candidate_block: int) -> DataFrame:
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, -(-n // candidate_block), min(tasks, n // 512))
    lines = max(1, -(-asking // query_block))
    place = F.xxhash64("vec_id", F.lit(1))
    line, column = F.pmod(place, F.lit(lines)), F.pmod(place, F.lit(columns))
    across = F.transform(F.sequence(F.lit(0), F.lit(columns - 1)), lambda c: line * columns + c)
    down = F.transform(F.sequence(F.lit(0), F.lit(lines - 1)), lambda r: r * columns + column)
    asked = rows.where("asks").select(F.explode(across).alias("tile"), F.lit(0).alias("side"), "vec_id", "vector")
    offered = rows.select(F.explode(down).alias("tile"), F.lit(1).alias("side"), "vec_id", "vector")
    tiles = asked.union(offered).repartition("tile").sortWithinPartitions("tile", "side")
    found = tiles.mapInArrow(_tiles(k), FOUND)
    return found.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
