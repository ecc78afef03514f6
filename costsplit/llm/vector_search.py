"""Exact top-k search by inner product with a pivot table.

Every vector's distances to ``PIVOTS`` fixed vectors are computed once. By the
triangle inequality they bound its distance to any query from below, and so the
inner product from above. Queries meet the vectors block by block; within a
block candidates are evaluated in the order of their bounds until none that is
left can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
BLOCK = 8192  # vectors, and queries, that meet in one task
STEP = 256
SLACK = 1e-9  # relative room for rounding in the bounds


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _search(k: int):
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and items.num_rows:
            asked, ids = queries["vec_id"].to_numpy(), items["vec_id"].to_numpy()
            wanted, vectors = _matrix(queries["vector"]), _matrix(items["vector"])
            near, far = _matrix(queries["distances"]), _matrix(items["distances"]).T.copy()
            exact = float(np.abs(wanted).max()) * float(np.abs(vectors).max()) * vectors.shape[1] < 2**53
            kind = np.float64 if exact else object  # Python integers where floating point would round
            sizes, own_sizes = (vectors.astype(float) ** 2).sum(axis=1), (wanted.astype(float) ** 2).sum(axis=1)
            values, wanted = vectors.astype(kind), wanted.astype(kind)
            for i, query in enumerate(asked):
                gap = np.zeros(len(ids))
                for pivot in range(far.shape[0]):
                    np.maximum(gap, np.abs(far[pivot] - near[i, pivot]), out=gap)
                room = sizes + own_sizes[i]
                bounds = (room - gap**2 + SLACK * room) / 2 + SLACK
                bounds[ids == query] = -np.inf
                order = np.argsort(-bounds, kind="stable")
                order = order[: len(order) - int((ids == query).sum())]
                best_ids, best = ids[:0], values[:0, 0]
                for at in range(0, len(order), STEP):
                    if len(best) == k and bounds[order[at]] < best[-1]:
                        break
                    part = order[at : at + STEP]
                    best_ids, best = np.append(best_ids, ids[part]), np.append(best, values[part] @ wanted[i])
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += list(best_ids)
                found["score"] += [int(x) for x in best]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return run


def top_inner_products(queries: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` items with the largest inner product with each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers (long).
    Items with the query's own ``vec_id`` are left out; ties go to the smaller
    ``vec_id``. Rows whose id or vector is null, empty or holds a null take no
    part, and vectors of different lengths never meet.
    """
    pivots = {}
    usable = F.expr("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    items = items.where(usable).select("vec_id", "vector", F.size("vector").alias("length"))
    queries = queries.where(usable).select("vec_id", "vector", F.size("vector").alias("length"))
    for row in items.orderBy(F.xxhash64("vector"), "vec_id").limit(PIVOTS).collect():
        pivots.setdefault(row.length, []).append(row.vector)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = [[0.0] * PIVOTS] * batch.num_rows
            lengths = batch.column("length").to_numpy()
            for length, chosen in pivots.items():
                rows = np.flatnonzero(lengths == length)
                if len(rows):
                    vectors = _matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))])).astype(float)
                    table = np.zeros((len(rows), PIVOTS))
                    table[:, : len(chosen)] = _distances(vectors, np.array(chosen, float))
                    for i, own in zip(rows, table, strict=True):
                        distances[i] = own
            yield batch.append_column("distances", pa.array(distances, pa.list_(pa.float64())))

    schema = "vec_id long, vector array<long>, length int, distances array<double>"
    query_blocks, item_blocks = (max(1, -(-frame.count() // BLOCK)) for frame in (queries, items))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        frame = frame.mapInArrow(describe, schema).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return frame.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    keys = ["length", "query_block", "item_block"]
    left = dealt(queries, "query_block", query_blocks, "item_block", item_blocks).groupBy(*keys)
    right = dealt(items, "item_block", item_blocks, "query_block", query_blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
