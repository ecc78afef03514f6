"""Clusters of integer vectors around centroids (Lloyd's algorithm), exact to the last digit.

In each round the centroids form a vantage-point tree, which is sent to the
tasks. A vector visits the tree's nodes in the order of their lower bounds and
stops when no node left can hold a centroid as near as its best one. Distances
are integers, so results don't depend on how Spark deals the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.work import WorkFolder

LARGEST = 1 << 26  # components beyond this could overflow squared distances
ROWS = 4096  # vectors that walk the tree together
SLACK = 1e-9  # relative room for rounding in the bounds


@dataclass(frozen=True)
class VantageTree:
    """Each node is a centroid. Those within ``radius`` of it are below ``inner``, the others, from ``outer_radius`` on, below ``outer``."""

    centroids: np.ndarray
    root: int
    inner: np.ndarray
    outer: np.ndarray
    radius: np.ndarray
    outer_radius: np.ndarray

    @staticmethod
    def build(centroids: np.ndarray) -> VantageTree:
        count = len(centroids)
        inner, outer = np.full(count, -1), np.full(count, -1)
        radius, outer_radius = np.zeros(count), np.zeros(count)
        open_ = [(np.arange(count), None, 0)]
        while open_:
            members, links, parent = open_.pop()
            node, rest = members[0], members[1:]
            if links is not None:
                links[parent] = node
            if len(rest):
                gaps = np.sqrt(((centroids[rest] - centroids[node]) ** 2).sum(axis=1).astype(float))
                radius[node] = np.sort(gaps)[(len(rest) - 1) // 2]
                near = gaps <= radius[node]
                open_.append((rest[near], inner, node))
                if not near.all():
                    outer_radius[node] = gaps[~near].min()
                    open_.append((rest[~near], outer, node))
        return VantageTree(centroids, 0, inner, outer, radius, outer_radius)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
        bounds = np.full((len(vectors), len(self.centroids)), np.inf)  # of the nodes still to visit
        bounds[:, self.root] = 0
        best, which = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(self.centroids))
        live = np.arange(len(vectors))
        while len(live):
            nodes = bounds[live].argmin(axis=1)
            lowest = bounds[live, nodes]
            # A node at exactly the best distance may hold a smaller number.
            open_ = lowest <= np.sqrt(best[live].astype(float)) * (1 + SLACK)
            open_ &= lowest < np.inf
            live, nodes, lowest = live[open_], nodes[open_], lowest[open_]
            for node in np.unique(nodes):
                mine = nodes == node
                rows, low = live[mine], lowest[mine]
                squares = ((vectors[rows] - self.centroids[node]) ** 2).sum(axis=1)
                closer = (squares < best[rows]) | ((squares == best[rows]) & (node < which[rows]))
                best[rows[closer]], which[rows[closer]] = squares[closer], node
                gaps = np.sqrt(squares.astype(float))
                room = SLACK * (gaps + self.radius[node] + self.outer_radius[node])
                bounds[rows, node] = np.inf
                if self.inner[node] >= 0:
                    bounds[rows, self.inner[node]] = np.maximum(low, gaps - self.radius[node] - room)
                if self.outer[node] >= 0:
                    bounds[rows, self.outer[node]] = np.maximum(low, self.outer_radius[node] - gaps - room)
        return which, best


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int, work: WorkFolder) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``clusters`` centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. Vectors
    must have one length; rows whose id or vector is null, empty, holds a null
    or a component beyond ±67,108,864 take no part. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each of the
    ``rounds`` assigns all vectors, then replaces every centroid that has any
    by the floor of their mean. Afterwards they are assigned once more.

    Returns ``vec_id, cluster, distance`` (squared) and, with one row per
    cluster, ``cluster, centroid, vectors, inertia``. With fewer vectors there
    are fewer clusters. The driver holds only centroids.
    """
    spark = vectors.sparkSession
    usable = F.expr(f"vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) <= {LARGEST})")
    kept = work.save(vectors.where(usable).select("vec_id", F.col("vector").cast("array<int>").alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in kept.orderBy(order, "vector").limit(clusters).collect()], np.int64)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of vectors and the sum of each component, by cluster."""
        sums = np.zeros((len(tree.value.centroids), 1 + tree.value.centroids.shape[1]), np.int64)
        for block in _blocks(batches):
            found = _matrix(block.column("vector"))
            which, _ = tree.value.nearest(found)
            order = np.argsort(which, kind="stable")
            firsts = np.flatnonzero(np.concatenate([[True], np.diff(which[order]) != 0]))
            sums[which[order[firsts]], 1:] += np.add.reduceat(found[order], firsts, axis=0)
            sums[:, 0] += np.bincount(which, minlength=len(sums))
        used = np.flatnonzero(sums[:, 0])
        yield pa.record_batch({"cluster": pa.array(used, pa.int32()), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            which, squares = tree.value.nearest(_matrix(block.column("vector")))
            yield pa.record_batch({"vec_id": block.column("vec_id"), "cluster": pa.array(which, pa.int32()), "distance": squares})

    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(VantageTree.build(centroids))
        parts = kept.select("vector").mapInArrow(totals, "cluster int, sums array<long>")
        parts = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
        table = parts.toArrow()
        sums = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        sums[table["cluster"].to_numpy(), table["pos"].to_numpy()] = table["total"].to_numpy()
        used = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[used] = sums[used, 1:] // sums[used, :1]
        tree.destroy()
    assigned_schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    cluster_schema = "cluster int, centroid array<long>, vectors long, inertia long"
    if not len(centroids):
        work.drop("vectors")
        return spark.createDataFrame([], assigned_schema), spark.createDataFrame([], cluster_schema)
    tree = spark.sparkContext.broadcast(VantageTree.build(centroids))
    assigned = work.save(kept.mapInArrow(assign, assigned_schema), "assigned")
    work.drop("vectors")
    sizes = {r.cluster: r for r in assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia")).collect()}
    rows = [(i, c.tolist(), *(sizes[i][1:] if i in sizes else (0, 0))) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(rows, cluster_schema)
