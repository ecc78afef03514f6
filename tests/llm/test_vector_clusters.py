"""Clusters against a plain version of the same rounds."""

import hashlib
import random

import numpy as np

from costsplit.llm.jobs import clustered_vectors
from costsplit.llm.vector_clusters import VantageTree, cluster_vectors
from costsplit.llm.work import WorkFolder


def plainly(vectors, clusters, rounds, seed):
    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for vector in vectors.values():
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def test_tree_finds_the_nearest_centroid_and_smallest_number():
    rng = np.random.default_rng(4)
    for count in (1, 2, 3, 8, 60):
        centroids = rng.integers(-4, 5, (count, 3))  # many ties and equal centroids
        vectors = rng.integers(-6, 7, (2000, 3))
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        which, best = VantageTree.build(centroids).nearest(vectors)
        assert (which == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-20, 21) for _ in range(4)] for i in range(700)} | {900 + i: [1, 2, 3, 4] for i in range(300)}
    odd = [(1000, None), (1001, []), (1002, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (1003, [1 << 40, 0, 0, 0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>").repartition(7)
    assigned, clusters = cluster_vectors(rows, 9, 6, 3, WorkFolder(spark, "test-clusters"))
    expected, centroids = plainly(vectors, 9, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[i].centroid for i in range(9)] == centroids
    assert sum(r.vectors for r in found.values()) == 1000
    assert all(r.inertia == sum(d for c, d in expected.values() if c == i) for i, r in found.items())


def test_few_vectors(spark):
    for rows in ([], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])]):
        vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        assigned, clusters = cluster_vectors(vectors, 8, 2, 3, WorkFolder(spark, "test-clusters"))
        assert sorted((r.cluster, r.distance) for r in assigned.collect()) == [(0, 0)] * len(rows)
        assert clusters.count() == len(rows)


def test_embeddings_that_take_part(spark, tmp_path):
    half = [0.5] * 64
    rows = [(1, half), (2, [-0.0001, *half[1:]]), (3, half[1:]), (4, [float("nan"), *half[1:]]), (5, [None, *half[1:]]), (6, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in clustered_vectors(spark, str(tmp_path)).collect()}
    assert sorted(found) == [1, 2] and found[1].inertia == 0
    components = {1: [512] * 64, 2: [-1] + [512] * 63}
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, components[i])).encode()).hexdigest() for i, r in found.items())
