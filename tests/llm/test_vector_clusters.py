"""Vector clusters against a plain version that measures every distance."""

import hashlib
import math
import random

import numpy as np
import pytest

from mercurio.llm.vector_clusters import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, id string, vector int"


def plain_clusters(rows, clusters, rounds, dims):
    kept = [(i, [math.floor(x * 1024) if abs(x) < 2**53 else int(x) * 1024 for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {n: sum(d for _, d, m in found if m == n) for _, _, n in found}
    limit = 2**63 - 1
    return sorted(((i, n, min(d, limit), min(inertia[n], limit), min(sum(inertia.values()), limit),
                    hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, d, n in found), key=str)


def vectors(dims, count, size=1.0):
    draw = random.Random(5)
    rows = [(i, [draw.choice((-1, 1)) * size + draw.gauss(0, 0.3) for _ in range(dims)]) for i in range(count)]
    odd = [(500, None), (501, []), (502, [1.0] * (dims - 1)), (503, [None] * dims), (504, [math.inf] * dims), (505, [math.nan] * dims)]
    return rows + odd + rows[:4] + [(None, rows[0][1]), (7, [0.5] * dims)]


@pytest.mark.parametrize("dims,count,size", [(3, 90, 1.0), (2, 3, 1.0), (4, 40, 1e5), (2, 12, 1e300)])
def test_clusters_equal_a_plain_version(spark, dims, count, size):
    rows = vectors(dims, count, size)
    df = spark.createDataFrame([(i, v, "c", "i", 1) for i, v in rows], SCHEMA)
    found = cluster_vectors(df, clusters=8, rounds=10, dims=dims)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(rows, 8, 10, dims)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ties_and_equal_centroids_go_to_the_smaller_number():
    centroids = np.array([[9.0, 0], [0, 2], [2, 0], [0, 2], [-2, 0]])
    numbers, distances = nearest_centroids(np.array([[0.0, 0], [0, 2], [9, 0], [-3, 0]]), centroids)
    assert numbers.tolist() == [1, 1, 0, 4] and distances.tolist() == [4, 0, 0, 1]
