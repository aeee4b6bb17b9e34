"""Cluster vectors around centroids, measuring only the distances that can matter.

Each round assigns every vector to its nearest centroid and then moves every centroid to the mean of its
vectors.  The nearest centroid is found along sorted neighbour lists: every centroid lists the others from
near to far.  A vector starts at one centroid, walks along that centroid's list, and jumps to the list of any
centroid that turns out to be closer.  Each distance is measured once.  The walk ends where the next centroid
is strictly more than twice as far from the current one as the vector is: by the triangle inequality neither
it nor any later one can be closer, or as close.

Rounds are separate jobs over vectors that are stored once.  Each task adds up its vectors by cluster, so
that a round moves one row per task and cluster, and only the centroids themselves pass through the driver.

Components are whole numbers: each is multiplied by 1024 and rounded down.  Distances are squared, sums and
means are exact, and equal distances go to the centroid with the smaller number.

Edge cases: vectors of another length, NULL vectors, and those with a component that is NULL or not finite
take no part and get no row.  A repeated row or id is another vector.  A NULL id counts as an empty one when
the first centroids are drawn.  With fewer vectors than clusters there are as many clusters as vectors.  An
empty table gives no rows.  Distances and sums beyond 64 bits are returned as the limit; the clusters
themselves are still exact.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurio.llm.corpus import settled, small_parts

SCALE = 1024
_LIMIT = 2**63 - 1
#: Up to this size, squared distances of 64 components are exact as floats.
_SMALL = 2**22


def whole_components(values: np.ndarray) -> np.ndarray:
    """Components times SCALE, rounded down; as Python numbers where floats would round."""
    if np.abs(values).max(initial=0) * SCALE < _SMALL:
        return np.floor(values * SCALE)
    whole = [int(x) * SCALE if abs(x) >= 2**53 else math.floor(x * SCALE) for x in values.ravel().tolist()]
    return np.array(whole, object).reshape(values.shape)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, squared distances) of the centroid nearest to each vector."""
    gaps = np.array([((centroids - one) ** 2).sum(axis=1) for one in centroids])
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    best, distance = np.zeros(len(vectors), np.int64), ((vectors - centroids[0]) ** 2).sum(axis=1)
    place, visited = np.zeros(len(vectors), np.int64), np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        following = neighbours[best[walking], place[walking]]
        # Squared: the gap is at most twice the distance.
        near = (gaps[best[walking], following] <= 4 * distance[walking]).astype(bool)
        walking, following = walking[near], following[near]
        place[walking] += 1
        new = ~visited[walking, following]
        rows, others = walking[new], following[new]
        visited[rows, others] = True
        measured = ((vectors[rows] - centroids[others]) ** 2).sum(axis=1)
        closer = ((measured < distance[rows]) | ((measured == distance[rows]) & (others < best[rows]))).astype(bool)
        jumping = rows[closer]
        best[jumping], distance[jumping], place[jumping] = others[closer], measured[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def _assigned(batch: pa.RecordBatch, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, numbers, squared distances) of a batch."""
    vectors = whole_components(batch.column("vector").flatten().to_numpy().astype(float).reshape(len(batch), -1))
    largest = max((abs(x) for one in centroids for x in one), default=0)
    exact = vectors.dtype == object or largest >= _SMALL or vectors.shape[1] > 64
    if exact and vectors.dtype != object:
        vectors = np.array([[int(x) for x in one] for one in vectors.tolist()], object).reshape(vectors.shape)
    return vectors, *nearest_centroids(vectors, np.array(centroids, object if exact else float))


def _sums(centroids: list[list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: for each cluster the number of its vectors, then their sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in small_parts(batches):
            vectors, numbers, _ = _assigned(batch, centroids)
            for number in np.unique(numbers).tolist():
                inside = vectors[numbers == number]
                found = np.array([len(inside), *(int(x) for x in inside.sum(axis=0))], object)
                totals[number] = totals.get(number, 0) + found
        yield _as_rows(totals)

    return add


def _as_rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([[str(x) for x in t] for t in totals.values()], pa.list_(pa.string()))],
                                      ["cluster", "total"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each cluster that a task has met."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for cluster, total in zip(batch.column("cluster").to_pylist(), batch.column("total").to_pylist()):
            totals[cluster] = totals.get(cluster, 0) + np.array([int(x) for x in total], object)
    yield _as_rows(totals)


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The means of the clusters around ``centroids``; a centroid without vectors stays."""
    schema = "cluster int, total array<string>"
    totals = vectors.mapInArrow(_sums(centroids), schema).repartition("cluster").mapInArrow(_added, schema)
    moved = list(centroids)
    for row in totals.collect():  # one row for each cluster
        count, *sums = (int(x) for x in row.total)
        moved[row.cluster] = [x // count for x in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, seed: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id_col``, cluster, distance, cluster_inertia, inertia and centroid_sha256 for each vector with ``dims`` components.

    The first centroids are the vectors whose ids have the smallest hashes with ``seed``.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = settled(vectors.filter((F.size(vector_col) == dims) & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = [[int(x) for x in whole_components(np.array(row.vector, float))] for row in first]
    for _ in range(rounds if first else 0):
        moved = _moved(kept, centroids)
        if moved == centroids:
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            _, numbers, distances = _assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(numbers, pa.int32()), pa.array([min(int(x), _LIMIT) for x in distances], pa.int64())],
                ["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    assigned = settled(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance long"))
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(number, min(total, _LIMIT), min(sum(inertia.values()), _LIMIT),
             hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest()) for number, total in inertia.items()]
    # One row for each cluster.
    table = kept.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the stored embeddings."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
