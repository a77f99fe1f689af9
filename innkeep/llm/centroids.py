"""Clusters of vectors around centroids, found by a progressive search in the Walsh-Hadamard domain.

The transform only adds and subtracts, so whole numbers stay exact, and it keeps distances up to a
factor of 64. Coefficients are compared from coarse to fine. As squared differences only add up, a
centroid that already exceeds another one's full distance is out; the rest are compared to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import read, stored
from innkeep.llm.vectors import integer_vectors, matrix

SIZE = 64  # components of a vector
STAGES = (8, 16, 32, 64)  # coefficients compared when centroids are ruled out
ROWS = 4096  # vectors compared at once
SAFE = 1 << 20  # above this, 64 bits could overflow and Python's integers take over


def _walsh() -> np.ndarray:
    """Hadamard matrix whose rows are ordered by their changes of sign, the coarsest first."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < SIZE:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))]


WALSH = _walsh()


def transform(vectors: np.ndarray) -> np.ndarray:
    if abs(vectors).max(initial=0) > SAFE:
        return vectors.astype(object) @ WALSH.T
    return (vectors.astype(float) @ WALSH.T).astype(np.int64)  # exact: sums stay below 2**53


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number of equally near ones."""
    fine, marks = transform(vectors), transform(centroids)
    if object in (fine.dtype, marks.dtype):
        fine, marks = fine.astype(object), marks.astype(object)
    row = np.arange(len(fine))
    apart = sum((fine[:, k, None] - marks[None, :, k]) ** 2 for k in range(STAGES[0]))
    likely = apart.argmin(axis=1)
    limit = ((fine - marks[likely]) ** 2).sum(axis=1)
    row, number = np.nonzero(apart <= limit[:, None])
    apart = apart[row, number]
    for start, end in zip(STAGES, STAGES[1:]):
        apart = apart + ((fine[row, start:end] - marks[number, start:end]) ** 2).sum(axis=1)
        fit = apart <= limit[row]
        row, number, apart = row[fit], number[fit], apart[fit]
    order = np.lexsort((number, apart.astype(np.int64) if apart.dtype != object else np.unique(apart, return_inverse=True)[1], row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return number[first], (apart[first] // SIZE).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            vectors = matrix(rows["terms"], SIZE)
            yield rows["vec_id"], vectors, *nearest(vectors, centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    def totals(batches):
        sums = np.zeros((len(centroids), SIZE + 1), object)
        for _, rows, number, _ in _assigned(batches, centroids):
            for k in np.unique(number):
                own = rows[number == k]
                sums[k] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": [int(x) for x in sums[cluster, place]]})

    found = (vectors.mapInArrow(totals, "cluster long, place long, total long")
             .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    sums = np.zeros((len(centroids), SIZE + 1), object)
    for row in found:
        sums[row.cluster, row.place] = int(row.total)
    moved = centroids.copy()
    for k in np.flatnonzero(sums[:, SIZE]):
        moved[k] = [total // sums[k, SIZE] for total in sums[k, :SIZE]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster vectors of 64 whole numbers around ``clusters`` centroids.

    Takes ``vec_id`` and ``terms``. Centroids start as the vectors with the smallest digests of seed and id
    and move to their vectors' mean, rounded down, after each round. With fewer vectors than clusters each starts
    one; an empty table gives an empty result. Vectors of another length are left out.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``. Distances must fit 64 bits. Only the
    centroids and their sums, never vectors, reach Spark's driver.
    """
    vectors = vectors.where(F.size("terms") == SIZE)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(digest, "terms").limit(clusters).select("terms").collect()
    centroids = np.array([r.terms for r in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)

    def assign(batches):
        for ids, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_pydict({"vec_id": ids, "cluster": number.astype(np.int32), "distance": distance})

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    names = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    names = vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return (assigned.join(F.broadcast(sums.join(names, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embedding vectors that have 64 components."""
    return cluster_vectors(stored(integer_vectors(read(spark, data_dir, "embeddings")), "vectors"))
