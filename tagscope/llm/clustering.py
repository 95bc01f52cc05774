"""Clustering vectors around centroids, with Orchard's search for the nearest one.

Each centroid has a list of all centroids, nearest first.  A vector starts at any centroid and walks down that
list.  As soon as it meets a centroid that is closer to it, it goes on with that one's list.  It stops at the first
entry that is more than twice as far from the current centroid as the vector is: by the triangle inequality,
neither that entry nor any later one can be closer.  Centroids already visited are not measured again.

Vectors stay in the tasks that read them.  A round sends one sum for each centroid and component, so what reaches
the driver only depends on the number of centroids and their width.  All arithmetic is in whole numbers, which makes the
result independent of how the vectors are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, store
from .vector_search import whole_vectors

CLUSTERS = 8
ROUNDS = 10
WIDTH = 64
SEED = 3
CHUNK_ROWS = 8192


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance of each point to the centre in the same row."""
    return ((points - centres) ** 2).sum(axis=-1)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centroid all centroids from the nearest on, itself first, and their squared distances."""
    apart = squared_distances(centroids[:, None], centroids[None])
    np.fill_diagonal(apart, -1)  # before any copies of itself
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.maximum(np.take_along_axis(apart, order, axis=1), 0)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, ties to the smaller number, and the squared distance.

    All points walk at the same time, one step of their own list each.
    """
    order, apart = neighbour_lists(centroids)
    current = np.zeros(len(points), np.int64)
    least = squared_distances(points, centroids[current])
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    step = np.ones(len(points), np.int64)
    walking = np.arange(len(points))
    while True:
        walking = walking[step[walking] < len(centroids)]
        walking = walking[apart[current[walking], step[walking]] <= 4 * least[walking]]
        if not len(walking):
            return current, least
        met = order[current[walking], step[walking]]
        step[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        distance = squared_distances(points[rows], centroids[met])
        closer = (distance < least[rows]) | ((distance == least[rows]) & (met < current[rows]))
        rows = rows[closer]
        current[rows], least[rows], step[rows] = met[closer], distance[closer], 1


def _points(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of a batch, with their vectors as a matrix."""
    for start in range(0, len(batch), CHUNK_ROWS):
        part = batch.slice(start, CHUNK_ROWS)
        yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _new_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, each component rounded down; one without vectors stays."""
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, points in _points(batch, width):
                cluster, _ = nearest_centroids(points, centroids)
                np.add.at(sums, cluster, points)
                counts += np.bincount(cluster, minlength=len(centroids))
        cells = np.indices(sums.shape).reshape(2, -1)
        columns = [*map(pa.array, cells), pa.array(sums.ravel()), pa.array(np.repeat(counts, width))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total", "n"])

    sums = vectors.select("vector").mapInArrow(add, "cluster long, component long, total long, n long")
    moved = centroids.copy()
    for r in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[r["cluster"], r["component"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every vector of ``width`` components, and the final centroids.

    ``vectors`` holds ``vec_id`` and ``vector``, whole numbers below 2**27, so that squared distances fit 64 bits.  The
    first centroids are the vectors whose ids have the least hashes; with fewer vectors there are fewer centroids.
    Repeated rows count one by one.  Vectors of another width are left out.
    """
    vectors = store(vectors.select("vec_id", "vector").where(F.size("vector") == width), "clustered-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        moved = _new_centroids(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points in _points(batch, width):
                cluster, distance = nearest_centroids(points, centroids)
                columns = [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return store(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with each cluster's and the whole inertia."""
    found, centroids = cluster_vectors(whole_vectors(read_table(spark, base_dir, "embeddings")))
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(r["cluster"], r["inertia"], sum(t["inertia"] for t in totals), digests[r["cluster"]]) for r in totals]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
