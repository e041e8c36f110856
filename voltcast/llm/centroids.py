"""Cluster vectors of integers around centroids, comparing each vector with few of them.

Two vectors are at least as far apart as their means and their deviations from those means are.
The centroids are sorted by mean, and a vector looks outward from its own: once the difference of
the means alone exceeds its best distance it is done, and centroids whose deviation differs too
much are passed over. All distances that count are exact integers (Lee and Chen, "A fast search
algorithm for vector quantization using mean pyramids of codewords", 1995, and its successors).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import stored

DIMENSIONS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
#: Larger components would overflow the 64-bit distances.
LARGEST = float(1 << 18)
#: Above every distance, and still a 64-bit integer when multiplied by the number of dimensions.
FAR = (1 << 63) // DIMENSIONS - 1


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, the components times SCALE rounded down.

    Left out are vectors that are null, have another number of components than DIMENSIONS, or hold
    a component that is null, not finite or of magnitude LARGEST or more. Repeated rows stay.
    """
    usable = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False))
    whole = (F.size("embedding") == DIMENSIONS) & F.forall("embedding", usable)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return embeddings.where(whole).select("vec_id", scaled.alias("vector"))


def _deviation(vectors: np.ndarray) -> np.ndarray:
    """Root of the summed squared deviations from the mean, times the root of the number of components."""
    return np.sqrt((vectors.shape[1] * (vectors * vectors).sum(1) - vectors.sum(1) ** 2).astype(np.float64))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector and their squared distance; ties go to the smaller number."""
    count, size = centroids.shape
    sums = centroids.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, deviations = sums[order], _deviation(centroids)[order]
    own, deviation = vectors.sum(1), _deviation(vectors)
    right = np.searchsorted(sums, own)
    left = right - 1
    best, cluster = np.full(len(vectors), FAR), np.full(len(vectors), count)
    rows = np.arange(len(vectors))
    for _ in range(count):
        # Sums stand for means: size * distance >= (difference of sums)**2 + (difference of deviations)**2.
        below = np.where(left[rows] >= 0, own[rows] - sums[np.maximum(left[rows], 0)], FAR)
        above = np.where(right[rows] < count, sums[np.minimum(right[rows], count - 1)] - own[rows], FAR)
        down = below <= above
        at, gap = np.where(down, left[rows], right[rows]), np.minimum(below, above)
        open_ = gap.astype(np.float64) ** 2 <= size * best[rows].astype(np.float64) * (1 + 1e-9)
        rows, at, gap, down = rows[open_], at[open_], gap[open_], down[open_]
        left[rows] -= down
        right[rows] += ~down
        spread = np.maximum(np.abs(deviation[rows] - deviations[at]) * (1 - 1e-9) - 1e-3, 0)
        close = gap.astype(np.float64) ** 2 + spread**2 <= size * best[rows].astype(np.float64) * (1 + 1e-9)
        tried, number = rows[close], order[at[close]]
        apart = vectors[tried] - centroids[number]
        distance = np.einsum("ij,ij->i", apart, apart)
        better = (distance < best[tried]) | (distance == best[tried]) & (number < cluster[tried])
        best[tried[better]], cluster[tried[better]] = distance[better], number[better]
    return cluster, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance``, the squared distance to its centroid."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assigned, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch)
                cluster, _ = nearest(rows, centroids)
                for c in np.unique(cluster):
                    own = rows[cluster == c]
                    totals[c] += [*own.sum(0), len(own)]
        cluster, at = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(totals[cluster, at])], names=["cluster", "at", "total"])

    # One number per centroid and component reaches the driver, however many vectors there are.
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for r in vectors.mapInArrow(summed, "cluster int, at int, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total")).collect():
        sums[r["cluster"], r["at"]] = r["total"]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids)


def first_centroids(vectors: DataFrame, seed: int = 1, count: int = CENTROIDS) -> np.ndarray:
    """The vectors whose seeded digests of ``vec_id`` are smallest, in that order; fewer if there are fewer."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy(F.asc_nulls_last("digest"), "vector").limit(count).collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), DIMENSIONS)


def cluster(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per usable vector.

    Distances are squared; the inertias sum them over a cluster and over all. The digest is of the
    final centroid's components joined by commas. Without usable vectors the result is empty.
    """
    vectors = stored(integer_vectors(embeddings), "vectors")
    centroids = first_centroids(vectors, seed, count)
    if not len(centroids):
        centroids = np.zeros((1, DIMENSIONS), np.int64)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    found = stored(assign(vectors, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    text = [",".join(map(str, c)) for c in centroids.tolist()]
    about = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(text)]
    table = embeddings.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cluster(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
