"""Centroid clustering of integer vectors, exact to the last unit.

Finding a vector's nearest centroid needs few full distances: with the centroids sorted by the mean of
their components, the search starts at the vector's own mean and moves outwards. For vectors of ``d``
components, the squared distance is at least ``d * (difference of means)^2``, so the search ends where that
alone exceeds the best distance so far, and at least that plus ``(difference of deviations)^2``, which
rules out single centroids on the way. What is left is compared in 64-bit integers.

The two bounds are computed in floating point, with an allowance for its error, and only ever rule out
centroids that are farther away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.common import WorkTables, read_columns

# Squared distances of 64 components below this fit 64 bits.
LARGEST = 2**27


def _spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the components, and the length of the vector less its mean."""
    sums = vectors.sum(axis=1).astype(np.float64)
    return sums, np.sqrt(((vectors - sums[:, None] / vectors.shape[1]) ** 2).sum(axis=1))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid (ties: the smaller number)."""
    dims, k = vectors.shape[1], len(centroids)
    sums, spread = _spread(vectors)
    c_sums, c_spread = _spread(centroids)
    order = np.argsort(c_sums, kind="stable")
    right = np.searchsorted(c_sums[order], sums)
    left = right - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    label = np.full(len(vectors), k)
    active = np.arange(len(vectors))
    for _ in range(k):
        # The next centroid outwards, on whichever side its mean is nearer.
        lo, hi = left[active], right[active]
        below = np.where(lo >= 0, sums[active] - c_sums[order[lo]], np.inf)
        above = np.where(hi < k, c_sums[order[np.minimum(hi, k - 1)]] - sums[active], np.inf)
        down = below <= above
        means = np.minimum(below, above) ** 2 / dims
        near = means * (1 - 1e-9) <= best[active]
        active, down, means = active[near], down[near], means[near]
        if not len(active):
            break
        at = order[np.where(down, left[active], right[active])]
        left[active[down]] -= 1
        right[active[~down]] += 1
        apart = np.maximum(np.abs(spread[active] - c_spread[at]) - 1e-6, 0)
        close = (means + apart**2) * (1 - 1e-9) <= best[active]
        rows, tried = active[close], at[close]
        distance = ((vectors[rows] - centroids[tried]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (tried < label[rows]))
        best[rows[better]], label[rows[better]] = distance[better], tried[better]
    return label, best


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, dims)
    if len(vectors) and max(-int(vectors.min()), int(vectors.max())) >= LARGEST:
        raise ValueError(f"components of {LARGEST} and more have squared distances that do not fit 64 bits")
    return vectors


def _cluster_sums(centroids: np.ndarray):
    """Size and component sums of each cluster among the vectors of one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch, centroids.shape[1])
            label, _ = nearest_centroids(vectors, centroids)
            np.add.at(sums, label, vectors)
            sizes += np.bincount(label, minlength=len(sizes))
        arrays = [pa.array(range(len(sizes)), pa.int32()), pa.array(sizes), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["cluster", "size", "sums"])

    return add


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance = nearest_centroids(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(label.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return assign


def cluster_vectors(table: DataFrame, k: int, rounds: int, scale: int, dims: int, seed: int) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Usable are the vectors of ``embedding`` with exactly ``dims`` components, all of them finite numbers, and
    an id; a component ``x`` counts as ``floor(scale * x)``. Every row is a vector of its own, also if it
    repeats another. The first centroids are the ``k`` vectors (all, if there are fewer) whose seeded id has
    the smallest SHA-256. Each of the ``rounds`` assigns every vector to its nearest centroid and moves the
    centroids to the rounded-down means; a centroid without vectors stays. Tables without usable vectors
    give no rows. Components too large for 64-bit distances are an error.
    """
    spark = table.sparkSession
    work = WorkTables(spark, "centroids")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = table.where("vec_id is not null").where(F.size("embedding") == dims).where(fine)
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = work.save(usable.select("vec_id", components.alias("vector")), "vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r["vector"] for r in vectors.orderBy(key, "vector").limit(k).collect()], np.int64)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        parts = vectors.mapInArrow(_cluster_sums(centroids), "cluster int, size long, sums array<long>")
        moved = parts.where("size > 0").select("cluster", "size", F.posexplode("sums").alias("at", "total"))
        for r in moved.groupBy("cluster", "at").agg(F.sum("size").alias("size"), F.sum("total").alias("total")).collect():
            centroids[r["cluster"], r["at"]] = r["total"] // r["size"]
    assigned = work.save(vectors.mapInArrow(_assign(centroids), schema), "assigned")
    within = {r["cluster"]: r["within"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("within")).collect()}
    digest = {c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest() for c in within}
    summary = spark.createDataFrame(
        [(c, total, sum(within.values()), digest[c]) for c, total in within.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all 64-component embeddings after three rounds."""
    return cluster_vectors(read_columns(spark, folder, "embeddings", ["vec_id", "embedding"]), k=16, rounds=3, scale=64, dims=64, seed=1)
