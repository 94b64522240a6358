"""K-means clustering in exact integer arithmetic, with vector-centroid dot products updated incrementally.

The squared distance from ``x`` to a centroid ``c`` is ``dot(x, x) - 2 * dot(x, c) + dot(c, c)``. Each vector is stored
with ``dot(x, c)`` for every centroid. When a centroid moves, only its changed components are multiplied and added to
that product, so rounds get cheaper as the centroids converge. Integers keep the updates exact and the result
independent of partitioning. Vectors are never shuffled: a round only shuffles one sum per cluster and component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.frames import checkpoint_with_metrics

_MATRIX_SQL = "vec_id bigint, vector array<bigint>, dots array<bigint>, cluster int, distance bigint"


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (``vec_id``, ``cluster`` and squared ``distance``), centroids and clustering statistics.

    ``inertias`` is the sum of squared distances per cluster. ``updated_components`` is the number of centroid
    components multiplied in each pass over the vectors.
    """

    assignments: DataFrame
    centroids: list[list[int]]
    inertias: list[int]
    updated_components: list[int]


def quantize(
    vectors_df: DataFrame, dimensions: int, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` ``floor(scale * x)`` for rows with ``dimensions`` finite components."""
    values = F.col(column).cast("array<double>")
    is_valid = (F.size(values) == dimensions) & F.forall(
        values, lambda value: F.abs(value) < math.inf
    )
    quantized = F.transform(values, lambda value: F.floor(value * scale))
    return vectors_df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), quantized.alias("vector")
    )


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, centroid_deltas: np.ndarray
) -> np.ndarray:
    """Return the vectors-by-centroids dot products after applying ``centroid_deltas``. Zero components are skipped."""
    dots, components = dots.T.copy(), vectors.T.copy()
    for products, delta in zip(dots, centroid_deltas):
        for component in np.flatnonzero(delta):
            products += delta[component] * components[component]
    return dots.T


def _reassign_clusters(
    matrix_df: DataFrame, centroid_deltas: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Apply ``centroid_deltas`` to the dot products and assign each vector to the nearest of the new ``centroids``."""
    n_clusters, dimensions = centroids.shape
    squared_norms = (centroids * centroids).sum(axis=1)

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            dots = update_dot_products(
                batch["dots"].flatten().to_numpy().reshape(-1, n_clusters),
                vectors,
                centroid_deltas,
            )
            partial_distances = squared_norms - 2 * dots
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    "dots": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1, dtype=np.int32) * n_clusters,
                        dots.ravel(),
                    ),
                    "cluster": partial_distances.argmin(axis=1).astype(np.int32),
                    "distance": partial_distances.min(axis=1)
                    + np.einsum("ij,ij->i", vectors, vectors),
                }
            )

    return matrix_df.select("vec_id", "vector", "dots").mapInArrow(
        reassign, _MATRIX_SQL
    )


def _init_centroids(vectors_df: DataFrame, count: int, seed: int) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    return np.array(
        [
            row.vector
            for row in vectors_df.orderBy(sample_key.asc_nulls_last(), "vector").take(
                count
            )
        ],
        np.int64,
    )


def _compute_centroids(matrix_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    components_df = matrix_df.select(
        "cluster", F.posexplode("vector").alias("component", "value")
    )
    sums_df = components_df.groupBy("cluster", "component").agg(
        F.sum("value"), F.count("*")
    )
    cluster, component, total, cluster_size = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    means = centroids.copy()
    means[cluster, component] = total // cluster_size
    return means


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    column: str = "embedding",
) -> ClusteringResult:
    """Run ``rounds`` iterations of Lloyd's algorithm on the quantized vectors, followed by a final assignment step.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last. Each
    round moves a centroid to the floored mean of its vectors; an empty cluster keeps its centroid. Distance ties go to
    the lowest cluster index.

    Rows whose vector is null, has the wrong length or contains a null or non-finite value are dropped. Duplicate rows
    are each counted. The number of clusters is capped at the number of vectors, so empty input gives no clusters.
    Raises ``ValueError`` if the values are so large that a distance could overflow 64 bits. Other columns are ignored.
    """
    matrix_df = quantize(vectors_df, dimensions, scale, column)
    centroids = _init_centroids(matrix_df, clusters, seed)
    if not len(centroids):
        return ClusteringResult(
            matrix_df.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"),
            [],
            [],
            [],
        )

    # Initialize the previous centroids to the origin, where all dot products are zero.
    matrix_df = matrix_df.withColumn(
        "dots", F.expr(f"array_repeat(0L, {len(centroids)})")
    )
    prev_centroids = 0 * centroids
    bound_exprs = F.max(F.array_max("vector")), F.min(F.array_min("vector"))
    update_counts = []
    for rounds_left in range(rounds, -1, -1):
        matrix_df, *bounds = checkpoint_with_metrics(
            _reassign_clusters(matrix_df, centroids - prev_centroids, centroids),
            "dot-products",
            *bound_exprs,
        )
        if dimensions * (2 * max(map(abs, bounds))) ** 2 >= 2**63:
            raise ValueError(
                f"the distances between vectors do not fit 64 bits at a scale of {scale}"
            )
        update_counts.append(int(np.count_nonzero(centroids - prev_centroids)))
        prev_centroids, centroids = centroids, (
            _compute_centroids(matrix_df, centroids) if rounds_left else centroids
        )
        if np.array_equal(prev_centroids, centroids):
            break

    inertia_by_cluster = dict(matrix_df.groupBy("cluster").sum("distance").collect())
    inertias = [inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids))]
    return ClusteringResult(
        matrix_df.select("vec_id", "cluster", "distance"),
        centroids.tolist(),
        inertias,
        update_counts,
    )
