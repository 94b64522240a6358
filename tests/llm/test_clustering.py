import hashlib
import math

import numpy as np
import pytest

from holdercheck.llm.clustering import cluster_vectors, update_dot_products
from tests.llm.corpora import table
from tests.support import rows


def reference_k_means(records, dimensions, num_clusters, rounds):
    """Run Lloyd's algorithm, recomputing every distance from scratch."""
    quantized = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in records
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        (hashlib.sha256(f"1:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in quantized
    )
    centroids = [vector for _, vector in sorted_by_hash[:num_clusters]]

    def find_nearest_centroid(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        groups = [
            [vector for _, vector in quantized if find_nearest_centroid(vector)[0] == k]
            for k in range(len(centroids))
        ]
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    return (
        sorted(
            (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized
        ),
        centroids,
    )


def make_blobs(count, dimensions, spread):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(5, dimensions))[rng.integers(0, 5, count)] + rng.normal(
        0, 0.2, (count, dimensions)
    )
    return list(enumerate((points * spread).astype(np.float32).tolist()))


@pytest.mark.parametrize(
    ("spread", "rounds"), [(1, 0), (1, 4), (0.02, 3), (100_000, 2)]
)
def test_clusters_match_reference_k_means(spark, spread, rounds):
    records = make_blobs(300, 6, spread)
    result = cluster_vectors(
        table(spark, "embeddings", records).repartition(5), 6, clusters=7, rounds=rounds
    )
    assignments, centroids = reference_k_means(records, 6, 7, rounds)
    assert (rows(result.assignments), result.centroids) == (assignments, centroids)
    assert result.inertias == [
        sum(distance for _, cluster, distance in assignments if cluster == k)
        for k in range(7)
    ]


def test_skips_invalid_vectors_and_assigns_ties_to_first_centroid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 1.0, 1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    records = [
        *enumerate(invalid_vectors),
        *[(10, [-0.5, 0.5])] * 3,
        (11, [-0.5, 0.5]),
        (12, [-0.015625, 2.0]),
    ]
    vectors = table(spark, "embeddings", records).selectExpr(
        "*", "1 AS vector", "2 AS dots", "3 AS cluster"
    )
    result = cluster_vectors(vectors, 2)
    assert (rows(result.assignments), result.centroids) == reference_k_means(
        records, 2, 16, 3
    )
    assert (
        len(result.centroids),
        result.assignments.select("cluster").distinct().count(),
    ) == (5, 2)


def test_null_id_vector_is_assigned_but_sampled_last_as_initial_centroid(spark):
    result = cluster_vectors(
        table(spark, "embeddings", [(None, [1.0]), (5, [0.0])]), 1, clusters=1, rounds=0
    )
    assert rows(result.assignments) == [(None, 0, 64 * 64), (5, 0, 0)]


def test_returns_no_clusters_without_valid_vectors(spark):
    result = cluster_vectors(table(spark, "embeddings", [(1, None)]), 2)
    assert (rows(result.assignments), result.centroids) == ([], [])


def test_raises_when_distances_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="64 bits"):
        cluster_vectors(table(spark, "embeddings", [(1, [0.0]), (2, [-1e30])]), 1)


def test_updates_fewer_components_in_later_rounds_and_stops_on_convergence(spark):
    result = cluster_vectors(
        table(spark, "embeddings", make_blobs(200, 16, 0.2)), 16, clusters=5, rounds=50
    )
    assert len(result.updated_components) < 20
    assert result.updated_components[-1] < result.updated_components[0] / 3


def test_incremental_dot_products_match_full_recomputation():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-(10**8), 10**8, (40, 9))
    centroids = rng.integers(-(10**8), 10**8, (4, 9))
    deltas = rng.integers(-5, 5, (4, 9)) * (rng.random((4, 9)) < 0.3)
    assert np.array_equal(
        update_dot_products(vectors @ centroids.T, vectors, deltas),
        vectors @ (centroids + deltas).T,
    )
