import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairomics.llm import queries
from pairomics.llm.clustering import assign_vectors, cluster_vectors
from pairomics.llm.vantage_tree import LEAF_SIZE, build_tree, find_nearest_centroids
from pairomics.settings import InvalidInput
from pairomics.sources.tables import table_path
from tests.helpers import INF, NAN, make_arrow_table, frame, collect_rows
from tests.llm.corpora import run_duckdb_query

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, point string, cluster string, distance string"


def find_nearest_centroid(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, c)), i)
        for i, c in enumerate(centroids)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(vectors, k=16):
    points = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in vectors
        if len(vector or []) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        ("z" if vec_id is None else sha256(f"1:{vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in shuffled[:k]]
    for _ in range(3):
        labels = [find_nearest_centroid(point, centroids)[1] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *find_nearest_centroid(point, centroids)) for vec_id, point in points
    ]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (vec_id, c, d, inertia[c], inertia.total(), digests[c])
        for vec_id, d, c in assignments
    )


def assert_query_matches_reference_k_means(spark, data_dir):
    table = pq.read_table(table_path(data_dir, "embeddings")).to_pydict()
    expected = reference_k_means(zip(table["vec_id"], table["embedding"]))
    assert (
        Counter(collect_rows(queries.vector_clusters(spark, str(data_dir)))) == expected
    )
    assert (
        Counter(run_duckdb_query(queries.VECTOR_CLUSTERS_SQL, data_dir, "embeddings"))
        == expected
    )


POINTS = st.lists(st.tuples(*[st.integers(-3, 3)] * 2), min_size=1, max_size=70)


@given(POINTS, POINTS, st.sampled_from([1, 10**8 + 7, 2**60]))
@settings(max_examples=300, deadline=None)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_index(centroids, points, scale):
    centroids, points = scale * np.array(centroids), scale * np.array(points)
    actual = find_nearest_centroids(build_tree(centroids), points)
    expected = [
        find_nearest_centroid(point, centroids.tolist()) for point in points.tolist()
    ]
    assert list(zip(actual.distance.tolist(), actual.cluster.tolist())) == expected


def test_prunes_most_leaves_in_low_dimensions():
    centroids, points = np.random.default_rng(0).integers(-1000, 1000, (2, 2048, 3))
    actual = find_nearest_centroids(build_tree(centroids), points)
    assert (
        actual.cluster
        == ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert actual.leaves.mean() * LEAF_SIZE < len(centroids) / 50


def test_query_matches_reference_k_means(spark, sample_dir):
    assert_query_matches_reference_k_means(spark, sample_dir)


@pytest.mark.parametrize("size", [0, 10, 90])
def test_handles_invalid_vectors_duplicates_and_fewer_than_k_rows(
    spark, tmp_path, size
):
    rng = random.Random(size)
    valid = [[rng.uniform(-0.1, 0.1) for _ in range(64)] for _ in range(12)]
    invalid = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *([0.5] * 63 + [x] for x in (None, NAN, -INF)),
    ]
    vectors = [*invalid, [1e7] * 64, *rng.choices(valid, k=100)][:size]
    data = [(i % 40 or None, vector, "x", "y", "z") for i, vector in enumerate(vectors)]
    pq.write_table(
        make_arrow_table(VECTORS_SCHEMA, data), tmp_path / "embeddings.parquet"
    )
    assert_query_matches_reference_k_means(spark, tmp_path)


def test_assigns_vectors_to_converged_clusters(spark):
    corners = [(0.0, 0.0), (9.0, 9.0)]
    vectors = frame(
        spark,
        VECTORS_SCHEMA,
        [(i, [x + i / 64 for x in corners[i % 2]]) for i in range(20)],
    )
    assignments, clusters = cluster_vectors(vectors, k=2, dimensions=2, rounds=10**6)
    assert sorted(collect_rows(clusters, "centroid", "size")) == [
        ([9, 9], 10),
        ([586, 586], 10),
    ]
    assert sorted(collect_rows(assign_vectors(vectors, clusters))) == sorted(
        collect_rows(assignments)
    )


def test_rejects_centroids_too_large_to_broadcast(spark):
    with pytest.raises(InvalidInput):
        cluster_vectors(frame(spark, VECTORS_SCHEMA, []), k=10**6, dimensions=1024)
