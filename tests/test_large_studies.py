"""Tests for nearest neighbors, clustering and dendrograms on studies spanning multiple blocks."""

from functools import partial

import numpy as np
import pytest
from pairomics.operators.clusters import cluster_profiles
from pairomics.operators.dendrogram import build_full_dendrogram
from pairomics.operators.neighbors import find_nearest_profiles
from pairomics.operators.skew import TASK_ROWS_SETTING
from pairomics.plans.catalog import QUERIES
from pairomics.workspace import materialize
from tests import brute_force, expectations
from tests.helpers import append_table_file, assert_same_rows, frame, collect_rows

PATTERNS = np.array(
    [[0, 0, 0, 3, 3, 3], [3, 3, 3, 0, 0, 0], [0, 2, 4, 1, 3, 5], [5, 3, 1, 4, 2, 0]]
)


@pytest.fixture(scope="module")
def studies():
    """Return z-scores by study: four clusters, noise with one-third duplicates, two tiny studies."""
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(1500, 6))
    noise[::3] = noise[0]
    intensities = {
        1: PATTERNS[np.arange(800) % 4] + rng.normal(scale=0.25, size=(800, 6)),
        2: noise,
        3: rng.normal(size=(3, 6)),
        4: rng.normal(size=(1, 6)),
    }
    return {
        study_id: {
            10_000 * study_id + n: brute_force.z_scores(row)
            for n, row in enumerate(values)
        }
        for study_id, values in intensities.items()
    }


@pytest.fixture
def profiles(spark, studies):
    rows = [
        (s, row_id, z.tolist())
        for s, study in studies.items()
        for row_id, z in study.items()
    ]
    return frame(spark, "study_id bigint, row_id bigint, profile array<double>", rows)


def test_neighbors_are_found_across_blocks(profiles, studies):
    expectations.assert_good_neighbors(
        find_nearest_profiles(profiles, block_rows=256), studies, 0.95
    )


def test_neighbors_within_one_block_are_exact(profiles, studies):
    expectations.assert_good_neighbors(
        find_nearest_profiles(profiles), studies, recall=1
    )


@pytest.mark.parametrize("runs", [100, 2000])
def test_clustering_converges(profiles, studies, runs):
    expectations.assert_good_clusters(cluster_profiles(profiles, runs=runs), studies)


@pytest.fixture(scope="module")
def large_study(spark, tmp_path_factory):
    """Write a study whose hits span four blocks and return its data directory and z-scores."""
    rng = np.random.default_rng(3)
    data_dir = tmp_path_factory.mktemp("large")
    control = rng.normal(20, 1, size=(7000, 3))
    case = (
        control
        + rng.choice([-2, 2], size=(7000, 1))
        + rng.normal(0, 0.1, size=(7000, 3))
    )
    values = np.hstack([control, case]).tolist()
    append_table_file(
        data_dir,
        "protein_intensities",
        [(n, 1, "P", "G", *row) for n, row in enumerate(values)],
    )
    return str(data_dir), {1: dict(enumerate(map(brute_force.z_scores, values)))}


def assert_near_exact_adjustment(result, _):
    p, adjusted = np.array(sorted(collect_rows(result, "p_value", "p_adjusted"))).T
    exact = np.minimum.accumulate((p * len(p) / np.arange(1, len(p) + 1))[::-1])[::-1]
    assert (exact * (1 - 1e-9) <= adjusted).all() and (adjusted <= 1.01 * exact).all()


def assert_all_leaves(result, studies):
    assert sorted(expectations.get_leaves_by_study(result)[1][0]) == sorted(studies[1])


ACCURACY_CHECKS = {
    "approx_fdr": assert_near_exact_adjustment,
    "approx_profile_neighbors": partial(
        expectations.assert_good_neighbors, recall=0.95
    ),
    "profile_clusters": expectations.assert_good_clusters,
    "approx_full_dendrogram": assert_all_leaves,
}


@pytest.mark.parametrize("name", ACCURACY_CHECKS)
def test_results_are_accurate_and_independent_of_partitioning(
    spark, large_study, configure, name
):
    data_dir, studies = large_study
    result = materialize(QUERIES[name](spark, data_dir))
    ACCURACY_CHECKS[name](result, studies)
    configure({TASK_ROWS_SETTING: 50, "spark.sql.shuffle.partitions": 13})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(collect_rows(QUERIES[name](spark, data_dir)), collect_rows(result))


def cophenetic_distances(leaves, heights):
    """Return the matrix of merge heights for each pair of leaves, ordered by leaf ID."""
    distances = np.zeros((len(leaves), len(leaves)))
    for i in range(len(leaves) - 1):
        distances[i, i + 1 :] = np.maximum.accumulate(heights[i:])
    order = np.argsort(leaves)
    return (distances + distances.T)[np.ix_(order, order)]


def test_blockwise_dendrogram_has_near_exact_cophenetic_correlation(profiles, studies):
    blockwise = expectations.get_leaves_by_study(
        build_full_dendrogram(profiles, block_rows=128)
    )
    exact = expectations.get_leaves_by_study(
        build_full_dendrogram(profiles, block_rows=1500)
    )
    assert {study_id: sorted(tree[0]) for study_id, tree in blockwise.items()} == {
        study_id: sorted(study) for study_id, study in studies.items()
    }

    leaves, heights = blockwise[1]
    cuts = np.sort(np.argsort(heights)[-3:]) + 1
    assert [len(set(cluster % 4)) for cluster in np.split(np.array(leaves), cuts)] == [
        1,
        1,
        1,
        1,
    ]
    for study_id in (1, 2):
        distances = brute_force.pairwise_distances(
            np.array(list(studies[study_id].values()))
        ).ravel()
        corrs = [
            np.corrcoef(distances, cophenetic_distances(*t[study_id]).ravel())[0, 1]
            for t in (blockwise, exact)
        ]
        assert corrs[0] >= corrs[1] - 0.05
