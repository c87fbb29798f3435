"""Assertions for approximate results. Profiles are mappings of study ID -> row ID -> z-scores."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import collect_rows


def assert_good_neighbors(result, profiles, recall, k=5):
    columns = ("row_id", "rank", "neighbor_id", "distance")
    neighbors_by_id = brute_force.group_by_key(
        (row[0], row[1:]) for row in sorted(collect_rows(result, *columns))
    )
    is_true_neighbor = []
    for study_profiles in profiles.values():
        points = np.array(list(study_profiles.values()))
        expected_count = min(k, len(study_profiles) - 1)
        for row_id, profile in study_profiles.items():
            neighbors = neighbors_by_id.pop(row_id, [])
            distances = [distance for _, _, distance in neighbors]
            assert [rank for rank, _, _ in neighbors] == list(
                range(1, expected_count + 1)
            )
            assert (
                len({neighbor_id for _, neighbor_id, _ in neighbors} - {row_id})
                == expected_count
            )
            assert distances == sorted(distances)
            true_distances = [
                np.linalg.norm(profile - study_profiles[neighbor_id])
                for _, neighbor_id, _ in neighbors
            ]
            assert distances == pytest.approx(true_distances, abs=1e-9)
            kth_distance = np.sort(np.linalg.norm(points - profile, axis=1))[
                expected_count
            ]
            is_true_neighbor += [
                distance <= kth_distance + 1e-6 for distance in distances
            ]
    assert not neighbors_by_id
    assert np.mean(is_true_neighbor) >= recall


def assert_good_clusters(result, profiles, k=8):
    columns = ("study_id", "row_id", "cluster_id", "cluster_size", "distance")
    rows_by_study = brute_force.group_by_key(
        (row[0], row[1:]) for row in sorted(collect_rows(result, *columns))
    )
    assert rows_by_study.keys() == profiles.keys()
    in_nearest_cluster = []
    inertia = 0.0
    baseline_inertia = 0.0
    for study_id, study_profiles in profiles.items():
        row_ids, labels, sizes, distances = map(np.array, zip(*rows_by_study[study_id]))
        assert row_ids.tolist() == sorted(study_profiles)
        assert list(dict.fromkeys(labels)) == list(range(1, labels.max() + 1))
        assert labels.max() <= k
        assert (sizes == np.bincount(labels)[labels]).all()

        points = np.array([study_profiles[row_id] for row_id in row_ids])
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert distances == pytest.approx(
            centroid_distances[np.arange(len(row_ids)), labels - 1], abs=1e-9
        )
        in_nearest_cluster += list(distances <= centroid_distances.min(axis=1) + 1e-9)
        inertia += (distances**2).sum()
        is_upregulated = points[:, 3:].sum(axis=1) > 0
        for group in (points[is_upregulated], points[~is_upregulated]):
            baseline_inertia += len(group) and len(group) * group.var(axis=0).sum()
    assert np.mean(in_nearest_cluster) >= 0.98
    assert inertia <= 0.8 * baseline_inertia


def get_leaves_by_study(result):
    """Validate each study's dendrogram structure and return its ordered row IDs and join heights."""
    columns = ("study_id", "leaf_order", "row_id", "join_height")
    sorted_rows = sorted(collect_rows(result, *columns), key=lambda row: row[:2])
    trees = {}
    for study_id, leaves in brute_force.group_by_key(
        (row[0], row[1:]) for row in sorted_rows
    ).items():
        positions, row_ids, heights = zip(*leaves)
        assert list(positions) == list(range(1, len(leaves) + 1))
        assert heights[0] is None and None not in heights[1:]
        trees[study_id] = list(row_ids), list(heights[1:])
    return trees
