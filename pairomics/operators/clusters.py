"""K-means clustering of expression profiles, fitted per study in a single job."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns, literal, aggregate_by
from pairomics.functions.numeric import squared_distance
from pairomics.operators.blocks import as_matrix, map_blocks, rank_along_curve
from pairomics.operators.ranking import rank_small_groups
from pairomics.operators.skew import skew_join
from pairomics.settings import DEFAULT_DESIGN, STUDY_KEYS, Design, Keys
from pairomics.workspace import materialize


def cluster_profiles(
    profiles: DataFrame,
    design: Design = DEFAULT_DESIGN,
    by: Keys = STUDY_KEYS,
    k: int = 8,
    runs: int = 1024,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each ``row_id`` to one of at most ``k`` clusters within its study.

    Returns ``cluster_id`` (numbered in order of each cluster's minimum row id), ``cluster_size``
    and the ``distance`` to the cluster mean. Centers are initialized by summarizing each study as
    at most ``runs`` weighted means and clustering those. They are then refined over all rows until
    the fraction of rows that would change cluster is at most ``tolerance``.
    """
    materialized = materialize(profiles.select(*by, "row_id", "profile"))
    n_samples = len(design.samples)
    centers = materialize(_init_centers(materialized, by, k, n_samples, runs))
    clusters = _refine_centers(materialized, centers, by, n_samples, tolerance)
    assigned = _assign_clusters(
        materialized, clusters.selectExpr(*by, "label", "center AS mean"), by, n_samples
    )
    distance_sql = f"sqrt({squared_distance('profile', 'mean', n_samples)}) AS distance"
    ranked_clusters = rank_small_groups(clusters, by, ["first_row"])
    return skew_join(assigned, ranked_clusters, [*by, "label"]).selectExpr(
        *by, "row_id", "rank AS cluster_id", "cluster_size", distance_sql
    )


def _init_centers(
    profiles: DataFrame, by: Keys, k: int, n_samples: int, runs: int
) -> DataFrame:
    """Compute initial centers by clustering up to ``runs`` weighted means of similar profiles."""
    ranked = rank_along_curve(profiles, by, "0")
    run_means = aggregate_by(
        add_columns(ranked, run=f"(rank - 1) * {runs} DIV group_rows"),
        [*by, "run"],
        row_id="min(row_id)",
        weight="count(*)",
        profile=_mean_profile_sql(n_samples),
    )

    def fit_centers(study: pa.Table) -> dict:
        centers = _k_means(as_matrix(study["profile"]), np.asarray(study["weight"]), k)
        return {"label": np.arange(len(centers)), "mean": centers.tolist()}

    return map_blocks(
        run_means, by, [], fit_centers, "label bigint, mean array<double>"
    )


def _refine_centers(
    profiles: DataFrame, centers: DataFrame, by: Keys, n_samples: int, tolerance: float
) -> DataFrame:
    """Run Lloyd's algorithm, excluding each study from further iterations once it converges.

    Returns one row per cluster with the ``center`` used for assignment, and the ``mean``,
    ``cluster_size`` and ``first_row`` of the assigned rows.
    """
    cluster_keys, converged = [*by, "label"], []
    aggregates = {"cluster_size": "count(*)", "first_row": "min(row_id)"}
    while True:
        assigned = _assign_clusters(profiles, centers, by, n_samples)
        means = materialize(
            aggregate_by(
                assigned, cluster_keys, mean=_mean_profile_sql(n_samples), **aggregates
            )
        )
        reassigned = _assign_clusters(
            assigned.withColumnRenamed("label", "before"), means, by, n_samples
        )
        reassignment_rates = aggregate_by(
            reassigned, by, moved="avg(int(label != before))"
        )
        unconverged = materialize(
            reassignment_rates.filter(f"moved > {literal(tolerance)}")
        )

        clusters = skew_join(
            means, centers.selectExpr(*cluster_keys, "mean AS center"), cluster_keys
        )
        converged.append(skew_join(clusters, unconverged, by, "left_anti"))
        if unconverged.isEmpty():
            return materialize(reduce(DataFrame.union, converged))
        centers = skew_join(means, unconverged, by, "left_semi")


def _assign_clusters(
    profiles: DataFrame, centers: DataFrame, by: Keys, n_samples: int
) -> DataFrame:
    """Append the ``label`` of each row's nearest center, keeping only studies in ``centers``."""
    study_centers = aggregate_by(
        centers, by, choices="collect_list(struct(label, mean))"
    )
    sq_distance_sql = squared_distance("profile", "choice.mean", n_samples)
    nearest_sql = f"array_min(transform(choices, choice -> struct({sq_distance_sql}, choice.label AS label)))"
    return add_columns(
        skew_join(profiles, study_centers, by), label=f"{nearest_sql}.label"
    ).drop("choices")


def _mean_profile_sql(n_samples: int) -> str:
    return f"array({', '.join(f'avg(profile[{i}])' for i in range(n_samples))})"


def _k_means(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Fit weighted k-means until the cost stops decreasing and return the centers.

    Uses k-means++ initialization (Arthur and Vassilvitskii, 2007).
    """
    rng = np.random.default_rng(0)
    initial_centers = [points[0]]
    sq_distances = ((points - initial_centers[0]) ** 2).sum(axis=1)
    while len(initial_centers) < k and sq_distances.max() > 1e-12:
        initial_centers.append(
            points[
                rng.choice(
                    len(points), p=weights * sq_distances / (weights @ sq_distances)
                )
            ]
        )
        sq_distances = np.minimum(
            sq_distances, ((points - initial_centers[-1]) ** 2).sum(axis=1)
        )

    centers = np.array(initial_centers)
    best_cost = np.inf
    while True:
        # Omit each point's squared norm from the distances, since it is constant across iterations.
        sq_distances = (centers**2).sum(axis=1) - 2 * points @ centers.T
        if not (cost := weights @ sq_distances.min(axis=1)) < best_cost:
            return centers
        labels = sq_distances.argmin(axis=1)
        best_cost = cost
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centers = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
