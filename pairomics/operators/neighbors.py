"""Approximate nearest-neighbour search over protein expression profiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.operators.blocks import as_matrix, cut_into_blocks, map_blocks
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize


def find_nearest_profiles(
    profiles: DataFrame,
    by: Keys = STUDY_KEYS,
    k: int = 5,
    curves: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the ``k`` nearest neighbours per ``row_id``: ``rank``, ``neighbor_id``, ``distance``.

    Each study is partitioned into blocks of at most ``block_rows`` similar rows in ``curves``
    different ways, and only rows that share a block are compared.
    Distances are exact; more curves improve recall.
    """
    if block_rows < 2 * (k + 1):
        raise ValueError("a half-full block must hold a row and its k neighbours")
    materialized = materialize(profiles.select(*by, "row_id", "profile"))
    replicated = materialized.selectExpr(
        "*", f"explode(sequence(1, {curves})) AS curve"
    )
    blocks = cut_into_blocks(replicated, [*by, "curve"], "curve", block_rows)
    neighbors = aggregate_by(
        _search_blocks(blocks, by, k),
        [*by, "row_id"],
        nearest=f"slice(sort_array(collect_set(struct(distance, neighbor_id))), 1, {k})",
    )
    return neighbors.selectExpr(
        *by, "row_id", "posexplode(nearest) AS (place, near)"
    ).selectExpr(
        *by, "row_id", "bigint(place + 1) AS rank", "near.neighbor_id", "near.distance"
    )


def _search_blocks(profiles: DataFrame, by: Keys, k: int) -> DataFrame:
    def search_block(block: pa.Table) -> dict:
        ids = np.asarray(block["row_id"])
        indices, distances = _find_k_nearest(
            as_matrix(block["profile"]), min(k, len(ids) - 1)
        )
        return {
            "row_id": ids.repeat(indices.shape[1]),
            "neighbor_id": ids[indices.ravel()],
            "distance": distances.ravel(),
        }

    schema = "row_id bigint, neighbor_id bigint, distance double"
    return map_blocks(profiles, by, ["curve", "block"], search_block, schema)


def _find_k_nearest(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest neighbours.

    Neighbours are selected with one matrix product. Their distances are then computed directly
    to avoid the product's rounding error.
    """
    similarity = points @ points.T
    similarity -= (points**2).sum(axis=1) / 2
    np.fill_diagonal(similarity, -np.inf)
    rows = np.arange(len(points))
    indices = np.empty((len(points), k), dtype=np.int64)
    for rank in range(k):
        indices[:, rank] = similarity.argmax(axis=1)
        similarity[rows, indices[:, rank]] = -np.inf
    distances = np.linalg.norm(points[indices] - points[:, None], axis=2)
    order = distances.argsort(axis=1, kind="stable")
    return np.take_along_axis(indices, order, axis=1), np.take_along_axis(
        distances, order, axis=1
    )
