"""Scalable average-linkage hierarchical clustering of all proteins in a study.

The distance between two subtrees is the root mean square of the pairwise distances between their
leaves. This approximates the mean pairwise distance and can be computed exactly from each subtree's
mean, spread and size. At each level, a study's subtrees are partitioned into blocks by similarity,
with different boundaries each time. A block performs only its lowest merges, since higher ones may
involve other blocks. Once a single block remains, it is merged completely.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairomics.functions.linkage import average_linkage, leaf_order, squared_distances
from pairomics.operators.blocks import as_matrix, cut_into_blocks, map_blocks
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize

# Each level reduces the number of subtrees in a block by this factor.
_REDUCTION_FACTOR = 4

_MERGED_SCHEMA = """row_id bigint, parent bigint, leaves_before bigint, join_height double,
    profile array<double>, spread double, leaves bigint, height double"""


def build_full_dendrogram(
    profiles: DataFrame, by: Keys = STUDY_KEYS, block_rows: int = 2048
) -> DataFrame:
    """Return each ``row_id`` with its 1-based ``leaf_order`` and the ``join_height`` at which it
    merges with the previous leaf (null for the first leaf).

    These two columns encode the whole tree: cutting it at a given height starts a new cluster at
    every leaf whose ``join_height`` exceeds that height.
    """
    if block_rows < 2 * _REDUCTION_FACTOR:
        raise ValueError(f"a block must hold at least {2 * _REDUCTION_FACTOR} rows")
    leaves = profiles.selectExpr(
        *by, "row_id", "profile", "0d AS spread", "1L AS leaves", "0d AS height"
    )
    offsets = _compute_subtree_offsets(materialize(leaves), by, block_rows, level=0)
    return offsets.selectExpr(
        *by, "row_id", "leaves_before + 1 AS leaf_order", "join_height"
    )


def _compute_subtree_offsets(
    subtrees: DataFrame, by: Keys, block_rows: int, level: int
) -> DataFrame:
    """Return each subtree's leaf offset in its study's final tree, keyed by leftmost ``row_id``."""
    blocks = cut_into_blocks(subtrees, by, str(level), block_rows)
    merged = materialize(
        map_blocks(blocks, [*by, "blocks"], ["block"], _merge_block, _MERGED_SCHEMA)
    )
    final_offsets = merged.where("blocks = 1").select(
        *by, "row_id", "leaves_before", "join_height"
    )
    parents = merged.where("blocks > 1 AND row_id = parent").select(*subtrees.columns)
    if parents.isEmpty():
        return final_offsets
    parent_offsets = _compute_subtree_offsets(parents, by, block_rows, level + 1).toDF(
        *by, "parent", "start", "parent_joins"
    )
    return final_offsets.union(
        merged.where("blocks > 1")
        .join(parent_offsets, [*by, "parent"])
        .selectExpr(
            *by,
            "row_id",
            "start + leaves_before",
            "coalesce(join_height, parent_joins)",
        )
    )


def _merge_block(block: pa.Table) -> dict:
    """Merge a block's subtrees and return each one's parent, leaf offset and parent statistics."""
    points = as_matrix(block["profile"]).copy()
    n = len(block)
    row_ids, spread, leaf_counts, subtree_heights = (
        block[name].to_numpy().copy()
        for name in ("row_id", "spread", "leaves", "height")
    )
    n_trees = math.ceil(n / _REDUCTION_FACTOR) if block["blocks"][0].as_py() > 1 else 1
    merges = average_linkage(
        squared_distances(points) + spread[:, None] + spread, leaf_counts, n_trees
    )

    leftmost = list(range(n))
    node_heights = subtree_heights.tolist()
    join_heights = np.full(n, np.nan)
    for left, right, sq_distance, _ in merges:
        # A block boundary can delay a merge, so clamp its height to at least that of its children.
        node_heights.append(
            max(math.sqrt(sq_distance), node_heights[left], node_heights[right])
        )
        leftmost.append(leftmost[left])
        join_heights[leftmost[right]] = node_heights[-1]

    parent_ids = row_ids.copy()
    offsets = np.zeros(n, dtype=np.int64)
    for members in leaf_order(merges, n):
        weights = leaf_counts[members]
        total = weights.sum()
        center = weights @ points[members] / total
        sq_deviations = spread[members] + ((points[members] - center) ** 2).sum(axis=1)
        parent_ids[members], offsets[members] = (
            row_ids[members[0]],
            weights.cumsum() - weights,
        )
        points[members], spread[members], leaf_counts[members] = (
            center,
            weights @ sq_deviations / total,
            total,
        )
        subtree_heights[members] = np.fmax(
            subtree_heights[members], join_heights[members]
        ).max()

    return {
        "row_id": row_ids,
        "parent": parent_ids,
        "leaves_before": offsets,
        "join_height": pa.array(join_heights, from_pandas=True),
        "profile": points.tolist(),
        "spread": spread,
        "leaves": leaf_counts,
        "height": subtree_heights,
    }
