"""Connected components of many networks at once, or of a single distributed network.

A network too large for one task is reduced by randomised contraction (Bögeholz, Brand and Todor,
2020): each node is merged into the node with the minimum hash among itself and its neighbours. Each
iteration removes a constant fraction of the nodes, regardless of path length. Once a contracted
network fits in one task, its components are computed locally.
"""

import numpy as np
from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.operators.network import symmetrize_edges
from pairomics.operators.skew import skew_join, split_by_size
from pairomics.operators.small_networks import NetworkBatch, map_networks
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize


def connected_components(edges: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and ``component_size``.

    ``edges`` is read several times, so materialize it first if it is expensive to compute.
    """
    small, large = split_by_size(edges, by)
    labelled = _label_small_networks(small, by)
    return labelled if large is None else labelled.union(components_by_joins(large, by))


def components_by_joins(edges: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute :func:`connected_components` for large networks using distributed joins.

    If ``by`` is empty, the table is treated as a single graph.
    """
    roots = materialize(
        _find_roots_by_contraction(edges.select(*by, "node1", "node2"), by, seed=0)
    )
    components = aggregate_by(
        roots, [*by, "root"], component="min(node)", component_size="count(*)"
    )
    return skew_join(roots, components, [*by, "root"]).drop("root")


def _find_roots_by_contraction(edges: DataFrame, by: Keys, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root`` that uniquely identifies its component."""
    leaders = materialize(
        aggregate_by(
            symmetrize_edges(edges),
            [*by, "node"],
            leader=f"least(min({_node_priority_sql('neighbor', seed)}), {_node_priority_sql('node', seed)}).name",
        )
    )
    with_leaders = skew_join(edges, leaders.toDF(*by, "node1", "a"), [*by, "node1"])
    with_leaders = skew_join(
        with_leaders, leaders.toDF(*by, "node2", "b"), [*by, "node2"]
    )
    contracted_edges = with_leaders.filter("a != b").selectExpr(
        *by, "least(a, b) node1", "greatest(a, b) node2"
    )

    small, large = split_by_size(materialize(contracted_edges.distinct()), by)
    roots = _label_small_networks(small, by).select(*by, "node", "component")
    if large is not None:
        roots = roots.union(
            materialize(_find_roots_by_contraction(large, by, seed + 1))
        )
    with_roots = skew_join(
        leaders, roots.toDF(*by, "leader", "root"), [*by, "leader"], "left"
    )
    return with_roots.selectExpr(*by, "node", "coalesce(root, leader) AS root")


def _node_priority_sql(node_col: str, seed: int) -> str:
    return f"struct(xxhash64({seed}, {node_col}) AS priority, {node_col} AS name)"


def _label_small_networks(edges: DataFrame, by: Keys) -> DataFrame:
    node_type = edges.schema["node1"].dataType.simpleString()
    return map_networks(
        edges,
        by,
        _label_components,
        f"node {node_type}, component {node_type}, component_size bigint",
    )


def _label_components(batch: NetworkBatch) -> tuple[np.ndarray, dict]:
    roots = find_component_roots(len(batch.names), batch.first, batch.second)
    return batch.network_of, {
        "node": batch.names,
        "component": batch.names.take(roots),
        "component_size": np.bincount(roots)[roots],
    }


def find_largest_components(batch: NetworkBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's component and each network's largest component.

    Components are identified by their smallest node index.
    """
    roots = find_component_roots(len(batch.names), batch.first, batch.second)
    sizes = np.bincount(roots, minlength=len(roots))
    return roots, np.lexsort((-sizes, batch.network_of))[batch.starts]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges ``src`` to ``dst``.

    Uses a vectorized union-find: link each root to its smallest neighbouring root and compress
    paths, until no edge connects two different trees.
    """
    roots = np.arange(n_nodes)
    while (is_cross_edge := src != dst).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
