import random

import pytest
from pairomics.operators.components import connected_components
from pairomics.operators.network import (
    degree_centrality,
    get_top_hubs,
    node_degree,
    build_undirected_edges,
)
from tests.brute_force import Graph
from tests.helpers import assert_same_rows, frame, collect_rows

EDGES_SCHEMA = "study_id bigint, node1 string, node2 string, score double"


def make_named_edges(pairs):
    return sorted({tuple(sorted((f"N{a}", f"N{b}"))) for a, b in pairs})


def path(n_nodes):
    return make_named_edges((i, i + 1) for i in range(n_nodes - 1))


def generate_random_graph(n_nodes, n_edges, seed):
    rng = random.Random(seed)
    return make_named_edges(
        (rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)
    )


def generate_connected_graph(n_nodes, n_extra_edges, seed):
    rng = random.Random(seed)
    spanning_tree = make_named_edges((i, rng.randrange(i)) for i in range(1, n_nodes))
    return sorted(
        {*spanning_tree, *generate_random_graph(n_nodes, n_extra_edges, seed)}
    )


def make_edges_df(spark, graphs):
    rows = [
        (study_id, *edge, 0.9)
        for study_id, edges in enumerate(graphs)
        for edge in edges
    ]
    return frame(spark, EDGES_SCHEMA, rows)


def compute_exact_diameters(graphs):
    return [
        (study_id, graph.diameter(graph.neighbors))
        for study_id, graph in enumerate(map(Graph, graphs))
    ]


def test_connected_components_match_brute_force(spark, either_route):
    star = make_named_edges((0, i) for i in range(60))
    graphs = [
        path(300),
        star,
        generate_random_graph(200, 130, 1),
        generate_random_graph(9, 6, 2),
        make_named_edges([(1, 1)]),
    ]
    expected = [
        (study_id, node, component_id, len(nodes))
        for study_id, edges in enumerate(graphs)
        for component_id, nodes in Graph(edges).components().items()
        for node in nodes
    ]
    assert_same_rows(
        collect_rows(connected_components(make_edges_df(spark, graphs))), expected
    )
