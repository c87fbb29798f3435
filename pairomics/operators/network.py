"""Building a deduplicated graph from interaction reports and extracting per-study networks.

*Edges* have ``node1 <= node2`` and a ``score``, with one row per pair; self-loops are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    add_columns,
    literal,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.numeric import INFINITY
from pairomics.functions.text import normalize_symbol
from pairomics.operators.ranking import top_k
from pairomics.operators.skew import skew_join
from pairomics.settings import DEFAULT_CUTOFFS, STUDY_KEYS, Cutoffs, Keys

LABEL_LENGTH = 10
COLOR_LIMIT = 3
"""The absolute log2 fold change at either end of a network plot's colour scale."""


def filter_confident_reports(
    reports: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Keep reports with two non-blank endpoints and a finite score that meets the cutoff.

    Endpoints are normalised and ordered so that ``node1 <= node2``.
    """
    confident = reports.filter(
        f"score >= {literal(cutoffs.interaction_score)} AND score < {INFINITY}"
    )
    normalized = confident.selectExpr(
        "*", f"{normalize_symbol('node1')} AS _a", f"{normalize_symbol('node2')} AS _b"
    )
    valid_reports = filter_without_pushdown(normalized, "_a != '' AND _b != ''")
    ordered_endpoints = {
        "node1": F.expr("least(_a, _b)"),
        "node2": F.expr("greatest(_a, _b)"),
    }
    return valid_reports.withColumns(ordered_endpoints).drop("_a", "_b")


def build_undirected_edges(
    reports: DataFrame,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    by: Keys = (),
    latest: str = "interaction_id",
) -> DataFrame:
    """Deduplicate confident reports into one edge per node pair.

    The score comes from the report with the greatest ``latest`` value.
    """
    confident = filter_confident_reports(reports, cutoffs)
    return aggregate_by(
        confident, [*by, "node1", "node2"], score=f"max_by(score, {latest})"
    )


def extract_subnetworks(
    edges: DataFrame,
    genes: DataFrame,
    by: Keys = STUDY_KEYS,
    node_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the edges of the subgraph induced by each list of distinct ``genes``.

    Gene columns in ``node_cols`` are appended for both endpoints, as ``node1_*`` and ``node2_*``.
    """
    near = genes.selectExpr(
        *by, "gene AS near", *(f"{name} AS near_{name}" for name in node_cols)
    )
    far = genes.selectExpr(
        *by, "gene AS far", *(f"{name} AS far_{name}" for name in node_cols)
    )
    induced_edges = skew_join(
        skew_join(_orient_edges_by_frequency(edges, genes), near, ["near"]),
        far,
        [*by, "far"],
    )
    node_attributes = [
        f"IF(near {op} far, near_{name}, far_{name}) AS {endpoint}_{name}"
        for name in node_cols
        for endpoint, op in (("node1", "<="), ("node2", ">"))
    ]
    endpoints = ("least(near, far) AS node1", "greatest(near, far) AS node2")
    return induced_edges.selectExpr(*by, *endpoints, "score", *node_attributes)


def _orient_edges_by_frequency(edges: DataFrame, genes: DataFrame) -> DataFrame:
    """Orient each edge so that the join key ``near`` is the endpoint found in fewer gene lists.

    Joining on a hub first would fan out all its edges to every list that contains it. Edges with
    an endpoint that is not in any list are dropped.
    """
    gene_counts = aggregate_by(genes, ["gene"], lists="count(*)")
    for side in ("1", "2"):
        edges = skew_join(
            edges, gene_counts.toDF(f"node{side}", f"lists{side}"), [f"node{side}"]
        )
    should_swap = "lists1 > lists2"
    return edges.selectExpr(
        f"IF({should_swap}, node2, node1) AS near",
        f"IF({should_swap}, node1, node2) AS far",
        "score",
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, as ``node`` and ``neighbor``."""
    endpoints = edges.selectExpr("*", "explode(array(node1, node2)) AS node")
    return add_columns(endpoints, neighbor="IF(node = node1, node2, node1)").drop(
        "node1", "node2"
    )


def node_degree(edges: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Compute the ``degree`` of each ``node``. A self-loop counts twice."""
    endpoints = edges.selectExpr(*by, "explode(array(node1, node2)) AS node")
    return aggregate_by(endpoints, [*by, "node"], degree="count(*)")


def degree_centrality(degrees: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Append ``centrality``: degree divided by the number of other nodes (1 if there are none)."""
    # Referencing degree gives both sides of the join the same shuffle, which Spark then reuses.
    joined = skew_join(
        degrees, aggregate_by(degrees, by, others="count_if(degree > 0) - 1"), by
    )
    return add_columns(joined, centrality="IF(others = 0, 1d, degree / others)").drop(
        "others"
    )


def get_top_hubs(degrees: DataFrame, by: Keys = STUDY_KEYS, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-degree nodes of each network, with their ``rank``."""
    return top_k(degrees, by, [F.desc("degree"), "node"], k)


def color_nodes(edges: DataFrame, genes: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Return each ``node`` with its ``short_label``, ``log2fc`` and unclipped ``color_value``.

    The fold change is the node's ``min_log2fc`` in ``genes``, defaulting to 0 if missing.
    """
    nodes = node_degree(edges, by).drop("degree")
    fold_changes = genes.selectExpr(*by, "gene AS node", "min_log2fc")
    return add_columns(
        nodes.join(fold_changes, [*by, "node"], "left"),
        short_label=f"left(node, {LABEL_LENGTH})",
        log2fc="coalesce(min_log2fc, 0d)",
        color_value=f"(log2fc + {COLOR_LIMIT}) / {2 * COLOR_LIMIT}",
    ).drop("min_log2fc")
