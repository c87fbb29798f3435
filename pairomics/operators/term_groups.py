"""Group redundant enriched terms by gene overlap."""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns, literal, aggregate_by
from pairomics.functions.numeric import p_value_sort_key, round_for_comparison
from pairomics.operators.components import connected_components
from pairomics.operators.skew import skew_join
from pairomics.settings import Keys
from pairomics.workspace import materialize


def group_terms(terms: DataFrame, by: Keys, min_similarity: float = 0.5) -> DataFrame:
    """Add each term's ``lead_term`` and its group's ``group_terms`` and ``group_genes`` counts.

    Two terms are linked if the Jaccard similarity of their ``genes`` is at least
    ``min_similarity``. Each connected component is a group, and its lead term is the one with the
    lowest p-value. ``terms`` is read several times.
    """
    # Deduplicate identical gene sets into one node before the similarity search.
    nodes = materialize(aggregate_by(terms, [*by, "genes"], node="min(term)"))
    members = nodes.selectExpr(*by, "node", "explode(split(genes, ';')) AS gene")
    self_loops = nodes.selectExpr(*by, "node AS node1", "node AS node2")
    edges = materialize(
        self_loops.union(_find_similar_sets(members, by, min_similarity))
    )
    components = materialize(
        connected_components(edges, by).select(*by, "node", "component")
    )

    group_keys = [*by, "component"]
    grouped_terms = skew_join(
        skew_join(terms, nodes, [*by, "genes"]), components, [*by, "node"]
    )
    lead_term_expr = f"min_by(term, struct({p_value_sort_key('p_value')}, term))"
    lead_terms = aggregate_by(
        grouped_terms, group_keys, lead_term=lead_term_expr, group_terms="count(*)"
    )
    component_genes = skew_join(members, components, [*by, "node"])
    gene_counts = aggregate_by(
        component_genes, group_keys, group_genes="count(DISTINCT gene)"
    )
    return skew_join(
        grouped_terms, lead_terms.join(gene_counts, group_keys), group_keys
    ).drop("component")


def _find_similar_sets(
    members: DataFrame, by: Keys, min_similarity: float
) -> DataFrame:
    """Find pairs of Jaccard-similar sets using prefix filtering (Chaudhuri et al., 2006).

    Genes are sorted by ascending frequency, and similar sets must share a gene in their prefixes.
    Very common genes sort last, so they generate almost no candidate pairs.
    """
    threshold = literal(float(min_similarity))
    with_frequency = skew_join(
        members, aggregate_by(members, [*by, "gene"], sets="count(*)"), [*by, "gene"]
    )
    genes_by_frequency = "sort_array(collect_list(struct(sets, gene))).gene"
    gene_sets = materialize(
        aggregate_by(with_frequency, [*by, "node"], genes=genes_by_frequency)
    )

    def explode_prefix(min_overlap: str, side: int) -> DataFrame:
        prefix_length = f"size(genes) - int(ceil({round_for_comparison(f'{min_overlap} * size(genes)')})) + 1"
        return gene_sets.selectExpr(
            *by,
            f"struct(size(genes), node) set{side}",
            f"explode(slice(genes, 1, {prefix_length})) gene",
        )

    # The smaller set of a similar pair needs a higher overlap fraction, so its prefix can be shorter.
    candidates = skew_join(
        explode_prefix(f"2 * {threshold} / (1 + {threshold})", 1),
        explode_prefix(threshold, 2),
        [*by, "gene"],
    )
    pairs = candidates.filter("set1 < set2").selectExpr(
        *by, "set1.node AS node1", "set2.node AS node2"
    )
    pairs = pairs.distinct()
    for side in (1, 2):
        pairs = skew_join(
            pairs,
            gene_sets.toDF(*by, f"node{side}", f"genes{side}"),
            [*by, f"node{side}"],
        )
    jaccard = round_for_comparison(
        "size(array_intersect(genes1, genes2)) / size(array_union(genes1, genes2))"
    )
    return (
        add_columns(pairs, shared=jaccard)
        .filter(f"shared >= {threshold}")
        .select(*by, "node1", "node2")
    )
