"""Analysis steps downstream of hit calling, independent of the design and significance criteria."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.jobs import reports
from pairomics.operators import network
from pairomics.operators.calls import rank_significant
from pairomics.operators.expansion import expand_networks
from pairomics.operators.genes import (
    flag_genes,
    significant_genes,
    drop_ambiguous_symbols,
)
from pairomics.operators.motifs import match_motifs, get_latest_sequences
from pairomics.operators.topology import network_stats, spell_out_disconnected
from pairomics.session import cached, run_concurrently
from pairomics.settings import STUDY_KEYS, Cutoffs
from pairomics.sources.annotations import Annotations
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize

AnalysisStep = Callable[[], DataFrame | None]
"""Writes result tables and optionally returns summary columns for the studies they contain."""

# Summary columns that stay null for a study with no matching rows. All others are counts.
_OPTIONAL_COLUMNS = {
    "diameter",
    "mean_color",
    "pc1_percent",
    "sample_order",
    "top_hub",
    "top_motif",
    "top_pathway",
}


def mark_run_incomplete(results: ResultFolder) -> None:
    """Truncate any existing ``summary`` table, so that it has rows only after a complete run."""
    if results.holds("summary"):
        results.write_csv(summary=results.spark.range(0).toDF("study_id"))


def run_analysis_steps(
    results: ResultFolder, steps: Sequence[AnalysisStep]
) -> DataFrame:
    """Run the steps concurrently, and left-join their summaries to the first on ``study_id``."""
    summaries = [df for df in run_concurrently(results.spark, *steps) if df is not None]
    merged = reduce(lambda left, right: left.join(right, "study_id", "left"), summaries)
    return merged.fillna(
        0, [name for name in merged.columns[1:] if name not in _OPTIONAL_COLUMNS]
    )


class Interpretation:
    """Materializes shared inputs once. Every public method is an :data:`AnalysisStep`.

    ``run_tests`` returns all tested proteins, as a DataFrame that is cheap to read repeatedly, and
    ``call_hits`` filters it to the significant ones.
    """

    def __init__(
        self,
        run_tests: Callable[[], DataFrame],
        call_hits: Callable[[DataFrame], DataFrame],
        annotations: Annotations,
        results: ResultFolder,
        cutoffs: Cutoffs,
    ) -> None:
        def find_significant_genes() -> tuple[DataFrame, DataFrame, DataFrame]:
            tested = run_tests()
            hits = materialize(call_hits(tested))
            return tested, hits, materialize(significant_genes(hits))

        self._gene_sets = annotations.gene_sets
        self._results = results
        (self.tested, self.hits, self._genes), self._graph, self._matched = (
            run_concurrently(
                results.spark,
                find_significant_genes,
                lambda: materialize(
                    network.build_undirected_edges(annotations.interactions, cutoffs)
                ),
                lambda: materialize(
                    match_motifs(get_latest_sequences(annotations.sequences))
                ),
            )
        )

    def proteins(self) -> DataFrame:
        with cached(rank_significant(self.hits).orderBy("study_id", "rank")) as ranked:
            self._results.write_csv(
                differential_expression=self.tested,
                significant_proteins=ranked,
                volcano_proteins=ranked,
            )
        hit_counts = aggregate_by(self.hits, STUDY_KEYS, significant="count(*)")
        return aggregate_by(self.tested, STUDY_KEYS, proteins="count(*)").join(
            hit_counts, "study_id", "left"
        )

    def pathways(self) -> DataFrame:
        terms = reports.compute_pathway_enrichment(self._genes, self._gene_sets)
        top_terms = materialize(
            reports.build_pathway_table(terms, self._genes, self._gene_sets)
        )
        self._results.write_csv(pathway_enrichment=top_terms)
        return aggregate_by(
            top_terms, STUDY_KEYS, pathways="count(*)", top_pathway="min_by(term, rank)"
        )

    def processes(self) -> DataFrame:
        terms = reports.compute_process_enrichment(self._genes, self._gene_sets)
        table = materialize(reports.build_ontology_table(terms))
        self._results.write_csv(go_enrichment=table)
        return aggregate_by(
            table,
            STUDY_KEYS,
            go_terms="count(*)",
            significant_go_terms="count_if(significant)",
        )

    def networks(self, with_hubs: bool = False) -> DataFrame:
        edges = materialize(
            network.extract_subnetworks(
                self._graph, drop_ambiguous_symbols(self._genes)
            )
        )
        stats = network_stats(self.tested.select("study_id").distinct(), edges)
        stats = materialize(stats.drop("mean_score"))
        tables = {
            "interaction_network": edges,
            "network_stats": spell_out_disconnected(stats),
        }
        summary = stats.select("study_id", "nodes", "edges", "diameter")
        if with_hubs:
            hubs = materialize(
                network.get_top_hubs(
                    network.degree_centrality(network.node_degree(edges))
                )
            )
            tables["hub_proteins"] = hubs.select(*reports.HUB_COLUMNS).orderBy(
                "study_id", "rank"
            )
            top_hub = hubs.filter("rank = 1").selectExpr("study_id", "node AS top_hub")
            summary = summary.join(top_hub, "study_id", "left")
        self._results.write_csv(**tables)
        return summary

    def wide_networks(self) -> DataFrame:
        edges = materialize(
            expand_networks(self._graph, drop_ambiguous_symbols(self._genes))
        )
        nodes = materialize(network.color_nodes(edges, self._genes))
        self._results.write_csv(expanded_network=edges, network_node_colors=nodes)
        node_stats = aggregate_by(
            nodes, STUDY_KEYS, wide_nodes="count(*)", mean_color="avg(color_value)"
        )
        return node_stats.join(
            aggregate_by(edges, STUDY_KEYS, wide_edges="count(*)"), "study_id"
        )

    def motifs(self) -> DataFrame:
        all_scores = reports.compute_motif_scores(
            flag_genes(self.tested, self._genes), self._matched
        )
        scores, counts = run_concurrently(
            self._results.spark,
            lambda: materialize(reports.build_motif_score_table(all_scores)),
            lambda: materialize(
                reports.build_motif_count_table(self._genes, self._matched)
            ),
        )
        self._results.write_csv(
            motif_enrichment_scores=scores.orderBy("study_id", "rank"),
            protein_motif_counts=counts,
        )
        top_motif = scores.filter("rank = 1").selectExpr(
            "study_id", "motif AS top_motif"
        )
        return aggregate_by(counts, STUDY_KEYS, motif_genes="count(*)").join(
            top_motif, "study_id", "full"
        )
