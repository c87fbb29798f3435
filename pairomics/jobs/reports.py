"""Result table builders shared by the full analysis and the standalone queries."""

from pyspark.sql import DataFrame

from pairomics.operators import enrichment
from pairomics.operators.genes import drop_ambiguous_symbols
from pairomics.operators.motif_enrichment import (
    heuristic_scores,
    motif_totals,
    sequence_cohorts,
)
from pairomics.operators.motifs import count_motifs_from_matches, pivot_motif_matches
from pairomics.operators.skew import skew_join
from pairomics.workspace import materialize

PATHWAY_LIBRARY = "pathway"
PROCESS_LIBRARY = "go_bp"
ONTOLOGY_LIBRARIES = (PROCESS_LIBRARY, "go_mf", "go_cc")

VOLCANO_COLUMNS = (
    "row_id",
    "study_id",
    "protein_id",
    "log2fc",
    "neg_log10_p",
    "category",
)
HUB_COLUMNS = ("study_id", "node", "rank", "degree", "centrality")
_TERM_STATISTICS = (
    "overlap_text",
    "observed",
    "term_size",
    "p_value",
    "p_adjusted",
    "odds_ratio",
)


def get_library_members(gene_sets: DataFrame, *libraries: str) -> DataFrame:
    """Return the cleaned gene set memberships of the given libraries."""
    return enrichment.clean_memberships(
        gene_sets.filter(gene_sets["library"].isin(*libraries))
    )


def explode_by_library(df: DataFrame) -> DataFrame:
    """Emit each row once for the pathway library and once for the biological-process library."""
    return df.selectExpr(
        "*", f"explode(array('{PATHWAY_LIBRARY}', '{PROCESS_LIBRARY}')) library"
    )


def build_library_queries(genes: DataFrame) -> DataFrame:
    """Build each library's query: all genes for pathways, only unambiguous ones for processes."""
    query_genes = explode_by_library(genes.select("study_id", "gene"))
    return query_genes.filter(f"library = '{PATHWAY_LIBRARY}' OR length(gene) > 1")


def compute_pathway_enrichment(query: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Compute and materialize the enrichment of every pathway that contains a query gene."""
    return materialize(
        enrichment.enrich(query, get_library_members(gene_sets, PATHWAY_LIBRARY))
    )


def compute_process_enrichment(genes: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Compute biological-process enrichment for unambiguous genes, listing overlapping genes."""
    members = get_library_members(gene_sets, PROCESS_LIBRARY)
    return enrichment.enrich(drop_ambiguous_symbols(genes), members, list_genes=True)


def build_pathway_table(
    terms: DataFrame, query: DataFrame, gene_sets: DataFrame
) -> DataFrame:
    """Return the top 20 tested pathways per study. Overlapping genes are listed only for these."""
    top_terms = enrichment.add_bubble_colors(enrichment.top_terms_by_p_value(terms))
    top_terms = enrichment.with_shared_genes(
        top_terms, query, get_library_members(gene_sets, PATHWAY_LIBRARY)
    )
    return top_terms.select(
        "study_id",
        "organism",
        "term",
        "rank",
        *_TERM_STATISTICS,
        "combined_score",
        "neg_log10_padj",
        "genes",
    )


def build_ontology_table(terms: DataFrame) -> DataFrame:
    """Build the result table of all tested ontology terms."""
    return enrichment.add_bubble_columns(terms, enrichment.P_FLOOR).select(
        "study_id",
        "organism",
        "term",
        *_TERM_STATISTICS,
        "neg_log10_padj",
        "significant",
        "genes",
    )


def compute_motif_scores(measured_genes: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute heuristic scores for the built-in motifs from each gene's ``matches``."""
    return heuristic_scores(
        motif_totals(
            sequence_cohorts(measured_genes, count_motifs_from_matches(matches))
        )
    )


def build_motif_score_table(scores: DataFrame) -> DataFrame:
    return scores.select(
        "study_id",
        "motif",
        "rank",
        "sig_count",
        "sig_proteins",
        "sig_density",
        "bg_count",
        "bg_proteins",
        "bg_density",
        "odds_ratio",
        "p_value",
        "neg_log10_p",
    )


def build_motif_count_table(genes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one wide row per study and significant gene, scanning shared genes only once."""
    query = drop_ambiguous_symbols(genes).select("study_id", "gene")
    return skew_join(query, pivot_motif_matches(matches), ["gene"])
