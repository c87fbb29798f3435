"""Queries for pathway and ontology term enrichment of significant genes."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import add_columns, filter_without_pushdown
from pairomics.jobs import reports
from pairomics.jobs.reports import ONTOLOGY_LIBRARIES, PATHWAY_LIBRARY, PROCESS_LIBRARY
from pairomics.jobs.uploads import call_lines
from pairomics.operators import enrichment
from pairomics.operators.components import connected_components
from pairomics.operators.genes import get_distinct_genes, drop_ambiguous_symbols
from pairomics.operators.ranked_enrichment import (
    ranked_enrichment,
    get_largest_fold_changes,
)
from pairomics.operators.term_groups import group_terms
from pairomics.plans import inputs
from pairomics.sources.gmt import parse_gmt
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import read_table
from pairomics.sources.uploads import validate_uploads
from pairomics.workspace import materialize

_TERM_COLUMNS = ("organism", "term")
_OVERLAP_COLUMNS = ("observed", "term_size")
_P_VALUE_COLUMNS = ("p_value", "p_adjusted")


def annotate_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each study's significant genes with their pathways and ontology terms."""
    members = enrichment.clean_memberships(_gene_sets(spark, data_dir))
    annotated = enrichment.annotate_genes(
        get_distinct_genes(inputs.hits(spark, data_dir)), members
    )
    return annotated.select("study_id", "gene", "library", *_TERM_COLUMNS)


def pathway_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each study's 20 most over-represented pathways, and write them with the query sizes.

    The hypergeometric test uses each organism's own genes as the background, and p-values are
    adjusted separately for each organism.
    """
    query_genes = materialize(inputs.load_query_genes(spark, data_dir))
    terms = reports.compute_pathway_enrichment(query_genes, _gene_sets(spark, data_dir))
    pathways = materialize(
        reports.build_pathway_table(terms, query_genes, _gene_sets(spark, data_dir))
    )
    summary = enrichment.summarize_enrichment(
        inputs.load_study_ids(spark, data_dir), query_genes, terms
    )
    ResultFolder(spark, output_dir).write_csv(
        pathway_enrichment=pathways, pathway_summary=summary
    )
    return pathways


def go_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run GO biological process enrichment per study, and write the results and summary counts.

    A term is tested if it shares a gene with the study's hits, and is significant if its adjusted
    p-value is below 0.05.
    """
    query_genes = materialize(
        drop_ambiguous_symbols(inputs.load_query_genes(spark, data_dir))
    )
    terms = reports.compute_process_enrichment(query_genes, _gene_sets(spark, data_dir))
    terms = materialize(reports.build_ontology_table(terms))
    summary = enrichment.summarize_enrichment(
        inputs.load_study_ids(spark, data_dir), query_genes, terms
    )
    ResultFolder(spark, output_dir).write_csv(go_enrichment=terms, go_summary=summary)
    return terms


def top_go_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top 20 biological processes by adjusted p-value for a bubble plot."""
    query_genes = drop_ambiguous_symbols(inputs.load_query_genes(spark, data_dir))
    top_terms = enrichment.top_terms_by_adjusted_p(
        _run_enrichment(spark, data_dir, query_genes, PROCESS_LIBRARY)
    )
    return enrichment.add_bubble_columns(top_terms, enrichment.P_FLOOR).select(
        "study_id",
        *_TERM_COLUMNS,
        "rank",
        *_OVERLAP_COLUMNS,
        "p_adjusted",
        "neg_log10_padj"
    )


def go_branch_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's significant processes, molecular functions and cellular components."""
    query_genes = drop_ambiguous_symbols(inputs.load_query_genes(spark, data_dir))
    enriched = _run_enrichment(
        spark, data_dir, query_genes, *ONTOLOGY_LIBRARIES
    ).filter("significant")
    return enriched.select(
        "study_id",
        "library",
        *_TERM_COLUMNS,
        *_OVERLAP_COLUMNS,
        *_P_VALUE_COLUMNS,
        "odds_ratio"
    )


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's query genes and its tested and significant pathways and processes."""
    query_genes = reports.build_library_queries(
        materialize(inputs.load_query_genes(spark, data_dir))
    )
    terms = _run_enrichment(
        spark, data_dir, query_genes, PATHWAY_LIBRARY, PROCESS_LIBRARY
    )
    study_libraries = reports.explode_by_library(inputs.load_study_ids(spark, data_dir))
    return enrichment.summarize_enrichment(study_libraries, query_genes, terms)


def measured_universe_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pathways with each study's measured genes as the universe to correct detection bias."""
    measured_genes = inputs.load_measured_genes(spark, data_dir)
    return enrichment.enrich_within_measured(
        measured_genes, _load_pathway_members(spark, data_dir)
    ).select(
        "study_id",
        *_TERM_COLUMNS,
        "universe_size",
        "query_size",
        "term_size",
        "observed",
        *_P_VALUE_COLUMNS
    )


def directional_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pathway enrichment separately on each study's upregulated and downregulated genes."""
    by = ["study_id", "direction"]
    hits = add_columns(
        inputs.hits(spark, data_dir), direction="IF(log2fc > 0, 'up', 'down')"
    )
    terms = enrichment.enrich(
        get_distinct_genes(hits, by), _load_pathway_members(spark, data_dir), by
    )
    return terms.select(*by, *_TERM_COLUMNS, *_OVERLAP_COLUMNS, *_P_VALUE_COLUMNS)


def custom_library_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each study's significant genes against user-supplied GMT gene set libraries."""
    members = parse_gmt(read_table(spark, data_dir, "gmt_lines"))
    query_genes = inputs.load_query_genes(spark, data_dir)
    terms = enrichment.enrich(query_genes, members, family=["library"], list_genes=True)
    return terms.select(
        "study_id", "library", "term", *_OVERLAP_COLUMNS, *_P_VALUE_COLUMNS, "genes"
    )


def upload_pathway_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most over-represented pathways per upload, using that upload's cutoffs."""
    by = ["upload_id"]
    lines = read_table(spark, data_dir, "upload_lines")
    validated = materialize(
        validate_uploads(read_table(spark, data_dir, "uploads"), lines)
    )
    query_genes = get_distinct_genes(
        filter_without_pushdown(call_lines(validated, lines), "significant"), by
    )
    terms = enrichment.enrich(query_genes, _load_pathway_members(spark, data_dir), by)
    return enrichment.top_terms_by_p_value(terms, by).select(
        *by, *_TERM_COLUMNS, "rank", *_OVERLAP_COLUMNS, *_P_VALUE_COLUMNS
    )


def component_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most over-represented pathway per connected component of each study's network."""
    by = ["study_id", "component", "component_size"]
    components = connected_components(materialize(inputs.networks(spark, data_dir)))
    query_genes = components.withColumnRenamed("node", "gene")
    terms = enrichment.enrich(query_genes, _load_pathway_members(spark, data_dir), by)
    return enrichment.top_terms_by_p_value(terms, by, k=1).select(
        *by, *_TERM_COLUMNS, *_OVERLAP_COLUMNS, "p_value"
    )


def recurrent_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies in which each pathway was tested and those in which it was enriched."""
    query_genes = materialize(inputs.load_query_genes(spark, data_dir))
    terms = _run_enrichment(spark, data_dir, query_genes, PATHWAY_LIBRARY)
    return enrichment.recurrent_terms(
        terms, query_genes, _load_pathway_members(spark, data_dir)
    ).drop("library")


def go_term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each study's significant biological processes by gene overlap.

    Two terms are linked if the Jaccard similarity of their hits is at least 0.5. Each connected
    component is a group, represented by its most significant term.
    """
    query_genes = inputs.load_query_genes(spark, data_dir)
    terms = reports.compute_process_enrichment(query_genes, _gene_sets(spark, data_dir))
    grouped_terms = group_terms(
        materialize(terms.filter("significant")), ["study_id", "organism"]
    )
    return grouped_terms.select(
        "study_id",
        *_TERM_COLUMNS,
        "p_adjusted",
        "lead_term",
        "group_terms",
        "group_genes"
    )


def ranked_pathway_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GSEA-style pathway enrichment scores from each study's genes ranked by fold change.

    No cutoff is applied. The leading edge lists the genes that drive the score, and the p-value
    is estimated from 1,000 random gene sets of the same size.
    """
    fold_changes = get_largest_fold_changes(inputs.tested(spark, data_dir))
    return ranked_enrichment(
        fold_changes,
        _load_pathway_members(spark, data_dir).drop("library"),
        ["organism"],
    )


def _gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gene_sets")


def _load_pathway_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_library_members(_gene_sets(spark, data_dir), PATHWAY_LIBRARY)


def _run_enrichment(
    spark: SparkSession, data_dir: str, query: DataFrame, *libraries: str
) -> DataFrame:
    members = reports.get_library_members(_gene_sets(spark, data_dir), *libraries)
    return enrichment.enrich(query, members)
