"""Queries for sequence motif scanning and motif enrichment in significant proteins."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.jobs import reports
from pairomics.operators import motif_enrichment, motifs
from pairomics.operators.fdr import bh_adjust, bh_adjust_small_families
from pairomics.operators.skew import skew_join
from pairomics.plans import inputs
from pairomics.sources.fasta import parse_fasta
from pairomics.sources.results import ResultFolder
from pairomics.sources.scanner import parse_scanner_reports
from pairomics.sources.tables import read_table
from pairomics.workspace import materialize

_MATCH_COLUMNS = ("hits", "density", "positions")
_FISHER_COLUMNS = (
    "study_id",
    "motif",
    "motif_role",
    "sig_carriers",
    "sig_proteins",
    "bg_carriers",
    "bg_proteins",
    "p_value",
    "p_adjusted",
)


def motif_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the built-in and curated motifs."""
    return motifs.motif_catalog(read_table(spark, data_dir, "motif_library"))


def motif_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate every built-in motif in every sequence.

    Matches are case-sensitive and do not overlap. Positions are zero-based, and density is matches
    per thousand residues.
    """
    matches = motifs.scan_motifs(_read_sequences(spark, data_dir))
    return matches.select("seq_id", "motif", "gene", "sequence_length", *_MATCH_COLUMNS)


def library_motif_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the curated motifs in every sequence that contains them.

    Motifs with a missing or malformed regular expression are skipped.
    """
    library = read_table(spark, data_dir, "motif_library")
    matches = motifs.scan_library(_read_sequences(spark, data_dir), library)
    return matches.select("seq_id", "motif", "gene", "motif_role", *_MATCH_COLUMNS)


def fasta_motif_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the built-in motifs in user-supplied FASTA records."""
    records = parse_fasta(read_table(spark, data_dir, "fasta_lines"))
    sequences = records.selectExpr(
        "struct(file_id, line_no) AS seq_id", "gene", "residues"
    )
    matches = motifs.scan_motifs(sequences, misses=False)
    return matches.select("seq_id.*", "motif", "gene", *_MATCH_COLUMNS)


def protein_motif_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a wide-format table of built-in motif matches per significant gene."""
    genes = materialize(inputs.load_query_genes(spark, data_dir))
    latest_sequences = motifs.get_latest_sequences(
        _read_sequences(spark, data_dir), genes
    )
    motif_counts = materialize(
        reports.build_motif_count_table(genes, motifs.match_motifs(latest_sequences))
    )
    ResultFolder(spark, output_dir).write_csv(protein_motif_counts=motif_counts)
    return motif_counts


def sequence_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each study's genes as foreground or background and join their latest sequences."""
    cohort_expr = "IF(significant, 'foreground', 'background') AS cohort"
    return _load_sequence_cohorts(spark, data_dir).selectExpr(
        "study_id", "gene", cohort_expr, "seq_id", "sequence_length"
    )


def motif_enrichment_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank built-in motifs by a heuristic score (not a statistical test) and write them in order."""
    scores = materialize(
        reports.build_motif_score_table(_compute_motif_scores(spark, data_dir))
    )
    sorted_scores = scores.orderBy("study_id", "rank")
    ResultFolder(spark, output_dir).write_csv(motif_enrichment_scores=sorted_scores)
    return scores


def top_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's motifs with a heuristic odds ratio above 1 for a bubble plot."""
    enriched = motif_enrichment.top_motifs(_compute_motif_scores(spark, data_dir))
    return enriched.select(
        "study_id", "motif", "rank", "sig_count", "odds_ratio", "neg_log10_p"
    )


def best_motif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's motif with the lowest heuristic score, i.e. its most depleted motif."""
    top_ranked = _compute_motif_scores(spark, data_dir).filter("rank = 1")
    return top_ranked.select("study_id", "motif", "regex", "motif_role", "p_value")


def motif_fisher_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Fisher's exact test for enrichment of each built-in motif among significant genes."""
    carrier_flags = motifs.mark_carriers(_load_latest_sequences(spark, data_dir))
    cohorts = motif_enrichment.sequence_cohorts(
        inputs.load_measured_genes(spark, data_dir), carrier_flags
    )
    test_results = motif_enrichment.fisher_test(motif_enrichment.motif_totals(cohorts))
    return bh_adjust_small_families(test_results).select(*_FISHER_COLUMNS)


def scanner_motif_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Fisher's exact test on carrier counts for motifs reported by an external scanner."""
    hits = parse_scanner_reports(read_table(spark, data_dir, "scanner_lines"))
    return _run_carrier_test(spark, data_dir, hits)


def library_motif_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Fisher's exact test on curated motif carrier counts from each gene's latest sequence."""
    library = read_table(spark, data_dir, "motif_library")
    carriers = motifs.find_library_carriers(
        _load_latest_sequences(spark, data_dir), library
    )
    return _run_carrier_test(spark, data_dir, carriers)


def motif_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes and edges of each study's network that involve each built-in motif."""
    edges = materialize(inputs.networks(spark, data_dir))
    nodes = edges.selectExpr("explode(array(node1, node2)) AS gene")
    carrier_flags = motifs.mark_carriers(
        motifs.get_latest_sequences(_read_sequences(spark, data_dir), nodes)
    )
    return motif_enrichment.motif_interactions(edges, carrier_flags).select(
        "study_id", "motif", "motif_role", "carriers", "edges_one", "edges_both"
    )


def _read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_sequences")


def _load_latest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return motifs.get_latest_sequences(_read_sequences(spark, data_dir))


def _load_sequence_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    measured_genes = inputs.load_measured_genes(spark, data_dir)
    return motif_enrichment.sequence_cohorts(
        measured_genes, _load_latest_sequences(spark, data_dir)
    )


def _run_carrier_test(spark: SparkSession, data_dir: str, hits: DataFrame) -> DataFrame:
    totals = materialize(
        motif_enrichment.carrier_totals(_load_sequence_cohorts(spark, data_dir), hits)
    )
    roles = read_table(spark, data_dir, "motif_library").select("motif", "motif_role")
    adjusted = bh_adjust(motif_enrichment.fisher_test(totals))
    return skew_join(adjusted, roles, ["motif"], "left").select(*_FISHER_COLUMNS)


def _compute_motif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = motifs.match_motifs(_load_latest_sequences(spark, data_dir))
    return reports.compute_motif_scores(
        inputs.load_measured_genes(spark, data_dir), matches
    )
