"""Materialized views over streams of intensities, revisions and interaction reports.

Late-arriving rows must always be included, so no view sets a watermark. State is one small row per
key, distributed across the shuffle partitions.
"""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.functions.numeric import double_columns, count_present
from pairomics.operators.calls import classify, count_hits, significant
from pairomics.operators.differential import differential_expression
from pairomics.operators.enrichment import term_sizes
from pairomics.operators.genes import gene_mentions
from pairomics.operators.network import filter_confident_reports
from pairomics.operators.revisions import get_latest_revisions
from pairomics.operators.skew import skew_join, salted_join
from pairomics.settings import DEFAULT_CUTOFFS, DEFAULT_DESIGN, Cutoffs, Design, Keys
from pairomics.sources.results import ResultFolder
from pairomics.streaming.changes import change_stream
from pairomics.streaming.deduplication import deduplicate_stream
from pairomics.streaming.sinks import append_available, upsert_available
from pairomics.workspace import materialize, temporary_tables


def track_significant_proteins(
    intensities: DataFrame,
    results: ResultFolder,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Test incoming proteins for differential expression and append hits to ``significant_proteins``."""
    hits = classify(
        significant(differential_expression(intensities, design), cutoffs), cutoffs
    )
    output = hits.select(
        "row_id", "study_id", "protein_id", "gene", "log2fc", "p_value", "category"
    )
    return append_available(output, results, "significant_proteins")


def track_daily_counts(
    intensities: DataFrame,
    results: ResultFolder,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert protein, missing-cell and hit counts per study and measurement date into ``daily_counts``."""
    key_columns = ["study_id", "quantified_on"]
    dated = add_columns(intensities, quantified_on="date(quantified_at)").dropna(
        subset="quantified_at"
    )
    missing_expr = (
        f"sum({len(design.samples)} - {count_present(double_columns(design.samples))})"
    )
    counts = count_hits(
        differential_expression(dated, design),
        cutoffs,
        key_columns,
        missing_cells=missing_expr,
    )
    return upsert_available(
        counts.drop("significant"), results, "daily_counts", key_columns
    )


def track_revised_calls(
    revisions: DataFrame,
    intensities: DataFrame,
    results: ResultFolder,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert the latest and original call for each revised row into ``revised_calls``.

    ``revisions`` is the stream, and ``intensities`` is the static table of original rows. The original
    calls are loaded once into the stream's keyed state, so a micro-batch processes only the rows it
    revises. If the table's files have changed since the last run, the changes are loaded the same way.
    """

    def compute_calls(df: DataFrame) -> DataFrame:
        return classify(differential_expression(df, design), cutoffs)

    snapshot = compute_calls(intensities).selectExpr("row_id", "category AS value")
    change_feed_path = results.location("original_calls")
    original_calls = change_stream(
        snapshot, ["row_id"], change_feed_path, recipe=repr((design, cutoffs))
    )
    original_calls = original_calls.selectExpr(
        "row_id", "struct(version, value) AS original"
    )
    revised_calls = compute_calls(revisions).selectExpr(
        "row_id",
        "revision_id",
        "revised_at",
        "study_id",
        "IF(withdrawn, NULL, log2fc) AS log2fc",
        "IF(withdrawn, NULL, p_value) AS p_value",
        "IF(withdrawn, 'Withdrawn', category) AS category",
    )
    all_calls = revised_calls.unionByName(original_calls, allowMissingColumns=True)
    latest_calls = get_latest_revisions(all_calls, original="max(original)").filter(
        "revision_id IS NOT NULL"
    )
    updates = add_columns(latest_calls, original_category="original.value").drop(
        "revised_at", "original"
    )
    return upsert_available(updates, results, "revised_calls", ["row_id"])


def track_edges(
    reports: DataFrame, results: ResultFolder, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Upsert each confident pair's latest score, distinct report count and first date into ``edges``."""
    key_columns = ["node1", "node2"]
    confident_reports = add_columns(
        filter_confident_reports(reports, cutoffs), reported_on="date(reported_at)"
    )
    edges = aggregate_by(
        deduplicate_stream(confident_reports.drop("reported_at"), ["interaction_id"]),
        key_columns,
        score="max_by(score, interaction_id)",
        interaction_id="max(interaction_id)",
        reports="count(*)",
        first_reported_on="min(reported_on)",
    )
    return upsert_available(edges, results, "edges", key_columns)


def track_term_overlaps(
    intensities: DataFrame,
    members: DataFrame,
    results: ResultFolder,
    family: Keys,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    num_salts: int = 16,
) -> DataFrame:
    """Upsert the count of distinct significant genes per study and term into ``term_overlaps``.

    ``members`` is the static table of cleaned memberships. Term sizes are computed once, not per
    micro-batch. Spark does not split skewed keys in streaming joins, so the join is salted to spread
    each gene's studies across ``num_salts`` tasks.
    """
    term_keys = [*family, "term"]
    hits = significant(differential_expression(intensities, design), cutoffs)
    genes = deduplicate_stream(
        gene_mentions(hits.select("study_id", "gene")), ["study_id", "gene"]
    )
    with temporary_tables(results.spark):
        members_with_sizes = materialize(
            skew_join(members.distinct(), term_sizes(members, family), term_keys)
        )
        overlaps = aggregate_by(
            salted_join(genes, members_with_sizes, ["gene"], "study_id", num_salts),
            ["study_id", *term_keys],
            observed="count(*)",
            term_size="max(term_size)",
        )
        return upsert_available(
            overlaps, results, "term_overlaps", ["study_id", *term_keys]
        )
