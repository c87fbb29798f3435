"""Incremental updates of persisted tables from revisions and new files.

Rerun a query with the same ``output_dir`` to update its table or resume an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from pairomics.jobs import reports
from pairomics.jobs.revisions import merge_revisions, refresh_significant_proteins
from pairomics.plans import inputs
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import read_table, stream_table
from pairomics.streaming import views


def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the intensities and merge revisions (updates, inserts and deletes) into them.

    Only the latest revision of each row applies, regardless of arrival order.
    """
    return merge_revisions(
        inputs.intensities(spark, data_dir),
        read_table(spark, data_dir, "intensity_revisions"),
        ResultFolder(spark, output_dir),
    )


def refresh_revised_studies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked significant proteins and recompute them only for revised studies."""
    return refresh_significant_proteins(
        inputs.intensities(spark, data_dir),
        read_table(spark, data_dir, "intensity_revisions"),
        ResultFolder(spark, output_dir),
    )


def stream_differential(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test incoming proteins and append the significant ones to the output table."""
    intensities = stream_table(spark, data_dir, "protein_intensities")
    return views.track_significant_proteins(
        intensities, ResultFolder(spark, output_dir)
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each study's daily counts of proteins, missing data and significant hits."""
    intensities = stream_table(spark, data_dir, "protein_intensities")
    return views.track_daily_counts(intensities, ResultFolder(spark, output_dir))


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test incoming revisions and record how they change each protein's significance call."""
    return views.track_revised_calls(
        stream_table(spark, data_dir, "intensity_revisions"),
        inputs.intensities(spark, data_dir),
        ResultFolder(spark, output_dir),
    )


def stream_edge_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming interaction reports into the edge table, handling late and duplicate data."""
    interactions = stream_table(spark, data_dir, "interactions")
    return views.track_edges(interactions, ResultFolder(spark, output_dir))


def stream_pathway_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally count each pathway's significant genes as a study's proteins arrive."""
    gene_sets = read_table(spark, data_dir, "gene_sets")
    return views.track_term_overlaps(
        stream_table(spark, data_dir, "protein_intensities"),
        reports.get_library_members(gene_sets, reports.PATHWAY_LIBRARY).drop("library"),
        ResultFolder(spark, output_dir),
        family=["organism"],
    )
