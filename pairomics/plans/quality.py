"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.text import normalize_symbol
from pairomics.operators import genes, quality
from pairomics.operators.motifs import filter_valid_sequences
from pairomics.operators.network import filter_confident_reports
from pairomics.plans import inputs
from pairomics.sources.expression import read_expression, require_rows
from pairomics.sources.tables import read_table, table_path


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every study for enough usable fold changes, sufficient variance and valid p-values.

    A study passes with over 10 ratio fold changes, a standard deviation among them above 0.05, and
    a positive unpaired p-value for every protein. Failing studies are reported without raising.
    """
    intensities = read_expression(spark, table_path(data_dir, "protein_intensities"))
    require_rows(intensities)
    return quality.quality_checks(intensities)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing intensities of each study's replicates."""
    return quality.missing_counts(inputs.intensities(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every sample's quartiles, which should agree within a normalised study."""
    return quality.intensity_quartiles(inputs.intensities(spark, data_dir))


def annotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's gene symbols found in the annotation tables, to detect naming mismatches."""
    reports = filter_confident_reports(read_table(spark, data_dir, "interactions"))
    return genes.annotation_coverage(
        inputs.intensities(spark, data_dir),
        with_term=read_table(spark, data_dir, "gene_sets").selectExpr(
            f"{normalize_symbol('gene')} AS gene"
        ),
        with_edge=reports.selectExpr("explode(array(node1, node2)) AS gene"),
        with_sequence=filter_valid_sequences(
            read_table(spark, data_dir, "protein_sequences")
        ),
    )
