"""Input and intermediate DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.operators.calls import significant
from pairomics.operators.differential import differential_expression
from pairomics.operators.genes import (
    get_distinct_genes,
    measured_genes,
    drop_ambiguous_symbols,
)
from pairomics.operators.network import extract_subnetworks, build_undirected_edges
from pairomics.settings import DEFAULT_DESIGN
from pairomics.sources.expression import coerce_numeric
from pairomics.sources.tables import read_table


def intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protein_intensities")


def load_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return intensities(spark, data_dir).select("study_id").distinct()


def tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all proteins with their fold changes and paired t-test results."""
    return differential_expression(intensities(spark, data_dir))


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant proteins."""
    return significant(tested(spark, data_dir))


def load_hits_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant proteins with NaN and infinite intensities converted to null."""
    return coerce_numeric(hits(spark, data_dir), DEFAULT_DESIGN.samples)


def load_query_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's distinct significant genes."""
    return get_distinct_genes(hits(spark, data_dir))


def load_measured_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's distinct genes with a significance flag."""
    return measured_genes(tested(spark, data_dir))


def load_interactome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full graph of interactions that meet the confidence threshold."""
    return build_undirected_edges(read_table(spark, data_dir, "interactions"))


def networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between each study's significant genes."""
    return extract_subnetworks(
        load_interactome(spark, data_dir),
        drop_ambiguous_symbols(load_query_genes(spark, data_dir)),
    )
