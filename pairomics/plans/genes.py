"""Gene-level queries derived from the protein rows."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.operators import genes
from pairomics.operators.meta_analysis import pool_effects, study_effects
from pairomics.operators.similarity import similar_studies
from pairomics.plans import inputs


def explode_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each protein's gene field into one row per cleaned symbol."""
    symbols = genes.explode_genes(inputs.intensities(spark, data_dir))
    return symbols.select("row_id", "piece_no", "study_id", "symbol")


def significant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genes in each study's hits for downstream analysis."""
    return genes.significant_genes(inputs.hits(spark, data_dir))


def background_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's measured genes that are not significant."""
    return genes.background_genes(inputs.load_measured_genes(spark, data_dir))


def leading_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's 30 most upregulated genes for follow-up."""
    return genes.leading_genes(inputs.hits(spark, data_dir))


def recurrent_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies where each gene is upregulated and those where it is downregulated."""
    return genes.recurrent_genes(inputs.tested(spark, data_dir))


def study_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate fold changes for each pair of studies that share more than ten genes.

    A gene's fold change in a study is the mean over all of its rows, regardless of significance.
    """
    return similar_studies(inputs.tested(spark, data_dir))


def gene_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each gene's fold change across studies using inverse-variance weighting.

    Between-study variance (``tau2``) increases the standard error, and p-values are adjusted across
    all genes. A gene requires at least two studies whose paired differences have nonzero variance.
    """
    return pool_effects(study_effects(inputs.intensities(spark, data_dir)))
