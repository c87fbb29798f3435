"""Queries for sample and protein expression patterns: distances, clustering and PCA."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.operators import heatmap, pca, profiles
from pairomics.operators.calls import get_top_hits
from pairomics.operators.clusters import cluster_profiles
from pairomics.operators.dendrogram import build_full_dendrogram
from pairomics.operators.neighbors import find_nearest_profiles
from pairomics.plans import inputs
from pairomics.settings import DEFAULT_DESIGN
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize


def sample_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the intensities into one labeled row per protein and sample."""
    long_df = profiles.sample_matrix(
        profiles.label_rows(inputs.intensities(spark, data_dir))
    )
    return long_df.select(
        "row_id",
        "sample_label",
        "study_id",
        "row_label",
        "cohort",
        "replicate",
        "intensity",
    )


def row_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's z-scores across its samples."""
    zscores = profiles.row_zscores(inputs.intensities(spark, data_dir))
    return zscores.select(
        "row_id", "study_id", *profiles.zscore_column_names(DEFAULT_DESIGN)
    )


def sample_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between each study's samples using all protein z-scores."""
    return profiles.sample_distances(inputs.intensities(spark, data_dir))


def protein_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the proteins in each study's heatmap."""
    return heatmap.protein_distances(inputs.hits(spark, data_dir))


def heatmap_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linkage steps for the protein and sample dendrograms of each study's heatmap."""
    return heatmap.heatmap_linkage(inputs.hits(spark, data_dir))


def clustered_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Order each study's top 50 hits and its samples for a heatmap, and write those hits.

    Rows and samples are clustered by average linkage on z-scores. Hits with missing values are
    excluded from clustering, and a study requires at least two complete hits.
    """
    top_hits = materialize(get_top_hits(inputs.load_hits_for_export(spark, data_dir)))
    ResultFolder(spark, output_dir).write_csv(
        top_proteins=top_hits.orderBy("study_id", "rank")
    )
    return heatmap.clustered_heatmap(top_hits)


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each study's samples onto two principal components to assess condition separation.

    Each protein with no missing values and nonzero variance is standardized and used as a feature.
    """
    return pca.sample_pca(inputs.intensities(spark, data_dir)).drop("proteins")


def significant_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each study's samples onto two principal components, using only its hits."""
    return pca.sample_pca(inputs.hits(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component per study."""
    return pca.pca_variance(inputs.intensities(spark, data_dir))


def cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line to each cohort in the PCA plot."""
    return pca.cohort_trend(sample_pca(spark, data_dir))


def cohort_ellipse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an ellipse at 1.5 standard deviations for each cohort in the PCA plot."""
    return pca.cohort_ellipse(sample_pca(spark, data_dir))


def approx_profile_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hit's five approximate nearest neighbors among the hits of the same study.

    Hits with no missing values are compared by the Euclidean distance of their z-scores, within
    blocks of similar profiles. A few true nearest neighbors may therefore be missed.
    """
    return find_nearest_profiles(
        profiles.build_z_profiles(inputs.hits(spark, data_dir))
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each study's hits into at most eight expression patterns.

    Uses k-means on the z-scores of hits with no missing values.
    """
    clustered = cluster_profiles(
        profiles.build_z_profiles(inputs.hits(spark, data_dir))
    )
    return clustered.select(
        "row_id", "study_id", "cluster_id", "cluster_size", "distance"
    )


def approx_full_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate dendrogram of all hits per study, for a heatmap with no size limit.

    ``leaf_order`` is the row's position in the heatmap, and ``join_height`` is the height at which it
    merges with the previous row. Subtrees are merged by root-mean-square distance, block by block.
    """
    return build_full_dendrogram(
        profiles.build_z_profiles(inputs.hits(spark, data_dir))
    )
