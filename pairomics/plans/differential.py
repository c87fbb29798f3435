"""Queries for differential protein expression between the two conditions."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import add_columns
from pairomics.functions.numeric import neg_log10
from pairomics.jobs.reports import VOLCANO_COLUMNS
from pairomics.operators import calls, differential, fdr
from pairomics.operators.profiles import label_rows
from pairomics.operators.sweep import sweep_cutoffs
from pairomics.plans import inputs
from pairomics.session import run_concurrently, ensure_parallelism
from pairomics.settings import DEFAULT_DESIGN, FDR_CUTOFFS, WELCH_CUTOFFS
from pairomics.sources.expression import read_expression
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import table_path
from pairomics.workspace import materialize

_ROW_COLUMNS = ("row_id", "study_id")
_PROTEIN_COLUMNS = (*_ROW_COLUMNS, "protein_id", "gene")
_FOLD_CHANGE_COLUMNS = ("mean_s", "mean_r", "log2fc")


def differential_expression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write each protein's condition means, fold change and paired t-test.

    Means use all non-missing values; the test uses only complete pairs. The p-value is null if
    there are fewer than two pairs or all differences are zero.
    """
    intensities = read_expression(spark, table_path(data_dir, "protein_intensities"))
    test_results = differential.differential_expression(intensities)
    ResultFolder(spark, output_dir).write_csv(
        differential_expression=ensure_parallelism(test_results, "row_id")
    )
    return test_results.select(
        *_PROTEIN_COLUMNS, *_FOLD_CHANGE_COLUMNS, "n_pairs", "t_stat", "p_value"
    )


def significant_proteins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each study's hits by descending fold change and write them in rank order."""
    hits = materialize(inputs.load_hits_for_export(spark, data_dir))
    ranked = materialize(calls.rank_significant(hits))
    sorted_hits = ranked.orderBy("study_id", "rank")
    ResultFolder(spark, output_dir).write_csv(significant_proteins=sorted_hits)
    return ranked.select(
        *_ROW_COLUMNS, "rank", "protein_id", "gene", *_FOLD_CHANGE_COLUMNS, "p_value"
    )


def top_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top 50 hits by absolute log2 fold change."""
    top_hits = label_rows(calls.get_top_hits(inputs.hits(spark, data_dir)))
    return top_hits.select(
        *_ROW_COLUMNS, "rank", "protein_id", "row_label", "log2fc", "p_value"
    )


def volcano_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return volcano plot data for every protein, and write the hits and category counts."""
    points = calls.add_volcano_columns(inputs.tested(spark, data_dir))
    hits = materialize(inputs.load_hits_for_export(spark, data_dir))
    ResultFolder(spark, output_dir).write_csv(
        volcano_proteins=hits.orderBy("study_id", hits.log2fc.desc(), "row_id"),
        category_counts=calls.count_categories_from_hits(
            inputs.intensities(spark, data_dir), hits
        ),
    )
    return points.select(*VOLCANO_COLUMNS)


def differential_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, significant, upregulated and downregulated proteins per study."""
    return calls.count_hits(inputs.tested(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's proteins by volcano category."""
    return calls.count_categories(calls.classify(inputs.tested(spark, data_dir)))


def fdr_differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify proteins using per-study FDR correction and a stricter fold change cutoff.

    A hit requires a Benjamini-Hochberg adjusted p-value below 0.1 and an absolute log2 fold change
    of at least 1.5.
    """
    adjusted = fdr.bh_adjust(
        inputs.tested(spark, data_dir).select(*_ROW_COLUMNS, "log2fc", "p_value")
    )
    points = add_columns(adjusted, neg_log10_padj=neg_log10("p_adjusted"))
    return calls.classify(points, FDR_CUTOFFS, p="p_adjusted")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's hits over a grid of cutoffs to guide threshold selection.

    The grid crosses raw and adjusted p-values at 0.01, 0.05 and 0.1 with log2 fold changes of
    0.585, 1 and 1.5.
    """
    return sweep_cutoffs(inputs.tested(spark, data_dir))


def approx_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate adjusted p-values by binning instead of sorting, overestimating by at most 1%."""
    return fdr.approximate_bh(
        inputs.tested(spark, data_dir).select(*_ROW_COLUMNS, "p_value")
    )


def log2_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's clipped log2 ratio of control to case.

    Its sign is opposite to that of ``log2fc``, and it divides the log intensities instead of
    subtracting them.
    """
    means = differential.condition_means(inputs.intensities(spark, data_dir))
    return differential.log2_ratio(means).select(
        *_ROW_COLUMNS, "mean_s", "mean_r", "log2_ratio"
    )


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test (unpaired replicates, unequal variances) on every protein."""
    test_results = differential.welch_ttest(inputs.intensities(spark, data_dir))
    return test_results.select(*_ROW_COLUMNS, "n_s", "n_r", "t_stat", "dof", "p_value")


def welch_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select significant proteins using Welch's t-test and the unclipped log2 ratio.

    A hit requires a p-value below 0.1 and an absolute log2 ratio of at least 0.58.
    """
    means = differential.condition_means(inputs.intensities(spark, data_dir))
    test_results = differential.welch_ttest(differential.log2_ratio(means, bounds=None))
    hits = calls.significant(test_results, WELCH_CUTOFFS, change="log2_ratio")
    return hits.select(*_PROTEIN_COLUMNS, "log2_ratio", "p_value")


def export_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all tested proteins to CSV and Parquet, and return the data read back from CSV."""
    intensities = read_expression(spark, table_path(data_dir, "protein_intensities"))
    test_results = differential.differential_expression(
        ensure_parallelism(intensities, "row_id")
    )
    export_df = test_results.select(
        *_PROTEIN_COLUMNS, *DEFAULT_DESIGN.samples, *_FOLD_CHANGE_COLUMNS, "p_value"
    )
    result_folder = ResultFolder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: result_folder.write_csv(results_csv=export_df),
        lambda: result_folder.write_parquet("results_parquet", export_df),
    )
    return result_folder.read_csv("results_csv", export_df.schema)
