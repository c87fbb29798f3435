"""End-to-end analysis of every study, from intensities to result tables and a summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import aggregate_by
from pairomics.jobs.interpretation import (
    Interpretation,
    mark_run_incomplete,
    run_analysis_steps,
)
from pairomics.jobs.reports import VOLCANO_COLUMNS
from pairomics.operators import calls, pca
from pairomics.operators.differential import differential_expression
from pairomics.operators.fdr import bh_adjust
from pairomics.operators.heatmap import clustered_heatmap
from pairomics.operators.profiles import label_rows
from pairomics.operators.quality import missing_counts
from pairomics.settings import (
    DEFAULT_CUTOFFS,
    DEFAULT_DESIGN,
    FDR_CUTOFFS,
    STUDY_KEYS,
    Cutoffs,
    Design,
)
from pairomics.sources.annotations import Annotations
from pairomics.sources.expression import load_expression, require_rows
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize

SUMMARY_COLUMNS = (
    "study_id",
    "proteins",
    "significant",
    "heatmap_proteins",
    "pc1_percent",
    "pathways",
    "top_pathway",
    "go_terms",
    "significant_go_terms",
    "nodes",
    "edges",
    "diameter",
    "top_hub",
    "wide_nodes",
    "wide_edges",
    "mean_color",
    "motif_genes",
    "top_motif",
)
_EXTENDED_COLUMNS = {
    "pc1_percent",
    "top_pathway",
    "top_hub",
    "wide_nodes",
    "wide_edges",
    "mean_color",
}


def run_analysis(
    spark: SparkSession,
    input_path: str,
    annotations: Annotations,
    output_dir: str | None = None,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs | None = None,
    input_format: str | None = None,
    adjusted: bool = False,
    extended: bool = True,
    **reader_options: str,
) -> DataFrame:
    """Analyze a Parquet or CSV table of intensities, and return one summary row per study.

    Hits are called on raw p-values or, if ``adjusted``, on p-values FDR-adjusted within each
    study; the default ``cutoffs`` depend on that choice. An ``extended`` run adds hub proteins,
    the expanded network with node colors, and a PCA of the hits.

    Writes every result table as CSV under ``output_dir``, overwriting those of an earlier run. The
    ``summary`` table is truncated first and written last, so it has rows only after a complete run.
    Raises ``InvalidInput`` before writing anything if the input is empty or lacks the gene column
    or a replicate column. Malformed CSV records go to ``quarantined_records`` and are counted in
    ``record_counts``. Neither malformed records nor studies without hits fail the job.
    """
    cutoffs = cutoffs or (FDR_CUTOFFS if adjusted else DEFAULT_CUTOFFS)
    p_column = "p_adjusted" if adjusted else "p_value"
    loaded = load_expression(spark, input_path, design, input_format, **reader_options)
    require_rows(loaded.intensities)
    results = ResultFolder(spark, output_dir)
    mark_run_incomplete(results)

    def run_tests() -> DataFrame:
        # The test is a per-row expression, so each step reads the columns it needs from the input.
        # Only the FDR adjustment, which sorts every study, justifies materializing all proteins.
        tested = differential_expression(loaded.intensities, design)
        return materialize(bh_adjust(tested)) if adjusted else tested

    call_hits = partial(calls.significant, cutoffs=cutoffs, p=p_column)
    analysis = Interpretation(run_tests, call_hits, annotations, results, cutoffs)

    def write_plot_tables() -> DataFrame:
        top_hits = materialize(label_rows(calls.get_top_hits(analysis.hits)))
        points = calls.add_volcano_columns(analysis.tested, cutoffs, p_column)
        points = points.select(*VOLCANO_COLUMNS, "p_line", "log2fc_line")
        if adjusted:
            points = points.withColumnRenamed("neg_log10_p", "neg_log10_padj")
        results.write_csv(
            top_proteins=top_hits.orderBy("study_id", "rank"),
            volcano_points=points,
            heatmap=clustered_heatmap(top_hits, design),
        )
        return aggregate_by(top_hits, STUDY_KEYS, heatmap_proteins="count(*)")

    def write_qc_tables() -> None:
        scores = materialize(pca.sample_pca(analysis.tested, design))
        results.write_csv(
            quarantined_records=loaded.quarantined,
            record_counts=loaded.counts,
            missing_values=missing_counts(analysis.tested, design),
            pca_scores=scores,
            pca_trends=pca.cohort_trend(scores),
            pca_ellipses=pca.cohort_ellipse(scores),
        )

    def write_significant_pca() -> DataFrame:
        scores = materialize(pca.sample_pca(analysis.hits, design))
        results.write_csv(significant_pca=scores)
        return scores.select("study_id", "pc1_percent").distinct()

    write_networks = partial(analysis.networks, with_hubs=extended)
    steps = [
        analysis.proteins,
        analysis.pathways,
        analysis.processes,
        write_networks,
        analysis.motifs,
        write_plot_tables,
        write_qc_tables,
    ]
    if extended:
        steps += [analysis.wide_networks, write_significant_pca]
    columns = [
        name for name in SUMMARY_COLUMNS if extended or name not in _EXTENDED_COLUMNS
    ]
    summary = materialize(run_analysis_steps(results, steps).select(columns))
    results.write_csv(summary=summary)
    return summary
