"""Build bubble plot tables from saved enrichment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import literal, aggregate_by
from pairomics.functions.numeric import p_value_sort_key, round_for_comparison
from pairomics.operators.enrichment import ALPHA, P_FLOOR, add_bubble_colors
from pairomics.operators.ranking import rank_within
from pairomics.sources.results import ResultFolder
from pairomics.sources.term_reports import read_term_reports
from pairomics.workspace import materialize

_POINT_COLUMNS = ("observed", "term_size", "restored", "p_adjusted", "neg_log10_padj")


def plot_term_reports(
    path: str, results: ResultFolder, k: int = 20, **options: str
) -> DataFrame:
    """Return every valid term under ``path`` with its plot values and ``rank`` within its report.

    Terms are ranked by adjusted p-value, then by raw p-value, library and name. Writes the top ``k``
    terms per report to ``bubble_points``, invalid records to ``quarantined_terms`` and per-file
    counts to ``term_counts``. The supported reader ``options`` are ``sep`` and ``encoding``.
    """
    terms = materialize(read_term_reports(results.spark, path, **options))
    sort_keys = [
        F.expr(p_value_sort_key(p)).asc_nulls_last() for p in ("p_adjusted", "p_value")
    ]
    sort_keys += ["library", "term", "observed", "term_size", "restored"]
    ranked = rank_within(
        terms.filter("problem IS NULL").drop("text", "genes"), ["report"], sort_keys
    )
    points = add_bubble_colors(ranked, P_FLOOR).select(
        "report", "library", "term", "rank", *_POINT_COLUMNS
    )
    points = materialize(points)
    results.write_csv(
        bubble_points=points.filter(f"rank <= {k}").orderBy("report", "rank"),
        quarantined_terms=terms.filter("problem IS NOT NULL").select(
            "file", "problem", "text"
        ),
        term_counts=aggregate_by(
            terms,
            ["file"],
            loaded="count_if(problem IS NULL)",
            significant=f"count_if(problem IS NULL AND {round_for_comparison('p_adjusted')} < {literal(ALPHA)})",
            restored="count_if(problem IS NULL AND restored)",
            quarantined="count(problem)",
        ),
    )
    return points
