"""Sensitivity of hit counts to p-value and fold change cutoffs."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from pairomics.functions.expressions import (
    add_columns,
    literal,
    explode_rows,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.operators.fdr import bh_adjust
from pairomics.operators.skew import skew_join
from pairomics.session import run_concurrently
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize

_SWEEP_COLUMNS = ("row_id", "log2fc", "p_value")


def sweep_cutoffs(
    test_results: DataFrame,
    by: Keys = STUDY_KEYS,
    p_cutoffs: Sequence[float] = (0.01, 0.05, 0.1),
    fc_cutoffs: Sequence[float] = (0.585, 1.0, 1.5),
) -> DataFrame:
    """Count ``up`` and ``down`` hits for every pair of cutoffs, on raw and on adjusted p-values.

    Adjustment never lowers a p-value, so only those below the highest cutoff are sorted. Filtering
    out the rest preserves their ranks, and a scale factor corrects for the full family size.
    """
    below_max_cutoff = f"p_value < {literal(float(max(p_cutoffs)))}"
    scale_factor = f"try_divide(count(p_value), count_if({below_max_cutoff}))"
    candidates, family_factors = run_concurrently(
        test_results.sparkSession,
        lambda: materialize(
            filter_without_pushdown(test_results, below_max_cutoff).select(
                *by, *_SWEEP_COLUMNS
            )
        ),
        lambda: materialize(aggregate_by(test_results, by, factor=scale_factor)),
    )
    adjusted = skew_join(bh_adjust(candidates, by), family_factors, by)
    adjusted = add_columns(adjusted, raw="p_value", adjusted="p_adjusted * factor")

    count_exprs, rows = {}, []
    for i, (basis, p, fc) in enumerate(
        product(("raw", "adjusted"), p_cutoffs, fc_cutoffs)
    ):
        p_cutoff = literal(float(p))
        fc_cutoff = literal(float(fc))
        count_exprs[f"up{i}"] = (
            f"count_if({basis} < {p_cutoff} AND log2fc >= {fc_cutoff})"
        )
        count_exprs[f"down{i}"] = (
            f"count_if({basis} < {p_cutoff} AND log2fc <= -{fc_cutoff})"
        )
        labels = {
            "p_basis": literal(basis),
            "p_cutoff": p_cutoff,
            "fc_cutoff": fc_cutoff,
        }
        rows.append({**labels, "up": f"up{i}", "down": f"down{i}"})
    all_families = adjusted.unionByName(family_factors, allowMissingColumns=True)
    return aggregate_by(all_families, by, **count_exprs).selectExpr(
        *by, explode_rows(rows)
    )
