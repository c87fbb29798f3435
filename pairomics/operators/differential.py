"""Fold changes and t-tests. All are computed row by row, so none requires a shuffle.

Null, NaN and infinite intensities are treated as missing; zero and negative intensities are valid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.distributions import (
    CLOSED_FORM_DOF,
    closed_form_t_p_value,
    t_tail,
)
from pairomics.functions.expressions import add_columns, literal
from pairomics.functions.numeric import (
    INFINITY,
    all_equal,
    double_columns,
    count_present,
    finite,
    mean_present,
    round_for_comparison,
    sum_squared_deviations,
)
from pairomics.settings import DEFAULT_DESIGN, Design

RATIO_BOUNDS = (1e-10, 1e10)

MAX_CLOSED_FORM_PAIRS = CLOSED_FORM_DOF + 1
"""Maximum number of pairs for which the paired t-test runs without a Python UDF."""

_LOG2FC = round_for_comparison("mean_r - mean_s")

# Constant differences give an infinite t-statistic, or null if they are all zero.
_PAIRED_T = f"""CASE
    WHEN n_pairs < 2 OR _constant AND _mean = 0 THEN NULL
    WHEN _constant THEN sign(_mean) * {INFINITY}
    ELSE try_divide(_mean, sqrt(_squares / (n_pairs - 1) / n_pairs)) END"""


def differential_expression(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Append ``mean_s``, ``mean_r``, ``log2fc``, ``n_pairs``, ``t_stat`` and ``p_value``."""
    return paired_ttest(log2_fold_change(condition_means(intensities, design)), design)


def condition_means(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN
) -> DataFrame:
    """Append ``mean_s`` and ``mean_r``, the means of the non-missing control and case values."""
    return add_columns(
        intensities,
        mean_s=mean_present(double_columns(design.control)),
        mean_r=mean_present(double_columns(design.case)),
    )


def log2_fold_change(means: DataFrame) -> DataFrame:
    """Append ``log2fc`` as case minus control, since intensities are already log-transformed."""
    return add_columns(means, log2fc=_LOG2FC)


def log2_ratio(
    means: DataFrame, bounds: tuple[float, float] | None = RATIO_BOUNDS
) -> DataFrame:
    """Append ``log2_ratio`` as log2(control / case), or null if either mean is null or zero.

    The ratio is first clipped to ``bounds``. Without bounds, a negative ratio gives null.
    """
    ratio_sql = "mean_s / mean_r"
    if bounds:
        ratio_sql = (
            f"least(greatest({ratio_sql}, {literal(bounds[0])}), {literal(bounds[1])})"
        )
    is_defined = f"{round_for_comparison('mean_s')} != 0 AND {round_for_comparison('mean_r')} != 0"
    return add_columns(means, log2_ratio=f"IF({is_defined}, log2({ratio_sql}), NULL)")


def paired_ttest(intensities: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Append ``n_pairs``, ``t_stat`` and the two-sided ``p_value``, using complete pairs only.

    Both statistics are null with fewer than two pairs. Designs with up to three pairs need no
    Python UDF.
    """
    t_stats = add_columns(intensities, **_paired_moments(design), t_stat=_PAIRED_T)
    return _with_paired_p_value(
        t_stats, few_pairs=len(design.control) <= MAX_CLOSED_FORM_PAIRS
    )


def paired_effect(intensities: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Append ``n_pairs``, the mean paired difference ``effect``, and the ``variance`` of that mean.

    The variance is null unless the differences vary.
    """
    variance_sql = finite(
        "IF(_constant, NULL, try_divide(_squares, n_pairs * (n_pairs - 1)))"
    )
    return add_columns(
        intensities, **_paired_moments(design), effect="_mean", variance=variance_sql
    )


def _paired_moments(design: Design) -> dict[str, str]:
    pairs = zip(double_columns(design.control), double_columns(design.case))
    differences = {
        f"_d{i}": round_for_comparison(finite(f"{case} - {control}"))
        for i, (control, case) in enumerate(pairs)
    }
    diff_cols = list(differences)
    return {
        **differences,
        "n_pairs": count_present(diff_cols),
        "_constant": all_equal(diff_cols),
        "_mean": mean_present(diff_cols),
        "_squares": sum_squared_deviations(diff_cols, "_mean"),
    }


def differential_expression_from_arrays(
    records: DataFrame, few_pairs: bool = False
) -> DataFrame:
    """Compute :func:`differential_expression` for rows with varying numbers of replicates.

    Intensities are read from the equal-length arrays ``control`` and ``case``, with nulls for
    missing values. Set ``few_pairs`` only if no array is longer than ``MAX_CLOSED_FORM_PAIRS``.
    """
    t_stats = add_columns(
        records,
        _control="array_compact(control)",
        _case="array_compact(`case`)",
        _gaps=f"array_compact(zip_with(control, `case`, (s, r) -> {round_for_comparison('r - s')}))",
        mean_s=_array_mean("_control"),
        mean_r=_array_mean("_case"),
        log2fc=_LOG2FC,
        n_pairs="bigint(size(_gaps))",
        _constant="array_min(_gaps) = array_max(_gaps)",
        _mean=_array_mean("_gaps"),
        _squares="aggregate(_gaps, 0d, (total, gap) -> total + (gap - _mean) * (gap - _mean))",
        t_stat=_PAIRED_T,
    )
    return _with_paired_p_value(t_stats, few_pairs)


def _array_mean(array_col: str) -> str:
    return f"try_divide(aggregate({array_col}, 0d, (total, value) -> total + value), size({array_col}))"


def _with_paired_p_value(t_stats: DataFrame, few_pairs: bool) -> DataFrame:
    if few_pairs:
        return add_columns(
            t_stats, p_value=closed_form_t_p_value("t_stat", "n_pairs - 1")
        )
    return t_stats.withColumn(
        "p_value", t_tail("t_stat", F.expr("double(n_pairs - 1)"))
    )


def welch_ttest(intensities: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Run Welch's unpaired, unequal-variance t-test, appending ``n_s``, ``n_r``, ``t_stat``,
    ``dof`` and ``p_value``.

    The statistics are null if either condition has fewer than two values. If both have zero
    variance, ``dof`` is null and ``t_stat`` is infinite, or null if the means are equal.
    """
    t_stats = add_columns(
        intensities,
        **_condition_moments("s", double_columns(design.control)),
        **_condition_moments("r", double_columns(design.case)),
        _error="_error_s + _error_r",
        t_stat=f"""CASE WHEN _error > 0 THEN (_mean_r - _mean_s) / sqrt(_error)
            WHEN _error = 0 AND _mean_r != _mean_s THEN sign(_mean_r - _mean_s) * {INFINITY} END""",
        _share="try_divide(_error_s, _error)",
        dof="1 / (_share * _share / (n_s - 1) + (1 - _share) * (1 - _share) / (n_r - 1))",
    )
    return t_stats.withColumn("p_value", t_tail("t_stat", "dof"))


def _condition_moments(condition: str, values: Sequence[str]) -> dict[str, str]:
    """Build SQL for a condition's count, mean and squared standard error (exact if constant)."""
    finite_values = {
        f"_{condition}{i}": finite(value) for i, value in enumerate(values)
    }
    value_cols = list(finite_values)
    n_col = f"n_{condition}"
    mean_col = f"_mean_{condition}"
    return {
        **finite_values,
        n_col: count_present(value_cols),
        mean_col: f"IF({all_equal(value_cols)}, coalesce({', '.join(value_cols)}), {mean_present(value_cols)})",
        f"_error_{condition}": f"try_divide({sum_squared_deviations(value_cols, mean_col)}, {n_col} * ({n_col} - 1))",
    }
