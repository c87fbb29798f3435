"""Data quality checks for a study's intensities."""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import (
    add_columns,
    literal,
    explode_rows,
    aggregate_by,
)
from pairomics.functions.numeric import double_columns, finite
from pairomics.operators.differential import condition_means, log2_ratio, welch_ttest
from pairomics.settings import DEFAULT_DESIGN, STUDY_KEYS, Design, Keys


def missing_counts(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Count the ``proteins`` and ``missing`` values for each ``sample_name``."""
    valid_counts, rows = {}, []
    for i, (name, value) in enumerate(
        zip(design.samples, double_columns(design.samples))
    ):
        valid_counts[f"n{i}"] = f"count({finite(value)})"
        rows.append(
            {
                "sample_name": literal(name),
                "proteins": "total",
                "missing": f"total - n{i}",
            }
        )
    return aggregate_by(intensities, by, total="count(*)", **valid_counts).selectExpr(
        *by, explode_rows(rows)
    )


def intensity_quartiles(
    intensities: DataFrame,
    design: Design = DEFAULT_DESIGN,
    by: Keys = STUDY_KEYS,
    accuracy: int = 500,
) -> DataFrame:
    """Compute ``n_values`` and the quartiles ``q25``, ``q50`` and ``q75`` per ``sample_name``.

    Normalised samples have similar quartiles. Quartiles are approximated with mergeable sketches:
    each is an observed value with a rank error of at most ``n_values / accuracy``.
    """
    aggregates, rows = {}, []
    for i, (name, value) in enumerate(
        zip(design.samples, map(finite, double_columns(design.samples)))
    ):
        aggregates[f"n{i}"] = f"count({value})"
        aggregates[f"q{i}"] = (
            f"percentile_approx({value}, array(0.25, 0.5, 0.75), {accuracy})"
        )
        quartiles = {"q25": f"q{i}[0]", "q50": f"q{i}[1]", "q75": f"q{i}[2]"}
        rows.append({"sample_name": literal(name), "n_values": f"n{i}", **quartiles})
    return aggregate_by(intensities, by, **aggregates).selectExpr(
        *by, explode_rows(rows)
    )


def quality_checks(
    intensities: DataFrame,
    design: Design = DEFAULT_DESIGN,
    by: Keys = STUDY_KEYS,
    min_ratios: int = 10,
    min_stddev: float = 0.05,
) -> DataFrame:
    """Check that there are more than ``min_ratios`` valid log2 ratios, that their standard
    deviation exceeds ``min_stddev``, and that every protein has an unpaired p-value in (0, 1].
    """
    test_results = welch_ttest(log2_ratio(condition_means(intensities, design)), design)
    metrics = aggregate_by(
        test_results,
        by,
        proteins="count(*)",
        valid_ratios="count(log2_ratio)",
        min_ratio="min(log2_ratio)",
        max_ratio="max(log2_ratio)",
        sd_ratio="stddev_samp(log2_ratio)",
        # A finite t-statistic implies a positive p-value, so there is no need to compute it.
        invalid_p=f"count(*) - count({finite('t_stat')})",
    )
    return add_columns(
        metrics,
        enough_ratios=f"valid_ratios > {min_ratios}",
        enough_spread=f"coalesce(sd_ratio > {literal(min_stddev)}, false)",
        p_values_valid="invalid_p = 0",
        passed="enough_ratios AND enough_spread AND p_values_valid",
    )
