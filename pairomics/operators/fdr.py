"""False discovery rate (FDR) control using the Benjamini-Hochberg (1995) procedure."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    add_columns,
    literal,
    quoted,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.operators.ranking import rank_in_slices
from pairomics.operators.skew import skew_join, split_by_size
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize


def bh_adjust(tests: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Append ``p_adjusted``, the exact adjusted ``p_value`` within each family of tests.

    For m p-values in ascending order, the i-th adjusted value is the minimum of ``p_j * m / j``
    over ``j >= i``. Null p-values stay null and are not counted. Families too large for one task
    are range-partitioned into slices.
    """
    small, large = split_by_size(tests.drop("p_adjusted"), by)
    adjusted = bh_adjust_small_families(small, by)
    return (
        adjusted
        if large is None
        else adjusted.unionByName(_adjust_in_slices(large, by))
    )


def bh_adjust_small_families(tests: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Like :func:`bh_adjust`, but assume that each family fits in one task."""
    desc_window = Window.partitionBy(*by).orderBy(F.desc("p_value"))
    family_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = tests.withColumns(
        {
            "_tests": F.count("p_value").over(family_window),
            "_rank": F.row_number().over(desc_window),
        }
    )
    running_min = F.min(_scaled_p("_tests", "_rank")).over(desc_window)
    return ranked.withColumn("p_adjusted", _null_if_untested(running_min)).drop(
        "_tests", "_rank"
    )


def _adjust_in_slices(tests: DataFrame, by: Keys) -> DataFrame:
    """Adjust p-values by combining each slice's running minimum with that of preceding slices."""
    # The hash is a tiebreaker that lets range partitioning split a long run of equal p-values.
    with_tiebreaker = tests.selectExpr(
        "*", "isnull(p_value) AS _untested", "xxhash64(*) AS _tie"
    )
    family_keys = [*by, "_untested"]
    ranked = rank_in_slices(with_tiebreaker, family_keys, [F.desc("p_value"), "_tie"])
    scaled = ranked.withColumn("_scaled", _scaled_p("_group_rows", "_rank"))

    slice_keys = [*family_keys, "_slice"]
    family_window = Window.partitionBy(*family_keys).orderBy("_slice")
    preceding_window = family_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_mins = aggregate_by(scaled, slice_keys, _least="min(_scaled)").select(
        *slice_keys, F.min("_least").over(preceding_window).alias("_carried")
    )
    running_min = F.min("_scaled").over(
        Window.partitionBy(*slice_keys).orderBy("_rank")
    )
    p_adjusted = _null_if_untested(F.least(running_min, "_carried")).alias("p_adjusted")
    return scaled.join(preceding_mins, slice_keys).select(
        *map(quoted, tests.columns), p_adjusted
    )


def _scaled_p(count_col: str, desc_rank_col: str) -> Column:
    return F.expr(
        f"p_value * try_divide({count_col}, {count_col} - {desc_rank_col} + 1)"
    )


def _null_if_untested(value: Column) -> Column:
    return F.when(F.expr("p_value IS NOT NULL"), value)


def approximate_bh(
    tests: DataFrame, by: Keys = STUDY_KEYS, tolerance: float = 0.01
) -> DataFrame:
    """Append an approximate ``p_adjusted`` and the number of ``tests`` without a full sort.

    P-values are counted in logarithmic bins whose edges differ by a factor of ``1 + tolerance``,
    and each is treated as the maximum of its bin. The result is therefore never below the exact
    value and exceeds it by at most that factor. At 1% tolerance, all double-precision p-values fall
    into 75,000 bins, so a family's bins fit in one task. Null p-values are dropped.
    """
    bin_width = literal(math.log1p(tolerance))
    valid_tests = filter_without_pushdown(
        tests.drop("p_adjusted", "tests"), "p_value IS NOT NULL"
    )
    # ln(0) is null, so zero is assigned a sentinel bin that no other p-value can map to.
    binned = add_columns(
        valid_tests, p_bin=f"coalesce(ceil(ln(p_value) / {bin_width}), 1)"
    )
    bins = aggregate_by(binned, [*by, "p_bin"], size="count(*)", largest="max(p_value)")

    family_window = Window.partitionBy(*by)
    desc_window = family_window.orderBy(F.desc("largest"))
    cumulative_counts = bins.withColumns(
        {
            "tests": F.sum("size").over(family_window),
            "from_top": F.sum("size").over(desc_window),
        }
    )
    running_min = F.min(F.expr("largest * (tests / (tests - from_top + size))")).over(
        desc_window
    )
    adjusted_bins = cumulative_counts.select(
        *by, "p_bin", "tests", running_min.alias("p_adjusted")
    )
    return skew_join(binned, materialize(adjusted_bins), [*by, "p_bin"]).drop("p_bin")
