"""Random-effects meta-analysis of fold changes across studies (DerSimonian and Laird, 1986).

Every step is an aggregation by gene, so even a gene measured in all studies is partially aggregated
across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.distributions import normal_tail
from pairomics.functions.expressions import (
    add_columns,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.operators.differential import paired_effect
from pairomics.operators.fdr import bh_adjust
from pairomics.operators.genes import gene_mentions
from pairomics.operators.skew import skew_join
from pairomics.settings import DEFAULT_DESIGN, STUDY_KEYS, Design, Keys
from pairomics.workspace import materialize

GENE_KEYS: Keys = ("gene",)


def study_effects(
    intensities: DataFrame, design: Design = DEFAULT_DESIGN, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Return the estimated ``effect`` and its ``variance`` for each study and ``gene``.

    Only rows with positive variance are considered. If a gene has several, the row with the most
    pairs is used, with ties broken by the lowest ``row_id``.
    """
    effects = paired_effect(intensities, design)
    valid_effects = filter_without_pushdown(
        effects.select(*by, "gene", "row_id", "n_pairs", "effect", "variance"),
        "variance > 0",
    )
    best_effect_sql = "min_by(struct(effect, variance), struct(-n_pairs, row_id))"
    return aggregate_by(
        gene_mentions(valid_effects), [*by, "gene"], best=best_effect_sql
    ).select(*by, "gene", "best.*")


def pool_effects(effects: DataFrame, by: Keys = GENE_KEYS) -> DataFrame:
    """Pool per-study ``effect`` and ``variance`` into one row per group of two or more ``studies``.

    ``tau2`` estimates the between-study variance and is added to each study's variance to compute
    the weights for ``pooled_log2fc``. Also returns its ``std_error``, a two-sided normal
    ``p_value``, and ``p_adjusted``, which is FDR-corrected across all groups.
    """
    effects = materialize(effects.selectExpr(*by, "effect", "variance"))
    weighted = add_columns(
        skew_join(effects, _estimate_heterogeneity(effects, by), by),
        weight="1 / (variance + tau2)",
    )
    pooled = aggregate_by(
        weighted,
        by,
        studies="count(*)",
        pooled_log2fc="sum(weight * effect) / sum(weight)",
        std_error="1 / sqrt(sum(weight))",
        tau2="max(tau2)",
    )
    test_results = pooled.withColumn(
        "p_value", normal_tail(F.expr("pooled_log2fc / std_error"))
    )
    return bh_adjust(materialize(test_results), by=())


def _estimate_heterogeneity(effects: DataFrame, by: Keys) -> DataFrame:
    """Estimate ``tau2`` from Cochran's Q for groups with at least two studies."""
    weighted = add_columns(effects, weight="1 / variance")
    fixed_effects = aggregate_by(
        weighted,
        by,
        studies="count(*)",
        mean="sum(weight * effect) / sum(weight)",
        top="max(weight)",
    )
    q_stats = aggregate_by(
        skew_join(weighted, fixed_effects.filter("studies > 1"), by),
        [*by, "studies", "top"],
        q="sum(weight * pow(effect - mean, 2))",
        tops="count_if(weight = top)",
        rest="sum(IF(weight < top, weight, 0))",
        rest_squares="sum(IF(weight < top, weight * weight, 0))",
    )
    # sum(w)^2 - sum(w^2) suffers catastrophic cancellation if one study is far more precise than
    # the others, so the terms involving the largest weight are expanded algebraically.
    return add_columns(
        q_stats,
        _products="tops * top * ((tops - 1) * top + 2 * rest) + (rest * rest - rest_squares)",
        tau2="greatest(0, (q - studies + 1) * (tops * top + rest) / _products)",
    ).select(*by, "tau2")
