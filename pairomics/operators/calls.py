"""Classify tested proteins as upregulated, downregulated or nonsignificant, then rank and count the calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    add_columns,
    literal,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.numeric import neg_log10
from pairomics.operators.ranking import rank_within, top_k
from pairomics.settings import DEFAULT_CUTOFFS, STUDY_KEYS, Cutoffs, Keys

HEATMAP_PROTEINS = 50


def is_significant(cutoffs: Cutoffs = DEFAULT_CUTOFFS, p: str = "p_value") -> str:
    """Return the SQL predicate for a significant hit. It is false if the p-value or fold change is null."""
    predicate = (
        f"{p} < {literal(cutoffs.p)} AND abs(log2fc) >= {literal(cutoffs.log2fc)}"
    )
    return f"coalesce({predicate}, false)"


def significant(
    tested: DataFrame,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    p: str = "p_value",
    change: str = "log2fc",
) -> DataFrame:
    """Keep significant hits. The cheap fold change filter runs first, so most rows skip the statistical test."""
    candidates = filter_without_pushdown(
        tested, f"abs({change}) >= {literal(cutoffs.log2fc)}"
    )
    return filter_without_pushdown(candidates, f"{p} < {literal(cutoffs.p)}")


def classify(
    tested: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, p: str = "p_value"
) -> DataFrame:
    """Append ``category``: Upregulated, Downregulated or Nonsignificant."""
    return add_columns(tested, category=category_sql(is_significant(cutoffs, p)))


def category_sql(hit_predicate: str) -> str:
    """Return the SQL expression for a protein's category, given the predicate for a significant hit."""
    return f"""CASE WHEN NOT {hit_predicate} THEN 'Nonsignificant'
        WHEN log2fc >= 0 THEN 'Upregulated' ELSE 'Downregulated' END"""


def add_volcano_columns(
    tested: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, p: str = "p_value"
) -> DataFrame:
    """Append each protein's volcano plot y-coordinate ``neg_log10_p`` and its ``category``.

    The plot's threshold lines are at y = ``p_line`` and x = +/- ``log2fc_line``.
    """
    volcano_df = add_columns(
        tested,
        neg_log10_p=neg_log10(p),
        p_line=neg_log10(literal(cutoffs.p)),
        log2fc_line=literal(cutoffs.log2fc),
    )
    return classify(volcano_df, cutoffs, p)


def rank_significant(hits: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Append ``rank``, from most upregulated to most downregulated. Ties are broken by ``row_id``."""
    return rank_within(hits, by, [F.desc("log2fc"), "row_id"])


def get_top_hits(
    hits: DataFrame, by: Keys = STUDY_KEYS, k: int = HEATMAP_PROTEINS
) -> DataFrame:
    """Return the ``k`` hits with the largest absolute log2 fold change, with their ``rank``."""
    return top_k(hits, by, [F.expr("-abs(log2fc)"), "row_id"], k)


def count_hits(
    tested: DataFrame,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    by: Keys = STUDY_KEYS,
    **extra_aggs: str,
) -> DataFrame:
    """Count the ``proteins``, and the ``significant``, ``up`` and ``down`` ones among them.

    ``extra_aggs`` are additional named aggregations to compute in the same pass.
    """
    return aggregate_by(
        add_columns(tested, hit=is_significant(cutoffs)),
        by,
        proteins="count(*)",
        **extra_aggs,
        significant="count_if(hit)",
        up="count_if(hit AND log2fc > 0)",
        down="count_if(hit AND log2fc < 0)",
    )


def count_categories(classified: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Count the ``proteins`` in each non-empty category."""
    return aggregate_by(classified, [*by, "category"], proteins="count(*)")


def count_categories_from_hits(
    proteins: DataFrame, hits: DataFrame, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Compute :func:`count_categories` from existing ``hits``, without retesting the ``proteins``."""
    adjustments = hits.selectExpr(
        *by, f"explode(map('Nonsignificant', -1, {category_sql('true')}, 1))"
    )
    count_deltas = proteins.selectExpr(
        *by, "'Nonsignificant' AS category", "1 AS n"
    ).union(adjustments)
    return aggregate_by(count_deltas, [*by, "category"], proteins="sum(n)").filter(
        "proteins > 0"
    )
