"""Over-representation analysis of gene lists against pathways and ontology terms.

A *query* has the ``by`` columns and one row per distinct ``gene``. *Memberships* have the
``family`` columns, ``term`` and ``gene``. A family is one collection of terms, such as one library
for one organism, with its own gene universe and its own FDR correction.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairomics.functions.distributions import hypergeometric_tail
from pairomics.functions.expressions import (
    add_columns,
    literal,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.numeric import (
    INFINITY,
    neg_log10,
    p_value_sort_key,
    round_for_comparison,
)
from pairomics.functions.text import join_with_semicolons, normalize_symbol
from pairomics.operators.fdr import bh_adjust, bh_adjust_small_families
from pairomics.operators.ranking import top_k
from pairomics.operators.skew import skew_join, split_by_size
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize

FAMILY_KEYS: Keys = ("library", "organism")

ALPHA = 0.05
"""A term is significant if its adjusted p-value is below this threshold."""

P_FLOOR = 1e-10
"""Lower bound for adjusted p-values on the colour scale of an ontology plot."""

_IS_UNIVERSE = "isnull(term)"


def clean_memberships(gene_sets: DataFrame, family: Keys = FAMILY_KEYS) -> DataFrame:
    """Normalize the symbols in a gene-set table and drop blank ones. Does not deduplicate."""
    normalized = gene_sets.selectExpr(
        *family, "term", f"{normalize_symbol('gene')} AS gene"
    )
    return filter_without_pushdown(normalized, "gene != ''")


def annotate_genes(
    query: DataFrame, memberships: DataFrame, family: Keys = FAMILY_KEYS
) -> DataFrame:
    """Return one row per query gene and term that contains it.

    Any family column present in the query, such as ``library``, is also used as a join key.
    """
    join_keys = ["gene", *(name for name in family if name in query.columns)]
    return skew_join(query, memberships.distinct(), join_keys)


def term_sizes(memberships: DataFrame, family: Keys = FAMILY_KEYS) -> DataFrame:
    """Count the distinct genes in each term."""
    return aggregate_by(memberships.distinct(), [*family, "term"], term_size="count(*)")


def enrich(
    query: DataFrame,
    memberships: DataFrame,
    by: Keys = STUDY_KEYS,
    family: Keys = FAMILY_KEYS,
    list_genes: bool = False,
    universe_size: int = 0,
) -> DataFrame:
    """Test every term that shares a gene with a query for over-representation.

    Returns the counts ``observed``, ``term_size``, ``query_size`` and ``universe_size``, the
    columns of :func:`score_overlaps`, ``p_adjusted`` and a ``significant`` flag. If ``list_genes``
    is set, also returns the overlapping ``genes``.

    The universe is the set of genes in the family; query genes outside it are ignored. Pass
    ``universe_size``, such as 20,000 for the human genome, to set a minimum universe size.
    """
    memberships = _add_universe_term(memberships)
    aggregates = {"observed": "count(*)"}
    if list_genes:
        aggregates["genes"] = join_with_semicolons(
            f"sort_array(collect_list(IF({_IS_UNIVERSE}, NULL, gene)))"
        )
    counts = aggregate_by(
        annotate_genes(query, memberships, family), [*by, *family, "term"], **aggregates
    )
    sizes = term_sizes(memberships, family).withColumn(
        "term_size",
        F.expr(f"greatest(term_size, IF({_IS_UNIVERSE}, {universe_size}, 0))"),
    )
    return _test_against_universe(
        skew_join(counts, sizes, [*family, "term"]), [*by, *family]
    )


def enrich_within_measured(
    measured: DataFrame,
    memberships: DataFrame,
    by: Keys = STUDY_KEYS,
    family: Keys = FAMILY_KEYS,
) -> DataFrame:
    """Like :func:`enrich`, but restrict the universe and terms to each comparison's measured genes.

    ``measured`` lists those genes, with the query genes flagged as ``significant``.
    """
    counts = aggregate_by(
        annotate_genes(measured, _add_universe_term(memberships), family),
        [*by, *family, "term"],
        observed="count_if(significant)",
        term_size="count(*)",
    )
    return _test_against_universe(counts.filter("observed > 0"), [*by, *family])


def _add_universe_term(memberships: DataFrame) -> DataFrame:
    """Add a null term containing all of a family's genes, so the same join also yields totals."""
    return memberships.withColumn("term", F.expr("explode(array(term, NULL))"))


def _test_against_universe(counts: DataFrame, group_keys: Keys) -> DataFrame:
    """Test each term against the universe term. Groups that fit in one task need one shuffle."""
    totals = {
        "query_size": f"max(IF({_IS_UNIVERSE}, observed, NULL))",
        "universe_size": f"max(IF({_IS_UNIVERSE}, term_size, NULL))",
    }
    small, large = split_by_size(materialize(counts), group_keys)
    family_window = Window.partitionBy(*group_keys)
    small = small.withColumns(
        {name: F.expr(sql).over(family_window) for name, sql in totals.items()}
    )
    adjusted = bh_adjust_small_families(
        score_overlaps(small.filter(f"NOT {_IS_UNIVERSE}")), group_keys
    )
    if large is not None:
        large = skew_join(
            large.filter(f"NOT {_IS_UNIVERSE}"),
            aggregate_by(large, group_keys, **totals),
            group_keys,
        )
        adjusted = adjusted.union(
            bh_adjust(materialize(score_overlaps(large)), group_keys)
        )
    return add_columns(
        adjusted, significant=f"{round_for_comparison('p_adjusted')} < {literal(ALPHA)}"
    )


def score_overlaps(overlaps: DataFrame) -> DataFrame:
    """Append the hypergeometric ``p_value``, ``odds_ratio``, their ``combined_score`` and
    ``overlap_text``, formatted as ``observed/term_size``.
    """
    p_value = hypergeometric_tail(
        "observed", "term_size", "query_size", "universe_size"
    )
    return add_columns(
        overlaps.withColumn("p_value", p_value),
        odds_ratio="""double(observed) * (universe_size - term_size - query_size + observed)
            / greatest(double(term_size - observed) * (query_size - observed), 1)""",
        overlap_text="concat(observed, '/', term_size)",
        combined_score=f"IF(p_value = 0, {INFINITY}, 0d - ln(p_value) * odds_ratio)",
    )


def top_terms_by_p_value(
    terms: DataFrame, by: Keys = STUDY_KEYS, family: Keys = FAMILY_KEYS, k: int = 20
) -> DataFrame:
    """Return the ``k`` terms with the lowest p-values per query, with their ``rank``."""
    return top_k(terms, by, [F.expr(p_value_sort_key("p_value")), *family, "term"], k)


def top_terms_by_adjusted_p(
    terms: DataFrame, by: Keys = STUDY_KEYS, family: Keys = FAMILY_KEYS, k: int = 20
) -> DataFrame:
    """Return the ``k`` terms with the lowest adjusted p-values per query, with their ``rank``."""
    sort_keys = [F.expr(p_value_sort_key(name)) for name in ("p_adjusted", "p_value")]
    return top_k(terms, by, [*sort_keys, *family, "term"], k)


def with_shared_genes(
    terms: DataFrame,
    query: DataFrame,
    memberships: DataFrame,
    by: Keys = STUDY_KEYS,
    family: Keys = FAMILY_KEYS,
) -> DataFrame:
    """Append the ``genes`` that each of the given tested terms shares with its query."""
    term_keys = [*family, "term"]
    term_structs = terms.selectExpr(*by, *term_keys, "struct(*) AS tested")
    # Join the query genes first to avoid replicating a term's statistics for all its other genes.
    annotated = skew_join(query.select(*by, "gene").dropna(), memberships, ["gene"])
    shared_genes = skew_join(annotated, term_structs, [*by, *term_keys])
    gene_lists = aggregate_by(
        shared_genes,
        ["tested"],
        genes=join_with_semicolons("sort_array(collect_set(gene))"),
    )
    return gene_lists.select("tested.*", "genes")


def add_bubble_columns(terms: DataFrame, floor: float | None = None) -> DataFrame:
    """Append the bubble plot columns ``observed``, ``term_size`` and ``neg_log10_padj``.

    Only ``overlap_text`` and ``p_adjusted`` are required. External enrichment services also report
    these, so their results can be plotted like those of :func:`enrich`.
    """
    return add_bubble_colors(parse_overlap(terms), floor)


def add_bubble_colors(terms: DataFrame, floor: float | None = None) -> DataFrame:
    """Append ``neg_log10_padj``, which sets a term's colour in a bubble plot."""
    return add_columns(terms, neg_log10_padj=neg_log10("p_adjusted", floor))


def parse_overlap(terms: DataFrame) -> DataFrame:
    """Split ``overlap_text`` into ``observed`` and ``term_size``. Malformed parts become null."""
    return add_columns(
        terms,
        observed="try_cast(split_part(overlap_text, '/', 1) AS BIGINT)",
        term_size="try_cast(split_part(overlap_text, '/', 2) AS BIGINT)",
    )


def summarize_enrichment(
    groups: DataFrame, query: DataFrame, terms: DataFrame
) -> DataFrame:
    """For every row of the key table ``groups``, count its ``query_genes``, its tested ``terms``
    and its ``significant_terms``.
    """
    by = groups.columns
    combined = (
        groups.selectExpr(*by, "false AS is_gene", "boolean(NULL) AS significant")
        .union(query.selectExpr(*by, "true", "NULL"))
        .union(terms.selectExpr(*by, "false", "significant"))
    )
    return aggregate_by(
        combined,
        by,
        query_genes="count_if(is_gene)",
        terms="count(significant)",
        significant_terms="count_if(significant)",
    )


def recurrent_terms(
    terms: DataFrame,
    query: DataFrame,
    memberships: DataFrame,
    family: Keys = FAMILY_KEYS,
) -> DataFrame:
    """Summarize each term across studies: how many tested it and found it enriched, its minimum
    adjusted p-value, and how many of its genes appear in any study's query (``genes_hit``).
    """
    term_keys = [*family, "term"]
    term_stats = aggregate_by(
        terms,
        term_keys,
        studies_tested="count(*)",
        studies_enriched="count_if(significant)",
        min_p_adjusted="min(p_adjusted)",
    )
    matched = skew_join(
        memberships, query.select("gene").distinct(), ["gene"], "left_semi"
    )
    return term_stats.join(
        term_sizes(matched, family).withColumnRenamed("term_size", "genes_hit"),
        term_keys,
    )
