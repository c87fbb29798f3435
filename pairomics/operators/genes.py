"""Build lists of normalized symbols from the semicolon-delimited ``gene`` column of protein rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    add_columns,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.text import normalize_symbol, split_symbols
from pairomics.operators.calls import is_significant
from pairomics.operators.ranking import top_k
from pairomics.operators.skew import skew_join
from pairomics.settings import DEFAULT_CUTOFFS, STUDY_KEYS, Cutoffs, Keys


def explode_genes(proteins: DataFrame) -> DataFrame:
    """Explode ``gene`` into one row per non-empty ``symbol``, with its 1-based ``piece_no``."""
    exploded = proteins.selectExpr(
        "*", "posexplode(split(gene, ';')) AS (_place, _piece)"
    )
    normalized = add_columns(
        exploded, piece_no="bigint(_place + 1)", symbol=normalize_symbol("_piece")
    )
    return filter_without_pushdown(normalized, "symbol != ''").drop("_place", "_piece")


def gene_mentions(proteins: DataFrame) -> DataFrame:
    """Return one row per protein and distinct symbol, with that symbol as ``gene``."""
    return proteins.withColumn("gene", F.expr(f"explode({split_symbols('gene')})"))


def drop_ambiguous_symbols(genes: DataFrame) -> DataFrame:
    """Drop one-character symbols, which are unreliable in the ontology, network and motif steps."""
    return genes.filter("length(gene) > 1")


def get_distinct_genes(proteins: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Return the distinct gene symbols in each comparison."""
    return gene_mentions(proteins.select(*by, "gene")).distinct()


def significant_genes(hits: DataFrame, by: Keys = STUDY_KEYS) -> DataFrame:
    """Aggregate hits by ``gene``, returning the number of ``proteins`` and their ``min_log2fc``."""
    mentions = gene_mentions(hits)
    return aggregate_by(
        mentions, [*by, "gene"], proteins="count(*)", min_log2fc="min(log2fc)"
    )


def measured_genes(
    test_results: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Return each ``gene`` per comparison, flagged ``significant`` if any of its rows is a hit."""
    mentions = gene_mentions(
        test_results.selectExpr(*by, "gene", f"{is_significant(cutoffs)} AS hit")
    )
    return aggregate_by(mentions, [*by, "gene"], significant="bool_or(hit)")


def flag_genes(
    proteins: DataFrame, genes: DataFrame, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Like :func:`measured_genes`, but use a precomputed table of significant ``genes``."""
    mentions = gene_mentions(proteins.selectExpr(*by, "gene", "false AS hit"))
    flagged = mentions.union(genes.selectExpr(*by, "gene", "true"))
    return aggregate_by(flagged, [*by, "gene"], significant="bool_or(hit)")


def background_genes(measured: DataFrame) -> DataFrame:
    """Return the measured genes that are not significant, excluding ambiguous symbols."""
    return (
        drop_ambiguous_symbols(measured).filter("NOT significant").drop("significant")
    )


def leading_genes(hits: DataFrame, by: Keys = STUDY_KEYS, k: int = 30) -> DataFrame:
    """Return the top ``k`` distinct genes among the hits, ranked by descending ``log2fc``."""
    mentions = drop_ambiguous_symbols(
        explode_genes(hits).withColumn("gene", F.col("symbol"))
    )
    first_mentions = aggregate_by(
        mentions,
        [*by, "gene"],
        mention="min(struct(-log2fc, row_id, piece_no, log2fc))",
    )
    top_genes = top_k(first_mentions, by, ["mention"], k)
    return top_genes.select(*by, "gene", "rank", "mention.row_id", "mention.log2fc")


def recurrent_genes(
    test_results: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, by: Keys = STUDY_KEYS
) -> DataFrame:
    """For each gene with at least one hit, count the studies in which it was measured, significant,
    upregulated and downregulated, and average the fold changes of its hits.
    """
    change_sql = f"IF({is_significant(cutoffs)}, log2fc, NULL) AS change"
    per_study = aggregate_by(
        gene_mentions(test_results.selectExpr(*by, "gene", change_sql)),
        [*by, "gene"],
        hits="count(change)",
        total="sum(change)",
        highest="max(change)",
        lowest="min(change)",
    )
    return aggregate_by(
        per_study,
        ["gene"],
        studies_measured="count(*)",
        studies_significant="count_if(hits > 0)",
        studies_up="count_if(highest > 0)",
        studies_down="count_if(lowest < 0)",
        mean_log2fc="try_divide(sum(total), sum(hits))",
    ).filter("studies_significant > 0")


def annotation_coverage(
    proteins: DataFrame, by: Keys = STUDY_KEYS, **sources: DataFrame
) -> DataFrame:
    """Count each comparison's symbols and how many of them match each annotation source.

    Each keyword argument maps an output column name to a table with normalized symbols in ``gene``.
    Also counts rows with no symbol (``unnamed_rows``) and symbols in no source (``unmatched``).
    """
    tagged_sources = [
        df.selectExpr("gene", f"{i} AS source") for i, df in enumerate(sources.values())
    ]
    flags = {name: f"bool_or(source = {i})" for i, name in enumerate(sources)}
    annotations = aggregate_by(
        reduce(DataFrame.union, tagged_sources).filter("gene IS NOT NULL"),
        ["gene"],
        **flags,
    )

    mentions = proteins.selectExpr(
        *by, f"explode_outer({split_symbols('gene')}) AS gene"
    )
    mention_counts = aggregate_by(mentions, [*by, "gene"], mentions="count(*)")
    return aggregate_by(
        skew_join(mention_counts, annotations, ["gene"], "left"),
        by,
        unnamed_rows="sum(IF(gene IS NULL, mentions, 0))",
        genes="count(gene)",
        **{name: f"count_if({name})" for name in sources},
        unmatched=f"count(gene) - count_if({' OR '.join(sources)})",
    )
