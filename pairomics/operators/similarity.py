"""Pairwise study similarity based on the fold changes of shared genes.

A plain self-join on gene would produce nearly every study pair, because a few genes occur in almost
all studies. Prefix filtering avoids this: a pair needs more than ``min_shared`` shared genes, so
each study can hold out that many of its most frequent genes and every qualifying pair still matches
on another. The self-join on the remaining genes is tiled to spread frequent genes across tasks,
which immediately aggregate their tiles to moments. The held-out genes are then compared only for
these candidate pairs, and the two sets of moments are merged (Chan, Golub and LeVeque, 1979).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.operators.calls import is_significant
from pairomics.operators.genes import gene_mentions
from pairomics.operators.ranking import top_k
from pairomics.operators.skew import skew_join
from pairomics.operators.tiles import tiled_self_join
from pairomics.settings import DEFAULT_CUTOFFS, STUDY_KEYS, Cutoffs
from pairomics.workspace import materialize

# Values whose range is below this threshold are treated as constant.
_MIN_SPAN = 1e-6
_PAIR_KEYS = ["study_a", "study_b"]


def similar_studies(
    test_results: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, min_shared: int = 10
) -> DataFrame:
    """Return the pairs (``study_a``, ``study_b``) with more than ``min_shared`` ``shared_genes``.

    Each pair has the Pearson ``correlation`` of those genes' mean fold changes and the number that
    are significant in both studies, ``shared_hits``. The correlation is null if either study's
    values are constant over the shared genes.
    """
    flagged = test_results.selectExpr(
        "study_id", "gene", "log2fc", f"{is_significant(cutoffs)} AS hit"
    )
    values = aggregate_by(
        gene_mentions(flagged),
        ["study_id", "gene"],
        value="avg(log2fc)",
        hit="bool_or(hit)",
    )
    return compare_studies(values.filter("value IS NOT NULL"), min_shared)


def compare_studies(values: DataFrame, min_shared: int) -> DataFrame:
    """Compute :func:`similar_studies` from one ``value`` and ``hit`` per ``study_id`` and ``gene``."""
    values = materialize(values.select("study_id", "gene", "value", "hit"))
    with_counts = skew_join(
        values, aggregate_by(values, ["gene"], studies="count(*)"), ["gene"]
    )
    held_out = materialize(
        top_k(with_counts, STUDY_KEYS, [F.desc("studies"), "gene"], min_shared)
    )
    remaining = materialize(values.join(held_out, ["study_id", "gene"], "left_anti"))

    tiled = tiled_self_join(remaining, "gene", "study_id")
    candidates = materialize(
        _compute_pair_moments(
            add_columns(tiled, study_a="a.study_id", study_b="b.study_id"), "rest"
        )
    )
    held_out_moments = _compute_pair_moments(
        _join_held_out_genes(candidates.select(_PAIR_KEYS), held_out, remaining),
        "aside",
    )
    return _merge_moments(candidates.join(held_out_moments, _PAIR_KEYS, "left")).filter(
        f"shared_genes > {min_shared}"
    )


def _join_held_out_genes(
    pairs: DataFrame, held_out: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Return each pair's structs ``a`` and ``b`` for the shared genes held out by either study.

    All studies use the same gene ordering, so a gene can be in a study's ``remaining`` rows only if
    it is rarer than all of that study's held-out genes. Only such genes are looked up there.
    """
    with_rarity = add_columns(held_out, rarity="struct(-studies AS fewer, gene)")
    gene_lists = aggregate_by(
        with_rarity,
        STUDY_KEYS,
        genes="collect_list(struct(gene, rarity, value, hit))",
        rarest="max(rarity)",
    )
    gene_lists = materialize(
        add_columns(gene_lists, names="genes.gene").withColumnRenamed(
            "study_id", "study"
        )
    )
    for side in "ab":
        suffixed = gene_lists.toDF(*(f"{name}_{side}" for name in gene_lists.columns))
        pairs = skew_join(pairs, suffixed, [f"study_{side}"])

    columns = [
        *_PAIR_KEYS,
        *(f"struct({side}.value, {side}.hit) AS {side}" for side in "ab"),
    ]
    exploded = {
        side: pairs.selectExpr("*", f"explode(genes_{side}) AS {side}") for side in "ab"
    }
    matched = add_columns(
        exploded["a"], at="int(array_position(names_b, a.gene))"
    ).filter("at > 0")
    shared = add_columns(matched, b="genes_b[at - 1]").selectExpr(*columns)
    for own, other in ("ab", "ba"):
        probe = (
            exploded[own]
            .filter(f"{own}.rarity > rarest_{other}")
            .select(*_PAIR_KEYS, own, f"{own}.gene")
        )
        lookup = remaining.selectExpr(
            f"study_id AS study_{other}", "gene", f"struct(value, hit) {other}"
        )
        shared = shared.union(
            skew_join(probe, lookup, [f"study_{other}", "gene"]).selectExpr(*columns)
        )
    return shared


def _compute_pair_moments(shared: DataFrame, output_col: str) -> DataFrame:
    """Aggregate each pair's counts, means, extrema and centred sums of products into one struct."""
    fields = [
        "count(*) AS n",
        "count_if(a.hit AND b.hit) AS hits",
        "count(*) * covar_pop(a.value, b.value) AS ab",
        *(f"count(*) * var_pop({side}.value) AS {side}{side}" for side in "ab"),
        *(
            f"{agg}({side}.value) AS {agg}_{side}"
            for side in "ab"
            for agg in ("avg", "min", "max")
        ),
    ]
    return aggregate_by(
        shared, _PAIR_KEYS, **{output_col: f"struct({', '.join(fields)})"}
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge the partial moments ``rest`` and ``aside`` (nullable) into similarity metrics."""

    def comoment_sql(x: str, y: str) -> str:
        delta_product = " * ".join(
            f"(rest.avg_{side} - aside.avg_{side})" for side in (x, y)
        )
        correction = f"{delta_product} * rest.n * aside.n / (rest.n + aside.n)"
        return f"(rest.{x}{y} + nvl(aside.{x}{y} + {correction}, 0))"

    def range_sql(side: str) -> str:
        max_value = f"greatest(rest.max_{side}, aside.max_{side})"
        return f"{max_value} - least(rest.min_{side}, aside.min_{side})"

    has_variance = " AND ".join(f"{range_sql(side)} >= {_MIN_SPAN}" for side in "ab")
    denominator = " * ".join(f"sqrt({comoment_sql(side, side)})" for side in "ab")
    pearson = f"try_divide({comoment_sql('a', 'b')}, {denominator})"
    return moments.selectExpr(
        *_PAIR_KEYS,
        "rest.n + nvl(aside.n, 0) AS shared_genes",
        f"IF({has_variance}, greatest(-1, least(1, {pearson})), NULL) AS correlation",
        "rest.hits + nvl(aside.hits, 0) AS shared_hits",
    )
