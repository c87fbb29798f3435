"""Preranked gene set enrichment analysis (GSEA; Subramanian et al., 2005).

A running sum over the ranked genes increases at each term member by its share of the members'
absolute fold change, and decreases by a constant step at non-members. The enrichment score is the
sum's largest deviation from zero. It is compared with a null distribution from random gene sets of
the same size, which is shared by all terms of that size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.functions.text import join_with_semicolons
from pairomics.operators.genes import gene_mentions
from pairomics.operators.ranking import rank_within
from pairomics.operators.skew import skew_join
from pairomics.session import get_parallelism
from pairomics.settings import STUDY_KEYS, Keys
from pairomics.workspace import materialize

_MAX_BATCH_CELLS = 2**21
_CACHE_BLOCK_CELLS = 2**15
_SIZES_PER_BAND = 512
_EXTREMUM_SCHEMA = "struct<score: double, member: bigint>"


def get_largest_fold_changes(
    test_results: DataFrame, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Return the largest-magnitude ``log2fc`` per ``gene``, breaking ties by lowest ``row_id``."""
    mentions = gene_mentions(test_results.select(*by, "gene", "row_id", "log2fc"))
    largest_log2fc = (
        "min(IF(log2fc IS NULL, NULL, struct(-abs(log2fc), row_id, log2fc))).log2fc"
    )
    return aggregate_by(mentions, [*by, "gene"], log2fc=largest_log2fc).dropna(
        subset="log2fc"
    )


def ranked_enrichment(
    fold_changes: DataFrame,
    members: DataFrame,
    family: Keys,
    by: Keys = STUDY_KEYS,
    draws: int = 1000,
) -> DataFrame:
    """Compute each term's ``term_size``, ``score``, ``leading_edge`` and a permutation ``p_value``
    from ``draws`` random gene sets.

    For each family, the genes of ``fold_changes`` annotated in it are ranked by descending fold
    change. Terms containing none or all of those genes are dropped. The leading edge lists a term's
    members up to the extremum, or from the extremum onward if the score is negative. A task
    processes one ranking at a time, whose length is bounded by the number of genes in the family.
    """
    keys = [*by, *family]
    members = materialize(members.distinct())
    annotated = materialize(
        skew_join(fold_changes, members.select(*family, "gene").distinct(), ["gene"])
    )
    ranked = materialize(rank_within(annotated, keys, [F.desc("log2fc"), "gene"]))
    sorted_genes = "sort_array(collect_list(struct(rank, abs(log2fc) AS weight, gene)))"
    gene_counts = aggregate_by(ranked, keys, genes="count(*)")
    terms = aggregate_by(
        skew_join(ranked, members, [*family, "gene"]),
        [*keys, "term"],
        held=sorted_genes,
    )
    terms = skew_join(
        add_columns(terms, term_size="bigint(size(held))"), gene_counts, keys
    )

    extremum = F.arrow_udf(_find_term_extrema, _EXTREMUM_SCHEMA)(
        "held.rank", "held.weight", "genes"
    )
    leading_edge = """IF(extreme.score < 0, slice(held.gene, int(extreme.member) + 1, size(held)),
        slice(held.gene, 1, int(extreme.member) + 1))"""
    scored = materialize(
        terms.filter("term_size < genes")
        .withColumn("extreme", extremum)
        .selectExpr(
            *keys,
            "term",
            "term_size",
            "extreme.score",
            f"{join_with_semicolons(leading_edge)} leading_edge",
        )
    )

    # Terms in a size band share permutations. Only rankings with very large terms span several bands.
    observed = aggregate_by(
        add_columns(scored, band=f"term_size div {_SIZES_PER_BAND}"),
        [*keys, "band"],
        asked="collect_set(struct(term_size, score))",
    )
    weights = aggregate_by(ranked, keys, weights=f"{sorted_genes}.weight")
    tasks = skew_join(observed, weights, keys).repartition(
        get_parallelism(observed), *keys, "band"
    )
    schema = (
        f"{scored.select(*keys, 'term_size', 'score').schema.toDDL()}, p_value double"
    )
    p_values = tasks.mapInArrow(partial(_p_values, keys=keys, draws=draws), schema)
    return skew_join(scored, p_values, [*keys, "term_size", "score"])


def _find_term_extrema(ranks: pa.Array, weights: pa.Array, genes: pa.Array) -> pa.Array:
    sizes = np.asarray(ranks.value_lengths())
    scores = np.zeros(len(sizes))
    member_indices = np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes):
        idx = np.flatnonzero(sizes == size)
        rank, weight = (
            np.reshape(c.take(idx).flatten(), (-1, size)) for c in (ranks, weights)
        )
        scores[idx], member_indices[idx] = _find_running_sum_extrema(
            rank - 1, weight, np.asarray(genes)[idx, None]
        )
    return pa.StructArray.from_arrays([scores, member_indices], ["score", "member"])


def _find_running_sum_extrema(
    positions: np.ndarray, weights: np.ndarray, genes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running sum's extremum and its member index per row of ascending ``positions``.

    Minima occur just before a member and maxima just after one. Ties resolve to the earliest.
    """
    num_sets, size = positions.shape
    totals = weights.sum(axis=1, keepdims=True)
    increments = np.divide(
        weights, totals, out=np.full(weights.shape, 1 / size), where=totals > 0
    )
    running_sum = increments.cumsum(axis=1) - (
        positions - np.arange(size)
    ) / np.maximum(genes - size, 1)
    candidates = np.stack([running_sum - increments, running_sum], axis=2).reshape(
        num_sets, -1
    )
    extremum_idx = np.abs(candidates).round(9).argmax(axis=1)
    return candidates[np.arange(num_sets), extremum_idx], extremum_idx // 2


def _p_values(
    batches: Iterator[pa.RecordBatch], keys: Keys, draws: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        p_values = []
        for observed, weights in zip(batch["asked"], batch["weights"]):
            sizes, scores = map(np.asarray, observed.values.flatten())
            exceedances = _count_exceedances(
                np.asarray(weights.values), sizes, scores, draws
            )
            p_values.append((exceedances + 1) / (draws + 1))
        parent_keys = batch.select(keys).take(batch["asked"].value_parent_indices())
        columns = [
            *parent_keys.columns,
            *batch["asked"].flatten().flatten(),
            np.concatenate(p_values),
        ]
        yield pa.record_batch(columns, names=[*keys, "term_size", "score", "p_value"])


def _count_exceedances(
    weights: np.ndarray, sizes: np.ndarray, scores: np.ndarray, draws: int
) -> np.ndarray:
    """Count the same-size random sets whose score is at least as extreme as each observed score.

    The random sets are prefixes of random permutations.
    """
    rng = np.random.default_rng(len(weights))
    counts = np.zeros(len(sizes), np.int64)
    batch_size = max(_MAX_BATCH_CELLS // sizes.max(), 1)
    abs_scores = np.abs(scores).round(9)
    for start in range(0, draws, batch_size):
        permutations = _sample_permutations(
            rng, len(weights), min(batch_size, draws - start), sizes.max()
        )
        for size in np.unique(sizes):
            block_size = max(_CACHE_BLOCK_CELLS // size, 1)
            blocks = (
                permutations[i : i + block_size, :size]
                for i in range(0, len(permutations), block_size)
            )
            null_scores = np.sort(
                np.concatenate(
                    [_compute_abs_scores(weights, block) for block in blocks]
                ).round(9)
            )
            counts[sizes == size] += len(null_scores) - np.searchsorted(
                null_scores, abs_scores[sizes == size]
            )
    return counts


def _sample_permutations(
    rng: np.random.Generator, genes: int, draws: int, kept: int
) -> np.ndarray:
    """Return the first ``kept`` elements of ``draws`` random permutations of the gene positions."""
    permutations = np.empty((draws, kept), np.int32)
    block_size = max(_CACHE_BLOCK_CELLS // genes, 1)
    positions = np.tile(np.arange(genes), (min(block_size, draws), 1))
    for i in range(0, draws, block_size):
        permutations[i : i + block_size] = rng.permuted(positions[: draws - i], axis=1)[
            :, :kept
        ]
    return permutations


def _compute_abs_scores(weights: np.ndarray, gene_sets: np.ndarray) -> np.ndarray:
    """Return the absolute :func:`_find_running_sum_extrema` score per row of unsorted positions.

    Sets are transposed to columns so that each step is vectorised across sets, even small ones.
    """
    positions = np.sort(gene_sets, axis=1).T.astype(np.intp, order="C")
    size = len(positions)
    increments = weights.take(positions)
    totals = increments.sum(axis=0)
    if (zero_weight := ~(totals > 0)).any():
        increments[:, zero_weight], totals[zero_weight] = 1, size
    increments /= totals
    positions -= np.arange(size)[:, None]
    running_sum = increments.cumsum(axis=0)
    running_sum -= positions / max(len(weights) - size, 1)
    increments -= running_sum
    return np.maximum(running_sum.max(axis=0), increments.max(axis=0))
