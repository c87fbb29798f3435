"""Tests that permutations are generated once per ranking and scored exactly in bounded memory."""

import tracemalloc

import numpy as np
import pytest

from pairomics.operators import ranked_enrichment as ranked
from tests import brute_force
from tests.helpers import frame, collect_rows


def test_terms_of_typical_sizes_share_permutations_per_ranking(spark, monkeypatch):
    ranking_count = spark.sparkContext.accumulator(0)
    original_p_values = ranked._p_values

    def p_values_spy(batches, **kwargs):
        for batch in batches:
            ranking_count.add(batch.num_rows)
            yield from original_p_values([batch], **kwargs)

    monkeypatch.setattr(ranked, "_p_values", p_values_spy)
    fold_changes = [
        (study_id, f"G{n}", n / 10 - 2) for study_id in (1, 2) for n in range(40)
    ]
    members = [
        ("human", f"T{size}", f"G{n}")
        for size in (1, 3, 9, 27, 40)
        for n in range(size)
    ]
    scored_df = ranked.ranked_enrichment(
        frame(spark, "study_id bigint, gene string, log2fc double", fold_changes),
        frame(spark, "organism string, term string, gene string", members),
        ["organism"],
    )
    assert len(collect_rows(scored_df)) == 8
    assert ranking_count.value == 2


@pytest.mark.parametrize("unchanged", [0, 50, 60])
def test_exceedance_counts_match_brute_force_running_sum(unchanged):
    weights = np.random.default_rng(0).exponential(size=60) * (
        np.arange(60) >= unchanged
    )
    sizes = np.array([1, 2, 2, 9, 59])
    scores = np.array([1.0, -0.8, 0.5, 0.6, -0.7])
    permutations = np.random.default_rng(60).permuted(
        np.tile(np.arange(60), (700, 1)), axis=1
    )

    def count_exceedances(size, score):
        masks = (
            np.isin(np.arange(60), permutation[:size]) for permutation in permutations
        )
        null_scores = [
            brute_force.running_sum_extreme(weights, mask)[0] for mask in masks
        ]
        return (np.abs(null_scores).round(9) >= abs(score)).sum()

    expected = list(map(count_exceedances, sizes, scores))
    assert ranked._count_exceedances(weights, sizes, scores, 700).tolist() == expected


def test_permutation_scoring_has_bounded_peak_memory():
    tracemalloc.start()
    try:
        ranked._count_exceedances(
            np.ones(2000), np.array([5, 500]), np.array([0.5, 0.1]), 1000
        )
        assert tracemalloc.get_traced_memory()[1] < 8 * 2**20
    finally:
        tracemalloc.stop()
