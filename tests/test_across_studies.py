"""Tests for meta-analysis and pairwise study similarity."""

import math
import random
import statistics
from fractions import Fraction
from itertools import combinations

import pytest

from pairomics.operators.meta_analysis import pool_effects, study_effects
from pairomics.operators.similarity import compare_studies
from pairomics.operators.tiles import tiled_self_join
from pairomics.plans.catalog import QUERIES
from pairomics.settings import DEFAULT_DESIGN, Design
from tests.helpers import NAN, assert_same_rows, frame, collect_rows, fetch_sql_rows


def reference_pooled_effect(studies):
    y, v = ([Fraction(value) for value in values] for values in zip(*studies))
    w = [1 / variance for variance in v]
    fixed_effect = sum(a * b for a, b in zip(w, y)) / sum(w)
    q = sum(a * (b - fixed_effect) ** 2 for a, b in zip(w, y))
    tau2 = max(0, (q - len(y) + 1) / (sum(w) - sum(a * a for a in w) / sum(w)))
    w_random = [1 / (variance + tau2) for variance in v]
    pooled = float(sum(a * b for a, b in zip(w_random, y)) / sum(w_random))
    std_error = float(sum(w_random)) ** -0.5
    return (
        len(y),
        pooled,
        std_error,
        float(tau2),
        math.erfc(abs(pooled) / std_error / math.sqrt(2)),
    )


def test_pooling_is_numerically_stable_when_one_study_dominates(spark):
    genes = {
        "AGREED": [(1.0, 0.5), (1.1, 0.5), (0.9, 0.7)],
        "DISPUTED": [(2.0, 0.01), (-1.0, 0.02), (0.5, 0.01)],
        "LOPSIDED": [(3.0, 2.5e-19), (1.0, 0.3), (0.2, 0.1)],
        "LONE": [(1.0, 1.0)],
    }
    rows = [(gene, *study) for gene, studies in genes.items() for study in studies]
    actual = pool_effects(
        frame(spark, "gene string, effect double, variance double", rows)
    )
    expected = [
        (gene, *reference_pooled_effect(genes[gene]))
        for gene in genes
        if gene != "LONE"
    ]
    assert_same_rows(
        collect_rows(actual.drop("p_adjusted")), expected, relative=1e-12, absolute=0
    )


def test_gene_effect_uses_most_complete_row_with_nonzero_variance(spark):
    rows = [
        (1, 1, "constant", "A;B", 1, 2, 3, 2, 3, 4),
        (2, 1, "two pairs", " a ;b;B", 0, 0, NAN, 1, 3, 5),
        (3, 1, "three pairs", "A", 0, 0, 0, 3, 6, 9),
        (4, 1, "later", "A", 0, 0, 0, 1, 2, 4),
        (5, 2, "one pair", "A", 0, None, 0, 1, 2, None),
    ]
    swapped_design = Design(DEFAULT_DESIGN.case, DEFAULT_DESIGN.control)
    for design, sign in ((DEFAULT_DESIGN, 1), (swapped_design, -1)):
        actual = study_effects(frame(spark, "protein_intensities", rows), design)
        assert sorted(collect_rows(actual)) == [
            (1, "A", sign * 6, 3),
            (1, "B", sign * 2, 1),
        ]


def test_tiled_self_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr("pairomics.operators.tiles.TILE_ROWS", 4)
    sizes = (1, 2, 4, 5, 8, 9, 40, 41)
    members = frame(
        spark, "size int, n int", [(size, n) for size in sizes for n in range(size)]
    )
    expected = [
        (size, *pair) for size in sizes for pair in combinations(range(size), 2)
    ]
    assert (
        sorted(
            collect_rows(tiled_self_join(members, "size", "n"), "a.size", "a.n", "b.n")
        )
        == expected
    )


def test_tiled_self_join_spreads_skewed_key_across_partitions(spark):
    studies = spark.range(3000).selectExpr("id AS study_id", "'HUB' AS gene")
    pairs = tiled_self_join(studies, "gene", "study_id").selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [n for _, n in collect_rows(pairs.groupBy("task").count())]
    assert sum(rows_per_task) == math.comb(3000, 2)
    assert len(rows_per_task) >= 8 and max(rows_per_task) < sum(rows_per_task) / 4


def test_similarity_is_independent_of_tile_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("pairomics.operators.tiles.TILE_ROWS", 2)
    actual = QUERIES["study_similarity"](spark, sample_dir)
    assert_same_rows(
        collect_rows(actual), fetch_sql_rows(sample_dir, "study_similarity")[1]
    )


def reference_pairwise_comparisons(studies, min_shared):
    for (id_a, study_a), (id_b, study_b) in combinations(enumerate(studies), 2):
        shared_genes = sorted(study_a.keys() & study_b.keys())
        if len(shared_genes) > min_shared:
            x, y = (
                [study[gene][0] for gene in shared_genes]
                for study in (study_a, study_b)
            )
            has_variance = min(max(x) - min(x), max(y) - min(y)) >= 1e-6
            shared_hits = sum(
                study_a[gene][1] and study_b[gene][1] for gene in shared_genes
            )
            yield id_a, id_b, len(shared_genes), (
                statistics.correlation(x, y) if has_variance else None
            ), shared_hits


@pytest.mark.parametrize("min_shared", [0, 4])
def test_common_gene_pruning_does_not_change_comparisons(spark, min_shared):
    rng = random.Random(min_shared)
    # Studies with different coverage prune different genes. Some have near-zero or zero variance.
    studies = [
        {
            f"G{n}": (20 + spread * rng.random(), rng.random() < 0.4)
            for n in range(30)
            if rng.random() < coverage * (1 - n / 35)
        }
        for coverage in (0.1, 0.3, 0.5, 0.7, 1) * 2
        for spread in (5, 1, 1e-4, 0)
    ]
    rows = [
        (study_id, gene, *study[gene])
        for study_id, study in enumerate(studies)
        for gene in study
    ]
    values_df = frame(
        spark, "study_id bigint, gene string, value double, hit boolean", rows
    )
    expected = list(reference_pairwise_comparisons(studies, min_shared))
    assert_same_rows(
        collect_rows(compare_studies(values_df, min_shared)),
        expected,
        relative=0,
        absolute=1e-9,
    )
