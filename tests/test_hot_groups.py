"""Tests that skewed groups produce correct results and are distributed across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from pairomics.functions.expressions import aggregate_by
from pairomics.operators.fdr import approximate_bh, bh_adjust
from pairomics.operators.ranking import rank_in_slices, rank_within, top_k
from pairomics.operators.skew import skew_join, salted_join, split_by_size
from tests import brute_force
from tests.helpers import assert_same_rows, get_final_plan, frame, collect_rows


@pytest.fixture(scope="module")
def p_values():
    """Return skewed rows with one dominant study and one heavily repeated p-value."""
    rng = random.Random(4)

    def sample_p_value():
        random_values = [rng.random(), rng.random() ** 9]
        return rng.choice([0.03, 0.03, 0.03, 0.0, 1.0, None, *random_values])

    return [
        (n, rng.choice([1] * 20 + [2, 3]), sample_p_value()) for n in range(300)
    ] + [(300, 4, None)]


@pytest.fixture
def tests_table(spark, p_values):
    return frame(
        spark, "row_id bigint, study_id bigint, p_value double", p_values
    ).repartition(3)


def group_by_study(p_values):
    return brute_force.group_by_key((row[1], row) for row in p_values).values()


def compute_exact_fdr(p_values):
    return [
        (*row, q)
        for study_rows in group_by_study(p_values)
        for row, q in zip(
            study_rows, brute_force.benjamini_hochberg([row[2] for row in study_rows])
        )
    ]


def test_bh_adjust_matches_brute_force(tests_table, p_values, either_route):
    assert_same_rows(
        collect_rows(bh_adjust(tests_table)), compute_exact_fdr(p_values), absolute=0
    )


def test_approximate_bh_is_conservative_and_within_tolerance(tests_table, p_values):
    exact = {
        row_id: q for row_id, _, _, q in compute_exact_fdr(p_values) if q is not None
    }
    approx = dict(
        collect_rows(approximate_bh(tests_table, tolerance=0.5), "row_id", "p_adjusted")
    )
    assert approx.keys() == exact.keys()
    assert all(
        q * (1 - 1e-12) <= approx[row_id] <= min(1.5 * q, 1)
        for row_id, q in exact.items()
    )


def test_ranks_match_python_sort(tests_table, p_values, either_route, configure):
    order_by = [F.desc("p_value"), "row_id"]
    expected = [
        (*row, rank)
        for study_rows in group_by_study(p_values)
        for rank, row in enumerate(
            sorted(study_rows, key=lambda r: (r[2] is None, -(r[2] or 0))), 1
        )
    ]
    assert_same_rows(
        collect_rows(rank_within(tests_table, ["study_id"], order_by)), expected
    )
    expected_top_k = [row for row in expected if row[-1] <= 30]
    assert_same_rows(
        collect_rows(top_k(tests_table, ["study_id"], order_by, 30)), expected_top_k
    )
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    assert_same_rows(
        collect_rows(top_k(tests_table, ["study_id"], order_by, 30)), expected_top_k
    )


def test_tied_values_are_ranked_in_balanced_slices(spark):
    tied_df = spark.range(8000).selectExpr("1 AS study_id", "0.5d AS log2fc", "id")
    sizes_df = (
        rank_in_slices(tied_df, ["study_id"], ["log2fc", "id"])
        .groupBy("_slice")
        .count()
    )
    assert max(size for _, size in collect_rows(sizes_df)) < 2000


def test_top_k_applies_partial_limit_before_shuffle(tests_table):
    assert "Partial" in get_final_plan(top_k(tests_table, ["study_id"], ["row_id"], 5))


def test_split_by_size_isolates_only_oversized_groups(tests_table):
    small_df, large_df = split_by_size(tests_table, ["study_id"], limit=50)
    assert set(collect_rows(small_df, "study_id")) == {(2,), (3,), (4,)}
    assert set(collect_rows(large_df, "study_id")) == {(1,)}
    assert split_by_size(tests_table, ["study_id"], limit=300)[1] is None


def test_split_by_size_without_keys_treats_table_as_one_group(tests_table):
    small_df, large_df = split_by_size(tests_table, [], limit=300)
    assert (small_df.count(), large_df.count()) == (0, 301)
    assert split_by_size(tests_table, [], limit=301)[1] is None


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    genes_df = spark.range(4000).selectExpr("id AS study_id", "'HUB' AS gene")
    terms_df = frame(
        spark, "gene string, term string", [("HUB", "a"), ("HUB", "b"), ("RARE", "a")]
    )
    joined_df = salted_join(genes_df, terms_df, ["gene"], "study_id", salts=16)
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(
        skewed_df, aggregate_by(skewed_df, ["key"], size="count(*)"), ["key"], how
    )
    assert "skew=true" in get_final_plan(
        aggregate_by(joined_df, ["key"], total="sum(id * size)")
    )
