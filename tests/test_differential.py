import random

import numpy as np
import pytest

from pairomics import Cutoffs, Design
from pairomics.operators import calls, genes
from pairomics.operators.differential import (
    differential_expression,
    differential_expression_from_arrays,
    log2_ratio,
    welch_ttest,
)
from pairomics.operators.fdr import bh_adjust
from pairomics.operators.profiles import row_zscores
from pairomics.settings import InvalidInput
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    get_final_plan,
    frame,
    collect_rows,
)

# Gene, intensities and hand-computed results (log2fc, pair count, t, p, adjusted p, unpaired p).
WORKED_EXAMPLES = [
    (
        "TP53",
        (10, 11, 12, 12, 13.5, 13.9),
        (2.133333, 3, 11.494739, 0.007484, 0.010477, 0.059382),
    ),
    (
        "a1; B1",
        (15, 15.2, 14.9, 13, 13.1, 13.1),
        (-1.966667, 3, -22.299904, 0.002005, 0.004678, 0.000629),
    ),
    ("EGFR", (8, 9, 10, 9, 8, 10.3), (0.1, 3, 0.170664, 0.880192, 0.880192, 0.915229)),
    (None, (5, 5.5, 6, 6.1, 6.7, 7), (1.1, 3, 19.052559, 0.002743, 0.004801, 0.048777)),
    ("MYC;T", (7, 7, 7, 8, 8, 8), (1.0, 3, INF, 0.0, 0.0, 0.0)),
    ("ACTB", (9, 9, 9, 9, 9, 9), (0.0, 3, None, None, None, None)),
    (
        "KRAS;TP53",
        (6, NAN, 7, 7, 9, 8.2),
        (1.566667, 2, 11.0, 0.057716, 0.067335, 0.137065),
    ),
    (
        "CDK1",
        (4, 4.1, 4.2, 4.3, 4.41, 4.49),
        (0.3, 3, 51.961524, 0.00037, 0.001296, 0.019858),
    ),
    ("ATM", (None, None, None, 5, 6, 7), (None, 0, None, None, None, None)),
]


@pytest.fixture
def proteins(spark):
    rows = [
        (n, 1, f"P{n}", gene, *values)
        for n, (gene, values, _) in enumerate(WORKED_EXAMPLES, 1)
    ]
    return frame(spark, "protein_intensities", rows)


def test_statistics_match_hand_computed_values(proteins):
    adjusted_df = bh_adjust(differential_expression(proteins))
    paired = collect_rows(
        adjusted_df, "row_id", "log2fc", "n_pairs", "t_stat", "p_value", "p_adjusted"
    )
    unpaired = dict(collect_rows(welch_ttest(proteins), "row_id", "p_value"))
    assert_same_rows(
        [(*row, unpaired[row[0]]) for row in paired],
        [(n, *expected) for n, (_, _, expected) in enumerate(WORKED_EXAMPLES, 1)],
        absolute=1e-6,
    )
    ratios = dict(collect_rows(log2_ratio(adjusted_df), "row_id", "log2_ratio"))
    assert [ratios[1], ratios[2]] == pytest.approx([-0.255730, 0.202274], abs=1e-6)


def test_hit_counts_rankings_and_gene_lists_match_worked_examples(proteins):
    stats_df = differential_expression(proteins)
    hits_df = calls.significant(stats_df)

    def get_ranked_ids(ranked_df):
        return [
            row_id for _, row_id in sorted(collect_rows(ranked_df, "rank", "row_id"))
        ]

    assert collect_rows(calls.count_hits(stats_df)) == [(1, 9, 5, 4, 1)]
    assert get_ranked_ids(calls.rank_significant(hits_df)) == [1, 7, 4, 5, 2]
    assert get_ranked_ids(calls.get_top_hits(hits_df, k=3)) == [1, 2, 7]
    log2fc_by_gene = dict(
        collect_rows(genes.significant_genes(hits_df), "gene", "min_log2fc")
    )
    assert sorted(log2fc_by_gene) == ["A1", "B1", "KRAS", "MYC", "T", "TP53"]
    assert log2fc_by_gene["TP53"] == pytest.approx(1.566667)
    background_df = genes.background_genes(genes.measured_genes(stats_df))
    assert sorted(collect_rows(background_df, "gene")) == [
        ("ACTB",),
        ("ATM",),
        ("CDK1",),
        ("EGFR",),
    ]


def test_p_cutoff_is_exclusive_and_fold_change_cutoff_is_inclusive(spark):
    cases = [
        (0.01, 0.8, "Upregulated"),
        (0.01, -0.7, "Downregulated"),
        (0.2, 1.0, "Nonsignificant"),
        (0.01, 0.3, "Nonsignificant"),
        (0.1, 1.0, "Nonsignificant"),
        (0.01, 0.585, "Upregulated"),
        (0.01, -0.585, "Downregulated"),
        (None, 1.0, "Nonsignificant"),
        (0.01, None, "Nonsignificant"),
    ]
    stats_df = frame(spark, "p_value double, log2fc double", cases)
    assert_same_rows(collect_rows(calls.classify(stats_df)), cases)
    expected_hits = [case[:2] for case in cases if case[2] != "Nonsignificant"]
    assert_same_rows(collect_rows(calls.significant(stats_df)), expected_hits)


@pytest.mark.parametrize("pairs", [1, 2, 3, 7])
def test_supports_arbitrary_pair_counts_and_column_names(spark, pairs):
    rng = random.Random(pairs)
    design = Design(
        [f"WT {n}" for n in range(pairs)], [f"Grade2.{n}" for n in range(pairs)]
    )
    values = [
        [
            None if rng.random() < 0.2 else round(rng.gauss(20, 1), 4)
            for _ in design.samples
        ]
        for _ in range(60)
    ]
    schema = ", ".join(["n int", *(f"`{name}` double" for name in design.samples)])
    wide_df = frame(spark, schema, [(n, *row) for n, row in enumerate(values)])
    arrays_df = frame(
        spark,
        "n int, control array<double>, `case` array<double>",
        [(n, row[:pairs], row[pairs:]) for n, row in enumerate(values)],
    )
    columns = ("n", "log2fc", "t_stat", "p_value")
    stats = collect_rows(differential_expression(wide_df, design), *columns)

    for n, _, t_stat, _ in stats:
        diffs = [
            case - ctrl
            for ctrl, case in zip(values[n], values[n][pairs:])
            if None not in (ctrl, case)
        ]
        std_error = (
            np.std(diffs, ddof=1) / len(diffs) ** 0.5 if len(diffs) > 1 else None
        )
        assert t_stat == (std_error and pytest.approx(np.mean(diffs) / std_error))
    assert_same_rows(
        collect_rows(differential_expression_from_arrays(arrays_df), *columns), stats
    )
    swapped_df = differential_expression(wide_df, Design(design.case, design.control))
    assert_same_rows(
        collect_rows(swapped_df.selectExpr("n", "-log2fc", "-t_stat", "p_value")), stats
    )
    assert welch_ttest(wide_df, design).filter("p_value <= 0 OR p_value > 1").isEmpty()


def test_constant_rows_have_null_z_scores_unless_constant_as_zero(proteins):
    default_z = dict(collect_rows(row_zscores(proteins), "row_id", "z_s1"))
    zero_filled_z = dict(
        collect_rows(row_zscores(proteins, constant_as_zero=True), "row_id", "z_s1")
    )
    assert (default_z[1], default_z[6], default_z[7]) == (
        pytest.approx(-1.538031),
        None,
        None,
    )
    assert zero_filled_z == {**default_z, 6: 0.0}


def test_three_pair_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    intensities_df = spark.read.parquet(f"{sample_dir}/protein_intensities.parquet")
    hits_df = calls.significant(differential_expression(intensities_df)).filter(
        "study_id = 2"
    )
    plan = get_final_plan(hits_df.select("row_id"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(study_id,2)" in plan and "protein_id" not in plan


@pytest.mark.parametrize(
    "make",
    [
        lambda: Design(["a", "b"], ["c"]),
        lambda: Design([], []),
        lambda: Design(["a"], ["a"]),
        lambda: Cutoffs(p=0),
        lambda: Cutoffs(log2fc=NAN),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(InvalidInput):
        make()
