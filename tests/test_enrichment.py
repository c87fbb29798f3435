import pytest

from pairomics.operators import enrichment
from tests import brute_force
from tests.helpers import INF, assert_same_rows, frame, collect_rows

TERMS = {
    "A": [1, 2, 3, 6, 7],
    "B": [4, 5, 8, 9],
    "C": [1, *range(10, 19)],
    "D": [19, 20],
}


@pytest.fixture
def members(spark):
    valid_rows = [
        ("pathway", "rat", term, f" g{n}")
        for term, genes in TERMS.items()
        for n in genes
    ]
    dirty_rows = [
        valid_rows[0],
        ("pathway", "rat", "A", None),
        ("pathway", "rat", "A", " "),
    ]
    return enrichment.clean_memberships(
        frame(spark, "gene_sets", valid_rows + dirty_rows)
    )


@pytest.fixture
def query(spark):
    return frame(
        spark,
        "study_id bigint, gene string",
        [(1, f"G{n}") for n in (1, 2, 3, 4, 5, 99)],
    )


def test_enrichment_matches_worked_example(query, members):
    terms_df = enrichment.enrich(query, members, list_genes=True)
    assert_same_rows(
        collect_rows(
            terms_df,
            "term",
            "overlap_text",
            "genes",
            "p_value",
            "p_adjusted",
            "odds_ratio",
        ),
        [
            ("A", "3/5", "G1;G2;G3", 0.072626, 0.217879, 9.75),
            ("B", "2/4", "G4;G5", 0.248710, 0.373065, 4.333333),
            ("C", "1/10", "G1", 0.983746, 0.983746, 0.166667),
        ],
        absolute=1e-6,
    )


def test_explicit_universe_size_overrides_library_size(query, members):
    terms_df = enrichment.enrich(query, members, universe_size=20_000)
    expected = brute_force.hypergeometric_tail(3, 5, 5, 20_000)
    assert dict(collect_rows(terms_df, "term", "p_value"))["A"] == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_p_value_underflow_gives_infinite_combined_score(spark):
    schema = (
        "observed bigint, term_size bigint, query_size bigint, universe_size bigint"
    )
    scored_df = enrichment.score_overlaps(
        frame(spark, schema, [(900, 900, 900, 10**6)])
    )
    assert collect_rows(scored_df, "p_value", "combined_score") == [(0.0, INF)]


def test_overlap_text_is_parsed_into_integers(spark):
    input_df = frame(spark, "overlap_text string", [("3/120",), ("7",), (None,)])
    expected = [("3/120", 3, 120), ("7", 7, None), (None, None, None)]
    assert_same_rows(collect_rows(enrichment.parse_overlap(input_df)), expected)


def test_bubble_columns_are_derived_from_overlap_text_and_adjusted_p_value(spark):
    rows = [
        ("3/40", 0.01, 99),
        (" 12 / 300 ", 0.0, 99),
        ("7", None, 99),
        ("a/5", 1.0, 99),
    ]
    terms_df = frame(
        spark, "overlap_text string, p_adjusted double, observed bigint", rows
    )
    points_df = enrichment.add_bubble_columns(terms_df, enrichment.P_FLOOR)
    expected = [(3, 40, 2.0), (12, 300, 10.0), (7, None, None), (None, 5, 0.0)]
    assert_same_rows(
        collect_rows(points_df, "observed", "term_size", "neg_log10_padj"), expected
    )
