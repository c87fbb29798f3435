import pytest
from pyspark.sql import functions as F
from pairomics.operators.motifs import (
    find_library_carriers,
    get_latest_sequences,
    scan_library,
    scan_motifs,
)
from tests.helpers import frame, collect_rows


def test_matches_are_greedy_and_do_not_overlap(spark):
    cases = [
        ("SSSSSSS", "CK1", 2, "0;3"),
        ("KSAKTRS", "PKC", 3, "0;3;5"),
        ("RRRRPAKKLP", "SH3", 2, "1;6"),
        ("KWKYKKKA", "KAc", 2, "4;6"),
        ("lalAAA", "UBA", 0, ""),
        ("A" * 34_997 + "LAL", "UBA", 1, "34997"),
    ]
    sequences_df = frame(
        spark, "protein_sequences", [(n, "G", c[0]) for n, c in enumerate(cases)]
    )
    actual = collect_rows(
        scan_motifs(sequences_df), "seq_id", "motif", "hits", "positions"
    )
    assert len(actual) == 13 * len(cases)
    assert {(n, *case[1:]) for n, case in enumerate(cases)} <= set(actual)


@pytest.mark.parametrize("page_size", [2, 100])
def test_scan_library_covers_all_pages_and_skips_invalid_patterns(spark, page_size):
    patterns = ["[A-", "A{3,1}", "*A", None, "", "K*", "^A", "A$", "C.", "C.", "W"]
    library_df = frame(
        spark, "motif_library", [(f"m{n}", p) for n, p in enumerate(patterns)]
    )
    sequences_df = frame(
        spark, "protein_sequences", [(1, "G", "AKKCA"), (2, "G", "GA\n"), (3, "G")]
    )
    matches_df = scan_library(sequences_df, library_df, page_size)
    expected = [
        (1, "m5", "1"),
        (1, "m6", "0"),
        (1, "m7", "4"),
        (1, "m8", "3"),
        (1, "m9", "3"),
    ]
    assert sorted(collect_rows(matches_df, "seq_id", "motif", "positions")) == expected
    assert scan_library(sequences_df, library_df.limit(0)).columns == matches_df.columns


def test_library_carriers_match_full_scan(spark):
    patterns = [
        "[A-",
        None,
        "",
        "K*",
        "K{0,2}",
        "^A",
        "A$",
        "C.",
        "C.",
        "W",
        "(?<=K)C",
        "A.C",
    ]
    library_df = frame(
        spark, "motif_library", [(f"m{n}", p) for n, p in enumerate(patterns)]
    )
    # Synthetic sequences, some malformed with line terminators.
    rows = [
        (n, f"G{n}", seq) for n, seq in enumerate(["AKKCA", "GA\n", "A\rC", "D", None])
    ]
    latest_df = get_latest_sequences(frame(spark, "protein_sequences", rows))
    expected = sorted(
        collect_rows(scan_library(latest_df, library_df), "gene", "motif")
    )
    assert len(expected) == 9
    assert (
        sorted(collect_rows(find_library_carriers(latest_df, library_df, page_size=6)))
        == expected
    )
    assert collect_rows(find_library_carriers(latest_df, library_df.limit(0))) == []


def test_partition_size_stays_bounded_as_sequence_count_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "pairomics.operators.motifs._SEARCH_PER_TASK", 200 * 5, raising=False
    )
    n_genes = 200 * 3 * spark.sparkContext.defaultParallelism
    sequences_df = frame(
        spark, "protein_sequences", [(n, f"G{n}", "AKKCA") for n in range(n_genes)]
    )
    library_df = frame(spark, "motif_library", [("m", "KC")])
    matches_df = find_library_carriers(get_latest_sequences(sequences_df), library_df)
    partition_sizes = [
        size
        for _, size in collect_rows(matches_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == n_genes and max(partition_sizes) < 300
