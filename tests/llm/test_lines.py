import random

import pytest
from pyspark.sql import functions as F

from pairomics.llm import crowds, queries
from pairomics.llm.edit_distance import banded_distance
from pairomics.llm.lines import deduplicate_lines
from tests.helpers import frame, collect_rows
from tests.llm.corpora import (
    assert_no_python_in_plans,
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

ALPHABET = "abcde é😀"


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_duplicate_lines(spark, texts, max_edits):
    """Return the positions of duplicate lines, using Spark's levenshtein on all similar-length pairs."""
    indexed_lines = [
        ((doc_id, line_no), line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(" \t\r\v\f")
    ]
    lines = frame(
        spark, "n int, line string", enumerate(line for _, line in indexed_lines)
    )
    lengths_expr = f"explode(sequence(length(line) - {max_edits}, length(line) + {max_edits})) AS size"
    earlier_lines = lines.selectExpr("n AS m", "line AS other", "length(line) AS size")
    pairs = (
        lines.selectExpr("*", lengths_expr).join(earlier_lines, "size").filter("m < n")
    )
    duplicates = (
        pairs.filter(F.levenshtein("line", "other", max_edits) >= 0)
        .select("n")
        .distinct()
    )
    return {indexed_lines[i][0] for (i,) in collect_rows(duplicates)}


def assert_lines_removed(actual, texts, expected):
    assert {
        (doc_id, line_no)
        for doc_id in actual
        for line_no in actual[doc_id].removed_lines
    } == expected
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in expected
        ]
        assert (actual[doc_id].n_lines, actual[doc_id].text) == (
            len(lines),
            "\n".join(retained_lines),
        )


@pytest.mark.parametrize("threshold", [0, 1, 2, 5, 30])
def test_bit_parallel_distance_matches_spark_levenshtein(spark, threshold):
    rng = random.Random(threshold)
    texts = ["".join(rng.choices(ALPHABET[: i % 7 + 2], k=i % 90)) for i in range(1500)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * threshold + 2)))
        for text in texts
    ]
    distances = frame(spark, "a string, b string", pairs).selectExpr(
        banded_distance("a", "b", threshold),
        f"least(levenshtein(a, b), {threshold + 1})",
    )
    assert all(actual == expected for actual, expected in collect_rows(distances))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_similarity_join_matches_brute_force(spark, monkeypatch, max_edits):
    monkeypatch.setattr("pairomics.llm.crowds.BLOCK_LINES", 8)
    rng = random.Random(max_edits)
    lengths = (1, 2, 3, 5, 8, 15, 16, 19, 20, 21, 31, 32, 33, 63, 64, 129)
    base_lines = [generate_text(length, 40, "abcde")[:length] for length in lengths]
    lines = [
        apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, 2 * max_edits + 1)
        )
        for _ in range(600)
    ]
    texts = [
        None,
        "",
        "\n \n\r\n",
        *("\n".join(lines[start : start + 6]) for start in range(0, 600, 6)),
    ]
    actual = collect_by_doc_id(deduplicate_lines(make_corpus(spark, texts), max_edits))
    texts = dict(enumerate(texts))
    assert_lines_removed(
        actual, texts, brute_force_duplicate_lines(spark, texts, max_edits)
    )


def test_detects_all_isolated_near_duplicate_pairs(spark):
    rng = random.Random(0)
    lines = [generate_text(i, 60)[: 22 + i % 120] for i in range(1500)]
    docs = make_corpus(
        spark, [f"{line}\n{apply_random_edits(rng, line, 2)}" for line in lines]
    )
    assert all(row.removed_lines == [1] for row in deduplicate_lines(docs).collect())


def generate_shipping_notes(count, digits):
    rng = random.Random(count)
    parcel_ids = ("".join(rng.choices(digits, k=40)) for _ in range(count))
    return [
        f"We have sent your parcel with the number {parcel_id} to you this morning"
        for parcel_id in parcel_ids
    ]


@pytest.mark.parametrize("digits, block_lines", [("0123456789abcdef", 1024), ("01", 3)])
def test_detects_all_pairs_when_skewed_bucket_is_split(
    spark, monkeypatch, digits, block_lines
):
    monkeypatch.setattr("pairomics.llm.crowds.BLOCK_LINES", block_lines)
    rng = random.Random(0)
    lines = generate_shipping_notes(2000, digits)
    variants = (
        line[:41] + apply_random_edits(rng, line[41:81], 2) + line[81:]
        for line in lines[:-50]
    )
    variants = [*variants, *(apply_random_edits(rng, line, 2) for line in lines[-50:])]
    docs = make_corpus(spark, map("\n".join, zip(lines, variants)))
    assert all(row.removed_lines == [1] for row in deduplicate_lines(docs).collect())


def test_comparisons_per_line_are_bounded_for_binary_digit_field(spark, monkeypatch):
    original_compare = crowds._with_earlier_partner
    comparisons = []
    num_lines = 30_000

    def count_comparisons(entries, max_edits):
        bucket_sizes = entries.groupBy("key", "exhaustive", "blocks").count()
        comparisons.extend(
            bucket_sizes.selectExpr(
                "sum(count * count / IF(exhaustive, 1, blocks))"
            ).first()
        )
        return original_compare(entries, max_edits)

    monkeypatch.setattr(crowds, "_with_earlier_partner", count_comparisons)
    deduplicate_lines(make_corpus(spark, generate_shipping_notes(num_lines, "01")))
    assert sum(comparisons) < 3 * crowds.BLOCK_LINES * num_lines


def test_deduplicates_short_and_megabyte_sized_lines(spark):
    long_line = generate_text(0, 180_000)
    pairs = [("All rights reserved.", "All rights reserved"), ("xy", "1x2y")]
    pairs.append((long_line, f"{long_line[:500_000]}é{long_line[500_000:]}"))
    docs = make_corpus(spark, [*map("\n".join, pairs), "345\n678", "語\né😀"])
    actual = collect_rows(deduplicate_lines(docs).orderBy("doc_id"), "removed_lines")
    assert actual == [([1],)] * len(pairs) + [([],), ([0, 1],)]


def test_deduplicates_many_lines_differing_only_by_counter(spark):
    docs = make_corpus(
        spark, [f"Order number {i:04} has been shipped" for i in range(10_000)]
    )
    assert collect_rows(deduplicate_lines(docs).filter("text != ''"), "doc_id") == [
        (0,)
    ]


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    texts = read_column_by_doc_id(sample_dir)
    actual = {}
    assert_no_python_in_plans(
        spark,
        lambda: actual.update(
            collect_by_doc_id(queries.repeated_lines(spark, sample_dir))
        ),
    )
    assert_lines_removed(actual, texts, brute_force_duplicate_lines(spark, texts, 2))
