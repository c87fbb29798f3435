"""Fuzz the parsers with synthetic malformed files and compare to a line-by-line Python reference."""

import csv
import math
import random
import re

import pytest
from pairomics.sources.scanner import parse_scanner_reports
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, frame, collect_rows

WHITESPACE = [" ", "\r", "\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}"]
WORDS = [
    "a",
    "B",
    "\N{GREEK SMALL LETTER BETA}",
    "\N{DNA DOUBLE HELIX}",
    "1",
    "07",
    "0",
]
NUMBER_PARTS = ["1", "25", "1", "25", ".", "-", "e", "d"]


@pytest.fixture
def chance():
    return random.Random(11)


def generate_random_string(rng, fragments, max_fragments):
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


def enumerate_lines(files):
    return [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 1)
    ]


def parse_number(text):
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()):
        return float(text) if math.isfinite(float(text)) else None
    return None


def test_scanner_report_parser_matches_reference(spark, chance):
    fragments = [*WORDS, "1", "99999", " ", "\r", "#"]
    lines = [
        "\t".join(generate_random_string(chance, fragments, 2) for _ in range(n % 5))
        for n in range(5000)
    ]
    motif_hits = set()
    for line in lines:
        motif, gene, start, *_ = [field.strip() for field in line.split("\t")] + [
            "",
            "",
        ]
        is_valid_start = re.fullmatch("[0-9]{1,9}", start) and int(start) > 0
        if motif and gene and is_valid_start and not line.startswith("#"):
            motif_hits.add(((gene.upper(), motif), int(start) - 1))
    expected = [
        (*key, len(starts), ";".join(map(str, starts)))
        for key, starts in group_by_key(sorted(motif_hits)).items()
    ]
    actual = parse_scanner_reports(
        frame(spark, "scanner_lines", enumerate_lines([lines]))
    )
    assert_same_rows(collect_rows(actual), expected)
