"""Tests for PII detection. All addresses, numbers and accounts are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pairomics.llm import queries
from pairomics.llm.identifiers import KNOWN_FORMATS
from pairomics.llm.personal_data import KINDS, find_personal_data, find_text_mentions
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"@.-+ ()a_%٣",
    "0",
    "7",
    "255",
    "256",
    "0001",
    "1.2",
    "x.y",
    "4111 1111 1111 1111",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_detected_values(spark, texts, **options):
    rows_by_id = collect_by_doc_id(
        find_personal_data(make_corpus(spark, texts), **options)
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in rows_by_id[i].spans]
        for i, text in enumerate(texts)
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(max_examples=2000, deadline=None)
def test_linear_time_detectors_match_reference_regexes(text):
    actual = [
        (kind, *span) for kind, detect in KNOWN_FORMATS.items() for span in detect(text)
    ]
    assert actual == reference_spans(text)


def test_handles_long_runs_and_reports_code_point_offsets(spark):
    texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "0" * 9000 + ".1.2.300",
        None,
        "😀é b@c.de 10.0.0.1",
    ]
    assert collect_detected_values(spark, texts) == [
        [],
        [],
        [],
        [],
        [("email", "b@c.de"), ("ip", "10.0.0.1")],
    ]


def test_confidence_propagates_from_seeds_one_hop_per_pass(spark):
    seeds = [f"Reach me via user{i}@example.org" for i in range(60)]
    # These handles share one context pattern with the seeds and introduce a second.
    handles = [f"Reach me via handle{i} (private account)" for i in range(12)]
    candidates = [
        "ZX-900-Q, private account",
        "Built in series 2024-11",
        "Reach me via pigeon",
    ]
    texts = [*seeds, *handles, *candidates]
    first_pass = collect_detected_values(spark, texts, passes=1)
    assert first_pass[60:] == [
        *([("identifier", f"handle{i}")] for i in range(12)),
        [],
        [],
        [],
    ]
    assert collect_detected_values(spark, texts)[-3:] == [
        [("identifier", "ZX-900-Q")],
        [],
        [],
    ]


def test_confidence_propagates_through_long_chain(spark):
    # Each group shares its left or right context with the previous group.
    group_sizes = {
        "Write to user{}@example.org": 1500,
        "Write to handle{} (private account)": 300,
        "Known as member{} (private account)": 60,
        "Known as badge{} on site": 10,
        "locker{} on site": 1,
    }
    texts = [text.format(i) for text, size in group_sizes.items() for i in range(size)]
    actual = collect_detected_values(spark, texts)
    assert actual[-1] == [("identifier", "locker0")]
    assert all(len(spans) == 1 for spans in actual)


def reference_bootstrap_spans(texts):
    mentions = [
        (doc_id, *mention)
        for doc_id, text in enumerate(texts)
        for mention in find_text_mentions(text)
    ]
    value_counts = Counter()
    pattern_counts = defaultdict(Counter)
    pattern_values = defaultdict(set)
    seeds = {}
    for _, _, is_seed, _, _, value, patterns in mentions:
        value_counts[value] += 1
        pattern_counts[value].update(patterns)
        for pattern in patterns:
            pattern_values[pattern].add(value)
        if is_seed:
            seeds[value] = 1.0
    confidence = seeds
    for _ in range(60):
        precision = {
            p: sum(confidence.get(v, 0) for v in values) / (len(values) + 1)
            for p, values in pattern_values.items()
        }
        error_probs = {
            value: math.prod(
                1 - n / value_counts[value] * precision[p]
                for p, n in counts.items()
                if precision[p] >= 0.7
            )
            for value, counts in pattern_counts.items()
        }
        scores = {
            value: 0.95 * (1 - error_prob) for value, error_prob in error_probs.items()
        }
        confidence = {
            value: score for value, score in scores.items() if score >= 0.7
        } | seeds
    candidate_spans = defaultdict(list)
    for doc_id, kind, _, start, end, value, _ in mentions:
        if value in confidence:
            candidate_spans[doc_id, kind, end].append(
                (doc_id, KINDS[kind], start, end, confidence[value])
            )
    return [
        max(spans, key=lambda span: (round(span[4], 9), -span[2]))
        for spans in candidate_spans.values()
    ]


def make_labeled_corpus():
    """Return texts and the ground-truth spans of names, handles and codes injected into seed contexts."""
    rng = random.Random(0)
    texts = []
    labeled_spans = set()
    pii_templates = [
        "so please contact {} today",
        "signed: {}",
        "and. Ask {} about",
        "x\n{} wrote this",
    ]
    pii_templates.append(f"account holder {'.' * 70} {{}}")
    for i in range(3000):
        first, last = generate_text(i, 2, "abcdeéghiklmnoö").title().split()
        handle = generate_text(i, 2).replace(" ", "_")
        non_seeds = [
            f"{first} {last}",
            f"{first} O'{last}",
            handle,
            f"@{handle}",
            f"K{i}",
            str(i),
        ]
        seeds = [f"{handle}@example.org", f"10.1.{i // 256}.{i % 256}", f'"{i:032x}"']
        value = rng.choice(seeds if i % 10 > 1 else non_seeds)
        template = rng.choice(pii_templates)
        if i % 10 == 1:
            template = "the town of {} lies"
        prefix, suffix = (
            f"{generate_text(i + 10_000, 5)} {template} {generate_text(i + 20_000, 5)}".split(
                "{}"
            )
        )
        texts.append(prefix + value + suffix)
        if i % 10 == 0:
            labeled_spans.add((i, len(prefix), len(prefix + value)))
    return texts, labeled_spans


def test_detects_injected_identifiers_and_matches_reference_bootstrap(spark):
    texts, labeled_spans = make_labeled_corpus()
    actual = (
        find_personal_data(make_corpus(spark, texts))
        .selectExpr("doc_id", "inline(spans)")
        .collect()
    )
    assert_same_rows(actual, reference_bootstrap_spans(texts), absolute=1e-7)
    inferred_spans = {
        (doc_id, start, end)
        for doc_id, _, start, end, confidence in actual
        if confidence < 1
    }
    assert inferred_spans <= labeled_spans
    assert len(inferred_spans) / len(labeled_spans) >= 0.95


def test_duplicate_seeds_do_not_increase_pattern_confidence(spark):
    texts = ["Write to a@example.org"] * 30 + ["Write to room101"]
    assert collect_detected_values(spark, texts)[-1] == []


def test_query_reports_all_known_formats(spark, sample_dir):
    actual = collect_by_doc_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in read_column_by_doc_id(sample_dir).items():
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
