import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pairomics.llm import queries
from pairomics.llm.decontamination import (
    ContaminationResult,
    drop_contaminated,
    find_contamination,
)
from pairomics.llm.words import Words
from pairomics.sources.tables import table_path
from pairomics.workspace import materialize
from tests.helpers import frame, collect_rows
from tests.llm import template_matcher
from tests.llm.corpora import (
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"

# The questions and names are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and {} walks back with {} friend. How far does {} go in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", "his", "Ann"
)
SHORT_QUESTION = "Which river flows through the old town?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Too short"),
    (4, None),
    (5, "1 2 3 " * 9),
]
BENCHMARK_ITEMS += [
    (6, "Who painted the Mona Lisa?"),
    (7, "Convert 5 miles 300 feet to km"),
    (8, "Halve 4 km"),
]
SPELLED_OUT_QUANTITY = ("two hundred and twenty-five", "feet per second")
CASES = {
    "quoted": (
        f"{generate_text(1, 5000)} {ORIGINAL_QUESTION} {generate_text(2, 9)}",
        [1],
        True,
    ),
    "restyled": (ORIGINAL_QUESTION.upper().replace(" ", " – "), [1], True),
    "refilled": (
        QUESTION_TEMPLATE.format("Zoë", "1,200.5", "km", "Li", "Zoë", "her", "Li"),
        [1],
        False,
    ),
    "in words": (
        QUESTION_TEMPLATE.format("Ann", "seven", "feet", "Tom", "Ann", "her", "Tom"),
        [1],
        False,
    ),
    "short item": (f"Quiz: {SHORT_QUESTION.lower()} Nobody knows.", [2], True),
    "both": (f"{SHORT_QUESTION} {ORIGINAL_QUESTION}", [1, 2], True),
    "split names": (
        QUESTION_TEMPLATE.format("Al", 4, "km", "Bo", "Cy", "his", "Di"),
        [],
        False,
    ),
    "merged names": (
        QUESTION_TEMPLATE.format("Al", 4, "km", "Al", "Al", "his", "Al"),
        [],
        False,
    ),
    "other wording": (
        "Tom runs 3 miles to see Ann, and Tom runs back. How far is it?",
        [],
        False,
    ),
    "only numbers": ("7 8 9 " * 9, [], False),
    "two words": ("Too short", [3], True),
    "five words": ("Who painted the Mona Lisa?", [6], True),
    "mostly slots": ("Convert 7 miles 200 feet to km", [7], False),
    "only slots": ("Halve 9 feet.", [8], False),
    "other name and no wording": ("Double 9 feet.", [], False),
    "long slots": (
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            *SPELLED_OUT_QUANTITY,
            "Dr. Li Wei",
            "Mary Jane",
            "her",
            "Dr. Li Wei",
        ),
        [1],
        False,
    ),
    "null": (None, [], False),
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = make_corpus(spark, [text for text, _, _ in CASES.values()])
    return docs, frame(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)


def collect_matched_items(result, *columns):
    """Return each document's ID, all its matched item IDs, and the requested columns."""
    items_by_doc = defaultdict(list)
    for doc_id, item_id in sorted(collect_rows(result.pairs())):
        items_by_doc[doc_id].append(item_id)
    return [
        (i, items_by_doc[i], *values)
        for i, *values in sorted(collect_rows(result.documents, "doc_id", *columns))
    ]


def test_detects_contamination_without_false_positives(tables):
    actual = collect_by_doc_id(find_contamination(*tables).documents)
    for doc_id, (case, (_, item_ids, verbatim)) in enumerate(CASES.items()):
        assert (actual[doc_id].item_ids, actual[doc_id].verbatim) == (
            item_ids,
            verbatim,
        ), case
        assert actual[doc_id].contaminated == bool(item_ids), case
    assert actual[2].matched_words == len(ORIGINAL_QUESTION.split())


def test_keeps_uncontaminated_documents(tables):
    expected = [
        (doc_id,)
        for doc_id, (_, item_ids, _) in enumerate(CASES.values())
        if not item_ids
    ]
    assert sorted(collect_rows(drop_contaminated(*tables), "doc_id")) == expected
    docs, benchmark = tables
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(CASES)


def test_checks_slot_consistency_per_item_for_shared_template(spark):
    # The question and names are synthetic test data.
    template = "{} buys {} apples and {} pears, eats {} plums at lunch with {}, and gives away {} apples"
    items = [
        ("Tom", 3, 7, 2, "Ann", 3),
        ("Bo", 8, 6, 1, "Eve", 5),
        ("Cy", 4, 9, 6, "Di", 7),
    ]
    benchmark = frame(
        spark,
        "item_id bigint, text string",
        [(i, template.format(*v)) for i, v in enumerate(items, 1)],
    )
    slot_values = [("Li", 9, 4, 3, "Al", 2), ("Li", 9, 4, 3, "Al", 9), items[2]]
    merged_names = ("Li", 9, 4, 3, "Li", 2)
    docs = make_corpus(
        spark, [template.format(*values) for values in (*slot_values, merged_names)]
    )
    assert collect_matched_items(
        find_contamination(docs, benchmark), "matched_words", "verbatim"
    ) == [
        (0, [2, 3], 19, False),
        (1, [1, 2, 3], 19, False),
        (2, [2, 3], 19, True),
        (3, [], 0, False),
    ]
    assert collect_rows(drop_contaminated(docs, benchmark), "doc_id") == [(3,)]


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = generate_text(1, 12)
    items = [
        (i, f"{generate_text(10 + i, i)} {passage} {generate_text(20 + i, 5)}")
        for i in (1, 2, 3)
    ]
    benchmark = frame(spark, "item_id bigint, text string", [*items, (4, items[2][1])])
    result = find_contamination(make_corpus(spark, [passage, items[2][1]]), benchmark)
    expected = [(0, [1, 2, 3, 4], 12), (1, [1, 2, 3, 4], 20)]
    assert collect_matched_items(result, "matched_words") == expected


def test_shared_instruction_maps_to_single_item_class(spark):
    instruction = generate_text(0, 20)
    items = [(i, f"{instruction} x{i} {generate_text(i + 1, 12)}") for i in range(2000)]
    texts = [items[i][1] if i < 1000 else f"x{i} {instruction}" for i in range(20_000)]
    result = find_contamination(
        make_corpus(spark, texts), frame(spark, BENCHMARK_SCHEMA, items)
    )
    members = sorted(collect_rows(result.members))
    class_id = members[0][0]
    assert members == [(class_id, i) for i in range(2000)]
    actual = sorted(
        collect_rows(result.documents, "doc_id", "item_ids", "item_classes")
    )
    assert actual == [(i, [i] * (i < 1000), [class_id]) for i in range(20_000)]


def test_query_matches_reference_matcher_and_detects_template_variants(spark, tmp_path):
    rng = random.Random(0)
    templates = [template_matcher.generate_question_template(rng) for _ in range(40)]
    templates += [f"{templates[0]} {other}" for other in templates[1:6]] + templates[
        6:10
    ]
    items = [
        (i, template_matcher.fill_template(rng, template))
        for i, template in enumerate(templates)
    ]
    variants = [
        template_matcher.fill_template(rng, template) for template in templates * 4
    ]
    inconsistent = [
        template_matcher.fill_template(rng, template, consistent=False)
        for template in templates * 2
    ]
    truncated = [
        text[rng.randrange(len(text)) :]
        for text in variants[:50] + [*dict(items).values()]
    ]
    texts = [
        f"{generate_text(i, i % 9)} {text} {generate_text(-i, 3)}"
        for i, text in enumerate(variants + inconsistent)
    ]
    texts += truncated
    make_corpus(spark, texts).write.parquet(table_path(tmp_path, "documents"))
    frame(spark, BENCHMARK_SCHEMA, items).write.parquet(
        table_path(tmp_path, "benchmark")
    )

    documents = materialize(
        queries.benchmark_leaks(spark, str(tmp_path), str(tmp_path))
    )
    members = spark.read.parquet(str(tmp_path / "item_classes"))
    actual = collect_matched_items(
        ContaminationResult(documents, members), "matched_words", "verbatim"
    )
    assert actual == list(template_matcher.leaks(texts, items))
    detected = [
        doc_id % len(templates) in item_ids
        for doc_id, item_ids, _, _ in actual[: len(variants)]
    ]
    assert all(detected)


def test_tokenizes_words_across_unicode_scripts():
    texts = ["Été, 3.50€ l’an 1, 2", "", "漢字abc"]
    words = Words(texts)
    actual = [
        texts[i][start:end]
        for i, start, end in zip(words.owner, words.starts, words.ends)
    ]
    assert actual == ["Été", "3.50", "l", "an", "1", "2", "漢", "字", "abc"]
    assert Words(["x ÉTÉ"]).hashes[1] == words.hashes[0]


def test_query_matches_ngram_search_for_items_without_slots(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    items = pq.read_table(table_path(sample_dir, "benchmark"))["text"].to_pylist()
    item_ngrams = set().union(*map(extract_ngrams, items))
    expected = {
        i: bool(item_ngrams & extract_ngrams(text))
        for i, text in read_column_by_doc_id(sample_dir).items()
    }
    assert any(expected.values())
    actual = queries.benchmark_leaks(spark, sample_dir)
    assert dict(collect_rows(actual, "doc_id", "contaminated")) == expected
