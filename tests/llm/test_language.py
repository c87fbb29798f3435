import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pairomics.llm import queries
from pairomics.llm.language import (
    compute_code_lengths,
    fit_languages,
    identify_languages,
)
from pairomics.settings import InvalidInput
from tests.helpers import assert_same_rows, frame, collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

ALPHABETS = {"aa": "aeilmnst", "bb": "aeoüßkrz", "cc": "дежзик"}
TRAINING_DOCS = [
    (i, generate_text(i, 150, ALPHABETS[lang]), lang)
    for i, lang in enumerate([*ALPHABETS] * 3)
]


def reference_code_length(training_texts, text, order):
    """Return the code length in bits under standard PPM with escapes and symbol exclusion."""
    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for pos, byte in enumerate(sample):
            for length in range(min(order, pos) + 1):
                counts_by_context[sample[pos - length : pos]][byte] += 1
    bits = 0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = counts_by_context[text[pos - length : pos]]
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, monkeypatch, order):
    monkeypatch.setattr("pairomics.llm.language.BLOCK_BYTES", 101)
    model = fit_languages(frame(spark, DOCUMENTS_SCHEMA, TRAINING_DOCS), order)
    texts = [
        text.encode()
        for text in (
            "",
            "a",
            TRAINING_DOCS[0][1],
            generate_text(50, 30),
            "\0ü\0 😀 tал",
        )
    ]
    actual = compute_code_lengths(pa.array(texts), model.trees([*ALPHABETS]), order)
    for column, lang in enumerate(ALPHABETS):
        training_texts = [
            text.encode() for _, text, label in TRAINING_DOCS if label == lang
        ]
        expected = [
            reference_code_length(training_texts, text, order) for text in texts
        ]
        assert actual[:, column] == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one(spark):
    model = fit_languages(
        frame(spark, DOCUMENTS_SCHEMA, TRAINING_DOCS), 3, sample_rows=2
    )
    texts = [b"a e", *(b"a e" + bytes([byte]) for byte in range(256))]
    bits = compute_code_lengths(pa.array(texts), model.trees([*ALPHABETS]), 3)
    assert (2 ** (bits[0] - bits[1:])).sum(axis=0) == pytest.approx([1, 1, 1])


def test_scores_fifty_unpruned_trees_across_shards(spark):
    text_by_lang = {f"l{i:02}": generate_text(i, 60, "abcdef") for i in range(50)}
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, text, lang) for lang, text in text_by_lang.items()],
    )
    model = fit_languages(docs, shard_nodes=12_000)
    assert len(model.shards) > 2

    texts = [generate_text(100 + i, 1 + i, "abcdef") for i in range(6)]
    expected = []
    for i, text in enumerate(texts):
        samples = ((sample.encode(), lang) for lang, sample in text_by_lang.items())
        code_lengths = sorted(
            (reference_code_length([sample], text.encode(), 4), lang)
            for sample, lang in samples
        )
        min_bits, best_lang = code_lengths[0]
        expected.append(
            (
                i,
                best_lang,
                1 / sum(2 ** (min_bits - bits) for bits, _ in code_lengths),
                min_bits,
            )
        )
    assert_same_rows(
        collect_rows(identify_languages(make_corpus(spark, texts), model)), expected
    )
    with pytest.raises(InvalidInput, match="shard_nodes"):
        fit_languages(docs, shard_nodes=100)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    model = fit_languages(
        frame(spark, DOCUMENTS_SCHEMA, [(0, "ab", "y"), (1, "ab", "x"), (2, "ab")])
    )
    actual = identify_languages(make_corpus(spark, [None, "", "12 ?!", "1 語"]), model)
    expected = [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "x", 0.5)]
    assert sorted(collect_rows(actual, "doc_id", "lang_pred", "score")) == expected


@pytest.mark.parametrize("sample_rows", [20, 1000])
def test_duplicates_count_toward_prior_without_changing_sample(spark, sample_rows):
    rows = [(i, generate_text(i, 8), "aa") for i in range(300)]
    docs = frame(spark, DOCUMENTS_SCHEMA, [*rows, (300, generate_text(300, 8), "bb")])
    duplicates = docs.filter("doc_id = 0").crossJoin(spark.range(100_000)).drop("id")
    model = fit_languages(docs.union(duplicates), order=0, sample_rows=sample_rows)

    hashed_texts = (
        docs.filter("lang = 'aa'").selectExpr("xxhash64(text)", "text").collect()
    )
    sample = [text.encode() for _, text in sorted(hashed_texts)[:sample_rows]]
    text = generate_text(301, 50).encode()
    actual = compute_code_lengths(pa.array([text]), model.trees(["aa"]), 0)[0, 0]
    assert actual == pytest.approx(reference_code_length(sample, text, 0))
    expected = {"aa": math.log2(100_301 / 100_300), "bb": math.log2(100_301)}
    assert model.prior_bits == pytest.approx(expected)


def test_prediction_uses_full_text(spark):
    model = fit_languages(frame(spark, DOCUMENTS_SCHEMA, TRAINING_DOCS))
    text = generate_text(1, 5000, ALPHABETS["aa"]) + generate_text(
        2, 20_000, ALPHABETS["bb"]
    )
    assert (
        identify_languages(make_corpus(spark, [text]), model).first().lang_pred == "bb"
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "lang")
    predictions = collect_by_doc_id(queries.document_languages(spark, sample_dir))
    is_correct = [
        row.lang_pred == labels[doc_id]
        for doc_id, row in predictions.items()
        if row.held_out
    ]
    assert predictions.keys() == labels.keys()
    assert 0.2 < len(is_correct) / len(labels) < 0.3
    assert sum(is_correct) / len(is_correct) >= 0.97
