"""Test that chunked processing of long texts matches unchunked results and uses bounded memory."""

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairomics.llm import (
    decontamination,
    mixing,
    simhash,
    templates,
    toxicity,
    training_sample,
)
from pairomics.llm.arrays import BLOCK_BYTES
from pairomics.llm.token_counts import token_counts
from pairomics.llm.words import Words
from tests.helpers import frame, collect_rows
from tests.llm.corpora import make_corpus, generate_text
from tests.llm.test_simhash import fingerprint
from tests.llm.test_token_counts import TEXT_FRAGMENTS, VOCABULARY, library_count

LEXICON = toxicity.Lexicon(
    np.sort(Words(["the 語"]).hashes), np.array([3.0, 4.0]), -0.7
)

SLOT_WORDS = [" Ann", " Jo van Dam", " Dr.", " 1.5", " hundred and six", " km", " per"]
TEXTS = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, *SLOT_WORDS, " the", " x", *".,_々—7"]),
    max_size=60,
)
BLOCKS = st.lists(TEXTS.map("".join), max_size=3)


def patch_block_size(block_size):
    return patch("pairomics.llm.arrays.BLOCK_BYTES", block_size)


def make_block(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def measure_peak_memory(compute, block):
    with patch_block_size(4096):
        tracemalloc.start()
        compute(block)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    return peak


def toxic_segments(block):
    n_words, segments = toxicity._find_block_segments(block, LEXICON)
    return n_words.tolist(), segments


def term_counts(block):
    totals = Counter()
    for terms, counts in toxicity._iter_document_frequencies(block):
        totals.update(dict(zip(terms.tolist(), counts.tolist())))
    return totals


def parse_templates(block):
    return templates.iter_tokenizations(block, window=3)


def windows(block):
    window_tables = (
        pa.table(
            {
                "doc": tokenization.owner[starts],
                **tokenization.describe(starts, keys, 3),
            }
        )
        for tokenization in parse_templates(block)
        for starts, keys in [tokenization.windows(3)]
    )
    return sorted(str(row) for table in window_tables for row in table.to_pylist())


@pytest.mark.parametrize(
    "compute", [mixing._count_words, toxic_segments, term_counts, windows]
)
@given(BLOCKS, st.integers(1, 20))
@settings(max_examples=60, deadline=None)
def test_chunking_preserves_results(compute, texts, block_size):
    expected = compute(make_block(texts))
    with patch_block_size(block_size):
        assert compute(make_block(texts)) == expected


@given(BLOCKS, st.integers(1, 20), st.integers(1, 5))
@settings(max_examples=200, deadline=None)
def test_chunking_preserves_fingerprints_and_token_counts(
    texts, block_size, shingle_size
):
    with patch_block_size(block_size):
        fingerprints = simhash.fingerprints(make_block(texts), shingle_size).to_pylist()
        counts = token_counts(make_block(texts), VOCABULARY, {})
    assert [value % 2**64 for value in fingerprints] == [
        fingerprint(text, shingle_size) for text in texts
    ]
    assert list(counts) == list(map(library_count, texts))


@pytest.mark.parametrize(
    "compute",
    [
        mixing._count_words,
        toxic_segments,
        term_counts,
        training_sample._lsh_band_keys,
        lambda block: simhash.fingerprints(block, 3),
        lambda block: token_counts(block, VOCABULARY, {}),
        lambda block: sum(1 for _ in parse_templates(block)),
    ],
)
def test_peak_memory_is_below_input_size(compute):
    block = make_block([f"{generate_text(0, 300)}\n" * 1000])
    assert measure_peak_memory(compute, block) < block.nbytes


@pytest.mark.parametrize(
    "piece", ['{"key":[12,"value"]},', "日本では、", "column\tcell\t"]
)
def test_chunks_text_without_spaces_at_word_boundaries(piece):
    block = make_block([piece * 150_000])
    assert measure_peak_memory(term_counts, block) < block.nbytes


@pytest.mark.parametrize(
    "compute",
    [term_counts, mixing._count_words, lambda block: simhash.fingerprints(block, 3)],
)
def test_peak_memory_does_not_grow_with_word_length(compute):
    short_peak, long_peak = (
        measure_peak_memory(compute, make_block(["ACGT" * 2**n])) for n in (20, 22)
    )
    assert long_peak < 1.1 * short_peak


@pytest.mark.parametrize("piece", ['{"key":[12,"value"]},', "column\tcell\t"])
def test_counts_tokens_in_chunks_for_text_without_spaces(piece):
    block = make_block([piece * 100_000])
    assert (
        measure_peak_memory(lambda block: token_counts(block, VOCABULARY, {}), block)
        < block.nbytes
    )


@pytest.mark.parametrize("piece", ["ACGT", "日本では、"])
def test_token_counting_memory_overhead_is_bounded_for_unsplittable_text(piece):
    block = make_block([piece * (2**19 // len(piece.encode()))])
    peak = measure_peak_memory(lambda block: token_counts(block, VOCABULARY, {}), block)
    assert peak < 8 * block.nbytes


def test_matches_full_question_across_chunk_boundary(spark):
    question = generate_text(1, 30)
    text = f"{generate_text(2, BLOCK_BYTES // 5)[: BLOCK_BYTES - 90]} {question} {generate_text(3, 50)}"
    benchmark = frame(spark, "item_id bigint, text string", [(7, question)])
    result = decontamination.find_contamination(make_corpus(spark, [text]), benchmark)
    assert collect_rows(result.documents, "item_ids", "matched_words") == [([7], 30)]
