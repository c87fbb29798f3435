import os
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairomics.llm import queries
from pairomics.llm.token_counts import count_tokens, load_vocabulary, token_counts
from pairomics.settings import InvalidInput
from tests.helpers import collect_rows
from tests.llm.corpora import read_column_by_doc_id, make_corpus

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / queries.VOCABULARY_FILE))
VOCABULARY = load_vocabulary(TOKENIZER_DIR / queries.VOCABULARY_FILE)

WHITESPACE = [*" \n\t\r\x1c\x85\xa0  　", "  ", "\n\n"]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "<|endoftext|>",
    "<|",
    "'",
    "'s",
    "'ll",
    "the",
    "A",
    "é",
    "語",
    "12",
    ".",
    "\0",
]


def library_count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
@settings(max_examples=1000, deadline=None)
def test_counts_match_reference_tokenizer(texts):
    sliced_array = pa.array(["not counted", *texts]).cast(pa.binary())[1:]
    assert list(token_counts(sliced_array, VOCABULARY, {})) == list(
        map(library_count, texts)
    )


REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from([*TEXT_FRAGMENTS, *"=-l0", "ing"]), st.integers(1, 70)
)


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | REPEATED_FRAGMENTS, max_size=30).map(
        "".join
    ),
    st.integers(9, 40),
)
@settings(max_examples=1000, deadline=None)
def test_count_is_independent_of_window_size(text, window_size):
    with patch("pairomics.llm.token_counts._WINDOW", window_size):
        (count,) = token_counts(pa.array([text.encode()]), VOCABULARY, {})
    assert count == library_count(text)


@pytest.mark.parametrize(
    "alphabet", ["ACGT", "0123456789", "日本語では、。", "=-'*", "\t\r\n "]
)
def test_counts_text_spanning_many_windows(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=100_000))
    (count,) = token_counts(pa.array([text.encode()]), VOCABULARY, {})
    assert count == library_count(text)


def test_counts_null_empty_and_repetitive_texts(spark):
    texts = [
        None,
        "",
        "a" * 50_000,
        "=" * 9999,
        " " * 5000 + "x",
        "語" * 5000,
        "<|endoftext|>" * 2,
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_rows(count_tokens(make_corpus(spark, texts), VOCABULARY)))
        == expected
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(InvalidInput):
        load_vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected_counts = {
        doc_id: library_count(text)
        for doc_id, text in read_column_by_doc_id(sample_dir).items()
    }
    actual = collect_rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert sorted(actual) == [
        (doc_id, count, count > 1024) for doc_id, count in expected_counts.items()
    ]
