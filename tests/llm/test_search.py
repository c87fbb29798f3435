import math
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairomics.llm import queries
from pairomics.llm.inverted_index import build_index
from pairomics.llm.search import search
from pairomics.llm.top_documents import ScoredPostingList, top_documents
from pairomics.sources.tables import table_path
from tests.helpers import frame, collect_rows
from tests.llm.corpora import (
    run_duckdb_query,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string, term string, rank string"


def terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in tokens)


def brute_force_top_k(docs, items, k=10):
    doc_stats = [
        (doc_id, tf, tf.total()) for doc_id, text in docs if (tf := terms(text))
    ]
    num_docs = len(doc_stats)
    total_length = sum(length for _, _, length in doc_stats)
    doc_freq = Counter(term for _, tf, _ in doc_stats for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= terms(text).keys()

    def bm25_score(query_terms, tf, length):
        length_norm = 100 - 90 + 90 * length * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query_terms
        )

    results = Counter()
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-bm25_score(query_terms, tf, length), doc_id is None, doc_id)
            for doc_id, tf, length in doc_stats
        )
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )
    return results


def scored_list(scores):
    doc_ids = sorted(scores)
    return ScoredPostingList(
        np.array(doc_ids, np.int32),
        np.array([scores[doc_id] for doc_id in doc_ids], np.int64),
    )


POSTING_LISTS = st.lists(
    st.dictionaries(st.integers(0, 24), st.integers(1, 4)), max_size=5
)


@given(POSTING_LISTS, POSTING_LISTS, st.sampled_from([1, 2, 5, 30]))
@settings(max_examples=500, deadline=None)
def test_hybrid_top_k_matches_exhaustive_scoring(short_lists, long_lists, k):
    total_scores = sum(map(Counter, short_lists + long_lists), Counter())
    expected = sorted(total_scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    assert (
        top_documents(
            [*map(scored_list, short_lists)], [*map(scored_list, long_lists)], 25, k
        )
        == expected
    )


@given(POSTING_LISTS, POSTING_LISTS, st.integers(1, 12))
@settings(max_examples=200, deadline=None)
def test_min_score_drops_only_hits_below_threshold(short_lists, long_lists, min_score):
    posting_lists = [*map(scored_list, short_lists)], [*map(scored_list, long_lists)]
    expected = [
        hit for hit in top_documents(*posting_lists, 25, 3) if hit[1] >= min_score
    ]
    assert top_documents(*posting_lists, 25, 3, min_score) == expected


def test_long_posting_lists_need_few_seeks():
    long_lists = [
        ScoredPostingList(np.arange(100_000), np.full(100_000, n)) for n in (1, 2, 3)
    ]
    short_lists = [
        scored_list({n: 100 + n for n in range(0, 100_000, step)})
        for step in (997, 1009)
    ]
    with patch(
        "pairomics.llm.top_documents.bisect_left", side_effect=bisect_left
    ) as bisect_spy:
        assert len(top_documents(short_lists, long_lists, 100_000, 10)) == 10
    assert bisect_spy.call_count < 100


def test_query_matches_brute_force(spark, sample_dir):
    items = zip(
        *pq.read_table(table_path(sample_dir, "benchmark")).to_pydict().values()
    )
    expected = brute_force_top_k(read_column_by_doc_id(sample_dir).items(), items)
    assert Counter(collect_rows(queries.best_matches(spark, sample_dir))) == expected
    assert (
        Counter(
            run_duckdb_query(
                queries.BEST_MATCHES_SQL, sample_dir, "documents", "benchmark"
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def odd_index(spark):
    rng = random.Random(0)
    docs = [
        (rng.randint(-50, 500), generate_text(n % 60, n % 60, "ab"), "x", "y")
        for n in range(300)
    ]
    docs += [(None, "Été aa_BB"), (7, "Été aa_BB"), (7, "Été aa_BB"), (8, "été aa 😀")]
    docs += [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, f"{generate_text(0, 400_000, 'abc')} last"),
    ]
    docs_df = frame(
        spark, "doc_id bigint, text string, term string, segment string", docs
    )
    return docs, build_index(docs_df, segment_bytes=1)


@pytest.mark.parametrize("long_share, block_terms", [(0, 1000), (0.2, 40), (1, 1000)])
def test_search_handles_ties_edge_cases_and_query_blocks(
    spark, odd_index, monkeypatch, long_share, block_terms
):
    monkeypatch.setattr("pairomics.llm.search.BLOCK_TERMS", block_terms)
    docs, index = odd_index
    items = [(n, generate_text(n, n, "ab")) for n in range(12)]
    items += [
        (None, "Été"),
        (20, None),
        (21, "unknown"),
        (22, "LAST last"),
        (22, "😀"),
        items[5],
    ]
    actual = search(index, frame(spark, ITEMS_SCHEMA, items), long_share=long_share)
    assert Counter(collect_rows(actual)) == brute_force_top_k(
        [doc[:2] for doc in docs], items
    )


def test_extended_index_breaks_ties_by_doc_id_across_waves(spark, odd_index):
    docs, index = odd_index
    new_docs = [(-100 - n, generate_text(n, n, "ab")) for n in range(60)]
    index = index.extended(
        build_index(frame(spark, "doc_id bigint, text string", new_docs))
    )
    items = [(n, generate_text(n, n, "ab")) for n in range(12)]
    actual = search(index, frame(spark, ITEMS_SCHEMA, items), k=2, first_wave=1)
    expected = brute_force_top_k([doc[:2] for doc in docs] + new_docs, items, k=2)
    assert Counter(collect_rows(actual)) == expected


def test_empty_inputs_return_no_rows(spark, odd_index):
    assert collect_rows(search(odd_index[1], frame(spark, ITEMS_SCHEMA, []))) == []
    assert (
        collect_rows(
            search(
                build_index(make_corpus(spark, [])),
                frame(spark, ITEMS_SCHEMA, [(1, "aa")]),
            )
        )
        == []
    )
