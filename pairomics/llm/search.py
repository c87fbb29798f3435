"""Ranked lexical search with BM25 in integer arithmetic, so that scores and ties are exact.

Corpus statistics are first aggregated over all index segments. The posting lists of the query terms
are then grouped by segment, each segment returns its top documents for every query, and the results
are merged. Queries are broadcast to the tasks in blocks of bounded size.

Segments are searched in waves of increasing size. A query's current k-th best score is the pruning
threshold for later segments, so they skip nearly all long posting lists and return few documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, literal, aggregate_by
from pairomics.llm.arrays import map_texts
from pairomics.llm.bloom import BloomFilter
from pairomics.llm.inverted_index import InvertedIndex, split_terms
from pairomics.llm.top_documents import ScoredPostingList, top_documents
from pairomics.operators.ranking import rank_within, top_k
from pairomics.operators.skew import skew_join
from pairomics.session import get_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

BLOCK_TERMS = 2**20
"""Maximum number of terms in a query block, not counting its last query."""

_WAVE_GROWTH = 8


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent.

    A term's IDF weight is ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``. Its score is the weight times
    ``10**6 * tf / (tf + k1 * (1 - b + b * length / mean length))``, with quotients rounded down.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def dampings(self, lengths: list[int], n_docs: int, total_terms: int) -> np.ndarray:
        """Return each document's length norm (added to ``tf`` in the denominator), scaled by 1000."""
        relative_lengths = np.array(
            [self.b_percent * length * n_docs // total_terms for length in lengths]
        )
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25Params = BM25Params(),
    long_share: float = 0.1,
    first_wave: int | None = None,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each ``item_id``.

    ``queries`` needs ``item_id`` and ``text``; other columns are ignored. Rows with the same
    ``item_id``, including null, are merged into one query, and each term counts once per query.
    Ties are broken by ascending ``doc_id``, nulls last. Documents that score 0 are excluded, so
    null and empty queries and documents never match, and empty tables return no rows.

    Two settings affect only performance. A posting list is long if its term occurs in more than
    ``long_share`` of the documents. ``first_wave`` caps the number of segments in the first wave
    and defaults to one per core.
    """
    if k < 1:
        raise InvalidInput("a search must return at least one document")
    lengths = index.segments.selectExpr("explode(lengths) AS length")
    corpus_stats = tuple(lengths.selectExpr("count(*)", "sum(length)").first())
    terms = F.explode(F.array_distinct(map_texts(split_terms, "array<binary>"))).alias(
        "term"
    )
    query_terms = materialize(queries.select("item_id", terms).distinct())
    # Drop nearly all unrelated postings before the shuffle, even with too many terms to broadcast.
    bloom_predicate = BloomFilter(
        query_terms.selectExpr("xxhash64(term) AS key")
    ).might_contain("xxhash64(term)")
    index = index._replace(postings=materialize(index.postings.filter(bloom_predicate)))
    weights = materialize(
        _compute_term_weights(index, query_terms, corpus_stats[0], long_share)
    )

    numbered_terms = materialize(
        rank_within(skew_join(query_terms, weights, ["term"]), (), ["item_id", "term"])
    )
    items = aggregate_by(
        numbered_terms, ["item_id"], item="min(rank)", terms="collect_list(term)"
    )
    items = materialize(add_columns(items, block=f"(item - 1) DIV {BLOCK_TERMS}"))
    waves = _split_into_waves(index, first_wave)
    block_results = []
    for block in range(items.selectExpr("nvl(max(block), 0)").first()[0] + 1):
        block_items = items.filter(f"block = {block}")
        block_results.append(
            _search_top_k(waves, weights, block_items, k, scoring, corpus_stats)
        )
    ranked = reduce(DataFrame.union, block_results).join(items, "item")
    return ranked.selectExpr("item_id", "int(rank) AS rank", "doc_id", "score")


def _compute_term_weights(
    index: InvertedIndex, query_terms: DataFrame, n_docs: int, long_share: float
) -> DataFrame:
    """Return each query ``term`` with a positive IDF ``weight``, flagging ``long`` posting lists."""
    posting_lists = skew_join(
        index.postings, query_terms.select("term").distinct(), ["term"], "left_semi"
    )
    return aggregate_by(
        posting_lists,
        ["term"],
        weight=f"floor(1000 * ln({2 * n_docs + 2}D / (2 * sum(df) + 1)))",
        long=f"sum(df) > {literal(float(long_share * n_docs))}",
    ).filter("weight > 0")


def _split_into_waves(
    index: InvertedIndex, first_wave: int | None
) -> list[InvertedIndex]:
    """Split the index into segment ranges of increasing size.

    Files store contiguous segments, so each wave reads only its own files.
    """
    first_wave = (
        first_wave or index.segments.sparkSession.sparkContext.defaultParallelism
    )
    n_segments = index.segments.count()
    quantiles = [1.0]
    while n_segments * quantiles[0] > first_wave:
        quantiles.insert(0, quantiles[0] / _WAVE_GROWTH)
    ends = map(int, index.segments.approxQuantile("segment", quantiles, 1e-4)[:-1])
    predicates = (
        F.col("segment").between(a + 1, b) for a, b in pairwise([-1, *ends, 2**63 - 1])
    )
    return [
        InvertedIndex(*(table.filter(predicate) for table in index))
        for predicate in predicates
    ]


def _search_top_k(
    waves: list[InvertedIndex],
    weights: DataFrame,
    items: DataFrame,
    k: int,
    scoring: BM25Params,
    corpus_stats: tuple[int, int],
) -> DataFrame:
    weights = materialize(
        weights.join(items.selectExpr("explode(terms) term").distinct(), "term")
    )
    top_hits = items.selectExpr(
        "item", "0L AS doc_id", "0L AS score", "0L AS rank"
    ).limit(0)
    for wave in waves:
        thresholds = top_hits.filter(f"rank = {k}").selectExpr("item", "score AS floor")
        queries = items.join(thresholds, "item", "left").selectExpr(
            "item", "terms", "nvl(floor, 1)"
        )
        candidates = top_hits.drop("rank").union(
            _search_segment_top_k(wave, weights, queries, k, scoring, corpus_stats)
        )
        top_hits = materialize(
            top_k(
                candidates, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
            )
        )
    return top_hits


def _search_segment_top_k(
    index: InvertedIndex,
    weights: DataFrame,
    items: DataFrame,
    k: int,
    scoring: BM25Params,
    corpus_stats: tuple[int, int],
) -> DataFrame:
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    def rank_segment(postings: pa.Table, segment: pa.Table) -> pa.Table:
        doc_ids = segment["doc_ids"][0].values
        length_norms = scoring.dampings(segment["lengths"][0].as_py(), *corpus_stats)
        long_lists, short_lists = (
            dict(
                _score_postings(
                    postings.filter(np.asarray(postings["long"]) == is_long),
                    length_norms,
                )
            )
            for is_long in (True, False)
        )
        hits = []
        for item, terms, min_score in zip(*broadcast_items.value.to_pydict().values()):
            query_lists = (
                [by_term[term] for term in terms if term in by_term]
                for by_term in (short_lists, long_lists)
            )
            hits += [
                (item, *hit)
                for hit in top_documents(*query_lists, len(doc_ids), k, min_score)
            ]
        item, doc, score = np.array(hits, np.int64).reshape(-1, 3).T.copy()
        return pa.table({"item": item, "doc_id": doc_ids.take(doc), "score": score})

    posting_lists = skew_join(index.postings.drop("df"), weights, ["term"])
    posting_lists = posting_lists.repartition(
        get_parallelism(posting_lists), "segment"
    ).groupBy("segment")
    segments = index.segments.withColumnRenamed("segment", "part")
    segments = segments.repartition(get_parallelism(segments), "part").groupBy("part")
    return posting_lists.cogroup(segments).applyInArrow(
        rank_segment, "item long, doc_id long, score long"
    )


def _score_postings(
    postings: pa.Table, length_norms: np.ndarray
) -> Iterator[tuple[bytes, ScoredPostingList]]:
    for batch in postings.to_batches():
        docs = np.asarray(batch["docs"].flatten())
        tf = np.asarray(batch["counts"].flatten(), "i8")
        sizes = np.asarray(batch["docs"].value_lengths())
        scores = np.asarray(batch["weight"]).repeat(sizes) * (
            10**9 * tf // (1000 * tf + length_norms[docs])
        )
        spans = pairwise([0, *np.cumsum(sizes).tolist()])
        for term, (start, end) in zip(batch["term"].to_pylist(), spans):
            yield term, ScoredPostingList(docs[start:end], scores[start:end])
