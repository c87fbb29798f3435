"""Toxicity scoring based on maximal-scoring segments.

Words and stems that are significantly more common in toxic documents are scored by their log-odds
under a Dirichlet prior; all other words get a small negative score. A single linear scan finds all
maximal segments of these scores (Ruzzo and Tompa, 1999). In clean text of ``n`` words, the expected
number of segments scoring at least ``s`` (the E-value) is about ``K n exp(-lambda s)`` (Karlin and
Altschul, 1990), and a segment is a significant passage if its E-value is below 1. A document's
evidence is the sum of its passages' negative log E-values, which a logistic curve maps to a
probability. Both the extreme-value distribution and the curve are fitted by cross-validation, on
documents held out from the word scores. The same folds select the cutoff for including a term in
the lexicon.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pairomics.functions.expressions import array_literal, add_columns, aggregate_by
from pairomics.llm.arrays import (
    iter_block_slices,
    change_mask,
    lookup_sorted,
    map_texts,
    make_struct_array,
)
from pairomics.llm.training_sample import sample_labelled_docs
from pairomics.llm.words import Words, iter_word_chunks
from pairomics.session import get_parallelism, ensure_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

THRESHOLD = 0.7

MAX_TERMS = 1_000_000
"""Maximum number of terms significantly associated with toxicity. A sample with more is rejected."""

_STEM_LENGTHS = range(3, 8)
_NUM_FOLDS = 5

# One pseudocount per term, split between the classes in proportion to their total term counts.
_PRIOR = 1.0
# Keep the neutral score negative so that passages end even when lexicon terms are very rare.
_MAX_NEUTRAL_SCORE = -0.01

_PASSAGE_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "e_value": pa.float64()}
)
_PASSAGES_TYPE = "array<struct<start: bigint, end: bigint, e_value: double>>"


class Cutoff(NamedTuple):
    """Minimum ``log_odds`` and likelihood-ratio statistic for including a term in the lexicon."""

    log_odds: float
    significance: float


CUTOFFS = [
    Cutoff(*pair) for pair in product((1.5, 2.0, 2.5, 3.0, 3.5), (8.0, 16.0, 32.0))
]
"""The cross-validation grid. The first cutoff is the loosest and selects a superset of the others' terms."""


class Lexicon(NamedTuple):
    """Sorted hashes of the toxic ``terms``, their ``log_odds``, and the score of neutral words (``plain``)."""

    terms: np.ndarray
    log_odds: np.ndarray
    plain: float

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the highest log-odds in each row of terms, or 0 if none is in the lexicon."""
        return lookup_sorted(self.terms, self.log_odds, terms, default=0.0).max(axis=1)


class Segment(NamedTuple):
    """A scored span from code point ``start`` to ``end``; ``text`` is the text's index in its block."""

    text: int
    start: int
    end: int
    score: float


class ExtremeValueParams(NamedTuple):
    """Karlin-Altschul parameters for segment scores in clean text: ``lambda`` and the log of ``K``."""

    decay: float
    log_rate: float

    def surprise(
        self, score: np.ndarray | float, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return the negative log E-value of ``score`` in a clean text of ``n_words`` words."""
        return self.decay * score - self.log_rate - np.log(n_words)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and the logistic calibration coefficients."""

    cutoff: Cutoff
    lexicon: Lexicon
    tail: ExtremeValueParams
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The model is fitted on the full texts of at most ``sample_rows`` labelled ids, sampled by hash,
    and keeps every term that passes the cutoff with the lowest cross-validated log loss. Null ids
    and labels are ignored, an id with both labels is treated as toxic, and exact and near duplicates
    are counted once. Without any labels, nothing is classified as toxic.
    """
    sample = add_columns(
        sample_labelled_docs(docs, labels, "toxic", sample_rows),
        fold=f"pmod(draw, {_NUM_FOLDS})",
    )
    sample = materialize(sample.repartition(get_parallelism(sample), "draw"))
    terms, fold_counts, fold_totals = _select_candidate_terms(sample)
    counts = fold_counts.sum(axis=0)
    totals = fold_totals.sum(axis=0)
    fold_lexicons = [
        _build_lexicons(terms, counts - n, totals - t)
        for n, t in zip(fold_counts, fold_totals)
    ]

    segments = materialize(_score_held_out_segments(sample, fold_lexicons))
    tail_params = _fit_extreme_value_params(segments)
    losses, coefficients = zip(
        *map(_fit_logistic_curve, _count_evidence_levels(segments, tail_params))
    )
    best_idx = losses.index(min(losses))
    lexicon = _build_lexicons(terms, counts, totals)[best_idx]
    return ToxicityModel(
        CUTOFFS[best_idx], lexicon, tail_params[best_idx], *coefficients[best_idx]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity probability ``score`` and significant ``passages``.

    Each passage has ``start`` and ``end`` code point offsets and an ``e_value``. Null and empty texts
    get no passages and the lowest score, identical texts get the same score, and empty input returns
    no rows.
    """
    texts_df = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    return texts_df.select(
        "doc_id", _toxicity_column(docs, model).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return ensure_parallelism(docs, "doc_id").filter(
        _toxicity_column(docs, model)["score"] < threshold
    )


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    tail = model.tail
    intercept = model.intercept
    slope = model.slope

    def score_texts(texts: pa.Array) -> pa.Array:
        n_words, (segments,) = _find_block_segments(
            texts, Lexicon(*broadcast_lexicon.value)
        )
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_idx, start, end, score in segments:
            if (neg_log_e_value := tail.surprise(score, n_words[text_idx])) > 0:
                evidence[text_idx] += neg_log_e_value
                passages[text_idx].append((start, end, math.exp(-neg_log_e_value)))
        score = _sigmoid(intercept + slope * np.log1p(evidence))
        return make_struct_array(
            score=score, passages=pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE))
        )

    return map_texts(score_texts, f"struct<score: double, passages: {_PASSAGES_TYPE}>")


def find_maximal_segments(
    positions: list[int], scores: list[float], neutral_score: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    The sequence has positive ``scores`` at ascending ``positions`` and the negative ``neutral_score``
    everywhere else.
    """
    # Each entry is (prefix sum before, prefix sum after, first, last, index of the nearest earlier
    # entry with a lower starting sum).
    stack: list[tuple[float, float, int, int, int]] = []
    prefix_sum, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        start_sum, first, link = (
            prefix_sum + neutral_score * (position - prev_position - 1),
            position,
            len(stack) - 1,
        )
        prefix_sum = start_sum + score
        prev_position = position
        while True:
            while link >= 0 and stack[link][0] >= start_sum:
                link = stack[link][4]
            if link < 0 or stack[link][1] >= prefix_sum:
                break
            merge_idx = link
            start_sum, _, first, _, link = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start_sum, prefix_sum, first, position, link))
    return [
        (first, last, end_sum - start_sum)
        for start_sum, end_sum, first, last, _ in stack
    ]


def _find_block_segments(
    block: pa.Array, *lexicons: Lexicon
) -> tuple[np.ndarray, list[list[Segment]]]:
    """Return the word count of each text and all maximal segments under each lexicon.

    A word gets the highest score among its terms. Only words that match the first lexicon are
    retained, so it must be a superset of the others.
    """
    n_words = np.zeros(len(block), np.int64)
    matches = []
    for words in iter_word_chunks(block):
        terms, vocab_ids = _hash_terms(words)
        matched = np.flatnonzero(lexicons[0].scores(terms)[vocab_ids])
        scores = np.column_stack(
            [lexicon.scores(terms[vocab_ids[matched]]) for lexicon in lexicons]
        )
        locations = [
            words.owner[matched],
            words.positions(matched),
            words.starts[matched],
            words.ends[matched],
        ]
        matches.append((np.column_stack(locations), scores))
        n_words += np.diff(words.offsets)
    locations, scores = map(np.concatenate, zip(*matches))
    by_lexicon = zip(scores.T, lexicons)
    return n_words, [
        list(_scan(locations[s > 0], s[s > 0], lexicon.plain))
        for s, lexicon in by_lexicon
    ]


def _scan(
    locations: np.ndarray, scores: np.ndarray, neutral_score: float
) -> Iterator[Segment]:
    (text_indices, positions, starts, ends), scores = (
        locations.T.tolist(),
        scores.tolist(),
    )
    for begin, end in pairwise(
        [*np.flatnonzero(change_mask(locations[:, 0])).tolist(), len(text_indices)]
    ):
        for first, last, score in find_maximal_segments(
            positions[begin:end], scores[begin:end], neutral_score
        ):
            first, last = (
                bisect_left(positions, position, begin, end)
                for position in (first, last)
            )
            yield Segment(text_indices[begin], starts[first], ends[last], score)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per distinct word, and the row index of each occurrence."""
    encoded = pa.array(words.hashes).dictionary_encode()
    vocab_ids = np.asarray(encoded.indices)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[vocab_ids] = np.arange(len(vocab_ids))
    stems = [words.stem_hashes(representatives, length) for length in _STEM_LENGTHS]
    return np.column_stack([words.hashes[representatives], *stems]), vocab_ids


def _select_candidate_terms(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms that pass any cutoff on the full sample or with any one fold held out,
    their counts by fold and label, and the corresponding totals over all terms.
    """
    partial_counts = sample.mapInArrow(
        _count_terms, "term bigint, cell bigint, n bigint"
    )
    cell_aggs = {
        f"n{cell}": f"sum(if(cell = {cell}, n, 0))" for cell in range(2 * _NUM_FOLDS)
    }
    counts = materialize(aggregate_by(partial_counts, ["term"], **cell_aggs))
    totals = np.reshape(
        counts.selectExpr(*(f"nvl(sum({name}), 0)" for name in cell_aggs)).first(),
        (-1, 2),
    )

    def to_fold_counts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.array([table[name] for name in cell_aggs]).reshape(
            _NUM_FOLDS, 2, len(table)
        )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold_counts = to_fold_counts(batch)
            held_out = [(0, 0), *zip(fold_counts, totals)]
            split_stats = (
                _compute_term_statistics(
                    fold_counts.sum(axis=0) - n, totals.sum(axis=0) - t
                )
                for n, t in held_out
            )
            yield batch.filter(
                np.any(
                    [(stats >= CUTOFFS[0]).all(axis=1) for stats in split_stats], axis=0
                )
            )

    table = (
        counts.mapInArrow(filter_candidates, counts.schema)
        .limit(MAX_TERMS + 1)
        .toArrow()
        .sort_by("term")
    )
    if len(table) > MAX_TERMS:
        raise InvalidInput(
            f"over {MAX_TERMS} terms lean towards toxic text; lower sample_rows"
        )
    return np.asarray(table["term"]), to_fold_counts(table), totals


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies by term and ``cell``, where ``cell = 2 * fold + label``."""
    for batch in batches:
        cells = 2 * np.asarray(batch["fold"]) + np.asarray(batch["toxic"])
        for cell in np.unique(cells):
            texts = batch["text"].filter(cells == cell)
            for block_slice in iter_block_slices(texts):
                for terms, doc_freqs in _iter_document_frequencies(texts[block_slice]):
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "cell": np.full(len(doc_freqs), cell),
                            "n": doc_freqs,
                        }
                    )


def _iter_document_frequencies(
    block: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's terms and document frequencies. A text spanning chunks counts once per term."""
    seen_terms = np.empty(0, np.int64)
    for words in iter_word_chunks(block):
        word_terms, vocab_ids = _hash_terms(words)
        terms, term_ids = np.unique(word_terms, return_inverse=True)
        text_term_keys = np.sort(
            (words.owner[:, None] * len(terms) + term_ids[vocab_ids]).ravel()
        )
        text_term_keys = text_term_keys[change_mask(text_term_keys)]
        doc_freqs = np.bincount(text_term_keys % max(len(terms), 1))
        first_text_term_ids = text_term_keys[text_term_keys < len(terms)]
        doc_freqs[first_text_term_ids] -= np.isin(
            terms[first_text_term_ids], seen_terms
        )
        seen_terms = np.union1d(seen_terms, terms[first_text_term_ids])
        keep_mask = (terms != 0) & (doc_freqs > 0)
        yield terms[keep_mask], doc_freqs[keep_mask]


def _compute_term_statistics(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each term's log-odds and likelihood-ratio statistic from its clean and toxic counts."""
    class_proportions = ((totals + 1) / (totals.sum() + 2))[:, None]
    clean, toxic = (counts + _PRIOR * class_proportions) / class_proportions
    expected = class_proportions * counts.sum(axis=0).clip(min=1)
    significance = 2 * (counts * np.log(counts.clip(min=1) / expected)).sum(axis=0)
    return np.column_stack([np.log(toxic / clean), significance])


def _build_lexicons(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> list[Lexicon]:
    """Build one lexicon for each of the ``CUTOFFS``."""
    term_stats = _compute_term_statistics(counts, totals)
    lexicons = []
    for cutoff in CUTOFFS:
        selected = (term_stats >= cutoff).all(axis=1)
        clean_neutral_rate, toxic_neutral_rate = 1 - counts[:, selected].sum(axis=1) / (
            totals + 1
        )
        neutral_score = min(
            math.log(toxic_neutral_rate / clean_neutral_rate), _MAX_NEUTRAL_SCORE
        )
        lexicons.append(
            Lexicon(terms[selected], term_stats[selected, 0], neutral_score)
        )
    return lexicons


def _score_held_out_segments(
    sample: DataFrame, fold_lexicons: list[list[Lexicon]]
) -> DataFrame:
    """Compute each text's segment ``scores`` at each ``cutoff``, using lexicons fitted without its fold."""
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(
        [list(map(tuple, lexicons)) for lexicons in fold_lexicons]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicons in enumerate(broadcast_lexicons.value):
                fold_rows = batch.filter(np.asarray(batch["fold"]) == fold)
                for block in (
                    fold_rows[block_slice]
                    for block_slice in iter_block_slices(fold_rows["text"])
                ):
                    yield from _score_segments(
                        block, [Lexicon(*fields) for fields in lexicons]
                    )

    return sample.mapInArrow(
        score_partition, "cutoff int, toxic int, n_words bigint, scores array<double>"
    )


def _score_segments(
    block: pa.RecordBatch, lexicons: list[Lexicon]
) -> Iterator[pa.RecordBatch]:
    n_words, segments_by_cutoff = _find_block_segments(block["text"], *lexicons)
    for cutoff_idx, segments in enumerate(segments_by_cutoff):
        scores = [[] for _ in n_words]
        for segment in segments:
            scores[segment.text].append(segment.score)
        yield pa.record_batch(
            {
                "cutoff": np.full(len(block), cutoff_idx, np.int32),
                "toxic": block["toxic"],
                "n_words": n_words,
                "scores": pa.array(scores, pa.list_(pa.float64())),
            }
        )


def _fit_extreme_value_params(segments: DataFrame) -> list[ExtremeValueParams]:
    """Fit the distribution of segment scores in clean texts for each cutoff."""
    total_score = "aggregate(scores, 0D, (total, score) -> total + score)"
    totals_df = aggregate_by(
        segments.filter("toxic = 0"),
        ["cutoff"],
        segments="sum(size(scores))",
        score=f"double(sum(CAST({total_score} AS DECIMAL(28, 9))))",
        words="sum(n_words)",
    )
    totals_by_cutoff = {
        cutoff_idx: totals for cutoff_idx, *totals in totals_df.collect()
    }
    tail_params = []
    for cutoff_idx, (min_score, _) in enumerate(CUTOFFS):
        n_segments, total_score, n_words = totals_by_cutoff.get(cutoff_idx, (0, 0, 0))
        # The excess over the minimum score is exponentially distributed. True log-odds would decay at rate 1.
        decay = (n_segments + 1) / (total_score - n_segments * min_score + 1)
        tail_params.append(
            ExtremeValueParams(
                decay, math.log((n_segments + 1) / (n_words + 1)) + decay * min_score
            )
        )
    return tail_params


def _count_evidence_levels(
    segments: DataFrame, tail_params: list[ExtremeValueParams]
) -> list[np.ndarray]:
    """Return rows of (evidence level, text count, toxic text count) for each cutoff.

    Levels are log-scaled and rounded to two decimals, so there are at most a few thousand.
    """
    decay_sql, log_rate_sql = (
        f"{array_literal(values)}[cutoff]" for values in zip(*tail_params)
    )
    evidence_sql = f"greatest({decay_sql} * score - {log_rate_sql} - ln(n_words), 0)"
    level_sql = f"round(log1p(aggregate(scores, 0D, (total, score) -> total + {evidence_sql})), 2)"
    levels = add_columns(segments, level=level_sql)
    counts = aggregate_by(
        levels, ["cutoff", "level"], texts="count(*)", toxic="sum(toxic)"
    )
    table = np.reshape(sorted(counts.collect()), (-1, 4))
    return [
        table[table[:, 0] == cutoff_idx, 1:] for cutoff_idx in range(len(tail_params))
    ]


def _fit_logistic_curve(counts: np.ndarray) -> tuple[float, tuple[float, float]]:
    """Fit a logistic regression to :func:`_count_evidence_levels` rows; return (log loss, (intercept, slope))."""
    levels, n_texts, n_toxic = counts.T
    features = np.column_stack([np.ones(len(levels)), levels])
    # Newton's method, with weak L2 regularization in case the classes are perfectly separable.
    weights, l2_penalty = np.zeros(2), 0.02
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * n_texts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (n_toxic - n_texts * probs) - l2_penalty * weights
        )
    weights[1] = max(weights[1], 0)
    loss = n_texts @ np.logaddexp(0, features @ weights) - n_toxic @ (
        features @ weights
    )
    return float(loss), tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
