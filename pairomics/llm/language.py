"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training texts. A byte is predicted from
the longest context in which it has been seen; every longer context adds an escape cost and excludes
the bytes that it would have predicted (method C with exclusion; Moffat, 1990). The counts are fixed
after training, so the sum of these costs is a text's exact code length in each language.

A tree node is an n-gram, a byte and its context, packed into one integer (``gram``): nine bits per
byte, oldest first, each holding the byte plus one so that the n-gram encodes its own length.

The trees are stored in a materialized table. They are broadcast one shard at a time, with one scan
of the texts per shard, and only each shard's best prediction is shuffled for the final aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import array_literal, aggregate_by
from pairomics.llm.arrays import (
    BLOCK_BYTES,
    byte_buffer,
    lookup_sorted,
    map_texts,
    make_struct_array,
    sum_by_offsets,
    encode_utf8,
)
from pairomics.llm.documents import DOC_KEY, with_doc_key
from pairomics.operators.ranking import top_k
from pairomics.session import ensure_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_PREDICTION_TYPE = "struct<total: double, lang: string, bits: double, mass: double>"
_SYMBOL_BITS = 9
_MAX_ORDER = 63 // _SYMBOL_BITS - 1


class ContextTree(NamedTuple):
    """Sorted n-grams with their costs, and sorted contexts with their escape costs, in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The materialized ``nodes`` of all context trees, and each language's prior cost in bits.

    ``shards`` groups the languages whose trees are loaded into memory together.
    """

    order: int
    nodes: DataFrame
    prior_bits: dict[str, float]
    shards: list[list[str]]

    def trees(self, languages: list[str]) -> list[ContextTree]:
        lang_index = F.expr(
            f"int(array_position({array_literal(languages)}, lang)) - 1 AS number"
        )
        nodes = self.nodes.filter(F.col("lang").isin(languages)).select(
            lang_index, "gram", "n"
        )
        lang_index, ngrams, counts = map(
            np.asarray, nodes.toArrow().sort_by("gram").columns
        )
        return [
            build_tree(ngrams[lang_index == i], counts[lang_index == i])
            for i in range(len(languages))
        ]


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    sample_rows: int = 1000,
    shard_nodes: int = 4_000_000,
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on the ``text`` and ``lang`` columns.

    Each language is fitted on up to ``sample_rows`` of its distinct texts, sampled by hash and read
    in full. Duplicates count only towards the prior, which is a language's share of the rows. Rows
    without a language or text are ignored.

    Trees are never split or pruned. ``shard_nodes`` limits how many nodes, of 32 bytes each, are
    broadcast at once. It does not affect results, but a tree that exceeds it raises ``InvalidInput``.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise InvalidInput(f"the context length must lie between 0 and {_MAX_ORDER}")
    labelled = docs.filter("lang IS NOT NULL AND text != ''")
    labelled = labelled.select(
        "lang", encode_utf8().alias("text"), F.xxhash64("text").alias("draw")
    )
    hash_counts = aggregate_by(labelled, ["lang", "draw"], copies="count(*)")
    totals = materialize(
        aggregate_by(hash_counts, ["lang"], texts="count(*)", size="sum(copies)")
    )
    row_counts = dict(totals.select("lang", "size").take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise InvalidInput(f"the column lang holds more than {MAX_LANGUAGES} languages")

    # Distinct hashes are uniform over the 64-bit range, so the scan can prefilter to the lowest few.
    hash_filter = f"(draw / pow(2, 64) + 0.5) * texts <= {2 * sample_rows + 100}"
    candidates = (
        labelled.join(F.broadcast(totals), "lang").filter(hash_filter).distinct()
    )
    sample = top_k(candidates, ["lang"], ["draw"], sample_rows).select("lang", "text")
    partial_counts = sample.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, gram bigint, n bigint",
    )
    counts = materialize(aggregate_by(partial_counts, ["lang", "gram"], n="sum(n)"))
    prior_bits = {
        lang: math.log2(sum(row_counts.values()) / row_counts[lang])
        for lang in sorted(row_counts)
    }
    return LanguageModel(order, counts, prior_bits, _assign_shards(counts, shard_nodes))


def _assign_shards(counts: DataFrame, shard_nodes: int) -> list[list[str]]:
    shards, remaining_capacity = [], 0
    for lang, node_count in sorted(counts.groupBy("lang").count().collect()):
        if node_count > shard_nodes:
            raise InvalidInput(
                f"the tree of {lang} needs shard_nodes of {node_count}, or a lower order"
            )
        if node_count > remaining_capacity:
            shards.append([])
            remaining_capacity = shard_nodes
        shards[-1].append(lang)
        remaining_capacity -= node_count
    return shards


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``code_bits`` per document.

    Predicts the language that minimizes the prior cost plus the code length of the full text, with
    ties broken by name. A text that is null or has no letters gets ``und``, a score of 0 and a null
    code length, as does every text if the model has no languages. An empty input returns no rows.
    """
    if not model.shards:
        return _format_predictions(
            docs.select(
                "doc_id",
                F.lit(None).cast(f"array<{_PREDICTION_TYPE}>").alias("guesses"),
            )
        )
    keyed_docs = ensure_parallelism(with_doc_key(docs, "doc_id").drop("row"), *DOC_KEY)
    predictions = reduce(
        DataFrame.union,
        (_predict_shard(keyed_docs, model, shard) for shard in model.shards),
    )
    return _format_predictions(
        aggregate_by(
            predictions, [*DOC_KEY, "doc_id"], guesses="sort_array(collect_list(guess))"
        )
    )


def _predict_shard(
    keyed_docs: DataFrame, model: LanguageModel, languages: list[str]
) -> DataFrame:
    """Predict the most likely of ``languages`` for each row.

    ``mass`` is the total probability of these languages divided by that of the best one.
    """
    order = model.order
    prior_bits = [model.prior_bits[lang] for lang in languages]
    broadcast_trees = keyed_docs.sparkSession.sparkContext.broadcast(
        list(map(tuple, model.trees(languages)))
    )

    def predict(texts: pa.Array) -> pa.Array:
        bits = compute_code_lengths(
            texts, [ContextTree(*tree) for tree in broadcast_trees.value], order
        )
        total_bits = bits + prior_bits
        best = total_bits.argmin(axis=1)
        min_bits = total_bits.min(axis=1)
        return make_struct_array(
            total=min_bits,
            lang=pa.array(languages).take(best),
            bits=bits[np.arange(len(best)), best],
            mass=np.exp2(min_bits[:, None] - total_bits).sum(axis=1),
        )

    prediction = F.when(
        F.col("text").rlike(r"\p{L}"), map_texts(predict, _PREDICTION_TYPE)
    ).alias("guess")
    predictions = materialize(keyed_docs.select(*DOC_KEY, "doc_id", prediction))
    broadcast_trees.destroy()
    return predictions


def _format_predictions(predictions: DataFrame) -> DataFrame:
    mass = "aggregate(guesses, 0D, (mass, g) -> mass + g.mass * pow(2, guesses[0].total - g.total))"
    return predictions.selectExpr(
        "doc_id",
        f"coalesce(get(guesses, 0).lang, '{UNDETERMINED}') AS lang_pred",
        f"coalesce(try_divide(1, {mass}), 0D) AS score",
        "get(guesses, 0).bits AS code_bits",
    )


def build_tree(ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Build a context tree by converting the counts of sorted n-grams to costs.

    The bytes that a context excludes are known in advance, so the probability mass that exclusion
    frees in the next shorter context is included in the escape cost.
    """
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    successor_counts = np.bincount(context_indices)
    total = np.bincount(context_indices, counts) + successor_counts
    probs = counts / total[context_indices]

    context_lengths = np.searchsorted(_ngram_mask(np.arange(1, _MAX_ORDER + 1)), ngrams)
    backoff_probs = lookup_sorted(
        ngrams, probs, ngrams & _ngram_mask(context_lengths), default=1 / 256
    )
    # The remaining mass is zero only for a root that has seen all 256 bytes, which never escapes.
    remaining_mass = (1 - np.bincount(context_indices, backoff_probs)).clip(
        min=np.finfo(float).eps
    )
    return ContextTree(
        ngrams,
        -np.log2(probs),
        contexts,
        -np.log2(successor_counts / total / remaining_mass),
    )


def compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return each text's cost in bits under each tree, with one lookup per distinct n-gram in a block."""
    bits = np.zeros((len(texts), len(trees)))
    for all_ngrams, offsets in _iter_ngram_blocks(texts, order):
        encoded = pa.array(all_ngrams).dictionary_encode()
        ngrams, sorted_positions = np.unique(
            np.asarray(encoded.dictionary), return_inverse=True
        )
        ngram_indices = sorted_positions.take(np.asarray(encoded.indices))
        for column, tree in enumerate(trees):
            bits[:, column] += sum_by_offsets(
                _compute_ngram_costs(ngrams, tree, order).take(ngram_indices), offsets
            )
    return bits


def _compute_ngram_costs(
    ngrams: np.ndarray, tree: ContextTree, order: int
) -> np.ndarray:
    bits = np.zeros(len(ngrams))
    unseen = np.ones(len(ngrams), bool)
    for context_length in range(order, -1, -1):
        indices = np.flatnonzero(unseen & (ngrams > _ngram_mask(context_length)))
        suffixes = ngrams[indices] & _ngram_mask(context_length + 1)
        cost = lookup_sorted(tree.grams, tree.gram_bits, suffixes, default=np.nan)
        unseen[indices] = escaped = np.isnan(cost)
        cost[escaped] = lookup_sorted(
            tree.contexts, tree.escape_bits, suffixes[escaped] >> _SYMBOL_BITS, 0
        )
        bits[indices] += cost
    return bits + 8 * unseen


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all texts in bounded blocks, with each text's offsets in the block."""
    data, offsets = byte_buffer(texts)
    for start in range(0, len(data), 2 * BLOCK_BYTES):
        overlap = min(start, order)
        block = data[start - overlap : start + 2 * BLOCK_BYTES]
        ngrams = _extract_ngrams(
            block, (offsets - start + overlap).clip(0, len(block)), order
        )[overlap:]
        yield ngrams, (offsets - start).clip(0, len(ngrams))


def _extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and its context into an n-gram. Contexts are truncated at the start of a text."""
    symbols = data.astype(np.int64) + 1
    ngrams = symbols.copy()
    for lag in range(1, order + 1):
        ngrams[lag:] |= symbols[:-lag] << (_SYMBOL_BITS * lag)
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] &= _ngram_mask(position + 1)
    return ngrams


def _ngram_mask(length: int | np.ndarray) -> int | np.ndarray:
    return (1 << (_SYMBOL_BITS * length)) - 1


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for all_ngrams, _ in _iter_ngram_blocks(texts, order):
                full_ngrams, full_counts = np.unique_counts(all_ngrams)
                for context_length in range(order + 1):
                    has_context = full_ngrams > _ngram_mask(context_length)
                    ngrams, ngram_indices = np.unique_inverse(
                        full_ngrams[has_context] & _ngram_mask(context_length + 1)
                    )
                    counts = np.bincount(
                        ngram_indices, full_counts[has_context]
                    ).astype(np.int64)
                    columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, names=["lang", "gram", "n"])
