"""Bounded samples of labelled texts, deduplicated so that repeated texts do not bias term statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import aggregate_by
from pairomics.llm.arrays import (
    RollingHash,
    iter_block_slices,
    change_mask,
    map_texts,
    mix64,
    encode_utf8,
)
from pairomics.llm.words import iter_word_chunks
from pairomics.operators.skew import skew_join
from pairomics.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

_BANDS = 8
_PERMUTATIONS = mix64(np.arange(2 * _BANDS)) | np.uint64(1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return the full ``text`` and the label of at most ``sample_size`` ids labelled 0 or 1.

    An id with both labels gets 1. Texts that share a label and a MinHash LSH bucket are compared with
    the one with the smallest hash (``draw``), and dropped only if their Jaccard similarity to it is
    at least ``MIN_SIMILARITY``.
    """
    valid_labels = labels.filter(f"doc_id IS NOT NULL AND int({label_col}) IN (0, 1)")
    sampled_labels = aggregate_by(
        valid_labels, ["doc_id"], **{label_col: f"max(int({label_col}))"}
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    texts = docs.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    bands = map_texts(_lsh_band_keys, "array<bigint>").alias("bands")
    distinct_texts = texts.select("text", label_col).distinct()
    texts = materialize(
        distinct_texts.select("*", F.xxhash64("text", label_col).alias("draw"), bands)
    )

    buckets = texts.selectExpr("draw", label_col, "explode(bands) AS band")
    representatives = aggregate_by(buckets, ["band", label_col], leader="min(draw)")
    pairs = skew_join(buckets, representatives, ["band", label_col]).filter(
        "leader < draw"
    )
    pairs = skew_join(pairs.select("draw", "leader").distinct(), texts, ["draw"])
    pairs = skew_join(
        pairs, texts.selectExpr("draw AS leader", "text AS other"), ["leader"]
    )
    duplicates = pairs.filter(
        F.arrow_udf(_are_similar, "boolean")("text", "other")
    ).select("draw")
    return texts.drop("bands").join(materialize(duplicates), "draw", "left_anti")


def _iter_shingle_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's shingle hashes, each text's start offset into them, and the text indices."""
    for words in iter_word_chunks(texts, overlap=SHINGLE_WORDS):
        text_starts = words.offsets[words.owner]
        text_ends = words.offsets[words.owner + 1]
        ends = np.minimum(np.arange(len(words.owner)) + SHINGLE_WORDS, text_ends)
        starts = np.maximum(ends - SHINGLE_WORDS, text_starts)
        offsets = np.flatnonzero(change_mask(words.owner))
        yield RollingHash(words.hashes.view(np.uint64))(
            starts, ends
        ), offsets, words.owner[offsets]


def _lsh_band_keys(texts: pa.Array) -> pa.Array:
    signatures = np.full(
        (len(_PERMUTATIONS), len(texts)), np.iinfo(np.uint64).max, np.uint64
    )
    for hashes, offsets, text_indices in _iter_shingle_hashes(texts):
        for row, multiplier in zip(signatures, _PERMUTATIONS):
            min_hashes = np.minimum.reduceat(
                hashes.view(np.uint64) * multiplier, offsets
            )
            row[text_indices] = np.minimum(row[text_indices], min_hashes)
    keys = (mix64(signatures[:_BANDS]) ^ signatures[_BANDS:]).T.ravel().view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * _BANDS, keys)


def _are_similar(texts: pa.Array, others: pa.Array) -> pa.Array:
    def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size >= MIN_SIMILARITY * (
            len(left) + len(right) - intersection_size
        )

    return pa.array(
        map(
            meets_jaccard_threshold,
            _iter_shingle_sets(texts),
            _iter_shingle_sets(others),
        ),
        pa.bool_(),
    )


def _iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in (texts[block_slice] for block_slice in iter_block_slices(texts)):
        chunks_by_text = [[np.empty(0, np.int64)] for _ in range(len(block))]
        for hashes, offsets, text_indices in _iter_shingle_hashes(block):
            for text_idx, text_hashes in zip(
                text_indices, np.split(hashes, offsets[1:])
            ):
                chunks_by_text[text_idx].append(text_hashes)
        yield from (np.unique(np.concatenate(chunks)) for chunks in chunks_by_text)
