"""An inverted index of all terms in a corpus, split into segments of consecutive documents.

Each task indexes the documents that it reads, so building needs no shuffle, and the posting list of
even the most frequent term is split across the segments.

Terms are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pairomics.llm.arrays import (
    iter_block_slices,
    byte_buffer,
    change_mask,
    from_byte_buffer,
    iter_chunks,
    encode_utf8,
)
from pairomics.llm.words import find_whitespace_word_spans
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

SEGMENT_BYTES = 2**25

# Maps each byte to its normalized form, or to a space if it is a term separator.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    ).lower(),
    "u1",
)
_UP_TO_SEPARATOR = re.compile(rb"(?s)[0-9A-Za-z\x80-\xff]*+(?=.)")
_INDEX_SCHEMA = """segment bigint, term binary, docs array<int>, counts array<int>, df bigint,
    doc_ids array<bigint>, lengths array<int>"""


class InvertedIndex(NamedTuple):
    """An index held in two ordinary DataFrames that can be saved and searched repeatedly.

    ``segments`` lists the ``doc_ids`` of each ``segment`` in ascending order, nulls last, with their
    ``lengths`` in terms. Documents without terms are omitted. ``postings`` has a row per segment and
    ``term``: the positions in ``doc_ids`` of the ``docs`` that contain it, its term frequencies
    ``counts``, and its document frequency ``df`` within the segment.
    """

    segments: DataFrame
    postings: DataFrame

    def extended(self, other: "InvertedIndex") -> "InvertedIndex":
        """Merge two indexes. Nothing is rebuilt, since segments hold no corpus-wide statistics."""
        (segment_offset,) = self.segments.selectExpr("nvl(max(segment) + 1, 0)").first()
        renumbered = (
            table.withColumn("segment", table["segment"] + segment_offset)
            for table in other
        )
        return InvertedIndex(
            *(existing.unionByName(new) for existing, new in zip(self, renumbered))
        )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> InvertedIndex:
    """Index each full ``text`` by ``doc_id``, with about ``segment_bytes`` of input per segment.

    Rows with a null or duplicate id are indexed as separate documents. Very long texts are read in
    chunks, and only their distinct terms are kept in memory.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, blocks in enumerate(
            _iter_segments(batches, segment_bytes), first_segment_id
        ):
            yield from _invert_segment(segment_id, blocks)

    texts = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), encode_utf8().alias("text")
    )
    index_rows = materialize(
        ensure_parallelism(texts, "doc_id").mapInArrow(index_partition, _INDEX_SCHEMA)
    )
    return InvertedIndex(
        index_rows.filter("term IS NULL").select("segment", "doc_ids", "lengths"),
        index_rows.filter("term IS NOT NULL").drop("doc_ids", "lengths"),
    )


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into terms, preserving order and duplicates."""
    data, offsets = byte_buffer(texts)
    normalized = _NORMALIZATION_TABLE.take(data)
    starts, ends = find_whitespace_word_spans(normalized, offsets)
    terms = from_byte_buffer(
        normalized[normalized != 0x20], np.append(0, np.cumsum(ends - starts))
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), terms.cast(pa.binary())
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    blocks, buffered_bytes = [], 0
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        blocks.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= segment_bytes:
            yield blocks
            blocks, buffered_bytes = [], 0
    if blocks:
        yield blocks


def _invert_segment(
    segment_id: int, blocks: list[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document metadata row, then a batch with one postings row per term."""
    vocabulary, term_ids, row_indices, chunk_counts = _count_term_occurrences(blocks)
    if not len(vocabulary):
        return
    doc_ids = pa.concat_arrays([block["doc_id"] for block in blocks])
    lengths = np.bincount(row_indices, chunk_counts, len(doc_ids)).astype(np.int32)
    doc_order = np.asarray(pc.sort_indices(doc_ids)).astype(np.int64)
    doc_order = doc_order[lengths[doc_order] > 0]
    doc_positions = np.zeros(len(doc_ids), np.int64)
    doc_positions[doc_order] = np.arange(len(doc_order))

    # A long text may have one entry per chunk for the same term, so sum their counts.
    keys = term_ids << 32 | doc_positions[row_indices]
    key_order = np.argsort(keys)
    group_starts = np.flatnonzero(change_mask(keys[key_order]))
    keys = keys[key_order[group_starts]]
    counts = np.add.reduceat(chunk_counts[key_order], group_starts)
    posting_offsets = np.searchsorted(keys, np.arange(len(vocabulary) + 1) << 32)

    def make_batch(
        terms: pa.Array, offsets: np.ndarray, **list_values: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        def make_list_column(name: str, value_type: pa.DataType) -> pa.Array:
            if name not in list_values:
                return pa.nulls(len(terms), pa.list_(value_type))
            return pa.ListArray.from_arrays(
                offsets, pa.array(list_values[name], value_type)
            )

        return pa.record_batch(
            {
                "segment": np.full(len(terms), segment_id),
                "term": terms,
                "docs": make_list_column("docs", pa.int32()),
                "counts": make_list_column("counts", pa.int32()),
                "df": np.diff(offsets),
                "doc_ids": make_list_column("doc_ids", pa.int64()),
                "lengths": make_list_column("lengths", pa.int32()),
            }
        )

    doc_offsets = np.array([0, len(doc_order)])
    yield make_batch(
        pa.nulls(1, pa.binary()),
        doc_offsets,
        doc_ids=doc_ids.take(doc_order),
        lengths=lengths[doc_order],
    )
    yield make_batch(
        vocabulary, posting_offsets, docs=keys & (2**32 - 1), counts=counts
    )


def _count_term_occurrences(
    blocks: list[pa.RecordBatch],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and parallel arrays of term ids, row indices and per-chunk counts."""
    dictionaries = []
    parts = []
    row_offset = 0
    term_offset = 0
    for block in blocks:
        for terms in map(split_terms, iter_chunks(block["text"], _UP_TO_SEPARATOR)):
            encoded = terms.values.dictionary_encode()
            dictionary_indices = np.asarray(encoded.indices).astype(np.int64)
            keys, counts = np.unique_counts(
                dictionary_indices << 32 | np.asarray(terms.value_parent_indices())
            )
            term_ids, row_indices = np.divmod(keys, 2**32)
            parts.append(
                np.array(
                    [term_ids + term_offset, row_indices + row_offset, counts], np.int32
                )
            )
            dictionaries.append(encoded.dictionary)
            term_offset += len(encoded.dictionary)
        row_offset += len(block)
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    term_ids, row_indices, counts = np.hstack(parts)
    return (
        merged.dictionary,
        np.asarray(merged.indices).astype(np.int64)[term_ids],
        row_indices,
        counts,
    )
