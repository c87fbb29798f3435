"""Near-duplicate detection using SimHash (Charikar, 2002) and a range join on segment bit counts.

Each fingerprint is split into segments whose popcounts give its coordinates on a grid. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Each point probes the cells within half the maximum
distance, and fingerprints that probe the same cell are compared exactly. Candidates in an oversized
cell are retried on a grid with twice as many segments, so no match is missed and the number of
comparisons per candidate in each cell is bounded.

Null and blank texts have fingerprint zero and are matched like any other text. Identical
fingerprints, such as those of duplicate rows, are deduplicated before the join. Empty input returns
no rows. Texts and words of any length are hashed in bounded memory, without truncation.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64, xxh64_intdigest

from pairomics.functions.expressions import aggregate_by
from pairomics.llm.arrays import (
    byte_buffer,
    map_texts,
    concat_ranges,
    starts_with_long_text,
    iter_chunks,
)
from pairomics.llm.documents import (
    DOC_KEY,
    with_doc_key,
    materialize_and_clean_shuffle,
    anti_join_documents,
)
from pairomics.llm.words import find_whitespace_word_spans
from pairomics.operators.components import components_by_joins, find_component_roots
from pairomics.operators.skew import skew_join
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

SEED = 42
MAX_CELL_SIZE = 128

_FINGERPRINT_BITS = 64
_FIRST_SEGMENT_BITS = 4
_PROBES_PER_BATCH = 2**19


def find_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints are computed over all ``shingle``-word shingles, with ASCII letters lowercased.
    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and one row with that id is marked ``kept``. A
    null id is chosen only if the component has no other id.
    """
    return _assign_components(with_doc_key(docs, "doc_id"), shingle, max_distance).drop(
        *DOC_KEY
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row of ``docs`` per component, as selected by :func:`find_near_duplicates`."""
    keyed_docs = with_doc_key(docs)
    return anti_join_documents(
        keyed_docs,
        _assign_components(keyed_docs, shingle, max_distance).filter("NOT kept"),
    )


def _assign_components(
    keyed_docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    fingerprint_col = map_texts(partial(fingerprints, shingle=shingle), "bigint").alias(
        "node"
    )
    texts = ensure_parallelism(keyed_docs.select(*DOC_KEY, "doc_id", "text"), *DOC_KEY)
    fingerprinted = materialize(texts.select(*DOC_KEY, "doc_id", fingerprint_col))
    components = components_by_joins(link_fingerprints(fingerprinted, max_distance))
    labelled = skew_join(fingerprinted, components, ["node"], "left")
    labelled = materialize(
        labelled.selectExpr(*fingerprinted.columns, "nvl(component, node) AS label")
    )
    representatives = aggregate_by(
        labelled, ["label"], first="min(struct(doc, copy, doc_id))"
    )
    return skew_join(labelled, representatives, ["label"]).selectExpr(
        *DOC_KEY,
        "doc_id",
        "node AS fingerprint",
        "first.doc_id AS component_id",
        "first.doc = doc AND first.copy = copy AS kept",
    )


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    A text with fewer than ``shingle`` words is treated as a single shingle.
    """
    if not starts_with_long_text(texts):
        return _fingerprint_block(texts, shingle)
    hash_chunks = _stream_shingle_hashes(texts[:1], shingle)
    net_votes = sum(
        _count_bit_votes(np.array(hashes, "<u8"), np.array([len(hashes)]))
        for hashes in hash_chunks
    )
    return pa.concat_arrays(
        [_votes_to_fingerprints(net_votes), _fingerprint_block(texts[1:], shingle)]
    )


def _fingerprint_block(texts: pa.Array, shingle: int) -> pa.Array:
    normalized = [b" ".join(text.lower().split()) for text in texts.to_pylist()]
    data, offsets = byte_buffer(pa.array(normalized, pa.large_binary()))
    starts, ends = find_whitespace_word_spans(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle + 1, n_words > 0)
    first_word = concat_ranges(word_offsets[:-1], n_shingles)
    last_word = first_word + np.repeat(np.minimum(n_words, shingle), n_shingles) - 1

    shingle_slices = map(slice, starts[first_word].tolist(), ends[last_word].tolist())
    digests = map(
        xxh64_intdigest, map(data.tobytes().__getitem__, shingle_slices), repeat(SEED)
    )
    return _votes_to_fingerprints(
        _count_bit_votes(np.fromiter(digests, "<u8", len(first_word)), n_shingles)
    )


def _stream_shingle_hashes(text: pa.Array, shingle: int) -> Iterator[list[int]]:
    """Yield the shingle hashes of a single long text, one chunk at a time.

    Shingles are hashed incrementally across chunk boundaries, so even a word can exceed a chunk.
    """
    pending_hashers, in_word = [], False
    for (chunk,) in iter_chunks(text):
        chunk_bytes = chunk.as_py().lower()
        words = chunk_bytes.split()
        rest_of_word = (
            words.pop(0) if in_word and not chunk_bytes[:1].isspace() else b""
        )
        in_word = not chunk_bytes[-1:].isspace()
        for n_words, hasher in enumerate(reversed(pending_hashers), 1):
            hasher.update(b" ".join([rest_of_word, *words[: shingle - n_words]]))
        pending_hashers += (
            xxh64(b" ".join(words[i : i + shingle]), SEED) for i in range(len(words))
        )
        yield [hasher.intdigest() for hasher in pending_hashers[:-shingle]]
        del pending_hashers[:-shingle]
    yield [hasher.intdigest() for hasher in pending_hashers[:1]]


def _count_bit_votes(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Return net votes per text and bit: hashes with the bit set minus hashes with it clear."""
    # Count votes one byte at a time, using a per-text histogram of that byte's values.
    n_bins = 256 * len(n_shingles)
    bin_offsets = np.repeat(np.arange(0, n_bins, 256), n_shingles)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    histograms = (
        np.bincount(bin_offsets + byte, None, n_bins) for byte in hash_bytes.T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return 2 * votes - n_shingles[:, None]


def _votes_to_fingerprints(net_votes: np.ndarray) -> pa.Array:
    return pa.array(
        np.packbits(net_votes > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, crowd: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges (``node1``, ``node2``) connecting the near-duplicate fingerprints in ``node``.

    Each task emits only a spanning forest of its matches, which preserves the connected components.
    """
    radius = math.ceil(max_distance / 2)
    width, edges = _FIRST_SEGMENT_BITS, None
    while True:
        if width == 1:
            # Each cell is now a single fingerprint, so only its few neighbours can probe it.
            crowd = sum(
                math.comb(_FINGERPRINT_BITS, flips) for flips in range(radius + 1)
            )
        probe_fn = partial(_probe_cells, width=width, radius=radius)
        probes = (
            nodes.select("node")
            .distinct()
            .mapInArrow(probe_fn, "cell bigint, node bigint")
        )
        sorted_probes = probes.repartitionByRange("cell").sortWithinPartitions("cell")
        verify_fn = partial(_verify_cells, max_distance=max_distance, crowd=crowd)
        new_edges = materialize_and_clean_shuffle(
            sorted_probes.mapInArrow(verify_fn, "node1 bigint, node2 bigint")
        )

        edges = new_edges if edges is None else edges.union(new_edges)
        nodes = new_edges.filter("node2 IS NULL").selectExpr("node1 AS node")
        if nodes.isEmpty():
            return edges.filter("node2 IS NOT NULL")
        width //= 2


def _probe_cells(
    batches: Iterator[pa.RecordBatch], width: int, radius: int
) -> Iterator[pa.RecordBatch]:
    """Pair each node with every cell within ``radius``. Cell ids pack one popcount per segment."""
    shifts = np.arange(0, _FINGERPRINT_BITS, width, dtype=np.uint64)
    strides = np.uint64(1) << shifts
    segment_mask = np.uint64(2**width - 1)
    nodes_per_batch = max(_PROBES_PER_BATCH // (2 * len(shifts) + 1) ** radius, 1)
    for batch in batches:
        for start in range(0, len(batch), nodes_per_batch):
            node = np.asarray(batch["node"][start : start + nodes_per_batch]).view(
                np.uint64
            )
            cell = (
                np.bitwise_count(node[:, None] >> shifts & segment_mask) * strides
            ).sum(axis=1)
            for step in range(radius):
                counts = cell[:, None] >> shifts & segment_mask
                neighbours = np.hstack(
                    [cell[:, None], cell[:, None] - strides, cell[:, None] + strides]
                )
                in_bounds = np.hstack(
                    [np.ones((len(cell), 1), bool), counts > 0, counts < width]
                )
                cell = neighbours[in_bounds]
                node = np.repeat(node, in_bounds.sum(axis=1))
                if step:
                    cell, node = np.unique(np.stack([cell, node]), axis=1)
            yield pa.record_batch(
                {"cell": cell.view(np.int64), "node": node.view(np.int64)}
            )


def _verify_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from probes sorted by cell. Nodes in oversized cells get a null ``node2``.

    The last ``crowd`` probes of each batch carry over to the next, so every cell is either fully
    compared or detected as oversized, without having to buffer entire cells.
    """
    cell = node = np.empty(0, np.int64)
    for batch in batches:
        cell = np.concatenate([cell[-crowd:], batch["cell"]])
        node = np.concatenate([node[-crowd:], batch["node"]])
        _, cell_idx, cell_sizes = np.unique(
            cell, return_inverse=True, return_counts=True
        )
        is_oversized = cell_sizes[cell_idx] > crowd
        deferred_nodes = np.unique(node[is_oversized])
        yield pa.record_batch(
            {
                "node1": deferred_nodes,
                "node2": pa.nulls(len(deferred_nodes), pa.int64()),
            }
        )

        unique_nodes, node_idx = np.unique(node, return_inverse=True)
        row_idx = np.flatnonzero(~is_oversized)
        cell_end = np.cumsum(cell_sizes)[cell_idx]
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, min(cell_sizes.max(), crowd)):
            row_idx = row_idx[row_idx + offset < cell_end[row_idx]]
            distances = np.bitwise_count(
                (node[row_idx] ^ node[row_idx + offset]).view(np.uint64)
            )
            match_idx = row_idx[distances <= max_distance]
            pairs.append(np.stack([node_idx[match_idx], node_idx[match_idx + offset]]))
        roots = unique_nodes[find_component_roots(len(unique_nodes), *np.hstack(pairs))]
        yield pa.record_batch(
            {
                "node1": roots[roots != unique_nodes],
                "node2": unique_nodes[roots != unique_nodes],
            }
        )
