"""Exact substring deduplication using a suffix order built from a prefix-free parse.

Identical substrings share the same first trigger (see :mod:`pairomics.llm.prefix_free`), so the
suffix order can be sharded by trigger, and most of it never needs to be built:

1. Shuffle trigger hashes to their shards. A phrase with a unique trigger cannot start a duplicate.
   All other phrases are candidates, so hash collisions add work but do not affect the result.
2. Fetch each candidate's context, i.e. all bytes covered by its substrings. Deduplicate the
   contexts into a dictionary, first within each task and then across tasks. The suffix arrays of
   the dictionary and the parse sort the positions into corpus suffix order, where identical
   substrings are adjacent and the first occurrence can be selected.
3. Remove from each document the candidate substrings that are not first occurrences.

A skewed trigger, with too many phrases for one task, is first sorted into partition-local runs. The
runs are then range partitioned and merged, one task per range, using the same suffix arrays.
"""

from collections.abc import Callable, Iterable, Iterator, Sized
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.llm.arrays import (
    BLOCK_BYTES,
    RollingHash,
    iter_block_slices,
    byte_buffer,
    change_mask,
    from_byte_buffer,
    concat_ranges,
    mix64,
    find_true_runs,
)
from pairomics.llm.bloom import BloomFilter, might_contain
from pairomics.llm.documents import DOC_KEY, with_doc_key, materialize_and_clean_shuffle
from pairomics.llm.prefix_free import parse_phrases, sort_suffixes, trigger_width
from pairomics.session import get_parallelism, ensure_parallelism
from pairomics.settings import InvalidInput

MAX_CONTEXTS = 4096

_PHRASES_PER_BATCH = 2**18
_CONTEXTS_PER_BATCH = 2048
_PHRASE_DTYPE = np.dtype(
    [
        ("trigger", "<i8"),
        ("doc", "<i8"),
        ("copy", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("uses", "<i4"),
    ]
)
_POSITION_COLUMNS = [*DOC_KEY, "start"]
_RUN_SCHEMA = "doc bigint, copy bigint, start int, count int, trigger bigint"
_CONTEXT_SCHEMA = f"{_RUN_SCHEMA}, context binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def deduplicate_substrings(
    docs: DataFrame, length: int = 100, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings are matched against the
    original input and never span documents. Returns each document's ``doc_id``, ``n_bytes``,
    ``removed`` byte spans and ``kept`` bytes, which may end in the middle of a UTF-8 character.

    Null texts are treated as empty. Null ids sort last, rows with the same id are ordered
    deterministically, and empty input returns no rows. ``max_contexts`` limits how many contexts a
    single trigger can send to one task and does not affect the result.
    """
    if length < 2:
        raise InvalidInput("repeated strings must be at least two bytes long")
    texts = with_doc_key(docs, "doc_id").selectExpr(
        *DOC_KEY, "doc_id", "binary(text) AS text"
    )
    candidates = materialize_and_clean_shuffle(
        _find_candidate_runs(texts, length, max_contexts)
    )

    # All joins below reuse the same two shuffles, provided they read the same columns.
    texts = texts.repartition(*DOC_KEY)
    candidates_by_doc = _collect_runs_by_document(candidates, "suspected", sign=1)
    skewed_triggers = candidates.selectExpr("trigger AS key").dropna().distinct()
    first_runs = _collect_runs_by_document(
        _find_first_occurrences(
            texts.join(candidates_by_doc, DOC_KEY), skewed_triggers, length
        ),
        "firsts",
        -1,
    )
    texts_with_runs = texts.join(candidates_by_doc, DOC_KEY, "left").join(
        first_runs, DOC_KEY, "left"
    )
    runs_expr = "concat(nvl(suspected, array()), nvl(firsts, array())) AS runs"
    output_schema = (
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return texts_with_runs.selectExpr("doc_id", "text", runs_expr).mapInArrow(
        partial(_remove_duplicate_spans, length=length),
        f"{texts.select('doc_id').schema.toDDL()}, {output_schema}",
    )


def _collect_runs_by_document(runs: DataFrame, output_col: str, sign: int) -> DataFrame:
    collect_expr = f"collect_list(struct(start, count, {sign} AS sign))"
    return aggregate_by(
        runs.repartition(*DOC_KEY), DOC_KEY, **{output_col: collect_expr}
    )


def _find_candidate_runs(texts: DataFrame, length: int, max_contexts: int) -> DataFrame:
    """Return the runs of positions whose trigger also terminates another phrase.

    ``trigger`` is null unless it terminates more than ``max_contexts`` phrases.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    expected_phrases = 3 * total_bytes // trigger_width(length)
    n_tasks = get_parallelism(texts)
    shards = n_tasks * (expected_phrases // (n_tasks * _PHRASES_PER_BATCH) + 1)
    partitioned = ensure_parallelism(texts, *DOC_KEY)
    if partitioned is not texts:
        # Sort so that a retried task produces the same phrase batches as the first attempt.
        partitioned = partitioned.sortWithinPartitions(*DOC_KEY)
    shard_fn = partial(_shard_phrases, length=length, shards=shards)
    payloads = partitioned.mapInArrow(
        shard_fn, "shard int, phrases binary"
    ).repartitionById(n_tasks, "shard")
    return payloads.groupBy("shard").applyInArrow(
        lambda shard: _select_shared_phrases(shard, max_contexts), _RUN_SCHEMA
    )


def _shard_phrases(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for buffer in _batch_phrases(
        chunk for batch in batches for chunk in _hash_phrases(batch, length)
    ):
        yield _pack_shard_payloads(
            np.concatenate([phrases for phrases, _ in buffer]), shards
        )


def _batch_phrases(chunks: Iterable[tuple[Sized, ...]]) -> Iterator[list]:
    buffer, n_phrases = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_phrases += len(chunk[0])
        if n_phrases >= _PHRASES_PER_BATCH:
            yield buffer
            buffer, n_phrases = [], 0
    if n_phrases:
        yield buffer


def _hash_phrases(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrases and their start offsets in the batch's byte buffer, one block at a time.

    A phrase that crosses a block boundary is split in two.
    """
    data, offsets = byte_buffer(batch["text"])
    for block_start in range(0, len(data), BLOCK_BYTES):
        block = data[block_start : block_start + BLOCK_BYTES + length - 1]
        row_idx, start, trigger, count = parse_phrases(
            block, (offsets - block_start).clip(0, len(block)), length
        )
        rolling_hash = RollingHash(mix64(np.arange(256)).take(block))
        phrases = np.zeros(len(row_idx), _PHRASE_DTYPE)
        phrases["trigger"] = rolling_hash(trigger, trigger + trigger_width(length))
        phrases["start"], phrases["count"] = (
            block_start + start - offsets[row_idx],
            count,
        )
        for column in DOC_KEY:
            phrases[column] = np.asarray(batch[column])[row_idx]
        yield phrases, block_start + start


def _count_trigger_uses(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrases sorted by trigger, and the total ``uses`` of each phrase's trigger."""
    phrases = phrases.take(np.argsort(phrases["trigger"], kind="stable"))
    group_idx = np.cumsum(change_mask(phrases["trigger"])) - 1
    return phrases, np.bincount(group_idx, phrases["uses"])[group_idx]


def _merge_adjacent_phrases(phrases: np.ndarray) -> np.ndarray:
    """Merge adjacent phrases into runs, with ``trigger`` and ``uses`` set to zero."""
    phrases = phrases.take(
        np.lexsort([phrases[key] for key in reversed(_POSITION_COLUMNS)])
    )
    # Gaps and islands: this value is constant while each phrase starts where the previous one ends.
    gaps = phrases["start"] - np.cumsum(phrases["count"]) + phrases["count"]
    run_starts = np.flatnonzero(
        change_mask(phrases["doc"]) | change_mask(phrases["copy"]) | change_mask(gaps)
    )
    runs = phrases.take(run_starts)
    runs["count"], runs["trigger"], runs["uses"] = (
        np.add.reduceat(phrases["count"], run_starts),
        0,
        0,
    )
    return runs


def _pack_shard_payloads(phrases: np.ndarray, shards: int) -> pa.RecordBatch:
    """Serialize phrases by shard. One phrase per trigger goes to that trigger's shard with the
    pre-aggregated count. The rest are already known candidates and are distributed round-robin.

    Payloads are byte-transposed (every phrase's first byte, then second, etc.) to compress well.
    """
    phrases["uses"] = 1
    phrases, uses = _count_trigger_uses(phrases)
    phrases["uses"], is_first = uses, change_mask(phrases["trigger"])
    representatives = phrases[is_first]
    candidate_runs = _merge_adjacent_phrases(phrases[~is_first])
    phrases = np.append(representatives, candidate_runs)
    shard_ids = (
        np.append(representatives["trigger"], np.arange(len(candidate_runs))) % shards
    )
    order = np.argsort(shard_ids)
    shard_ids = shard_ids[order]
    rows = phrases.take(order).view(np.uint8).reshape(-1, _PHRASE_DTYPE.itemsize)
    starts = np.flatnonzero(change_mask(shard_ids))
    payloads = [
        rows[start:end].T.tobytes() for start, end in pairwise([*starts, len(rows)])
    ]
    columns = [pa.array(shard_ids[starts], pa.int32()), pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, names=["shard", "phrases"])


def _select_shared_phrases(payloads: pa.Table, max_contexts: int) -> pa.Table:
    buffers = (
        np.frombuffer(payload, np.uint8) for payload in payloads["phrases"].to_pylist()
    )
    byte_planes = np.hstack(
        [buffer.reshape(_PHRASE_DTYPE.itemsize, -1) for buffer in buffers]
    )
    phrases, uses = _count_trigger_uses(byte_planes.T.ravel().view(_PHRASE_DTYPE))
    is_candidate = (uses > 1) | (phrases["uses"] == 0)
    skewed_triggers = pa.array(
        phrases["trigger"][is_candidate], mask=uses[is_candidate] <= max_contexts
    )
    return pa.table(
        {key: phrases[key][is_candidate] for key in [*_POSITION_COLUMNS, "count"]}
        | {"trigger": skewed_triggers}
    )


def _find_first_occurrences(
    candidate_docs: DataFrame, skewed_triggers: DataFrame, length: int
) -> DataFrame:
    """Return the runs of candidate positions whose substrings have no earlier occurrence.

    False positives from the ``skewed_triggers`` Bloom filter only make sorting more expensive.
    """
    bloom_bits = BloomFilter(skewed_triggers).to_numpy()
    bloom_broadcast = candidate_docs.sparkSession.sparkContext.broadcast(bloom_bits)
    regular_contexts = _fetch_contexts(
        candidate_docs,
        lambda triggers: ~might_contain(bloom_broadcast.value, triggers),
        length,
    )
    first_runs = _find_first_runs_by_group(
        _deduplicate_contexts(regular_contexts.repartition("trigger")),
        "trigger",
        length,
    )
    first_runs = first_runs.select(*_POSITION_COLUMNS, "count")
    if not bloom_bits.any():
        return first_runs
    skewed_contexts = _fetch_contexts(
        candidate_docs,
        lambda triggers: might_contain(bloom_broadcast.value, triggers),
        length,
    )
    return first_runs.union(
        _find_first_runs_by_range(_deduplicate_contexts(skewed_contexts), length)
    )


def _fetch_contexts(
    candidate_docs: DataFrame,
    trigger_filter: Callable[[np.ndarray], np.ndarray],
    length: int,
) -> DataFrame:
    """Return the ``context`` of candidate phrases whose trigger passes ``trigger_filter``.

    Identical contexts are deduplicated within each task's buffer, keeping the first occurrence.
    """

    def extract_contexts(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        data, offsets = byte_buffer(batch["text"])
        start, count, _ = map(np.asarray, batch["suspected"].flatten().flatten())
        run_starts = offsets[batch["suspected"].value_parent_indices()] + start
        boundaries = np.sort(np.append(run_starts, run_starts + count))
        for phrases, phrase_starts in _hash_phrases(batch, length):
            is_candidate = (
                np.searchsorted(boundaries, phrase_starts, side="right") % 2 == 1
            )
            selected = np.flatnonzero(
                is_candidate & trigger_filter(phrases["trigger"].copy())
            )
            for indices in np.split(
                selected, range(_CONTEXTS_PER_BATCH, len(selected), _CONTEXTS_PER_BATCH)
            ):
                yield phrases[indices], _slice_contexts(
                    data, phrase_starts[indices], phrases["count"][indices], length
                )

    def emit_distinct_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _batch_phrases(
            chain.from_iterable(map(extract_contexts, batches))
        ):
            phrases, contexts = zip(*buffer)
            phrases, contexts = np.concatenate(phrases), pa.concat_arrays(contexts)
            order = np.lexsort([phrases[key] for key in reversed(_POSITION_COLUMNS)])
            context_ids = np.asarray(contexts.dictionary_encode().indices)[order]
            first_idx = order[np.unique(context_ids, return_index=True)[1]]
            columns = {
                key: phrases[key][first_idx]
                for key in [*_POSITION_COLUMNS, "count", "trigger"]
            }
            yield pa.record_batch({**columns, "context": contexts.take(first_idx)})

    return candidate_docs.mapInArrow(emit_distinct_contexts, _CONTEXT_SCHEMA)


def _slice_contexts(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int
) -> pa.Array:
    sizes = counts + (length - 1)
    return from_byte_buffer(
        data[concat_ranges(starts, sizes)], np.append(0, np.cumsum(sizes))
    ).cast(pa.binary())


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    """Deduplicate identical contexts, keeping the earliest position of each."""
    min_position_expr = "min(struct(doc, copy, start, count))"
    distinct_contexts = aggregate_by(
        contexts, ["trigger", "context"], first=min_position_expr
    )
    return distinct_contexts.select("first.*", "trigger", "context")


def _find_first_runs_by_group(
    contexts: DataFrame, group_col: str, length: int, whole_groups: bool = True
) -> DataFrame:
    """Return the runs of first-occurrence positions within each ``group_col`` group and task.

    If ``whole_groups`` is false, each group is sorted in independent chunks of bounded size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in chain.from_iterable(
            pa.table(b).to_batches(_CONTEXTS_PER_BATCH) for b in batches
        ):
            rows = pa.concat_batches([*pending, chunk])
            n_ready = (
                rows[group_col].index(rows[group_col][-1]).as_py()
                if whole_groups
                else len(rows)
            )
            pending = [rows[n_ready:]]
            if n_ready:
                yield _find_first_runs_in_batch(rows[:n_ready], length)
        for rows in filter(len, pending):
            yield _find_first_runs_in_batch(rows, length)

    return contexts.sortWithinPartitions(group_col).mapInArrow(
        process_partition, _CONTEXT_SCHEMA
    )


def _find_first_runs_in_batch(contexts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    contexts = contexts.sort_by([(key, "ascending") for key in _POSITION_COLUMNS])
    data, offsets = byte_buffer(contexts["context"])
    positions, is_group_start = sort_suffixes(data, offsets, length)
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(positions, np.flatnonzero(is_group_start))] = True
    run_starts, run_ends = find_true_runs(is_first)
    row_idx = np.searchsorted(offsets, run_starts, side="right") - 1
    start = np.asarray(contexts["start"])[row_idx] + run_starts - offsets[row_idx]
    runs = {
        "start": start.astype(np.int32),
        "count": (run_ends - run_starts).astype(np.int32),
    }
    runs["trigger"] = contexts["trigger"].take(row_idx)
    runs["context"] = _slice_contexts(data, run_starts, run_ends - run_starts, length)
    return pa.record_batch({key: contexts[key].take(row_idx) for key in DOC_KEY} | runs)


def _find_first_runs_by_range(contexts: DataFrame, length: int) -> DataFrame:
    """Find first occurrences for triggers that span multiple tasks.

    Each sorted run emits a substring only once, which avoids skew in the range partitioning.
    """
    runs = _find_first_runs_by_group(contexts, "trigger", length, whole_groups=False)
    substrings = runs.selectExpr(
        "*", "explode(sequence(0, count - 1)) AS step"
    ).selectExpr(
        *DOC_KEY,
        "start + step AS start",
        "1 AS count",
        "trigger",
        f"substring(context, step + 1, {length}) AS context",
    )
    return _find_first_runs_by_group(
        substrings.repartitionByRange("context"), "context", length
    ).select(*_POSITION_COLUMNS, "count")


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = np.column_stack(batch["runs"].values.flatten())
        run_offsets = batch["runs"].offsets.to_pylist()
        for block in iter_block_slices(batch["text"]):
            texts = batch["text"][block].to_pylist()
            runs_by_doc = (
                runs[start:end]
                for start, end in pairwise(run_offsets[block.start : block.stop + 1])
            )
            removed = [
                _compute_duplicate_spans(doc_runs, length) if len(doc_runs) else []
                for doc_runs in runs_by_doc
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed, _SPANS_TYPE),
                    "kept": pa.array(map(_remove_spans, texts, removed), pa.binary()),
                }
            )


def _compute_duplicate_spans(runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Return the merged byte spans of candidates (+1) that are not first occurrences (-1)."""
    start, count, sign = runs.T
    boundaries, boundary_idx = np.unique(
        np.append(start, start + count), return_inverse=True
    )
    start_idx, end_idx = find_true_runs(
        np.cumsum(np.bincount(boundary_idx, np.append(sign, -sign))) > 0
    )
    spans = []
    for span_start, span_end in zip(
        boundaries[start_idx].tolist(), (boundaries[end_idx] + length - 1).tolist()
    ):
        if spans and span_start <= spans[-1][1]:
            span_start = spans.pop()[0]
        spans.append((span_start, span_end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    padded_spans = [(0, 0), *spans, (len(text), len(text))]
    return b"".join(
        text[prev_end:next_start]
        for (_, prev_end), (next_start, _) in pairwise(padded_spans)
    )
