"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Texts are tokenized both verbatim and as templates (see :mod:`pairomics.llm.templates`), and the
hashed token windows of both tokenizations are joined with those of the benchmark.

Items are split into *passages* wherever they start or stop sharing windows. An item that shares no
windows is a single passage, and a common instruction is one passage shared by all its items. Each
window therefore has exactly one location, so the join never fans out. A document's windows that
align within a passage form a *match*. A match is attributed to the items whose slots it fills
consistently: values repeated in the item must also repeat in the document, and distinct names must
remain distinct. Items with the same repetition pattern share one ``form`` of the passage, and each
distinct slot assignment (``filling``) is compared with each form once.

Documents are not shuffled. Only their windows that pass a Bloom filter of the benchmark are.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    add_columns,
    literal,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.llm.arrays import iter_block_slices, encode_utf8
from pairomics.llm.bloom import BloomFilter, might_contain
from pairomics.llm.documents import DOC_KEY, with_doc_key, anti_join_documents
from pairomics.llm.templates import WINDOW_COLUMNS, Tokenization, iter_tokenizations
from pairomics.operators.skew import skew_join
from pairomics.session import ensure_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

# A passage with more forms than this is checked across multiple tasks.
_FORMS_PER_TILE = 32


class ContaminationResult(NamedTuple):
    """Per-document results in ``documents``, and each ``item_class``'s item ids in ``members``.

    Each document has a ``doc_id`` and a ``contaminated`` flag. ``item_ids`` lists the items that a
    match identifies uniquely. A match that fits several items adds their class to ``item_classes``
    instead, so the result size is proportional to documents plus items rather than their product.
    ``matched_words`` counts the words covered by matches, and ``verbatim`` is true if exact matches
    cover all of them.
    """

    documents: DataFrame
    members: DataFrame

    def pairs(self) -> DataFrame:
        """Return all distinct matching (``doc_id``, ``item_id``) pairs, expanding item classes."""
        item_pairs = self.documents.selectExpr("doc_id", "explode(item_ids) AS item_id")
        class_pairs = self.documents.selectExpr(
            "doc_id", "explode(item_classes) AS item_class"
        )
        expanded = skew_join(class_pairs, self.members, ["item_class"]).drop(
            "item_class"
        )
        return item_pairs.union(expanded).distinct()


class _PassageIndex(NamedTuple):
    """Window key locations (``places``), passage ``forms``, and the items per form (``holders``)."""

    places: DataFrame
    forms: DataFrame
    holders: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_consistency: float = 0.9,
) -> ContaminationResult:
    """Check full documents of any length against a ``benchmark`` of ``item_id`` and ``text``.

    A match requires ``window`` consecutive tokens, or an entire item if it is shorter, and the
    fraction of its slots without conflicts must be at least ``min_consistency``. An item of one or
    two common words therefore flags many documents; use ``matched_words`` to identify such cases.

    Null texts and texts without words never match. Items with a null id still flag documents,
    duplicate rows in either table do not affect matching, and an empty benchmark flags nothing.
    """
    keyed_docs = with_doc_key(docs, "doc_id")
    passage_index = _build_passage_index(benchmark, window)
    matches = _find_passage_matches(keyed_docs, passage_index)
    item_classes = aggregate_by(
        passage_index.holders,
        ["form"],
        only_item="IF(count(*) = 1, min(item_id), NULL)",
        item_class="IF(count(*) > 1, bit_xor(xxhash64(item_id)), NULL)",
    )
    item_classes = materialize(item_classes)
    attributions = aggregate_by(
        skew_join(
            _filter_consistent_matches(matches, passage_index, min_consistency),
            item_classes,
            ["form"],
        ),
        ["filling"],
        items="collect_set(only_item)",
        classes="collect_set(item_class)",
    )

    def array_union_expr(column: str, condition: str = "true") -> str:
        return f"array_distinct(flatten(collect_list({column}) FILTER (WHERE {condition})))"

    contamination = aggregate_by(
        skew_join(matches.drop("slots"), attributions, ["filling"]),
        DOC_KEY,
        items=f"sort_array({array_union_expr('items')})",
        classes=f"sort_array({array_union_expr('classes')})",
        matched=f"size({array_union_expr('words')})",
        unchanged=f"size({array_union_expr('words', 'NOT template')})",
    )
    documents = keyed_docs.join(contamination, DOC_KEY, "left").selectExpr(
        "doc_id",
        "matched IS NOT NULL AS contaminated",
        "coalesce(items, array()) AS item_ids",
        "coalesce(classes, array()) AS item_classes",
        "bigint(coalesce(matched, 0)) AS matched_words",
        "coalesce(unchanged = matched, false) AS verbatim",
    )
    members = skew_join(
        passage_index.holders, item_classes.filter("item_class IS NOT NULL"), ["form"]
    )
    return ContaminationResult(
        documents, members.select("item_class", "item_id").distinct()
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag as contaminated."""
    keyed_docs = with_doc_key(docs)
    passage_index = _build_passage_index(benchmark, window)
    matches = _find_passage_matches(keyed_docs, passage_index)
    consistent = (
        _filter_consistent_matches(matches, passage_index, min_consistency)
        .select("filling")
        .distinct()
    )
    return anti_join_documents(
        keyed_docs, skew_join(matches, consistent, ["filling"], "left_semi")
    )


def _build_passage_index(benchmark: DataFrame, window: int) -> _PassageIndex:
    if window < 1:
        raise InvalidInput("a window needs at least one token")

    def should_index(
        tokenization: Tokenization, starts: np.ndarray, _keys: np.ndarray, length: int
    ) -> np.ndarray:
        return tokenization.are_whole_texts(starts, length) | (length == window)

    items = benchmark.select(
        "item_id", F.xxhash64("text").alias("item"), encode_utf8().alias("text")
    )
    windows = _extract_windows(
        items.drop("item_id").distinct(), range(1, window + 1), should_index
    )
    over_clause = "OVER (PARTITION BY item, template ORDER BY position)"
    windows = materialize(add_columns(windows, before=f"lag(key) {over_clause}"))

    # Two windows belong to the same passage if they only ever occur next to each other.
    is_branch_point = "count(before) < count(*) OR min(before) < max(before)"
    with_counts = skew_join(
        windows,
        aggregate_by(windows, ["key"], uses="count(*)", forked=is_branch_point),
        ["key"],
    )
    with_boundaries = add_columns(
        with_counts, opens=f"forked OR uses != lag(uses) {over_clause}"
    )
    passage_windows = add_columns(
        with_boundaries,
        passage=f"last(IF(opens, key, NULL), true) {over_clause}",
        origin=f"last(IF(opens, position, NULL), true) {over_clause}",
    )
    passage_windows = materialize(passage_windows)

    item_forms = materialize(
        _merge_aligned_windows(passage_windows, ["item"]).withColumnRenamed(
            "filling", "form"
        )
    )
    token_pattern = "array_repeat(slot.first, slot.at - nvl(get(slots, n - 1).at, -1))"
    forms = item_forms.dropDuplicates(["form"]).selectExpr(
        "passage",
        "form",
        f"flatten(transform(slots, (slot, n) -> {token_pattern})) AS pattern",
    )
    tile_counts = aggregate_by(
        forms, ["passage"], tiles=f"ceil(count(*) / {_FORMS_PER_TILE})"
    )
    locations = passage_windows.selectExpr(
        "key", "length", "passage", "position - origin AS offset"
    ).distinct()
    items_by_form = (
        skew_join(item_forms, items, ["item"]).select("form", "item_id").distinct()
    )
    return _PassageIndex(
        materialize(locations),
        materialize(skew_join(forms, tile_counts, ["passage"])),
        items_by_form,
    )


def _find_passage_matches(
    keyed_docs: DataFrame, passage_index: _PassageIndex
) -> DataFrame:
    lengths = [
        length
        for (length,) in passage_index.places.select("length").distinct().collect()
    ]
    bloom_filter = keyed_docs.sparkSession.sparkContext.broadcast(
        BloomFilter(passage_index.places).to_numpy()
    )

    def is_candidate(
        _tokenization: Tokenization, _starts: np.ndarray, keys: np.ndarray, _length: int
    ) -> np.ndarray:
        return might_contain(bloom_filter.value, keys)

    candidates = _extract_windows(
        ensure_parallelism(
            keyed_docs.select(*DOC_KEY, encode_utf8().alias("text")), *DOC_KEY
        ),
        lengths,
        is_candidate,
    )
    passage_windows = skew_join(
        candidates.drop("length"), passage_index.places, ["key"]
    )
    return materialize(
        _merge_aligned_windows(
            add_columns(passage_windows, origin="position - offset"), DOC_KEY
        )
    )


def _merge_aligned_windows(
    passage_windows: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Merge windows that align within a passage into the ``words`` and ``slots`` they cover.

    Each slot value is replaced by the position of its ``first`` occurrence, so texts with the same
    repetition pattern get the same ``filling`` hash.
    """
    group_keys = [*id_columns, "template", "passage", "origin"]
    slots = passage_windows.repartition(*group_keys).selectExpr(
        "*", "inline_outer(slots)"
    )
    with_first_position = add_columns(
        slots, first=f"min(at) OVER (PARTITION BY {', '.join(group_keys)}, value)"
    )
    slot_struct = "struct(int(at - origin) AS at, int(first - origin) AS first, name)"
    merged = aggregate_by(
        with_first_position,
        group_keys,
        spans="collect_set(struct(first_word, last_word))",
        slots=f"sort_array(collect_set({slot_struct}) FILTER (WHERE at IS NOT NULL))",
    )
    return add_columns(
        merged,
        words="array_distinct(flatten(transform(spans, s -> sequence(s.first_word, s.last_word))))",
        filling="xxhash64(passage, slots)",
    ).drop("spans")


def _filter_consistent_matches(
    matches: DataFrame, passage_index: _PassageIndex, min_consistency: float
) -> DataFrame:
    """Return the (``filling``, ``form``) pairs within each passage that meet ``min_consistency``."""
    slot_assignments = matches.select("passage", "filling", "slots").distinct()
    tiled = skew_join(
        slot_assignments,
        passage_index.forms.select("passage", "tiles").distinct(),
        ["passage"],
    )
    tiled = tiled.withColumn("tile", F.expr("explode(sequence(0, tiles - 1))")).drop(
        "tiles"
    )
    pairs = skew_join(
        tiled,
        add_columns(passage_index.forms, tile="pmod(form, tiles)"),
        ["passage", "tile"],
    )

    def count_distinct_expr(slots: str, value: str) -> str:
        return f"size(array_distinct(transform({slots}, slot -> {value})))"

    item_value = "pattern[slot.at]"
    doc_value = "slot.first"
    value_pair = f"shiftleft(bigint({item_value}), 32) + {doc_value}"
    scored = add_columns(
        pairs,
        _names="filter(slots, slot -> slot.name)",
        _split=f"{count_distinct_expr('slots', value_pair)} - {count_distinct_expr('slots', item_value)}",
        _merged=f"{count_distinct_expr('_names', value_pair)} - {count_distinct_expr('_names', doc_value)}",
        consistency="1 - (_split + _merged) / greatest(size(slots), 1)",
    )
    meets_threshold = f"consistency >= {literal(float(min_consistency))}"
    return filter_without_pushdown(scored, meets_threshold).select("filling", "form")


def _extract_windows(
    texts: DataFrame,
    lengths: Sequence[int],
    predicate: Callable[[Tokenization, np.ndarray, np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Return one row per window that satisfies ``predicate``, with the non-``text`` columns first."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in iter_block_slices(batch["text"])
        ):
            for tokenization in iter_tokenizations(
                block["text"], max(lengths, default=1)
            ):
                for length in lengths:
                    starts, keys = tokenization.windows(length)
                    mask = predicate(tokenization, starts, keys, length)
                    source_rows = block.drop_columns("text").take(
                        tokenization.owner[starts[mask]]
                    )
                    window_columns = tokenization.describe(
                        starts[mask], keys[mask], length
                    )
                    yield pa.record_batch(
                        dict(zip(source_rows.column_names, source_rows))
                        | window_columns
                    )

    return texts.mapInArrow(
        extract_from_batches, f"{texts.drop('text').schema.toDDL()}, {WINDOW_COLUMNS}"
    )
