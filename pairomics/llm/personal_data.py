"""Detect personal data by bootstrapping from known formats (Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers, phone numbers and quoted keys are the seeds. Codes,
handles and names are candidates. The words around each mention are its context patterns, and
patterns and values form a bipartite graph. Patterns are scored by the confidence of their values,
and values by the confidence of their patterns. Each pass propagates confidence one step further.

Values are hashed during the single scan of the texts, so no intermediate table stores raw values.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairomics.functions.expressions import array_literal, literal, aggregate_by
from pairomics.llm.arrays import iter_block_slices, decode_utf8, encode_utf8
from pairomics.llm.documents import DOC_KEY, with_doc_key
from pairomics.llm.identifiers import (
    KNOWN_FORMATS,
    codes,
    keys,
    names,
    filter_non_overlapping,
)
from pairomics.operators.skew import skew_join
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

DISCOVERED_KIND = "identifier"
KINDS = (*KNOWN_FORMATS, DISCOVERED_KIND)

# Discovered values carry less weight than seeds, so confidence decays with each hop.
_DAMPING = 0.95

_CONTEXT_WORD = re.compile(r"(?<![\w@.])[^\W\d_]++(?![\w@]|\.\w)")
_MENTIONS_PER_BATCH = 2**14
_MENTION_SCHEMA = {
    "doc": "bigint",
    "copy": "bigint",
    "kind": "bigint",
    "seed": "boolean",
    "start": "bigint",
    "end": "bigint",
    "value": "bigint",
    "patterns": "array<bigint>",
}


def find_personal_data(
    docs: DataFrame, passes: int | None = None, min_confidence: float = 0.7
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, with spans ordered by ``KINDS``, then position.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``confidence``. Every match of a known format is reported with confidence 1, and matches of
    different kinds may overlap. Other values are reported wherever they occur if they reach
    ``min_confidence``; patterns below that threshold are ignored. Propagation runs until no value
    is added and no confidence changes, or for at most ``passes`` iterations if given.

    Null and empty texts have no spans. Very long texts are scanned in full, in linear time.
    Patterns are scored on distinct values, so duplicate rows cannot inflate their confidence.
    Empty input returns no rows.
    """
    keyed_docs = with_doc_key(docs, "doc_id")
    texts = ensure_parallelism(
        keyed_docs.select(*DOC_KEY, encode_utf8().alias("text")), *DOC_KEY
    )
    mentions = materialize(
        texts.mapInArrow(
            _extract_mentions, ", ".join(map(" ".join, _MENTION_SCHEMA.items()))
        )
    )
    trusted_values = _bootstrap_confidence(mentions, passes, min_confidence)

    # A sentence-initial name has two candidate spans; prefer higher confidence, then the longer span.
    candidates = skew_join(mentions.filter("NOT seed"), trusted_values, ["value"])
    best_start_expr = "max_by(start, struct(confidence, -start))"
    discovered = aggregate_by(
        candidates,
        [*DOC_KEY, "kind", "end"],
        start=best_start_expr,
        confidence="max(confidence)",
    )
    matches = mentions.filter("seed").withColumn("confidence", F.lit(1.0))
    matches = matches.select(discovered.columns).union(discovered)
    sorted_spans_expr = "sort_array(collect_list(struct(kind, start, end, confidence)))"
    spans = aggregate_by(matches, DOC_KEY, found=sorted_spans_expr)
    kind_expr = f"{array_literal(KINDS)}[int(span.kind)]"
    span_expr = f"struct({kind_expr} AS kind, span.start, span.end, span.confidence)"
    return keyed_docs.join(spans, DOC_KEY, "left").selectExpr(
        "doc_id", f"coalesce(transform(found, span -> {span_expr}), array()) AS spans"
    )


def _bootstrap_confidence(
    mentions: DataFrame, passes: int | None, min_confidence: float
) -> DataFrame:
    """Return the ``confidence`` of each seed ``value`` and each value discovered through patterns."""
    confidence_filter = f"confidence >= {literal(float(min_confidence))}"
    value_stats = aggregate_by(
        mentions, ["value"], seed="bool_or(seed)", mentions="count(*)"
    )
    occurrences = mentions.selectExpr("value", "explode(patterns) AS pattern")
    edges = skew_join(
        aggregate_by(occurrences, ["value", "pattern"], n="count(*)"),
        value_stats,
        ["value"],
    )
    edges = materialize(
        edges.selectExpr("pattern", "value", "seed", "n / mentions AS share")
    )
    candidate_edges = edges.filter("NOT seed")

    # Smooth with one negative pseudo-count so that patterns with little support score low.
    pattern_stats = aggregate_by(
        edges, ["pattern"], seeds="count_if(seed)", size="count(*) + 1"
    )
    candidate_edges = materialize(
        skew_join(candidate_edges, pattern_stats, ["pattern"])
    )

    discovered = edges.selectExpr("value", "0D AS confidence").limit(0)
    totals = (0, 0)
    for _ in count() if passes is None else range(passes):
        pattern_scores = aggregate_by(
            skew_join(candidate_edges, discovered, ["value"], "left"),
            ["pattern"],
            confidence="round((max(seeds) + coalesce(sum(confidence), 0)) / max(size), 9)",
        )
        error_prob_expr = "exp(sum(ln(1 - share * confidence)))"
        value_scores = aggregate_by(
            skew_join(
                candidate_edges, pattern_scores.filter(confidence_filter), ["pattern"]
            ),
            ["value"],
            confidence=f"round({_DAMPING} * (1 - {error_prob_expr}), 9)",
        )
        discovered = materialize(value_scores.filter(confidence_filter))
        # Confidences never decrease, so an unchanged count and exact sum imply convergence.
        sum_expr = "coalesce(sum(CAST(confidence AS decimal(28, 9))), 0)"
        prev_totals = totals
        totals = tuple(discovered.selectExpr("count(*)", sum_expr).first())
        if totals <= prev_totals:
            break
    return discovered.union(
        value_stats.filter("seed").selectExpr("value", "1D AS confidence")
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    ):
        has_code_chars = pc.match_substring_regex(block["text"], "[0-9@_]").to_pylist()
        texts = zip(
            *block.select(DOC_KEY).to_pydict().values(),
            decode_utf8(block["text"]),
            has_code_chars,
        )
        mentions = (
            (doc, copy, *row)
            for doc, copy, *text in texts
            for row in find_text_mentions(*text)
        )
        for rows in batched(mentions, _MENTIONS_PER_BATCH):
            *scalar_columns, patterns = zip(*rows)
            columns = [
                *map(pa.array, scalar_columns),
                pa.array(patterns, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=list(_MENTION_SCHEMA))


def find_text_mentions(text: str, has_code_chars: bool = True) -> Iterator[tuple]:
    """Yield the kind, seed flag, start, end, value hash and pattern hashes of each mention.

    If ``has_code_chars`` is false, the text has no digit, at sign or underscore, so only names
    are searched for.
    """
    groups = []
    if has_code_chars:
        groups = [
            (n, True, list(matcher(text)))
            for n, matcher in enumerate(KNOWN_FORMATS.values())
        ]
    for is_seed, matcher in [(True, keys), (False, codes)] * has_code_chars + [
        (False, names)
    ]:
        matched_spans = (span for _, _, spans in groups for span in spans)
        groups.append(
            (
                KINDS.index(DISCOVERED_KIND),
                is_seed,
                filter_non_overlapping(matcher(text), matched_spans),
            )
        )

    line = None
    for (start, end), kind, is_seed in sorted(
        (span, *group) for *group, spans in groups for span in spans
    ):
        if line is None or start > line.end:
            line = _LineContext(text, start)
        patterns = list(map(_hash, line.patterns(start, end)))
        yield kind, is_seed, start, end, _hash(text[start:end]), patterns


def _hash(value: str) -> int:
    return xxh64_intdigest(value.encode()) - 2**63


class _LineContext:
    """Context words of the line containing offset ``place``, tokenized once for all its mentions."""

    def __init__(self, text: str, place: int) -> None:
        self.end = text.find("\n", place) % (len(text) + 1)
        self._words = list(
            _CONTEXT_WORD.finditer(text, text.rfind("\n", 0, place) + 1, self.end)
        )

    def patterns(self, start: int, end: int) -> list[str]:
        """Build patterns from the one or two nearest words, at any distance, with ``_`` for the span."""
        left = bisect_right(self._words, start, key=re.Match.end)
        right = bisect_left(self._words, end, key=re.Match.start)
        before = [word[0].lower() for word in self._words[max(left - 2, 0) : left]]
        after = [word[0].lower() for word in self._words[right : right + 2]]
        return [
            " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
            for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 1), (0, 2))
            if n_before <= len(before) and n_after <= len(after)
        ]
