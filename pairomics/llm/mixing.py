"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is the cumulative word count of its queue up to the document's end, divided by the source's target.
Sorting by that time merges the queues into one stream in which every window has roughly the target
proportions, and the stream is truncated at the budget. Both running sums use range-partitioned
sorts, so no source has to fit in a single task and the number of sources is unlimited.

A document's size is its word count, split on ASCII whitespace. Null and blank texts have size 0 and
are never sampled, a null source is a separate source, and duplicate rows are separate documents.
Ties in finish time are broken by ascending id. The same rows and seed produce the same mix
regardless of partitioning, and an empty input produces an empty mix. Texts and words of any length
are counted in bounded memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    array_literal,
    add_columns,
    literal,
    aggregate_by,
)
from pairomics.llm.arrays import byte_buffer, map_texts, iter_chunks
from pairomics.llm.documents import DOC_KEY, join_decisions, with_doc_key
from pairomics.llm.words import find_whitespace_word_spans
from pairomics.operators.ranking import running_sums
from pairomics.operators.skew import skew_join
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` are assigned to sources in name order, nulls last, and cycle if there are more
    sources. ``budget`` is the size of the mix as a multiple of the corpus size. No document is
    sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others by
    weight.
    """

    weights: Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise InvalidInput(
                "a mix needs positive weights and epochs, and no negative budget"
            )


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report each document's contribution to the mix.

    Returns ``doc_id``, its ``size``, its source's ``source_size`` and ``target``, the number of words
    ``taken`` across all epochs, its ``source``, and its start ``positions`` in the mix.
    """
    doc_sizes, sources = _compute_sizes_and_targets(
        with_doc_key(docs, "source"), config
    )
    schedule = _schedule_documents(doc_sizes, sources, config)
    doc_positions = aggregate_by(
        schedule, DOC_KEY, positions="sort_array(collect_list(position))"
    )
    return skew_join(
        doc_sizes.join(doc_positions, DOC_KEY, "left"), sources, ["source"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(positions), 0) AS taken",
        "source",
        "coalesce(positions, array()) AS positions",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` once for every time that it is sampled into the mix.

    ``epoch`` counts the document's earlier occurrences, and ``position`` is its word offset in the
    mix. Both overwrite any input columns of the same name.
    """
    keyed_docs = with_doc_key(docs.drop("epoch", "position"))
    schedule = _schedule_documents(
        *_compute_sizes_and_targets(keyed_docs, config), config
    )
    return join_decisions(keyed_docs, schedule, "inner").select(
        "row.*", "epoch", "position"
    )


def _compute_sizes_and_targets(
    keyed_docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    size = map_texts(_count_words, "bigint").alias("size")
    doc_sizes = materialize(keyed_docs.select(*DOC_KEY, "doc_id", "row.source", size))
    return doc_sizes, materialize(_compute_source_targets(doc_sizes, config))


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    in_word = False
    for data, offsets in map(byte_buffer, iter_chunks(texts)):
        starts, ends = find_whitespace_word_spans(data, offsets)
        counts += np.diff(np.searchsorted(starts, offsets))
        if in_word and 0 in starts[:1]:
            counts[
                0
            ] -= 1  # A word spanning the chunk boundary was counted in both chunks.
        in_word = len(data) in ends[-1:]
    return pa.array(counts)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and total size of prior sources (``before``)."""
    sources = aggregate_by(doc_sizes, ["source"], source_size="sum(size)", one="1L")
    ranked = running_sums(
        sources, [F.asc_nulls_last("source")], rank="one", end="source_size"
    )
    weights = array_literal(map(float, config.weights))
    weighted = add_columns(
        ranked,
        weight=f"{weights}[int((rank - 1) % {len(config.weights)})]",
        cap=f"source_size * {config.max_epochs}",
    )

    # Water-filling: sources are exhausted in order of cap / weight. For each source, compute the words
    # per unit of weight if only the preceding ones were exhausted. The true level is the maximum.
    exhaustion_order = [F.expr("cap / weight"), "rank"]
    cumulative = running_sums(weighted, exhaustion_order, caps="cap", weights="weight")
    totals = aggregate_by(
        weighted, [], budget=_budget_expr(config), all_weights="sum(weight)"
    )
    fill_level = cumulative.withColumn(
        "totals", totals.selectExpr("struct(*)").scalar()
    ).selectExpr(
        "max((totals.budget - caps + cap) / (totals.all_weights - weights + weight))"
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * fill_level.scalar())
    source_offset = F.expr("end - source_size AS before")
    return weighted.select(
        "source", "rank", "source_size", target.alias("target"), source_offset
    )


def _budget_expr(config: MixConfig) -> str:
    return f"{literal(float(config.budget))} * sum(source_size)"


def _schedule_documents(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the key, ``epoch`` and ``position`` of every document occurrence within the budget."""
    doc_epochs = skew_join(
        doc_sizes.filter("size > 0"), sources, ["source"]
    ).selectExpr(
        *DOC_KEY,
        "size",
        "rank",
        "target",
        "before",
        f"explode(sequence(0, {config.max_epochs - 1})) AS epoch",
    )
    shuffle_key = F.xxhash64(F.lit(config.seed), "epoch", *DOC_KEY)
    queues = running_sums(
        doc_epochs, ["rank", "epoch", shuffle_key, *DOC_KEY], queued="size"
    )
    finish_expr = f"(queued - before * {config.max_epochs}) / target AS finish"
    finish_times = queues.selectExpr(*DOC_KEY, "epoch", "size", finish_expr)

    schedule = running_sums(finish_times, ["finish", *DOC_KEY, "epoch"], end="size")
    within_budget = schedule.filter(
        F.col("end") <= sources.selectExpr(_budget_expr(config)).scalar()
    )
    return within_budget.selectExpr(*DOC_KEY, "epoch", "end - size AS position")
