import random
import re
import struct
from collections import Counter, defaultdict, deque
from itertools import accumulate, cycle

import pytest
from xxhash import xxh64_intdigest

from pairomics.llm import queries
from pairomics.llm.mixing import MixConfig, mix, build_mix_report
from pairomics.settings import InvalidInput
from tests.helpers import frame, collect_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, collect_by_doc_id, read_column_by_doc_id

RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
MAX_DOC_LENGTH = 30


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(source_sizes, config):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(config.weights)))
    targets = {}
    while True:
        remaining_budget = config.budget * sum(source_sizes.values()) - sum(
            targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in shares
            if shares[source] > config.max_epochs * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = config.max_epochs * source_sizes[source]
            del weights[source]


def compute_shuffle_key(seed, epoch, doc_id):
    hash_value = 42
    for format_char, value in zip("iiqq", (seed, epoch, doc_id, 0)):
        hash_value = xxh64_intdigest(struct.pack(f"<{format_char}", value), hash_value)
    return (hash_value + 2**63) % 2**64


def reference_schedule(docs, targets, config):
    """Run weighted fair queuing (earliest finish time first) until the budget is exhausted."""
    queues = defaultdict(deque)
    emitted_words = Counter()
    schedule = []
    for epoch in range(config.max_epochs):
        for doc in sorted(
            docs, key=lambda doc: compute_shuffle_key(config.seed, epoch, doc.doc_id)
        ):
            if size(doc.text):
                queues[doc.source].append((doc.doc_id, epoch, size(doc.text)))

    def finish_time_key(source):
        return (emitted_words[source] + queues[source][0][2]) / targets[source], queues[
            source
        ][0]

    budget = config.budget * sum(size(doc.text) for doc in docs)
    while active_sources := [source for source in queues if queues[source]]:
        source = min(active_sources, key=finish_time_key)
        doc_id, epoch, word_count = queues[source].popleft()
        if emitted_words.total() + word_count > budget:
            break
        schedule.append((doc_id, epoch, emitted_words.total()))
        emitted_words[source] += word_count
    return schedule


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["big"] * 300
        + ["Zed"] * 90
        + ["é"] * 6
        + ["😀"] * 60
        + ["￮"] * 80
        + [None] * 70
    )
    data = [
        (i, "w w\v" * rng.randint(0, MAX_DOC_LENGTH), None, source)
        for i, source in enumerate(sources)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, [*data, (999, None, None, "blank")])


@pytest.mark.parametrize(
    "recipe", [RECIPE, MixConfig((1, 4), 0.3), MixConfig((1, 2), 5, 3)]
)
def test_sampled_source_sizes_approximate_targets(docs, recipe):
    source_sizes, sampled_sizes = Counter(), Counter()
    report = build_mix_report(docs, recipe).collect()
    for row in report:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken in [
            row.size * epochs for epochs in range(recipe.max_epochs + 1)
        ]
    targets = reference_targets(source_sizes, recipe)
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 2 * MAX_DOC_LENGTH
    assert -1e-6 <= sum(targets.values()) - sampled_sizes.total() < MAX_DOC_LENGTH


def test_mix_matches_reference_schedule(docs):
    report = build_mix_report(docs, RECIPE).collect()
    expected = reference_schedule(
        docs.collect(), {row.source: row.target for row in report}, RECIPE
    )
    assert (
        collect_rows(
            mix(docs, RECIPE).orderBy("position"), "doc_id", "epoch", "position"
        )
        == expected
    )
    occurrences = Counter(doc_id for doc_id, _, _ in expected)
    assert all(row.taken == row.size * occurrences[row.doc_id] for row in report)


def test_interleaves_sources_evenly_regardless_of_partitioning(docs, configure):
    mixed_rows = mix(docs, RECIPE).orderBy("position").collect()
    sizes = [size(row.text) for row in mixed_rows]
    assert [row.position for row in mixed_rows] == [0, *accumulate(sizes[:-1])]
    totals, first_half = Counter(), Counter()
    for row, word_count in zip(mixed_rows, sizes):
        totals[row.source] += word_count
        first_half[row.source] += word_count * (2 * row.position < sum(sizes))
    assert all(
        abs(first_half[source] - totals[source] / 2) <= 2 * MAX_DOC_LENGTH
        for source in totals
    )

    queue = [(row.epoch, row.doc_id) for row in mixed_rows if row.source == "big"]
    assert queue == sorted(queue, key=lambda entry: entry[0]) != sorted(queue)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert mix(docs.repartition(5), RECIPE).orderBy("position").collect() == mixed_rows


def test_query_reports_word_count_for_every_document(spark, sample_dir):
    actual = collect_by_doc_id(queries.source_mix(spark, sample_dir))
    texts = read_column_by_doc_id(sample_dir)
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        doc_id: size(texts[doc_id]) for doc_id in texts
    }


@pytest.mark.parametrize("arguments", [((),), ((1, 0),), ((1,), -1), ((1,), 1, 0)])
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(InvalidInput):
        MixConfig(*arguments)
