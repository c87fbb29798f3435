import random
import re

import pytest
from xxhash import xxh64_intdigest

from pairomics.llm import queries
from pairomics.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.helpers import frame, collect_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    read_column_by_doc_id,
    make_corpus,
    generate_text,
)


def fingerprint(text, shingle=3):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_simhash_components(fingerprints, max_distance):
    def is_near_duplicate(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance

    return reference_connected_components(
        fingerprints,
        ((a, b) for a in fingerprints for b in fingerprints if is_near_duplicate(a, b)),
    )


@pytest.mark.parametrize(
    "distance, crowd", [(0, 128), (1, 128), (2, 128), (2, 2), (3, 16)]
)
def test_grid_join_components_match_brute_force(spark, configure, distance, crowd):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = random.Random(distance)
    nodes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(150):
        bits = rng.sample(rng.choice([range(64), range(54, 64)]), rng.randint(1, 4))
        nodes.append(rng.choice(nodes) ^ sum(1 << bit for bit in bits))
    signed_nodes = {node - 2**64 * (node >> 63) for node in nodes}
    edges = link_fingerprints(
        frame(spark, "node bigint", zip(signed_nodes)), distance, crowd
    )
    expected = brute_force_simhash_components(
        {node: node for node in signed_nodes}, distance
    )
    assert reference_connected_components(signed_nodes, collect_rows(edges)) == expected


@pytest.mark.parametrize("shingle", [1, 3])
def test_fingerprints_of_short_and_edge_case_texts(spark, shingle):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B",
        "a  b\vc",
        "a b c d",
        "É é x \x1c y",
        "x x x x x",
    ]
    actual = collect_by_doc_id(find_near_duplicates(make_corpus(spark, texts), shingle))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id].fingerprint % 2**64 == fingerprint(text, shingle)
    assert [actual[doc_id].component_id for doc_id in range(4)] == [0, 0, 0, 3]


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(1, 3000)
    docs = make_corpus(
        spark, [generate_text(2, 50), text + " more", text, text.upper()]
    )
    assert sorted(collect_rows(drop_near_duplicates(docs), "doc_id")) == [(0,), (1,)]


def test_query_matches_brute_force(spark, sample_dir, either_route):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_column_by_doc_id(sample_dir).items()
    }
    component_ids = brute_force_simhash_components(fingerprints, 2)
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    ]
    assert sorted(collect_rows(queries.near_copies(spark, sample_dir))) == expected
