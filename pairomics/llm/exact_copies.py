"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length, then by a hash of their prefix. Only those that match on both have
their full text hashed. The candidate groups are passed to that final scan as a Bloom filter, so no
text is shuffled for comparison. A false positive costs one extra hash.

Texts are compared by the SHA-256 of their bytes; null equals empty. Each group keeps its largest
``doc_id``, and a null id only if there is no other. Exactly one of several identical rows is kept.
"""

from pyspark.sql import Column, DataFrame

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.llm.bloom import BloomFilter
from pairomics.llm.documents import DOC_KEY, with_doc_key, anti_join_documents
from pairomics.operators.skew import skew_join
from pairomics.workspace import materialize

PREFIX_BYTES = 256


def find_exact_duplicates(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_columns`` per document.

    ``keep_id`` is the id of the document kept for this text. An empty input returns no rows.
    """
    keyed_docs = with_doc_key(docs, "doc_id", *extra_columns)
    extra_names = keyed_docs.schema["row"].dataType.names[1:]
    flagged = add_columns(
        keyed_docs.join(
            _find_duplicate_groups(keyed_docs).selectExpr(
                *DOC_KEY, "struct(*) AS found"
            ),
            DOC_KEY,
            "left",
        ),
        keep_id="coalesce(found.keep_id, doc_id)",
        group_size="coalesce(found.group_size, 1L)",
        kept="coalesce(found.kept, true)",
    )
    extras = [flagged["row"][name].alias(name) for name in extra_names]
    return flagged.select("doc_id", "keep_id", "group_size", "kept", *extras)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each distinct text."""
    keyed_docs = with_doc_key(docs)
    return anti_join_documents(
        keyed_docs, _find_duplicate_groups(keyed_docs).filter("NOT kept")
    )


def _find_duplicate_groups(keyed_docs: DataFrame) -> DataFrame:
    """Return the key, ``keep_id``, ``group_size`` and ``kept`` for every row that has a duplicate."""
    fingerprinted = add_columns(
        keyed_docs,
        length="octet_length(text)",
        key=f"xxhash64(octet_length(text), substring(binary(text), 1, {PREFIX_BYTES}))",
    )
    fingerprints = materialize(fingerprinted.select("length", "key"))
    same_length = skew_join(
        fingerprints,
        _aggregate_duplicates(fingerprints, "length"),
        ["length"],
        "left_semi",
    )
    candidate_filter = BloomFilter(
        materialize(_aggregate_duplicates(same_length, "key"))
    )

    candidates = fingerprinted.filter(candidate_filter.might_contain("key"))
    hashed = materialize(
        candidates.selectExpr(*DOC_KEY, "doc_id", "unhex(sha2(text, 256)) AS digest")
    )
    groups = _aggregate_duplicates(hashed, "digest", keeper="max(struct(doc_id, copy))")
    return skew_join(hashed, groups, ["digest"]).selectExpr(
        *DOC_KEY,
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper = struct(doc_id, copy) AS kept",
    )


def _aggregate_duplicates(df: DataFrame, column: str, **aggregates: str) -> DataFrame:
    return aggregate_by(df, [column], group_size="count(*)", **aggregates).filter(
        "group_size > 1"
    )
