"""Line deduplication by a segment-partition edit distance join, using only DataFrame functions.

The first pass shuffles only hashes, of whole lines and of their :mod:`~pairomics.llm.segments`, to
find the index keys shared by different lines. Only the distinct lines with such a key are fetched
and then compared in :mod:`~pairomics.llm.crowds`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, explode_rows, aggregate_by
from pairomics.llm.bloom import BloomFilter
from pairomics.llm.crowds import find_near_duplicate_lines
from pairomics.llm.documents import (
    DOC_KEY,
    join_decisions,
    with_doc_key,
    materialize_and_clean_shuffle,
)
from pairomics.llm.segments import build_probe_exprs, explode_length_classes
from pairomics.operators.skew import skew_join
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

_LINE_HASH_COLUMNS = ["hash", "second_hash"]


def deduplicate_lines(docs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line.

    Lines are ordered by document id, then line number, and an earlier line counts even if it is
    itself removed. Lines of any length are compared in full, and blank lines are always kept. Returns
    each document's ``doc_id``, ``n_lines``, the zero-based indices of its ``removed_lines``, and the
    remaining ``text``.

    Texts are split on line feeds, and a null text is one empty line. Null ids sort last, rows that
    share an id are ordered deterministically, and an empty input returns no rows.
    """
    keyed_docs = ensure_parallelism(with_doc_key(docs, "doc_id").drop("row"), *DOC_KEY)
    line_hashes = materialize(_hash_lines(keyed_docs, max_edits))
    candidates = _find_candidate_lines(keyed_docs, line_hashes, max_edits)
    duplicates = _find_exact_duplicate_lines(line_hashes).union(
        find_near_duplicate_lines(candidates, max_edits)
    )
    removed = aggregate_by(
        duplicates.select("place.*"), DOC_KEY, gone="sort_array(collect_set(number))"
    )
    remaining = (
        "transform(array_except(sequence(0, size(_lines) - 1), gone), n -> _lines[n])"
    )
    return add_columns(
        join_decisions(keyed_docs, materialize_and_clean_shuffle(removed), "left"),
        _lines=r"split(text, '\n')",
        n_lines="bigint(size(_lines))",
        removed_lines="coalesce(gone, array())",
        rest=rf"if(gone IS NULL, text, array_join({remaining}, '\n'))",
    ).selectExpr("doc_id", "n_lines", "removed_lines", "rest AS text")


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    lines = keyed_docs.selectExpr(
        *DOC_KEY, r"posexplode(split(text, '\n')) AS (number, line)"
    )
    return lines.selectExpr("struct(doc, copy, number) AS place", "line")


def _find_exact_duplicate_lines(line_hashes: DataFrame) -> DataFrame:
    """Return the position (``place``) of every exact duplicate of an earlier line."""
    lines = line_hashes.filter("own")
    line_counts = aggregate_by(
        lines, _LINE_HASH_COLUMNS, first="min(place)", n="count(*)"
    )
    return (
        skew_join(lines, line_counts.filter("n > 1"), _LINE_HASH_COLUMNS)
        .filter("place > first")
        .select("place")
    )


def _find_candidate_lines(
    keyed_docs: DataFrame, line_hashes: DataFrame, max_edits: int
) -> DataFrame:
    """Return the first occurrence of each distinct line that shares index ``keys`` with another."""
    probe_rows = (
        {"key": f"key{i}", "indexed": probe["indexed"]}
        for i, probe in enumerate(build_probe_exprs("line", "0L", max_edits))
    )
    probes = line_hashes.selectExpr(
        "place", *_LINE_HASH_COLUMNS, explode_rows(probe_rows)
    ).filter("key IS NOT NULL")
    keys = aggregate_by(
        probes, ["key"], shared="bool_or(indexed) AND min(hash) < max(hash)"
    )
    shared_keys = materialize_and_clean_shuffle(keys.filter("shared").select("key"))

    prefiltered = probes.filter(BloomFilter(shared_keys).might_contain("key"))
    matches = skew_join(prefiltered, shared_keys, ["key"], "left_semi")
    candidates = materialize(
        aggregate_by(
            matches, _LINE_HASH_COLUMNS, place="min(place)", keys="collect_set(key)"
        )
    )
    doc_filter = BloomFilter(candidates.selectExpr("xxhash64(place.doc) AS key"))
    lines = _explode_lines(keyed_docs.filter(doc_filter.might_contain("xxhash64(doc)")))
    return lines.join(
        candidates.drop(*_LINE_HASH_COLUMNS).hint("shuffle_hash"), "place"
    )


def _hash_lines(keyed_docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (``place``), 128-bit hash and probe keys of every non-blank line.

    There is a row for each length ``class`` that the line probes; ``own`` flags the line's own class.
    """
    lines_by_class = explode_length_classes(
        _explode_lines(keyed_docs).filter(F.col("line").rlike(r"\S")), "line", max_edits
    )
    keys = (
        f"{probe['key']} AS key{i}"
        for i, probe in enumerate(build_probe_exprs("line", "0L", max_edits))
    )
    hashes = (
        f"xxhash64({seed}, line) AS {name}"
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    return lines_by_class.selectExpr("place", *hashes, "class", "own", *keys)
