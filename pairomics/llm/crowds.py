"""Find lines that have an earlier near-duplicate among the lines sharing an index key.

Lines that share a key form a *bucket*, which is split into blocks processed by separate tasks. No
pairs are emitted: the search for a line stops at its first earlier match, and two bit-parallel
filters run before edit distance verification.

In a large bucket, a line is compared only within its own block, which resolves nearly all lines if
the bucket is dense. The text common to the bucket is then stripped, which preserves near-duplicates,
and the remainder is segmented again. This repeats until each bucket has few unresolved lines, which
are compared against all of its blocks. No match is missed, and large buckets avoid an all-pairs
comparison.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import add_columns, explode_rows, aggregate_by
from pairomics.llm.edit_distance import (
    banded_distance,
    split_characters,
    common_affix_length,
)
from pairomics.llm.segments import build_probe_exprs, explode_length_classes
from pairomics.operators.skew import skew_join
from pairomics.workspace import materialize

BLOCK_LINES = 512

# Blocks in a large bucket serve only as samples, so they are smaller by this factor.
_SAMPLE_FRACTION = 8
# A bucket with no segments left to remove is dense. Sample it this many times before comparing
# it exhaustively.
_MAX_IDLE_SAMPLES = 3

_SKETCH_WORDS = 4
_PREFIX_BITS = 60
# The prefix filter expression triples in size per edit, so above this it costs more than it saves.
_MAX_FILTERED_EDITS = 3
_LINE_COLUMNS = ["place", "line", "length", "sketch"]


def find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each ``line`` with an earlier near-duplicate under one of its ``keys``."""
    lines = add_columns(
        candidates,
        length="length(line)",
        sketch=_bigram_parity_sketch("line"),
        rest="line",
        parent="0L",
        was_indexed="true",
        asks="true",
        idle="0",
    )
    entries = (
        _build_probe_entries(materialize(lines), max_edits)
        .filter("array_contains(keys, key)")
        .drop("keys")
    )
    matches = []
    while True:
        entries = materialize(_filter_candidate_buckets(entries))
        matches.append(materialize(_with_earlier_partner(entries, max_edits)))
        large_bucket_entries = entries.filter("NOT exhaustive")
        if large_bucket_entries.isEmpty():
            return reduce(DataFrame.union, matches)
        # Merge buckets that contain the same lines, such as those for a template's prefix and suffix.
        remainders = aggregate_by(
            large_bucket_entries,
            ["parent", "rest", *_LINE_COLUMNS],
            was_indexed="bool_or(indexed)",
            asked="bool_and(asks)",
            idle="max(idle)",
        )
        remainders = remainders.join(
            matches[-1].selectExpr("place", "true AS settled"), "place", "left"
        )
        remainders = add_columns(remainders, asks="asked AND settled IS NULL").drop(
            "asked", "settled"
        )
        entries = _build_probe_entries(materialize(remainders), max_edits)


def _build_probe_entries(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per probe of each ``rest``, with the probed segment removed from it.

    ``idle`` counts the iterations in which there was no segment left to remove.
    """
    with_length_classes = explode_length_classes(remainders, "rest", max_edits)
    probes = with_length_classes.selectExpr(
        "*", explode_rows(build_probe_exprs("rest", "parent", max_edits))
    )
    return probes.filter("key IS NOT NULL").selectExpr(
        *remainders.drop("parent", "rest", "was_indexed", "idle").columns,
        "key",
        "was_indexed AND indexed AS indexed",
        "concat(left(rest, start), substr(rest, start + cut + 1)) AS rest",
        "idle + int(cut = 0) AS idle",
    )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets that can yield a match, and strip each bucket's common affixes."""
    is_exhaustive = (
        f"count_if(asks) <= {BLOCK_LINES} OR min(idle) > {_MAX_IDLE_SAMPLES}"
    )
    bucket_stats = aggregate_by(
        entries,
        ["key"],
        useful="count(*) > 1 AND bool_or(asks) AND bool_or(indexed)",
        exhaustive=is_exhaustive,
        blocks=f"int(ceil(count(*) * IF({is_exhaustive}, 1, {_SAMPLE_FRACTION}) / {BLOCK_LINES}))",
        parent="bit_xor(xxhash64(place, indexed))",
        shortest="min(length(rest))",
        longest="max(length(rest))",
        low="min(rest)",
        high="max(rest)",
        low_end="reverse(min(reverse(rest)))",
        high_end="reverse(max(reverse(rest)))",
    )
    # Pick a seed that hashes two observed characters differently, in case they are the only two.
    low_hash, high_hash = (
        f"hash(seed, substr({column}, head + 1, 1))" for column in ("low", "high")
    )
    candidate_buckets = add_columns(
        bucket_stats.filter("useful"),
        head=common_affix_length("left", "low", "high", "shortest"),
        tail=common_affix_length("right", "low_end", "high_end", "shortest - head"),
        width="int(least(greatest(48 DIV (longest - head - tail + 1), 1), 4))",
        salt=f"get(filter(sequence(0, 15), seed -> getbit({low_hash} ^ {high_hash}, 0) = 1), 0)",
    ).select("key", "exhaustive", "blocks", "parent", "head", "tail", "width", "salt")
    without_affixes = F.expr("substr(rest, head + 1, length(rest) - head - tail)")
    stripped = skew_join(entries, candidate_buckets, ["key"]).withColumn(
        "rest", without_affixes
    )
    reversed_chars = split_characters(
        f"reverse(left(rest, int({_PREFIX_BITS} DIV width)))"
    )
    pack_char = "(bits, char) -> shiftleft(bits, width) | pmod(hash(salt, char), shiftleft(1, width))"
    return add_columns(
        stripped, prefix=f"aggregate({reversed_chars}, 0L, {pack_char})"
    ).drop("head", "tail", "salt")


def _with_earlier_partner(entries: DataFrame, max_edits: int) -> DataFrame:
    block_entries = add_columns(
        entries.drop("rest"),
        home="pmod(hash(key, place), blocks)",
        beyond=f"shiftleft(-1L, {_PREFIX_BITS} - {max_edits} * (width + 1))",
        **{f"sketch{word}": f"sketch[{word}]" for word in range(_SKETCH_WORDS)},
    )
    target_blocks = (
        "explode(IF(exhaustive, sequence(0, blocks - 1), array(home))) AS block"
    )
    queries = block_entries.filter("asks").selectExpr(
        "*", target_blocks, "prefix | beyond AS rows"
    )
    candidates = block_entries.selectExpr("*", *_shifted_prefixes(max_edits))
    candidates = candidates.toDF(*(f"other_{name}" for name in candidates.columns))

    # A substitution changes at most four bigrams, and an insertion or deletion at most three.
    length_diff = "abs(length - other_length)"
    hamming_distance = " + ".join(
        f"bit_count(sketch{n} ^ other_sketch{n})" for n in range(_SKETCH_WORDS)
    )
    # Predicates are ordered from cheapest to most expensive.
    join_condition = f"""key = other_key AND block = other_home AND (indexed OR other_indexed)
        AND {length_diff} <= {max_edits} AND {hamming_distance} <= {4 * max_edits} - {length_diff}
        AND other_place < place AND {_prefixes_align(max_edits)}
        AND {banded_distance("line", "other_line", max_edits)} <= {max_edits}"""
    matched = queries.join(
        candidates.hint("merge"), F.expr(join_condition), "left_semi"
    )
    return matched.select("place").distinct()


def _bigram_parity_sketch(line: str) -> str:
    """Build SQL for a bitset with one bit per character bigram hash, set if its count is odd."""
    bit_index = f"pmod(hash(char, get(_chars, n + 1)), {64 * _SKETCH_WORDS})"
    bit_indices = f"transform(array(split({line}, '')), _chars -> transform(_chars, (char, n) -> {bit_index}))"
    toggle_bit = "(bits, slot) -> IF(shiftright(slot, 6) = word, bits ^ shiftleft(1L, slot), bits)"
    words = f"transform(sequence(0, {_SKETCH_WORDS - 1}), word -> aggregate(_slots, 0L, {toggle_bit}))"
    return f"transform({bit_indices}, _slots -> {words})[0]"


def _shifted_prefixes(max_edits: int) -> list[str]:
    """Build SQL expressions that shift the packed ``prefix`` by each character offset in the band."""
    shifts = range(-max_edits, max_edits + 1)
    shifted = (
        f"shift{'right' if shift > 0 else 'left'}(prefix, {abs(shift)} * width)"
        for shift in shifts
    )
    return [f"{bits} & ~beyond AS diagonal{n}" for n, bits in enumerate(shifted)]


def _prefixes_align(max_edits: int) -> str:
    """Build a SQL predicate for whether two packed prefixes align. All near-duplicates pass it.

    A set bit marks the furthest position reached on a band diagonal with a given number of edits.
    Adding it to the matching bits propagates a carry to the next mismatch. All bits ``beyond`` the
    prefix count as mismatches.
    """

    def frontier_expr(edits: int, diagonal: int) -> str:
        transitions = [
            (diagonal, "width"),
            (diagonal + 1, "width"),
            (diagonal - 1, "0"),
        ]
        start_bits = [
            f"shiftleft({frontier_expr(edits - 1, d)}, {shift})"
            for d, shift in transitions
            if abs(d) < edits
        ]
        mismatches = f"(rows ^ other_diagonal{diagonal + max_edits})"
        return f"((~{mismatches} + ({' | '.join(start_bits) or 1})) & {mismatches})"

    if max_edits > _MAX_FILTERED_EDITS:
        return "true"
    when_clauses = (
        f"WHEN {diff} THEN {frontier_expr(max_edits, diff)}"
        for diff in range(-max_edits, max_edits + 1)
    )
    return f"(beyond & CASE other_length - length {' '.join(when_clauses)} END) != 0"
