"""SQL expressions for the index segments and probe substrings of an edit-distance join.

Each text is split into ``max_edits + 1`` segments, so any text within ``max_edits`` of it contains
one segment unchanged and at a nearby offset (Li, Deng, Wang and Feng, 2011). Lengths with the same
segment size form a ``class``. A text probes its own class and that of its shortest possible match.

Class 0 holds texts that are too short to split. Any two of them match, so they join on the empty
segment. A longer text that matches one shares a character with it, and they join on that character.
"""

from pyspark.sql import DataFrame

# Segment sizes are rounded down to their four most significant bits, losing at most one eighth.
_LENGTH_CLASS_BITS = 4


def explode_length_classes(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Return one row per length ``class`` that the text probes.

    Also adds ``size``, the text length, and ``own``, which is true for the text's own class.
    """
    with_size = df.selectExpr("*", f"explode(array(length({text_col}))) AS size")
    class_exprs = ", ".join(
        _length_class_expr(length, max_edits)
        for length in ("size", f"(size - {max_edits})")
    )
    with_class = with_size.selectExpr(
        "*", f"posexplode(array_distinct(array({class_exprs}))) AS (below, class)"
    )
    return with_class.selectExpr("*", "below = 0 AS own").drop("below")


def build_probe_exprs(
    text_col: str, parent_key: str, max_edits: int
) -> list[dict[str, str]]:
    """Build the SQL expressions for each probe over the output of :func:`explode_length_classes`.

    A probe is the substring of ``cut`` characters at ``start``, and is ``indexed`` if it is one of
    the text's own segments. Its ``key`` hash includes ``parent_key``, and is null if the probe does
    not apply to the text.
    """
    probes = []
    for n, (segment, shift) in enumerate(_segment_shifts(max_edits)):
        start = (
            f"{segment} * class + {shift}" if segment < max_edits else "size - class"
        )
        start = f"IF(class > 0, {start}, {n})"
        length = f"IF(class > 0, class, int({n} < size))"
        key = f"xxhash64({parent_key}, class, sign(class) * {segment}, substr({text_col}, {start} + 1, {length}))"
        has_probe = f"class > 0 OR {n} < size + int(size <= {max_edits})"
        probes.append(
            {
                "key": f"IF({has_probe}, {key}, NULL)",
                "indexed": "own AND class = 0" if shift else "own",
                "start": start,
                "cut": length,
            }
        )
    return probes


def _segment_shifts(max_edits: int) -> list[tuple[int, int]]:
    """Return every (segment index, shift) pair that must be probed.

    All segments but the last are contiguous from the start of the text. If any of them is unchanged,
    then some unchanged segment is preceded by no more edits than segments, which bounds its shift.
    Otherwise they exhaust the edit budget, and the last segment matches exactly at the end.
    """
    leading = [(n, shift) for n in range(max_edits) for shift in range(-n, n + 1)]
    return [*leading, (max_edits, 0)]


def _length_class_expr(length: str, max_edits: int) -> str:
    segment_size = f"int({length} DIV {max_edits + 1})"
    return f"({segment_size} & shiftleft(-1, greatest(length(bin({segment_size})) - {_LENGTH_CLASS_BITS}, 0)))"
