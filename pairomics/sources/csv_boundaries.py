"""Detect CSV record boundaries, handling multiline fields and unclosed quotes.

A quote left open at the end of a line either starts a multiline field or is a stray quote. Later
lines resolve the ambiguity: most lines with quotes are valid only inside or only outside a quoted
field, and a file must end outside one. Each file therefore takes two passes. The backward pass
determines whether the lines after each line expect an open quote. The forward pass keeps a quote
open only where one is expected, so a record with a stray quote ends on the line containing it.

Both passes run in parallel. Each line stores its transition for both possible input states, and
transitions are composed within each block of a few thousand lines and then across a file's blocks.
Only lines with quotes are processed, and their text is dropped first.
"""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.functions.text import (
    closes_quoted_field,
    has_unescaped_quote,
    has_unclosed_quote,
    has_valid_quoting,
    strip_bom,
    strip_carriage_return,
)
from pairomics.operators.skew import skew_join, repartition_by_row_count
from pairomics.workspace import materialize

MAX_RECORD_LINES = 100_000
"""Quotes spanning more lines than this are treated as two stray quotes and reported."""

_BLOCK_LINES = 4096
_BLOCK_KEYS = ["file", "split", "block"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_quote_flags(lines: DataFrame, sep: str) -> DataFrame:
    """Add a ``quotes`` struct, which is null unless the line can open or close a quoted field.

    ``opens`` and ``stays`` indicate whether the line ends inside quotes when it starts outside or
    inside them, respectively. ``continues`` is true if the line must start inside quotes to be
    valid, false if it must start outside, and null if both are valid.
    """
    continues_sql = f"""CASE WHEN NOT {has_valid_quoting("_bare", sep)} THEN {closes_quoted_field("_bare", sep)}
        WHEN NOT {has_valid_quoting("_entered", sep)} THEN false END"""
    flags_sql = f"""{has_unclosed_quote("_bare", sep)} AS opens,
        {has_unclosed_quote("_entered", sep)} AS stays, {continues_sql} AS continues"""
    return add_columns(
        lines,
        _bare=strip_carriage_return(strip_bom("text")),
        _entered="""concat('"', _bare)""",
        quotes=f"IF({has_unescaped_quote('text')}, struct({flags_sql}), NULL)",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records and return the ``place`` and ``text`` of each.

    Expects the materialized output of :func:`add_quote_flags`. Only multiline records are regrouped.
    """
    is_single_line = "(NOT quotes.opens AND NOT quotes.continues) <=> true"
    count_exprs = (
        "count_if(quotes.opens)",
        "count(quotes)",
        f"count_if(NOT ({is_single_line}))",
    )
    opening_count, quoted_count, ambiguous_count = lines.selectExpr(
        *count_exprs
    ).first()
    if not opening_count:
        return lines.drop("quotes")
    line_to_record = repartition_by_row_count(
        materialize(
            _find_multiline_record_lines(
                _build_quote_transitions(lines), quoted_count, ambiguous_count
            )
        ),
        ambiguous_count,
        ["place"],
    )
    ambiguous_lines = repartition_by_row_count(
        lines.filter(f"NOT ({is_single_line})").drop("quotes"),
        ambiguous_count,
        ["place"],
    )
    text_sql = r"array_join(sort_array(collect_list(struct(place.split, place.line, text))).text, '\n')"
    record_lines = repartition_by_row_count(
        ambiguous_lines.join(line_to_record, "place"), ambiguous_count, ["record"]
    )
    multiline_records = aggregate_by(record_lines, ["record"], text=text_sql)
    single_line_records = lines.filter(is_single_line).drop("quotes")
    single_line_records = single_line_records.unionByName(
        ambiguous_lines.join(line_to_record, "place", "left_anti")
    )
    return materialize(
        single_line_records.select("place", "text").union(multiline_records)
    )


def _build_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return a transition per line with quotes, plus a no-op sentinel at both ends of each block."""
    lines = add_columns(
        lines.select("place.*", "quotes"), block=f"line div {_BLOCK_LINES}"
    )
    block_bounds = aggregate_by(
        lines, _BLOCK_KEYS, ends="array(min(line) - 1, max(line) + 1)"
    )
    sentinels = block_bounds.selectExpr(
        *_BLOCK_KEYS, "explode(ends)", "false", "true", "boolean(NULL)"
    )
    return (
        lines.filter("quotes IS NOT NULL")
        .select(*_BLOCK_KEYS, "line", "quotes.*")
        .union(sentinels)
    )


def _find_multiline_record_lines(
    transitions: DataFrame, quoted_count: int, ambiguous_count: int
) -> DataFrame:
    """Map the ``place`` of each line in a multiline record to ``record``, its first line's position.

    Partitions are sized from ``quoted_count``, the number of lines with quotes, and
    ``ambiguous_count``, the number of lines that may be part of a multiline record.
    """
    # A line that is valid in both states toggles or preserves the state identically in both directions.
    backward_transitions = add_columns(
        transitions, if_out="nvl(continues, opens)", if_in="nvl(continues, stays)"
    )
    expected_states = materialize(
        _resolve_quote_state(
            repartition_by_row_count(backward_transitions, quoted_count, _BLOCK_KEYS),
            "DESC",
        )
    )
    forward_transitions = add_columns(
        expected_states, if_out="opens AND inside", if_in="stays AND inside"
    )
    forward_transitions = repartition_by_row_count(
        forward_transitions.withColumnRenamed("inside", "expected"),
        quoted_count,
        _BLOCK_KEYS,
    )
    states = _resolve_quote_state(forward_transitions, "ASC")
    states = add_columns(
        add_columns(states, next_line=f"lead(line) OVER ({_block_window_sql('ASC')})"),
        open="expected AND IF(inside, stays, opens)",
        last_line="IF(open, nvl(next_line - 1, line), line)",
        start="IF(inside, NULL, struct(file, split, line))",
    )
    spans = materialize(states.filter("inside OR open"))

    previous_starts = aggregate_by(spans, _BLOCK_KEYS, start="max(start)").selectExpr(
        *_BLOCK_KEYS,
        f"max(start) OVER ({_file_window_sql('ASC')} {_PRECEDING_ROWS_FRAME}) AS carried",
    )
    spans_with_start = add_columns(
        repartition_by_row_count(spans, ambiguous_count, _BLOCK_KEYS),
        begun=f"max(start) OVER ({_block_window_sql('ASC')})",
    )
    record_spans = add_columns(
        spans_with_start.join(previous_starts, _BLOCK_KEYS),
        record="nvl(begun, carried)",
    )
    record_sizes = aggregate_by(
        record_spans, ["record"], lines="sum(last_line - line + 1)"
    )
    valid_spans = skew_join(
        record_spans,
        record_sizes.filter(f"lines > {MAX_RECORD_LINES}"),
        ["record"],
        "left_anti",
    )
    record_lines = valid_spans.selectExpr(
        "record", *_BLOCK_KEYS, "explode(sequence(line, last_line)) AS line"
    )
    # A sentinel's line number can fall in an adjacent block, which already emits that line.
    record_lines = record_lines.filter(f"line div {_BLOCK_LINES} = block")
    return record_lines.selectExpr("record", "struct(file, split, line) AS place")


def _resolve_quote_state(transitions: DataFrame, direction: str) -> DataFrame:
    """Replace ``if_out`` and ``if_in`` with ``inside``, each row's input state in ``direction`` order.

    ``if_out`` and ``if_in`` are the output states when starting outside and inside quotes, respectively.
    """
    block_window = _block_window_sql(direction)
    file_window = _file_window_sql(direction)
    composed = _compose_transitions(transitions, block_window)
    last_agg = "max_by" if direction == "ASC" else "min_by"
    block_transitions = aggregate_by(
        composed,
        _BLOCK_KEYS,
        if_out=f"{last_agg}(if_out, line)",
        if_in=f"{last_agg}(if_in, line)",
    )
    entry_states = _compose_transitions(block_transitions, file_window).selectExpr(
        *_BLOCK_KEYS, f"lag(if_out, 1, false) OVER ({file_window}) AS entered"
    )
    inside_sql = f"nvl(lag(IF(entered, if_in, if_out)) OVER ({block_window}), entered)"
    return add_columns(
        composed.join(entry_states, _BLOCK_KEYS), inside=inside_sql
    ).drop("if_out", "if_in", "entered")


def _compose_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose ``if_out`` and ``if_in`` cumulatively over the window, up to the current row.

    A transition resets the state if the two are equal, and toggles it if only ``if_out`` is true.
    """
    with_flip_counts = add_columns(
        transitions, flips=f"count_if(if_out AND NOT if_in) OVER ({window})"
    )
    last_reset_sql = (
        f"last(IF(if_out = if_in, int(if_out) - flips, NULL), true) OVER ({window})"
    )
    return add_columns(
        add_columns(with_flip_counts, known=last_reset_sql),
        if_out="pmod(coalesce(known, 0) + flips, 2) = 1",
        if_in="pmod(coalesce(known, 1) + flips, 2) = 1",
    ).drop("flips", "known")


def _block_window_sql(direction: str) -> str:
    return f"PARTITION BY file, split, block ORDER BY line {direction}"


def _file_window_sql(direction: str) -> str:
    return f"PARTITION BY file ORDER BY split {direction}, block {direction}"
