"""Parse external motif scanner reports: tab-separated motif, gene and 1-based start position."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import (
    add_columns,
    literal,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.text import (
    TAB,
    join_with_semicolons,
    normalize_symbol,
    trim_whitespace,
)
from pairomics.sources.text_files import read_lines

_START_PATTERN = literal(r"\A[0-9]{1,9}\z")


def read_scanner_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` and parse them with :func:`parse_scanner_reports`."""
    return parse_scanner_reports(read_lines(spark, path))


def parse_scanner_reports(lines: DataFrame) -> DataFrame:
    """Count distinct ``hits`` and list their 0-based ``positions`` per ``gene`` and ``motif``.

    Comments, headers and lines missing a motif, a gene or a valid start position are skipped.
    """
    parsed = add_columns(
        lines.filter("NOT startswith(line_text, '#')"),
        _fields=f"split(line_text, {TAB}, 4)",
        motif=trim_whitespace("get(_fields, 0)"),
        gene=normalize_symbol("get(_fields, 1)"),
        _start=trim_whitespace("get(_fields, 2)"),
        position=f"IF(_start RLIKE {_START_PATTERN}, try_cast(_start AS INT) - 1, NULL)",
    )
    hits = filter_without_pushdown(
        parsed, "motif != '' AND gene != '' AND position >= 0"
    )
    return aggregate_by(
        hits,
        ["gene", "motif"],
        hits="bigint(size(collect_set(position)))",
        positions=join_with_semicolons("sort_array(collect_set(position))"),
    )
