"""Schema merging for CSV files whose headers may have reordered or extra columns.

Headers stay in a DataFrame with one row per file. Only distinct names are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pairomics.functions.expressions import array_literal, add_columns, aggregate_by
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

MAX_COLUMNS = 10_000
"""Maximum number of distinct column names across all files. Wider inputs are rejected."""

_LOWERCASE_NAMES = "transform(names, name -> lower(name))"


def get_shared_header(headers: DataFrame) -> list[str]:
    """Return the first file's header, checking that all files match it in order, ignoring case."""
    normalized_headers = add_columns(headers, folded=_LOWERCASE_NAMES)
    layouts = aggregate_by(
        normalized_headers, ["folded"], names="min_by(names, place)"
    ).take(2)
    if not layouts:
        raise InvalidInput("there is no header")
    if len(layouts) > 1:
        raise InvalidInput("the files differ in their columns")
    return layouts[0].names


def merge_headers(
    headers: DataFrame, required: Sequence[str], all_or_none: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the merged column names in order of first appearance, and each ``file``'s layout.

    A layout holds the file's column count (``width``) and the index of each merged column in the
    file, or -1 if absent (``picks``). It is ``usable`` if it has all ``required`` columns and every
    ``all_or_none`` column present in another file. A file missing a required column contributes no
    columns. Names are matched case-insensitively, and duplicate names are matched by occurrence.
    """
    occurrence_sql = "size(filter(slice(folded, 1, at), other -> other = name))"
    keys_sql = f"transform(folded, (name, at) -> concat({occurrence_sql}, ':', name))"
    layouts = add_columns(headers, folded=_LOWERCASE_NAMES, keys=keys_sql)
    occurrences = layouts.filter(_has_all_columns_sql(required)).selectExpr(
        "*", "posexplode(keys) AS (at, key)"
    )
    first_occurrences = aggregate_by(
        occurrences, ["key"], first="min(struct(place, at, names[at] AS name))"
    )
    columns = first_occurrences.orderBy("first").take(MAX_COLUMNS + 1)
    if not columns:
        raise InvalidInput(
            f"no file has a header with the columns {', '.join(required)}"
        )
    if len(columns) > MAX_COLUMNS:
        raise InvalidInput(
            f"the files have more than {MAX_COLUMNS} columns between them"
        )
    merged_keys_sql = array_literal(column.key for column in columns)
    indices_sql = f"transform({merged_keys_sql}, key -> int(array_position(keys, key)) - 1) AS picks"
    header = [column.first.name for column in columns]
    also_required = [
        name for name in header if name.lower() in map(str.lower, all_or_none)
    ]
    usable_sql = f"{_has_all_columns_sql([*required, *also_required])} AS usable"
    return header, materialize(
        layouts.selectExpr("place.file", "size(names) width", usable_sql, indices_sql)
    )


def _has_all_columns_sql(names: Sequence[str]) -> str:
    required_sql = f"CAST({array_literal(map(str.lower, names))} AS ARRAY<STRING>)"
    return f"size(array_except({required_sql}, folded)) = 0"
