"""Helpers for escaping SQL identifiers and literals, and applying expressions to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Scalar = str | float | int | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a string, double or bigint literal. ``None`` is a null string."""
    if value is None:
        return "string(NULL)"
    if isinstance(value, str):
        return "'" + "".join(map(_escape_char, value)) + "'"
    return f"double('{value}')" if isinstance(value, float) else f"{value}L"


def _escape_char(char: str) -> str:
    is_safe = char.isprintable() and char not in "'\\$"
    return char if is_safe or ord(char) > 0xFFFF else f"\\u{ord(char):04x}"


def array_literal(values: Iterable[Scalar]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that emits one row per mapping of column name to expression."""
    structs = (", ".join(_alias_expressions(row)) for row in rows)
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def add_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Append columns. Each expression may reference the columns before it.

    Names with a leading underscore are temporary columns and are dropped from the result. Input
    columns with the same names are dropped first, so an operator can run on its own output.
    """
    derived = df.drop(*columns).selectExpr("*", *_alias_expressions(columns))
    temp_columns = [name for name in columns if name.startswith("_")]
    return derived.drop(*temp_columns) if temp_columns else derived


def aggregate_by(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Return one row per group, with a column for each named aggregate expression."""
    return df.groupBy(*by).agg(*map(F.expr, _alias_expressions(aggregates)))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark pushes a plain filter below a projection by inlining the expression of every column it
    references, once per reference. Passing the predicate through a generator blocks the pushdown.
    """
    return (
        df.selectExpr("*", f"explode(array({condition})) AS _keep")
        .filter("_keep")
        .drop("_keep")
    )


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]
