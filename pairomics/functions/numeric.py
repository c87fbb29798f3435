"""Numeric SQL expressions that treat null, NaN and infinite inputs as missing."""

from collections.abc import Iterable, Sequence

from pairomics.functions.expressions import literal, quoted

INFINITY = "double('Infinity')"


def is_present(value: str) -> str:
    """Check whether the value is a finite number. Spark orders NaN above infinity."""
    return f"abs({value}) < {INFINITY}"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_present(value)}, {value}, NULL)"


def double_columns(columns: Iterable[str]) -> list[str]:
    """Cast the named numeric columns to double."""
    return [f"double({quoted(name)})" for name in columns]


def round_for_comparison(value: str) -> str:
    """Round to 9 decimals so that floating-point noise does not affect cutoffs or ties."""
    return f"(rint(({value}) * 1e9) / 1e9 + 0d)"


def p_value_sort_key(p: str) -> str:
    """Build a sort key that compares p-values of any magnitude at 9 significant digits."""
    exponent = f"floor(log10({p}))"
    # Each power of ten spans 9e8 such values, so consecutive exponents have contiguous key ranges.
    key = f"{exponent} * 9e8 + rint(pow(10, log10({p}) - {exponent} + 8))"
    return f"IF({p} = 0, -{INFINITY}, {key})"


def count_present(values: Iterable[str]) -> str:
    return (
        "(" + " + ".join(f"IF({is_present(value)}, 1L, 0L)" for value in values) + ")"
    )


def mean_present(values: Sequence[str]) -> str:
    """Return the mean of the non-missing values, or null if there are none."""
    total = " + ".join(f"IF({is_present(value)}, {value}, 0d)" for value in values)
    return f"try_divide({total}, {count_present(values)})"


def sum_squared_deviations(values: Iterable[str], center: str) -> str:
    """Sum the squared deviations from ``center``, ignoring nulls."""
    squares = (
        f"coalesce(({value} - {center}) * ({value} - {center}), 0d)" for value in values
    )
    return f"({' + '.join(squares)})"


def all_equal(values: Sequence[str]) -> str:
    """Check whether all non-null values are equal. Near-zero variance is not a reliable test."""
    args = ", ".join([*values, "NULL"])
    return f"(least({args}) = greatest({args}))"


def squared_distance(left: str, right: str, dimensions: int) -> str:
    """Return the squared Euclidean distance between two arrays of known length."""
    diffs = [f"({left}[{i}] - {right}[{i}])" for i in range(dimensions)]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def neg_log10(p: str, floor: float | None = None) -> str:
    """Return ``-log10(p)``, preserving nulls. Zero gives infinity unless clipped to ``floor``."""
    if floor is None:
        return f"IF({p} = 0, {INFINITY}, 0d - log10({p}))"
    return f"(0d - log10(IF({p} < {literal(floor)}, {literal(floor)}, {p})))"
