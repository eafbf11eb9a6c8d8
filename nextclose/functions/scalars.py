"""Scalar (row-level) SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from fractions import Fraction
from itertools import combinations


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names like ``BRK.B_close``."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, names))


def literal(value: str | float | date) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    return f"{value}D" if isinstance(value, float) else str(value)


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from the given field names and expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def array_of(values: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(values)})"


def has_suffix(name: str, suffixes: Iterable[str]) -> str:
    """Check whether a string has any of the suffixes, to select a column group in long format."""
    return (
        "("
        + " OR ".join(f"endswith({name}, {literal(suffix)})" for suffix in suffixes)
        + ")"
    )


def is_finite(value: str) -> str:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def any_null(values: Iterable[str]) -> str:
    """Check whether any of the values is null."""
    return "(" + (" OR ".join(f"{value} IS NULL" for value in values) or "false") + ")"


def change(value: str, base: str) -> str:
    """Compute the relative change ``value / base - 1``, or null when the base is 0."""
    return f"(try_divide({value}, {base}) - 1)"


def direction(value: str) -> str:
    """Label a return as 1 if positive and 0 otherwise. Nulls are preserved."""
    return f"int({value} > 0)"


def predicted_class(probability: str) -> str:
    """Return 1 if the probability of an increase exceeds 0.5, else 0."""
    return f"int({probability} > 0.5D)"


def logistic(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({margin}))))"


def mean_of(values: Sequence[str]) -> str:
    """Compute the row-wise mean of a few values, or null if any is null."""
    return f"(({' + '.join(values)}) / {len(values)})"


def std_of(values: Sequence[str]) -> str:
    """Compute the row-wise sample standard deviation of a few values, or null if any is null.

    Uses pairwise differences, so the result is exactly 0 for equal values and is numerically
    stable when the values are large and their differences are small.
    """
    sum_of_squares = " + ".join(
        f"pow({a} - {b}, 2)" for a, b in combinations(values, 2)
    )
    return f"sqrt(({sum_of_squares}) / {len(values) * (len(values) - 1)})"


def to_fraction(fraction: float) -> Fraction:
    """Convert a float like 0.6 to a ``Fraction``, removing floating-point representation error."""
    return Fraction(fraction).limit_denominator(100_000)


def floor_fraction(count: str, fraction: float) -> str:
    """Compute ``floor(fraction * count)`` in integer arithmetic to avoid off-by-one rounding."""
    ratio = to_fraction(fraction)
    return f"(bigint({count}) * {ratio.numerator} div {ratio.denominator})"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"
