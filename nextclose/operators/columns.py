"""Operators for selecting, renaming, deriving and cleaning columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextclose.functions.scalars import (
    array_of,
    direction,
    finite,
    literal,
    quote,
    struct_of,
)


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quote(name)}" for name, sql in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the named columns, followed by new columns defined by SQL expressions."""
    return df.selectExpr(*map(quote, kept), *_alias_expressions(expressions))


def summarize(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the given columns and evaluate SQL aggregate expressions."""
    group_cols = [F.expr(quote(name)) for name in by]
    return df.groupBy(*group_cols).agg(*map(F.expr, _alias_expressions(aggregates)))


def explode_rows(
    df: DataFrame, kept: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into a fixed list of rows, each a mapping of column names to SQL.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so a subsequent aggregation by
    series needs no shuffle.
    """
    return df.selectExpr(
        *map(quote, kept), f"inline({array_of(map(struct_of, row_exprs))})"
    )


def melt(
    df: DataFrame,
    kept: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot numeric columns into ``name_col`` and ``value_col``, casting values to double."""
    row_exprs = (
        {name_col: literal(column), value_col: f"double({quote(column)})"}
        for column in columns
    )
    return explode_rows(df, kept, row_exprs)


def select_rename(
    df: DataFrame, mapping: Mapping[str, str], kept: Sequence[str] = ()
) -> DataFrame:
    """Select the ``kept`` columns, plus the columns in ``mapping`` under their new names."""
    return project(df, *kept, **{new: quote(old) for old, new in mapping.items()})


def matching_columns(
    df: DataFrame,
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return column names matching any prefix or suffix, in schema order, omitting ``exclude``."""
    return [
        name
        for name in df.columns
        if (name.startswith(tuple(prefixes)) or name.endswith(tuple(suffixes)))
        and name not in exclude
    ]


def select_matching(
    df: DataFrame,
    prefixes: Sequence[str] = (),
    suffixes: Sequence[str] = (),
    exclude: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Select the ``kept`` columns, followed by those matched by :func:`matching_columns`."""
    return project(
        df, *kept, *matching_columns(df, prefixes, suffixes, [*exclude, *kept])
    )


def drop_matching(
    df: DataFrame, suffixes: Sequence[str] = (), names: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that match any suffix or are listed in ``names``."""
    drop_cols = {*matching_columns(df, suffixes=suffixes), *names}
    return project(df, *(name for name in df.columns if name not in drop_cols))


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of floating-point columns, which can hold NaN or infinity."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing value the operators expect."""
    return derive(df, **{name: finite(quote(name)) for name in floating_columns(df)})


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    required_cols = df.columns if columns is None else columns
    return df.where(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in required_cols) or "true"
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or timestamp columns to dates. Unparseable strings fail the job."""

    def cast_to_date(expr: str) -> str:
        error_expr = f"raise_error(concat('not a date: ', string({expr})))"
        return f"if({expr} IS NULL, NULL, coalesce(try_cast({expr} AS DATE), {error_expr}))"

    return derive(df, **{name: cast_to_date(quote(name)) for name in columns})


def with_direction_label(
    df: DataFrame, return_col: str = "target_return", output_col: str = "direction"
) -> DataFrame:
    """Add a binary label: 1 for a positive return, 0 for a zero or negative return."""
    return derive(df, **{output_col: direction(quote(return_col))})
