"""Lags, returns, rolling statistics and fills over time series.

``columns`` is either a list of column names, whose outputs get a suffix, or a mapping from source
column to output column. Operators on the same series share one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from nextclose.functions.scalars import quote
from nextclose.functions.series import Series
from nextclose.operators.columns import derive

Columns = Sequence[str] | Mapping[str, str]


def _resolve_output_names(columns: Columns, suffix: str) -> Mapping[str, str]:
    if isinstance(columns, str):
        raise TypeError(
            f"columns must be a list or a mapping, not the text {columns!r}"
        )
    return (
        columns
        if isinstance(columns, Mapping)
        else {name: name + suffix for name in columns}
    )


def _transform_columns(
    df: DataFrame, columns: Columns, suffix: str, build_expr: Callable[[str], str]
) -> DataFrame:
    output_names = _resolve_output_names(columns, suffix)
    return derive(
        df, **{output: build_expr(quote(name)) for name, output in output_names.items()}
    )


def sort_by_time(df: DataFrame, series: Series) -> DataFrame:
    """Sort each partition, and therefore each output file, by series and time.

    This needs no shuffle, and adds no cost after a window over the same series.
    """
    return df.sortWithinPartitions(*map(quote, (*series.by, *series.order)))


def lag_features(
    df: DataFrame, series: Series, columns: Columns, rows: int = 1
) -> DataFrame:
    """Add each column lagged by ``rows`` rows, as ``<column>_lag<rows>``."""
    return _transform_columns(
        df, columns, f"_lag{rows}", lambda value: series.lag(value, rows)
    )


def pct_change(df: DataFrame, series: Series, columns: Columns) -> DataFrame:
    """Add each column's fractional change from the previous value; null if that value is zero."""
    return _transform_columns(df, columns, "_pct_change", series.change)


def lagged_returns(
    df: DataFrame, series: Series, columns: Columns, rows: int = 1
) -> DataFrame:
    """Add each price column's return lagged by ``rows`` rows, as ``<column>_return_lag<rows>``."""
    return _transform_columns(
        df, columns, f"_return_lag{rows}", lambda value: series.change(value, rows)
    )


def forward_return(
    df: DataFrame, series: Series, columns: Columns, horizon: int = 1
) -> DataFrame:
    """Add each price column's return over the next ``horizon`` rows, used as the forecast label."""
    return _transform_columns(
        df,
        columns,
        "_forward_return",
        lambda value: series.forward_change(value, horizon),
    )


def rolling_mean(
    df: DataFrame, series: Series, columns: Columns, size: int = 3
) -> DataFrame:
    """Add the trailing ``size``-row mean as ``<column>_ma<size>``; null if any value is missing."""
    return _transform_columns(
        df, columns, f"_ma{size}", lambda value: series.rolling_mean(value, size)
    )


def rolling_std(
    df: DataFrame, series: Series, columns: Columns, size: int = 3
) -> DataFrame:
    """Add the trailing ``size``-row sample standard deviation as ``<column>_std<size>``.

    The result is null if any value in the window is missing.
    """
    return _transform_columns(
        df, columns, f"_std{size}", lambda value: series.rolling_std(value, size)
    )


def change_flag(df: DataFrame, series: Series, columns: Columns) -> DataFrame:
    """Add ``<column>_updated``: 0 where the value equals the previous row's, else 1."""
    return _transform_columns(df, columns, "_updated", series.changed)


def forward_fill(df: DataFrame, series: Series, columns: Columns) -> DataFrame:
    """Fill nulls with the last non-null value, with no lookback limit."""
    return _transform_columns(df, columns, "", series.last_known)


def backward_fill(df: DataFrame, series: Series, columns: Columns) -> DataFrame:
    """Fill nulls with the next non-null value. This introduces look-ahead bias."""
    return _transform_columns(df, columns, "", series.next_known)


def fill_gaps(df: DataFrame, series: Series, columns: Columns) -> DataFrame:
    """Forward fill and then backward fill, avoiding the second sort that chaining them needs."""
    return _transform_columns(df, columns, "", series.filled)


def zscore(
    df: DataFrame, series: Series, columns: Columns, fit_on: str = "true"
) -> DataFrame:
    """Standardize columns within each series, using the population standard deviation.

    The mean and standard deviation are fitted on rows matching the SQL predicate ``fit_on``; a
    series with no matching rows yields null. A column that is constant on them is divided by 1.

    The minimum is subtracted first. This preserves precision for series with a large magnitude and
    small variance, and makes a constant series exactly 0.
    """

    def fit_statistic(agg_function: str, value: str) -> str:
        return series.whole(f"{agg_function}(if({fit_on}, {value}, NULL))")

    def standardize(value: str) -> str:
        stddev = fit_statistic("stddev_pop", value)
        return f"({value} - {fit_statistic('avg', value)}) / coalesce(nullif({stddev}, 0D), 1D)"

    output_names = _resolve_output_names(columns, "")
    shifted_df = _transform_columns(
        df, output_names, "", lambda value: f"{value} - {fit_statistic('min', value)}"
    )
    return _transform_columns(shifted_df, list(output_names.values()), "", standardize)
