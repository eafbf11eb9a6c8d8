"""Chronological train/test splits: train on earlier rows, test on later ones, never randomize."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nextclose.functions.scalars import quote, floor_fraction
from nextclose.functions.series import CUMULATIVE_FRAME, Series
from nextclose.operators.columns import derive, project, summarize


def split_each_series(
    df: DataFrame, series: Series, train_fraction: float = 0.8
) -> DataFrame:
    """Add ``is_train``: true for the first ``floor(train_fraction * n)`` of a series' n rows."""
    train_row_count = floor_fraction(series.whole("count(1)"), train_fraction)
    return derive(df, is_train=f"{series.position()} < {train_row_count}")


def _count_rows_per_date(df: DataFrame, date_column: str) -> DataFrame:
    if dict(df.dtypes)[date_column] != "date":
        raise TypeError(
            f"{date_column} must be a date: only the calendar bounds the result"
        )
    return summarize(df, [date_column], row_count="count(1)")


def date_periods(
    df: DataFrame, date_column: str, fractions: Sequence[float]
) -> DataFrame:
    """Assign dates to consecutive periods by their cumulative fraction of rows.

    A date is in period 0 if its cumulative row count is at most the first fraction of all rows,
    else in period 1 if it is at most the second, and so on. A period may be empty.

    Returns one row per date with its ``row_count`` and ``period``.
    """
    date_series = Series((), (date_column,))
    running_total = f"sum(row_count) {date_series.over(CUMULATIVE_FRAME)}"
    total = date_series.whole("sum(row_count)")
    period = " + ".join(
        f"int({running_total} > {floor_fraction(total, fraction)})"
        for fraction in fractions
    )
    return derive(_count_rows_per_date(df, date_column), period=period)


def date_blocks(df: DataFrame, date_column: str, num_blocks: int) -> DataFrame:
    """Like :func:`date_periods`, but size the periods evenly by date count instead of row count."""
    date_series = Series((), (date_column,))
    period = f"int({num_blocks} * {date_series.position()} div {date_series.whole('count(1)')})"
    return derive(_count_rows_per_date(df, date_column), period=period)


def split_by_date(
    df: DataFrame, date_column: str, train_fraction: float = 0.8
) -> DataFrame:
    """Add ``is_train`` using one cutoff for all series, so no date is in both train and test."""
    periods_df = date_periods(df, date_column, [train_fraction])
    lookup_df = project(periods_df, _day=quote(date_column), is_train="period = 0")
    return df.join(broadcast(lookup_df), expr(f"{quote(date_column)} <=> _day")).drop(
        "_day"
    )
