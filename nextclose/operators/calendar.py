"""Calendars: extracting a table's distinct dates and exploding date ranges over them.

A calendar's size depends on its time span, not on data volume (a century has 36,525 days), so it is
always safe to broadcast or to sort in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nextclose.functions.scalars import month_start, quote
from nextclose.functions.series import Series
from nextclose.operators.columns import derive, project, summarize

CALENDAR = Series((), ("calendar_date",))


def build_calendar(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a date column as ``calendar_date``."""
    return project(df, calendar_date=f"date({quote(column)})").distinct()


def month_ends(df: DataFrame, column: str) -> DataFrame:
    """Build a calendar from the column's latest date in each month."""
    months = project(df, column, month=month_start(quote(column)))
    return summarize(months, ["month"], calendar_date=f"max({quote(column)})").drop(
        "month"
    )


def with_adjacent_dates(calendar: DataFrame) -> DataFrame:
    """Add each date's zero-based ``position``, ``previous_date`` and ``next_date``."""
    return derive(
        calendar,
        position=CALENDAR.position(),
        previous_date=CALENDAR.lag("calendar_date"),
        next_date=CALENDAR.lead("calendar_date"),
    )


def _month_index(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def explode_date_range(
    df: DataFrame, calendar: DataFrame, start: str, end: str
) -> DataFrame:
    """Repeat each row for every ``calendar_date`` from ``start`` up to but excluding ``end``.

    Both bounds are SQL date expressions; null means unbounded. The month is the join key, so a row
    is only compared with dates in the months it overlaps and the cost scales with the output size.
    ``df`` is not shuffled.
    """
    month = _month_index("calendar_date")
    month_bounds = calendar.selectExpr(
        f"struct(min({month}) AS low, max({month}) AS high)"
    ).scalar()
    first = f"greatest({_month_index('_start')}, _extent.low)"
    last = f"least({_month_index('_end - 1')}, _extent.high)"
    ranges = derive(df, _start=f"date({start})", _end=f"date({end})").withColumn(
        "_extent", month_bounds
    )
    months = ranges.selectExpr(
        "*", f"explode(sequence({first}, greatest({first}, {last}))) _month"
    )
    join_condition = f"""_month = {month} AND (_start IS NULL OR calendar_date >= _start)
                                   AND (_end IS NULL OR calendar_date < _end)"""
    joined = months.join(broadcast(calendar), expr(join_condition))
    return joined.drop("_start", "_end", "_extent", "_month")
