"""Exact window operations on series too large for a single task.

A window partitioned by ticker sends all of a ticker's ticks to one task. To avoid this skew, long
series are split into slices of roughly equal size, and windows are evaluated per slice:

* Slice boundaries are sampled from the series' own rows, so slices stay balanced when many rows
  share a timestamp. Short series are not split.
* Each slice overlaps its neighbours by a few rows, which makes lags, leads and rolling frames exact.
* Unbounded operations (fills, running sums, whole-series statistics) are partially aggregated per
  slice and merged through a table with one row per slice.

Slice assignment depends only on the data, so it is deterministic across task retries. There are at
most about ``MAX_LANDMARKS / 64`` boundaries regardless of input size, which bounds the size of both
broadcast tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from nextclose.functions.scalars import quote, quote_all
from nextclose.functions.series import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Series,
)
from nextclose.operators.columns import derive, project, summarize

SLICE_ROWS = 50_000
MAX_LANDMARKS = 4_000_000
_SAMPLES_PER_SLICE = 64
_IS_CORE_ROW = "(_zone + 1) div 3 = _slice"


@dataclass(frozen=True)
class MergeableStatistic:
    """SQL templates for a statistic of ``value`` that can be merged across slices.

    ``within`` is the window expression inside a slice and ``summary`` is the per-slice partial
    aggregate. ``across`` is a window over those aggregates that gives the contribution of the
    other slices; it is null for an unsplit series. ``merged`` combines ``within`` and ``across``.
    ``prepared`` is applied to the value before any of the four.
    """

    value: str
    within: str
    summary: str
    across: str
    merged: str
    prepared: str = "{value}"


def running_sum(value: str) -> MergeableStatistic:
    """Define the cumulative sum of a non-null value, including the current row."""
    return MergeableStatistic(
        value,
        within="sum({value}) {so_far}",
        summary="sum({value})",
        across="sum({summary}) {earlier}",
        merged="{within} + coalesce({across}, 0)",
    )


def series_sum(value: str) -> MergeableStatistic:
    """Define the sum of a non-null value over the entire series."""
    return MergeableStatistic(
        value,
        within="sum({value}) {whole}",
        summary="sum({value})",
        across="sum({summary}) {whole}",
        merged="coalesce({across}, {within})",
    )


def last_known(value: str) -> MergeableStatistic:
    """Define a forward fill: the last non-null value at or before the current row."""
    return MergeableStatistic(
        value,
        within="last({value}, true) {so_far}",
        summary="max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        across="last({summary}, true) {earlier}",
        merged="coalesce({within}, {across})",
    )


def first_non_null(value: str) -> MergeableStatistic:
    """Define the first non-null value of the entire series."""
    return MergeableStatistic(
        value,
        within="first({value}, true) {whole}",
        summary="min_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)",
        across="first({summary}, true) {whole}",
        merged="coalesce({across}, {within})",
    )


def rows_since(condition: str) -> MergeableStatistic:
    """Define the row count since ``condition`` last matched: 0 on a match, null before the first."""
    offset = "coalesce(sum({summary}.size) {earlier}, 0)"
    return MergeableStatistic(
        f"({condition}) IS TRUE",
        prepared="struct({value} AS holds, count({value}) {so_far} AS place)",
        within="max(if({value}.holds, {value}.place, NULL)) {so_far}",
        summary="struct(count(1) AS size, max(if({value}.holds, {value}.place, NULL)) AS place)",
        across=f"max({offset} + {{summary}}.place) {{earlier}} - {offset}",
        merged="{value}.place - coalesce({within}, {across})",
    )


def z_score(value: str) -> MergeableStatistic:
    """Define the z-score over the series' non-null values; 0 if they are all equal."""
    count = "sum({summary}.size) {whole}"
    mean = f"try_divide(sum({{summary}}.size * {{summary}}.mean) {{whole}}, {count})"
    sum_squares = (
        f"{{summary}}.size * ({{summary}}.variance + pow({{summary}}.mean - {mean}, 2))"
    )
    moments = "coalesce({across}, {within})"
    return MergeableStatistic(
        value,
        within="""struct(avg({value}) {whole} AS mean, var_pop({value}) {whole} AS variance,
                         min({value}) {whole} = max({value}) {whole} AS is_flat)""",
        summary="""struct(count({value}) AS size, avg({value}) AS mean,
                          var_pop({value}) AS variance, min({value}) AS low,
                          max({value}) AS high)""",
        across=f"""struct({mean} AS mean, try_divide(sum({sum_squares}) {{whole}}, {count}) AS variance,
                          min({{summary}}.low) {{whole}} = max({{summary}}.high) {{whole}}
                          AS is_flat)""",
        merged=f"""if({moments}.is_flat, {{value}} - {{value}},
                      try_divide({{value}} - {moments}.mean, sqrt({moments}.variance)))""",
    )


@dataclass(frozen=True)
class SlicedSeries:
    """A table whose series are split into overlapping slices. Created by :func:`slice_series`.

    Each split has three boundary markers: the start of the rows copied to the next slice, the split
    point itself, and the end of the rows copied to the previous slice. A row's ``_zone`` is the
    number of markers at or before it. It is a core row of slice ``(zone + 1) div 3`` and appears
    in the slices from ``zone div 3`` to ``(zone + 2) div 3``.

    Attributes:
        df: The data, including overlap rows and helper columns.
        series: The series definition before slicing.
        max_slices: Upper bound on the number of slices per series.
    """

    df: DataFrame
    series: Series
    max_slices: int

    @property
    def within(self) -> Series:
        """The per-slice series for window expressions, whose frames must fit within the overlap.

        Including ``_is_cut`` in the key lets Spark skip unsplit series when it aggregates slices.
        """
        return Series((*self.series.by, "_slice", "_is_cut"), self.series.order)

    def derive(self, **exprs: str) -> SlicedSeries:
        """Add or replace columns from SQL expressions."""
        return replace(self, df=derive(self.df, **exprs))

    def apply(self, operator: Callable[..., DataFrame], *args: Any) -> SlicedSeries:
        """Apply a bounded-window operator from :mod:`nextclose.operators.windows`."""
        return replace(self, df=operator(self.df, self.within, *args))

    def in_slice_order(self) -> SlicedSeries:
        """Repartition slice n to partition n, so a series' output file names sort in slice order."""
        return replace(self, df=self.df.repartitionById(self.max_slices, "_slice"))

    def carry(self, **statistics: MergeableStatistic) -> SlicedSeries:
        """Add statistics whose frames extend beyond the overlap, all in one extra pass.

        Their inputs may come from window expressions. Results are invalid on overlap rows, so
        later window expressions must not read the new columns.
        """
        return self._carry(statistics, counted=_IS_CORE_ROW)

    def carry_first(self, **statistics: MergeableStatistic) -> SlicedSeries:
        """Like :meth:`carry`, for columns that later window expressions read, such as a fill.

        Their inputs must not come from window expressions. An overlap row is aggregated in the
        later of its two slices, so the preceding partial aggregates cover exactly the earlier rows
        outside a slice's window.
        """
        return self._carry(
            statistics, counted="(_zone + 2) div 3 = _slice", seen="true"
        )

    def rows(self) -> DataFrame:
        """Return every input row once, dropping overlap rows and helper columns."""
        return self.df.where(_IS_CORE_ROW).drop("_zone", "_slice", "_is_cut")

    def _carry(
        self,
        statistics: dict[str, MergeableStatistic],
        counted: str,
        seen: str = _IS_CORE_ROW,
    ) -> SlicedSeries:
        across_slices = Series(self.series.by, ("_slice",))
        components = ("value", "within", "summary", "across")

        def render_exprs(
            template_name: str, series: Series, prefix: str
        ) -> dict[str, str]:
            return {
                prefix
                + name: getattr(statistic, template_name).format(
                    so_far=series.over(CUMULATIVE_FRAME),
                    earlier=series.over(PRECEDING_FRAME),
                    whole=series.over(UNBOUNDED_FRAME),
                    place=_sort_key_sql(self.series),
                    **{
                        component: quote(f"_{component}_{name}")
                        for component in components
                    },
                )
                for name, statistic in statistics.items()
            }

        value_exprs = {
            f"_value_{name}": f"if({seen}, {statistic.value}, NULL)"
            for name, statistic in statistics.items()
        }
        prepared_df = derive(
            derive(self.df, **value_exprs),
            **render_exprs("prepared", self.within, "_value_"),
        )
        windowed_df = derive(
            prepared_df, **render_exprs("within", self.within, "_within_")
        )
        across_exprs = render_exprs("across", across_slices, "_across_")
        if self.max_slices == 1:
            joined_df = derive(windowed_df, **dict.fromkeys(across_exprs, "NULL"))
        else:
            key = (*self.series.by, "_slice")
            summary_exprs = render_exprs("summary", across_slices, "_summary_")
            summary_df = summarize(
                prepared_df.where(f"_is_cut AND {counted}"), key, **summary_exprs
            )
            joined_df = _broadcast_join(
                windowed_df, project(summary_df, *key, **across_exprs), key
            )
        helper_columns = [
            f"_{component}_{name}" for component in components for name in statistics
        ]
        return replace(
            self,
            df=derive(joined_df, **render_exprs("merged", across_slices, "")).drop(
                *helper_columns
            ),
        )


def slice_series(
    df: DataFrame,
    series: Series,
    before: int = 0,
    after: int = 0,
    drop_repeats: bool = False,
    slice_rows: int = SLICE_ROWS,
) -> SlicedSeries:
    """Split each series into overlapping slices small enough for a single task.

    The input is counted and scanned more than once, so pass a materialized table.

    Args:
        df: Rows keyed by the columns of ``series``; its order columns must not be null.
        series: The partitioning and ordering of the series.
        before: Total lookback, in rows, of the window expressions applied to the result.
        after: Total lookahead, in rows, of those expressions.
        drop_repeats: Deduplicate identical rows. They are dropped map-side before slicing.
        slice_rows: Target rows per slice. Slices exceed it on tables with billions of rows.
    """
    row_count = df.count()
    input_df = df.distinct() if drop_repeats else df
    if row_count <= slice_rows:
        return SlicedSeries(
            derive(input_df, _zone="0", _slice="0", _is_cut="false"), series, 1
        )

    samples_per_slice = max(min(_SAMPLES_PER_SLICE, slice_rows), 4 * (before + after))
    sample_interval = max(
        slice_rows // samples_per_slice, math.ceil(row_count / MAX_LANDMARKS)
    )
    max_slices = math.ceil(1.1 * row_count / (sample_interval * samples_per_slice)) + 1
    boundaries_df = _compute_slice_boundaries(
        _sample_sort_keys(df, series, sample_interval),
        series,
        samples_per_slice,
        before,
        after,
    )
    boundaries_df = derive(
        boundaries_df, _marks=f"slice(_marks, 1, {3 * (max_slices - 1)})"
    )

    # Unroll the binary search so that it stays in whole-stage codegen with the broadcast join.
    search_df = derive(
        _broadcast_join(input_df, boundaries_df, series.by),
        _place=_sort_key_sql(series),
        _zone="0",
    )
    for bit in reversed(range((3 * (max_slices - 1)).bit_length())):
        step = 1 << bit
        boundary_reached = f"get(_marks, _zone + {step - 1}) <= _place"
        search_df = derive(
            search_df, _zone=f"_zone + if({boundary_reached}, {step}, 0)"
        )
    # Explode even without overlap: Catalyst pushes a filter on a plain column down through the
    # binary search, doubling the size of the predicate at every step.
    slice_expr = "explode(sequence(int(_zone div 3), int((_zone + 2) div 3)))"
    is_split = "_marks IS NOT NULL" if series.by else "true"
    zoned_df = project(search_df, *df.columns, "_zone", _is_cut=is_split)
    return SlicedSeries(derive(zoned_df, _slice=slice_expr), series, max_slices)


def _sort_key_sql(series: Series) -> str:
    return f"struct({quote_all(series.order)})"


def _sample_sort_keys(df: DataFrame, series: Series, sample_interval: int) -> DataFrame:
    """Hash-sample about one in ``sample_interval`` distinct sort keys, numbered from 0 per series.

    The sample only determines slice boundaries. Slicing keeps every row, sampled or not.
    """
    is_sampled = f"pmod(xxhash64({quote_all([*series.by, *series.order])}), {sample_interval}) = 0"
    samples_df = project(df.where(is_sampled), *series.by, *series.order).distinct()
    return project(
        samples_df, *series.by, _place=_sort_key_sql(series), _number=series.position()
    )


def _compute_slice_boundaries(
    samples_df: DataFrame,
    series: Series,
    samples_per_slice: int,
    before: int,
    after: int,
) -> DataFrame:
    """Return one row of sorted markers per long series, split every ``samples_per_slice`` samples.

    Samples are distinct rows of the series, so going back ``before`` samples from a split point
    spans at least ``before`` rows. The same holds going forward for ``after``.
    """
    split_expr = (
        f"explode(array(_number + {before}, _number, _number - {after})) AS _cut"
    )
    boundaries_df = samples_df.selectExpr("*", split_expr).where(
        f"_cut > 0 AND _cut % {samples_per_slice} = 0"
    )
    return summarize(
        boundaries_df, series.by, _marks="sort_array(collect_list(_place))"
    )


def _broadcast_join(
    rows: DataFrame, lookup_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Left join a size-bounded lookup table with one row per key, without shuffling ``rows``."""
    if not key:
        return rows.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    aliases = {name: f"_key_{name}" for name in key}
    join_condition = " AND ".join(
        f"{quote(name)} <=> {quote(alias)}" for name, alias in aliases.items()
    )
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(aliases))
    return rows.join(broadcast_df, expr(join_condition), "left").drop(*aliases.values())
