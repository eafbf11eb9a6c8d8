"""Gap filling, session alignment and point-in-time lookups for macro series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nextclose.functions.scalars import quote
from nextclose.functions.series import PRECEDING_FRAME, Series
from nextclose.operators.calendar import explode_date_range
from nextclose.operators.columns import derive, null_non_finite, project, summarize
from nextclose.operators.deliveries import latest
from nextclose.operators.joins import asof_lookup, pivot_wide
from nextclose.operators.windows import fill_gaps, forward_fill
from nextclose.sources.tables import MACRO_SERIES, filter_series

# A wide macro table has one row per date, so it is sorted in a single partition and broadcast.
GRID_SERIES = Series((), ("obs_date",))
RELEASE_SERIES = Series(("series", "obs_date"), ("released_on",))


def pivot_macro(
    observations: DataFrame, series_names: Sequence[str], on: str = "obs_date"
) -> DataFrame:
    """Pivot ``obs_value`` to one row per date and one column per series, named in lowercase."""
    column_specs = {name.lower(): (name, "obs_value") for name in series_names}
    return pivot_wide(
        filter_series(observations, MACRO_SERIES, series_names),
        [on],
        "series",
        column_specs,
    ).coalesce(1)


def join_macro(daily: DataFrame, macro: DataFrame, on: str = "trade_date") -> DataFrame:
    """Left-join a wide macro table on the exact date. Most sessions have no match."""
    return daily.join(broadcast(macro.withColumnRenamed("obs_date", on)), on, "left")


def align_macro(
    daily: DataFrame,
    macro: DataFrame,
    series: Series,
    match: Literal["exact", "asof"] = "exact",
) -> DataFrame:
    """Join the values of a wide macro table to each daily row.

    ``exact`` joins on equal dates, then forward-fills and backfills each daily series; observations
    dated on non-trading days are lost. ``asof`` takes each column's latest value dated on or before
    the session, so it includes those observations and never backfills.
    """
    (on,) = series.order
    value_cols = [name for name in macro.columns if name != "obs_date"]
    if match == "exact":
        aligned = fill_gaps(join_macro(daily, macro, on), series, value_cols)
    elif match == "asof":
        asof_values = asof_lookup(
            daily, forward_fill(macro, GRID_SERIES, value_cols), GRID_SERIES, on
        )
        aligned = join_macro(daily, asof_values.drop("asking_rows"), on)
    else:
        raise ValueError(f"match must be 'exact' or 'asof', not {match!r}")
    return project(aligned, *daily.columns, *value_cols)


def fill_on_grid(observations: DataFrame, grid: DataFrame) -> DataFrame:
    """Resample each series to the grid, using the latest observation on or before each date.

    Dates before the first observation are backfilled. ``source_date`` identifies the row used.
    """
    intervals = project(
        observations,
        "series",
        "obs_value",
        source_date="obs_date",
        is_first=f"{MACRO_SERIES.position()} = 0",
        next_date=MACRO_SERIES.lead("obs_date"),
    )
    exploded = explode_date_range(
        intervals, grid, "if(is_first, NULL, source_date)", "next_date"
    )
    return exploded.selectExpr(
        "series", "calendar_date AS obs_date", "obs_value", "source_date"
    )


def daily_releases(releases: DataFrame) -> DataFrame:
    """Deduplicate releases, keeping the latest for each series, period and release date."""
    return null_non_finite(
        latest(releases, [*RELEASE_SERIES.by, "released_on"], ["obs_id"])
    )


def vintages(releases: DataFrame) -> DataFrame:
    """Build each observation's version history (SCD Type 2) from :func:`daily_releases`.

    A release with an unchanged value does not create a new version. ``valid_to`` is exclusive.
    """
    is_new_version = f"{RELEASE_SERIES.position()} = 0 OR NOT (obs_value <=> {RELEASE_SERIES.lag('obs_value')})"
    versions = project(
        derive(releases, opens_version=is_new_version).where("opens_version"),
        *RELEASE_SERIES.by,
        version_no=f"{RELEASE_SERIES.position()} + 1",
        obs_value="obs_value",
        valid_from="released_on",
        valid_to=RELEASE_SERIES.lead("released_on"),
    )
    return derive(versions, is_current="valid_to IS NULL")


def point_in_time_releases(releases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each series' latest observation released strictly before each ``calendar_date``.

    Revisions apply only after their own release. If a value is withdrawn, an earlier period's value
    is used instead. ``final_value`` is the final revised value of the selected period.

    A release remains a candidate until it is revised or a newer period receives its final non-null
    value. Exploding it over only that date range keeps the cost linear in the output size instead
    of joining every date to every earlier period.
    """
    history = derive(
        daily_releases(releases).repartition("series"),
        revised_on=RELEASE_SERIES.lead("released_on"),
        final_value=RELEASE_SERIES.whole("last(obs_value)"),
    )
    finalized_on = "if(revised_on IS NULL AND obs_value IS NOT NULL, released_on, NULL)"
    newer_rows_window = Series(("series",), ("obs_date", "released_on")).over(
        PRECEDING_FRAME, backward=True
    )
    candidates = derive(
        history,
        outdated_on=f"least(revised_on, min({finalized_on}) {newer_rows_window})",
    ).where(
        "obs_value IS NOT NULL AND (outdated_on IS NULL OR outdated_on > released_on)"
    )
    exploded = explode_date_range(
        candidates, calendar, "released_on + 1", "outdated_on + 1"
    )
    latest_period_aggs = {
        name: f"max_by({name}, obs_date)"
        for name in ("obs_date", "obs_value", "released_on", "final_value")
    }
    return summarize(exploded, ["series", "calendar_date"], **latest_period_aggs)


def join_point_in_time(
    daily: DataFrame,
    releases: DataFrame,
    series_names: Sequence[str],
    calendar: DataFrame,
    on: str = "trade_date",
) -> DataFrame:
    """Join the given macro series to each daily row, using only values released before its date.

    ``calendar`` must contain every date in ``daily``; build it from a table that is cheap to scan.
    """
    asof_releases = point_in_time_releases(
        filter_series(releases, MACRO_SERIES, series_names), calendar
    )
    observations = project(
        asof_releases, "series", "obs_value", **{on: quote("calendar_date")}
    )
    return join_macro(daily, pivot_macro(observations, series_names, on), on)
