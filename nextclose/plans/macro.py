"""Jobs for all headline and regional macro series, each at its native frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from nextclose.functions.aggregates import correlation
from nextclose.functions.scalars import month_start
from nextclose.jobs import job
from nextclose.operators import windows
from nextclose.operators.calendar import build_calendar, month_ends
from nextclose.operators.columns import derive, drop_incomplete, project, summarize
from nextclose.operators.macro import point_in_time_releases, fill_on_grid
from nextclose.operators.profile import add_missing_indicator
from nextclose.plans.datasets import IndexData
from nextclose.settings import Study
from nextclose.sources.tables import (
    INDEX_LEVELS,
    MACRO_OBSERVATIONS,
    MACRO_SERIES,
    scan_macro,
)


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(scan_macro(spark, data_dir), "series", "obs_date", "obs_value")


def _load_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_calendar(MACRO_OBSERVATIONS.read(spark, data_dir), "obs_date")


@job
def all_macro_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward- then backward-fill each series on the shared date grid, recording source dates."""
    observed = drop_incomplete(_load_observations(spark, data_dir), ["obs_value"])
    return project(
        fill_on_grid(observed, _load_date_grid(spark, data_dir)),
        "series",
        "obs_date",
        "obs_value",
        fill_kind="""CASE WHEN source_date = obs_date THEN 'observed'
                          WHEN source_date < obs_date THEN 'forward' ELSE 'backward' END""",
        source_date="source_date",
    )


@job
def macro_missing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values that are missing before filling, per series and date of the shared grid."""
    filled = fill_on_grid(
        _load_observations(spark, data_dir), _load_date_grid(spark, data_dir)
    )
    unfilled = derive(filled, obs_value="if(source_date = obs_date, obs_value, NULL)")
    return project(
        add_missing_indicator(unfilled, "obs_value"), "series", "obs_date", "is_missing"
    )


@job
def macro_series_features(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Add lag, percent change, rolling statistics and an update flag, without filling nulls."""
    return (
        _load_observations(spark, data_dir)
        .transform(windows.lag_features, MACRO_SERIES, {"obs_value": "value_lag1"})
        .transform(windows.pct_change, MACRO_SERIES, {"obs_value": "pct_change"})
        .transform(windows.rolling_mean, MACRO_SERIES, {"obs_value": f"ma{size}"}, size)
        .transform(windows.rolling_std, MACRO_SERIES, {"obs_value": f"std{size}"}, size)
        .transform(windows.change_flag, MACRO_SERIES, {"obs_value": "is_updated"})
    )


@job
def macro_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every series, so that series in different units can be compared."""
    return windows.zscore(
        _load_observations(spark, data_dir), MACRO_SERIES, {"obs_value": "zscore"}
    )


@job
def macro_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' point-in-time value at each month-end session and its final revision."""
    month_end_dates = month_ends(INDEX_LEVELS.read(spark, data_dir), "trade_date")
    asof_releases = point_in_time_releases(
        MACRO_OBSERVATIONS.read(spark, data_dir), month_end_dates
    )
    return asof_releases.withColumnRenamed("calendar_date", "as_of_date")


@job
def macro_return_screen(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Correlate each series' changes with the following month's mean index return."""
    target = IndexData(spark, data_dir, study).index_target()
    market_returns = summarize(
        derive(target, month=month_start("trade_date")),
        ["month"],
        market="avg(target_return)",
    )
    macro_changes = project(
        drop_incomplete(_load_observations(spark, data_dir), ["obs_value"]),
        "series",
        month=f"add_months({month_start('obs_date')}, 1)",
        move=f"obs_value - {MACRO_SERIES.lag('obs_value')}",
    )
    # Market returns are small enough to broadcast: one row per calendar month.
    pairs = drop_incomplete(macro_changes, ["move"]).join(
        broadcast(market_returns), "month"
    )
    return summarize(
        pairs,
        ["series"],
        pair_count="count(1)",
        correlation=correlation("move", "market"),
    )
