"""Daily jobs for all stocks. Raw bars are first deduplicated to one row per ticker and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.jobs import job
from nextclose.operators import windows
from nextclose.operators.calendar import build_calendar, explode_date_range
from nextclose.operators.columns import (
    derive,
    with_direction_label,
    drop_incomplete,
    project,
)
from nextclose.operators.features import build_stock_features
from nextclose.operators.macro import align_macro, pivot_macro
from nextclose.operators.splits import split_by_date, split_each_series
from nextclose.settings import Study
from nextclose.sources.tables import (
    MACRO_OBSERVATIONS,
    STOCK_BARS,
    STOCK_SERIES,
    scan_bars,
    scan_macro,
)

BAR_KEY = STOCK_BARS.key


def _load_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(scan_bars(spark, data_dir), *BAR_KEY, "close_price")


def _load_market_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_calendar(STOCK_BARS.read(spark, data_dir), "trade_date")


@job
def filled_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill closes for all market sessions in each ticker's date range and compute daily returns.

    A missing bar gets a return of 0; the next observed bar reflects the full price change.
    """
    bars = derive(
        _load_close_prices(spark, data_dir),
        filled=STOCK_SERIES.filled("close_price"),
        until=f"coalesce({STOCK_SERIES.lead('trade_date')}, trade_date + 1)",
    ).where("filled IS NOT NULL")
    sessions = project(
        explode_date_range(
            bars, _load_market_calendar(spark, data_dir), "trade_date", "until"
        ),
        "ticker",
        trade_date="calendar_date",
        close_price="filled",
        is_filled="calendar_date > trade_date OR close_price IS NULL",
    )
    returns = windows.pct_change(
        sessions, STOCK_SERIES, {"close_price": "stock_return"}
    )
    return windows.lagged_returns(returns, STOCK_SERIES, {"close_price": "return_lag1"})


@job
def stock_forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label bars with the return and direction to the ticker's next bar, if both closes exist."""
    bars = derive(
        _load_close_prices(spark, data_dir), next_date=STOCK_SERIES.lead("trade_date")
    )
    labelled = windows.forward_return(
        bars, STOCK_SERIES, {"close_price": "target_return"}
    )
    return with_direction_label(
        drop_incomplete(labelled, ["target_return"]).drop("close_price")
    )


@job
def stock_rolling_volatility(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Compute returns and their rolling mean and volatility over ``size`` bars, without filling."""
    return (
        _load_close_prices(spark, data_dir)
        .transform(windows.pct_change, STOCK_SERIES, {"close_price": "stock_return"})
        .transform(
            windows.rolling_mean,
            STOCK_SERIES,
            {"stock_return": f"return_mean{size}"},
            size,
        )
        .transform(
            windows.rolling_std,
            STOCK_SERIES,
            {"stock_return": f"return_std{size}"},
            size,
        )
        .drop("close_price")
    )


@job
def chronological_split(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Assign bars to train or test using one global cutoff, so no date appears in both sets."""
    bars = project(scan_bars(spark, data_dir), *BAR_KEY, "bar_id")
    return split_by_date(bars, "trade_date", study.train_fraction)


@job
def train_fitted_zscores(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Standardize each ticker's closes using only training statistics to avoid data leakage."""
    closes = drop_incomplete(_load_close_prices(spark, data_dir), ["close_price"])
    split = split_each_series(closes, STOCK_SERIES, study.train_fraction)
    return windows.zscore(
        split, STOCK_SERIES, {"close_price": "zscore"}, fit_on="is_train"
    )


@job
def macro_asof_align(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """As-of join stock sessions to the latest macro values, including those on non-trading days."""
    sessions = project(STOCK_BARS.read(spark, data_dir), *BAR_KEY).distinct()
    macro = pivot_macro(
        scan_macro(spark, data_dir, study.macro_series), study.macro_series
    )
    return align_macro(sessions, macro, STOCK_SERIES, match="asof")


@job
def stock_feature_table(
    spark: SparkSession, data_dir: str, study: Study = Study(), parts: int | None = None
) -> DataFrame:
    """Build leakage-free features and next-session labels of all stocks for the pooled models.

    If ``parts`` is set, the output is split into that many equal partitions instead of by ticker.
    """
    releases = MACRO_OBSERVATIONS.read(spark, data_dir)
    calendar = _load_market_calendar(spark, data_dir)
    return build_stock_features(
        scan_bars(spark, data_dir), releases, calendar, study, parts
    )
