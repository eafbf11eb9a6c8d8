"""Intraday jobs. Ticks can be heavily skewed by ticker, so no window spans a whole series.

All jobs drop duplicate rows and order each ticker's ticks by time, then ID, across days.
``slice_rows`` sets the size of the slices that long series are split into; results are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import change, direction, floor_fraction
from nextclose.functions.series import Series
from nextclose.jobs import Output, job
from nextclose.operators import slicing, windows
from nextclose.operators.bars import aggregate_ticks, filter_valid_ticks
from nextclose.operators.columns import derive, drop_incomplete, project, summarize
from nextclose.operators.joins import asof_lookup, join_per_key
from nextclose.operators.slicing import SLICE_ROWS, SlicedSeries, slice_series
from nextclose.sources.storage import materialize
from nextclose.sources.tables import STOCK_SERIES, TICK_SERIES, scan_bars, scan_ticks

TICK_KEY = ("tick_id", "ticker", "tick_time")
_ALL_TICKERS = Series((), TICK_SERIES.order)
_MAX_ROWS_PER_FILE = 5_000_000


def _load_sliced_prices(
    spark: SparkSession, data_dir: str, slice_rows: int, before: int = 0, after: int = 0
) -> SlicedSeries:
    ticks = scan_ticks(spark, data_dir, "price")
    return slice_series(
        ticks, TICK_SERIES, before, after, drop_repeats=True, slice_rows=slice_rows
    )


@job
def ticks_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks with a valid price into one bar per ticker and day."""
    ticks = filter_valid_ticks(
        scan_ticks(spark, data_dir, "price", "volume")
    ).distinct()
    return aggregate_ticks(
        derive(ticks, trade_date="date(tick_time)"), ["ticker", "trade_date"]
    )


@job
def tick_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's percent change from its ticker's latest daily close before that day."""
    ticks = derive(scan_ticks(spark, data_dir, "price"), day="date(tick_time)")
    closes = project(
        scan_bars(spark, data_dir).where("close_price IS NOT NULL"),
        "ticker",
        trade_date="trade_date + 1",
        prior_date="trade_date",
        prior_close="close_price",
    )
    prior_closes = asof_lookup(ticks, closes, STOCK_SERIES, on="day")
    return project(
        join_per_key(
            ticks.distinct(), prior_closes, ["ticker", "day"], weight="asking_rows"
        ),
        *TICK_KEY,
        "price",
        "prior_date",
        "prior_close",
        pct_change=change("price", "prior_close"),
    )


@job
def tick_gap_fill(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Forward- then backward-fill missing prices, recording the source tick of each price."""
    quote_expr = "if(price IS NULL, NULL, struct(price, tick_id))"
    with_fill_values = _load_sliced_prices(spark, data_dir, slice_rows).carry(
        earlier=slicing.last_known(quote_expr),
        opening=slicing.first_non_null(quote_expr),
    )
    return project(
        with_fill_values.rows(),
        *TICK_KEY,
        filled_price="coalesce(earlier, opening).price",
        fill_kind="""CASE WHEN price IS NOT NULL THEN 'observed'
                          WHEN earlier IS NOT NULL THEN 'forward'
                          WHEN opening IS NOT NULL THEN 'backward' ELSE 'none' END""",
        source_tick_id="coalesce(earlier, opening).tick_id",
    )


@job
def tick_returns(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add each tick's lagged price and current, lagged and forward returns, without filling."""
    return (
        _load_sliced_prices(spark, data_dir, slice_rows, before=2, after=1)
        .apply(windows.lag_features, ["price"])
        .apply(windows.pct_change, {"price": "tick_return"})
        .apply(windows.lagged_returns, {"price": "return_lag1"})
        .apply(windows.forward_return, {"price": "forward_return"})
        .rows()
    )


@job
def tick_rolling_stats(
    spark: SparkSession, data_dir: str, size: int = 3, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute the rolling mean and standard deviation of ``size`` prices, if all are non-null."""
    return (
        _load_sliced_prices(spark, data_dir, slice_rows, before=size - 1)
        .apply(windows.rolling_mean, {"price": f"price_mean{size}"}, size)
        .apply(windows.rolling_std, ["price"], size)
        .rows()
        .drop("price")
    )


@job
def tick_change_flags(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Flag price changes, and add the time of the last change and the number of ticks since."""
    sliced = _load_sliced_prices(spark, data_dir, slice_rows, before=1)
    flagged = sliced.apply(windows.change_flag, {"price": "is_changed"}).carry(
        ticks_since_change=slicing.rows_since("is_changed = 1"),
        changed_at=slicing.last_known("if(is_changed = 1, tick_time, NULL)"),
    )
    return flagged.rows().drop("price")


@job
def tick_chronological_split(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float = 0.8,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Number each ticker's ticks in time order and split them exactly at ``train_fraction``."""
    ticks = scan_ticks(spark, data_dir)
    with_counts = slice_series(
        ticks, TICK_SERIES, drop_repeats=True, slice_rows=slice_rows
    ).carry(seen=slicing.running_sum("1"), total=slicing.series_sum("1"))
    train_rows = floor_fraction("total", train_fraction)
    return project(
        with_counts.rows(),
        *TICK_KEY,
        row_no="seen - 1",
        is_train=f"seen <= {train_rows}",
        test_row_no=f"if(seen > {train_rows}, seen - 1 - {train_rows}, NULL)",
    )


@job
def tick_feature_table(
    spark: SparkSession, data_dir: str, size: int = 3, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build tick features: fill, add lags and rolling stats, label, drop incomplete rows, scale."""
    mean_col = f"return_mean{size}"
    std_col = f"return_std{size}"
    sliced = (
        _load_sliced_prices(spark, data_dir, slice_rows, before=size, after=1)
        .carry_first(
            earlier=slicing.last_known("price"), opening=slicing.first_non_null("price")
        )
        .derive(price="coalesce(earlier, opening)")
        .apply(windows.pct_change, {"price": "tick_return"})
        .apply(windows.forward_return, {"price": "target_return"})
        .apply(windows.lag_features, {"tick_return": "return_lag1"})
        .apply(windows.rolling_mean, {"tick_return": mean_col}, size)
        .apply(windows.rolling_std, {"tick_return": std_col}, size)
    )
    features = project(
        sliced.rows(),
        *TICK_KEY,
        "price",
        "return_lag1",
        mean_col,
        std_col,
        "target_return",
    )
    # Materialize so the window functions run once; both the aggregation and scaling read the rows.
    complete_rows = materialize(
        drop_incomplete(features, [mean_col, "target_return"]), "tick_features"
    )
    price_stats = summarize(
        complete_rows,
        ["ticker"],
        ticks="count(1)",
        level="avg(price)",
        spread="if(min(price) = max(price), NULL, stddev_pop(price))",
    )
    return project(
        join_per_key(complete_rows, price_stats, ["ticker"], weight="ticks"),
        *TICK_KEY,
        price_zscore="coalesce(try_divide(price - level, spread), 0D)",
        **{name: name for name in ("return_lag1", mean_col, std_col, "target_return")},
        direction=direction("target_return"),
    )


@job
def ticks_sorted_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Export all ticks with row numbers as Parquet files whose names sort in global time order."""
    ticks = scan_ticks(spark, data_dir, "price", "volume")
    rows_per_core = ticks.count() // spark.sparkContext.defaultParallelism
    rows_per_file = max(slice_rows, min(rows_per_core, _MAX_ROWS_PER_FILE))
    sliced = slice_series(
        ticks, _ALL_TICKERS, drop_repeats=True, slice_rows=rows_per_file
    )
    with_counts = sliced.in_slice_order().carry(seen=slicing.running_sum("1")).rows()
    numbered = derive(with_counts.sortWithinPartitions("seen"), row_no="seen - 1")
    sorted_ticks = project(
        numbered, "tick_id", "row_no", "ticker", "tick_time", "price", "volume"
    )
    return Output(spark, output_dir).table("sorted_ticks", sorted_ticks)
