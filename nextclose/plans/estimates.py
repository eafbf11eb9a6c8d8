"""Approximate market-wide statistics from mergeable sketches, where exact ones need a full sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import array_of, is_finite, literal, month_start
from nextclose.functions.series import CUMULATIVE_FRAME, Series
from nextclose.jobs import job
from nextclose.operators.bars import instrument_returns
from nextclose.operators.columns import derive, project, summarize
from nextclose.operators.joins import join_per_key
from nextclose.sources.tables import STOCK_BARS, scan_bars, scan_ticks

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


@job
def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of all stocks' daily returns in each month."""
    returns_df = instrument_returns(scan_bars(spark, data_dir))
    probabilities = array_of(map(literal, QUANTILES.values()))
    monthly_df = summarize(
        derive(returns_df, month_start=month_start("trade_date")),
        ["month_start"],
        return_count="count(1)",
        quantiles=f"percentile_approx(stock_return, {probabilities}, {_RANK_ACCURACY})",
    )
    quantile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)
    }
    return project(monthly_df, "month_start", "return_count", **quantile_exprs)


@job
def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct ticker counts in the bar feed."""
    raw_bars_df = STOCK_BARS.read(spark, data_dir).where(is_finite("close_price"))
    monthly_df = summarize(
        derive(raw_bars_df, month_start=month_start("trade_date")),
        ["month_start"],
        delivery_count="count(1)",
        # Hash the ticker first, because the sketch ignores empty strings.
        sketch=f"hll_sketch_agg(xxhash64(ticker), {_REGISTER_BITS})",
    )
    cumulative_window = Series((), ("month_start",)).over(CUMULATIVE_FRAME)
    return project(
        monthly_df,
        "month_start",
        "delivery_count",
        active_tickers="hll_sketch_estimate(sketch)",
        tickers_so_far=f"hll_sketch_estimate(hll_union_agg(sketch) {cumulative_window})",
    )


@job
def approx_split_cutoff(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.8
) -> DataFrame:
    """Estimate each ticker's train/test cutoff time, and count the ticks in each split exactly."""
    ticks_df = scan_ticks(spark, data_dir).distinct()
    cutoff_expr = (
        f"percentile_approx(tick_time, {literal(train_fraction)}, {_RANK_ACCURACY})"
    )
    cutoffs_df = summarize(ticks_df, ["ticker"], cutoff=cutoff_expr, ticks="count(1)")
    return summarize(
        join_per_key(ticks_df, cutoffs_df, ["ticker"], weight="ticks"),
        ["ticker"],
        tick_count="count(1)",
        cutoff_time="max(cutoff)",
        train_rows="count_if(tick_time <= cutoff)",
        test_rows="count_if(tick_time > cutoff)",
    )
