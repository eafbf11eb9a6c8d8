"""Test that sketch-based estimates stay within their error bounds."""

import math

import pytest

from nextclose.plans import estimates
from tests.support import run_reference_query, run_sql


@pytest.fixture(params=["rough_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate, values, quantile, rank_error):
    sorted_values, n = sorted(values), len(values)
    ranks = (
        math.floor((quantile - rank_error) * n),
        math.ceil((quantile + rank_error) * n) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    return low <= estimate <= high


def test_return_quantiles(spark, data_dir):
    returns = run_reference_query(data_dir, "stock_returns").to_pandas()
    returns_by_month = returns.stock_return.groupby(
        [day.replace(day=1) for day in returns.trade_date]
    )
    result = estimates.approx_return_quantiles(spark, data_dir).collect()
    assert {
        row.month_start: row.return_count for row in result
    } == returns_by_month.size().to_dict()
    for row in result:
        for name, quantile in estimates.QUANTILES.items():
            assert is_near_quantile(
                row[name], returns_by_month.get_group(row.month_start), quantile, 0.002
            )


def test_active_tickers(spark, data_dir):
    bars = run_sql(data_dir, "FROM stock_bars WHERE isfinite(close_price)").to_pandas()
    month = bars.trade_date.map(lambda day: day.replace(day=1))
    result = estimates.approx_active_tickers(spark, data_dir).collect()
    assert {
        row.month_start: row.delivery_count for row in result
    } == month.value_counts().to_dict()
    for row in result:
        active_count = bars.ticker[month == row.month_start].nunique()
        cumulative_count = bars.ticker[month <= row.month_start].nunique()
        assert (row.active_tickers, row.tickers_so_far) == pytest.approx(
            (active_count, cumulative_count), rel=0.05
        )


def test_split_cutoff(spark, data_dir):
    times_by_ticker = (
        run_reference_query(data_dir, "distinct_ticks")
        .to_pandas()
        .groupby("ticker")
        .tick_time
    )
    result = estimates.approx_split_cutoff(spark, data_dir).collect()
    assert {
        row.ticker: row.tick_count for row in result
    } == times_by_ticker.size().to_dict()
    for row in result:
        tick_times = times_by_ticker.get_group(row.ticker)
        assert (tick_times == row.cutoff_time).any()
        assert is_near_quantile(row.cutoff_time, tick_times, 0.8, 0.005)
        assert (
            row.train_rows
            == (tick_times <= row.cutoff_time).sum()
            == row.tick_count - row.test_rows
        )
