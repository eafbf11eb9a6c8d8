"""Backtesting for direction predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, product

from nextclose.functions.series import CUMULATIVE_FRAME, Series
from nextclose.operators.columns import derive, project


def backtest_predictions(predictions: DataFrame, series: Series) -> DataFrame:
    """Backtest a long/flat strategy on direction predictions, ignoring costs and interest.

    Returns:
        The series' columns; the ``position`` (1 long, 0 in cash) and its ``strategy_return``;
        ``equity`` and ``hold_equity``, the strategy and buy-and-hold equity curves from an initial
        capital of 1; the ``drawdown`` from the running peak; and the cumulative ``trade_count``.
    """
    positions = derive(predictions, position="predicted_direction")
    positions = derive(
        positions,
        strategy_return="if(position = 1, actual_return, 0D)",
        trades=f"int(position != coalesce({series.lag('position')}, 0))",
    )
    cumulative_window = Window.partitionBy(*series.by).orderBy(*series.order)
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    equity_curves = positions.withColumns(
        {
            "equity": product(1 + col("strategy_return")).over(cumulative_window),
            "hold_equity": product(1 + col("actual_return")).over(cumulative_window),
        }
    )
    return project(
        equity_curves,
        *series.by,
        *series.order,
        "position",
        "strategy_return",
        "equity",
        "hold_equity",
        drawdown=f"1 - equity / greatest(max(equity) {series.over(CUMULATIVE_FRAME)}, 1D)",
        trade_count=f"sum(trades) {series.over(CUMULATIVE_FRAME)}",
    )
