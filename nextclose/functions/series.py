"""Window expressions for time series."""

from __future__ import annotations

from dataclasses import dataclass

from nextclose.functions.scalars import change, mean_of, quote, quote_all, std_of

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Up to this window size, lags give cheaper and more accurate rolling statistics than a frame.
_SHORT_WINDOW = 4


@dataclass(frozen=True)
class Series:
    """A window specification that partitions a table into time series.

    ``by`` lists the partition columns and ``order`` the sort columns; together they must uniquely
    identify a row. Offsets and window sizes are measured in rows, not calendar days.

    Spark evaluates each series in one task. This suits tables with one row per date, where series
    length is bounded. Split longer series with :func:`nextclose.operators.slicing.slice_series`.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]

    def __post_init__(self) -> None:
        if isinstance(self.by, str) or isinstance(self.order, str) or not self.order:
            raise ValueError(
                "by and order are tuples of column names, and order cannot be empty"
            )

    def over(self, frame: str = "", backward: bool = False) -> str:
        """Build the ``OVER`` clause, in ascending order unless ``backward`` is set."""
        partition = f"PARTITION BY {quote_all(self.by)} " if self.by else ""
        order = ", ".join(
            quote(name) + (" DESC" if backward else "") for name in self.order
        )
        return f"OVER ({partition}ORDER BY {order} {frame})"

    def whole(self, aggregate: str) -> str:
        """Evaluate an aggregate over the entire window partition."""
        return f"{aggregate} {self.over(UNBOUNDED_FRAME)}"

    def position(self) -> str:
        """Return the zero-based row index within the series."""
        return f"(row_number() {self.over()} - 1)"

    def lag(self, value: str, offset: int = 1) -> str:
        """Return the value ``offset`` rows before the current row."""
        return f"lag({value}, {offset}) {self.over()}" if offset else f"({value})"

    def lead(self, value: str, offset: int = 1) -> str:
        """Return the value ``offset`` rows after the current row."""
        return f"lead({value}, {offset}) {self.over()}"

    def change(self, value: str, lag: int = 0) -> str:
        """Compute the relative change from the previous row, lagged by ``lag`` rows."""
        return change(self.lag(value, lag), self.lag(value, lag + 1))

    def forward_change(self, value: str, horizon: int = 1) -> str:
        """Compute the relative change from the current row to the one ``horizon`` rows ahead."""
        return change(self.lead(value, horizon), value)

    def changed(self, value: str) -> str:
        """Return 0 if the current and previous values are non-null and equal, else 1."""
        return f"if({value} = {self.lag(value)}, 0, 1)"

    def last_known(self, value: str) -> str:
        """Forward-fill with the nearest non-null value at or before the current row."""
        return f"last({value}, true) {self.over(CUMULATIVE_FRAME)}"

    def next_known(self, value: str) -> str:
        """Backward-fill with the nearest non-null value at or after the current row.

        Uses a descending sort because Spark evaluates a frame from the current row to the end of
        the partition in quadratic time.
        """
        return f"last({value}, true) {self.over(CUMULATIVE_FRAME, backward=True)}"

    def filled(self, value: str) -> str:
        """Forward-fill nulls and backward-fill any leading nulls, using a single sort."""
        return (
            f"coalesce({self.last_known(value)}, {self.whole(f'first({value}, true)')})"
        )

    def rolling_mean(self, value: str, size: int, lag: int = 0) -> str:
        """Average ``size`` rows ending ``lag`` rows earlier; null if any value is missing."""
        if size > _SHORT_WINDOW:
            return self._over_full_frame("avg", value, size, lag)
        return mean_of(self._trailing(value, size, lag))

    def rolling_std(self, value: str, size: int, lag: int = 0) -> str:
        """Compute the sample standard deviation over the same window as :meth:`rolling_mean`."""
        if size > _SHORT_WINDOW or size == 1:
            return self._over_full_frame("stddev_samp", value, size, lag)
        return std_of(self._trailing(value, size, lag))

    def _trailing(self, value: str, size: int, lag: int) -> list[str]:
        return [self.lag(value, offset) for offset in reversed(range(lag, lag + size))]

    def _over_full_frame(self, function: str, value: str, size: int, lag: int) -> str:
        over = self.over(f"ROWS BETWEEN {lag + size - 1} PRECEDING AND {lag} PRECEDING")
        return f"if(count({value}) {over} = {size}, {function}({value}) {over}, NULL)"
