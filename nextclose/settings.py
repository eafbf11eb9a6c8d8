"""Forecasting study configuration and model hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from nextclose.functions.scalars import to_fraction


@dataclass(frozen=True)
class Study:
    """Date range, inputs and feature configuration shared by the index datasets.

    Attributes:
        start: Start date (inclusive) for prices and macro observations.
        end: End date, exclusive for prices and inclusive for macro observations.
        slots: Number of listed constituents to use per index, at most 64.
        macro_series: Headline series. Each becomes a column with its name in lowercase.
        averaged_series: Headline series that also get a rolling mean.
        volatile_series: Headline series that also get a rolling standard deviation.
        flagged_series: Headline series that also get a flag for sessions on which they change.
        window: Window size, in rows, of every rolling statistic.
        train_fraction: Fraction of rows, oldest first, used for training.
    """

    start: date = date(2015, 8, 1)
    end: date = date(2024, 12, 31)
    slots: int = 20
    macro_series: tuple[str, ...] = (
        "FedFunds",
        "CPI",
        "Unemployment",
        "GDP",
        "TenYear",
        "M2",
    )
    averaged_series: tuple[str, ...] = ("FedFunds", "Unemployment")
    volatile_series: tuple[str, ...] = ("CPI",)
    flagged_series: tuple[str, ...] = ("GDP",)
    window: int = 3
    train_fraction: float = 0.8

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError("start must lie before end")
        if not 1 <= self.slots <= 64:
            raise ValueError("slots must be from 1 to 64")
        if self.window < 2 or not self.macro_series:
            raise ValueError(
                "a study needs a macro series and a window of two rows or more"
            )
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie strictly between 0 and 1")
        feature_series = {
            *self.averaged_series,
            *self.volatile_series,
            *self.flagged_series,
        }
        if unknown := feature_series - set(self.macro_series):
            raise ValueError(f"not among macro_series: {sorted(unknown)}")

    @property
    def macro_columns(self) -> list[str]:
        """Column names of the headline series."""
        return [name.lower() for name in self.macro_series]

    def train_rows(self, row_count: int) -> int:
        """Return the number of training rows in a series of ``row_count`` rows."""
        return int(row_count * to_fraction(self.train_fraction))

    def slot_columns(self, field: str) -> list[str]:
        """Return a field's column name for every slot, such as ``s01_close`` to ``s20_close``."""
        return [f"s{slot:02d}_{field}" for slot in range(1, self.slots + 1)]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters of a gradient-boosted tree ensemble.

    Attributes:
        rounds: Number of trees. Pooled models stop early once their validation loss plateaus.
        learning_rate: Shrinkage applied to each tree.
        max_depth: Maximum tree depth, counted in splits from root to leaf.
        row_fraction: Fraction of training rows sampled for each tree.
        feature_fraction: Fraction of features sampled for each tree.
        l1: L1 penalty on leaf values. Pooled models have no leaf penalties.
        l2: L2 penalty on leaf values.
        min_leaf_size: Minimum rows per leaf. Per-index direction models weight rows by p(1 - p).
        max_bins: Maximum number of quantile bins per feature. Splits occur only at bin edges.
        seed: Random seed for row and feature sampling.
    """

    rounds: int = 1000
    learning_rate: float = 0.01
    max_depth: int = 3
    row_fraction: float = 0.8
    feature_fraction: float = 0.8
    l1: float = 0.1
    l2: float = 1.0
    min_leaf_size: int = 1
    max_bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.rounds, self.max_depth, self.min_leaf_size) < 1
            or self.max_bins < 2
        ):
            raise ValueError(
                "boosting needs a tree, a level, a row per leaf and two bins at least"
            )
        fractions = (self.learning_rate, self.row_fraction, self.feature_fraction)
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError(
                "learning_rate, row_fraction and feature_fraction must be in (0, 1]"
            )
        if self.l1 < 0 or self.l2 < 0:
            raise ValueError("leaf penalties cannot be negative")
