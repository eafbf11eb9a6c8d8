"""Input table schemas, and readers that deduplicate redelivered records.

A data directory stores each table as ``<name>.parquet``, either one file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import literal
from nextclose.functions.series import Series
from nextclose.operators.columns import null_non_finite, project
from nextclose.operators.deliveries import latest
from nextclose.sources.storage import join_path


@dataclass(frozen=True)
class Table:
    """An input table and its schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


@dataclass(frozen=True)
class Feed(Table):
    """An append-only input table in which duplicates and corrections arrive as new rows.

    Attributes:
        key: The business key columns.
        arrival: The columns that order the records for a key. The latest record wins.
    """

    key: tuple[str, ...]
    arrival: tuple[str, ...]

    def current(self, df: DataFrame) -> DataFrame:
        """Return the latest record per key, even if null-valued, with NaN and infinities as null."""
        return null_non_finite(latest(df, self.key, self.arrival))


STOCK_BARS = Feed(
    "stock_bars",
    """bar_id BIGINT, ticker STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE,
       low_price DOUBLE, close_price DOUBLE, volume BIGINT, fetched_at TIMESTAMP_NTZ""",
    key=("ticker", "trade_date"),
    arrival=("fetched_at", "bar_id"),
)
PRICE_TICKS = Feed(
    "price_ticks",
    """tick_id BIGINT, ticker STRING, tick_time TIMESTAMP_NTZ, price DOUBLE, volume BIGINT,
       received_at TIMESTAMP_NTZ""",
    key=("tick_id",),
    arrival=("received_at", "tick_id"),
)
INDEX_LEVELS = Feed(
    "index_levels",
    """level_id BIGINT, index_code STRING, trade_date DATE, close_price DOUBLE,
       fetched_at TIMESTAMP_NTZ""",
    key=("index_code", "trade_date"),
    arrival=("fetched_at", "level_id"),
)
MACRO_OBSERVATIONS = Feed(
    "macro_observations",
    "obs_id BIGINT, series STRING, obs_date DATE, obs_value DOUBLE, released_on DATE",
    key=("series", "obs_date"),
    arrival=("released_on", "obs_id"),
)
FORECAST_LOG = Feed(
    "forecast_log",
    """forecast_id BIGINT, run_id BIGINT, index_code STRING, trade_date DATE,
       predicted_return DOUBLE, up_probability DOUBLE, logged_at TIMESTAMP_NTZ""",
    key=("run_id", "index_code", "trade_date"),
    arrival=("logged_at", "forecast_id"),
)
INDEX_CATALOG = Table(
    "index_catalog", "index_code STRING, index_name STRING, tickers ARRAY<STRING>"
)
PANEL_FILES = Table(
    "panel_files",
    "file_id BIGINT, file_name STRING, csv_text STRING, fetched_at TIMESTAMP_NTZ",
)
SAVED_MODELS = Table(
    "saved_models",
    """model_id BIGINT, index_code STRING, model_kind STRING, trained_through DATE,
       base_score DOUBLE, features ARRAY<STRING>""",
)
TREE_NODES = Table(
    "tree_nodes",
    """model_id BIGINT, tree_no INT, node_no INT, feature STRING, threshold DOUBLE, gain DOUBLE,
       leaf_value DOUBLE""",
)
FEEDS = (STOCK_BARS, PRICE_TICKS, INDEX_LEVELS, MACRO_OBSERVATIONS, FORECAST_LOG)
TABLES = (*FEEDS, INDEX_CATALOG, PANEL_FILES, SAVED_MODELS, TREE_NODES)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICE_COLUMNS, "volume")

# After deduplication, the first three have one row per date. Ticks per date are unbounded.
STOCK_SERIES = Series(("ticker",), ("trade_date",))
INDEX_SERIES = Series(("index_code",), ("trade_date",))
MACRO_SERIES = Series(("series",), ("obs_date",))
TICK_SERIES = Series(("ticker",), ("tick_time", "tick_id"))


def filter_series(
    df: DataFrame,
    series: Series,
    names: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter to the named series and the range ``[start, end)``. None disables that filter."""
    name_column = series.by[0]
    time_column = series.order[0]
    conditions = []
    if names is not None:
        conditions.append(
            f"{name_column} IN ({', '.join(map(literal, names))})" if names else "false"
        )
    if start is not None:
        conditions.append(f"{time_column} >= {literal(start)}")
    if end is not None:
        conditions.append(f"{time_column} < {literal(end)}")
    return df.where(" AND ".join(conditions)) if conditions else df


def scan_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the latest daily bar per ticker and date. ``end`` is exclusive."""
    bars_df = filter_series(
        STOCK_BARS.read(spark, data_dir), STOCK_SERIES, tickers, start, end
    )
    return STOCK_BARS.current(bars_df)


def scan_index(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the latest close per index and date. ``end`` is exclusive."""
    levels_df = filter_series(
        INDEX_LEVELS.read(spark, data_dir), INDEX_SERIES, codes, start, end
    )
    return INDEX_LEVELS.current(levels_df)


def scan_macro(
    spark: SparkSession,
    data_dir: str,
    series: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the latest release per macro series and period. ``end`` is inclusive."""
    releases_df = MACRO_OBSERVATIONS.read(spark, data_dir)
    exclusive_end = None if end is None else end + timedelta(days=1)
    return MACRO_OBSERVATIONS.current(
        filter_series(releases_df, MACRO_SERIES, series, start, exclusive_end)
    )


def scan_ticks(spark: SparkSession, data_dir: str, *value_columns: str) -> DataFrame:
    """Read each tick's id, ticker, time and ``value_columns``. Duplicates are not removed."""
    ticks_df = project(
        PRICE_TICKS.read(spark, data_dir),
        "tick_id",
        "ticker",
        "tick_time",
        *value_columns,
    )
    return null_non_finite(ticks_df)
