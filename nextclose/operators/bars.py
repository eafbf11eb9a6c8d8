"""OHLCV price bars: tick aggregation, validation and pivoting to wide format."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from nextclose.functions.scalars import any_null, finite, is_finite
from nextclose.operators.columns import derive, project, summarize
from nextclose.operators.joins import fan_out_join, pivot_wide
from nextclose.operators.windows import pct_change
from nextclose.session import task_count
from nextclose.sources.storage import materialize
from nextclose.sources.tables import PRICE_COLUMNS, STOCK_SERIES, filter_series

# Maps each wide-table field to its source bar column.
FIELDS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}

# Validation rules keyed by rejection reason. The first matching rule takes precedence.
BAR_RULES = {
    "missing_value": any_null([*map(finite, PRICE_COLUMNS), "volume"]),
    "price_not_positive": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "negative_volume": "volume < 0",
    "bad_range": """least(open_price, close_price) < low_price
                    OR greatest(open_price, close_price) > high_price""",
}

# Approximate maximum number of indexes that share one copy of a ticker's bars, and thus one task.
_INDEX_GROUP_SIZE = 64


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add ``reason``: the first of :data:`BAR_RULES` that a bar violates, or null if valid."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in BAR_RULES.items()
    )
    return derive(bars, reason=f"CASE {cases} END")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep only ticks with a finite, positive price."""
    return ticks.where(f"price > 0 AND {is_finite('price')}")


def aggregate_ticks(ticks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate deduplicated ticks into one bar per group, breaking time ties by ``tick_id``."""
    return summarize(
        ticks,
        by,
        open_price="min_by(price, struct(tick_time, tick_id))",
        high_price="max(price)",
        low_price="min(price)",
        close_price="max_by(price, struct(tick_time, tick_id))",
        volume="coalesce(sum(volume), 0)",
        tick_count="count(1)",
    )


def instrument_returns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's ``stock_return`` from consecutive positive closes of current bars."""
    closes = project(bars, "ticker", "trade_date", "close_price").where(
        "close_price > 0"
    )
    returns = pct_change(closes, STOCK_SERIES, {"close_price": "stock_return"})
    return returns.where("stock_return IS NOT NULL").drop("close_price")


def pivot_bars(
    bars: DataFrame, tickers: Sequence[str], fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Pivot to ``<ticker>_<field>`` columns, one row per date on which any ticker has a bar."""
    pivot_cols = {
        f"{ticker}_{field}": (ticker, FIELDS[field])
        for ticker in tickers
        for field in fields
    }
    return pivot_wide(
        filter_series(bars, STOCK_SERIES, tickers), ["trade_date"], "ticker", pivot_cols
    )


def constituents(catalog: DataFrame, slots: int) -> DataFrame:
    """Explode each index's ticker list into one row per entry, keeping slots 1 to ``slots``."""
    entries = catalog.selectExpr("index_code", "posexplode(tickers) AS (place, ticker)")
    return project(entries, "index_code", slot="place + 1", ticker="ticker").where(
        f"slot <= {slots}"
    )


def constituent_bars(
    bars: DataFrame, memberships: DataFrame, sessions: DataFrame | None = None
) -> DataFrame:
    """Join current bars to :func:`constituents` on ticker, giving a row per bar, index and slot.

    An index has at most one row per slot and date, so a shuffle by index has no hot key. If
    ``sessions`` (a table of indexes and dates) is provided, bars before an index's first session or
    after its last are dropped.
    """
    if sessions is None:
        return fan_out_join(bars, memberships, "ticker", spread_by="trade_date")
    date_ranges = summarize(
        sessions, ["index_code"], born="min(trade_date)", ended="max(trade_date)"
    )
    joined = constituent_bars(bars, memberships.join(date_ranges, "index_code", "left"))
    return joined.where("trade_date BETWEEN born AND ended").drop("born", "ended")


def group_overlapping_indexes(memberships: DataFrame, group_size: int) -> DataFrame:
    """Assign each ``index_code`` to a group (``family``) of indexes with overlapping constituents.

    Indexes are grouped by their anchor ticker, the constituent that appears in the most indexes,
    then hash-bucketed into groups of roughly ``group_size`` or fewer.
    """
    ticker_counts = summarize(memberships, ["ticker"], reach="count(1)")
    anchors = summarize(
        memberships.join(ticker_counts, "ticker"),
        ["index_code"],
        anchor="max(struct(reach, ticker)).ticker",
    )
    bucket_counts = summarize(
        anchors, ["anchor"], lots=f"ceil(count(1) / {group_size})"
    )
    group_id = "xxhash64(anchor, pmod(xxhash64(index_code), lots))"
    return project(anchors.join(bucket_counts, "anchor"), "index_code", family=group_id)


def bars_by_index_group(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return :func:`constituent_bars` partitioned by index group (``family``).

    All rows of an index are in the same partition. Each bar is shuffled once per group, and only
    then replicated for each index that contains its ticker.
    """
    spark = bars.sparkSession
    memberships = materialize(memberships, "listings")
    num_indexes = memberships.select("index_code").distinct().count()
    indexes_per_core = math.ceil(num_indexes / spark.sparkContext.defaultParallelism)
    index_groups = group_overlapping_indexes(
        memberships, min(max(indexes_per_core, 1), _INDEX_GROUP_SIZE)
    )
    group_tickers = summarize(
        memberships.join(index_groups, "index_code"),
        ["family", "ticker"],
        places="collect_list(struct(index_code, slot))",
    )
    group_bars = constituent_bars(bars, materialize(group_tickers, "family_listings"))
    partitioned = group_bars.repartition(task_count(spark, 4), "family")
    return partitioned.selectExpr("*", "inline(places)").drop("places")
