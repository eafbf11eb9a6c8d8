"""Jobs that maintain stored tables with an initial load followed by incremental merges."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import literal, quote_all
from nextclose.jobs import Output, job
from nextclose.operators.bars import instrument_returns
from nextclose.operators.columns import derive, null_non_finite, project, summarize
from nextclose.operators.macro import daily_releases, vintages
from nextclose.sources.stored_series import (
    PREVIOUS_FACT_SCOPE,
    SeriesView,
    StoredSeries,
)
from nextclose.sources.stored_tables import (
    KeyedTable,
    Partitioning,
    MaterializedView,
    View,
)
from nextclose.sources.tables import (
    BAR_VALUES,
    MACRO_OBSERVATIONS,
    STOCK_BARS,
    STOCK_SERIES,
)

BAR_PARTITIONS = Partitioning(("ticker",), "trade_date")
MACRO_HISTORY = View(
    resolve=daily_releases,
    compute=vintages,
    group=MACRO_OBSERVATIONS.key,
    key=(*MACRO_OBSERVATIONS.key, "version_no"),
    partitioning=Partitioning(("series",), "obs_date", period="yyyy"),
)
STOCK_RETURNS = SeriesView(
    STOCK_SERIES,
    resolve=STOCK_BARS.current,
    compute=instrument_returns,
    reach=PREVIOUS_FACT_SCOPE,
    usable="close_price > 0",
    differs="abs(new.stock_return - old.stock_return) > 1e-12D",
)


def merge_bars(store: KeyedTable, updates: DataFrame) -> None:
    """Upsert a batch into the table of current bars. Idempotent and independent of batch order."""

    def keep_latest(bars: DataFrame) -> DataFrame:
        merged = summarize(
            bars,
            STOCK_BARS.key,
            bar=f"max(struct({quote_all([*STOCK_BARS.arrival, *BAR_VALUES])}))",
            first_fetched_at="min(first_fetched_at)",
        )
        latest_cols = (f"bar.{name}" for name in ("bar_id", *BAR_VALUES, "fetched_at"))
        return merged.selectExpr(*STOCK_BARS.key, *latest_cols, "first_fetched_at")

    store.merge(
        derive(null_non_finite(updates), first_fetched_at="fetched_at"), keep_latest
    )


@job
def bar_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Upsert new, late-arriving, corrected and replayed records into a table of current daily bars.

    The initial load contains the bars fetched before ``cutoff``. It is followed by the next
    month's batch, a batch of all later records, and a replay of that month's batch.
    """
    path = Output(spark, output_dir).path("bar_store")
    store = KeyedTable(spark, path, STOCK_BARS.key, BAR_PARTITIONS)
    raw_bars = STOCK_BARS.read(spark, data_dir)
    start = literal(cutoff)
    end = f"{literal(cutoff)} + INTERVAL 1 MONTH"
    next_month_filter = f"fetched_at >= {start} AND fetched_at < {end}"
    for batch_filter in (
        f"fetched_at < {start}",
        next_month_filter,
        f"fetched_at >= {end}",
        next_month_filter,
    ):
        merge_bars(store, raw_bars.where(batch_filter))
    return store.read()


@job
def macro_vintage_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Maintain an SCD Type 2 history of macro values and their validity periods.

    The initial load contains the releases before ``cutoff``. The rest are then merged in, which
    closes superseded versions and inserts new ones.
    """
    history = MaterializedView(
        spark, Output(spark, output_dir).path("macro_history"), MACRO_HISTORY
    )
    releases = MACRO_OBSERVATIONS.read(spark, data_dir)
    history.absorb(releases.where(f"released_on < {literal(cutoff)}"))
    history.absorb(releases.where(f"released_on >= {literal(cutoff)}"))
    return history.read()


@job
def stock_returns_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Refresh stored daily returns with the bars fetched since ``cutoff`` and return the changes.

    The first run initializes the table with the returns as of ``cutoff``. A late-arriving or
    corrected bar also changes the next bar's return. The refresh is idempotent.
    """
    output = Output(spark, output_dir)
    returns_view = StoredSeries(spark, output.path("stock_returns"), STOCK_RETURNS)
    raw_bars = STOCK_BARS.read(spark, data_dir)
    raw_closes = project(raw_bars, *STOCK_BARS.key, *STOCK_BARS.arrival, "close_price")
    if not returns_view.exists():
        returns_view.absorb(raw_closes.where(f"fetched_at < {literal(cutoff)}"))

    updates = raw_closes.where(f"fetched_at >= {literal(cutoff)}")
    changes = returns_view.absorb(
        updates, publish=partial(output.table, "stock_return_changes")
    )
    return project(
        changes,
        *STOCK_BARS.key,
        "change_kind",
        old_return="old.stock_return",
        new_return="new.stock_return",
    )
