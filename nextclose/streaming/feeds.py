"""Streaming jobs over the five feeds.

Each job processes all available data and stops. Rerun it with the same ``output_dir`` to resume
from its checkpoint. Late records are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions import aggregates
from nextclose.functions.scalars import month_start
from nextclose.jobs import Output, job
from nextclose.operators.bars import aggregate_ticks, filter_valid_ticks
from nextclose.operators.columns import (
    derive,
    with_direction_label,
    null_non_finite,
    project,
    summarize,
)
from nextclose.operators.deliveries import get_last_n_rows
from nextclose.operators.evaluation import actual_vs_predicted
from nextclose.operators.features import index_target
from nextclose.sources.storage import materialize
from nextclose.sources.stored_series import (
    LAST_TWO_FACTS_SCOPE,
    NEXT_FACT_SCOPE,
    SeriesView,
    StoredSeries,
)
from nextclose.sources.stored_tables import (
    Partitioning,
    MaterializedView,
    Transform,
    View,
)
from nextclose.sources.tables import (
    FORECAST_LOG,
    INDEX_LEVELS,
    INDEX_SERIES,
    MACRO_OBSERVATIONS,
    MACRO_SERIES,
    PRICE_TICKS,
    STOCK_BARS,
    TICK_SERIES,
    Feed,
    scan_index,
)
from nextclose.streaming.runner import run_available_now, read_feed_stream

_TICK_COLUMNS = ("tick_id", "ticker", "tick_time", "price")


def _stream_feed_to_view(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    output_dir: str | None,
    name: str,
    view: View | SeriesView,
    preprocess: Transform = lambda deliveries: deliveries,
) -> DataFrame:
    output = Output(spark, output_dir)
    stream_df = read_feed_stream(spark, feed, data_dir, output.path(name))
    view_class = StoredSeries if isinstance(view, SeriesView) else MaterializedView
    materialized_view = view_class(spark, output.path(name), view)
    return run_available_now(
        preprocess(stream_df), materialized_view, output.path(name, "checkpoint")
    )


def _deduplicate(deliveries: DataFrame) -> DataFrame:
    return deliveries.distinct()


@job
def stream_bar_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest close per ticker and date, and flag restated closes."""

    def select_closes(bars_df: DataFrame) -> DataFrame:
        columns = (*STOCK_BARS.key, *STOCK_BARS.arrival, "close_price", "volume")
        return null_non_finite(project(bars_df, *columns))

    def flag_restatements(deliveries: DataFrame) -> DataFrame:
        first_last_df = summarize(
            deliveries,
            STOCK_BARS.key,
            newest="max(struct(fetched_at, bar_id, close_price, volume))",
            oldest="min(struct(fetched_at, bar_id, close_price))",
            delivery_count="count(1)",
        )
        return project(
            first_last_df,
            *STOCK_BARS.key,
            bar_id="newest.bar_id",
            close_price="newest.close_price",
            volume="newest.volume",
            first_close="oldest.close_price",
            delivery_count="delivery_count",
            is_restated="NOT (newest.close_price <=> oldest.close_price)",
        )

    key = STOCK_BARS.key
    partitioning = Partitioning(("ticker",), "trade_date")
    view = View(
        _deduplicate,
        flag_restatements,
        key,
        key,
        partitioning,
        grows_only=True,
        keeps_facts=True,
    )
    return _stream_feed_to_view(
        spark, STOCK_BARS, data_dir, output_dir, "current_closes", view, select_closes
    )


@job
def stream_intraday_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, minutes: int = 5
) -> DataFrame:
    """Maintain price bars per ticker (five-minute by default), updating them for late ticks."""
    if minutes < 1 or 60 % minutes:
        raise ValueError("minutes must divide an hour")

    def with_bar_start(ticks_df: DataFrame) -> DataFrame:
        minute_sql = f"minute(tick_time) - minute(tick_time) % {minutes}"
        midnight_sql = "CAST(date(tick_time) AS TIMESTAMP_NTZ)"
        start_sql = (
            f"{midnight_sql} + make_dt_interval(0, hour(tick_time), {minute_sql})"
        )
        return project(
            filter_valid_ticks(ticks_df), *_TICK_COLUMNS, "volume", bar_start=start_sql
        )

    key = ("ticker", "bar_start")
    view = View(
        _deduplicate,
        lambda ticks_df: aggregate_ticks(ticks_df, key),
        group=key,
        key=key,
        partitioning=Partitioning(("ticker",), "bar_start", period="yyyy-MM-dd"),
        grows_only=True,
        keeps_facts=True,
    )
    name = f"intraday_bars_{minutes}min"
    return _stream_feed_to_view(
        spark, PRICE_TICKS, data_dir, output_dir, name, view, with_bar_start
    )


@job
def stream_ticker_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each ticker's latest price, returns and rolling stats from its last three ticks."""

    def compute_state(ticks_df: DataFrame) -> DataFrame:
        windowed_df = project(
            ticks_df,
            "ticker",
            last_time="tick_time",
            last_price="price",
            last_return=TICK_SERIES.change("price"),
            return_lag1=TICK_SERIES.change("price", lag=1),
            price_mean3=TICK_SERIES.rolling_mean("price", 3),
            price_std3=TICK_SERIES.rolling_std("price", 3),
            next_tick=TICK_SERIES.lead("tick_id"),
        )
        return windowed_df.where("next_tick IS NULL").drop("next_tick")

    def select_valid_prices(ticks_df: DataFrame) -> DataFrame:
        return project(filter_valid_ticks(ticks_df), *_TICK_COLUMNS)

    view = View(
        lambda ticks_df: get_last_n_rows(ticks_df, TICK_SERIES, 3),
        compute_state,
        group=TICK_SERIES.by,
        key=TICK_SERIES.by,
        partitioning=Partitioning(TICK_SERIES.by),
        grows_only=True,
    )
    return _stream_feed_to_view(
        spark,
        PRICE_TICKS,
        data_dir,
        output_dir,
        "ticker_state",
        view,
        select_valid_prices,
    )


@job
def stream_index_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label index sessions as the next close arrives; a late close also updates the prior label."""

    def compute_labels(levels_df: DataFrame) -> DataFrame:
        labelled_df = project(
            levels_df,
            *INDEX_LEVELS.key,
            index_close="close_price",
            next_date=INDEX_SERIES.lead("trade_date"),
            target_return=INDEX_SERIES.forward_change("close_price"),
        )
        return with_direction_label(labelled_df)

    view = SeriesView(
        INDEX_SERIES, INDEX_LEVELS.current, compute_labels, NEXT_FACT_SCOPE
    )
    return _stream_feed_to_view(
        spark, INDEX_LEVELS, data_dir, output_dir, "index_labels", view
    )


@job
def stream_macro_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each macro series' latest value and change, applying revisions and retractions."""

    def get_latest_observations(observations_df: DataFrame) -> DataFrame:
        windowed_df = project(
            observations_df,
            "series",
            "obs_date",
            "obs_value",
            previous_date=MACRO_SERIES.lag("obs_date"),
            previous_value=MACRO_SERIES.lag("obs_value"),
            pct_change=MACRO_SERIES.change("obs_value"),
            next_date=MACRO_SERIES.lead("obs_date"),
        )
        return windowed_df.where("next_date IS NULL").drop("next_date")

    view = SeriesView(
        MACRO_SERIES,
        MACRO_OBSERVATIONS.current,
        get_latest_observations,
        LAST_TWO_FACTS_SCOPE,
        usable="obs_value IS NOT NULL",
        period="year",
    )
    return _stream_feed_to_view(
        spark, MACRO_OBSERVATIONS, data_dir, output_dir, "macro_latest", view
    )


@job
def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly RMSE and accuracy per run, using the latest version of each forecast.

    Actuals come from a snapshot of the index closes taken when the job starts.
    """
    actuals_df = materialize(index_target(scan_index(spark, data_dir)), "outcomes")
    key = ("run_id", "month_start")
    session_count = actuals_df.count()

    def with_month(forecasts_df: DataFrame) -> DataFrame:
        return derive(forecasts_df, month_start=month_start("trade_date"))

    def compute_monthly_metrics(forecasts_df: DataFrame) -> DataFrame:
        return summarize(
            with_month(actual_vs_predicted(forecasts_df, actuals_df, session_count)),
            key,
            return_count="count(predicted_return)",
            rmse=aggregates.rmse("actual_return", "predicted_return"),
            direction_count="count(up_probability)",
            accuracy=aggregates.accuracy("direction", "predicted_direction"),
        )

    view = View(
        FORECAST_LOG.current,
        compute_monthly_metrics,
        group=key,
        key=key,
        partitioning=Partitioning(("run_id",), "month_start"),
        grows_only=True,
    )
    return _stream_feed_to_view(
        spark, FORECAST_LOG, data_dir, output_dir, "forecast_monitor", view, with_month
    )
