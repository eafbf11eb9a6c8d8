"""Data quality reports on missing values, invalid records and gaps that filling would mask."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from nextclose.functions.scalars import array_of, literal
from nextclose.functions.series import Series
from nextclose.jobs import Output, job
from nextclose.operators.bars import BAR_RULES, validate_bars, constituent_bars
from nextclose.operators.calendar import (
    build_calendar,
    explode_date_range,
    with_adjacent_dates,
)
from nextclose.operators.columns import derive, project, select_matching, summarize
from nextclose.operators.features import SESSION_KEY
from nextclose.operators.profile import null_counts, value_range
from nextclose.plans.datasets import IndexData
from nextclose.session import run_concurrently
from nextclose.settings import Study
from nextclose.sources.tables import (
    BAR_VALUES,
    INDEX_LEVELS,
    INDEX_SERIES,
    MACRO_OBSERVATIONS,
    PRICE_TICKS,
    STOCK_BARS,
    STOCK_SERIES,
    scan_bars,
)


@job
def input_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and incomplete rows in the raw price and macro feeds."""
    profiles = (
        null_counts(feed.read(spark, data_dir)).selectExpr(
            f"'{feed.name}' AS table_name", "*"
        )
        for feed in (STOCK_BARS, INDEX_LEVELS, MACRO_OBSERVATIONS, PRICE_TICKS)
    )
    return reduce(DataFrame.union, profiles)


@job
def bar_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct raw bars to a valid or a quarantine table and return the quarantined rows."""
    output = Output(spark, output_dir)
    validated = validate_bars(STOCK_BARS.read(spark, data_dir))
    valid_bars = validated.where("reason IS NULL").drop("reason").distinct()

    def write_quarantine() -> DataFrame:
        invalid_bars = output.table(
            "quarantined_bars", validated.where("reason IS NOT NULL").distinct()
        )
        count_exprs = {reason: f"count_if(reason = '{reason}')" for reason in BAR_RULES}
        output.report(
            "quarantined_bars",
            summarize(invalid_bars, [], **count_exprs).first().asDict(),
        )
        return invalid_bars

    quarantined, _ = run_concurrently(
        spark, write_quarantine, lambda: output.table("valid_bars", valid_bars)
    )
    return project(quarantined, "bar_id", "ticker", "trade_date", "reason")


@job
def target_range(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report each index's target return range and its counts of up, flat and down sessions."""
    target = IndexData(spark, data_dir, study).index_target()
    return value_range(target, "target_return", ["index_code"]).toDF(
        "index_code",
        "label_count",
        "min_return",
        "max_return",
        "up_days",
        "flat_days",
        "down_days",
    )


@job
def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of missing sessions between a ticker's closes, which filling would mask."""
    calendar = with_adjacent_dates(
        build_calendar(STOCK_BARS.read(spark, data_dir), "trade_date")
    )
    closes = scan_bars(spark, data_dir).where("close_price IS NOT NULL")
    gaps = project(
        closes.join(broadcast(calendar), expr("trade_date = calendar_date")),
        "ticker",
        gap_start=STOCK_SERIES.lag("next_date"),
        gap_end="previous_date",
        missing_sessions=f"bigint(position - {STOCK_SERIES.lag('position')} - 1)",
        close_before=STOCK_SERIES.lag("close_price"),
        close_after="close_price",
    )
    return gaps.where("missing_sessions > 0")


@job
def panel_shape_and_gaps(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report the shape, missing cells and incomplete rows of each index's unfilled price panel.

    Slots whose ticker has no bars are excluded. The wide panel itself is never built.
    """
    data = IndexData(spark, data_dir, study)
    non_null_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in BAR_VALUES)
    bars = project(data.bars(), "ticker", "trade_date", present=non_null_count_expr)
    per_date = summarize(
        constituent_bars(bars, data.listings()).repartition("index_code"),
        ["index_code", "trade_date"],
        present="sum(present)",
        slot_bits="bit_or(shiftleft(1L, slot - 1))",
    )
    used_slots_expr = f"bit_count({INDEX_SERIES.whole('bit_or(slot_bits)')})"
    cell_count_expr = f"{len(BAR_VALUES)} * used_slots"
    return summarize(
        derive(per_date, used_slots=used_slots_expr),
        ["index_code"],
        row_count="count(1)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        used_slots="max(used_slots)",
        column_count=f"1 + max({cell_count_expr})",
        missing_cells=f"sum({cell_count_expr} - present)",
        incomplete_rows=f"count_if(present < {cell_count_expr})",
    )


@job
def close_gap_profile(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the missing close prices in each index's model inputs before filling.

    Only slots with a close on at least one labelled session are counted, since the others are
    never passed to a model. ``column_count`` is the number of counted slots.
    """
    labelled = IndexData(spark, data_dir, study).panel_with_target(["close"])
    closes = select_matching(
        labelled, suffixes=["_close"], exclude=["index_close"], kept=SESSION_KEY
    )
    close_cols = closes.columns[len(SESSION_KEY) :]
    session_counts = project(
        closes,
        "index_code",
        present=" + ".join(f"int({name} IS NOT NULL)" for name in close_cols),
        used=" + ".join(
            f"int({INDEX_SERIES.whole(f'count({name})')} > 0)" for name in close_cols
        ),
    )
    return summarize(
        session_counts,
        ["index_code"],
        row_count="count(1)",
        column_count="max(used)",
        null_cells="sum(used - present)",
        incomplete_rows="count_if(present < used)",
    )


@job
def constituent_coverage(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count observed and filled close prices per index and constituent ticker."""
    data = IndexData(spark, data_dir, study)
    sessions = derive(data.panel_with_target(["close"]), place=INDEX_SERIES.position())
    close_cols = study.slot_columns("close")
    per_index = summarize(
        sessions,
        ["index_code"],
        sessions="count(1)",
        observed=array_of(f"count({name})" for name in close_cols),
        leading=array_of(
            f"min(place) FILTER (WHERE {name} IS NOT NULL)" for name in close_cols
        ),
    )
    per_slot = project(
        data.listings().join(per_index, "index_code", "left"),
        "index_code",
        "slot",
        "ticker",
        sessions="coalesce(sessions, 0L)",
        observed="coalesce(observed[slot - 1], 0L)",
        backward_filled="coalesce(leading[slot - 1], 0L)",
    )
    return derive(
        per_slot,
        forward_filled="if(observed = 0, 0L, sessions - observed - backward_filled)",
        is_skipped="observed = 0",
    )


@job
def lost_macro_observations(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find macro observation dates that an index misses because they are non-trading days.

    ``affected_sessions`` counts the sessions that use stale values as a result.
    """
    data = IndexData(spark, data_dir, study)
    date_grid = build_calendar(data.macro_figures(), "obs_date")
    date_range_expr = (
        f"sequence(calendar_date, coalesce(next_date - 1, {literal(study.end)}))"
    )
    obs_date_lookup = with_adjacent_dates(date_grid).selectExpr(
        "calendar_date AS due", f"explode({date_range_expr}) AS trade_date"
    )
    sessions = derive(
        data.panel_with_target(["close"]).join(
            broadcast(obs_date_lookup), "trade_date", "left"
        ),
        previous_session=INDEX_SERIES.lag("trade_date"),
        sessions_due=Series(("index_code", "due"), ("trade_date",)).whole("count(1)"),
    ).where("trade_date > previous_session + 1")
    return project(
        explode_date_range(sessions, date_grid, "previous_session + 1", "trade_date"),
        "index_code",
        obs_date="calendar_date",
        next_trade_date="trade_date",
        affected_sessions="if(calendar_date = due, sessions_due, 0L)",
    )
