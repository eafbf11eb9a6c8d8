"""Tests for jobs on small tables with hand-computed results. All values are synthetic."""

import csv
import math
from datetime import date, datetime
from statistics import correlation, stdev

import pytest
from nextclose.plans import (
    feature_analysis,
    forecast_log,
    macro,
    quality,
    saved_models,
    ticks,
)
from tests.markets import ABSENT, DAYS, EVENING, market
from tests.support import close, collect_tuples


def assert_rows(df, expected):
    actual = collect_tuples(df, *df.columns[:3])
    assert close(actual, expected), actual


def make_panel_market(data_dir, *csv_texts):
    return market(
        data_dir,
        panel_files=[(n, "f.csv", text, EVENING) for n, text in enumerate(csv_texts)],
    )


def test_gaps_are_counted_only_in_assigned_slots(spark, tmp_path):
    closes = {ticker: [1] * 6 for ticker in "ABC"} | {
        "G": [ABSENT, 2, None, ABSENT, 0, 1]
    }
    catalog = [("FULL", None, list("ABC")), ("GAPS", None, ["A", "G", "g"])]
    levels = dict.fromkeys(["FULL", "GAPS"], [1] * 6)
    data_dir = market(tmp_path, closes, levels, index_catalog=catalog)
    assert_rows(
        quality.trading_gaps(spark, data_dir), [("G", DAYS[2], DAYS[3], 2, 2, 0)]
    )
    assert_rows(
        quality.close_gap_profile(spark, data_dir),
        [("FULL", 5, 3, 0, 0), ("GAPS", 5, 2, 3, 3)],
    )
    assert_rows(
        quality.panel_shape_and_gaps(spark, data_dir),
        [
            ("FULL", 6, DAYS[0], DAYS[5], 3, 16, 0, 0),
            ("GAPS", 6, DAYS[0], DAYS[5], 2, 11, 11, 3),
        ],
    )
    assert_rows(
        quality.constituent_coverage(spark, data_dir).where("index_code = 'GAPS'"),
        [
            ("GAPS", 1, "A", 5, 5, 0, 0, False),
            ("GAPS", 2, "G", 5, 2, 1, 2, False),
            ("GAPS", 3, "g", 5, 0, 0, 0, True),
        ],
    )


def test_macro_observations_between_sessions_are_reported_as_lost(spark, tmp_path):
    levels = {"X": [1, ABSENT, ABSENT, 1, 1, 1, 1]}
    observations = [("CPI", DAYS[i], 1.0) for i in (0, 1, 2, 5, 9)]
    assert_rows(
        quality.lost_macro_observations(
            spark, market(tmp_path, {"A": [1] * 7}, levels, observations)
        ),
        [("X", DAYS[1], DAYS[3], 0), ("X", DAYS[2], DAYS[3], 2)],
    )


# The five feature rows correspond to DAYS[2] through DAYS[6].
CLOSES = {"A": [1, 2, 2, 1, 1, 3, 3, 6]}
LEVELS = {"X": [1, 1, 1, 2, 2, 1, 2, 1]}
LAGGED_RETURNS = [1, 0, -0.5, 0, 2]
TARGETS = [1, 0, -0.5, 1, -0.5]


def test_feature_drift_and_target_correlation(spark, tmp_path):
    data_dir = market(tmp_path, CLOSES, LEVELS)
    feature_filter = "feature = 'cpi_lag1' OR feature LIKE 's%'"
    assert_rows(
        feature_analysis.feature_drift(spark, data_dir).where(feature_filter),
        [
            ("X", "cpi_lag1", 1, 1, 1, 1, 0),
            ("X", "s01_return_lag1", 0.125, -0.5, 1, 2, 1),
        ],
    )
    assert_rows(
        feature_analysis.feature_target_correlation(spark, data_dir).where(
            feature_filter
        ),
        [
            ("X", "cpi_lag1", 5, None),
            ("X", "s01_return_lag1", 5, correlation(LAGGED_RETURNS, TARGETS)),
        ],
    )


def test_saved_model_importances_loss_curves_and_contributions(spark, tmp_path):
    return_col = "s01_return_lag1"
    flag_col = "gdp_updated"
    nodes = [
        (1, 0, 1, return_col, 0.5, 2.0, None),
        (1, 0, 2, flag_col, 0.5, 1.0, None),
        (1, 0, 3, return_col, 1.5, 4.0, None),
        (1, 0, 4, None, None, None, 1.0),
        (1, 0, 7, None, None, None, 7.0),
        (1, 200, 1, None, None, None, -0.5),
    ]
    models = [(1, "X", "return", DAYS[4], 0.5, [return_col, flag_col, "cpi_lag1"])]
    data_dir = market(tmp_path, CLOSES, LEVELS, saved_models=models, tree_nodes=nodes)
    assert_rows(
        saved_models.gain_importances(spark, data_dir),
        [(1, "cpi_lag1", 0, 0), (1, flag_col, 1, 0.25), (1, return_col, 2, 0.75)],
    )
    # The first tree yields 0 (node 6 is missing), 1, 1, 1 and 7; the last two sessions are scored.
    assert_rows(
        saved_models.saved_model_loss_curves(spark, data_dir),
        [
            (1, 0, "return", 2, math.sqrt((0.5**2 + 8**2) / 2)),
            (1, 200, "return", 2, math.sqrt(7.5**2 / 2)),
        ],
    )
    # Node means in the first tree: 2 at the root, 1 at node 2 and 3.5 at node 3.
    assert_rows(
        saved_models.forecast_contributions(spark, data_dir).drop(
            "index_code", "model_kind"
        ),
        [
            (1, DAYS[5], flag_col, 2, 0),
            (1, DAYS[5], return_col, 2, -1),
            (1, DAYS[6], return_col, 2, 5),
        ],
    )


def test_macro_screen_correlates_changes_with_next_month_returns(spark, tmp_path):
    months = [date(2024, month, 1) for month in range(1, 8)]
    levels = [
        (n, "X", months[n + 2], close, EVENING) for n, close in enumerate([1, 2, 3, 3])
    ]
    observations = [("S", *pair) for pair in zip(months, [0, 1, 3, 7, 9])]
    observations += [("T", *pair) for pair in zip(months, [1, None, 2])]
    assert_rows(
        macro.macro_return_screen(
            spark, market(tmp_path, figures=observations, index_levels=levels)
        ),
        [("S", 3, correlation([1, 2, 4], [1, 0.5, 0])), ("T", 1, None)],
    )


def test_forecast_log_best_run_confidence_and_backtest(spark, tmp_path):
    runs = {1: [0.9, 0.6, 0.5, 0.8], 2: [0.7, 0.7, 0.1], 3: [0.1]}
    forecasts = [
        (run, "X", day, None, p, EVENING)
        for run in runs
        for day, p in zip(DAYS, runs[run])
    ]
    log_rows = [
        (forecast_id, *forecast) for forecast_id, forecast in enumerate(forecasts)
    ]
    data_dir = market(tmp_path, levels={"X": [4, 2, 3, 6, 12]}, forecast_log=log_rows)
    assert_rows(forecast_log.best_run_by_f1(spark, data_dir), [("X", 1, 2 / 3, 4, 3)])
    assert_rows(
        forecast_log.confidence_by_outcome(spark, data_dir).where("run_id = 1"),
        [(1, False, 2, 0.5, 0.7, 0.7, 0.9, 0.7), (1, True, 2, 0.6, 0.7, 0.7, 0.8, 0.7)],
    )
    assert_rows(
        forecast_log.direction_backtest(spark, data_dir).where("run_id = 1"),
        [
            (1, "X", DAYS[0], 1, -0.5, 0.5, 0.5, 0.5, 1),
            (1, "X", DAYS[1], 1, 0.5, 0.75, 0.75, 0.25, 1),
            (1, "X", DAYS[2], 0, 0, 0.75, 1.5, 0.25, 2),
            (1, "X", DAYS[3], 1, 1, 1.5, 3, 0, 3),
        ],
    )


def test_ticks_aggregate_to_daily_bars_and_join_prior_close(spark, tmp_path):
    noon = datetime(2024, 5, 3, 12)
    trades = [(2, 3.0, 5), (1, 4.0, None), (2, 3.0, 5), (3, 0.0, 9)]
    rows = [
        (tick_id, "A", noon, price, volume, EVENING)
        for tick_id, price, volume in trades
    ]
    data_dir = market(tmp_path, {"A": [2, None, 9]}, price_ticks=rows)
    assert_rows(
        ticks.ticks_to_daily_bars(spark, data_dir), [("A", DAYS[2], 4, 4, 3, 3, 5, 2)]
    )
    assert_rows(
        ticks.tick_prior_close(spark, data_dir).drop("ticker", "tick_time"),
        [(1, 4, DAYS[0], 2, 1), (2, 3, DAYS[0], 2, 0.5), (3, 0, DAYS[0], 2, -1)],
    )
