"""Evaluate logged forecasts against actual index returns, pooling indexes within each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.series import Series
from nextclose.jobs import Output, job
from nextclose.operators import evaluation
from nextclose.operators.backtest import backtest_predictions
from nextclose.operators.columns import project, summarize
from nextclose.operators.features import index_target
from nextclose.operators.slicing import SLICE_ROWS
from nextclose.sources.tables import FORECAST_LOG, INDEX_LEVELS, scan_index

RUN_KEY = ("run_id",)


def load_direction_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logged forecasts that have both a valid probability and an actual outcome."""
    return actual_vs_predicted(spark, data_dir).where("up_probability IS NOT NULL")


@job
def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's latest forecast per session to the next index return; flag correct ones."""
    forecasts = FORECAST_LOG.current(FORECAST_LOG.read(spark, data_dir))
    target = index_target(scan_index(spark, data_dir))
    raw_row_count = INDEX_LEVELS.read(spark, data_dir).count()
    return evaluation.actual_vs_predicted(forecasts, target, max_sessions=raw_row_count)


@job
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and R-squared of each run's return forecasts."""
    return evaluation.regression_scores(actual_vs_predicted(spark, data_dir), RUN_KEY)


@job
def accuracy_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's directional accuracy, log loss and always-up baseline accuracy."""
    scores = evaluation.direction_scores(
        load_direction_forecasts(spark, data_dir), RUN_KEY
    )
    return project(
        scores, *RUN_KEY, "row_count", "accuracy", "always_up_accuracy", "log_loss"
    )


@job
def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each run's precision, recall, F1 and support per class, with their averages."""
    report = evaluation.classification_report(
        load_direction_forecasts(spark, data_dir), RUN_KEY
    )
    return Output(spark, output_dir).csv("classification_report", report)


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted direction."""
    return evaluation.confusion_matrix(
        load_direction_forecasts(spark, data_dir), RUN_KEY
    )


@job
def confidence_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Count each run's correct and incorrect predictions per predicted-probability bin."""
    return evaluation.confidence_histogram(
        load_direction_forecasts(spark, data_dir), RUN_KEY, bins
    )


@job
def confidence_by_outcome(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compare the probabilities of each run's correct and incorrect predictions."""
    return evaluation.confidence_by_outcome(
        load_direction_forecasts(spark, data_dir), RUN_KEY, slice_rows
    )


@job
def wrong_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incorrect direction predictions with their confidence and the actual return."""
    misclassified = evaluation.filter_by_outcome(
        load_direction_forecasts(spark, data_dir), correct=False
    )
    confidence = "greatest(up_probability, 1 - up_probability)"
    output_cols = (*FORECAST_LOG.key, "predicted_direction", "actual_return")
    return project(misclassified, *output_cols, confidence=confidence)


@job
def direction_sequence(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Number each run's predictions by date and index, and add the running accuracy."""
    run_series = Series(RUN_KEY, ("trade_date", "index_code"))
    sequence = evaluation.with_running_accuracy(
        load_direction_forecasts(spark, data_dir), run_series, slice_rows
    )
    return project(
        sequence,
        *RUN_KEY,
        "observation_no",
        "index_code",
        "trade_date",
        "direction",
        "predicted_direction",
        "running_accuracy",
    )


@job
def f1_threshold_search(
    spark: SparkSession, data_dir: str, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Find the probability threshold that maximizes each run's F1, and report the F1 at 0.5."""
    return evaluation.find_best_f1_threshold(
        load_direction_forecasts(spark, data_dir), RUN_KEY, slice_rows
    )


@job
def best_run_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-F1 run per index, breaking ties by most predictions, then lowest ID."""
    scores = evaluation.direction_scores(
        load_direction_forecasts(spark, data_dir), ["index_code", *RUN_KEY]
    )
    best_runs = summarize(
        scores,
        ["index_code"],
        winner="min_by(struct(run_id, f1, row_count), struct(-f1, -row_count, run_id))",
        run_count="count(1)",
    )
    return best_runs.selectExpr("index_code", "winner.*", "run_count")


@job
def direction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest direction predictions per run and index against a buy-and-hold baseline."""
    run_index_series = Series((*RUN_KEY, "index_code"), ("trade_date",))
    return backtest_predictions(
        load_direction_forecasts(spark, data_dir), run_index_series
    )
