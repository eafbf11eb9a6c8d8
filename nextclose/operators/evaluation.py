"""Metrics for evaluating forecasts against actual outcomes.

The operators share these column names: ``actual_return`` and ``predicted_return`` for regression;
``direction``, ``up_probability``, ``predicted_direction`` and ``is_correct`` for classification.
``by`` lists the grouping columns, such as run or index. Groups may be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nextclose.functions import aggregates
from nextclose.functions.aggregates import f1_from_counts, safe_divide
from nextclose.functions.scalars import direction, predicted_class
from nextclose.functions.series import Series
from nextclose.operators.columns import derive, project, summarize, explode_rows
from nextclose.operators.joins import MAX_BROADCAST_ROWS, join_per_key, salted_lookup
from nextclose.operators.slicing import (
    SLICE_ROWS,
    running_sum,
    series_sum,
    slice_series,
)
from nextclose.sources.storage import materialize

CLASSES = (0, 1)


def with_correctness_flag(scored: DataFrame) -> DataFrame:
    """Add ``predicted_direction``, derived from ``up_probability``, and an ``is_correct`` flag."""
    prediction = predicted_class("up_probability")
    return derive(
        scored, predicted_direction=prediction, is_correct=f"{prediction} = direction"
    )


def filter_by_outcome(calls: DataFrame, correct: bool) -> DataFrame:
    """Filter to either the correct or the incorrect predictions."""
    return calls.where("is_correct" if correct else "NOT is_correct")


def actual_vs_predicted(
    forecasts: DataFrame, target: DataFrame, max_sessions: int | None = None
) -> DataFrame:
    """Inner-join the current logged forecasts to each index's actual next-session return.

    Probabilities outside [0, 1] are treated as missing direction forecasts. ``target`` is broadcast
    if ``max_sessions``, a measured upper bound on its row count, is within the broadcast threshold.
    Otherwise the join is salted, because any number of runs may forecast the same session.
    """
    session_key = "struct(index_code, trade_date)"
    keyed_forecasts = derive(forecasts, _session=session_key)
    actuals = project(target, "target_return", _session=session_key)
    if max_sessions is not None and max_sessions <= MAX_BROADCAST_ROWS:
        joined = keyed_forecasts.join(broadcast(actuals), "_session")
    else:
        joined = salted_lookup(keyed_forecasts, actuals, "_session", spread_by="run_id")
    scored = project(
        joined,
        "run_id",
        "index_code",
        "trade_date",
        actual_return="target_return",
        predicted_return="predicted_return",
        direction=direction("target_return"),
        up_probability="if(up_probability BETWEEN 0 AND 1, up_probability, NULL)",
    )
    return with_correctness_flag(scored)


def regression_scores(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``rmse`` and ``r2`` over rows with a non-null predicted return."""
    return summarize(
        scored.where("predicted_return IS NOT NULL"),
        by,
        row_count="count(1)",
        rmse=aggregates.rmse("actual_return", "predicted_return"),
        r2=aggregates.r2("actual_return", "predicted_return"),
    )


def direction_scores(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, the always-up baseline, log loss, and class 1 precision, recall and F1."""
    true_positives = "count_if(direction = 1 AND predicted_direction = 1)"
    return summarize(
        calls,
        by,
        row_count="count(1)",
        accuracy=aggregates.accuracy("direction", "predicted_direction"),
        always_up_accuracy="avg(direction)",
        log_loss=aggregates.log_loss("direction", "up_probability"),
        precision=safe_divide(true_positives, "sum(predicted_direction)"),
        recall=safe_divide(true_positives, "sum(direction)"),
        f1=aggregates.f1("direction", "predicted_direction"),
    )


def _confusion_cell_name(actual: int, predicted: int) -> str:
    return f"cell_{actual}_{predicted}"


def _confusion_counts(calls: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = {
        _confusion_cell_name(
            actual, predicted
        ): f"count_if(direction = {actual} AND predicted_direction = {predicted})"
        for actual in CLASSES
        for predicted in CLASSES
    }
    return summarize(calls, by, **count_exprs)


def confusion_matrix(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` for all four (actual, predicted) pairs per group, including zeros."""
    cells = (
        {
            "direction": str(actual),
            "predicted_direction": str(predicted),
            "row_count": _confusion_cell_name(actual, predicted),
        }
        for actual in CLASSES
        for predicted in CLASSES
    )
    return explode_rows(_confusion_counts(calls, by), by, cells)


def classification_report(calls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, with macro/weighted averages."""
    class_metrics = {}
    for label in CLASSES:
        true_positives = _confusion_cell_name(label, label)
        predicted_count = f"{true_positives} + {_confusion_cell_name(1 - label, label)}"
        support = f"{true_positives} + {_confusion_cell_name(label, 1 - label)}"
        class_metrics |= {
            f"precision_{label}": safe_divide(true_positives, predicted_count),
            f"recall_{label}": safe_divide(true_positives, support),
            f"f1_{label}": f1_from_counts(true_positives, predicted_count, support),
            f"support_{label}": support,
            f"occurs_{label}": f"int({predicted_count} + {support} > 0)",
        }

    def build_report_row(
        label: str, metric_template: str, support: str, occurs: str
    ) -> dict[str, str]:
        metrics = {
            name: metric_template.format(name) for name in ("precision", "recall", "f1")
        }
        return {"label": f"'{label}'", **metrics, "support": support, "occurs": occurs}

    total_support = "support_0 + support_1"
    num_classes = "occurs_0 + occurs_1"
    report_rows = [
        build_report_row("0", "{0}_0", "support_0", "occurs_0"),
        build_report_row("1", "{0}_1", "support_1", "occurs_1"),
        build_report_row(
            "macro avg",
            safe_divide("{0}_0 + {0}_1", num_classes),
            total_support,
            num_classes,
        ),
        build_report_row(
            "weighted avg",
            safe_divide("{0}_0 * support_0 + {0}_1 * support_1", total_support),
            total_support,
            num_classes,
        ),
    ]
    report = explode_rows(
        project(_confusion_counts(calls, by), *by, **class_metrics), by, report_rows
    )
    return report.where("occurs > 0").drop("occurs")


def _aggregate_by_probability(
    calls: DataFrame, by: Sequence[str], /, **count_exprs: str
) -> DataFrame:
    """Aggregate predictions by group and probability, and materialize the result for reuse."""
    return materialize(
        summarize(calls, [*by, "up_probability"], **count_exprs), "probabilities"
    )


def confidence_histogram(
    calls: DataFrame, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Count correct and incorrect predictions per ``up_probability`` bin, including empty bins.

    Equal-width bins span each group's range, or +/- 0.5 around a constant probability. Each bin
    includes its lower edge, within a rounding tolerance; the last also includes its upper edge.
    """
    counts = _aggregate_by_probability(
        calls, by, right="count_if(is_correct)", total="count(1)"
    )
    padding = "if(min(up_probability) = max(up_probability), 0.5D, 0D)"
    low = f"min(up_probability) - {padding}"
    high = f"max(up_probability) + {padding}"
    bounds = summarize(
        counts, by, span=f"struct({low} AS low, {high} AS high)", weight="count(1)"
    )
    if by:
        counts_with_bounds = join_per_key(counts, bounds, by, "weight")
    else:
        counts_with_bounds = counts.withColumn("span", bounds.select("span").scalar())

    bin_width = f"(span.high - span.low) / {bins}"
    bin_index = f"int(least(try_divide(up_probability - span.low + 1e-12D, {bin_width}), {bins - 1}))"
    per_bin = summarize(
        derive(counts_with_bounds, place=bin_index),
        [*by, "span", "place"],
        calls="struct(sum(right) AS right, sum(total - right) AS wrong)",
    )
    per_group = summarize(
        per_bin,
        [*by, "span"],
        calls="map_from_entries(collect_list(struct(place, calls)))",
    )
    return project(
        per_group.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS place"),
        *by,
        bin_no="place + 1",
        bin_low=f"span.low + place * {bin_width}",
        bin_high=f"if(place = {bins - 1}, span.high, span.low + (place + 1) * {bin_width})",
        correct_count="coalesce(calls[place].right, 0)",
        wrong_count="coalesce(calls[place].wrong, 0)",
    )


def confidence_by_outcome(
    calls: DataFrame, by: Sequence[str] = (), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute probability statistics for each group's correct and incorrect predictions.

    The median is exact. It is computed by rank, since Spark's ``median`` holds a group in memory.
    """
    group_cols = (*by, "is_correct")
    counts = _aggregate_by_probability(calls, group_cols, calls="count(1)")
    cumulative_counts = slice_series(
        counts, Series(group_cols, ("up_probability",)), slice_rows=slice_rows
    ).carry(so_far=running_sum("calls"), total=series_sum("calls"))
    lower_median = "min(up_probability) FILTER (WHERE 2 * so_far >= total)"
    upper_median = "min(up_probability) FILTER (WHERE 2 * so_far > total)"
    return summarize(
        cumulative_counts.rows(),
        group_cols,
        row_count="sum(calls)",
        min_probability="min(up_probability)",
        mean_probability="sum(calls * up_probability) / sum(calls)",
        median_probability=f"({lower_median} + {upper_median}) / 2",
        max_probability="max(up_probability)",
        mean_confidence="sum(calls * greatest(up_probability, 1 - up_probability)) / sum(calls)",
    )


def find_best_f1_threshold(
    calls: DataFrame, by: Sequence[str] = (), slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Find the inclusive ``up_probability`` threshold that maximizes F1; ties go to the highest.

    Cumulative counts in descending probability order evaluate all thresholds in one pass.
    """
    counts = _aggregate_by_probability(
        calls, by, calls="count(1)", rises="sum(direction)"
    )
    with_sort_key = derive(counts, descent="-up_probability")
    cumulative_counts = slice_series(
        with_sort_key, Series(tuple(by), ("descent",)), slice_rows=slice_rows
    ).carry(
        called=running_sum("calls"),
        hits=running_sum("rises"),
        support=series_sum("rises"),
    )
    return summarize(
        derive(
            cumulative_counts.rows(), f1=f1_from_counts("hits", "called", "support")
        ),
        by,
        best_threshold="max(struct(f1, up_probability)).up_probability",
        best_f1="max(f1)",
        default_f1="coalesce(min_by(f1, up_probability) FILTER (WHERE up_probability > 0.5D), 0D)",
    )


def with_running_accuracy(
    calls: DataFrame, series: Series, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a zero-based ``observation_no`` and ``running_accuracy`` to each series' predictions."""
    label_cols = ("direction", "predicted_direction")
    materialized = materialize(
        project(calls, *series.by, *series.order, *label_cols), "calls"
    )
    cumulative_counts = slice_series(materialized, series, slice_rows=slice_rows).carry(
        seen=running_sum("1"), right=running_sum("int(direction = predicted_direction)")
    )
    with_accuracy = derive(
        cumulative_counts.rows(),
        observation_no="seen - 1",
        running_accuracy="right / seen",
    )
    return project(
        with_accuracy,
        *series.by,
        "observation_no",
        *series.order,
        *label_cols,
        "running_accuracy",
    )
