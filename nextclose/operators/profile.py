"""Table profiling: shape, value ranges and missing values, each in one pass with partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from nextclose.functions.scalars import (
    any_null,
    array_of,
    finite,
    is_finite,
    literal,
    quote,
)
from nextclose.operators.columns import (
    derive,
    floating_columns,
    summarize,
    explode_rows,
)


def _incomplete_row_count_sql(df: DataFrame) -> str:
    float_columns = floating_columns(df)
    values = (
        finite(quote(name)) if name in float_columns else quote(name)
        for name in df.columns
    )
    return f"count_if({any_null(values)})"


def _null_counts_sql(columns: Sequence[str]) -> str:
    return array_of(f"count(1) - count({quote(name)})" for name in columns)


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and its count of NaN or infinite values.

    ``row_count`` and ``incomplete_rows`` are table-level metrics, repeated in every row.
    """
    float_columns = floating_columns(df)
    totals_df = summarize(
        df,
        [],
        row_count="count(1)",
        nulls=_null_counts_sql(df.columns),
        non_finite=array_of(
            f"count_if(NOT {is_finite(quote(name))})" if name in float_columns else "0L"
            for name in df.columns
        ),
        incomplete_rows=_incomplete_row_count_sql(df),
    )
    column_metrics = (
        {
            "column_name": literal(name),
            "row_count": "row_count",
            "null_count": f"nulls[{index}]",
            "non_finite_count": f"non_finite[{index}]",
            "incomplete_rows": "incomplete_rows",
        }
        for index, name in enumerate(df.columns)
    )
    return explode_rows(totals_df, [], column_metrics)


def table_profile(
    df: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the shape, missing-value counts and any ``extra_aggs`` of a table or of each group.

    ``null_cells`` counts nulls, and ``incomplete_rows`` counts rows with a null, NaN or infinity.
    """
    null_counts_expr = _null_counts_sql(df.columns)
    return summarize(
        df,
        by,
        row_count="count(1)",
        column_count=str(len(df.columns)),
        column_names=array_of(map(literal, df.columns)),
        null_cells=f"aggregate({null_counts_expr}, 0L, (total, nulls) -> total + nulls)",
        incomplete_rows=_incomplete_row_count_sql(df),
        **extra_aggs,
    )


def value_range(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute a column's min and max, and its non-null, positive, zero and negative counts."""
    value = quote(column)
    return summarize(
        df,
        by,
        value_count=f"count({value})",
        min_value=f"min({value})",
        max_value=f"max({value})",
        positive_count=f"count_if({value} > 0)",
        zero_count=f"count_if({value} = 0)",
        negative_count=f"count_if({value} < 0)",
    )


def add_missing_indicator(
    df: DataFrame, column: str, output: str = "is_missing"
) -> DataFrame:
    """Add a flag that is 1 where the column is null, else 0."""
    return derive(df, **{output: f"int({quote(column)} IS NULL)"})


class MissingValueMonitor:
    """Collects missing-value metrics at chosen stages of a running plan, without an extra pass.

    Call the monitor on a DataFrame and use the returned DataFrame downstream. Once an action has
    run the whole plan, :meth:`figures` returns the metrics. Only observe DataFrames after the
    plan's last shuffle, where Spark counts each task once even if it is retried.
    """

    def __init__(self) -> None:
        self._stages: dict[str, tuple[Observation, list[str]]] = {}

    def __call__(
        self,
        df: DataFrame,
        stage: str,
        columns: Sequence[str] | None = None,
        is_incomplete: str | None = None,
    ) -> DataFrame:
        """Observe ``columns`` (default: all). ``is_incomplete`` defaults to any of them being null."""
        column_names = list(columns or df.columns)
        observation = Observation()
        self._stages[stage] = (observation, column_names)
        count_exprs = {
            "rows": "count(1)",
            "incomplete": f"count_if({is_incomplete or any_null(map(quote, column_names))})",
            "present": array_of(f"count({quote(name)})" for name in column_names),
        }
        metrics = [expr(f"{sql} AS {name}") for name, sql in count_exprs.items()]
        return df.observe(observation, *metrics)

    def figures(self) -> dict[str, Any]:
        """Return each stage's shape, incomplete row count and per-column null counts."""
        metrics_by_stage = {}
        for stage, (observation, column_names) in self._stages.items():
            try:
                observed = observation.get
            except Py4JJavaError as error:
                # This is how PySpark reports a stage that was found empty and pruned from the plan.
                if error.java_exception.getClass().getSimpleName() != "AssertionError":
                    raise
                observed = {
                    "rows": 0,
                    "incomplete": 0,
                    "present": [0] * len(column_names),
                }
            missing_counts = (
                observed["rows"] - non_null for non_null in observed["present"]
            )
            metrics_by_stage[stage] = {
                "row_count": observed["rows"],
                "column_count": len(column_names),
                "incomplete_rows": observed["incomplete"],
                "missing_values": dict(zip(column_names, missing_counts)),
            }
        return metrics_by_stage
