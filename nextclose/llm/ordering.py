"""Global prefix sums and row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, spark_partition_id

from nextclose.llm.corpus import unique_column_name, row_hash
from nextclose.session import task_count
from nextclose.sources.storage import materialize


def with_prefix_sum(
    df: DataFrame, order: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of a non-null integer ``value``, sorted by ``order``.

    Rows are range-partitioned in one shuffle, summed within each partition and materialized to fix
    the partition boundaries. Cumulative partition totals are then broadcast as offsets. Ties are
    broken by row hash, so the result does not depend on the input's order or partitioning.
    """
    partition_col, value_col, local_sum_col, offset_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("part", "own", "earlier", "offset")
    )
    sort_keys = [*order, row_hash(df)]
    partitioned = materialize(
        df.repartitionByRange(task_count(df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {partition_col: spark_partition_id(), value_col: value.cast("long")}
        )
        .withColumn(local_sum_col, _partition_prefix_sum(col(value_col))),
        "ranges",
    )
    offsets = (
        partitioned.groupBy(partition_col)
        .agg(F.sum(value_col).alias(value_col))
        .select(
            partition_col,
            (
                F.sum(value_col).over(Window.orderBy(partition_col)) - col(value_col)
            ).alias(offset_col),
        )
    )
    joined = partitioned.join(broadcast(offsets), partition_col)
    return joined.withColumn(output_col, col(offset_col) + col(local_sum_col)).drop(
        partition_col, value_col, local_sum_col, offset_col
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number in the given order."""
    return with_prefix_sum(df, order, lit(1), output_col)


def _partition_prefix_sum(value: Column) -> Column:
    """Compute an exclusive prefix sum within each partition, avoiding a window's extra shuffle."""

    def prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(running_total + np.cumsum(values) - values)
            running_total += int(values.sum())

    # The UDF depends on row order, so mark it nondeterministic to stop the optimizer moving it.
    return arrow_udf(prefix_sum, "long").asNondeterministic()(value)
