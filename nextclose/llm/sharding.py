"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

A row's shard and slot depend only on its row number, the row count and a seed. The mapping is
invertible, so a data loader can compute which row is in any slot without a table lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, struct

from nextclose.llm.batches import mix64
from nextclose.llm.corpus import column, unique_column_name, row_hash
from nextclose.llm.ordering import with_prefix_sum
from nextclose.operators.joins import MAX_BROADCAST_ROWS
from nextclose.session import ship_package, task_count
from nextclose.sources.storage import COMPACT_CODEC

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``0 .. size - 1``.

    A balanced Feistel network permutes a domain rounded up to the next power of four. It is
    reapplied to out-of-range results until they are in range (cycle walking; Black and Rogaway,
    2002), which takes at most four passes on average.
    """

    size: int
    seed: int = 0

    def apply(self, row_numbers: ArrayLike) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._forward)

    def invert(self, positions: ArrayLike) -> np.ndarray:
        """Return the row number at each position, where a position is ``slot * shards + shard``."""
        return self._walk(positions, self._backward)

    def _walk(self, indices: ArrayLike, network: Callable[..., tuple]) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        keys = mix64(
            mix64(np.array([self.seed])) + np.arange(_FEISTEL_ROUNDS, dtype=np.uint64)
        )
        pending = np.arange(len(values))
        while len(pending):
            left, right = network(
                values[pending] >> shift, values[pending] & mask, keys, mask
            )
            values[pending] = left << shift | right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    @staticmethod
    def _forward(
        left: np.ndarray, right: np.ndarray, keys: np.ndarray, mask: np.uint64
    ) -> tuple:
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return left, right

    @staticmethod
    def _backward(
        left: np.ndarray, right: np.ndarray, keys: np.ndarray, mask: np.uint64
    ) -> tuple:
        for key in keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & mask), left
        return left, right


def assign_shards(
    df: DataFrame, shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Shuffle rows and assign them round-robin, so shard row counts differ by at most one.

    Every row, including duplicates, gets a unique position regardless of its text. Null keys are
    numbered last, and ties are broken by the other columns. Empty input produces empty output.
    The input is scanned more than once, so materialize it first if it is non-deterministic.

    Returns:
        The input rows with ``row_number`` (zero-based, ordered by ``order_by``), ``position``
        (after shuffling), ``shard`` and ``slot`` (contiguous zero-based index within the shard).
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered_df, row_count = _number_rows(df, order_by)
    permutation = Permutation(row_count, seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    ship_package(df.sparkSession)
    permuted_df = numbered_df.withColumn(
        "position", arrow_udf(permute, "long")("row_number")
    )
    return permuted_df.withColumns(
        {
            "shard": F.expr(f"int(position % {shards})"),
            "slot": F.expr(f"position div {shards}"),
        }
    )


def _number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` and also return the row count. Only keys are sorted and materialized."""
    key_col, count_col, offset_col = (
        unique_column_name(df, name) for name in ("key", "copies", "first")
    )
    key_exprs = [*map(column, order_by), row_hash(df)]
    fields = {f"part{i}": expr for i, expr in enumerate(key_exprs)}
    keyed_df = df.withColumn(
        key_col, struct(*(expr.alias(name) for name, expr in fields.items()))
    )
    counts_df = keyed_df.groupBy(key_col).agg(count("*").alias(count_col))
    sort_keys = [col(key_col)[name].asc_nulls_last() for name in fields]
    offsets_df = with_prefix_sum(counts_df, sort_keys, col(count_col), offset_col)
    key_count, row_count = offsets_df.selectExpr(
        "count(1)", f"coalesce(sum({count_col}), 0)"
    ).first()

    joined_df = keyed_df.join(
        broadcast(offsets_df) if key_count <= MAX_BROADCAST_ROWS else offsets_df,
        key_col,
    )
    row_number = col(offset_col)
    if key_count < row_count:
        row_number += (
            F.row_number().over(Window.partitionBy(key_col).orderBy(offset_col)) - 1
        )
    return (
        joined_df.withColumn("row_number", row_number).drop(
            key_col, count_col, offset_col
        ),
        row_count,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks; sorting its files by name gives slot order.
    """
    partitioned_df = sharded_df.repartitionByRange(
        task_count(sharded_df.sparkSession), "shard", "slot"
    )
    writer = partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.parquet(path, compression=COMPACT_CODEC)
