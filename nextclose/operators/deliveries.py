"""Operators for deduplicating at-least-once feeds and diffing table versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nextclose.functions.scalars import quote_all
from nextclose.functions.series import Series
from nextclose.operators.columns import derive, project


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row by ``order`` regardless of its values.

    Spark applies this ranking as a partial group limit before the shuffle, so each input partition
    emits one row per key, even when the data is heavily skewed.
    """
    descending_window = Series(tuple(key), tuple(order)).over(backward=True)
    ranked = df.selectExpr("*", f"row_number() {descending_window} AS _recency")
    return ranked.where("_recency = 1").drop("_recency")


def get_last_n_rows(df: DataFrame, series: Series, n: int) -> DataFrame:
    """Return the last ``n`` distinct rows of each series. Scales to series of any length.

    As in :func:`latest`, each partition discards all other rows before the window shuffle.
    """
    ranked = df.distinct().selectExpr(
        "*", f"row_number() {series.over(backward=True)} AS _recency"
    )
    return ranked.where(f"_recency <= {n}").drop("_recency")


def compare_versions(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    update_condition: str = "NOT (old <=> new)",
) -> DataFrame:
    """Return the row-level changes between two versions of a keyed table.

    The result contains the key, the other columns as structs ``old`` and ``new`` (null on the side
    where the key is missing) and ``change_kind``: 'insert', 'delete', or 'update' when the SQL
    predicate ``update_condition`` is true for the two structs.
    """
    value_struct = (
        f"struct({quote_all(name for name in new_df.columns if name not in key)})"
    )
    joined = project(old_df, *key, old=value_struct).join(
        project(new_df, *key, new=value_struct), list(key), "full"
    )
    change_kind = f"""CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                    WHEN {update_condition} THEN 'update' END"""
    return derive(joined, change_kind=change_kind).where("change_kind IS NOT NULL")
