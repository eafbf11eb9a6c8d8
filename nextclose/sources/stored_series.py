"""Materialized views whose rows depend on adjacent rows in a series, such as returns and labels.

Adjacent rows can be years apart because of a trading halt or a run of voided closes. To avoid
scanning the full history, an index with one row per series lists the periods with usable facts. A
batch reads only the periods it touches and the nearest indexed ones, regardless of history length.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import literal, quote
from nextclose.functions.series import Series
from nextclose.operators.columns import derive, project, summarize
from nextclose.operators.deliveries import compare_versions
from nextclose.session import run_concurrently
from nextclose.sources.storage import join_path
from nextclose.sources.stored_tables import KeyedTable, Ledger, Partitioning, Transform

_PERIOD_FORMATS = {"month": "yyyy-MM", "year": "yyyy"}
_PREVIOUS_PERIODS_SQL = (
    "transform(touched, own -> array_max(filter(filled, other -> other < own)))"
)
_NEXT_PERIODS_SQL = (
    "transform(touched, own -> array_min(filter(filled, other -> other > own)))"
)


class RecomputeScope(NamedTuple):
    """Periods to read and recompute, as SQL over a series' ``touched`` and ``filled`` periods.

    Attributes:
        reads: Periods to read in addition to those the batch touches.
        revises: Additional periods whose rows may change; None if each series has only one row.
    """

    reads: str
    revises: str | None


PREVIOUS_FACT_SCOPE = RecomputeScope(
    reads=f"concat({_PREVIOUS_PERIODS_SQL}, {_NEXT_PERIODS_SQL})",
    revises=_NEXT_PERIODS_SQL,
)
NEXT_FACT_SCOPE = RecomputeScope(
    reads=f"concat({_PREVIOUS_PERIODS_SQL}, {_NEXT_PERIODS_SQL})",
    revises=_PREVIOUS_PERIODS_SQL,
)
LAST_TWO_FACTS_SCOPE = RecomputeScope(
    reads="slice(sort_array(filled, false), 1, 2)", revises=None
)


@dataclass(frozen=True)
class SeriesView:
    """Definition of a keyed result derived from a feed with one fact per series and date.

    Attributes:
        series: The series, ordered by one date column.
        resolve: Deduplicates input records into current facts, as ``Ledger`` requires.
        compute: Computes result rows from facts. Each row may only use facts within ``reach``.
        reach: The facts a row depends on: its own and the previous (``PREVIOUS_FACT_SCOPE``) or
            next (``NEXT_FACT_SCOPE``); or, with one row per series, ``LAST_TWO_FACTS_SCOPE``.
        usable: SQL predicate for valid facts. Others produce no row and are skipped by lag/lead.
        period: The granularity at which a series is read.
        differs: SQL predicate on the ``old`` and ``new`` structs; true if a row needs updating.
    """

    series: Series
    resolve: Transform
    compute: Transform
    reach: RecomputeScope
    usable: str = "true"
    period: Literal["month", "year"] = "month"
    differs: str = "NOT (old <=> new)"


class StoredSeries:
    """A :class:`SeriesView` stored in a directory as ``facts``, ``periods`` and ``result`` tables.

    The result is independent of batch boundaries and arrival order, and replaying a batch is
    idempotent. Retry a failed batch, as it may have been committed to only some of the tables.
    """

    def __init__(self, spark: SparkSession, path: str, view: SeriesView) -> None:
        self.spark, self.view = spark, view
        self._by = view.series.by
        self._stretch = (*view.series.by, "period")
        by_series = Partitioning(self._by)
        by_period = Partitioning(self._by, "period", _PERIOD_FORMATS[view.period])
        date_key = (*self._stretch, *view.series.order)
        key, partitioning = (
            (date_key, by_period) if view.reach.revises else (self._by, by_series)
        )
        self.facts = Ledger(spark, join_path(path, "facts"), view.resolve, by_period)
        self.periods = KeyedTable(
            spark, join_path(path, "periods"), self._by, by_series
        )
        self.result = KeyedTable(spark, join_path(path, "result"), key, partitioning)

    def exists(self) -> bool:
        """Return whether at least one batch has been fully committed."""
        return self.facts.exists() and self.periods.exists() and self.result.exists()

    def read(self) -> DataFrame:
        """Read the materialized result."""
        return self.result.read().drop("period")

    def absorb(
        self, batch_df: DataFrame, publish: Transform = lambda df: df
    ) -> DataFrame:
        """Merge a batch of records into the view and return the changes to the result.

        Args:
            publish: Hook to write the changes before they are applied. Returns the written rows.
        """
        with ExitStack() as cleanup:

            def persist_until_exit(df: DataFrame) -> DataFrame:
                cleanup.callback(df.unpersist)
                return df.persist()

            incoming_df = persist_until_exit(
                self._with_period(self.view.resolve(batch_df))
            )
            periods_df = persist_until_exit(self._periods_after(incoming_df))
            changes_df = publish(self._changes(incoming_df, periods_df))
            # All plans read the previously committed snapshots, so the writes are independent.
            run_concurrently(
                self.spark,
                partial(self.result.apply, changes_df),
                partial(self.periods.upsert, periods_df.drop("touched")),
                partial(self.facts.append, incoming_df),
            )
        return changes_df

    def _with_period(self, df: DataFrame) -> DataFrame:
        (date_column,) = self.view.series.order
        return derive(
            df, period=f"trunc({quote(date_column)}, {literal(self.view.period)})"
        )

    def _with_stored_facts(
        self, incoming_df: DataFrame, period_keys_df: DataFrame
    ) -> DataFrame:
        if not self.facts.exists():
            return incoming_df
        return self.view.resolve(
            incoming_df.unionByName(self.facts.unresolved(period_keys_df))
        )

    def _periods_after(self, incoming_df: DataFrame) -> DataFrame:
        """Return the ``touched`` and updated ``filled`` periods for each series in the batch."""
        periods_df = summarize(
            self._with_stored_facts(incoming_df, project(incoming_df, *self._stretch)),
            self._by,
            touched="collect_set(period)",
            filled=f"collect_set(if({self.view.usable}, period, NULL))",
        )
        if not self.periods.exists():
            return periods_df
        stored_df = project(
            self.periods.read(project(incoming_df, *self._by)),
            *self._by,
            known="filled",
        )
        filled_sql = "concat(array_except(coalesce(known, array()), touched), filled)"
        return derive(
            periods_df.join(stored_df, list(self._by), "left"), filled=filled_sql
        ).drop("known")

    def _changes(self, incoming_df: DataFrame, periods_df: DataFrame) -> DataFrame:
        def expand_touched_periods(extra_periods_sql: str) -> DataFrame:
            periods_sql = f"array_union(touched, array_compact({extra_periods_sql}))"
            return project(periods_df, *self._by, period=f"explode({periods_sql})")

        scope = self.view.reach
        facts_df = self._with_stored_facts(
            incoming_df, expand_touched_periods(scope.reads)
        )
        new_df = self.view.compute(facts_df.where(self.view.usable))
        affected_keys_df = project(periods_df, *self._by)
        if scope.revises:
            affected_keys_df = expand_touched_periods(scope.revises)
            new_df = self._with_period(new_df).join(
                affected_keys_df, affected_keys_df.columns, "left_semi"
            )
        old_df = (
            self.result.read(affected_keys_df)
            if self.result.exists()
            else new_df.limit(0)
        )
        return compare_versions(old_df, new_df, self.result.key, self.view.differs)
