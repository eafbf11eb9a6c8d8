"""Partitioned Parquet tables that are updated incrementally.

A table is a directory of numbered commits, each a partitioned Parquet table of one batch's rows. A
commit becomes visible once its manifest, which maps partitions to commits, is written. A batch
reads and writes only the partitions it touches. Files are never rewritten in place, so a failed
write leaves the last committed snapshot readable. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from nextclose.functions.scalars import literal, quote, quote_all
from nextclose.operators.columns import derive, project, summarize
from nextclose.operators.deliveries import compare_versions, latest
from nextclose.operators.joins import MAX_BROADCAST_ROWS, bloom_prefilter
from nextclose.session import run_concurrently, task_count
from nextclose.sources import storage

Transform = Callable[[DataFrame], DataFrame]

# A partition that spans more commits than this is compacted into one.
COMMITS_PER_PARTITION = 16
# Expected number of periods; the session's task count is divided by it to choose a bucket count.
_PERIODS = 128
_MANIFEST_FILE = "_COMMIT.json"
# Target number of rows per task for large batches and tables.
ROWS_PER_TASK = 1_000_000
# Number of hash buckets used to count a batch's rows by group; enough to detect a skewed group.
_LOTS = 4096


@dataclass(frozen=True)
class Partitioning:
    """Partitioning scheme of a stored table: by time period, then by hash bucket.

    Attributes:
        bucket_by: The columns hashed to determine the bucket.
        time: The event time column, if any.
        period: The date pattern that formats ``time`` as a period name.
        buckets: The bucket count. Defaults to about one partition per task of the creating
            session. It is stored in the manifest and fixed for the life of the table.
        in_ranges: Whether batches are already range-partitioned by ``time``. Such batches are
            written without a shuffle.
    """

    bucket_by: tuple[str, ...]
    time: str | None = None
    period: str = "yyyy-MM"
    buckets: int | None = None
    in_ranges: bool = False

    def first_buckets(self, spark: SparkSession) -> int:
        """Return the bucket count for a new table."""
        return self.buckets or max(
            1, task_count(spark) // (_PERIODS if self.time else 1)
        )

    def name(self, buckets: int) -> str:
        """Return the SQL expression for a row's partition name."""
        period = (
            f"date_format({quote(self.time)}, {literal(self.period)})"
            if self.time
            else "NULL"
        )
        return f"concat_ws('.', {period}, pmod(xxhash64({quote_all(self.bucket_by)}), {buckets}))"


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot as of one commit. ``partitions`` maps each partition to its commits."""

    buckets: int
    number: int = -1
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)


class Ledger:
    """An append-only table that is merged on read by ``resolve``, e.g. "latest record per key".

    ``resolve`` must return the same rows for duplicated or partially resolved input, and must not
    combine rows across partitions. This makes appends idempotent. If ``resolve`` groups by a key
    with few rows per value, pass it as ``key`` to resolve large tables with more parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Transform,
        partitioning: Partitioning,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.resolve = resolve
        self.partitioning = partitioning
        self.key = tuple(key)
        self._seen = _Manifest(partitioning.first_buckets(spark))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.next_number() > 0

    def next_number(self) -> int:
        """Return the next commit number."""
        return self._last_record().number + 1

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the resolved rows, optionally only those matching a row of ``lookup_df``."""
        if lookup_df is not None:
            return self.resolve(self.unresolved(lookup_df))
        manifest = self._last_record()
        uncompacted = {
            name for name, commits in manifest.partitions.items() if len(commits) > 1
        }
        resolved_df = self._scan(manifest, manifest.partitions.keys() - uncompacted)
        unresolved_df = self._scan(manifest, uncompacted)
        num_tasks = (
            math.ceil(unresolved_df.count() / ROWS_PER_TASK)
            if self.key and uncompacted
            else 0
        )
        if num_tasks > task_count(self.spark):
            unresolved_df = unresolved_df.repartition(num_tasks, *map(quote, self.key))
        return resolved_df.unionByName(self.resolve(unresolved_df))

    def unresolved(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows that match a row of ``lookup_df``, without resolving them.

        ``lookup_df`` must include the partitioning columns, which are used for partition pruning.
        The returned DataFrame is a snapshot and is unaffected by later commits.
        """
        manifest = self._last_record()
        key_sql = f"struct({quote_all(lookup_df.columns)})"
        partitions_df = project(
            lookup_df, part=self.partitioning.name(manifest.buckets)
        )
        partition_counts = dict(
            summarize(partitions_df, ["part"], rows="count(1)").collect()
        )
        df = self._scan(manifest, partition_counts)
        keys_df = project(lookup_df.distinct(), _key=key_sql)
        join_condition = expr(f"{key_sql} = _key")
        if sum(partition_counts.values()) <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(keys_df), join_condition, "left_semi")
        # Both join inputs come directly from a shuffle, so AQE can split skewed partitions.
        return bloom_prefilter(df, lookup_df).join(keys_df, join_condition, "left_semi")

    def append(self, rows: DataFrame) -> None:
        """Commit a resolved batch, then compact any partitions that span too many commits."""
        manifest = self._commit(self._last_record(), rows)
        partitions = manifest.partitions
        if to_compact := {
            name for name in partitions if len(partitions[name]) > COMMITS_PER_PARTITION
        }:
            self._commit(
                manifest,
                self.resolve(self._scan(manifest, to_compact)),
                replacing=to_compact,
            )

    def _last_record(self) -> _Manifest:
        """Return the latest manifest. Once one is cached, list only the next commit number."""
        while True:
            pattern = (
                f"{self._seen.number + 1:08d}-*" if self._seen.schema else "[0-9]*"
            )
            commit_paths = reversed(
                storage.glob(self.spark, storage.join_path(self.path, pattern))
            )
            manifests = (
                storage.read_json(self.spark, storage.join_path(path, _MANIFEST_FILE))
                for path in commit_paths
            )
            if not (newer_manifest := next(filter(None, manifests), None)):
                return self._seen
            self._seen = _Manifest(**newer_manifest)

    def _scan(self, manifest: _Manifest, partitions: Collection[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        partition_paths = [
            storage.join_path(self.path, commit, f"_part={name}")
            for name in sorted(partitions)
            for commit in manifest.partitions.get(name, ())
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.option("recursiveFileLookup", True).parquet(*partition_paths)

    def _commit(
        self, previous: _Manifest, rows: DataFrame, replacing: Collection[str] = ()
    ) -> _Manifest:
        commit = f"{previous.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        commit_path = storage.join_path(self.path, commit)
        output_df = derive(rows, _part=self.partitioning.name(previous.buckets))
        if replacing or not self.partitioning.in_ranges:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", "_part")
        output_df.write.partitionBy("_part").parquet(
            commit_path, compression=storage.COMPACT_CODEC
        )

        partitions = {
            name: commits
            for name, commits in previous.partitions.items()
            if name not in replacing
        }
        for partition_path in storage.glob(
            self.spark, storage.join_path(commit_path, "_part=*")
        ):
            name = partition_path.rpartition("=")[2]
            partitions[name] = [*partitions.get(name, ()), commit]
        manifest = _Manifest(
            previous.buckets, previous.number + 1, rows.schema.jsonValue(), partitions
        )
        storage.write_json(
            self.spark, storage.join_path(commit_path, _MANIFEST_FILE), asdict(manifest)
        )
        return manifest


class KeyedTable:
    """A table with one row per non-null key that supports atomic upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        self.key = tuple(key)
        deduplicate = partial(latest, key=key, order=["_commit"])
        self._log = Ledger(spark, path, deduplicate, partitioning, key)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.exists()

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by full or partial keys in ``lookup_df``."""
        return (
            self._log.read(lookup_df)
            .where("NOT _is_deleted")
            .drop("_commit", "_is_deleted")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self._write(derive(rows, _is_deleted="false"))

    def merge(self, batch_df: DataFrame, combine: Transform) -> None:
        """Apply ``combine`` to a batch and the stored rows with its keys, and upsert the result."""
        if self.exists():
            batch_df = batch_df.unionByName(self.read(project(batch_df, *self.key)))
        self.upsert(combine(batch_df))

    def apply(self, changes_df: DataFrame) -> None:
        """Commit the inserts, updates and deletes produced by ``compare_versions``."""
        key = map(quote, self.key)
        self._write(
            changes_df.selectExpr(
                *key, "new.*", "change_kind = 'delete' AS _is_deleted"
            )
        )

    def _write(self, rows: DataFrame) -> None:
        self._log.append(derive(rows, _commit=str(self._log.next_number())))


@dataclass(frozen=True)
class View:
    """Definition of a keyed result computed per group from a feed.

    Attributes:
        resolve: Deduplicates records into current facts, as :class:`Ledger` requires.
        compute: Computes all result rows for a set of groups from all of their facts.
        group: Grouping columns, present in both the facts and ``key``. Groups are independent.
        key: The primary key of the result.
        partitioning: Partitioning of both the facts and the result, using ``group`` columns.
        grows_only: Whether each group produces one row that is never deleted. Such rows are
            upserted without being compared with the stored ones.
        keeps_facts: Whether ``resolve`` retains nearly all records and both steps group by at least
            ``group``. Combined with ``grows_only``, all steps of a batch share one shuffle.
    """

    resolve: Transform
    compute: Transform
    group: tuple[str, ...]
    key: tuple[str, ...]
    partitioning: Partitioning
    grows_only: bool = False
    keeps_facts: bool = False


class MaterializedView:
    """A :class:`View` stored in a directory as append-only ``facts`` and a keyed ``result``.

    Each batch recomputes only the groups it touches, from all their facts. The result is therefore
    independent of batch boundaries and arrival order, and replaying a batch is idempotent. If a
    batch fails, retry it.
    """

    def __init__(self, spark: SparkSession, path: str, view: View) -> None:
        self.spark = spark
        self.path = path
        self.view = view
        self.facts = Ledger(
            spark, storage.join_path(path, "facts"), view.resolve, view.partitioning
        )
        self.result = KeyedTable(
            spark, storage.join_path(path, "result"), view.key, view.partitioning
        )

    def exists(self) -> bool:
        """Return whether at least one batch has been fully committed."""
        return self.facts.exists() and self.result.exists()

    def read(self) -> DataFrame:
        """Read the materialized result."""
        return self.result.read()

    def absorb(self, batch_df: DataFrame) -> None:
        """Merge a batch of records into the view."""
        if not (self.view.grows_only and self.view.keeps_facts):
            self._absorb_in_steps(batch_df)
            return
        groups_df = self._groups(batch_df)
        stored_df = (
            self.facts.unresolved(groups_df)
            if self.facts.exists()
            else batch_df.limit(0)
        )
        stored_df = derive(stored_df, _is_new="false").persist()
        try:
            combined_df = derive(batch_df, _is_new="true").unionByName(stored_df)
            if num_tasks := self._even_tasks(combined_df):
                self._absorb_in_ranges(combined_df, num_tasks)
            else:
                self._absorb_in_steps(batch_df)
        finally:
            stored_df.unpersist()

    def _even_tasks(self, rows: DataFrame) -> int | None:
        """Return the task count for partitioning by group, or None if the groups are too skewed."""
        buckets_df = project(
            rows, lot=f"pmod(xxhash64({quote_all(self.view.group)}), {_LOTS})"
        )
        bucket_sizes = [
            size
            for _, size in summarize(buckets_df, ["lot"], rows="count(1)").collect()
        ]
        if max(bucket_sizes, default=0) > ROWS_PER_TASK + 2 * sum(bucket_sizes) / _LOTS:
            return None
        num_cores = self.spark.sparkContext.defaultParallelism
        return max(num_cores, math.ceil(sum(bucket_sizes) / ROWS_PER_TASK))

    @cached_property
    def _in_ranges(self) -> MaterializedView:
        """The same tables, configured to write range-partitioned rows without another shuffle."""
        partitioning = replace(self.view.partitioning, in_ranges=True)
        return MaterializedView(
            self.spark, self.path, replace(self.view, partitioning=partitioning)
        )

    def _absorb_in_ranges(self, rows: DataFrame, num_tasks: int) -> None:
        """Range-partition new and stored facts by time and group, then resolve, compute and write."""
        view, target = self.view, self._in_ranges
        range_columns = sorted(
            view.group, key=lambda name: name != view.partitioning.time
        )
        rows = rows.repartitionByRange(num_tasks, *map(quote, range_columns)).persist()
        try:
            rows.count()
            result_df = view.compute(view.resolve(rows.drop("_is_new")))
            facts_df = view.resolve(rows.where("_is_new").drop("_is_new"))
            writes = partial(target.result.upsert, result_df), partial(
                target.facts.append, facts_df
            )
            run_concurrently(self.spark, *writes)
        finally:
            rows.unpersist()

    def _absorb_in_steps(self, batch_df: DataFrame) -> None:
        """Merge a batch with a separate shuffle per step, which also distributes skewed groups."""
        facts_df = self.view.resolve(batch_df).persist()
        try:
            result_df = self._recomputed(facts_df)
            if self.view.grows_only or not self.result.exists():
                update = partial(self.result.upsert, result_df)
            else:
                stored_df = self.result.read(self._groups(facts_df))
                update = partial(
                    self.result.apply,
                    compare_versions(stored_df, result_df, self.view.key),
                )
            # The update reads the previously committed facts, so the writes are independent.
            run_concurrently(self.spark, update, partial(self.facts.append, facts_df))
        finally:
            facts_df.unpersist()

    def _groups(self, batch_df: DataFrame) -> DataFrame:
        return project(batch_df, *self.view.group)

    def _recomputed(self, batch_df: DataFrame) -> DataFrame:
        if self.facts.exists():
            batch_df = batch_df.unionByName(
                self.facts.unresolved(self._groups(batch_df))
            )
        return self.view.compute(self.view.resolve(batch_df))
