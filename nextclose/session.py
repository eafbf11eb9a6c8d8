"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from nextclose.sources import storage

Result = TypeVar("Result")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The price panel has 110 columns, above the default whole-stage codegen limit of 100.
    "spark.sql.codegen.maxFields": "256",
}
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    # Each sort and aggregation in a task allocates a new memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Allow files of a few megabytes to be split across multiple cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a few thousand local directories is faster than launching a Spark job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
_MAX_CONCURRENT_ACTIONS = 8

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for the jobs. No job requires this tuning.

    Args:
        master: Spark master URL. Omit it under ``spark-submit``, which supplies it. A local
            master also enables the single-machine defaults.
        settings: Spark settings that add to or override the defaults.
    """
    builder = SparkSession.builder.appName("nextclose").config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_DEFAULTS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return a partition count for CPU-bound work on small data, which AQE would coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(name, source)
    path = storage.new_folder(spark, __package__) + ".zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
