"""Job registry and output directory handling.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write files also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import logging
import pkgutil
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from nextclose.session import run_concurrently
from nextclose.sources import storage
from nextclose.sources.csv_files import write_csv

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_PACKAGES = ("nextclose.plans", "nextclose.streaming")

_log = logging.getLogger("nextclose")
_registry: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function as a CLI job under its own name."""
    _registry[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            importlib.import_module(f"{package}.{module.name}")
    return dict(sorted(_registry.items()))


class Output:
    """Writer for a job's output directory.

    Each table is written to a subdirectory with a fixed name. Writing it again overwrites only
    that table and leaves the rest of the directory unchanged.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.folder = (
            str(output_dir) if output_dir else storage.new_folder(spark, "output")
        )
        _log.info("publishing to %s", self.folder)

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return storage.join_path(self.folder, *parts)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV and return the written rows."""
        return write_csv(df, self.path(name))

    def csv_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables as CSV concurrently."""
        writes = (partial(self.csv, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as Parquet and return the written rows."""
        return storage.write_table(df, self.path(name))

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log summary metrics and write them to ``reports/<name>.json``."""
        _log.info("%s: %s", name, metrics)
        storage.write_json(self.spark, self.path("reports", f"{name}.json"), metrics)
