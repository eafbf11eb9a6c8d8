"""Helpers for directories and small files on the cluster's shared file system.

Paths go through the Hadoop FileSystem API, so local paths, HDFS and object stores all work.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# For tables where storage size matters more than the slight speed advantage of the session's codec.
COMPACT_CODEC = "zstd"
# Matches names that do not start with "_", "." or "part-".
_NON_SPARK_OUTPUT_GLOB = "{[^_.p]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def shared_folder(spark: SparkSession) -> str:
    """Return the durable directory for intermediate tables, accessible to all executors.

    The directory is set by ``spark.checkpoint.dir``. Only a local session may leave it unset, in
    which case a temporary directory is used. Spark's own checkpoints are written there too.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="nextclose-")
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def resolve_save_mode(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> str:
    """Return the Spark save mode for creating or replacing the table at ``path``.

    Overwriting deletes the target's contents first. To prevent data loss from a wrong path, it is
    allowed only if the target is a directory containing nothing but Spark part files and markers,
    either at the top level or in its partition directories.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return "errorifexists"
    unexpected_paths = set(glob(spark, join_path(path, _NON_SPARK_OUTPUT_GLOB)))
    if partition_column:
        unexpected_paths -= set(glob(spark, join_path(path, f"{partition_column}=*")))
        unexpected_paths |= set(
            glob(
                spark, join_path(path, f"{partition_column}=*", _NON_SPARK_OUTPUT_GLOB)
            )
        )
    if fs.isFile(hadoop_path) or unexpected_paths:
        raise FileExistsError(
            f"{path} is not an earlier output, so it will not be replaced"
        )
    return "overwrite"


def write_table(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return the written rows."""
    df.write.parquet(
        path, mode=resolve_save_mode(df.sparkSession, path), compression=codec
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared directory so that it survives executor loss."""
    return write_table(df, new_folder(df.sparkSession, label), codec)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a directory recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash that changes when files under ``paths`` are added, removed or rewritten.

    It covers each data file's path, size and modification time. Files are listed but not opened.
    """
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    stats_df = files_df.selectExpr(
        "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr((paths, *stats_df.first())).encode()).hexdigest()[:16]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
