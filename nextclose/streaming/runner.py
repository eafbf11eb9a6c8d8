"""Read feeds as file streams and merge streams into materialized views.

Corrections may arrive years late and must not be dropped, so a watermark could never evict anything
from Spark's state store. State is instead persisted in tables and merged with ``foreachBatch``.
Checkpointing gives at-least-once delivery and the merge is idempotent, so a stream can restart
after any interruption without losing or double-counting rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nextclose.sources import storage
from nextclose.sources.stored_series import StoredSeries
from nextclose.sources.stored_tables import MaterializedView
from nextclose.sources.tables import Feed

AnyMaterializedView = MaterializedView | StoredSeries

BACKLOG_BATCHES = 3
# At a typical 128 MB per file, this caps each micro-batch of a large backlog at about 1 TB.
_MAX_FILES_PER_BATCH = 8192


def read_feed_stream(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    state_dir: str,
    num_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a feed as a file stream, splitting its backlog into about ``num_batches`` micro-batches.

    A directory is streamed in place, regardless of its file count. Spark cannot stream a path that
    points to a single file, so such a table is range-partitioned by arrival time and staged in
    ``state_dir``, once per version of the file.

    A checkpoint is valid for only one source, so the source is recorded in ``state_dir``. A later
    call raises ``ValueError`` if the path has changed or the file has become a directory.
    """
    path = feed.path(data_dir)
    source = {
        "path": storage.qualify_path(spark, path),
        "is_file": storage.is_file(spark, path),
    }
    _register_source(spark, state_dir, source)
    if source["is_file"]:
        staging_dir = storage.join_path(state_dir, "inbox")
        num_files = _stage_source_files(spark, feed, data_dir, staging_dir, num_batches)
        path = storage.join_path(staging_dir, "*")
    else:
        num_files = storage.count_files(spark, path)
    files_per_batch = min(
        max(math.ceil(num_files / num_batches), 1), _MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def _register_source(
    spark: SparkSession, state_dir: str, source: dict[str, object]
) -> None:
    metadata_path = storage.join_path(state_dir, "source.json")
    registered_source = storage.read_json(spark, metadata_path)
    if registered_source is None:
        storage.write_json(spark, metadata_path, source)
    elif registered_source != source:
        raise ValueError(
            f"{state_dir} follows the source {registered_source} and cannot go on with {source}; "
            "restore that source or start in a new output folder"
        )


def _stage_source_files(
    spark: SparkSession, feed: Feed, data_dir: str, staging_dir: str, num_batches: int
) -> int:
    """Split a single-file table into staged files, once per version, and return the file count."""
    source_df = feed.read(spark, data_dir)
    num_files = num_batches * max(1, source_df.rdd.getNumPartitions())
    version_dir = storage.join_path(
        staging_dir, storage.fingerprint(spark, feed.path(data_dir))
    )
    if not storage.exists(spark, storage.join_path(version_dir, "_SUCCESS")):
        # The row ID avoids skew by spreading a heavily duplicated record across several files.
        indexed_df = source_df.selectExpr("*", "monotonically_increasing_id() AS _row")
        partitioned_df = indexed_df.repartitionByRange(
            num_files, feed.arrival[0], "_row"
        ).drop("_row")
        storage.write_table(partitioned_df, version_dir)
    return num_files


def write_view_stream(
    stream_df: DataFrame, view: AnyMaterializedView, checkpoint_dir: str
) -> DataStreamWriter:
    """Return a writer that merges any stream into a view. Callers set the trigger and start it."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(lambda batch_df, _: view.absorb(batch_df))


def run_available_now(
    stream_df: DataFrame, view: AnyMaterializedView, checkpoint_dir: str
) -> DataFrame:
    """Merge all data that arrived since the last run, then stop and return the view's contents."""
    writer = write_view_stream(stream_df, view, checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
    if not view.exists():
        view.absorb(stream_df.sparkSession.createDataFrame([], stream_df.schema))
    return view.read()
