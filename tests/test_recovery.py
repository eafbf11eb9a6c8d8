"""Failure recovery and idempotency of jobs that persist files or state."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from nextclose.plans import quality, stores, ticks
from nextclose.sources.stored_series import StoredSeries
from nextclose.sources.stored_tables import KeyedTable, Ledger, MaterializedView
from nextclose.sources.tables import MACRO_OBSERVATIONS, STOCK_BARS
from nextclose.streaming import feeds
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_query,
    make_df,
    collect_tuples,
)


def list_part_files(directory):
    return sorted(path.name for path in Path(directory).glob("part-*"))


def report(output_dir, name):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


@pytest.mark.parametrize(
    ("owner", "method"), [(KeyedTable, "upsert"), (Ledger, "append")]
)
def test_stream_resumes_after_mid_batch_failure(
    spark, rough_dir, tmp_path, monkeypatch, owner, method
):
    original = getattr(owner, method)
    commits_dir = tmp_path / "current_closes/checkpoint/commits"

    def fail_in_second_batch(self, df):
        is_result_log = isinstance(self, Ledger) and self.path.endswith("result")
        if (commits_dir / "0").exists() and not is_result_log:
            raise RuntimeError("stopped")
        original(self, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(owner, method, fail_in_second_batch)
        feeds.stream_bar_upsert(spark, rough_dir, str(tmp_path))
    resumed_df = feeds.stream_bar_upsert(spark, rough_dir, str(tmp_path))
    assert_same_rows(
        resumed_df.toArrow(), run_reference_query(rough_dir, "stream_bar_upsert")
    )
    assert sorted(path.name for path in commits_dir.glob("[0-9]")) == ["0", "1", "2"]


def test_stream_ingests_files_added_between_runs(spark, tmp_path):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    source_dir = Path(MACRO_OBSERVATIONS.path(tmp_path))
    source_dir.mkdir()

    def write_observation(obs_id, series, period, value):
        rows = [(obs_id, series, period, value, date(2024, 5, obs_id))]
        pq.write_table(
            make_arrow_table(MACRO_OBSERVATIONS.schema, rows),
            source_dir / f"{obs_id}.parquet",
        )

    def run_stream():
        result = feeds.stream_macro_latest(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_tuples(
            result.select("series", "obs_value", "pct_change"), "series"
        )

    write_observation(1, "a", march, 1.0)
    write_observation(3, "a", april, 2.0)
    write_observation(4, "b", april, 5.0)
    assert run_stream() == [("a", 2.0, 1.0), ("b", 5.0, None)]
    write_observation(2, "a", april, 9.0)
    write_observation(5, "b", april, None)
    assert run_stream() == [("a", 2.0, 1.0)]
    assert not (tmp_path / "out/macro_latest/inbox").exists()


def test_bar_store_is_independent_of_batch_order(spark, rough_dir, tmp_path):
    store = KeyedTable(spark, str(tmp_path), STOCK_BARS.key, stores.BAR_PARTITIONS)
    bars = STOCK_BARS.read(spark, rough_dir)
    for batch_filter in ("fetched_at >= '2024-09-01'", "fetched_at < '2024-10-01'"):
        stores.merge_bars(store, bars.where(batch_filter))
    assert_same_rows(
        store.read().toArrow(), run_reference_query(rough_dir, "bar_store_upsert")
    )


def test_late_releases_can_add_and_remove_versions(spark, tmp_path):
    history = MaterializedView(spark, str(tmp_path), stores.MACRO_HISTORY)

    def merge_and_read_versions(*releases):
        rows = [
            (n, "s", date(2024, 1, 1), value, date(2024, 5, day))
            for n, value, day in releases
        ]
        history.absorb(make_df(spark, MACRO_OBSERVATIONS.schema, rows))
        return [row.obs_value for row in history.read().orderBy("version_no").collect()]

    assert merge_and_read_versions((1, 1.0, 1), (2, 1.0, 9)) == [1.0]
    assert merge_and_read_versions((3, 2.0, 5)) == [1.0, 2.0, 1.0]
    assert merge_and_read_versions((3, 2.0, 5), (4, 1.0, 5)) == [1.0]


def test_refresh_updates_stored_returns_idempotently(spark, rough_dir, tmp_path):
    assert not stores.stock_returns_refresh(spark, rough_dir, str(tmp_path)).isEmpty()
    assert stores.stock_returns_refresh(spark, rough_dir, str(tmp_path)).isEmpty()
    stored_df = StoredSeries(
        spark, str(tmp_path / "stock_returns"), stores.STOCK_RETURNS
    ).read()
    assert_same_rows(
        stored_df.toArrow(), run_reference_query(rough_dir, "stock_returns")
    )


def test_validation_splits_distinct_bars_into_valid_and_quarantined(
    spark, rough_dir, tmp_path
):
    quarantined_df = quality.bar_validation(spark, rough_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "valid_bars"))
    assert (
        valid_df.count() + quarantined_df.count()
        == STOCK_BARS.read(spark, rough_dir).distinct().count()
    )
    assert report(tmp_path, "quarantined_bars") == dict(
        collect_tuples(quarantined_df.groupBy("reason").count())
    )


def test_exported_tick_file_names_sort_chronologically(spark, rough_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    for slice_rows in (10_000, 100):
        row_count = ticks.ticks_sorted_export(
            spark, rough_dir, str(tmp_path), slice_rows
        ).count()
        files = [
            tmp_path / "sorted_ticks" / name
            for name in list_part_files(tmp_path / "sorted_ticks")
        ]
        row_numbers = [
            n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
        ]
        assert row_numbers == list(range(row_count))
    assert len(files) > 1 or spark.sparkContext.defaultParallelism < 3
    assert (tmp_path / "notes.txt").exists()
