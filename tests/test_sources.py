"""Tests for table scans, CSV I/O, shared storage and persisted tables."""

import math
import os
from collections import Counter
from datetime import date, datetime
from types import SimpleNamespace

import pytest

from nextclose.operators.columns import summarize
from nextclose.sources import storage, stored_tables
from nextclose.sources.csv_files import read_csv, write_csv
from nextclose.sources.stored_tables import KeyedTable, Partitioning
from nextclose.sources.tables import scan_bars, scan_macro
from tests.support import make_df, collect_tuples, write_tables

FIRST, LAST = date(2024, 5, 1), date(2024, 5, 2)
BY_ID = Partitioning(("id",), buckets=2)


def test_end_date_is_exclusive_for_price_scans_and_inclusive_for_macro_scans(
    spark, tmp_path
):
    noon = datetime(2024, 5, 2, 12)
    records = [
        ("A", FIRST, 1.0),
        ("A", FIRST, math.inf),
        ("A", LAST, 2.0),
        ("a", FIRST, 3.0),
    ]
    data_dir = write_tables(
        tmp_path,
        stock_bars=[
            (n, t, d, 1, 1, 1, x, 1, noon) for n, (t, d, x) in enumerate(records)
        ],
        macro_observations=[(n, *row, LAST) for n, row in enumerate(records)],
    )
    bars = scan_bars(spark, data_dir, ["A", "absent"], FIRST, LAST)
    assert collect_tuples(bars.select("trade_date", "close_price")) == [(FIRST, None)]
    observations = scan_macro(spark, data_dir, ["A"], FIRST, LAST).select(
        "obs_date", "obs_value"
    )
    assert collect_tuples(observations, "obs_date") == [(FIRST, None), (LAST, 2.0)]
    assert scan_bars(spark, data_dir, []).isEmpty()


def test_csv_round_trips_values_and_overwrites_previous_output(spark, tmp_path):
    # Synthetic strings covering CSV quoting and escaping edge cases.
    texts = ["", None, " a ", 'q"t', '"', "a,b", "a\\", "#a", "null", "Ø€"]
    texts += ["a\nb", "a\r\nb", "\r"]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, None]
    timestamp = datetime(2024, 5, 1, 9, 30, 0, 123456)
    rows = [
        (n, text, numbers[n % 4], 2**62, FIRST, timestamp)
        for n, text in enumerate(texts)
    ]
    df = make_df(
        spark, "n INT, t STRING, x DOUBLE, v BIGINT, d DATE, at TIMESTAMP_NTZ", rows
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_tuples(write_csv(df.coalesce(1), str(tmp_path / "out")), "n") == rows
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text(encoding="utf-8").startswith("n,t,x,v,d,at\n")
    assert "\n1,,4.9E-324,4611686018427387904,2024-05-01," in file.read_text(
        encoding="utf-8"
    )


@pytest.mark.parametrize("name", ["notes.txt", "prices.csv", "partners"])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("kept")
    for write in (write_csv, storage.write_table):
        for target in (tmp_path, tmp_path / name):
            with pytest.raises(FileExistsError):
                write(spark.range(1), str(target))
    assert (tmp_path / name).read_text() == "kept"


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Date,n,x\n2024-05-01 00:00:00,1,\n2024-05-02 00:00:00,,2.5\n"
    )
    df = read_csv(
        spark, str(tmp_path / "in.csv"), date_columns=["Date"], multi_line=False
    )
    assert df.dtypes == [("Date", "date"), ("n", "int"), ("x", "double")]
    assert collect_tuples(df) == [(FIRST, 1, None), (LAST, None, 2.5)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_upsert_preserves_last_committed_state(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], BY_ID)
    table.upsert(spark.range(2).selectExpr("id", "'old' AS v"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(8).selectExpr(
                "id", "if(id = 7, raise_error('stopped'), '') AS v"
            )
        )
    reopened = KeyedTable(spark, str(tmp_path), ["id"], BY_ID)
    assert collect_tuples(reopened.read(), "id") == [(0, "old"), (1, "old")]
    reopened.upsert(spark.range(1, 3).selectExpr("id", "'new' AS v"))
    assert collect_tuples(reopened.read(), "id") == [(0, "old"), (1, "new"), (2, "new")]


def test_compaction_limits_commits_read_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "COMMITS_PER_PARTITION", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"], BY_ID)
    for version in range(5):
        table.upsert(
            spark.range(version, version + 2).selectExpr("id", f"{version} AS v")
        )
    assert [v for _, v in collect_tuples(table.read(), "id")] == [0, 1, 2, 3, 4, 4]
    assert collect_tuples(table.read(spark.range(3, 5)), "id") == [(3, 3), (4, 4)]
    scanned_dirs = {tuple(file.split("/")[-3:-1]) for file in table.read().inputFiles()}
    assert max(Counter(partition for _, partition in scanned_dirs).values()) <= 2


def test_late_correction_does_not_read_or_rewrite_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "COMMITS_PER_PARTITION", 1)
    table = KeyedTable(
        spark, str(tmp_path), ["id", "day"], Partitioning(("id",), "day")
    )
    corrected_date = date(2016, 3, 1)
    untouched_date = date(2020, 7, 1)

    def merge_rows(*rows):
        batch = make_df(spark, "id INT, day DATE, v BIGINT", rows)
        table.merge(
            batch, lambda combined_df: summarize(combined_df, ["id", "day"], v="sum(v)")
        )

    merge_rows((1, corrected_date, 1), (1, untouched_date, 2), (1, FIRST, 3))
    (untouched_file,) = tmp_path.glob("*/_part=2020-07.0/*.parquet")
    original_bytes = untouched_file.read_bytes()
    # Corrupt the file so that any read of this month's partition fails.
    untouched_file.write_bytes(b"x" * len(original_bytes))
    merge_rows((1, corrected_date, 10), (1, FIRST, 30), (1, LAST, 4))
    assert list(tmp_path.glob("*/_part=2020-07.0/*.parquet")) == [untouched_file]
    untouched_file.write_bytes(original_bytes)
    assert [row[2] for row in collect_tuples(table.read(), "day")] == [11, 2, 33, 4]
    assert len(table.read().inputFiles()) == 3


def test_non_broadcast_lookup_uses_original_bucket_count(spark, tmp_path, monkeypatch):
    KeyedTable(spark, str(tmp_path), ["id"], BY_ID).upsert(spark.range(50))
    monkeypatch.setattr(stored_tables, "MAX_BROADCAST_ROWS", 0)
    reopened = KeyedTable(
        spark, str(tmp_path), ["id"], Partitioning(("id",), buckets=7)
    )
    assert collect_tuples(reopened.read(spark.range(30, 70)), "id") == collect_tuples(
        spark.range(30, 50)
    )


def test_fingerprint_changes_when_file_is_rewritten_with_same_size(spark, tmp_path):
    file = tmp_path / "year=2024" / "part-0.parquet"
    table_dir = str(tmp_path)
    file.parent.mkdir()
    file.write_text("1")
    original_fingerprint = storage.fingerprint(spark, table_dir)
    mtime = file.stat().st_mtime
    assert storage.fingerprint(spark, table_dir) == original_fingerprint
    file.write_text("2")
    os.utime(file, (mtime + 1, mtime + 1))
    assert storage.fingerprint(spark, table_dir) != original_fingerprint
