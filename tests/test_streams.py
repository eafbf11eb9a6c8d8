"""Incremental file ingestion and failure recovery for every stream. All values are synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nextclose.sources import tables
from nextclose.sources.stored_tables import Ledger
from nextclose.streaming import feeds
from tests.markets import DAYS, EVENING, market
from tests.support import make_arrow_table, close, collect_tuples

MAY, SECOND, THIRD = DAYS[:3]


def timestamp_at(minute):
    return datetime(2024, 5, 1, 10, minute)


def bar(bar_id, close_price):
    return bar_id, "A", MAY, 1, 1, 1, close_price, 10 * bar_id, EVENING


def make_tick(minute, price):
    return minute, "A", timestamp_at(minute), price, 1, EVENING


def level(level_id, day, close_price):
    return level_id, "X", day, close_price, EVENING


def make_release(obs_id, period, value):
    return obs_id, "S", period, value, DAYS[9]


def forecast(forecast_id, day, predicted_return, up_probability):
    return forecast_id, 7, "X", day, predicted_return, up_probability, EVENING


# For each stream: its source table and four (input row, expected full result) pairs.
SCENARIOS = {
    feeds.stream_bar_upsert: (
        tables.STOCK_BARS,
        (bar(2, 5), [("A", MAY, 2, 5, 20, 5, 1, False)]),
        (bar(2, 5), [("A", MAY, 2, 5, 20, 5, 1, False)]),
        (bar(3, None), [("A", MAY, 3, None, 30, 5, 2, True)]),
        (bar(1, math.nan), [("A", MAY, 3, None, 30, None, 3, False)]),
    ),
    feeds.stream_intraday_bars: (
        tables.PRICE_TICKS,
        (make_tick(3, 4), [("A", timestamp_at(0), 4, 4, 4, 4, 1, 1)]),
        (make_tick(3, 4), [("A", timestamp_at(0), 4, 4, 4, 4, 1, 1)]),
        (make_tick(1, 6), [("A", timestamp_at(0), 6, 6, 4, 4, 2, 2)]),
        (
            make_tick(5, 1),
            [
                ("A", timestamp_at(0), 6, 6, 4, 4, 2, 2),
                ("A", timestamp_at(5), 1, 1, 1, 1, 1, 1),
            ],
        ),
    ),
    feeds.stream_ticker_state: (
        tables.PRICE_TICKS,
        (make_tick(9, 0), []),
        (make_tick(3, 6), [("A", timestamp_at(3), 6, None, None, None, None)]),
        (make_tick(1, 2), [("A", timestamp_at(3), 6, 2, None, None, None)]),
        (make_tick(2, 4), [("A", timestamp_at(3), 6, 0.5, 1, 4, 2)]),
    ),
    feeds.stream_index_labels: (
        tables.INDEX_LEVELS,
        (level(1, MAY, 2), [("X", MAY, 2, None, None, None)]),
        (level(2, MAY, 4), [("X", MAY, 4, None, None, None)]),
        (
            level(3, THIRD, 6),
            [("X", MAY, 4, THIRD, 0.5, 1), ("X", THIRD, 6, None, None, None)],
        ),
        (
            level(4, SECOND, 3),
            [
                ("X", MAY, 4, SECOND, -0.25, 0),
                ("X", SECOND, 3, THIRD, 1, 1),
                ("X", THIRD, 6, None, None, None),
            ],
        ),
    ),
    feeds.stream_macro_latest: (
        tables.MACRO_OBSERVATIONS,
        (make_release(1, MAY, 2), [("S", MAY, 2, None, None, None)]),
        (make_release(2, SECOND, 3), [("S", SECOND, 3, MAY, 2, 0.5)]),
        (make_release(3, SECOND, None), [("S", MAY, 2, None, None, None)]),
        (make_release(4, MAY, None), []),
    ),
    # The index doubles and then halves.
    feeds.stream_forecast_monitor: (
        tables.FORECAST_LOG,
        (forecast(1, MAY, 0, None), [(7, MAY, 1, 1, 0, None)]),
        (forecast(2, MAY, 0.5, 0.9), [(7, MAY, 1, 0.5, 1, 1)]),
        (forecast(3, SECOND, 0, 0.6), [(7, MAY, 2, 0.5, 2, 0.5)]),
        (forecast(1, MAY, 0, None), [(7, MAY, 2, 0.5, 2, 0.5)]),
    ),
}


def follow(spark, stream, folder):
    """Return the result after each input file. The third fails mid-batch and is retried."""
    source, *steps = SCENARIOS[stream]
    source_dir = Path(source.path(folder))
    fault_file = folder / "fault"
    results = []
    source_dir.mkdir()
    if source is not tables.INDEX_LEVELS:
        closes = [level(1, MAY, 1), level(2, SECOND, 2), level(3, THIRD, 1)]
        levels = tables.INDEX_LEVELS
        pq.write_table(make_arrow_table(levels.schema, closes), levels.path(folder))
    for i, (record, _) in enumerate(steps):
        pq.write_table(
            make_arrow_table(source.schema, [record]), source_dir / f"{i}.parquet"
        )
        if i == 2:
            fault_file.write_text(
                ["facts", "result"][list(SCENARIOS).index(stream) % 2]
            )
            with pytest.raises(StreamingQueryException, match="stopped"):
                stream(spark, str(folder), str(folder))
        fault_file.write_text("")
        result = stream(spark, str(folder), str(folder))
        results.append(collect_tuples(result, *result.columns[:2]))
    return results


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all scenarios concurrently. A ``fault`` file names the table whose commit should fail."""
    original_append = Ledger.append

    def append_or_fail(self, df):
        table_path = Path(self.path)
        if (table_path.parents[1] / "fault").read_text() == table_path.name:
            raise RuntimeError("stopped")
        original_append(self, df)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(SCENARIOS)
    ) as pool:
        patch.setattr(Ledger, "append", append_or_fail)
        folders = {stream: tmp_path_factory.mktemp("feed") for stream in SCENARIOS}
        return {
            stream: pool.submit(follow, spark, stream, folders[stream])
            for stream in SCENARIOS
        }


@pytest.mark.parametrize("stream", SCENARIOS)
def test_stream_ingests_new_files_and_recovers_from_failure(outcomes, stream):
    actual = outcomes[stream].result()
    assert close(actual, [expected for _, expected in SCENARIOS[stream][1:]]), actual


def test_checkpoint_rejects_different_source(spark, tmp_path):
    feeds.stream_macro_latest(spark, market(tmp_path / "first"), str(tmp_path))
    with pytest.raises(ValueError, match="cannot go on with"):
        feeds.stream_macro_latest(spark, market(tmp_path / "second"), str(tmp_path))
