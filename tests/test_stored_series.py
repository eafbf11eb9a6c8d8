"""Compare incrementally maintained series views with a full recompute. All prices are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from nextclose.functions.series import Series
from nextclose.operators.columns import project
from nextclose.operators.deliveries import latest
from nextclose.sources import stored_series
from nextclose.sources.stored_series import SeriesView, StoredSeries
from nextclose.sources.stored_tables import Ledger
from tests.support import make_df, collect_tuples

PRICE_SCHEMA = "delivery BIGINT, name STRING, day DATE, price DOUBLE"
SERIES = Series(("name",), ("day",))


def with_previous(facts):
    return project(facts, "name", "day", "price", other=SERIES.lag("price"))


def with_next(facts):
    return project(facts, "name", "day", "price", other=SERIES.lead("price"))


def last_with_previous(facts):
    return latest(with_previous(facts), ["name"], ["day"])


def current(deliveries):
    return latest(deliveries, ["name", "day"], ["delivery"])


VIEWS = {
    compute.__name__: SeriesView(SERIES, current, compute, scope, usable="price > 0")
    for compute, scope in [
        (with_previous, stored_series.PREVIOUS_FACT_SCOPE),
        (with_next, stored_series.NEXT_FACT_SCOPE),
        (last_with_previous, stored_series.LAST_TWO_FACTS_SCOPE),
    ]
}


def follow(spark, view, folder):
    """Return stored and recomputed rows after each batch, failing one commit per table."""
    rng = random.Random(5)
    store = StoredSeries(spark, str(folder), view)
    all_rows = []
    results = []
    days = [
        date(2020 + month // 12, 1 + month % 12, day)
        for month in range(14)
        for day in (3, 9)
    ]
    for failing_table in "periods", "result", "facts", "":
        batch = [
            (
                rng.randrange(10**9),
                f"s{series_id}",
                rng.choice(days),
                rng.choice([None, rng.random()]),
            )
            for series_id in range(60)
            for _ in range(rng.randrange(2 + series_id // 4))
        ]
        all_rows += batch
        (folder / "fault").write_text(failing_table)
        if failing_table:
            with pytest.raises(RuntimeError, match="stopped"):
                store.absorb(make_df(spark, PRICE_SCHEMA, batch))
            (folder / "fault").write_text("")
        store.absorb(make_df(spark, PRICE_SCHEMA, batch))
        recomputed_df = view.compute(
            current(make_df(spark, PRICE_SCHEMA, all_rows)).where(view.usable)
        )
        results.append(
            [sorted(collect_tuples(df)) for df in (store.read(), recomputed_df)]
        )
    return results


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Update all views concurrently. A ``fault`` file names the table whose commit should fail."""
    original_append = Ledger.append

    def append_or_fail(self, df):
        table_path = Path(self.path)
        if (table_path.parent / "fault").read_text() == table_path.name:
            raise RuntimeError("stopped")
        original_append(self, df)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(VIEWS)) as pool:
        patch.setattr(Ledger, "append", append_or_fail)
        folders = {name: tmp_path_factory.mktemp(name) for name in VIEWS}
        return {
            name: pool.submit(follow, spark, VIEWS[name], folders[name])
            for name in VIEWS
        }


@pytest.mark.parametrize("name", VIEWS)
def test_late_corrected_and_nulled_facts_match_full_recompute_after_failures(
    outcomes, name
):
    for stored, recomputed in outcomes[name].result():
        assert stored == recomputed != []


def test_late_correction_scans_only_affected_and_adjacent_partitions(
    spark, tmp_path, monkeypatch
):
    # Two prices per year, with a trading halt from 2013 to 2015.
    years = [year for year in range(2010, 2021) if not 2013 <= year <= 2015]
    history = [
        (0, "A", date(year, month, 1), float(year))
        for year in years
        for month in (1, 7)
    ]
    store = StoredSeries(spark, str(tmp_path), VIEWS["with_previous"])
    store.absorb(make_df(spark, PRICE_SCHEMA, history))

    scanned = {"facts": set(), "periods": set(), "result": set()}
    original_scan = Ledger._scan

    def track_scan(self, record, partitions):
        scanned[Path(self.path).name].update(name[:7] for name in partitions)
        return original_scan(self, record, partitions)

    def get_written_months(table):
        return {
            folder.name[6:13]
            for folder in (tmp_path / table).glob("00000001-*/_part=*")
        }

    monkeypatch.setattr(Ledger, "_scan", track_scan)
    batch = [(1, "A", date(2012, 7, 1), 5.0), (2, "A", date(2021, 1, 1), 7.0)]
    changes = store.absorb(make_df(spark, PRICE_SCHEMA, batch))
    assert collect_tuples(
        changes.select("day", "change_kind", "new.price", "new.other"), "day"
    ) == [
        (date(2012, 7, 1), "update", 5, 2012),
        (date(2016, 1, 1), "update", 2016, 5),
        (date(2021, 1, 1), "insert", 7, 2020),
    ]
    assert scanned["facts"] == {"2012-01", "2012-07", "2016-01", "2020-07", "2021-01"}
    assert (
        scanned["result"]
        == get_written_months("result")
        == {"2012-07", "2016-01", "2021-01"}
    )
    assert get_written_months("facts") == {"2012-07", "2021-01"}
