"""Properties of the physical plans that keep the jobs efficient on a cluster."""

import re

import pytest

from nextclose.jobs import all_jobs
from nextclose.models import stored
from nextclose.plans import ticks
from nextclose.plans.datasets import IndexData
from nextclose.sources.tables import SAVED_MODELS, TREE_NODES

# Unpartitioned windows are allowed only over tables with one row per date, month or slice.
BOUNDED_WINDOW_PATTERN = (
    r"windowspecdefinition\((obs_date|calendar_date|month_start|trade_date)#\d+ ASC"
)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_use_column_pruning_filter_pushdown_and_map_side_dedup(
    spark, sample_dir
):
    plan_text = plan(IndexData(spark, sample_dir).features("return"))
    (scan,) = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "bar_id" in line
    ]
    assert "open_price" not in scan and "volume" not in scan
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(trade_date,2015-08-01\)", scan
    )
    assert re.search(
        r"WindowGroupLimit \[ticker#\d+, trade_date#\d+\].*Partial", plan_text
    )


@pytest.fixture
def no_auto_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("kind", ["return", "direction"])
def test_wide_panel_is_not_shuffled_after_pivot(
    spark, sample_dir, no_auto_broadcast, kind
):
    plan_text = plan(IndexData(spark, sample_dir).features(kind))
    above_pivot, pivot, _ = plan_text.partition("partial_max")
    assert pivot and "Exchange" not in above_pivot


def test_loss_curves_aggregate_tree_outputs_before_shuffle(
    spark, rough_dir, no_auto_broadcast
):
    *above_joins, _ = plan(
        all_jobs()["saved_model_loss_curves"](spark, rough_dir)
    ).split("ShuffledHashJoin")
    assert len(above_joins) == 2
    assert not any(
        "Exchange" in fragment.rpartition("partial_")[2] for fragment in above_joins
    )


def test_model_join_does_not_shuffle_sessions(spark, rough_dir, no_auto_broadcast):
    models, nodes = (
        table.read(spark, rough_dir) for table in (SAVED_MODELS, TREE_NODES)
    )
    columns = "string(id) AS index_code", "date_from_unix_date(int(id)) AS trade_date"
    sessions = spark.range(3).selectExpr(*columns, "double(id) AS target_return")
    plan_text = plan(stored._Ensembles(models, nodes, {"return": sessions}).visits())
    above_sessions, scan, _ = plan_text.partition("Range")
    assert scan and "Exchange" not in above_sessions


def test_tick_feature_scaling_does_not_recompute_windows(spark, rough_dir):
    plan_text = plan(ticks.tick_feature_table(spark, rough_dir, slice_rows=100))
    assert "Window" not in plan_text and "hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        ticks.tick_returns,
        ticks.tick_rolling_stats,
        ticks.tick_gap_fill,
        ticks.tick_change_flags,
        ticks.tick_chronological_split,
        ticks.tick_feature_table,
    ],
)
def test_no_window_spans_all_ticks_of_a_ticker(spark, rough_dir, job, monkeypatch):
    monkeypatch.setattr(ticks, "materialize", lambda df, label: df)
    plan_text = plan(job(spark, rough_dir, slice_rows=100))
    unsliced_windows = re.finditer(
        r"windowspecdefinition\(ticker#\d+, tick_time", plan_text
    )
    assert re.search(r"windowspecdefinition\(ticker#\d+, _slice", plan_text)
    for window in unsliced_windows:
        input_plan = plan_text[window.end() :].partition("FileScan")[0]
        assert (
            "Filter (pmod(xxhash64(" in input_plan
        ), "only the landmarks may be ranked whole"
