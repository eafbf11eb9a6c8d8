"""Test that the price panel is built without shuffling bars after the fan-out to indexes."""

import pytest

from nextclose.operators.bars import group_overlapping_indexes
from nextclose.operators.joins import fan_out_join
from nextclose.plans.datasets import IndexData
from tests.support import make_df, collect_tuples


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bars_are_not_shuffled_after_fan_out_join(spark, rough_dir):
    above_join, join, _ = plan(IndexData(spark, rough_dir).price_panel()).partition(
        "HashJoin"
    )
    assert join and "Exchange" not in above_join


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (2, True), (1, False)])
def test_fan_out_join_matches_plain_join_at_any_broadcast_limit(
    spark, limit, is_broadcast
):
    facts = make_df(
        spark, "day INT, ticker STRING", [(1, "A"), (2, "B"), (3, None), (4, "C")]
    )
    constituent_rows = [
        ("X", 1, "A"),
        ("X", 1, "A"),
        (None, 2, "A"),
        ("Y", None, "B"),
        ("Z", 1, None),
    ]
    constituents = make_df(
        spark, "code STRING, slot INT, ticker STRING", constituent_rows
    )
    joined_df = fan_out_join(facts, constituents, "ticker", "day", limit)
    non_key_columns = ["day", "code", "slot"]
    assert joined_df.columns == ["ticker", *non_key_columns]
    assert ("BroadcastHashJoin" in plan(joined_df)) == is_broadcast
    assert collect_tuples(joined_df, *non_key_columns) == collect_tuples(
        facts.join(constituents, "ticker"), *non_key_columns
    )


def test_overlapping_indexes_form_groups_of_bounded_size(spark):
    constituents = spark.range(403).selectExpr(
        "id AS index_code",
        "explode(array(if(id < 3, 'RARE', 'COMMON'), string(id))) AS ticker",
    )
    groups = (
        group_overlapping_indexes(constituents, 20)
        .toPandas()
        .set_index("index_code")
        .family
    )
    assert sorted(groups.index) == list(range(403))
    assert groups[[0, 1, 2]].nunique() == 1
    assert groups.nunique() == 21 and groups.value_counts().max() < 40
