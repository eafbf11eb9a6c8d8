"""Test column, join, calendar, alignment, split and profile operators on handwritten rows."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from nextclose import Series
from nextclose.functions.scalars import literal
from nextclose.operators import columns, joins, profile
from nextclose.operators.bars import pivot_bars
from nextclose.operators.calendar import explode_date_range
from nextclose.operators.deliveries import compare_versions, get_last_n_rows
from nextclose.operators.macro import align_macro, point_in_time_releases
from nextclose.operators.splits import date_blocks, split_by_date
from nextclose.sources.tables import MACRO_OBSERVATIONS
from tests.support import make_df, collect_tuples


def may(day):
    return date(2024, 5, day)


def make_calendar(spark, *days):
    return make_df(spark, "calendar_date DATE", [(day,) for day in days])


def test_select_drop_and_rename_columns(spark):
    df = make_df(
        spark, "day INT, `B.K_close` INT, B_return INT, gdp INT, gdp_updated INT", []
    )
    selected_df = columns.select_matching(
        df, ["gdp"], ["_close"], exclude=["gdp_updated"], kept=["day"]
    )
    assert selected_df.columns == ["day", "B.K_close", "gdp"]
    remaining_df = columns.drop_matching(df, ["_close", "_return"], ["gdp"])
    assert remaining_df.columns == ["day", "gdp_updated"]
    assert columns.select_rename(df, {"B.K_close": "a`b"}).columns == ["a`b"]


def test_literal_escapes_quotes_and_backslashes(spark):
    values = ['it\'s \\ "odd" \\u0041\n', 1e-9, -3, may(1), datetime(2024, 5, 1, 9, 30)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_parse_dates_accepts_timestamps_and_rejects_invalid_dates(spark):
    df = make_df(
        spark, "day STRING", [("2024-05-01",), ("2024-05-02 00:00:00",), (None,)]
    )
    assert collect_tuples(columns.parse_dates(df, ["day"])) == [
        (may(1),),
        (may(2),),
        (None,),
    ]
    with pytest.raises(PySparkException, match="not a date: 2024-02-30"):
        columns.parse_dates(
            make_df(spark, "day STRING", [("2024-02-30",)]), ["day"]
        ).collect()


def test_zero_return_is_not_labelled_up(spark):
    df = make_df(spark, "target_return DOUBLE", [(0.1,), (0.0,), (-0.1,), (None,)])
    assert [row.direction for row in columns.with_direction_label(df).collect()] == [
        1,
        0,
        0,
        None,
    ]


def test_profiles_distinguish_nulls_from_non_finite_values(spark):
    df = make_df(
        spark,
        "a STRING, b DOUBLE",
        [("", 0.0), (None, None), ("x", math.nan), ("y", -2.0)],
    )
    assert collect_tuples(profile.null_counts(df)) == [
        ("a", 4, 1, 0, 2),
        ("b", 4, 1, 1, 2),
    ]
    assert collect_tuples(profile.table_profile(df)) == [(4, 2, ["a", "b"], 2, 2)]
    clean_df = columns.null_non_finite(df)
    assert collect_tuples(profile.value_range(clean_df, "b")) == [
        (2, -2.0, 0.0, 0, 1, 1)
    ]
    assert columns.drop_incomplete(clean_df).count() == 2


def test_pivot_bars_acts_as_outer_join_on_date(spark):
    rows = [("A.B", may(1), 1.0), ("C", may(2), 2.0), ("unlisted", may(3), 3.0)]
    bars = make_df(spark, "ticker STRING, trade_date DATE, close_price DOUBLE", rows)
    wide_df = pivot_bars(bars, ["A.B", "C"], ["close"])
    assert wide_df.columns == ["trade_date", "A.B_close", "C_close"]
    assert collect_tuples(wide_df, "trade_date") == [
        (may(1), 1.0, None),
        (may(2), None, 2.0),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [3, 1000])
def test_skew_safe_joins_match_plain_join_for_both_strategies(
    spark, max_broadcast_rows
):
    facts = spark.range(300).selectExpr("if(id < 150, 0, id div 10) AS k", "id")
    lookup_df = spark.range(40).selectExpr(
        "if(id < 20, 0, id) AS k", "id AS subscriber"
    )
    fan_out_df = joins.fan_out_join(facts, lookup_df, "k", "id", max_broadcast_rows)
    assert sorted(collect_tuples(fan_out_df)) == sorted(
        collect_tuples(facts.join(lookup_df, "k"))
    )
    key_counts = facts.groupBy("k").count()
    joined_df = joins.join_per_key(
        facts, key_counts, ["k"], "count", max_broadcast_rows
    )
    assert sorted(collect_tuples(joined_df)) == sorted(
        collect_tuples(facts.join(key_counts, "k"))
    )


def test_explode_date_range_emits_one_row_per_calendar_date_in_range(spark):
    days = [date(2023, 12, 31), may(1), may(2), date(2024, 6, 1)]
    bounds = [None, date(1900, 1, 1), *days, may(20), date(2999, 1, 1)]
    ranges = [(start, end) for start in bounds for end in bounds]
    exploded_df = explode_date_range(
        make_df(spark, "a DATE, b DATE", ranges), make_calendar(spark, *days), "a", "b"
    )
    expected = [
        (a, b, d)
        for a, b in ranges
        for d in days
        if (a or date.min) <= d < (b or date.max)
    ]
    assert sorted(collect_tuples(exploded_df), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    ("match", "wanted"), [("exact", [1, 1, 1, 3]), ("asof", [None, 1, 2, 3])]
)
def test_only_asof_join_keeps_weekend_observations(spark, match, wanted):
    observations = [(may(1), 1), (date(2024, 6, 1), 2), (date(2024, 7, 1), 3)]
    sessions = [
        (date(2024, 4, 30),),
        (may(1),),
        (date(2024, 6, 3),),
        (date(2024, 7, 1),),
    ]
    daily_df = make_df(spark, "day DATE", sessions)
    macro_df = make_df(spark, "obs_date DATE, x INT", observations)
    aligned_df = align_macro(daily_df, macro_df, Series((), ("day",)), match)
    assert [x for _, x in collect_tuples(aligned_df, "day")] == wanted


def test_point_in_time_values_reflect_releases_revisions_and_withdrawals(spark):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    history = [
        (march, 1.0, 1),
        (april, 2.0, 3),
        (march, 1.1, 4),
        (april, None, 5),
        (april, 2.2, 7),
    ]
    rows = [
        (n, "s", period, value, may(day))
        for n, (period, value, day) in enumerate(history)
    ]
    releases = make_df(spark, MACRO_OBSERVATIONS.schema, rows)
    as_of_rows = point_in_time_releases(
        releases, make_calendar(spark, *map(may, range(1, 9)))
    ).collect()
    values = {row.calendar_date.day: row.obs_value for row in as_of_rows}
    assert values == {2: 1.0, 3: 1.0, 4: 2.0, 5: 2.0, 6: 1.1, 7: 1.1, 8: 2.2}
    assert {(row.obs_date, row.final_value) for row in as_of_rows} == {
        (march, 1.1),
        (april, 2.2),
    }


@pytest.mark.parametrize(
    ("days", "training_days"),
    [([1, 2, 3, 4, 5], 4), ([1, 2, 3, 4, 4], 3), ([1] * 9 + [2], 0)],
)
def test_rows_with_same_date_stay_in_same_split(spark, days, training_days):
    split_df = split_by_date(
        make_df(spark, "day DATE", [(may(day),) for day in days]), "day"
    )
    assert collect_tuples(split_df, "day") == [
        (may(day), day <= training_days) for day in days
    ]


def test_date_blocks_are_balanced_by_distinct_dates(spark):
    df = make_df(
        spark, "day DATE", [(may(day),) for day in [1, 1, 1, 2, 3, 4, 5, 6, 7]]
    )
    assert [row[-1] for row in collect_tuples(date_blocks(df, "day", 3), "day")] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    with pytest.raises(TypeError):
        date_blocks(df.selectExpr("timestamp(day) AS day"), "day", 3)


def test_get_last_n_rows_counts_duplicates_once(spark):
    df = make_df(spark, "k INT, t INT", [(1, 1), (1, 2), (1, 3), (1, 3), (2, 1)])
    assert collect_tuples(get_last_n_rows(df, Series(("k",), ("t",)), 2), "k", "t") == [
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_compare_versions_is_null_safe(spark):
    old_df = make_df(spark, "k INT, v INT", [(1, None), (2, 5), (3, None)])
    new_df = make_df(spark, "k INT, v INT", [(1, None), (2, None), (4, None)])
    changes = compare_versions(old_df, new_df, ["k"]).select("k", "change_kind")
    assert collect_tuples(changes, "k") == [(2, "update"), (3, "delete"), (4, "insert")]
