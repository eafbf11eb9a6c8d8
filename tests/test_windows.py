"""Tests for window operators on series short enough to verify by hand."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextclose import Series
from nextclose.operators import windows
from nextclose.operators.splits import split_each_series
from tests.support import close, make_df

SERIES = Series(("name",), ("step",))
VALUES_WITH_NULLS = st.lists(st.none() | st.integers(-3, 3), max_size=8)
_ = None


def table(spark, *series):
    rows = [
        (n, step, x) for n, values in enumerate(series) for step, x in enumerate(values)
    ]
    return make_df(spark, "name INT, step INT, `a.b` DOUBLE", rows[::-1])


def apply_to_series(spark, operator, values, *args):
    """Return the operator's output for one series, placed between two others to detect leakage."""
    df = operator(table(spark, [9, 8], values, [7, 6]), SERIES, {"a.b": "out"}, *args)
    return [row.out for row in df.where("name = 1").orderBy("step").collect()]


@pytest.mark.parametrize(
    ("operator", "values", "wanted"),
    [
        (windows.forward_return, [100, 110, 110, 99], [0.1, 0, -0.1, _]),
        (windows.lag_features, [1, _, 3], [_, 1, _]),
        (windows.pct_change, [2, 0, 0, 5], [_, -1, _, _]),
        (windows.lagged_returns, [10, 10, 12, 15], [_, _, 0, 0.2]),
        (windows.rolling_mean, [1, 2, 3, _, 5, 6, 7], [_, _, 2, _, _, _, 6]),
        (windows.rolling_std, [1, 2, 3, 3, 3], [_, _, 1, math.sqrt(1 / 3), 0]),
        (windows.change_flag, [5, 5, 6, _, 6], [1, 0, 1, 1, 1]),
        (windows.forward_fill, [_, 1, _, 3, _], [_, 1, 1, 3, 3]),
        (windows.backward_fill, [_, 1, _, 3, _], [1, 1, 3, 3, _]),
        (windows.fill_gaps, [_, 1, _, 3, _], [1, 1, 1, 3, 3]),
        (windows.zscore, [1, _, 2, 3], [-math.sqrt(1.5), _, 0, math.sqrt(1.5)]),
    ],
)
def test_operator_returns_expected_values(spark, operator, values, wanted):
    assert close(apply_to_series(spark, operator, values), wanted)


@pytest.mark.parametrize("size", [2, 4, 5])
def test_rolling_statistics_with_custom_window_size(spark, size):
    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, _, 2.0, 6.0]
    frames = [values[max(0, end - size) : end] for end in range(1, len(values) + 1)]
    pairs = [
        (windows.rolling_mean, statistics.mean),
        (windows.rolling_std, statistics.stdev),
    ]
    for operator, statistic in pairs:
        expected = [
            statistic(f) if len(f) == size and _ not in f else _ for f in frames
        ]
        assert close(apply_to_series(spark, operator, values, size), expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(VALUES_WITH_NULLS, max_size=3), st.integers(1, 5))
def test_fill_gaps_is_idempotent_and_independent_of_partitioning(
    spark, series, num_partitions
):
    df = table(spark, *series)
    filled_once = windows.fill_gaps(df.repartition(num_partitions), SERIES, ["a.b"])
    chained = windows.backward_fill(
        windows.forward_fill(df, SERIES, ["a.b"]), SERIES, ["a.b"]
    )
    filled_twice = windows.fill_gaps(filled_once, SERIES, ["a.b"])
    assert (
        sorted(filled_once.collect())
        == sorted(chained.collect())
        == sorted(filled_twice.collect())
    )


def test_constant_series_has_exactly_zero_zscore_and_std(spark):
    assert apply_to_series(spark, windows.zscore, [0.1] * 7) == [0] * 7
    assert apply_to_series(spark, windows.rolling_std, [0.1] * 4) == [_, _, 0, 0]


def test_std_and_zscore_are_numerically_stable_for_large_values(spark):
    values = [1e13 + delta for delta in (0.25, 0.5, 1.5)]
    assert close(
        apply_to_series(spark, windows.rolling_std, values)[-1],
        statistics.stdev(values),
    )
    assert close(
        apply_to_series(spark, windows.zscore, values),
        apply_to_series(spark, windows.zscore, [1, 2, 6]),
    )


def test_zscore_is_fitted_only_on_rows_matching_filter(spark):
    assert apply_to_series(spark, windows.zscore, [1, 3, 100], "step < 2") == [
        -1,
        1,
        98,
    ]
    assert apply_to_series(spark, windows.zscore, [4, 4, 6], "step < 2") == [0, 0, 2]
    assert apply_to_series(spark, windows.zscore, [4, 5], "false") == [_, _]


def test_output_columns_use_default_suffix_unless_mapped(spark):
    df = table(spark, [1])
    assert windows.lag_features(df, SERIES, ["a.b"], 2).columns[-1] == "a.b_lag2"
    assert windows.forward_fill(df, SERIES, ["a.b"]).columns == df.columns
    with pytest.raises(TypeError):
        windows.lag_features(df, SERIES, "a.b")


@pytest.mark.parametrize(
    ("share", "wanted"), [(0.8, [0, 3, 4, 8, 80]), (0.29, [0, 1, 1, 3, 29])]
)
def test_split_assigns_earliest_rows_of_each_series_to_training(spark, share, wanted):
    df = table(spark, *([0] * length for length in (1, 4, 5, 11, 100)))
    for row in split_each_series(df, SERIES, share).collect():
        assert row.is_train == (row.step < wanted[row.name])
