"""Sliced windows match a single window over the full series while using small, balanced slices."""

import statistics
from itertools import accumulate

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from nextclose import Series
from nextclose.operators import slicing, windows
from nextclose.operators.slicing import slice_series
from tests.support import close, make_df

SERIES = Series(("name",), ("step",))
RUNS = st.lists(
    st.tuples(st.sampled_from([None, 0.0, 1.5, -2.0]), st.integers(1, 40)),
    min_size=3,
    max_size=8,
)


def brute_force(values):
    non_null = [value for value in values if value is not None]
    forward_filled = list(
        accumulate(values, lambda last, value: last if value is None else value)
    )
    zero_indices = [i for i, value in enumerate(values) if value == 0]
    stddev = statistics.pstdev(non_null) if non_null else 0
    for i, value in enumerate(values):
        yield [
            forward_filled[i],
            forward_filled[i - 3] if i >= 3 else None,
            values[i + 2] if i + 2 < len(values) else None,
            non_null[0] if non_null else None,
            i + 1,
            len(values),
            min(
                (i - zero_index for zero_index in zero_indices if zero_index <= i),
                default=None,
            ),
            (
                None
                if value is None
                else (value - statistics.mean(non_null)) / (stddev or 1)
            ),
        ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@example(runs=[(None, 70), (0.0, 1), (None, 90), (1.5, 60), (-2.0, 30)], slice_rows=1)
@given(runs=RUNS, slice_rows=st.integers(1, 30))
def test_sliced_windows_match_brute_force(spark, runs, slice_rows):
    values = [value for value, length in runs for _ in range(length)]
    series = {None: values, "reversed": values[::-1], "short": [1.0, None]}
    rows = [
        (name, step, x)
        for name, series_values in series.items()
        for step, x in enumerate(series_values)
    ]
    df = make_df(spark, "name STRING, step INT, x DOUBLE", rows + rows[:9])

    sliced = slice_series(
        df, SERIES, before=3, after=2, drop_repeats=True, slice_rows=slice_rows
    )
    result = (
        sliced.carry_first(filled=slicing.last_known("x"))
        .apply(windows.lag_features, ["filled"], 3)
        .derive(ahead=sliced.within.lead("x", 2))
        .carry(
            opening=slicing.first_non_null("x"),
            seen=slicing.running_sum("1"),
            total=slicing.series_sum("1"),
            since_zero=slicing.rows_since("x = 0"),
            z=slicing.z_score("x"),
        )
    )
    actual = result.rows().orderBy("step").collect()
    for name, series_values in series.items():
        assert close(
            [list(row)[3:] for row in actual if row.name == name],
            list(brute_force(series_values)),
        )


@pytest.mark.parametrize("by", [("name",), ()])
def test_rows_with_same_timestamp_are_sliced_evenly(spark, by):
    skewed_df = spark.range(30_000).selectExpr("'hot' AS name", "0 AS moment", "id")
    sliced = slice_series(
        skewed_df, Series(by, ("moment", "id")), 2, 1, slice_rows=1280
    )
    slice_sizes = [
        row["count"] for row in sliced.df.groupBy("_slice").count().collect()
    ]
    assert max(slice_sizes) < 2 * 1280
    assert len(slice_sizes) <= sliced.max_slices
    assert sum(slice_sizes) < 1.1 * 30_000
    assert sliced.rows().count() == 30_000


def test_slice_count_is_bounded_regardless_of_input_size(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_LANDMARKS", 640)
    large_df = spark.range(100_000).selectExpr("'hot' AS name", "id AS step")
    assert (
        slice_series(large_df, SERIES, slice_rows=64)
        .df.select("_slice")
        .distinct()
        .count()
        <= 12
    )


@pytest.mark.parametrize("by", [("name",), ()])
@pytest.mark.parametrize("before", [0, 2])
def test_plan_size_grows_logarithmically_with_slice_count(spark, by, before):
    def count_plan_comparisons(row_count):
        df = spark.range(row_count).selectExpr("id % 2 AS name", "id AS step")
        sliced = slice_series(df, Series(by, ("step",)), before, slice_rows=64)
        result = sliced.carry(seen=slicing.running_sum("1")).rows()
        return result._jdf.queryExecution().optimizedPlan().toString().count("<= ")

    assert 0 < count_plan_comparisons(2**16) < 4 * count_plan_comparisons(2**8)
