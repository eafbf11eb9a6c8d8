"""Compare a study with custom series, slots and window against a pandas reference for one index."""

from datetime import date

import numpy as np
import pytest

from nextclose import Study
from nextclose.plans.datasets import IndexData
from tests.support import run_reference_query

MACRO_NAMES = ["CPI.flat", "M2"]


def build_pandas_reference_dataset(data_dir, study):
    """Build the modeling dataset for index ^MAIN, whose first two tickers are HOT and hot."""

    def load_pivoted(query_name, date_col, key_col, value_col, keys):
        pdf = run_reference_query(data_dir, query_name).to_pandas()
        pdf = pdf[
            pdf[key_col].isin(keys) & pdf[date_col].between(study.start, study.end)
        ]
        return pdf.pivot(index=date_col, columns=key_col, values=value_col).sort_index()

    level = load_pivoted(
        "current_levels", "trade_date", "index_code", "index_close", ["^MAIN"]
    )["^MAIN"]
    label = (level.shift(-1) / level.replace(0, np.nan) - 1).dropna().rename("label")
    closes = load_pivoted(
        "current_bars", "trade_date", "ticker", "close_price", ["HOT", "hot"]
    )
    macro = (
        load_pivoted("current_macro", "obs_date", "series", "obs_value", MACRO_NAMES)
        .ffill()
        .bfill()
    )
    return closes.join(label, how="inner").join(macro).sort_index().ffill().bfill()


@pytest.mark.parametrize("window", [2, 6])
def test_custom_study_return_features_match_pandas(spark, rough_dir, window):
    study = Study(
        start=date(2024, 6, 9),
        end=date(2024, 11, 17),
        slots=2,
        macro_series=tuple(MACRO_NAMES),
        averaged_series=("M2",),
        volatile_series=(),
        flagged_series=("CPI.flat",),
        window=window,
    )
    features_df = (
        IndexData(spark, rough_dir, study)
        .features("return")
        .where("index_code = '^MAIN'")
    )
    actual = (
        features_df.drop("index_code").toPandas().set_index("trade_date").sort_index()
    )

    sessions = build_pandas_reference_dataset(rough_dir, study)
    returns = (
        sessions[["HOT", "hot"]] / sessions[["HOT", "hot"]].shift().replace(0, np.nan)
        - 1
    )
    expected = returns.assign(
        **{
            "target_return": sessions.label,
            "cpi.flat_lag1": 0,
            "m2_lag1": sessions.M2.shift(),
            f"m2_ma{window}": sessions.M2.rolling(window).mean(),
            f"target_mean{window}": sessions.label.rolling(window).mean(),
            f"target_std{window}": sessions.label.rolling(window).apply(
                lambda x: x.std()
            ),
            "cpi.flat_updated": 0,
            "s01_return_lag1": returns.HOT.shift(),
            "s02_return_lag1": returns.hot.shift(),
        }
    )
    expected = expected.dropna().drop(columns=["HOT", "hot"])
    for name in ("m2_lag1", f"m2_ma{window}"):
        expected[name] = (expected[name] - expected[name].mean()) / expected[name].std(
            ddof=0
        )

    assert (list(actual.columns), list(actual.index)) == (
        list(expected.columns),
        list(expected.index),
    )
    assert len(actual) > 50
    np.testing.assert_allclose(actual, expected, atol=1e-10)
