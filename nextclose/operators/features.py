"""Feature engineering: build model-ready tables from prices, index closes and macro series.

The standard mode has four sources of look-ahead bias: rolling label statistics include the current
row's label, leading gaps are backfilled, final revised macro values are used from the first day of
their period, and scaling is fit on both training and test rows. With ``point_in_time``, a row's
features use only data available at that session's close. Only metrics from that mode are a valid
measure of forecasting skill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nextclose.functions.scalars import array_of, change, direction, literal, quote
from nextclose.operators.bars import FIELDS, constituents, instrument_returns
from nextclose.operators.columns import (
    derive,
    with_direction_label,
    drop_incomplete,
    project,
    select_rename,
    summarize,
)
from nextclose.operators.joins import adaptive_lookup, pivot_wide
from nextclose.operators.macro import (
    GRID_SERIES,
    join_macro,
    join_point_in_time,
    pivot_macro,
)
from nextclose.operators.profile import MissingValueMonitor
from nextclose.operators.splits import split_each_series
from nextclose.operators.windows import (
    fill_gaps,
    forward_fill,
    forward_return,
    lag_features,
    zscore,
)
from nextclose.settings import Study
from nextclose.sources.storage import materialize
from nextclose.sources.tables import INDEX_SERIES, STOCK_SERIES

SESSION_KEY = ("index_code", "trade_date")
_NON_FEATURE_COLUMNS = (
    *SESSION_KEY,
    "ticker",
    "target_return",
    "direction",
    "is_train",
)


def feature_columns(df: DataFrame) -> list[str]:
    """Return the model input columns, excluding keys, labels and the train/test flag."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def assemble_features(df: DataFrame, output_col: str = "features") -> DataFrame:
    """Assemble each row's non-null feature values into an array of doubles, in column order."""
    feature_array = array_of(f"double({quote(name)})" for name in feature_columns(df))
    return derive(df, **{output_col: f"array_compact({feature_array})"})


def with_slot_tickers(
    features: DataFrame, catalog: DataFrame, study: Study
) -> DataFrame:
    """Add the constituent ``ticker`` for each slot-return ``feature``; null for other features."""
    feature_names = array_of(map(literal, study.slot_columns("return_lag1")))
    index_constituents = constituents(catalog, study.slots)
    slot_tickers = project(
        index_constituents,
        "index_code",
        "ticker",
        feature=f"get({feature_names}, slot - 1)",
    )
    joined = features.join(slot_tickers, ["index_code", "feature"], "left")
    return project(joined, *features.columns, "ticker")


def _slot_pivot_columns(
    study: Study, fields: Sequence[str]
) -> dict[str, tuple[int, str]]:
    return {
        study.slot_columns(field)[slot]: (slot + 1, FIELDS[field])
        for slot in range(study.slots)
        for field in fields
    }


def price_panel(
    constituent_bars: DataFrame, study: Study, fields: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Pivot ``constituent_bars`` to one row per index and date, with ``sNN_<field>`` columns.

    No shuffle is needed if the bars are already partitioned by index or by date.
    """
    return pivot_wide(
        constituent_bars, SESSION_KEY, "slot", _slot_pivot_columns(study, fields)
    )


def index_target(levels: DataFrame, with_newest: bool = False) -> DataFrame:
    """Return ``index_close`` and the next-session return for sessions where it is known.

    ``with_newest`` also keeps each index's latest session with a close, which has no label yet.
    """
    closes = select_rename(levels, {"close_price": "index_close"}, kept=SESSION_KEY)
    labelled = forward_return(closes, INDEX_SERIES, {"index_close": "target_return"})
    if not with_newest:
        return drop_incomplete(labelled, ["target_return"])
    latest_close_date = INDEX_SERIES.whole(
        "max(if(index_close IS NULL, NULL, trade_date))"
    )
    flagged = derive(labelled, is_newest=f"trade_date = {latest_close_date}")
    return flagged.where("target_return IS NOT NULL OR is_newest").drop("is_newest")


def attach_target(panel: DataFrame, target: DataFrame) -> DataFrame:
    """Inner-join a pivoted price panel to its labels on the session key.

    Constituent history may start long before the index does. Wide rows outside each index's
    labelled date range are filtered out before the join shuffles them.
    """
    date_ranges = summarize(
        target, ["index_code"], _born="min(trade_date)", _ended="max(trade_date)"
    )
    bounded_panel = adaptive_lookup(
        panel, materialize(date_ranges, "lives"), "index_code", spread_by="trade_date"
    )
    bounded_panel = bounded_panel.where("trade_date BETWEEN _born AND _ended").drop(
        "_born", "_ended"
    )
    return bounded_panel.join(target, list(SESSION_KEY))


def labelled_panel(
    constituent_bars: DataFrame,
    target: DataFrame,
    study: Study,
    fields: Sequence[str] = tuple(FIELDS),
) -> DataFrame:
    """Combine :func:`price_panel` and :func:`attach_target` by pivoting the label as slot 0.

    This avoids a join, and the result stays partitioned by index, so the wide rows are never
    shuffled. A session whose return is not yet known is kept even if it has no bar.
    """
    label_specs = {name: (0, name) for name in ("index_close", "target_return")}
    bars = project(
        constituent_bars, *SESSION_KEY, "slot", *(FIELDS[field] for field in fields)
    )
    long_df = bars.unionByName(derive(target, slot="0"), allowMissingColumns=True)
    column_specs = _slot_pivot_columns(study, fields) | label_specs
    wide_df = pivot_wide(
        long_df.repartition("index_code"),
        SESSION_KEY,
        "slot",
        column_specs,
        has_bar="max(slot) > 0",
    )
    keep_condition = "index_close IS NOT NULL AND (has_bar OR target_return IS NULL)"
    return wide_df.where(keep_condition).drop("has_bar")


def macro_grid(
    observations: DataFrame, study: Study, monitor: MissingValueMonitor | None = None
) -> DataFrame:
    """Pivot the study's macro series on the union of their dates; forward-fill, then backfill."""
    grid = pivot_macro(observations, study.macro_series)
    if monitor:
        grid = monitor(grid, "before_filling")
    return fill_gaps(grid, GRID_SERIES, study.macro_columns)


def modeling_dataset(labelled: DataFrame, grid: DataFrame) -> DataFrame:
    """Join the macro grid to labelled sessions on the exact date and fill missing values.

    A missing bar is forward-filled, so its return is 0 and the next bar reflects the full change.
    """
    joined = join_macro(labelled, grid)
    value_cols = [name for name in joined.columns if name not in SESSION_KEY]
    fill_cols = [
        name for name in value_cols if name not in ("index_close", "target_return")
    ]
    return project(
        fill_gaps(joined, INDEX_SERIES, fill_cols), *SESSION_KEY, *value_cols
    )


def point_in_time_dataset(
    labelled: DataFrame, releases: DataFrame, calendar: DataFrame, study: Study
) -> DataFrame:
    """Forward-fill closes in labelled sessions (no backfill) and join point-in-time macro data."""
    filled = forward_fill(labelled, INDEX_SERIES, study.slot_columns("close"))
    return join_point_in_time(filled, releases, study.macro_series, calendar)


def regression_features(
    dataset: DataFrame,
    study: Study,
    point_in_time: bool = False,
    monitor: MissingValueMonitor | None = None,
    is_train: str | None = None,
) -> DataFrame:
    """Build features for forecasting an index's next return, standardizing the macro features.

    With ``point_in_time``, pass a :func:`point_in_time_dataset`. The result then has ``is_train``,
    scaling is fit on training rows only, and indexes without training rows are dropped. Each index
    is split by ``study.train_fraction``, unless ``is_train`` provides a custom SQL predicate.
    """
    window_size = study.window
    macro_exprs = _macro_lags(study)
    for name in map(str.lower, study.averaged_series):
        macro_exprs[f"{name}_ma{window_size}"] = INDEX_SERIES.rolling_mean(
            quote(name), window_size
        )
    for name in map(str.lower, study.volatile_series):
        macro_exprs[f"{name}_std{window_size}"] = INDEX_SERIES.rolling_std(
            quote(name), window_size
        )
    expressions = (
        macro_exprs | _label_statistics(study, point_in_time) | _update_flags(study)
    )
    features = _derive_complete_features(
        dataset, expressions, study, point_in_time, monitor
    )
    if not point_in_time:
        return zscore(features, INDEX_SERIES, list(macro_exprs))
    if is_train:
        features = derive(features, is_train=is_train)
    else:
        features = split_each_series(features, INDEX_SERIES, study.train_fraction)
    scaled = zscore(features, INDEX_SERIES, list(macro_exprs), fit_on="is_train")
    return drop_incomplete(scaled, list(macro_exprs))


def classification_features(
    dataset: DataFrame,
    study: Study,
    point_in_time: bool = False,
    monitor: MissingValueMonitor | None = None,
) -> DataFrame:
    """Build the ``direction`` label and the unscaled features for forecasting it.

    With ``point_in_time``, pass a :func:`point_in_time_dataset`.
    """
    expressions = {
        "direction": direction("target_return"),
        **_macro_lags(study),
        **{
            f"{name}_pct_change": INDEX_SERIES.change(quote(name))
            for name in study.macro_columns
        },
        **_label_statistics(study, point_in_time),
        "index_close_lag1": INDEX_SERIES.lag("index_close"),
        **_update_flags(study),
    }
    return _derive_complete_features(
        dataset, expressions, study, point_in_time, monitor
    )


def _macro_lags(study: Study) -> dict[str, str]:
    return {
        f"{name}_lag1": INDEX_SERIES.lag(quote(name)) for name in study.macro_columns
    }


def _update_flags(study: Study) -> dict[str, str]:
    names = map(str.lower, study.flagged_series)
    return {f"{name}_updated": INDEX_SERIES.changed(quote(name)) for name in names}


def _label_statistics(study: Study, point_in_time: bool) -> dict[str, str]:
    window_size = study.window
    lag = 1 if point_in_time else 0
    return {
        f"target_mean{window_size}": INDEX_SERIES.rolling_mean(
            "target_return", window_size, lag
        ),
        f"target_std{window_size}": INDEX_SERIES.rolling_std(
            "target_return", window_size, lag
        ),
    }


def _derive_complete_features(
    dataset: DataFrame,
    expressions: dict[str, str],
    study: Study,
    point_in_time: bool,
    monitor: MissingValueMonitor | None,
) -> DataFrame:
    """Compute ``expressions`` and the lagged slot returns, then drop rows with missing features.

    Standard mode also requires the current and lagged return of every slot that has closes.
    Point-in-time mode cannot know which slots will have closes later, so slot returns may be null.
    """
    close_cols = study.slot_columns("close")
    features = derive(dataset, **expressions)
    for lag in (1, 2):
        features = lag_features(features, INDEX_SERIES, close_cols, lag)
    return_exprs = {
        name: change(f"{close_col}_lag1", f"{close_col}_lag2")
        for name, close_col in zip(study.slot_columns("return_lag1"), close_cols)
    }

    # Filter on the divisors instead of the returns: Catalyst infers a constraint for every
    # subset of the derived columns in a filter, which takes minutes for twenty slots.
    conditions = [
        f"{quote(name)} IS NOT NULL"
        for name in expressions
        if name not in _NON_FEATURE_COLUMNS
    ]
    if not point_in_time:
        conditions += [
            f"({name} IS NULL OR {name}_lag1 != 0 AND {name}_lag2 != 0)"
            for name in close_cols
        ]
    keep_cols = [*SESSION_KEY, "target_return", *expressions]
    features = project(
        features, *keep_cols, **return_exprs, is_complete=" AND ".join(conditions)
    )
    if monitor:
        features = monitor(
            features,
            "before_dropping",
            [*keep_cols, *return_exprs],
            "is_complete IS NOT TRUE",
        )
    return features.where("is_complete").drop("is_complete")


def build_stock_features(
    bars: DataFrame,
    releases: DataFrame,
    calendar: DataFrame,
    study: Study,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build leakage-free features and next-session labels for all stocks; drop rows with nulls.

    If ``num_partitions`` is set, rows are repartitioned evenly before the macro join widens them.
    """
    window_size = study.window
    return_exprs = {
        "return_lag1": STOCK_SERIES.lag("stock_return"),
        f"return_mean{window_size}": STOCK_SERIES.rolling_mean(
            "stock_return", window_size
        ),
        f"return_std{window_size}": STOCK_SERIES.rolling_std(
            "stock_return", window_size
        ),
    }
    features = derive(
        instrument_returns(bars),
        **return_exprs,
        target_return=STOCK_SERIES.lead("stock_return"),
    )
    if num_partitions:
        features = features.repartition(num_partitions, "ticker", "trade_date")
    features = join_point_in_time(features, releases, study.macro_series, calendar)
    columns = [
        "ticker",
        "trade_date",
        "stock_return",
        *return_exprs,
        *study.macro_columns,
        "target_return",
    ]
    return with_direction_label(drop_incomplete(project(features, *columns)))
