"""One boosted-tree model per index, all fitted in a single Spark job.

An index has one row per session, so its training set is bounded by the calendar and the workload
scales with the number of indexes. The data is partitioned by index and each task fits its models
locally. MLlib would need several cluster-wide jobs for every tree of every index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nextclose.functions import aggregates
from nextclose.models.boosting import Ensemble, History, boost_each
from nextclose.operators.columns import project, summarize
from nextclose.operators.evaluation import with_correctness_flag
from nextclose.operators.features import SESSION_KEY, feature_columns
from nextclose.operators.importance import gain_shares
from nextclose.session import ship_package, task_count
from nextclose.settings import Boosting, Study
from nextclose.sources.storage import materialize

LABELS = {"return": "target_return", "direction": "direction"}
MODEL_KEY = ("index_code", "model_kind")

_FIT_SCHEMA = """
    index_code STRING, model_kind STRING, train_rows BIGINT, test_rows BIGINT, base_score DOUBLE,
    sessions ARRAY<STRUCT<trade_date: DATE, actual: DOUBLE, forecast: DOUBLE>>,
    test_losses ARRAY<DOUBLE>,
    features ARRAY<STRUCT<feature: STRING, gain: DOUBLE>>
"""
_NODES_SCHEMA = """
    nodes ARRAY<STRUCT<tree_no: INT, node_no: INT, feature: STRING, threshold: DOUBLE,
                       gain: DOUBLE, leaf_value: DOUBLE>>
"""
# More tasks reduce skew from uneven history lengths, but leave fewer indexes to batch per task.
_TASKS_PER_CORE = 2
# Approximate size of a batch of indexes, in values stored per round (sessions plus node fields).
_FIT_BATCH_SIZE = 24_000


def fit_per_index(
    table: DataFrame,
    kind: str,
    study: Study = Study(),
    settings: Boosting = Boosting(),
    with_nodes: bool = True,
) -> DataFrame:
    """Fit a 'return' or 'direction' model per index of a feature table, split chronologically.

    Features that are entirely null in training, such as an empty slot, are excluded; other nulls
    are filled with 0. The training set is the study's training fraction of each index, or the
    leading rows flagged by an ``is_train`` column. Indexes with an empty training or test set are
    skipped.

    Returns one row per model, which the other functions in this module unpack. The ``nodes`` column
    dominates the row size, and Spark cannot prune it. Only :func:`as_stored_models` needs it.
    """
    feature_cols = feature_columns(table)
    split_cols = {"is_train"}.intersection(table.columns)
    rows = project(
        table, *SESSION_KEY, *feature_cols, *split_cols, label=f"double({LABELS[kind]})"
    )
    num_partitions = task_count(table.sparkSession, _TASKS_PER_CORE)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_batch in _batch_indexes(_iter_index_tables(batches), settings):
            yield from _fit_batch(
                index_batch, feature_cols, kind, study, settings, with_nodes
            )

    ship_package(table.sparkSession)
    sorted_rows = rows.repartition(num_partitions, "index_code").sortWithinPartitions(
        *SESSION_KEY
    )
    schema = f"{_FIT_SCHEMA}, {_NODES_SCHEMA}" if with_nodes else _FIT_SCHEMA
    return sorted_rows.mapInArrow(fit_partition, schema)


def _iter_index_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table of sessions per index. The input batches must be sorted by index."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["index_code"]).run_ends.tolist()]
        )
    )
    for _, index_runs in groupby(runs, lambda run: run["index_code"][0].as_py()):
        yield pa.Table.from_batches(list(index_runs))


def _batch_indexes(
    index_tables: Iterable[pa.Table], settings: Boosting
) -> Iterator[list[pa.Table]]:
    batch, size = [], 0
    for sessions in index_tables:
        batch.append(sessions)
        size += len(sessions) + 2 ** (settings.max_depth + 3)
        if size >= _FIT_BATCH_SIZE:
            yield batch
            batch, size = [], 0
    yield batch


def _fit_batch(
    index_batch: list[pa.Table],
    feature_cols: list[str],
    kind: str,
    study: Study,
    settings: Boosting,
    with_nodes: bool,
) -> Iterator[pa.RecordBatch]:
    datasets = []
    for sessions in index_batch:
        train_rows = study.train_rows(len(sessions))
        if "is_train" in sessions.column_names:
            train_rows = int(sessions["is_train"].to_numpy().sum())
        if not 0 < train_rows < len(sessions):
            continue
        usable_cols = [
            name
            for name in feature_cols
            if sessions[name][:train_rows].null_count < train_rows
        ]
        x = np.column_stack(
            [sessions[name].fill_null(0).to_numpy() for name in usable_cols]
        )
        history = History(x.astype(float), sessions["label"].to_numpy(), train_rows)
        datasets.append((sessions, usable_cols, history))
    if datasets:
        models = boost_each(
            [history for *_, history in datasets], kind == "direction", settings
        )
        for (sessions, usable_cols, history), model in zip(datasets, models):
            row = _model_row(sessions, usable_cols, history, kind, model)
            if with_nodes:
                row = row.append_column("nodes", _node_list(model, usable_cols))
            yield from row.to_batches()


def _model_row(
    sessions: pa.Table,
    feature_cols: list[str],
    history: History,
    kind: str,
    model: Ensemble,
) -> pa.Table:
    _, y, train_rows = history
    dates = sessions["trade_date"].combine_chunks()
    gains = np.bincount(
        model.feature.ravel(), model.gain.ravel(), minlength=len(feature_cols)
    )
    return pa.table(
        {
            "index_code": sessions["index_code"][:1],
            "model_kind": [kind],
            "train_rows": [train_rows],
            "test_rows": [len(sessions) - train_rows],
            "base_score": [model.base_score],
            "sessions": _singleton_list_array(
                trade_date=dates, actual=y, forecast=model.forecasts
            ),
            "test_losses": [model.test_losses],
            "features": _singleton_list_array(feature=feature_cols, gain=gains),
        }
    )


def _singleton_list_array(**fields: object) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _node_list(model: Ensemble, feature_cols: list[str]) -> pa.ListArray:
    is_split = model.gain > 0
    is_reachable = is_split[:, np.arange(is_split.shape[1]) // 2]
    is_reachable[:, 1] = True
    tree_no, node_no = np.nonzero(is_reachable)
    is_leaf = ~is_split[is_reachable]
    return _singleton_list_array(
        tree_no=tree_no.astype(np.int32),
        node_no=node_no.astype(np.int32),
        feature=pa.array(feature_cols).take(
            pa.array(model.feature[is_reachable], mask=is_leaf)
        ),
        threshold=pa.array(model.threshold[is_reachable], mask=is_leaf),
        gain=pa.array(model.gain[is_reachable], mask=is_leaf),
        leaf_value=pa.array(model.value[is_reachable], mask=~is_leaf),
    )


def _explode_sessions(fits: DataFrame, kind: str) -> DataFrame:
    rows = fits.where(f"model_kind = '{kind}'").selectExpr(
        "index_code", "train_rows", "posexplode(sessions) AS (place, session)"
    )
    return rows.selectExpr("index_code", "place < train_rows AS is_train", "session.*")


def return_forecasts(fits: DataFrame) -> DataFrame:
    """Extract the actual and predicted return of every session, including training sessions."""
    sessions = _explode_sessions(fits, "return")
    return project(
        sessions,
        *SESSION_KEY,
        "is_train",
        actual_return="actual",
        predicted_return="forecast",
    )


def direction_forecasts(fits: DataFrame) -> DataFrame:
    """Extract the direction, up probability and prediction for all training and test sessions."""
    sessions = _explode_sessions(fits, "direction")
    return with_correctness_flag(
        project(
            sessions,
            *SESSION_KEY,
            "is_train",
            direction="int(actual)",
            up_probability="forecast",
        )
    )


def last_forecasts(fits: DataFrame) -> DataFrame:
    """Return each model's ``forecast`` for its last session, and its training RMSE or log loss."""
    sessions = fits.selectExpr(
        *MODEL_KEY, "train_rows", "posexplode(sessions) AS (place, session)"
    )
    train_label = "if(place < train_rows, session.actual, NULL)"
    losses = (
        loss(train_label, "session.forecast")
        for loss in (aggregates.rmse, aggregates.log_loss)
    )
    return summarize(
        sessions,
        [*MODEL_KEY, "train_rows"],
        forecast="max_by(session.forecast, place)",
        train_loss=f"if(model_kind = 'return', {', '.join(losses)})",
    )


def held_out(forecasts: DataFrame) -> DataFrame:
    """Return only the forecasts for test sessions."""
    return forecasts.where("NOT is_train").drop("is_train")


def loss_curves(fits: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each model's test ``loss`` per ``round_no``: RMSE for returns, otherwise log loss."""
    losses_expr = "posexplode(test_losses) AS (round_no, loss)"
    return fits.selectExpr(*MODEL_KEY, "test_rows", *extra_cols, losses_expr)


def feature_importances(fits: DataFrame) -> DataFrame:
    """Return each input feature's share of its model's total split gain."""
    return gain_shares(fits.selectExpr(*MODEL_KEY, "inline(features)"), MODEL_KEY)


def as_stored_models(fits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert the fits to ``saved_models`` and ``tree_nodes`` tables for scoring later sessions.

    A model's ID is a hash of its index, kind and last training date, so it is stable across runs.

    This runs training once and materializes one row per node. Spark reads thousands of rows per
    batch, so with one row per model a task would hold every ensemble in its file in memory.
    """
    trained_through = "sessions[int(train_rows) - 1].trade_date"
    rows = fits.selectExpr(
        f"xxhash64(index_code, model_kind, {trained_through}) AS model_id",
        f"""struct(index_code, model_kind, {trained_through} AS trained_through, base_score,
                   features.feature AS features) AS model""",
        "posexplode(nodes) AS (place, node)",
    )
    rows = rows.selectExpr("model_id", "if(place = 0, model, NULL) AS model", "node.*")
    nodes = materialize(rows, "nodes")
    return nodes.where("model IS NOT NULL").select("model_id", "model.*"), nodes.drop(
        "model"
    )
