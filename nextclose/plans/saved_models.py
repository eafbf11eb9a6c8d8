"""Batch inference and explainability jobs for saved tree ensembles. No model is retrained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.scalars import direction, logistic
from nextclose.jobs import job
from nextclose.models import stored
from nextclose.operators.columns import project
from nextclose.operators.importance import extreme_features
from nextclose.plans.datasets import IndexData
from nextclose.settings import Study
from nextclose.sources.tables import SAVED_MODELS, TREE_NODES

_FORECAST_KEY = ("model_id", "trade_date", "index_code")


def _load_ensembles(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    return SAVED_MODELS.read(spark, model_dir), TREE_NODES.read(spark, model_dir)


def _predict_margins(
    data: IndexData, model_dir: str | None, model_kind: str
) -> DataFrame:
    models, nodes = _load_ensembles(data.spark, model_dir or data.data_dir)
    return stored.margins(models, nodes, {model_kind: data.features(model_kind)})


@job
def score_returns(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Forecast next returns with each saved return model on sessions after its training period.

    Models are read from ``model_dir``, which defaults to ``data_dir``.
    """
    margins = _predict_margins(IndexData(spark, data_dir, study), model_dir, "return")
    return project(
        margins, *_FORECAST_KEY, actual_return="actual", predicted_return="margin"
    )


@job
def score_directions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Forecast the next direction and its probability with each saved direction model."""
    return project(
        _predict_margins(IndexData(spark, data_dir, study), model_dir, "direction"),
        *_FORECAST_KEY,
        direction="int(actual)",
        up_probability=logistic("margin"),
        predicted_direction=direction("margin"),
    )


@job
def saved_model_loss_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Compute each saved model's loss per boosting round on sessions after its training period."""
    feature_tables = IndexData(spark, data_dir, study).both_feature_tables()
    return stored.loss_curves(
        *_load_ensembles(spark, model_dir or data_dir), feature_tables
    )


@job
def forecast_contributions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Decompose each saved model's forecasts into a baseline plus per-feature contributions."""
    feature_tables = IndexData(spark, data_dir, study).both_feature_tables()
    return stored.contributions(
        *_load_ensembles(spark, model_dir or data_dir), feature_tables
    )


@job
def gain_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's feature importances from the mean gain per split."""
    return stored.gain_importances(*_load_ensembles(spark, data_dir))


@job
def top_and_bottom_features(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most and ``k`` least important features of each saved model."""
    return extreme_features(gain_importances(spark, data_dir), ["model_id"], k)
