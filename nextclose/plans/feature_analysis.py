"""Exploratory analysis of the index features before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextclose.functions.aggregates import correlation
from nextclose.functions.series import Series
from nextclose.jobs import job
from nextclose.operators.columns import derive, melt, project, summarize
from nextclose.operators.features import SESSION_KEY, assemble_features, feature_columns
from nextclose.operators.splits import split_each_series
from nextclose.plans.datasets import IndexData
from nextclose.settings import Study
from nextclose.sources.tables import INDEX_SERIES


def pair_indicators_with_return(regression_df: DataFrame, study: Study) -> DataFrame:
    """Unpivot the lagged macro features to one row per session and indicator, with the label."""
    indicator_columns = [f"{name}_lag1" for name in study.macro_columns]
    id_columns = [*SESSION_KEY, "target_return"]
    long_df = melt(
        regression_df, id_columns, indicator_columns, "indicator", "indicator_value"
    )
    return project(
        long_df, *SESSION_KEY, "indicator", "indicator_value", "target_return"
    )


def _unpivot_features(features_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per session and feature, dropping nulls (only empty slots are null)."""
    long_df = melt(
        features_df,
        ["index_code", *id_columns],
        feature_columns(features_df),
        "feature",
        "value",
    )
    return long_df.where("value IS NOT NULL")


@job
def feature_vectors(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each session's direction features as an ordered array, with its label and split."""
    features_df = IndexData(spark, data_dir, study).features("direction")
    split_df = split_each_series(
        assemble_features(features_df), INDEX_SERIES, study.train_fraction
    )
    return project(split_df, *SESSION_KEY, "features", "direction", "is_train")


@job
def macro_vs_return(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Pair each lagged, standardized macro indicator with the index's next return, per session."""
    return pair_indicators_with_return(
        IndexData(spark, data_dir, study).features("return"), study
    )


@job
def feature_target_correlation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the correlation between each direction feature and the index's next return."""
    features_df = IndexData(spark, data_dir, study).features("direction")
    return summarize(
        _unpivot_features(features_df, "target_return"),
        ["index_code", "feature"],
        row_count="count(1)",
        correlation=correlation("value", "target_return"),
    )


@job
def feature_drift(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute per-feature train/test statistics and the share of test rows outside the train range.

    Tree models cannot extrapolate, so a high ``share_outside`` flags a feature that is no longer useful.
    """
    features_df = IndexData(spark, data_dir, study).features("direction")
    split_df = split_each_series(features_df, INDEX_SERIES, study.train_fraction)
    feature_series = Series(("index_code", "feature"), ("is_train",))
    with_train_range_df = derive(
        _unpivot_features(split_df, "is_train"),
        low=feature_series.whole("min(if(is_train, value, NULL))"),
        high=feature_series.whole("max(if(is_train, value, NULL))"),
    )
    is_out_of_range = "low - value > 1e-9D OR value - high > 1e-9D"
    return summarize(
        with_train_range_df.where("low IS NOT NULL"),
        feature_series.by,
        train_mean="avg(value) FILTER (WHERE is_train)",
        train_min="min(low)",
        train_max="max(high)",
        test_mean="avg(value) FILTER (WHERE NOT is_train)",
        share_outside=f"avg(int({is_out_of_range})) FILTER (WHERE NOT is_train)",
    )
