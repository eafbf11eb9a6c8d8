"""Datasets for index forecasting, from the price panel to the feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nextclose.jobs import Output, job
from nextclose.operators import features
from nextclose.operators.bars import FIELDS, constituent_bars, constituents
from nextclose.operators.calendar import build_calendar
from nextclose.operators.macro import GRID_SERIES
from nextclose.operators.profile import MissingValueMonitor
from nextclose.operators.windows import sort_by_time
from nextclose.session import task_count
from nextclose.settings import Study
from nextclose.sources.storage import materialize
from nextclose.sources.tables import (
    INDEX_CATALOG,
    INDEX_LEVELS,
    INDEX_SERIES,
    MACRO_OBSERVATIONS,
    scan_bars,
    scan_index,
    scan_macro,
)

FEATURE_BUILDERS = {
    "return": features.regression_features,
    "direction": features.classification_features,
}


@dataclass(frozen=True)
class IndexData:
    """Builds the index datasets for a data directory as lazily evaluated DataFrames."""

    spark: SparkSession
    data_dir: str
    study: Study = Study()

    def bars(self) -> DataFrame:
        """Read the current version of each bar in the study period."""
        return scan_bars(
            self.spark, self.data_dir, start=self.study.start, end=self.study.end
        )

    def catalog(self) -> DataFrame:
        """Read the catalog of indexes and their constituents."""
        return INDEX_CATALOG.read(self.spark, self.data_dir)

    def listings(self) -> DataFrame:
        """Return the ticker in each of the study's constituent slots, per index."""
        return constituents(self.catalog(), self.study.slots)

    def macro_figures(self) -> DataFrame:
        """Read the final values of the headline macro series in the study period."""
        study = self.study
        return scan_macro(
            self.spark, self.data_dir, study.macro_series, study.start, study.end
        )

    def price_panel(self, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
        """Pivot each index's constituent bars to wide format.

        Bars are repartitioned by date first, so their per-index copies are never shuffled.
        """
        bars_df = self.bars().repartition(task_count(self.spark), "trade_date")
        return features.price_panel(
            constituent_bars(bars_df, self.listings()), self.study, fields
        )

    def index_target(
        self, monitor: MissingValueMonitor | None = None, with_newest: bool = False
    ) -> DataFrame:
        """Return each index's closes and next-session returns.

        Set ``with_newest`` to include the latest close, which has no label yet.
        """
        levels_df = scan_index(
            self.spark, self.data_dir, start=self.study.start, end=self.study.end
        )
        if monitor:
            levels_df = monitor(levels_df.repartition("index_code"), "closes")
        return features.index_target(levels_df, with_newest)

    def panel_with_target(
        self, fields: Sequence[str] = tuple(FIELDS), with_newest: bool = False
    ) -> DataFrame:
        """Build the labelled price panel for sessions that have both prices and a label."""
        sessions_df = INDEX_LEVELS.read(self.spark, self.data_dir)
        bars_df = constituent_bars(self.bars(), self.listings(), sessions_df)
        target_df = self.index_target(with_newest=with_newest)
        return features.labelled_panel(bars_df, target_df, self.study, fields)

    def macro_grid(self, monitor: MissingValueMonitor | None = None) -> DataFrame:
        """Pivot the headline macro series to wide format and fill missing values."""
        return features.macro_grid(self.macro_figures(), self.study, monitor)

    def modeling_dataset(self, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
        """Combine prices, label and macro indicators per session, and fill missing values."""
        return features.modeling_dataset(
            self.panel_with_target(fields), self.macro_grid()
        )

    def point_in_time_dataset(self, with_newest: bool = False) -> DataFrame:
        """Combine each session's label with the closes and macro values known as of its close."""
        return features.point_in_time_dataset(
            self.panel_with_target(["close"], with_newest),
            MACRO_OBSERVATIONS.read(self.spark, self.data_dir),
            build_calendar(INDEX_LEVELS.read(self.spark, self.data_dir), "trade_date"),
            self.study,
        )

    def features(
        self,
        kind: str,
        point_in_time: bool = False,
        monitor: MissingValueMonitor | None = None,
    ) -> DataFrame:
        """Build the feature table for the 'return' or 'direction' models."""
        if point_in_time:
            dataset = self.point_in_time_dataset()
        else:
            dataset = self.modeling_dataset(["close"])
        return FEATURE_BUILDERS[kind](dataset, self.study, point_in_time, monitor)

    def both_feature_tables(self) -> dict[str, DataFrame]:
        """Build each model kind's feature table, eagerly materializing their shared input."""
        dataset = materialize(self.modeling_dataset(["close"]), "modeling_dataset")
        return {
            kind: builder(dataset, self.study)
            for kind, builder in FEATURE_BUILDERS.items()
        }


def export_dataset(
    output: Output, name: str, df: DataFrame, monitor: MissingValueMonitor | None = None
) -> DataFrame:
    """Write a dataset as date-sorted CSV, report its shape and null counts, and read it back."""
    monitor = monitor or MissingValueMonitor()
    sorted_df = sort_by_time(
        df, INDEX_SERIES if "index_code" in df.columns else GRID_SERIES
    )
    exported_df = output.csv(name, monitor(sorted_df, "written"))
    output.report(name, monitor.figures())
    return exported_df


@job
def price_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export each index's daily constituent bars as one wide table, with five columns per slot."""
    panel_df = IndexData(spark, data_dir, study).price_panel()
    return export_dataset(Output(spark, output_dir), "price_panel", panel_df)


@job
def index_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export each index session's close and next-session return."""
    monitor = MissingValueMonitor()
    target_df = IndexData(spark, data_dir, study).index_target(monitor)
    return export_dataset(Output(spark, output_dir), "index_target", target_df, monitor)


@job
def panel_with_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the price panel with the index's close and label, for sessions that have both."""
    labelled_df = IndexData(spark, data_dir, study).panel_with_target()
    return export_dataset(Output(spark, output_dir), "panel_with_target", labelled_df)


@job
def macro_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the monthly and quarterly headline macro series on one gap-filled date grid."""
    monitor = MissingValueMonitor()
    grid_df = IndexData(spark, data_dir, study).macro_grid(monitor)
    return export_dataset(Output(spark, output_dir), "macro_grid", grid_df, monitor)


@job
def modeling_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export prices, label and macro indicators per labelled session, with missing values filled."""
    dataset = IndexData(spark, data_dir, study).modeling_dataset()
    return export_dataset(Output(spark, output_dir), "modeling_dataset", dataset)


@job
def regression_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the features for forecasting each index's next return."""
    monitor = MissingValueMonitor()
    features_df = IndexData(spark, data_dir, study).features("return", monitor=monitor)
    return export_dataset(
        Output(spark, output_dir), "regression_features", features_df, monitor
    )


@job
def classification_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the label and the features for forecasting each index's next direction."""
    monitor = MissingValueMonitor()
    features_df = IndexData(spark, data_dir, study).features(
        "direction", monitor=monitor
    )
    return export_dataset(
        Output(spark, output_dir), "classification_features", features_df, monitor
    )


@job
def point_in_time_regression_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build return features without look-ahead bias, scaled on each index's training rows only."""
    return IndexData(spark, data_dir, study).features("return", point_in_time=True)


@job
def point_in_time_classification_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build direction features without look-ahead bias."""
    return IndexData(spark, data_dir, study).features("direction", point_in_time=True)
