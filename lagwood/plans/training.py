"""Jobs that train forests from the raw feeds and save them with their evaluation results."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import EXTENDED_FEATURES, OUTCOME_COLUMNS, SERIES_KEYS, TARGET
from lagwood.models.forest import Forest
from lagwood.models.inspection import importances, learning_curve, tree_shapes
from lagwood.models.per_series import SeriesForests
from lagwood.models.serving import with_outcome
from lagwood.models.training import (
    BASE_FOREST,
    EXTENDED_BY_LEVELS,
    ForestSettings,
    fit_forest,
)
from lagwood.operators import views
from lagwood.operators.correlation import correlations
from lagwood.operators.distributions import RESIDUAL_BINS, density_curve, histogram
from lagwood.operators.groups import Groups
from lagwood.operators.metrics import regression_metrics
from lagwood.operators.quantiles import normal_qq_line, normal_qq_points
from lagwood.operators.residuals import order_by_actual
from lagwood.operators.splits import is_test, is_train, is_usable
from lagwood.plans.samples import Samples
from lagwood.plans.serving import serve_saved_model
from lagwood.session import run_concurrently, repartition_small_scan
from lagwood.sources.outputs import Outputs
from lagwood.workspace import materialize

_ROW = (*SERIES_KEYS, "row_idx")


@dataclass(frozen=True)
class Release:
    """A saved forest with its metrics record and test set predictions."""

    forest: Forest
    metrics: DataFrame
    predictions: DataFrame


def train_and_save_forest(
    samples: Samples, settings: ForestSettings, outputs: Outputs
) -> Release:
    """Fit a forest and write ``model``, ``metrics``, ``test_predictions`` and ``set_aside``."""
    forest = fit_forest(samples.train, settings)
    scored_df = with_outcome(forest.predict(repartition_small_scan(samples.test)))
    predictions_df = materialize(
        scored_df.select(*_ROW, *settings.features, *OUTCOME_COLUMNS)
    )
    metrics_df = build_metrics_record(samples, predictions_df)
    if settings.features != EXTENDED_FEATURES:
        # To match archived outputs, extended runs store this flag only in the saved model.
        metrics_df = metrics_df.withColumn(
            "target_transform", F.lit(settings.target_transform)
        )
    write_actions = [
        partial(outputs.json, "metrics", metrics_df),
        partial(forest.save, outputs.path("model")),
        partial(outputs.csv, "test_predictions", predictions_df),
        partial(outputs.table, "set_aside", samples.set_aside),
    ]
    saved_metrics_df, *_ = run_concurrently(outputs.spark, write_actions)
    return Release(forest, saved_metrics_df, predictions_df)


def build_metrics_record(samples: Samples, predictions_df: DataFrame) -> DataFrame:
    """Return a single-row model summary with test metrics, sample count and feature names."""
    return regression_metrics(predictions_df).select(
        "mse",
        "rmse",
        "r2",
        (samples.sizes["n_train"] + F.col("n")).alias("n_samples"),
        F.lit(list(samples.features)).alias("features"),
    )


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = BASE_FOREST,
) -> DataFrame:
    """Train, evaluate and save the three-feature forest; return its test predictions.

    Writes to ``base``: ``model``, ``metrics``, ``test_predictions``, ``set_aside``,
    ``feature_importance``, ``actual_vs_predicted``, ``residual_histogram``, ``residual_density``.
    """
    outputs = Outputs.open(spark, output_dir, "train_evaluate").subfolder("base")
    release = train_and_save_forest(
        Samples.prepare(spark, data_dir, settings.features), settings, outputs
    )
    pooled_predictions = Groups.of(
        release.predictions.select(*_ROW, *OUTCOME_COLUMNS), ()
    )
    outputs.tables(
        feature_importance=importances(release.forest),
        actual_vs_predicted=order_by_actual(pooled_predictions, _ROW),
        residual_histogram=histogram(pooled_predictions, "residual", RESIDUAL_BINS),
        residual_density=density_curve(pooled_predictions, "residual", RESIDUAL_BINS),
    )
    return release.predictions


def train_evaluate_extended(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = EXTENDED_BY_LEVELS,
) -> DataFrame:
    """Train, evaluate and save the nine-feature forest; return its test predictions.

    Writes to ``extended``: ``model``, ``metrics``, ``test_predictions``, ``set_aside``,
    ``series_overlay``, ``correlation_matrix``, ``feature_target_pairs``, ``qq_points`` and
    ``qq_line``. Any base model in the same output folder is left unchanged.
    """
    outputs = Outputs.open(spark, output_dir, "train_evaluate_extended").subfolder(
        "extended"
    )
    samples = Samples.prepare(
        spark, data_dir, settings.features, ["ts", "value", "price"]
    )
    release = train_and_save_forest(samples, settings, outputs)
    features_df = samples.groups.rows
    residuals = Groups.of(release.predictions.select(*_ROW, "residual"), ())
    qq_points_df, *_ = outputs.tables(
        qq_points=normal_qq_points(residuals, "residual", _ROW),
        series_overlay=views.overlay(features_df),
        correlation_matrix=correlations(features_df, [*samples.features, TARGET]),
        feature_target_pairs=views.against_target(features_df),
    )
    outputs.table("qq_line", normal_qq_line(qq_points_df))
    return release.predictions


def train_and_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = BASE_FOREST,
) -> DataFrame:
    """Train the three-feature forest without diagnostics, and return its metrics record.

    Writes to ``base``: ``model``, ``metrics``, ``test_predictions`` and ``set_aside``.
    """
    outputs = Outputs.open(spark, output_dir, "train_and_save").subfolder("base")
    samples = Samples.prepare(spark, data_dir, settings.features)
    return train_and_save_forest(samples, settings, outputs).metrics


def train_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then load it and score all requests."""
    outputs = Outputs.open(spark, output_dir, "train_then_serve")
    train_and_save(spark, data_dir, outputs.folder)
    return serve_saved_model(
        spark, data_dir, outputs.path("base/model"), outputs.folder
    )


def target_transform_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the base forest with and without the signed-log target; compare in price units.

    Saves the two models to ``signed_log`` and ``raw_target``.
    """
    outputs = Outputs.open(spark, output_dir, "target_transform_comparison")
    samples = Samples.prepare(spark, data_dir)

    def evaluate_variant(name: str, target_transform: bool) -> DataFrame:
        settings = replace(BASE_FOREST, target_transform=target_transform)
        release = train_and_save_forest(samples, settings, outputs.subfolder(name))
        metrics_df = regression_metrics(release.predictions)
        return metrics_df.withColumns(
            {"target_transform": F.lit(target_transform), **samples.sizes}
        )

    variants = [
        partial(evaluate_variant, "signed_log", True),
        partial(evaluate_variant, "raw_target", False),
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, variants)).select(
        "target_transform", "n_train", "n_test", "actual_variance", "mse", "rmse", "r2"
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base forest and report how its test error converges as trees are added."""
    samples = Samples.prepare(spark, data_dir)
    forest = fit_forest(samples.train, BASE_FOREST)
    errors_df = learning_curve(
        forest,
        repartition_small_scan(samples.test).select("*", BASE_FOREST.label),
        "label",
    )
    report_df = tree_shapes(forest.nodes).join(errors_df, "tree_no", "left")
    return report_df.withColumns(
        {"tree_no": F.col("tree_no").cast("int"), **samples.sizes}
    ).select(
        "tree_no",
        "n_train",
        "n_test",
        "n_nodes",
        "n_leaves",
        "depth",
        "tree_mse",
        "forest_mse",
    )


def fitted_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the nine-feature forest on the current data and rank the features by importance."""
    samples = Samples.prepare(spark, data_dir, EXTENDED_BY_LEVELS.features)
    ranking_df = importances(fit_forest(samples.train, EXTENDED_BY_LEVELS)).withColumns(
        samples.sizes
    )
    return ranking_df.select("feature", "position", "n_train", "importance", "rank")


def per_series_forests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a separate scaler and forest for every series; return the test predictions.

    Writes ``models``, ``test_predictions``, per-series ``metrics`` and ``untrained_series``.
    """
    outputs = Outputs.open(spark, output_dir, "per_series_forests")
    samples = Samples.prepare(spark, data_dir)
    SeriesForests.fit(samples.usable.where(is_train())).save(outputs.path("models"))
    forests = SeriesForests.load(spark, outputs.path("models"))
    scored_df = with_outcome(forests.predict(samples.usable.where(is_test())))
    predictions_df = outputs.table(
        "test_predictions", scored_df.select(*_ROW, "n_train", *OUTCOME_COLUMNS)
    )

    n_samples = (F.col("n_train") + F.col("n")).alias("n_samples")
    metrics_df = regression_metrics(predictions_df, [*SERIES_KEYS, "n_train"])
    series_counts_df = samples.groups.rows.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_train() & is_usable(samples.features)).alias("n_train"),
    )
    outputs.tables(
        metrics=metrics_df.select(*SERIES_KEYS, "mse", "rmse", "r2", n_samples),
        untrained_series=series_counts_df.where(F.col("n_train") == 0),
    )
    return predictions_df
