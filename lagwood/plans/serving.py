"""Jobs that score requests, test rows and each series' latest values with trained models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import MEASURE_COLUMNS, OUTCOME_COLUMNS, SERIES_KEYS
from lagwood.models.forest import Forest
from lagwood.models.inspection import rank_features, tree_predictions, tree_shapes
from lagwood.models.serving import (
    RESPONSE,
    daily_drift,
    predict_price_change,
    build_responses,
    with_outcome,
)
from lagwood.operators.features import next_step_features
from lagwood.operators.metrics import regression_metrics
from lagwood.operators.requests import REQUEST_FIELDS, is_valid, validate
from lagwood.operators.splits import is_test, is_usable
from lagwood.plans.samples import split_features
from lagwood.session import run_concurrently, repartition_small_scan
from lagwood.sources.feeds import read_readings
from lagwood.sources.outputs import Outputs
from lagwood.sources.registry import DEFAULT_MODEL, Registry, load_model
from lagwood.sources.tables import read_table
from lagwood.workspace import create_scratch_folder, materialize


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the three required numeric fields of each scoring request.

    Writes parsed requests to ``valid_requests`` and invalid ones to ``quarantine`` with their
    payload and error.
    """
    validated_df = materialize(_load_validated_requests(spark, data_dir))
    Outputs.open(spark, output_dir, "validate_requests").tables(
        valid_requests=validated_df.where(is_valid()).drop("payload", "error"),
        quarantine=_select_rejected_requests(validated_df),
    )
    return validated_df.select("request_id", *REQUEST_FIELDS, "error")


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all logged requests with a deployed model.

    Writes ``responses`` and ``damaged_splits``. Rejected requests also go to ``quarantine``.
    """
    forest = load_model(spark, data_dir, model_name, model_dir)
    return _score_requests(
        spark, data_dir, forest, Outputs.open(spark, output_dir, "score_batch")
    )


def serve_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all logged requests with the model that a training job saved in ``model_dir``.

    Writes ``responses`` and ``damaged_splits``. Rejected requests also go to ``quarantine``.
    """
    forest = Forest.load(spark, model_dir)
    return _score_requests(
        spark, data_dir, forest, Outputs.open(spark, output_dir, "serve_saved_model")
    )


def request_drift(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Report daily feature drift in requests relative to the deployed scaler's training data."""
    return daily_drift(
        _load_validated_requests(spark, data_dir),
        Registry(spark, data_dir).scaler(model_name),
    )


def next_change_forecast(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each series' next price change from its last five signal values."""
    forest = load_model(spark, data_dir, model_name, model_dir)
    features_df = next_step_features(read_readings(spark, data_dir))
    return predict_price_change(features_df, forest).drop("raw_prediction")


def prediction_table(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each series' test rows with a deployed model and return predictions with actuals."""
    forest = load_model(spark, data_dir, model_name, model_dir)
    test_df = split_features(spark, data_dir).rows.where(
        is_test() & is_usable(forest.features)
    )
    scored_df = with_outcome(forest.predict(test_df))
    return scored_df.select(
        *SERIES_KEYS, "row_idx", "ts", *forest.features, *OUTCOME_COLUMNS
    )


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all deployed models by their test error on each series."""
    registry = Registry(spark, data_dir)
    group_keys = ["model_name", *SERIES_KEYS]
    test_df = materialize(
        split_features(spark, data_dir).where(is_test()).select(*MEASURE_COLUMNS)
    )

    def evaluate_model(model_name: str, forest: Forest) -> DataFrame:
        scored_df = with_outcome(
            forest.predict(test_df.where(is_usable(forest.features)))
        )
        metrics_df = regression_metrics(
            scored_df.withColumn("model_name", F.lit(model_name)), group_keys
        )
        return metrics_df.select(
            *group_keys, F.col("n").alias("n_test"), "mse", "rmse", "r2"
        )

    return _union_model_reports(registry, evaluate_model)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each deployed model by impurity-based importance."""
    registry = Registry(spark, data_dir)
    return rank_features(registry.models, registry.nodes, ["model_name"]).drop(
        "position"
    )


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each deployed model to a folder under ``models``, then reload and summarise it.

    ``probe_value`` is a tree's prediction for a record whose unscaled features are all 1.
    """
    model_outputs = Outputs.open(spark, output_dir, "model_save_load").subfolder(
        "models"
    )

    def round_trip_model(model_name: str, forest: Forest) -> DataFrame:
        model_dir = model_outputs.path(f"model-{quote(model_name, safe='')}")
        forest.save(model_dir)
        loaded_forest = Forest.load(spark, model_dir)
        probe_df = spark.range(1).select(
            *(F.lit(1.0).alias(column) for column in loaded_forest.features)
        )
        trees_df = tree_shapes(loaded_forest.nodes).join(
            tree_predictions(loaded_forest, probe_df), "tree_no"
        )
        return trees_df.select(
            F.lit(model_name).alias("model_name"),
            "tree_no",
            "n_nodes",
            "n_leaves",
            "depth",
            F.lit(list(loaded_forest.features)).alias("features"),
            F.lit(loaded_forest.target_transform).alias("target_transform"),
            F.col("leaf_value").alias("probe_value"),
        )

    return _union_model_reports(Registry(spark, data_dir), round_trip_model)


def _union_model_reports(
    registry: Registry, build_report: Callable[[str, Forest], DataFrame]
) -> DataFrame:
    """Union the per-model reports into one table, loading only one batch of models at a time."""
    spark = registry.spark
    scratch_dir = create_scratch_folder(registry.spark)
    for forests in registry.batches():
        reports = run_concurrently(
            spark, (partial(build_report, *model) for model in forests.items())
        )
        reduce(DataFrame.unionByName, reports).write.mode("append").parquet(scratch_dir)
    return spark.read.parquet(scratch_dir)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(
        repartition_small_scan(read_table(spark, data_dir, "score_requests"))
    )


def _select_rejected_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(~is_valid()).select(
        "request_id", "received_at", "payload", "error"
    )


def _score_requests(
    spark: SparkSession, data_dir: str, forest: Forest, outputs: Outputs
) -> DataFrame:
    scored_df = build_responses(_load_validated_requests(spark, data_dir), forest).drop(
        *REQUEST_FIELDS
    )
    responses_df = outputs.table("responses", scored_df)
    outputs.tables(
        quarantine=_select_rejected_requests(responses_df),
        damaged_splits=forest.damaged_splits,
    )
    return responses_df.select("request_id", *RESPONSE)
