"""Request scoring and forecasting with a random forest, for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwood.columns import TARGET
from lagwood.functions.numeric import round_half_even
from lagwood.models.forest import Forest
from lagwood.models.scaler import Scaler
from lagwood.operators.metrics import residual
from lagwood.operators.requests import REQUEST_FIELDS, is_valid

SUCCESS_MESSAGE = "Prediction successful"
RESPONSE = ("status", "message", "raw_prediction", "predicted_price_change")

_OUTLIER_Z_SCORE = 3


def predict_price_change(df: DataFrame, forest: Forest) -> DataFrame:
    """Add ``raw_prediction`` and ``predicted_price_change`` (price units, four decimal places)."""
    rounded = round_half_even(F.col("predicted"))
    return (
        forest.predict(df)
        .withColumn("predicted_price_change", rounded)
        .drop("predicted")
    )


def build_responses(validated_df: DataFrame, forest: Forest) -> DataFrame:
    """Add response columns to validated requests. For rejected ones, ``message`` is the error."""
    feature_cols = {feature: F.col(field) for field, feature in REQUEST_FIELDS.items()}
    status_cols = {
        "status": F.when(is_valid(), "scored").otherwise("rejected"),
        "message": F.coalesce("error", F.lit(SUCCESS_MESSAGE)),
    }
    scored_df = predict_price_change(validated_df.withColumns(feature_cols), forest)
    return scored_df.withColumns(status_cols).select(*validated_df.columns, *RESPONSE)


def with_outcome(scored_df: DataFrame) -> DataFrame:
    """Add ``actual`` and ``residual`` to scored rows of the feature table."""
    return scored_df.withColumn("actual", F.col(TARGET)).withColumn(
        "residual", residual()
    )


def daily_drift(validated_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute z-score statistics per day and feature over deduplicated valid requests."""
    deduplicated_df = (
        validated_df.where(is_valid())
        .select("request_id", F.to_date("received_at").alias("day"), *REQUEST_FIELDS)
        .dropDuplicates(["request_id"])
    )
    return (
        deduplicated_df.withColumnsRenamed(REQUEST_FIELDS)
        .withColumns(scaler.scaled())
        .unpivot("day", list(scaler.features), "feature", "z")
        .groupBy("day", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("z").alias("mean_z"),
            F.stddev_pop("z").alias("std_z"),
            F.count_if(F.abs("z") > _OUTLIER_Z_SCORE).alias("n_far"),
        )
    )
