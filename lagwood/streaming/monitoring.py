"""Streaming aggregations over holdout predictions and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagwood.columns import RUN_KEYS
from lagwood.operators.metrics import regression_metrics
from lagwood.operators.requests import request_outcomes, validate
from lagwood.operators.residuals import with_residuals
from lagwood.sources.keyed_table import KeyedTable
from lagwood.streaming.runtime import deduplicate_stream, upsert_into


def track_run_metrics(predictions: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert regression metrics for each run, deduplicating re-exported rows."""
    valid_df = with_residuals(predictions).select(
        *RUN_KEYS, "row_idx", "actual", "predicted"
    )
    metrics = regression_metrics(
        deduplicate_stream(valid_df, [*RUN_KEYS, "row_idx"]), RUN_KEYS
    )
    return upsert_into(
        metrics.select(*RUN_KEYS, "n", "mean_residual", "mse", "rmse", "r2"), table
    )


def count_request_outcomes(requests: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the count of distinct requests per hour and outcome."""
    deduped_df = deduplicate_stream(
        request_outcomes(validate(requests)), ["request_id"]
    )
    return upsert_into(
        deduped_df.groupBy("hour", "outcome").agg(F.count("*").alias("n")), table
    )
