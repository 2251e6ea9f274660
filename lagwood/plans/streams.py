"""Streaming jobs that backfill from a stored log.

Each job stops once it has processed the available data. Rerunning with the same output folder
resumes from the checkpoint and processes new log records, including late and duplicate rows. To
run continuously instead, pass the same writer to :func:`lagwood.streaming.runtime.start`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagwood.columns import RUN_KEYS, SERIES_KEYS
from lagwood.functions.dates import timestamp
from lagwood.sources.keyed_table import KeyedTable
from lagwood.sources.outputs import Outputs
from lagwood.sources.registry import DEFAULT_MODEL, Registry, load_model
from lagwood.streaming import monitoring, scoring, series
from lagwood.streaming.backfill import Backfill


def score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests and append to ``responses``, resuming from any checkpoint."""
    outputs = Outputs.open(spark, output_dir, "score_stream")
    forest = load_model(spark, data_dir, model_name, model_dir)
    responses_path = outputs.path("responses")
    build_writer = partial(
        scoring.answer_every_request, forest=forest, folder=responses_path
    )
    Backfill(data_dir, outputs, ["score_requests"]).run(build_writer)
    return spark.read.parquet(responses_path).drop("payload")


def score_stream_model_swap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    next_model_name: str = "base_raw",
    swap_at: str = "2023-11-15",
) -> DataFrame:
    """Restart the scoring stream with another model at ``swap_at``, scoring each request once."""
    outputs = Outputs.open(spark, output_dir, "score_stream_model_swap")
    registry = Registry(spark, data_dir)
    responses_path = outputs.path("responses")
    before_swap = F.coalesce(F.col("received_at") < timestamp(swap_at), F.lit(False))
    backfill = Backfill(data_dir, outputs, ["score_requests"])
    for phase_filter, name in [
        (before_swap, model_name),
        (~before_swap, next_model_name),
    ]:
        build_writer = partial(
            scoring.answer_each_request_once,
            forest=registry.forest(name),
            model_name=name,
            folder=responses_path,
        )
        backfill.run_in_order(build_writer, only=phase_filter, min_deliveries=1)
    return spark.read.parquet(responses_path).drop("raw_prediction")


def signal_features_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the base features of each incoming reading to ``features``, flagging late rows."""
    outputs = Outputs.open(spark, output_dir, "signal_features_stream")
    history = KeyedTable(spark, outputs.path("history"), SERIES_KEYS)
    features_path = outputs.path("features")
    backfill = Backfill(data_dir, outputs, ["signal_readings"])
    backfill.run_in_order(
        lambda signal_df: series.append_live_features(signal_df, history, features_path)
    )
    return spark.read.parquet(features_path).drop("received_at", "batch_no")


def align_series_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lanes: int = series.SALT_BUCKETS,
) -> DataFrame:
    """Join the signal and price streams into ``pairs``, regardless of which side arrives first.

    Rows with the same series and timestamp are salted across ``lanes ** 2`` buckets. All rows
    received so far are stored in ``pairs_lines``.
    """
    outputs = Outputs.open(spark, output_dir, "align_series_stream")
    pairs_path = outputs.path("pairs")
    backfill = Backfill(data_dir, outputs, ["signal_readings", "price_quotes"])
    backfill.run(partial(series.match_feeds, folder=pairs_path, lanes=lanes))
    return spark.read.parquet(pairs_path).drop("batch_no")


def forecast_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DEFAULT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert into the ``forecasts`` table as signal readings arrive, including late ones."""
    outputs = Outputs.open(spark, output_dir, "forecast_stream")
    forest = load_model(spark, data_dir, model_name, model_dir)
    history = KeyedTable(spark, outputs.path("history"), SERIES_KEYS)
    forecasts = KeyedTable(spark, outputs.path("forecasts"), SERIES_KEYS)

    def build_writer(signal_df: DataFrame) -> DataStreamWriter:
        return series.upsert_forecasts(signal_df, forest, history, forecasts)

    Backfill(data_dir, outputs, ["signal_readings"]).run(build_writer)
    return forecasts.read()


def running_metrics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's error, bias and R squared in ``metrics`` as predictions arrive."""
    outputs = Outputs.open(spark, output_dir, "running_metrics_stream")
    metrics = KeyedTable(spark, outputs.path("metrics"), RUN_KEYS)
    backfill = Backfill(data_dir, outputs, ["holdout_predictions"], order="row_idx")
    backfill.run(
        lambda predictions_df: monitoring.track_run_metrics(predictions_df, metrics)
    )
    return metrics.read()


def request_outcomes_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of valid and rejected requests, by hour and error, in ``counts``."""
    outputs = Outputs.open(spark, output_dir, "request_outcomes_stream")
    counts = KeyedTable(spark, outputs.path("counts"), ["hour", "outcome"])
    backfill = Backfill(data_dir, outputs, ["score_requests"])
    backfill.run(
        lambda requests_df: monitoring.count_request_outcomes(requests_df, counts)
    )
    return counts.read()
