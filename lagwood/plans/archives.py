"""Jobs that process the metrics files of archived models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import FEATURE_SETS
from lagwood.operators.archives import (
    METRIC_FIELDS,
    compare_feature_sets,
    parse_metrics,
)
from lagwood.sources.files import METRICS
from lagwood.sources.outputs import Outputs
from lagwood.sources.tables import read_table
from lagwood.workspace import materialize

_FILE = ("file_id", "archive_id", "feature_set")


def metrics_json_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Read archived metrics files, single-line or multiline JSON, into one typed table.

    Reads ``<archive_id>.<feature_set>.<file_id>.json`` files under ``files_dir``; if it is unset,
    unpacks ``metric_files`` into that layout first. Writes malformed files to ``quarantine``.
    """
    writer = Outputs.open(spark, output_dir, "metrics_json_read")
    input_dir = files_dir or METRICS.unpack(read_table(spark, data_dir, "metric_files"))
    metrics = materialize(parse_metrics(METRICS.read(spark, input_dir)))
    writer.table(
        "quarantine", metrics.where(F.col("status") != "ok").select(*_FILE, "content")
    )
    return metrics.select(*_FILE, "status", *METRIC_FIELDS)


def metrics_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the base and extended model metrics for each archive.

    Writes ``comparison``, and lists the missing and malformed files in ``unreadable_files``.
    """
    writer = Outputs.open(spark, output_dir, "metrics_review")
    metrics = parse_metrics(read_table(spark, data_dir, "metric_files"))
    comparison = writer.table("comparison", compare_feature_sets(metrics))
    status_cols = [F.col(f"{name}_status").alias(name) for name in FEATURE_SETS]
    file_status_df = comparison.unpivot(
        "archive_id", status_cols, "feature_set", "status"
    )
    writer.table("unreadable_files", file_status_df.where(F.col("status") != "ok"))
    return comparison
