"""Archived metrics files: ``file_id``, ``archive_id``, ``feature_set`` and JSON ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import FEATURE_SETS
from lagwood.functions.json_text import (
    json_boolean,
    json_integer,
    json_number,
    json_strings,
    parse_variant_fields,
)
from lagwood.functions.shaping import evaluate_once

# Maps each field of a metrics record to its parser.
METRIC_FIELDS = {
    "mse": json_number,
    "r2": json_number,
    "n_samples": json_integer,
    "features": json_strings,
    "target_transform": json_boolean,
}


def parse_metrics(files: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'malformed') and one typed column per metric.

    Fields are parsed as variants, so a type mismatch nulls only the affected column.
    """
    parsed = files.withColumn(
        "_record", evaluate_once(parse_variant_fields(F.col("content"), METRIC_FIELDS))
    )
    record = F.col("_record")
    return parsed.select(
        *files.columns,
        F.when(record.isNull(), "malformed").otherwise("ok").alias("status"),
        *(parse(record[name]).alias(name) for name, parse in METRIC_FIELDS.items()),
    )


def compare_feature_sets(metrics: DataFrame) -> DataFrame:
    """Pivot the base and extended model metrics into one row per archive.

    A positive ``mse_gain`` means that the extended model has the lower MSE.
    """

    def pivot_field(feature_set: str, field: str) -> Column:
        return F.max(F.when(F.col("feature_set") == feature_set, F.col(field)))

    return metrics.groupBy("archive_id").agg(
        *(
            F.coalesce(pivot_field(s, "status"), F.lit("absent")).alias(f"{s}_status")
            for s in FEATURE_SETS
        ),
        *(
            pivot_field(s, field).alias(f"{s}_{field}")
            for s in FEATURE_SETS
            for field in ("mse", "r2")
        ),
        (pivot_field("base", "mse") - pivot_field("extended", "mse")).alias("mse_gain"),
    )
