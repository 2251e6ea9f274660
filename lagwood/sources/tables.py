"""Input table schemas and readers. Each table is a ``<data_dir>/<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Required columns for each table. Extra columns are allowed.
SCHEMAS = {
    "signal_readings": (
        "reading_id bigint, series_id bigint, date_text string, data_value double, "
        "received_at timestamp_ntz"
    ),
    "price_quotes": (
        "quote_id bigint, series_id bigint, date_text string, price double, "
        "received_at timestamp_ntz"
    ),
    "upload_files": "file_id bigint, upload_id bigint, kind string, content string",
    "regional_files": "file_id bigint, kind string, content string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "training_runs": (
        "run_id bigint, n_train bigint, features array<string>, target_transform boolean"
    ),
    "holdout_predictions": (
        "run_id bigint, row_idx bigint, lag_1 double, change_prev double, rolling_mean double, "
        "actual double, predicted double"
    ),
    "metric_files": "file_id bigint, archive_id bigint, feature_set string, content string",
    "stored_models": (
        "model_name string, target_transform boolean, "
        "inputs array<struct<feature string, mean double, scale double>>"
    ),
    "forest_nodes": (
        "model_name string, tree_no bigint, node_no bigint, feature string, threshold double, "
        "left_no bigint, right_no bigint, node_value double, n_rows bigint, impurity double"
    ),
    "events": "event_id bigint, ts timestamp_ntz, value double",
    "lineitem": "l_shipdate timestamp_ntz, l_quantity double",
    "orders": "o_orderdate timestamp_ntz, o_totalprice double",
}

# Source types that may be cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"byte", "short", "integer"},
    "double": {"byte", "short", "integer", "long", "float", "decimal"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of a table, failing fast on a schema mismatch."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)),
        SCHEMAS[table_name],
        table_name,
    )


def conform_to_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select and cast columns to a DDL schema, or raise a SchemaError listing all mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for field in StructType.fromDDL(schema):
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type.simpleString() == expected_type:
            columns.append(field.name)
        elif actual_type.typeName() in _COMPATIBLE_TYPES.get(expected_type, ()):
            columns.append(F.col(field.name).cast(expected_type))
        else:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Cannot read {table_name}: {'; '.join(errors)}.")
    return df.select(*columns)
