"""Read a signal or price feed from CSV files of any size that share the same header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import EXTRAS_COMPLETE
from lagwood.functions.csv_text import present
from lagwood.functions.numeric import parse_decimal
from lagwood.operators.free_form_dates import parse_free_form
from lagwood.operators.uploads import DATE_HEADER, FEED_COLUMNS, VALUE_HEADERS
from lagwood.sources.tables import conform_to_schema


def read_csv_feed(
    spark: SparkSession,
    path: str,
    kind: str,
    date_format: str | None = None,
    series_id: int = 0,
) -> DataFrame:
    """Read the 'signal' or 'price' CSV for one series into the feed table's schema.

    Columns are matched by header name. Extra columns are preserved, and a missing value in any of
    them excludes the row from the feature table. Dates are parsed with the Spark pattern
    ``date_format``, or with common formats if it is omitted. Unparseable dates are left unchanged
    for downstream jobs to quarantine. A value that is present but not numeric raises an error.
    """
    id_column, value_column = FEED_COLUMNS[kind]
    value_header = VALUE_HEADERS[kind]
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    required_columns = conform_to_schema(
        raw_df, f"{DATE_HEADER} string, {value_header} string", path
    ).columns
    extra_names = [name for name in raw_df.columns if name not in required_columns]
    extra_exprs = (
        present(F.col(f"`{name.replace('`', '``')}`")) for name in extra_names
    )
    extra_cells = F.array(*extra_exprs).cast("array<string>")

    value_text = present(F.col(value_header))
    parse_error = F.raise_error(
        F.concat(F.lit(f"{path}: {value_header} is not a number: "), value_text)
    )
    records_df = raw_df.select(
        # IDs increase with row position within a file, and a retried task reads the same rows.
        F.monotonically_increasing_id().alias(id_column),
        F.lit(series_id).cast("bigint").alias("series_id"),
        present(F.col(DATE_HEADER)).alias("date_text"),
        F.when(
            value_text.isNotNull(), F.coalesce(parse_decimal(value_text), parse_error)
        ).alias(value_column),
        F.localtimestamp().alias("received_at"),
        F.lit(extra_names).cast("array<string>").alias("extra_names"),
        extra_cells.alias("extra_cells"),
        F.forall(extra_cells, F.isnotnull).alias(EXTRAS_COMPLETE),
    )
    if date_format:
        # Unlike ``to_timestamp_ntz``, ``from_csv`` returns null if the format does not match.
        options = {"timestampNTZFormat": date_format, "sep": "\t"}
        parsed = F.from_csv(F.trim("date_text"), "ts timestamp_ntz", options)
        timestamped_df = records_df.withColumn("ts", parsed["ts"])
    else:
        timestamped_df = parse_free_form(records_df, "date_text", keys=())
    normalized_date = F.coalesce(F.col("ts").cast("string"), "date_text")
    return timestamped_df.withColumn("date_text", normalized_date).select(
        records_df.columns
    )
