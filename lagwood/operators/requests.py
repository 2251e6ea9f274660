"""Validation and monitoring of scoring requests, whose ``payload`` is a JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.functions.dates import start_of_hour
from lagwood.functions.json_text import parse_string_fields
from lagwood.functions.numeric import is_finite, parse_decimal
from lagwood.functions.shaping import matching_column_names, evaluate_once

# Maps each required request field to its model feature.
REQUEST_FIELDS = {
    "data_lag1": "lag_1",
    "data_change_prev_day": "change_prev",
    "data_rolling_mean": "rolling_mean",
}


def validate(requests: DataFrame) -> DataFrame:
    """Add each required field as a double, and ``error``, which is null for a valid request.

    A field is valid if it is a finite number, quoted or unquoted. The error is 'malformed' if
    the payload is not a single JSON object, and otherwise 'invalid:' followed by the invalid
    field names. Only rejected requests keep their ``payload``.
    """
    body = F.col("_body")
    invalid_fields = F.array_join(matching_column_names(F.isnull, REQUEST_FIELDS), ",")
    error = F.when(body.isNull(), "malformed").when(
        invalid_fields != "", F.concat(F.lit("invalid:"), invalid_fields)
    )
    return (
        requests.withColumn(
            "_body",
            evaluate_once(parse_string_fields(F.col("payload"), REQUEST_FIELDS)),
        )
        .withColumns({name: parse_decimal(body[name]) for name in REQUEST_FIELDS})
        .withColumns(
            {name: F.when(is_finite(name), F.col(name)) for name in REQUEST_FIELDS}
        )
        .withColumn("error", error)
        .withColumn("payload", F.when(~is_valid(), F.col("payload")))
        .drop("_body")
    )


def is_valid() -> Column:
    """True for requests that :func:`validate` accepted."""
    return F.col("error").isNull()


def request_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return each request's ID, ``hour`` and ``outcome`` ('valid' or the validation error)."""
    return validated_df.select(
        "request_id",
        start_of_hour("received_at").alias("hour"),
        F.coalesce("error", F.lit("valid")).alias("outcome"),
    )
