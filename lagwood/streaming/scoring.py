"""Streaming model scoring. The caller loads the forest once per query start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagwood.models.forest import Forest
from lagwood.models.serving import RESPONSE, build_responses
from lagwood.operators.requests import validate
from lagwood.streaming.runtime import append_to_parquet, deduplicate_stream


def answer_every_request(
    requests: DataFrame, forest: Forest, folder: str
) -> DataStreamWriter:
    """Statelessly write one response per request row. Rejected requests keep their payload."""
    responses = build_responses(validate(requests), forest)
    return append_to_parquet(
        responses.select("request_id", "received_at", *RESPONSE, "payload"), folder
    )


def answer_each_request_once(
    requests: DataFrame, forest: Forest, model_name: str, folder: str
) -> DataStreamWriter:
    """Write one response per distinct ``request_id``, tagged with the model name.

    The state store holds only request ids, so the query can resume with a different model.
    """
    deduped_df = deduplicate_stream(validate(requests).drop("payload"), ["request_id"])
    responses = build_responses(deduped_df, forest).withColumn(
        "model_name", F.lit(model_name)
    )
    return append_to_parquet(
        responses.select("request_id", "model_name", *RESPONSE), folder
    )
