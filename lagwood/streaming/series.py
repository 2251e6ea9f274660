"""Streaming feature computation, joins and forecasts over the live feeds.

Per-key stateful operators would send all of a series' rows in a micro-batch to one task. These
jobs instead store each series' history in a table and run the batch operators on the union of
history and new records, so skewed series are still distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lagwood.columns import BASE_FEATURES, LAG_COLUMNS, SERIES_KEYS
from lagwood.functions.dates import timestamp
from lagwood.functions.numeric import nan_to_null
from lagwood.functions.shaping import explode_range
from lagwood.models.forest import Forest
from lagwood.models.serving import predict_price_change
from lagwood.operators.features import (
    derived_features,
    latest_readings,
    next_step_features,
)
from lagwood.operators.feeds import dated
from lagwood.operators.groups import Groups, top_rows
from lagwood.operators.running import running_max
from lagwood.operators.sequences import Sequences
from lagwood.session import SHUFFLE_CLEANUP, get_parallelism, temporary_settings
from lagwood.sources.feeds import with_timestamp
from lagwood.sources.keyed_table import KeyedTable
from lagwood.streaming.runtime import Inbox, for_each_batch
from lagwood.workspace import list_complete_subfolders, materialize

SALT_BUCKETS = 2

# Sort order for the on-time readings within a series.
_ON_TIME_ORDER = ("ts", "received_at", "reading_id")


def match_feeds(
    signal: DataFrame, price: DataFrame, folder: str, lanes: int = SALT_BUCKETS
) -> DataStreamWriter:
    """Join readings to quotes on series and timestamp, appending each pair once both arrive.

    Either side may arrive months late, so all records are retained in Parquet next to ``folder``.
    Joining those files is far cheaper than per-record state store lookups and writes. Each
    micro-batch writes its records and pairs to its own folders, so replays are idempotent.
    """

    def join_sides(readings: DataFrame, quotes: DataFrame) -> DataFrame:
        return join_feeds_salted(
            readings.where("is_reading"), quotes.where("NOT is_reading"), lanes
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_df, history_df = _store_batch_lines(
            batch_df, f"{folder.rstrip('/')}_lines", batch_id
        )
        if history_df is None:
            pairs = join_sides(new_df, new_df)
        else:
            candidates_df = _filter_to_batch_time_range(history_df, new_df)
            pairs = join_sides(new_df, new_df.unionByName(candidates_df)).union(
                join_sides(candidates_df, new_df)
            )
        with temporary_settings(spark, SHUFFLE_CLEANUP):
            Inbox(spark, folder, pairs.schema.toDDL()).deliver(
                f"batch_no={batch_id}", pairs
            )

    def tag_feed(feed: DataFrame, is_reading: bool, *feed_columns: str) -> DataFrame:
        side_flag = F.lit(is_reading).alias("is_reading")
        return _parse_and_filter_dates(feed).select(
            side_flag, *SERIES_KEYS, "ts", "received_at", *feed_columns
        )

    readings = tag_feed(signal, True, "reading_id", "data_value")
    quotes = tag_feed(price, False, "quote_id", "price")
    return for_each_batch(
        readings.unionByName(quotes, allowMissingColumns=True), process_batch
    )


def _store_batch_lines(
    batch_df: DataFrame, folder: str, batch_id: int
) -> tuple[DataFrame, DataFrame | None]:
    """Write a micro-batch idempotently. Return its rows and those of earlier batches, if any."""
    spark = batch_df.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    batch_names = [f"{i:08d}-{query_id}" for i in range(batch_id + 1)]
    if list_complete_subfolders(spark, folder) not in (batch_names[:-1], batch_names):
        raise RuntimeError(
            f"The lines in {folder} are missing or belong to another checkpoint."
        )
    Inbox(spark, folder, batch_df.schema.toDDL()).deliver(batch_names[-1], batch_df)
    *history_paths, batch_path = (f"{folder}/{name}" for name in batch_names)
    reader = spark.read.schema(batch_df.schema)
    return reader.parquet(batch_path), (
        reader.parquet(*history_paths) if history_paths else None
    )


def _filter_to_batch_time_range(
    history_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Filter the history to each series' time range in the current micro-batch.

    Filtering on the batch's overall time range first lets the scan skip files.
    """
    time_ranges = materialize(
        batch_df.groupBy(*SERIES_KEYS).agg(
            F.min("ts").alias("start"), F.max("ts").alias("end")
        )
    )
    start, end = time_ranges.agg(
        F.min("start").cast("string"), F.max("end").cast("string")
    ).first()
    pruned_df = history_df.where(F.col("ts").between(timestamp(start), timestamp(end)))
    same_series = [pruned_df[key] == time_ranges[key] for key in SERIES_KEYS]
    return pruned_df.join(
        time_ranges,
        [*same_series, pruned_df.ts.between(time_ranges.start, time_ranges.end)],
        "semi",
    )


def join_feeds_salted(signal: DataFrame, price: DataFrame, lanes: int) -> DataFrame:
    """Join the feeds on salted keys to spread skewed timestamps across tasks.

    Each record is hashed by id into one of ``lanes`` salt buckets and replicated across the other
    feed's buckets. Each pair matches exactly once, at the cost of ``lanes`` times the shuffle.
    A feed's dates are parsed unless it already has a ``ts`` column.
    """
    join_keys = [*SERIES_KEYS, "ts", "reading_id_lane", "quote_id_lane"]

    def salt_feed(
        feed: DataFrame,
        id_col: str,
        other_id_col: str,
        value_col: str,
        arrival_col: str,
    ) -> DataFrame:
        salted_df = (
            feed if "ts" in feed.columns else _parse_and_filter_dates(feed)
        ).select(
            *SERIES_KEYS,
            "ts",
            id_col,
            nan_to_null(value_col).alias(value_col),
            F.col("received_at").alias(arrival_col),
            F.pmod(F.hash(id_col), F.lit(lanes)).alias(f"{id_col}_lane"),
            explode_range(lanes).alias(f"{other_id_col}_lane"),
        )
        return salted_df.repartition(get_parallelism(feed.sparkSession), *join_keys)

    readings = salt_feed(signal, "reading_id", "quote_id", "data_value", "read_at")
    quotes = salt_feed(price, "quote_id", "reading_id", "price", "quoted_at")
    pairs = readings.join(quotes.hint("merge"), join_keys)
    complete_at = F.greatest("read_at", "quoted_at").alias("complete_at")
    columns = [
        "reading_id",
        "quote_id",
        *SERIES_KEYS,
        "ts",
        "data_value",
        "price",
        complete_at,
    ]
    return pairs.select(*columns)


def append_live_features(
    signal: DataFrame, history: KeyedTable, folder: str
) -> DataStreamWriter:
    """Append the point-in-time base features of each new reading, as of its arrival.

    Micro-batches must arrive in ``received_at`` order. Each has its own output partition and
    history version, so replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.claim()
        new_df = materialize(batch_df)
        partition_path = f"{folder}/batch_no={batch_id}"
        history_df = history.rows_of(new_df, before=batch_id)
        features_df = compute_point_in_time_features(new_df, history_df)
        features_df.write.mode("overwrite").parquet(partition_path)

        written_df = new_df.sparkSession.read.schema(features_df.schema).parquet(
            partition_path
        )
        on_time_df = written_df.where(~F.col("late")).select(
            *SERIES_KEYS, *_ON_TIME_ORDER, F.col("value").alias("data_value")
        )
        newest_first = [F.desc(name) for name in _ON_TIME_ORDER]
        latest_df = top_rows(
            _union_history(on_time_df, history_df),
            SERIES_KEYS,
            newest_first,
            len(LAG_COLUMNS),
        )
        history.upsert(latest_df.drop("rank"), changed=new_df, version=batch_id)

    return for_each_batch(
        _parse_and_filter_dates(signal).select(
            *SERIES_KEYS, *_ON_TIME_ORDER, "data_value"
        ),
        process_batch,
    )


def compute_point_in_time_features(
    readings: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Return the readings with ``late``, the forward-filled ``value`` and the base features.

    A reading is late if one with a later event time arrived before it. Late readings get no features
    and do not affect others. ``history_df`` holds each series' previous five on-time readings.
    """
    # History rows have a null arrival, so they sort first even if a new row has an earlier timestamp.
    new_df = readings.withColumns({"new": F.lit(True), "arrival": F.col("received_at")})
    combined_df = _union_history(new_df, history_df)
    # Arrival ties are broken by event time, so rows that arrive together cannot make each other late.
    by_arrival = (
        Sequences.ordered(
            Groups.of(combined_df, SERIES_KEYS), "arrival", *_ON_TIME_ORDER
        )
        .with_running(newest=running_max(F.col("ts")))
        .with_columns(late=F.col("ts") < F.col("newest"))
    )
    on_time = (
        by_arrival.where(~F.col("late"))
        .with_columns(data_value=nan_to_null("data_value"))
        .with_filled_lags("data_value", ["value", *LAG_COLUMNS], backfill=False)
        .with_columns(**derived_features())
    )
    return (
        on_time.rows.unionByName(
            by_arrival.where(F.col("late")).rows, allowMissingColumns=True
        )
        .where("new")
        .select(
            "reading_id",
            *SERIES_KEYS,
            "ts",
            "received_at",
            "late",
            "value",
            *BASE_FEATURES,
        )
    )


def upsert_forecasts(
    signal: DataFrame, forest: Forest, history: KeyedTable, forecasts: KeyedTable
) -> DataStreamWriter:
    """Upsert the forecast for each series with new readings, which may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(latest_readings(batch_df))
        combined_df = _union_history(new_df, history.rows_of(new_df, before=batch_id))
        history.upsert(latest_readings(combined_df), changed=new_df, version=batch_id)
        predictions = predict_price_change(
            next_step_features(history.rows_of(new_df)), forest
        )
        forecasts.upsert(
            predictions.drop("raw_prediction"), changed=new_df, version=batch_id
        )

    return for_each_batch(with_timestamp(signal), process_batch)


def _parse_and_filter_dates(feed: DataFrame) -> DataFrame:
    return dated(with_timestamp(feed))


def _union_history(df: DataFrame, history_df: DataFrame | None) -> DataFrame:
    return (
        df
        if history_df is None
        else df.unionByName(history_df, allowMissingColumns=True)
    )
