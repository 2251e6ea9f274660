"""Feature engineering jobs for the raw feeds: individual steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import (
    EXTENDED_FEATURES,
    FEATURE_TABLE_COLUMNS,
    LAG_COLUMNS,
    SERIES_KEYS,
    TARGET,
)
from lagwood.functions.numeric import nan_to_null
from lagwood.operators.features import (
    build_features,
    build_feature_pairs,
    find_gaps,
    incomplete_rows,
    join_prices,
    order_signal,
    signal_features,
    fill_with_source,
)
from lagwood.operators.feeds import daily_means, undated_lines
from lagwood.operators.groups import Groups
from lagwood.operators.running import position
from lagwood.operators.sequences import Sequences
from lagwood.sources.feeds import Feeds, read_readings
from lagwood.sources.outputs import Outputs
from lagwood.sources.tables import read_table
from lagwood.workspace import materialize

_READING = ("reading_id", *SERIES_KEYS, "ts")
_PAIR = ("row_idx", "ts", "reading_id", "quote_id")


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the clean table of lag, change and rolling features and the target for each series.

    Writes ``feature_table``. Records without a parseable date go to ``quarantine``.
    """
    feeds = Feeds.read(spark, data_dir)
    features_df, _ = Outputs.open(spark, output_dir, "feature_table").tables(
        feature_table=feeds.features().select(*FEATURE_TABLE_COLUMNS),
        quarantine=undated_lines(feeds.lines),
    )
    return features_df


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill missing signal values and report each value's source."""
    filled_df = fill_with_source(_load_ordered_signal(spark, data_dir)).rows
    return filled_df.select(
        *_READING, "forward_value", "backward_value", "value", "source"
    )


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive missing signal values to show how far stale values propagate."""
    return find_gaps(_load_ordered_signal(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, lagged change and percent change for each reading, with or without a price."""
    features_df = signal_features(_load_ordered_signal(spark, data_dir)).rows
    return features_df.select(
        *_READING, "value", *LAG_COLUMNS, "change_prev", "pct_change"
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over the five preceding readings."""
    features_df = signal_features(_load_ordered_signal(spark, data_dir)).rows
    return features_df.select(*_READING, "rolling_mean", "rolling_std")


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join signal and price on exact timestamp and compute price changes between joined rows."""
    feeds = Feeds.read(spark, data_dir)
    return join_prices(feeds.readings, feeds.quotes).select(
        *_PAIR, "data_value", "price", TARGET
    )


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the joined rows dropped from the feature table, with their null column names."""
    feeds = Feeds.read(spark, data_dir)
    pairs = build_feature_pairs(feeds.readings, feeds.quotes)
    return incomplete_rows(pairs).select(*_PAIR, "null_columns")


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all signal features over the events table, treated as a single series."""
    events_df = read_table(spark, data_dir, "events")
    value_col = nan_to_null("value")
    readings_df = events_df.select(
        "ts",
        "event_id",
        value_col.isNull().alias("missing"),
        value_col.alias("data_value"),
        # Break ties between duplicate events by file path and row index so they can be split.
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy"),
    )
    signal = order_signal(
        Groups.of(readings_df, ()), ("event_id", "missing", "data_value", "copy")
    )
    numbered = signal_features(signal).with_running(position=position())
    return numbered.select("position", "event_id", "ts", "value", *EXTENDED_FEATURES)


def daily_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from daily mean shipped quantity (signal) and order value (price)."""
    daily_shipments_df = daily_means(
        read_table(spark, data_dir, "lineitem"), "l_shipdate", "l_quantity"
    )
    daily_orders_df = daily_means(
        read_table(spark, data_dir, "orders"), "o_orderdate", "o_totalprice"
    )
    mean_col, placeholder_id = F.col("mean"), F.lit(0)
    readings_df = daily_shipments_df.select(
        "ts", placeholder_id.alias("reading_id"), mean_col.alias("data_value")
    )
    quotes_df = daily_orders_df.select(
        "ts", placeholder_id.alias("quote_id"), (mean_col / 1000).alias("price")
    )
    return build_features(
        materialize(readings_df), materialize(quotes_df), keys=()
    ).select(*FEATURE_TABLE_COLUMNS)


def _load_ordered_signal(spark: SparkSession, data_dir: str) -> Sequences:
    return order_signal(Groups.of(read_readings(spark, data_dir), SERIES_KEYS))
