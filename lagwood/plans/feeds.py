"""Jobs that validate the raw feeds and incrementally update stored tables with new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import FEATURE_TABLE_COLUMNS, SERIES_KEYS
from lagwood.functions.dates import timestamp
from lagwood.operators.feeds import (
    audit_dates,
    dated,
    join_coverage,
    get_latest_values,
    number_by_time,
    undated_lines,
)
from lagwood.operators.groups import group_sizes
from lagwood.sources.feeds import Feeds
from lagwood.sources.keyed_table import KeyedTable
from lagwood.sources.outputs import Outputs
from lagwood.workspace import materialize

# Records received before this cutoff form the initial load; the rest are the incremental delivery.
DELIVERY_START = "2023-12-01"


def feed_date_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing, invalid and duplicate dates per feed and series.

    Writes records with a parsed timestamp to ``dated_lines`` and the rest to ``quarantine``.
    """
    records_df = Feeds.read(spark, data_dir).lines
    valid_df, quarantined_df = Outputs.open(
        spark, output_dir, "feed_date_validation"
    ).tables(
        dated_lines=dated(records_df).drop("date_text"),
        quarantine=undated_lines(records_df),
    )
    return audit_dates(valid_df.unionByName(quarantined_df, allowMissingColumns=True))


def time_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers in timestamp order within each signal and price series."""
    numbered = number_by_time(
        Feeds.read(spark, data_dir).lines.drop("date_text", "received_at")
    )
    return numbered.select("feed", "line_id", *SERIES_KEYS, "position", "ts", "value")


def alignment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched dates and fan-out in the signal-price join for each series."""
    return join_coverage(Feeds.read(spark, data_dir).lines)


def series_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_start: str = DELIVERY_START,
) -> DataFrame:
    """Upsert deliveries to keep the latest signal value and price per series and timestamp.

    Loads the table ``current_values``, merges the delivery into it and writes ``quarantine``.
    """
    feeds = Feeds.read(spark, data_dir)
    outputs = Outputs.open(spark, output_dir, "series_upsert")
    table = KeyedTable(spark, outputs.path("current_values"), [*SERIES_KEYS, "ts"])
    outputs.table("quarantine", undated_lines(feeds.lines))
    for delivery in _split_history_and_delivery(feeds, delivery_start):
        upsert_delivery(table, delivery)
    return table.read()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_start: str = DELIVERY_START,
) -> DataFrame:
    """Write the feature table for the initial load, then refresh it with the new delivery.

    The result equals a full rebuild. ``refreshed`` flags the series that were rebuilt.
    """
    feeds = Feeds.read(spark, data_dir)
    outputs = Outputs.open(spark, output_dir, "feature_table_refresh")
    table = KeyedTable(spark, outputs.path("feature_table"), SERIES_KEYS)
    initial_load, delivery = _split_history_and_delivery(feeds, delivery_start)
    sizes = group_sizes(initial_load.lines, SERIES_KEYS)
    features = initial_load.features(sizes)
    table.overwrite(
        features.select(*FEATURE_TABLE_COLUMNS, F.lit(False).alias("refreshed"))
    )
    refresh_features(table, feeds, delivery, sizes)
    return table.read()


def upsert_delivery(table: KeyedTable, delivery: Feeds) -> None:
    """Upsert a delivery, keeping each key's highest-ID values regardless of arrival order."""
    records_df = delivery.readings.unionByName(
        delivery.quotes, allowMissingColumns=True
    )
    if table.read() is None:
        table.overwrite(get_latest_values(records_df))
        return
    updates_df = materialize(get_latest_values(records_df))
    merged_df = get_latest_values(updates_df.unionByName(table.rows_of(updates_df)))
    table.upsert(merged_df, changed=updates_df)


def refresh_features(
    table: KeyedTable, history: Feeds, delivery: Feeds, sizes: DataFrame | None = None
) -> None:
    """Rebuild the series affected by a delivery from ``history``, which includes the delivery.

    A late-arriving record can renumber all later rows, so the entire series is replaced.
    Pass ``sizes``, the ``group_sizes`` from before the delivery, to avoid recounting the history.
    """
    delivery_sizes_df = group_sizes(dated(delivery.lines), SERIES_KEYS)
    affected_keys_df = delivery_sizes_df.select(*SERIES_KEYS)
    if sizes is not None:
        sizes = sizes.join(
            affected_keys_df, list(SERIES_KEYS), "left_semi"
        ).unionByName(delivery_sizes_df)
    affected_feeds = Feeds(
        history.signal.join(affected_keys_df, list(SERIES_KEYS), "left_semi"),
        history.price.join(affected_keys_df, list(SERIES_KEYS), "left_semi"),
    )
    rebuilt_df = affected_feeds.features(sizes).select(
        *FEATURE_TABLE_COLUMNS, F.lit(True).alias("refreshed")
    )
    table.upsert(rebuilt_df, changed=affected_keys_df)


def _split_history_and_delivery(
    feeds: Feeds, delivery_start: str
) -> tuple[Feeds, Feeds]:
    is_initial_load = F.col("received_at") < timestamp(delivery_start)
    return feeds.where(is_initial_load), feeds.where(~is_initial_load)
