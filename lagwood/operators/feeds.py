"""Data quality checks and cleanup for the raw feeds.

Most functions take both feeds as one table of *lines*: ``feed`` ('signal' or 'price'),
``line_id``, the series keys, ``date_text``, ``ts`` and ``value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import EXTRAS_COLUMN_BY_FEED, EXTRAS_COMPLETE, SERIES_KEYS
from lagwood.functions.dates import start_of_day
from lagwood.functions.numeric import is_finite, nan_to_null
from lagwood.functions.shaping import evaluate_once
from lagwood.operators.groups import Groups
from lagwood.operators.running import position
from lagwood.operators.sequences import Sequences


def union_feeds(readings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union the two feeds into one table of lines."""

    def normalize_feed(
        feed: DataFrame, feed_name: str, id_column: str, value_column: str
    ) -> DataFrame:
        renamed = feed.withColumnsRenamed({id_column: "line_id", value_column: "value"})
        return renamed.withColumns(
            {"feed": F.lit(feed_name), "value": nan_to_null("value")}
        )

    signal = normalize_feed(readings, "signal", "reading_id", "data_value")
    return signal.unionByName(normalize_feed(quotes, "price", "quote_id", "price"))


def with_extras_marker(feed: DataFrame, feed_name: str) -> DataFrame:
    """Replace ``EXTRAS_COMPLETE`` with a per-feed marker that is null if any extra is missing."""
    marker = F.when(F.col(EXTRAS_COMPLETE), True)
    return feed.withColumn(EXTRAS_COLUMN_BY_FEED[feed_name], marker).drop(
        EXTRAS_COMPLETE
    )


def dated(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null timestamp, without re-parsing it in the filter."""
    return lines.withColumn("ts", evaluate_once(F.col("ts"))).where(
        F.col("ts").isNotNull()
    )


def undated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose date is missing or unparseable, with the ``reason``."""
    reason = F.when(_has_no_date_text(), "missing_date").otherwise("bad_date")
    return lines.where(F.col("ts").isNull()).withColumn("reason", reason)


def audit_dates(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count the missing, unparseable, distinct and duplicate dates per feed and series."""
    counts_by_ts = lines.groupBy("feed", *keys, "ts").agg(
        F.count("*").alias("n"), F.count_if(_has_no_date_text()).alias("n_blank")
    )
    n, has_ts = F.col("n"), F.col("ts").isNotNull()
    return counts_by_ts.groupBy("feed", *keys).agg(
        F.sum(n).alias("n_rows"),
        F.sum("n_blank").alias("n_missing"),
        F.sum(F.when(has_ts, 0).otherwise(n - F.col("n_blank"))).alias("n_bad"),
        F.count("ts").alias("n_dates"),
        F.sum(F.when(has_ts, n - 1).otherwise(0)).alias("n_repeats"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def number_by_time(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add each line's ``position`` in its feed and series, ordered by timestamp with nulls last."""
    groups = Groups.of(lines, ["feed", *keys]).with_columns(
        undated=F.col("ts").isNull()
    )
    ordered = Sequences.ordered(groups, "undated", "ts", "line_id")
    return ordered.with_running(position=position()).rows.drop("undated")


def join_coverage(lines: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count matched and unmatched timestamps and join output rows, without joining the feeds."""
    counts_by_ts = (
        dated(lines)
        .groupBy(*keys, "ts")
        .agg(
            F.count_if(F.col("feed") == "signal").alias("readings"),
            F.count_if(F.col("feed") == "price").alias("quotes"),
        )
    )
    n_readings = F.col("readings")
    n_quotes = F.col("quotes")
    shared_ts = F.when((n_readings > 0) & (n_quotes > 0), F.col("ts"))
    return counts_by_ts.groupBy(*keys).agg(
        F.count(shared_ts).alias("n_shared"),
        F.count_if(n_quotes == 0).alias("n_signal_only"),
        F.count_if(n_readings == 0).alias("n_price_only"),
        F.sum(n_readings * n_quotes).alias("n_pairs"),
        F.min(shared_ts).alias("first_shared"),
        F.max(shared_ts).alias("last_shared"),
    )


def get_latest_values(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Deduplicate to one row per series and timestamp, keeping the latest reading and quote.

    A row holds a reading, a quote or both, so earlier results can be merged with new lines.
    """
    return (
        dated(df)
        .groupBy(*keys, "ts")
        .agg(
            F.max("reading_id").alias("reading_id"),
            nan_to_null(F.max_by("data_value", "reading_id")).alias("data_value"),
            F.max("quote_id").alias("quote_id"),
            nan_to_null(F.max_by("price", "quote_id")).alias("price"),
        )
    )


def daily_means(
    transactions: DataFrame, time_column: str, amount_column: str
) -> DataFrame:
    """Aggregate transactions by day: ``ts`` is the day, ``mean`` the mean of its finite amounts."""
    return (
        transactions.where(F.col(time_column).isNotNull())
        .groupBy(start_of_day(time_column).alias("ts"))
        .agg(
            F.avg(F.when(is_finite(amount_column), F.col(amount_column))).alias("mean")
        )
    )


def _has_no_date_text() -> Column:
    return F.col("ts").isNull() & (F.coalesce(F.trim("date_text"), F.lit("")) == "")
