"""Tests that rows are distributed across tasks when a hot key skews the data."""

import pytest
from pyspark.sql import functions as F

from lagwood.operators.groups import Groups
from lagwood.operators.running import position
from lagwood.operators.sequences import Sequences
from lagwood.session import temporary_settings
from lagwood.streaming.series import join_feeds_salted


@pytest.fixture(autouse=True)
def as_for_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


def count_rows_per_task(df, computed_col):
    """Return the row count of each task that computes ``computed_col``."""
    counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col(computed_col) >= 0)
    )
    return [n for _, n in counts_df.collect()]


def test_large_series_is_split_even_at_ten_percent_of_rows(spark):
    df = spark.range(6_000_000).selectExpr(
        "if(id % 10 = 0, -1, id % 999) AS series", "id"
    )
    numbered = Sequences.ordered(Groups.of(df, ["series"]), "id").with_running(
        at=position()
    )
    task_sizes = count_rows_per_task(numbered.rows.where("series = -1"), "at")
    assert sum(task_sizes) == 600_000 and max(task_sizes) < 100_000


def test_join_distributes_timestamp_skewed_in_both_feeds(spark):
    def make_feed(id_col):
        df = spark.range(70_000)
        return df.selectExpr(
            "1 AS series", "greatest(id, 4999) AS ts", f"id AS {id_col}"
        )

    joined_df = (
        Groups.of(make_feed("reading_id"), ["series"])
        .join(make_feed("quote_id"), ["ts"])
        .rows
    )
    task_sizes = count_rows_per_task(joined_df, "quote_id")
    assert sum(task_sizes) == 5000**2 + 65_000 and max(task_sizes) < sum(task_sizes) / 3


def test_salted_stream_join_distributes_hot_timestamp_without_duplicates(spark):
    def make_feed(id_col, value_col):
        shared_cols = [
            "1 AS series_id",
            "'2024-01-01' AS date_text",
            "localtimestamp() AS received_at",
        ]
        return spark.range(400).selectExpr(
            f"id AS {id_col}", f"1.0D AS {value_col}", *shared_cols
        )

    joined_df = join_feeds_salted(
        make_feed("reading_id", "data_value"), make_feed("quote_id", "price"), lanes=4
    )
    task_sizes = count_rows_per_task(joined_df, "quote_id")
    assert (
        sum(task_sizes)
        == 400**2
        == joined_df.select("reading_id", "quote_id").distinct().count()
    )
    assert max(task_sizes) < sum(task_sizes) / 3
