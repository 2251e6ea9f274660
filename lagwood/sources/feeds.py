"""Read the signal and price feeds and parse their timestamps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from lagwood.columns import EXTRAS_COLUMN_BY_FEED, EXTRAS_COMPLETE
from lagwood.functions.dates import parse_feed_time
from lagwood.operators.features import build_features
from lagwood.operators.feeds import union_feeds, with_extras_marker
from lagwood.operators.sequences import Sequences
from lagwood.sources.tables import SCHEMAS, conform_to_schema, read_table, table_path

TABLES = {"signal": "signal_readings", "price": "price_quotes"}

_DELIVERY_COLUMNS = ("date_text", "received_at")


def with_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``date_text`` into a new ``ts`` column, which is null if parsing fails."""
    return df.withColumn("ts", parse_feed_time("date_text"))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the signal feed, with the schema the feature operators expect."""
    return with_timestamp(read_table(spark, data_dir, "signal_readings")).drop(
        *_DELIVERY_COLUMNS
    )


@dataclass(frozen=True)
class Feeds:
    """The raw signal and price feeds, each with a parsed timestamp column."""

    signal: DataFrame
    price: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Feeds:
        """Read both feeds, checking that they have the required columns and types."""

        def read_feed(kind: str) -> DataFrame:
            raw_df = spark.read.parquet(table_path(data_dir, TABLES[kind]))
            if EXTRAS_COMPLETE not in raw_df.columns:
                return conform_to_schema(raw_df, SCHEMAS[TABLES[kind]], TABLES[kind])
            schema = f"{SCHEMAS[TABLES[kind]]}, {EXTRAS_COMPLETE} boolean"
            return with_extras_marker(
                conform_to_schema(raw_df, schema, TABLES[kind]), kind
            )

        return cls(
            with_timestamp(read_feed("signal")), with_timestamp(read_feed("price"))
        )

    @property
    def readings(self) -> DataFrame:
        """The signal feed, with the schema the feature operators expect."""
        return self.signal.drop(*_DELIVERY_COLUMNS)

    @property
    def quotes(self) -> DataFrame:
        """The price feed, with the schema the feature operators expect."""
        return self.price.drop(*_DELIVERY_COLUMNS)

    @property
    def lines(self) -> DataFrame:
        """The union of both feeds, with the schema the feed quality checks expect."""
        return union_feeds(
            *(
                df.drop(*EXTRAS_COLUMN_BY_FEED.values())
                for df in (self.signal, self.price)
            )
        )

    def where(self, condition: Column) -> Feeds:
        """Filter both feeds by ``condition``."""
        return Feeds(self.signal.where(condition), self.price.where(condition))

    def features(self, sizes_df: DataFrame | None = None) -> Sequences:
        """Build the clean feature table for all series, reusing their ``group_sizes`` if given."""
        return build_features(self.readings, self.quotes, sizes=sizes_df)
