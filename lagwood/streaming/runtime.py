"""Shared streaming utilities: landing zones, starting and resuming queries, and deduplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lagwood.session import (
    get_parallelism,
    get_shuffle_partition_defaults,
    temporary_settings,
)
from lagwood.sources.keyed_table import KeyedTable
from lagwood.workspace import (
    list_complete_subfolders,
    make_folder,
    mark_complete,
    scratch_scope,
    materialize,
)

# These streams have no watermark, so their state is unbounded and belongs on disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH_BYTES_SETTING = "spark.lagwood.stream.maxBatchBytes"
_BATCH_BYTES_PER_TASK = 32 << 20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, which limits reprocessing after a failure."""
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING, str(_BATCH_BYTES_PER_TASK * get_parallelism(spark))
        )
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, rate_limited: bool
) -> DataFrame:
    """Read existing and new Parquet files under a folder as a stream.

    Unless ``rate_limited``, each micro-batch reads all available files, which preserves ordering.
    """
    options = {"maxBytesPerTrigger": get_max_batch_bytes(spark)} if rate_limited else {}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class Inbox:
    """A folder that receives Parquet files with a declared ``schema``, one subfolder per delivery."""

    spark: SparkSession
    folder: str
    schema: str

    def deliver(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a named delivery, unless that delivery is already complete."""
        if name not in list_complete_subfolders(self.spark, self.folder):
            df.write.mode("overwrite").parquet(f"{self.folder}/{name}")
            mark_complete(self.spark, f"{self.folder}/{name}")

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next sequentially numbered delivery."""
        self.deliver(
            f"{len(list_complete_subfolders(self.spark, self.folder)):08d}", df
        )

    def delivered(self) -> DataFrame | None:
        """Return the rows of all completed deliveries, or None if there are none."""
        folders = [
            f"{self.folder}/{name}"
            for name in list_complete_subfolders(self.spark, self.folder)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*folders) if folders else None
        )

    def stream(self, rate_limited: bool = False) -> DataFrame:
        """Read existing and new deliveries as a stream; see :func:`read_parquet_stream`."""
        make_folder(self.spark, self.folder)
        return read_parquet_stream(self.spark, self.folder, self.schema, rate_limited)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint``.

    It stops after the available data, unless ``every`` sets a trigger interval such as '10 seconds'.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # The query clones the session on start, so the caller's settings can be restored afterwards.
    with temporary_settings(
        spark, STATE_DEFAULTS | get_shuffle_partition_defaults(spark)
    ):
        return triggered_writer.option("checkpointLocation", checkpoint).start()


def append_to_parquet(df: DataFrame, folder: str) -> DataStreamWriter:
    """Append to Parquet using Spark's file sink, whose metadata log gives exactly-once output."""
    return df.writeStream.format("parquet").option("path", folder)


def upsert_into(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the results of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must also be evaluated, or the state store would miss their updates.
        updates_df = materialize(batch_df)
        table.upsert(updates_df, updates_df, version=batch_id)

    return for_each_batch(aggregates, upsert_batch).outputMode("update")


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch, then clean up its scratch folders."""

    def run_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(run_with_cleanup)


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, without a watermark.

    Streaming deduplication has no map-side aggregation, so each task drops duplicates locally
    before the shuffle. This keeps a hot key from overloading a single state partition.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_at", "min")])
            yield batch.take(first_indices["_at_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_columns)
