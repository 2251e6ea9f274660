"""Incremental backfill of streaming jobs from stored logs that may grow between runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NumericType

from lagwood.functions.dates import timestamp
from lagwood.session import get_parallelism, repartition_small_scan
from lagwood.sources.outputs import Outputs
from lagwood.sources.tables import SCHEMAS, conform_to_schema, read_table, table_path
from lagwood.streaming.runtime import (
    Inbox,
    get_max_batch_bytes,
    start,
    read_parquet_stream,
)
from lagwood.workspace import (
    exists,
    is_folder,
    scratch_scope,
    get_size_bytes,
    materialize,
)

Job = Callable[..., DataStreamWriter]


@dataclass(frozen=True)
class Backfill:
    """Replays stored ``tables`` into a job that takes one input stream per table."""

    data_dir: str
    outputs: Outputs
    tables: Sequence[str]
    order: str = "received_at"

    def run(self, job: Job) -> None:
        """Backfill an order-independent job in micro-batches of bounded size.

        Tables stored as folders are streamed in place. The checkpoint tracks their files, so new
        data must arrive as new files. A single-file table can only grow by being rewritten, so it
        falls back to :meth:`run_in_order`.
        """
        spark = self.outputs.spark
        paths = {table: table_path(self.data_dir, table) for table in self.tables}
        can_read_in_place = all(is_folder(spark, path) for path in paths.values())
        if not can_read_in_place or exists(spark, self.outputs.path("inbox")):
            self.run_in_order(job)
            return

        def read_stream(table: str) -> DataFrame:
            stored_schema = spark.read.parquet(paths[table]).schema
            return conform_to_schema(
                read_parquet_stream(spark, paths[table], stored_schema, True),
                SCHEMAS[table],
                table,
            )

        self._catch_up(job, [read_stream(table) for table in self.tables])

    def run_in_order(
        self, job: Job, only: Column | None = None, min_deliveries: int = 2
    ) -> None:
        """Deliver pending rows in ascending ``order``, optionally filtered by ``only``.

        The landing zone records every delivered row, including duplicates, so the pending rows are
        correct no matter where an earlier run stopped. They are split into deliveries of about one
        micro-batch, keeping equal ``order`` values together, and the stream is resumed for each.
        """
        spark = self.outputs.spark
        landing_zones = [
            Inbox(spark, self.outputs.path(f"inbox/{t}"), SCHEMAS[t])
            for t in self.tables
        ]
        with scratch_scope(spark):
            pending_dfs = [
                self._rest(table, zone, only)
                for table, zone in zip(self.tables, landing_zones)
            ]
            n_bytes = sum(
                get_size_bytes(spark, file)
                for df in pending_dfs
                for file in df.inputFiles()
            )
            n_deliveries = max(
                min_deliveries, math.ceil(n_bytes / get_max_batch_bytes(spark))
            )
            position = self._position(pending_dfs[0])
            pending_dfs = [df.withColumn("_position", position) for df in pending_dfs]
            if n_deliveries > min_deliveries:
                # Range-partition so that each delivery can skip files outside its range.
                n_files = n_deliveries * get_parallelism(spark)
                pending_dfs = [
                    materialize(df.repartitionByRange(n_files, "_position"))
                    for df in pending_dfs
                ]
            for low, high in pairwise(_cuts(pending_dfs, n_deliveries)):
                in_range = (F.col("_position") > low) & (F.col("_position") <= high)
                for zone, df in zip(landing_zones, pending_dfs):
                    zone.append(
                        repartition_small_scan(df.where(in_range).drop("_position"))
                    )
                self._catch_up(job, [zone.stream() for zone in landing_zones])

    def _rest(self, table: str, landing_zone: Inbox, only: Column | None) -> DataFrame:
        source_df = read_table(self.outputs.spark, self.data_dir, table)
        delivered_df = landing_zone.delivered()
        filtered_df = source_df if only is None else source_df.where(only)
        return (
            filtered_df
            if delivered_df is None
            else materialize(filtered_df.exceptAll(delivered_df))
        )

    def _position(self, df: DataFrame) -> Column:
        """Return the ``order`` column as a numeric sort key, mapping null to 0."""
        value = F.col(self.order)
        if not isinstance(df.schema[self.order].dataType, NumericType):
            value = F.timestamp_diff("SECOND", timestamp("1970-01-01"), value)
        return F.coalesce(value.cast("double"), F.lit(0.0))

    def _catch_up(self, job: Job, streams: Sequence[DataFrame]) -> None:
        start(
            self.outputs.spark, job(*streams), self.outputs.path("progress")
        ).awaitTermination()


def _cuts(pending_dfs: Sequence[DataFrame], n_ranges: int) -> list[float]:
    """Return bounds of roughly equal-sized ranges. Accuracy affects balance, not correctness."""
    positions = reduce(DataFrame.union, (df.select("_position") for df in pending_dfs))
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = (
        positions.approxQuantile("_position", probabilities, 0.1 / n_ranges)
        if probabilities
        else []
    )
    return [-math.inf, *sorted(set(quantiles)), math.inf]
