"""A lightweight row index for planning work on a table without shuffling the document text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.functions.shaping import explode_range
from lagwood.llm.frames import pack_row
from lagwood.session import get_parallelism
from lagwood.workspace import materialize

ENTRY_KEYS = ["row_key", "copy"]

# Duplicates of a row are distributed across tasks in buckets of this size.
_COPIES_PER_BUCKET = 4096
# The default JSON formats would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Catalog:
    """Index with one row in ``entries`` per row of ``docs``, keyed by ``row_key`` and ``copy``.

    ``row_key`` is a hash of all columns and ``copy`` numbers duplicates from 0, so the keys need no
    id column and are independent of partitioning. To avoid skew, duplicates are counted map-side
    and redistributed in buckets; no task gets all of them, even if they make up the whole table.
    """

    docs: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, **derived_columns: Column) -> Catalog:
        """Build the catalog in a single scan, computing ``derived_columns`` from each row."""
        keyed = pack_row(docs, row_key=_row_key(), **derived_columns)
        copy_counts = keyed.groupBy("row_key", *derived_columns).agg(
            F.count("*").alias("n_copies")
        )
        buckets = copy_counts.withColumn(
            "lot", explode_range(F.ceil(F.col("n_copies") / _COPIES_PER_BUCKET))
        )
        bucket_start = F.col("lot") * _COPIES_PER_BUCKET
        copy_idx = F.explode(
            F.sequence(
                bucket_start, F.least("n_copies", bucket_start + _COPIES_PER_BUCKET) - 1
            )
        )
        return cls(
            docs,
            materialize(
                _repartition_by_bucket(buckets).select(
                    "row_key", copy_idx.alias("copy"), *derived_columns
                )
            ),
        )

    def fetch(self, selected_entries: DataFrame) -> DataFrame:
        """Join each selected entry to its full source row, added as the ``row`` struct."""
        rows = pack_row(self.docs, row_key=_row_key()).dropDuplicates(["row_key"])
        copy_idx = F.col("copy")
        bucket = F.expr(f"copy div {_COPIES_PER_BUCKET}").alias("lot")
        first_bucket_rows = rows.join(
            selected_entries.where(copy_idx < _COPIES_PER_BUCKET).hint("merge"),
            "row_key",
        )
        overflow_buckets = self.entries.where(
            (copy_idx >= _COPIES_PER_BUCKET) & (copy_idx % _COPIES_PER_BUCKET == 0)
        ).select("row_key", bucket)
        if overflow_buckets.isEmpty():
            return first_bucket_rows
        salted_rows = _repartition_by_bucket(rows.join(overflow_buckets, "row_key"))
        overflow_entries = (
            selected_entries.where(copy_idx >= _COPIES_PER_BUCKET)
            .select("*", bucket)
            .hint("merge")
        )
        return first_bucket_rows.unionByName(
            salted_rows.join(overflow_entries, ["row_key", "lot"]).drop("lot")
        )


def _row_key() -> Column:
    digest = F.sha2(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS), 256)
    return F.unhex(F.substring(digest, 1, 32))


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing these partitions while they are still small.
    return df.repartition(get_parallelism(df.sparkSession), "row_key", "lot")
