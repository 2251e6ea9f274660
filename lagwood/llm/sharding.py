"""Weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each (record, shard) pair is scored by its hash, and the record goes to the highest-scoring shard.
Scores are independent, so adding, removing or reweighting a shard only moves records to or from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.llm.catalog import ENTRY_KEYS, Catalog
from lagwood.llm.frames import uniform, unpack_row, with_offset


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into ``weights``. A weight of 0 disables a shard.

    Keys are hashed as strings, so assignments are stable across type changes. Null is a valid key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError(
            "Shard weights must not be negative, and one must be positive."
        )
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        score = -weight / F.log(uniform(key_hash, shard))
        return F.struct(score.alias("amount"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], *, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based index within its shard.

    Rows with the same ``key``, including null, share a shard. Slots are ordered by a hash of the
    whole row, which randomizes each shard's order and lets tasks number it in parallel, even if one
    key or duplicated row dominates it. Duplicates are kept and spread across their shard, so they
    are not read consecutively in training. Text of any length affects only the row hash. Empty
    input produces empty output.
    """
    catalog = Catalog.of(docs, shard=shard_of(F.col(key), weights))
    entries = catalog.entries.withColumn("place", F.xxhash64(*ENTRY_KEYS))
    numbered = with_offset(entries, "shard", F.lit(1), ["place", *ENTRY_KEYS])
    slots = numbered.select(*ENTRY_KEYS, "shard", "offset")
    return unpack_row(catalog.fetch(slots), shard=F.col("shard"), slot=F.col("offset"))


def write_shards(
    sharded: DataFrame, folder: str, *, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=N/part=M`` and sorted by slot."""
    parts = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    parts.write.partitionBy("shard", "part").parquet(folder)
