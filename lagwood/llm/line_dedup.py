"""Corpus-wide line deduplication using a sharded minimal perfect hash.

A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. Spark computes each
key's document frequency by its 128-bit hash. Each shard of the distinct hashes then gets a perfect
hash that indexes three flat arrays: fingerprint, count and the id of the document that retains the
line. Documents probe these arrays, so individual lines are never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lagwood.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    expand_run_lengths,
    iter_text_batches,
)
from lagwood.llm.frames import (
    run_with_staging,
    stage_lookup_table,
    pack_row,
    unpack_row,
    with_text,
)
from lagwood.llm.perfect_hash import PerfectHash
from lagwood.workspace import materialize

# NumPy dtypes of a shard's arrays, each of which is stored as one binary value.
_ARRAY_DTYPES = {
    "words": "<u8",
    "level_words": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class LineIndex:
    """Index of line keys with at least ``min_chars`` code points, one row of arrays per shard."""

    shards: DataFrame
    n_shards: int
    min_chars: int


def build_line_index(
    docs: DataFrame, *, min_chars: int = 40, keys_per_shard: int = 1 << 17
) -> LineIndex:
    """Build an index of the document frequency of each line key in the corpus.

    Keys found in only one document are not stored, since a fingerprint mismatch identifies them.
    Documents are counted by distinct ``doc_id``, with all null ids treated as one document.
    Counts saturate at 2^32 - 1.
    """
    spark = docs.sparkSession
    duplicate_keys = run_with_staging(
        spark,
        lambda: _hash_lines(docs.select("doc_id", "text"), min_chars)
        .groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .where(F.col("count") > 1),
    )
    n_shards = 1 + duplicate_keys.count() // keys_per_shard
    schema = ", ".join(["shard bigint", *(f"{name} binary" for name in _ARRAY_DTYPES)])
    by_shard = duplicate_keys.withColumn(
        "shard", F.pmod("high", F.lit(n_shards))
    ).groupBy("shard")
    return LineIndex(
        materialize(by_shard.applyInArrow(_build_shard, schema)), n_shards, min_chars
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex,
    *,
    min_documents: int = 5,
    broadcast_bytes: int = 1 << 26,
    probes_per_task: int = 1 << 19,
) -> DataFrame:
    """Deduplicate lines whose key appears in at least ``min_documents`` documents.

    Of those documents, only the one with the largest ``doc_id`` retains the line, and it retains
    every occurrence. ``text`` is replaced by the remaining lines, and ``n_lines`` (the original
    count) and ``n_dropped`` are added. An index of up to ``broadcast_bytes`` is broadcast to avoid
    a shuffle. For a larger one, line hashes are shuffled to the shards. The result is the same.

    A null or empty text counts as one empty line and is unchanged. Null ids sort first. Duplicate
    rows are all kept and get identical results. Long texts are not truncated, and empty input
    produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    index_bytes = index.shards.select(
        F.sum(sum(F.octet_length(name) for name in _ARRAY_DTYPES))
    ).first()[0]
    packed = pack_row(docs, doc_id=F.col("doc_id").cast("bigint"))
    if (index_bytes or 0) <= broadcast_bytes:
        packed = _probe_with_broadcast(packed, index, min_documents)
    else:
        packed = _probe_with_shuffle(packed, index, min_documents, probes_per_task)
    result_columns = {name: F.col("result")[name] for name in _RESULT_TYPE.names}
    result_columns["text"] = F.when(
        F.col("row.text").isNotNull(), result_columns["text"]
    )
    return with_text(unpack_row(packed, **result_columns), F.col("text"))


class _LineBatch:
    """A batch of texts split into lines.

    ``keys`` holds the hashes of line keys that meet ``min_chars``; ``where`` holds their indices.
    """

    def __init__(self, texts: list[bytes], min_chars: int):
        split = pc.split_pattern(pa.array(texts, pa.string()), "\n")
        self.lines = split.flatten()
        self.counts = split.value_lengths().to_numpy()
        self.row, self.number = expand_run_lengths(self.counts)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines))
        self.where = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = map(
            xxhash.xxh3_128_digest, keys.take(self.where).cast(pa.binary()).to_pylist()
        )
        self.keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)

    def without(self, drop_indices: np.ndarray) -> pa.StructArray:
        """Rebuild the texts without the lines at ``drop_indices``."""
        n_dropped = np.bincount(self.row[drop_indices], minlength=len(self.counts))
        remaining_lines = self.lines.take(
            np.delete(np.arange(len(self.lines)), drop_indices)
        )
        texts = pc.binary_join(
            to_list_array(remaining_lines, counts_to_offsets(self.counts - n_dropped)),
            "\n",
        )
        columns = [texts, pa.array(self.counts, pa.int64()), pa.array(n_dropped)]
        return pa.StructArray.from_arrays(columns, _RESULT_TYPE.names)


class _IndexShard:
    """A zero-copy view of one shard's serialized arrays."""

    def __init__(self, serialized: dict):
        self.arrays = {
            name: np.frombuffer(serialized[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.function = PerfectHash(self.arrays["words"], self.arrays["level_words"])

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the keys to drop from their corresponding documents."""
        slot = self.function.slots(keys)
        is_indexed = (slot >= 0) & (self.arrays["fingerprints"][slot] == keys[:, 1])
        is_frequent = self.arrays["counts"][slot] >= min_documents
        return is_indexed & is_frequent & (self.arrays["keepers"][slot] != doc_ids)


def _ids_to_numpy(doc_ids: pa.Array) -> np.ndarray:
    return doc_ids.cast(pa.int64()).fill_null(_NULL_ID_SENTINEL).to_numpy()


def _keys_to_numpy(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line whose key meets ``min_chars``, returning one row per line.

    ``text_hash`` distinguishes texts that share a ``doc_id``.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = _ids_to_numpy(batch["doc_id"])
            text_hashes = batch["text_hash"].to_numpy()
            for row_slice, texts in iter_text_batches(batch["text"]):
                lines = _LineBatch(texts, min_chars)
                row_idx = row_slice.start + lines.row[lines.where]
                high, low = lines.keys.view(np.int64).T.copy()
                columns = [
                    doc_ids[row_idx],
                    text_hashes[row_idx],
                    lines.number[lines.where],
                    high,
                    low,
                ]
                yield pa.record_batch(columns, names)

    names = ["doc_id", "text_hash", "line_no", "high", "low"]
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    return texts.mapInArrow(hash_lines, ", ".join(f"{name} bigint" for name in names))


def _build_shard(counted: pa.Table) -> pa.Table:
    keys = _keys_to_numpy(counted)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "words": perfect_hash.words,
        "level_words": perfect_hash.level_words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(counted["count"].to_numpy()[slot_order], 2**32 - 1),
        "keepers": counted["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": counted["shard"][:1], **serialized})


def _probe_with_broadcast(
    packed: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    broadcast_shards = packed.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def drop_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = {row["shard"]: _IndexShard(row) for row in broadcast_shards.value}
        for doc_ids, text_array in batches:
            for row_slice, texts in iter_text_batches(text_array, 1 << 22):
                lines = _LineBatch(texts, min_chars)
                line_doc_ids = _ids_to_numpy(doc_ids[row_slice])[lines.row[lines.where]]
                shard_ids = lines.keys[:, 0].view(np.int64) % n_shards
                drop_mask = np.zeros(len(shard_ids), bool)
                for shard_id in shards.keys() & shard_ids.tolist():
                    in_shard = shard_ids == shard_id
                    drop_mask[in_shard] = shards[shard_id].drops(
                        lines.keys[in_shard], line_doc_ids[in_shard], min_documents
                    )
                yield lines.without(lines.where[drop_mask])

    return packed.withColumn("result", drop_lines("doc_id", "row.text"))


def _probe_with_shuffle(
    packed: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    """Shuffle line hashes to their shards, salting and replicating hot shards to handle skew."""
    min_chars = index.min_chars
    probes = _hash_lines(packed.select("doc_id", "row.text"), min_chars)
    probes = materialize(
        probes.withColumn("shard", F.pmod("high", F.lit(index.n_shards)))
    )
    n_replicas = F.ceil(F.count("*") / probes_per_task).alias("n_copies")
    replica_counts = stage_lookup_table(probes.groupBy("shard").agg(n_replicas))
    probe_salt = F.pmod(F.xxhash64("doc_id", "text_hash", "line_no"), "n_copies")
    shard_salts = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    probes = (
        probes.join(replica_counts, "shard")
        .withColumn("copy", probe_salt)
        .drop("n_copies")
    )
    shards = (
        index.shards.join(replica_counts, "shard")
        .withColumn("copy", shard_salts)
        .drop("n_copies")
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        line_positions = probe_table.select(["doc_id", "text_hash", "line_no"])
        if not len(shard_table) or not len(probe_table):
            return line_positions[:0]
        shard = _IndexShard(shard_table.to_pylist()[0])
        return line_positions.filter(
            shard.drops(
                _keys_to_numpy(probe_table),
                probe_table["doc_id"].to_numpy(),
                min_documents,
            )
        )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def drop_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_array, line_numbers in batches:
            for row_slice, texts in iter_text_batches(text_array):
                lines = _LineBatch(texts, min_chars)
                row_idx, _ = expand_run_lengths(
                    line_numbers[row_slice].value_lengths().fill_null(0).to_numpy()
                )
                line_no = line_numbers[row_slice].flatten().to_numpy()
                yield lines.without(counts_to_offsets(lines.counts)[row_idx] + line_no)

    lines_to_drop = (
        probes.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id bigint, text_hash bigint, line_no bigint")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    packed = packed.withColumns(
        {
            "doc_id": F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)),
            "text_hash": F.xxhash64("row.text"),
        }
    )
    packed = packed.join(lines_to_drop, ["doc_id", "text_hash"], "left")
    return packed.withColumn("result", drop_lines("row.text", "dropped"))
