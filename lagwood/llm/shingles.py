"""Word shingle sets for a corpus, with their sizes, signatures and shared-shingle counts.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.llm.arrays import (
    batch_by_size,
    counts_to_offsets,
    to_list_array,
    splitmix64,
    iter_text_batches,
)
from lagwood.llm.words import TokenizedTexts, build_normalization_table
from lagwood.session import get_parallelism

_FOLDING = build_normalization_table(rb"[\x20\x09-\x0D]")
# Number of shingles a task sorts per batch.
_SORT_SIZE = 1 << 20
# Sentinel code for a shingle already known to be shared on the map side.
_KNOWN_SHARED = 0


def shingle_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, along with the count per text."""
    row, _, _, hashes = TokenizedTexts(texts, _FOLDING).windows(n)
    for start, end in pairwise(
        np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    distinct = _run_start_mask(hashes) | _run_start_mask(row)
    return hashes[distinct], np.bincount(row[distinct], minlength=len(texts))


def shingles_of(text: Column, n: int) -> Column:
    """Return a text's shingle set as an array column."""

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_batches(batch):
                hashes, sizes = shingle_sets(texts, n)
                yield to_list_array(hashes.view(np.int64), counts_to_offsets(sizes))

    return extract_shingles(text)


def shingle_set_profile(text: Column, n: int) -> Column:
    """Return a text's shingle set ``size``, and a 128-bit ``signature`` that equal sets share."""

    @F.arrow_udf("size bigint, signature binary")
    def compute_profiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_batches(batch):
                hashes, sizes = shingle_sets(texts, n)
                cumsums = [
                    np.cumulative_sum(splitmix64(hashes + k), include_initial=True)
                    for k in (0, 1)
                ]
                sums = np.column_stack(
                    [np.diff(cumsum[counts_to_offsets(sizes)]) for cumsum in cumsums]
                )
                signatures = pa.array([pair.tobytes() for pair in sums])
                yield pa.StructArray.from_arrays(
                    [sizes, signatures], ["size", "signature"]
                )

    return compute_profiles(text)


def count_shared_shingles(docs: DataFrame, n: int, n_shingles: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on the shingles a document shares with other documents.

    This is the only step that shuffles every shingle, so each is packed as a four-byte code within
    a shard, with the shard count sized for about ``n_shingles`` in total. Rare code collisions can
    only overcount. To avoid skew, each map-side batch sends at most two copies of a shingle to its
    shard, and shards aggregate incrementally, so even a shingle found in a third of the corpus does
    not overload a task.
    """
    n_shards = 1 + n_shingles // _SORT_SIZE

    def iter_doc_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                hashes, sizes = shingle_sets(texts, n)
                yield hashes, np.repeat(batch["doc_id"][rows].to_numpy(), sizes)

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(
            iter_doc_shingles(batches), lambda pair: len(pair[0]), _SORT_SIZE
        ):
            yield _pack_by_shard(*map(np.concatenate, zip(*chunk)), n_shards)

    return (
        docs.mapInArrow(
            pack_shingles, "shard int, codes array<int>, owners array<bigint>"
        )
        .repartitionById(min(n_shards, get_parallelism(docs.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(_find_shared_shingle_owners, "doc_id bigint")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"))
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def _pack_by_shard(
    hashes: np.ndarray, owners: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    extra_copies = order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
    hashes[extra_copies] = (
        splitmix64(owners[extra_copies].view(np.uint64)) << 32 | _KNOWN_SHARED
    )
    shard = ((hashes >> 32) * n_shards >> 32).view(np.int64)
    # Sort by shard, then position, to keep a document's entries adjacent for better compression.
    shard, order = np.divmod(np.sort(shard << 32 | np.arange(len(shard))), 1 << 32)
    starts = np.flatnonzero(_run_start_mask(shard))
    offsets = np.append(starts, len(shard))
    return pa.record_batch(
        {
            "shard": shard[starts].astype(np.int32),
            "codes": to_list_array(hashes[order].astype(np.int32), offsets),
            "owners": to_list_array(owners[order], offsets),
        }
    )


def _find_shared_shingle_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the ``doc_id`` of every entry with a duplicate code, retaining one entry per code."""
    codes = np.array([_KNOWN_SHARED], np.int32)
    owners = np.zeros(1, np.int64)
    pending = np.zeros(1, bool)
    for chunk in batch_by_size(batches, lambda batch: batch.nbytes, 16 * _SORT_SIZE):
        codes = np.concatenate([codes, *(batch["codes"].flatten() for batch in chunk)])
        owners = np.concatenate(
            [owners, *(batch["owners"].flatten() for batch in chunk)]
        )
        pending = np.pad(pending, (0, len(codes) - len(pending)), constant_values=True)
        order = np.argsort(codes)
        codes = codes[order]
        owners = owners[order]
        pending = pending[order]
        is_first = _run_start_mask(codes)
        is_unique = is_first & np.append(is_first[1:], True)
        yield pa.record_batch({"doc_id": np.sort(owners[pending & ~is_unique])})
        codes = codes[is_first]
        owners = owners[is_first]
        pending = (pending & is_unique)[is_first]
