"""Mix sources to target weights using fixed-length blocks of words.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard samples
how many of its slots go to each source. A source's slots are numbered across all shards, and a
pseudorandom permutation per source and epoch maps that number to a block index, which is the join
key for the blocks. Only size metadata is shuffled until the text is requested.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.llm.arrays import splitmix64, expand_run_lengths
from lagwood.llm.catalog import ENTRY_KEYS, Catalog
from lagwood.llm.frames import unpack_row, with_offset, with_text
from lagwood.session import get_parallelism
from lagwood.workspace import materialize

# Weights are set per source, so the source list is treated as config and collected to the driver.
MAX_SOURCES = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for the documents in ``catalog``.

    ``sizes`` has one row per document. ``manifest`` has one row per document span in a slot:
    ``shard``, ``slot``, ``position`` in the slot, ``epoch``, ``first_word`` and ``n_words``.
    """

    catalog: Catalog
    sizes: DataFrame
    manifest: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, and its source's size and target."""
        sampled = self.manifest.groupBy(*ENTRY_KEYS).agg(
            F.sum("n_words").alias("taken")
        )
        usage = self.sizes.join(sampled, ENTRY_KEYS, "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks: ``shard``, ``slot``, ``source`` and ``words``."""
        spans = self._stretches("shard", "slot", "position")
        words = F.regexp_extract_all("row.text", F.lit(_WORD_PATTERN), 0)
        sliced = F.transform(
            "stretches", lambda s: s.withField("words", _slice_words(F.col("words"), s))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("position", "words")))
        return (
            spans.withColumn("words", words)
            .select("row.source", F.inline(sliced))
            .groupBy("shard", "slot", "source")
            .agg(F.flatten(sorted_spans["words"]).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return the mixture as input rows, one per document and epoch in which it is sampled.

        A partially sampled document contains only the sampled words, with their original spacing.
        """
        docs = self._stretches("epoch")
        docs = docs.withColumn("epoch", F.explode(F.array_distinct("stretches.epoch")))
        docs = docs.withColumn(
            "stretches", F.filter("stretches", lambda s: s.epoch == docs.epoch)
        )
        n_sampled = F.aggregate(
            "stretches.n_words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

        def build_excerpt(words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("stretches", lambda s: _slice_words(words, s))),
                "",
            )

        spaced_words = F.regexp_extract_all(
            "row.text", F.lit(rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        excerpt = F.transform(F.array(spaced_words), build_excerpt)[0]
        text = F.when(n_sampled == F.col("size"), F.col("row.text")).otherwise(excerpt)
        return with_text(unpack_row(docs, text=text), F.col("text"))

    def _stretches(self, *columns: str) -> DataFrame:
        spans = F.sort_array(
            F.collect_list(F.struct("first_word", "n_words", *columns))
        )
        doc_spans = self.manifest.groupBy(*ENTRY_KEYS, "size").agg(
            spans.alias("stretches")
        )
        return self.catalog.fetch(doc_spans)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``total_words`` (default: the corpus size), weighted by ``source``.

    ``weights`` is either a mapping by source name, where missing sources get weight 0, or a
    sequence cycled over the sources in code point order. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. Each source meets its target
    to the nearest word, and the plan depends only on the rows and the seed. Only the last block of
    an epoch may be short.

    Null is a valid source and sorts last. A null or blank text has size 0 and is never sampled; a
    long text spans several blocks. Every row is a separate document, regardless of its id and
    including duplicates. Empty input produces an empty mixture.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    catalog = Catalog.of(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=size
    )
    sources = _plan_sources(catalog.entries, weights, total_words, max_epochs)
    sources_df = F.broadcast(docs.sparkSession.createDataFrame(sources))
    sizes = catalog.entries.join(
        sources_df, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    # Materialize, or Spark would estimate the slot count from the shard count and broadcast them.
    slots = materialize(
        _assign_slots(docs.sparkSession, sources, block_words, blocks_per_shard, seed)
    )
    manifest = (
        _pack_blocks(sizes, block_words, seed)
        .join(slots, ["source_no", "block"])
        .withColumn("n_words", F.least("n_words", F.col("length") - F.col("position")))
        .where(F.col("n_words") > 0)
        .drop("source_no", "length")
    )
    return Mixture(catalog, sizes, manifest)


def allocate_targets(
    caps: Sequence[int], weights: Sequence[float], total: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any amount that exceeds a cap."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction()] * len(caps)
    words_left = Fraction(total)
    weight_left = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), words_left * weights[source] / weight_left
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - weights[source]
    return targets


def shard_counts(
    quotas: np.ndarray, shard: int, n_slots: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each source's slot counts before and within a shard of ``n_slots`` slots.

    Repeatedly bisects the shard range. Counts for the lower half are sampled from a multinomial
    weighted by the remaining quotas, and any excess over a quota is resampled. Totals are therefore
    exact, and each shard computes its counts independently in a logarithmic number of draws.
    """
    low = 0
    high = -(-int(quotas.sum()) // n_slots)
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng((seed, low, high))
        counts = np.zeros_like(quotas)
        while open_slots := (middle - low) * n_slots - counts.sum():
            capacity = quotas - counts
            counts += np.minimum(
                rng.multinomial(open_slots, capacity / capacity.sum()), capacity
            )
        if shard < middle:
            high, quotas = middle, counts
        else:
            low = middle
            offsets = offsets + counts
            quotas = quotas - counts
    return offsets, quotas


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a permutation of ``[0, size)`` determined by its unsigned ``key``.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    values = index.astype(np.uint64)
    size = size.astype(np.uint64)
    half_bits = ((np.frexp(size.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(6):
            left, right = (
                right,
                left ^ splitmix64(right + splitmix64(key[pending] + round_no)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= size[pending]]
    return values.view(np.int64)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(words, span["first_word"] + 1, span["n_words"])


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Mapping | Sequence,
    total_words: int | None,
    max_epochs: int,
) -> pa.Table:
    source_sizes = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"Weights cannot be set for more than {MAX_SOURCES} sources.")
    names, sizes = source_sizes.sort_by("source").columns
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in names.to_pylist()]
    weights = list(islice(cycle(weights), len(names)))
    if len(weights) < len(names) or min(weights, default=0) < 0:
        raise ValueError("Source weights must be given, and must not be negative.")
    total = sum(sizes.to_pylist()) if total_words is None else total_words
    targets = allocate_targets(
        [max_epochs * size for size in sizes.to_pylist()], weights, total
    )
    columns = [np.arange(len(names)), names, sizes, np.array(targets, float)]
    return pa.table(columns, ["source_no", "name", "source_size", "target"])


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one span per document and block."""
    docs = sizes.where(F.col("size") > 0).select(
        *ENTRY_KEYS, "doc_id", "source_no", "size"
    )
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), *ENTRY_KEYS))
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    blocks = F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_columns = {
        "position": span_start - block_start,
        "first_word": span_start - start,
        "n_words": F.least(end, block_start + block_words) - span_start,
    }
    doc_offsets = with_offset(docs, "source_no", F.col("size"), ["place", *ENTRY_KEYS])
    doc_blocks = doc_offsets.withColumn("block", F.explode(blocks))
    return doc_blocks.withColumns(span_columns).drop("place", "offset")


def _assign_slots(
    spark: SparkSession, sources: pa.Table, block_words: int, n_slots: int, seed: int
) -> DataFrame:
    """Return every output slot with its source ``block`` and the number of words to read."""
    sizes = np.maximum(sources["source_size"].to_numpy(), 1)
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    n_blocks = -(-sizes // block_words)
    n_full = sizes // block_words
    quotas = targets // sizes * n_blocks - (-(targets % sizes) // block_words)
    names = ["shard", "slot", "source_no", "epoch", "block", "length"]

    def build_shard(shard: int) -> pa.RecordBatch:
        offsets, counts = shard_counts(quotas, shard, n_slots, seed)
        source, local_index = expand_run_lengths(counts)
        epoch, index = np.divmod(offsets[source] + local_index, n_blocks[source])
        # A source's trailing partial block stays last, so a partial epoch samples full blocks.
        block = index.copy()
        is_full = index < n_full[source]
        key = splitmix64(
            splitmix64(source.astype(np.uint64) + (seed << 32))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute(index[is_full], n_full[source][is_full], key[is_full])
        epoch_words = np.minimum(sizes[source], targets[source] - epoch * sizes[source])
        length = np.minimum(block_words, epoch_words - index * block_words)
        slot = np.random.default_rng((seed, shard)).permutation(len(source))
        columns = [np.full(len(slot), shard), slot, source, epoch, block, length]
        return pa.record_batch(columns, names)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_shard, batch["id"].to_pylist())

    n_shards = -(-int(quotas.sum()) // n_slots)
    shards = spark.range(
        n_shards, numPartitions=max(1, min(n_shards, get_parallelism(spark)))
    )
    return shards.mapInArrow(
        build_shards, ", ".join(f"{name} bigint" for name in names)
    )
