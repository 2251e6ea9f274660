"""Benchmark decontamination with a broadcast hash set of normalised test n-grams.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A benchmark
n-gram is ``n`` consecutive words of a benchmark item, or the whole item if it is shorter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lagwood.llm.arrays import batch_by_size, iter_text_batches
from lagwood.llm.frames import pack_row, unpack_row, with_text
from lagwood.llm.words import TokenizedTexts, build_normalization_table
from lagwood.workspace import materialize

_NORMALIZATION_TABLE = build_normalization_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    n: int = 13,
    min_percent: int = 5,
    broadcast_chars: int = 1 << 24,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts how many of its ``n_words`` are covered by a benchmark n-gram. ``spans`` holds
    the matched ranges as zero-based, end-exclusive word and code point offsets. ``item_ids`` lists
    the matched items as sorted strings. A document is ``contaminated`` if it has a match and at
    least ``min_percent`` of its words are covered. Hash matches are verified against the words.

    The corpus is never shuffled. At most ``broadcast_chars`` of benchmark text, or one item, are
    indexed and broadcast at a time; a larger benchmark needs more scans but gives the same result.

    Null or empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Long texts are not truncated. Rows are evaluated independently, regardless of id. Duplicate item
    ids are listed once, and an item with a null id still produces matches but is not listed.
    """
    rows = _scan_corpus(docs, benchmark, n, broadcast_chars)
    finding_columns = {name: F.col("found")[name] for name in _FINDINGS_TYPE.names}
    return unpack_row(
        rows, **finding_columns, contaminated=_is_contaminated(min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    n: int = 13,
    min_percent: int = 5,
    broadcast_chars: int = 1 << 24,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, leaving the rest unchanged."""
    rows = _scan_corpus(docs, benchmark, n, broadcast_chars)
    return unpack_row(rows.where(~_is_contaminated(min_percent)))


def remove_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Remove the ``spans`` found by :func:`find_contamination` from each text, keeping all rows."""
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("text")))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
    )
    has_no_spans = F.size("spans") == 0
    return with_text(
        findings,
        F.when(has_no_spans, F.col("text")).otherwise(F.array_join(clean_segments, "")),
    )


def _is_contaminated(min_percent: int) -> Column:
    n_hit = F.col("found.n_hit")
    return (n_hit > 0) & (100 * n_hit >= min_percent * F.col("found.n_words"))


def _scan_corpus(
    docs: DataFrame, benchmark: DataFrame, n: int, broadcast_chars: int
) -> DataFrame:
    """Scan the corpus once per benchmark batch, accumulating matches in the ``found`` column."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), "text"
    )
    batches = batch_by_size(
        items.toLocalIterator(), lambda item: len(item.text), broadcast_chars
    )
    rows = pack_row(docs, found=F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE)))

    def scan(rows: DataFrame, batch: list) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(_build_ngram_index(batch, n))
        return rows.withColumn("found", _make_scan_udf(index)("row.text", "found"))

    rows = scan(rows, next(batches, []))
    for batch in batches:
        rows = scan(materialize(rows), batch)
    return rows


def _build_ngram_index(items: list, n: int) -> SimpleNamespace:
    """Build an index of sorted n-gram hashes, each with its benchmark item and byte offsets."""
    words = TokenizedTexts([item.text.encode() for item in items], _NORMALIZATION_TABLE)
    item_indices, first_word, end_word, hashes = words.windows(n)
    order = np.argsort(hashes)
    # A bitmap of hash prefixes rejects most probes without a binary search.
    prefix_bits = max(18, (4 * len(hashes)).bit_length())
    prefix_bitmap = np.zeros(1 << prefix_bits, bool)
    prefix_bitmap[hashes >> (64 - prefix_bits)] = True
    return SimpleNamespace(
        hashes=hashes[order],
        occupied=prefix_bitmap,
        shift=64 - prefix_bits,
        lengths=set(np.unique(end_word - first_word).tolist()),
        text=words.folded,
        starts=words.starts[first_word[order]].astype(np.uint32),
        ends=words.ends[end_word[order] - 1].astype(np.uint32),
        items=item_indices[order].astype(np.uint32),
        item_ids=[item.item_id for item in items],
    )


def _make_scan_udf(index: Broadcast):
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, previous_findings: pa.Array) -> pa.Array:
        findings = []
        for row_slice, batch in iter_text_batches(texts):
            words = TokenizedTexts(batch, _NORMALIZATION_TABLE)
            ranges, item_ids = _find_verified_matches(words, index.value)
            for row, previous in enumerate(previous_findings[row_slice].to_pylist()):
                if previous:
                    ranges[row] += [
                        (s["first_word"], s["end_word"]) for s in previous["spans"]
                    ]
                    item_ids[row].update(previous["item_ids"])
                spans = list(_to_char_spans(words, row, _merged(ranges[row])))
                n_hit = sum(
                    end_word - first_word for first_word, end_word, _, _ in spans
                )
                findings.append(
                    (words.counts[row], n_hit, sorted(item_ids[row] - {None}), spans)
                )
        return pa.array(findings, _FINDINGS_TYPE)

    # Prevent the optimiser from evaluating the UDF twice, in both the filter and the projection.
    return scan.asNondeterministic()


def _find_candidate_matches(
    words: TokenizedTexts, index: SimpleNamespace
) -> Iterator[list[int]]:
    """Yield the row, word range and index entry range of each n-gram whose hash is in the index."""
    for length, ngram_hashes in words.gram_hashes(max(index.lengths, default=0)):
        if length in index.lengths:
            first_word = np.flatnonzero(
                index.occupied[(ngram_hashes >> index.shift).view(np.int64)]
            )
            low = np.searchsorted(index.hashes, ngram_hashes[first_word], "left")
            high = np.searchsorted(index.hashes, ngram_hashes[first_word], "right")
            row = np.searchsorted(words.bounds, first_word, "right") - 1
            is_candidate = (low < high) & (first_word + length <= words.bounds[row + 1])
            yield from np.column_stack(
                [row, first_word, first_word + length, low, high]
            )[is_candidate].tolist()


def _find_verified_matches(
    words: TokenizedTexts, index: SimpleNamespace
) -> tuple[dict, dict]:
    """Return the matched word ranges and item ids for each text, excluding hash collisions."""
    ranges = defaultdict(list)
    item_ids = defaultdict(set)
    item_ids_by_ngram = {}
    for row, first_word, end_word, low, high in _find_candidate_matches(words, index):
        ngram = words.folded[words.starts[first_word] : words.ends[end_word - 1]]
        if ngram not in item_ids_by_ngram:
            item_ids_by_ngram[ngram] = {
                index.item_ids[index.items[entry]]
                for entry in range(low, high)
                if index.text[index.starts[entry] : index.ends[entry]].split()
                == ngram.split()
            }
        if item_ids_by_ngram[ngram]:
            ranges[row].append(
                (first_word - words.bounds[row], end_word - words.bounds[row])
            )
            item_ids[row] |= item_ids_by_ngram[ngram]
    return ranges, item_ids


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _to_char_spans(
    words: TokenizedTexts, row: int, ranges: list[list[int]]
) -> Iterator[tuple[int, ...]]:
    """Yield each word range of a text with its code point offsets. Ranges must be sorted."""
    byte_offset, char_offset = words.offsets[row], 0
    for first_word, end_word in ranges:
        byte_start = words.starts[words.bounds[row] + first_word]
        byte_end = words.ends[words.bounds[row] + end_word - 1]
        char_start = char_offset + len(words.folded[byte_offset:byte_start].decode())
        byte_offset = byte_end
        char_offset = char_start + len(words.folded[byte_start:byte_end].decode())
        yield first_word, end_word, char_start, char_offset
