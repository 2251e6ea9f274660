"""Document fingerprints as Merkle trees over paragraphs and sections.

Each line is a paragraph. A section ends at a blank line or at a boundary chosen by paragraph hash
(content-defined chunking), which keeps sections short and stable under earlier insertions. Leaves
are sentences, so an edit to a long single-line text does not mark all of it as changed. Equal root
hashes imply equal texts. When roots differ, the diff descends only into the differing subtrees.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Domain separation as in RFC 6962: a hash prefix per level prevents collisions across levels.
_SENTENCE = b"\x00"
_PARAGRAPH = b"\x01"
_SECTION = b"\x02"
_ROOT = b"\x03"
_LEVELS = ("sections", "paragraphs", "sentences")
_SENTENCE_PATTERN = re.compile(r"(?=.)[^.!?。]*[.!?。 ]*")
_MEAN_SECTION_LENGTH = 4

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_LEAVES_TYPE = pa.list_(pa.struct({"hash": pa.binary(), **_SPAN_FIELDS}))
_PARAGRAPHS_TYPE = pa.list_(pa.struct({"hash": pa.binary(), "sentences": _LEAVES_TYPE}))
_SECTIONS_TYPE = pa.list_(
    pa.struct({"hash": pa.binary(), "paragraphs": _PARAGRAPHS_TYPE})
)
_TREE_TYPE = pa.struct({"root": pa.string(), "sections": _SECTIONS_TYPE})
_DIFF_TYPE = pa.struct(
    {
        "old_root": pa.string(),
        "new_root": pa.string(),
        "likeness": pa.float64(),
        "removed": pa.list_(pa.struct(_SPAN_FIELDS)),
        "added": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)


def merkle_tree(text: Column | str) -> Column:
    """Return a Merkle tree (hex ``root`` and ``sections``) that can be stored instead of the text.

    Null is treated as empty text, which has one empty paragraph. Long texts are not truncated.
    The result depends only on the text, not on other columns or rows.
    """

    @F.arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(_iter_trees(texts), _TREE_TYPE, size=len(texts))

    return build_trees(text)


def diff_versions(old: Column | str, new: Column | str) -> Column:
    """Diff two versions, each a text or a stored :func:`merkle_tree`, treating null as empty text.

    ``removed`` and ``added`` are the code point ranges of sentences found only in the old and only
    in the new text. Duplicate sentences are matched one to one, in order of occurrence.
    ``likeness`` is the fraction of both texts' characters that belong to matched sentences.
    Reordering sentences only makes ``new_root`` differ from ``old_root``.
    """

    @F.arrow_udf(from_arrow_type(_DIFF_TYPE))
    def compute_diffs(old_versions: pa.Array, new_versions: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, _iter_trees(old_versions), _iter_trees(new_versions)),
            _DIFF_TYPE,
            size=len(old_versions),
        )

    return compute_diffs(old, new)


def _iter_trees(versions: pa.Array) -> Iterator[dict]:
    for scalar in versions:
        version = scalar.as_py()
        yield version if isinstance(version, dict) else _build_tree(version or "")


def _build_tree(text: str) -> dict:
    groups, start = [[]], 0
    for paragraph in text.split("\n"):
        sentences = list(_build_leaves(paragraph, start))
        digest = _hash_children(_PARAGRAPH, sentences)
        groups[-1].append({"hash": digest, "sentences": sentences})
        if digest[0] % _MEAN_SECTION_LENGTH == 0 or not paragraph.strip():
            groups.append([])
        start += len(paragraph) + 1
    sections = [
        {"hash": _hash_children(_SECTION, group), "paragraphs": group}
        for group in groups
        if group
    ]
    return {"root": _hash_children(_ROOT, sections).hex(), "sections": sections}


def _build_leaves(paragraph: str, start: int) -> Iterator[dict]:
    for sentence in _SENTENCE_PATTERN.findall(paragraph) or [""]:
        end = start + len(sentence)
        yield {
            "hash": sha256(_SENTENCE + sentence.encode()).digest(),
            "start": start,
            "end": end,
        }
        start = end


def _hash_children(level: bytes, children: list[dict]) -> bytes:
    return sha256(level + b"".join([child["hash"] for child in children])).digest()


def _diff_trees(old: dict, new: dict) -> tuple:
    if old["root"] == new["root"]:
        return old["root"], new["root"], 1.0, [], []
    removed, added = [old], [new]
    for level in _LEVELS:
        old_nodes = _flatten_children(removed, level)
        new_nodes = _flatten_children(added, level)
        removed = _find_unmatched_nodes(old_nodes, new_nodes)
        added = _find_unmatched_nodes(new_nodes, old_nodes)
    total_chars = _total_length(reduce(_flatten_children, _LEVELS, [old, new]))
    similarity = (
        1 - _total_length(removed + added) / total_chars if total_chars else 0.0
    )
    return (
        old["root"],
        new["root"],
        similarity,
        _merge_ranges(removed),
        _merge_ranges(added),
    )


def _flatten_children(nodes: list[dict], level: str) -> list[dict]:
    return [child for node in nodes for child in node[level]]


def _total_length(sentences: list[dict]) -> int:
    return sum(sentence["end"] - sentence["start"] for sentence in sentences)


def _find_unmatched_nodes(nodes: list[dict], other_nodes: list[dict]) -> list[dict]:
    remaining_counts = Counter(other["hash"] for other in other_nodes)
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node["hash"]):
            remaining_counts[node["hash"]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_ranges(sentences: list[dict]) -> list[tuple[int, int]]:
    """Merge the ranges of sentences separated by at most a line break."""
    ranges = []
    for sentence in sentences:
        is_adjacent = ranges and sentence["start"] - ranges[-1][1] <= 1
        ranges.append(
            (ranges.pop()[0] if is_adjacent else sentence["start"], sentence["end"])
        )
    return ranges
