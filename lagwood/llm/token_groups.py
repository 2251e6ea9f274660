"""Packing of token-group matrix rows, and Jaccard similarity search between two groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lagwood.llm.arrays import expand_run_lengths

_ARRAY_FIELDS = ("ids", "sizes", "copies", "union")
# ``holders`` is a compressed membership bitmap: which members contain each shingle in ``union``.
GROUP = pa.struct(
    {**dict.fromkeys(_ARRAY_FIELDS, pa.list_(pa.int64())), "holders": pa.binary()}
)
_CODEC = "zstd"
_SHINGLE_BATCH_SIZE = 2048


def pack_group(members: pa.StructArray) -> tuple:
    """Pack shingle sets (``doc_id``, ``size``, ``copies``, ``shingles``) into a ``GROUP``."""
    shingles = members.field("shingles")
    member_idx, _ = expand_run_lengths(shingles.value_lengths().to_numpy())
    union, shingle_idx = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    row_bytes = -(-len(members) // 8)
    bitmap = np.zeros(len(union) * row_bytes, np.uint8)
    np.add.at(
        bitmap,
        shingle_idx * row_bytes + member_idx // 8,
        (0x80 >> member_idx % 8).astype(np.uint8),
    )
    metadata = (members.field(name).to_numpy() for name in ("doc_id", "size", "copies"))
    return *metadata, union, pa.compress(bitmap, _CODEC, asbytes=True)


class Group:
    """A deserialised ``GROUP``. A member represents ``copies`` documents of ``size`` shingles."""

    def __init__(self, packed: pa.StructScalar):
        self.ids, self.sizes, self.copies, self.union = (
            packed[name].values.to_numpy() for name in _ARRAY_FIELDS
        )
        self._holders = packed["holders"].as_buffer()

    def holders(self) -> np.ndarray:
        """Decompress the membership bitmap: one row per shingle, one packed bit per member."""
        shape = len(self.union), -(-len(self.ids) // 8)
        bits = pa.decompress(self._holders, shape[0] * shape[1], _CODEC)
        return np.frombuffer(bits, np.uint8).reshape(shape)


def find_edges(queries: Group, group: Group, threshold_pct: int) -> np.ndarray:
    """Prune queries by an upper bound on overlap, then check the rest by exact Jaccard similarity.

    Returns three rows: the ids of the matched sets, the minimum id reachable from each through
    these edges, and the number of documents each matches. Pass one group twice for a self-join.
    """
    _, query_idx, group_idx = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_bitmap = queries.holders()[query_idx]
    max_overlap = sum(
        batch.sum(axis=0) for batch in _unpack_in_batches(query_bitmap, queries)
    )
    candidates = np.flatnonzero(
        100 * max_overlap >= threshold_pct * queries.sizes.clip(group.sizes.min())
    )
    if not len(candidates):
        return np.empty((3, 0), np.int64)

    overlap = np.zeros((len(candidates), len(group.ids)))
    for left, right in zip(
        _unpack_in_batches(query_bitmap, queries),
        _unpack_in_batches(group.holders()[group_idx], group),
    ):
        overlap += left.T[candidates].astype(np.float32) @ right.astype(np.float32)
    size_sums = np.add.outer(queries.sizes[candidates], group.sizes)
    is_similar = 100 * overlap >= threshold_pct * (size_sums - overlap)

    ids = queries.ids[candidates]
    query_min_ids, group_min_ids = _propagate_min_ids(is_similar, ids, group.ids)
    adjacency = is_similar & np.not_equal.outer(ids, group.ids)
    matches = np.stack([ids, query_min_ids, adjacency @ group.copies])
    if queries is not group:
        matches = np.hstack(
            [
                matches,
                [group.ids, group_min_ids, queries.copies[candidates] @ adjacency],
            ]
        )
    return matches[:, matches[2] > 0]


def _unpack_in_batches(bitmap: np.ndarray, group: Group) -> Iterator[np.ndarray]:
    for start in range(0, len(bitmap), _SHINGLE_BATCH_SIZE):
        yield np.unpackbits(
            bitmap[start : start + _SHINGLE_BATCH_SIZE], 1, len(group.ids)
        )


def _propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> list[np.ndarray]:
    """Propagate the minimum id along the edges of a bipartite graph until convergence."""
    ids, ranks = np.unique(np.concatenate([row_ids, col_ids]), return_inverse=True)
    row_labels, col_labels = np.split(
        ranks.astype(np.min_scalar_type(len(ids))), [len(row_ids)]
    )
    while True:
        row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, len(ids)).min(axis=1)
        )
        new_col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], len(ids)).min(axis=0)
        )
        if np.array_equal(new_col_labels, col_labels):
            return [ids[row_labels], ids[col_labels]]
        col_labels = new_col_labels
