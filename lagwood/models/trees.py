"""The two NumPy steps that run inside tasks: splitting summarised points, and walking trees."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

LEAF = -1

# Gains this close count as equal, so that the order of summation cannot decide a split.
_TIE_TOLERANCE = 1e-7
# A node whose variance is below this share of its mean square holds one label only.
_PURITY_TOLERANCE = 1e-12
# How many (tree, row) pairs are walked at once, so that the work stays in the CPU's cache.
_TRAVERSAL_BATCH_SIZE = 16_384
# A task remembers predictions in a table of up to 8 MB.
_MAX_CACHED_CELLS = 1 << 20


class Nodes(NamedTuple):
    """Grown trees, one after the other and each level by level.

    In that order the children of a tree's k-th split are its nodes 2k + 1 and 2k + 2. A split
    sends codes up to ``low`` to the left, and ``high`` is the least code that it saw go right.
    """

    tree: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    variance: np.ndarray


class Trees(NamedTuple):
    """Trees ready to be walked. ``children`` holds node indices; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def leaf_values(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For inputs of shape (features, rows), yield (trees, rows) a few trees at a time."""
        raise_malloc_threshold()
        n_rows = x.shape[1]
        inputs = x.ravel()
        row = np.arange(n_rows)
        right_then_left = self.children[:, ::-1].ravel()
        input_offset = np.maximum(self.feature, 0).astype(np.intp) * n_rows
        step = max(1, _TRAVERSAL_BATCH_SIZE // max(n_rows, 1))
        for first in range(0, len(self.roots), step):
            node = np.repeat(self.roots[first : first + step, None], n_rows, axis=1)
            while True:
                goes_left = inputs.take(
                    input_offset.take(node) + row
                ) <= self.threshold.take(node)
                previous = node
                node = right_then_left.take(2 * node + goes_left)
                if np.array_equal(previous, node):
                    break
            yield self.value.take(node)

    def mean_prediction(self, x: np.ndarray) -> np.ndarray:
        """Return each row's mean of its leaves.

        They are added in tree order, so the result does not depend on the size of the batch.
        """
        total = np.zeros(x.shape[1])
        for values in self.leaf_values(x):
            for of_one_tree in values:
                total += of_one_tree
        return total / len(self.roots)


class PredictionCache:
    """Rows between the same thresholds reach the same leaves, so one walk serves them all.

    Where the thresholds make too many such cells, every row is walked. The results are equal.
    """

    def __init__(self, trees: Trees, n_features: int) -> None:
        cuts = [
            np.unique(trees.threshold[trees.feature == k]) for k in range(n_features)
        ]
        self._shape = [len(own) + 1 for own in cuts]
        self._cuts = cuts if math.prod(self._shape) <= _MAX_CACHED_CELLS else None
        self._known = None

    def mean_prediction(self, trees: Trees, x: np.ndarray) -> np.ndarray:
        """Return :meth:`Trees.mean_prediction` of the trees that this memory was made for."""
        if self._cuts is None:
            return trees.mean_prediction(x)
        if self._known is None:
            self._known = np.full(math.prod(self._shape), np.nan)
        cell = np.ravel_multi_index(
            list(map(np.searchsorted, self._cuts, x)), self._shape
        )
        unknown = np.flatnonzero(np.isnan(self._known.take(cell)))
        new, first = np.unique(cell.take(unknown), return_index=True)
        self._known[new] = trees.mean_prediction(x.take(unknown.take(first), 1))
        return self._known.take(cell)


def raise_malloc_threshold() -> None:
    """Spare a task the page faults of its many short-lived arrays.

    Once glibc has seen a large array freed, it stops handing smaller ones back to the system.
    """
    np.empty(30 << 20, np.uint8)


def left_children(feature: np.ndarray) -> np.ndarray:
    """Return the left child of each split of one tree whose nodes come level by level."""
    return 2 * np.cumsum(feature != LEAF) - 1


def grow_trees(
    codes: np.ndarray,
    tree: np.ndarray,
    sums: np.ndarray,
    max_depth: int,
    first_tree: int = 0,
) -> Nodes:
    """Grow least-squares trees, all nodes of a level at once.

    Each point has ordered integer ``codes`` (features, points), belongs to one ``tree`` counted
    from 0, and has ``sums`` (3, points): its row count, label sum and sum of squared labels.
    Features that split equally well take turns by level and by tree number, counted from
    ``first_tree``, so a tree comes out the same alone and in any batch.
    """
    raise_malloc_threshold()
    node, node_tree = tree, np.arange(tree.max() + 1)
    levels = []
    while len(node_tree):
        weight, total, squares = (np.bincount(node, column) for column in sums)
        mean = total / weight
        scatter = np.maximum(squares - total * mean, 0)
        feature, low, high = (np.full(len(weight), LEAF) for _ in range(3))
        if len(levels) < max_depth:
            centred = sums[1] - sums[0] * mean[node]
            cuts = (
                find_best_feature_splits(node, code, sums[0], centred, weight)
                for code in codes
            )
            turn = first_tree + node_tree + len(levels)
            feature, low, high = choose_splits(cuts, scatter, squares, turn)
        levels.append((node_tree, feature, low, high, mean, weight, scatter / weight))

        is_split = feature != LEAF
        moving = np.flatnonzero(is_split[node])
        if len(moving) < len(node):
            node, codes, sums = (
                node[moving],
                codes.take(moving, 1),
                sums.take(moving, 1),
            )
        goes_right = (
            codes.take((feature * len(node))[node] + np.arange(len(node))) > low[node]
        )
        node = (left_children(feature) - 1)[node] + goes_right
        node_tree = np.repeat(node_tree[is_split], 2)

    nodes = Nodes(*map(np.concatenate, zip(*levels)))
    by_tree = np.argsort(nodes.tree, kind="stable")
    return Nodes(*(column[by_tree] for column in nodes))


def choose_splits(
    cuts: Iterable[tuple],
    scatter: np.ndarray,
    squares: np.ndarray,
    turn: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's ``feature``, ``low`` and ``high`` from all features' :func:`best_cuts`.

    ``turn`` decides between features that split equally well.
    """
    feature, low, high = (np.full(len(scatter), LEAF) for _ in range(3))
    least = np.where(
        scatter > _PURITY_TOLERANCE * squares, _PURITY_TOLERANCE * scatter, np.inf
    )
    gain, below, above = map(np.stack, zip(*cuts))
    best = gain.max(axis=0)
    split = np.flatnonzero(best > least)
    features = np.arange(len(gain))
    places = ((features[:, None] + features) % len(gain)).take(
        np.ravel(turn % len(gain)), 1
    )
    first = np.where(gain >= best * (1 - _TIE_TOLERANCE), places, len(gain)).min(axis=0)
    feature[split] = chosen = (first - turn).take(split) % len(gain)
    spot = chosen * len(best) + split
    low[split], high[split] = below.take(spot), above.take(spot)
    return feature, low, high


def find_best_feature_splits(
    node: np.ndarray,
    code: np.ndarray,
    weight: np.ndarray,
    centred: np.ndarray,
    node_weight: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's greatest fall in squared error on one feature, and the codes around it."""
    bits = int(code.max()).bit_length()
    slots, weight, centred = _order_by_slot((node << bits) + code, weight, centred)

    # Centred labels sum to zero in every node, so one running sum serves all nodes.
    owner = slots >> bits
    left_sum = np.cumsum(centred)
    right = np.cumsum(node_weight).take(owner) - np.cumsum(weight)
    balance = right * (node_weight.take(owner) - right)
    can_cut = right > 0
    can_cut[:-1] &= slots[:-1] < slots[1:]
    score = left_sum * left_sum / np.maximum(balance, 1) * can_cut

    best = np.zeros(len(node_weight))
    np.maximum.at(best, owner, score)
    tied = np.flatnonzero(score >= (best * (1 - _TIE_TOLERANCE)).take(owner))
    cut = np.full(len(best), len(slots))
    np.minimum.at(cut, owner.take(tied), tied)
    mask = (1 << bits) - 1
    return (
        best * node_weight,
        slots.take(cut) & mask,
        slots.take(cut + 1, mode="clip") & mask,
    )


def _order_by_slot(
    slot: np.ndarray, weight: np.ndarray, centred: np.ndarray
) -> list[np.ndarray]:
    """Order the points by slot: by adding them up if slots are few, and otherwise by sorting."""
    if slot.max() < 4 * len(slot):
        slot_weight = np.bincount(slot, weight)
        used = np.flatnonzero(slot_weight > 0)
        return [used, slot_weight.take(used), np.bincount(slot, centred).take(used)]
    # Sorting values that carry their own index is several times faster than ``argsort``.
    bits = len(slot).bit_length()
    tagged = np.sort((slot << bits) + np.arange(len(slot)))
    order = tagged & (1 << bits) - 1
    return [tagged >> bits, weight.take(order), centred.take(order)]
