"""Test the vectorised tree implementation against a recursive reference implementation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lagwood.models.trees import LEAF, PredictionCache, Trees, grow_trees, left_children


def _fit_reference_tree(codes, weight, label, depth):
    """Fit a tree by exhaustive split search and return each sample's leaf value."""
    mean = np.average(label, weights=weight)
    fitted = np.full(len(label), mean)

    def weighted_sse(mask):
        return (
            weight[mask]
            @ (label[mask] - np.average(label[mask], weights=weight[mask])) ** 2
        )

    split_masks = [
        code <= threshold for code in codes for threshold in np.unique(code)[:-1]
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = _fit_reference_tree(
                codes[:, mask], weight[mask], label[mask], depth - 1
            )
    return fitted


def _nodes_to_trees(nodes, tree_no):
    mask = nodes.tree == tree_no
    feature = nodes.feature[mask]
    left = left_children(nodes.feature[mask])
    children = np.where(feature == LEAF, np.arange(len(feature)), [left, left + 1]).T
    return Trees(
        np.array([0]), feature, nodes.low[mask] + 0.5, children, nodes.value[mask]
    )


def _grow(codes, tree_ids, weight, label, depth):
    sums = np.stack([weight, weight * label, weight * label**2])
    return grow_trees(codes, tree_ids, sums, depth)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.sampled_from([2, 6, 500]),
    st.integers(0, 5),
)
def test_batched_trees_match_exhaustive_search(seed, rows_per_tree, n_codes, depth):
    rng = np.random.default_rng(seed)
    tree_ids = rng.permutation(np.repeat([0, 1, 2], rows_per_tree))
    codes = rng.integers(n_codes, size=(3, len(tree_ids)))
    weight = rng.integers(1, 4, len(tree_ids))
    label = rng.normal(50, 3, len(tree_ids))
    nodes = _grow(codes, tree_ids, weight, label, depth)
    for tree_no in range(3):
        mask = tree_ids == tree_no
        preds = _nodes_to_trees(nodes, tree_no).mean_prediction(
            codes[:, mask].astype(float)
        )
        assert np.allclose(
            preds, _fit_reference_tree(codes[:, mask], weight[mask], label[mask], depth)
        )


def test_nodes_with_constant_labels_are_not_split():
    codes = np.arange(90)[None, :]
    tree_ids = np.repeat([0, 1, 2], 30)
    label = np.concatenate(
        [np.random.default_rng(1).normal(size=30), [0.1] * 30, [0.0] * 30]
    )
    nodes = _grow(codes, tree_ids, np.ones(90), label, depth=4)
    assert list(np.bincount(nodes.tree)[1:]) == [1, 1]


def test_prediction_cache_traverses_trees_once_per_bin_combination(monkeypatch):
    rng = np.random.default_rng(2)
    codes = rng.integers(4, size=(3, 500))
    label = rng.normal(size=500)
    trees = _nodes_to_trees(
        _grow(codes, np.zeros(500, int), np.ones(500), label, depth=6), 0
    )
    x = rng.choice([*np.arange(-1, 5, 0.25), np.nan, np.inf, -np.inf], (3, 9000))
    predict_uncached = Trees.mean_prediction
    scored_row_counts = []

    def predict_and_count(trees, x):
        scored_row_counts.append(x.shape[1])
        return predict_uncached(trees, x)

    monkeypatch.setattr(Trees, "mean_prediction", predict_and_count)
    cache = PredictionCache(trees, 3)
    for batch in np.split(x, [5, 50, 4000], axis=1):
        assert np.array_equal(
            cache.mean_prediction(trees, batch), predict_uncached(trees, batch)
        )
    assert sum(scored_row_counts) <= 4**3
