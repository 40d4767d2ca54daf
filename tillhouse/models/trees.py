"""NumPy decision tree routines that each `forest` task runs on its own rows.

`points` is a matrix with one row per example: its feature bins, followed by `2 * weight + label`.
A tree is an array of `NODE`. A right child directly follows its left sibling, and a leaf is its own left child.
"""

import math

import numpy as np

NODE = np.dtype([("feature", "<i2"), ("cut", "<u2"), ("left", "<i4"), ("share", "<u4")])
BIN_BITS = 11

# Probabilities of label 1 are fixed-point multiples of 1 / WHOLE, so summing votes is order-independent.
WHOLE = 2**31

_WEIGHT_BITS = 24


def make_leaves(ids: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(ids), NODE)
    nodes["cut"], nodes["left"] = 2**BIN_BITS, ids
    return nodes


def find_leaves(nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf that each point reaches."""
    leaf_ids = np.zeros(len(points), np.int64)
    active_rows = np.arange(len(points))
    is_internal = nodes["left"] != np.arange(len(nodes))
    node_ids = leaf_ids.copy()
    while len(active_rows):
        leaf_ids[active_rows] = node_ids = _select_child_nodes(
            nodes, node_ids, points, active_rows
        )
        remaining = np.flatnonzero(is_internal[node_ids])
        active_rows = active_rows[remaining]
        node_ids = node_ids[remaining]
    return leaf_ids


def sample_features(
    rng: np.random.Generator, num_nodes: int, num_features: int
) -> np.ndarray:
    """Sample `ceil(sqrt(num_features))` candidate features for each node."""
    return rng.random((num_nodes, num_features)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(num_features))
    ]


def encode_histogram_entries(
    points: np.ndarray, rows: np.ndarray, node_idx: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Encode one integer per row and candidate feature. From high bits to low: node and slot, bin, label, weight."""
    weight_label = points[:, -1][rows].astype(np.int64)
    row_offsets = rows * points.shape[1]
    bin_shift = _WEIGHT_BITS + 1
    row_bits = (
        node_idx * candidates.shape[1] << BIN_BITS + bin_shift
        | (weight_label & 1) << _WEIGHT_BITS
        | weight_label >> 1
    )
    bins = (
        points.take(row_offsets + features[node_idx]).astype(np.int64)
        for features in candidates.T
    )
    return np.concatenate(
        [
            (bin_ids + (slot << BIN_BITS) << bin_shift) + row_bits
            for slot, bin_ids in enumerate(bins)
        ]
    )


def merged(entries: np.ndarray) -> np.ndarray:
    """Merge one node's histogram entries, summing the weights of those with the same feature, bin and label."""
    weights = np.bincount(
        entries >> _WEIGHT_BITS, entries & 2**_WEIGHT_BITS - 1
    ).astype(np.int64)
    keys = np.flatnonzero(weights)
    return keys << _WEIGHT_BITS | weights[keys]


def find_best_splits(entries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Find the split with the largest decrease in Gini impurity for each node.

    Each result row holds the feature (-1 if no split reduces impurity), its bin threshold, and the total and
    positive-label weights of the left side, then the right.
    """
    entries, num_candidates = np.sort(entries), candidates.shape[1]
    bin_keys = entries >> _WEIGHT_BITS + 1
    weights = entries & 2**_WEIGHT_BITS - 1
    bin_ends = _run_ends(bin_keys)
    bin_keys = bin_keys[bin_ends]
    slots = bin_keys >> BIN_BITS
    slot_ends = _run_ends(slots)
    cumsums = (
        values.cumsum()[bin_ends]
        for values in (weights, weights * (entries >> _WEIGHT_BITS & 1))
    )
    left, left_pos = (
        cumsum - np.append(0, cumsum[slot_ends])[slots] for cumsum in cumsums
    )
    right, right_pos = (side[slot_ends][slots] - side for side in (left, left_pos))
    gains = (left_pos * right - right_pos * left).astype(float) ** 2 / np.maximum(
        left * right, 1
    )
    node_starts = np.append(0, slot_ends[:-1] + 1)[::num_candidates]
    max_indices = np.flatnonzero(
        gains == np.maximum.reduceat(gains, node_starts).repeat(num_candidates)[slots]
    )
    best = max_indices[np.searchsorted(max_indices, node_starts)]
    feature = np.where(gains[best] > 0, candidates.ravel()[slots[best]], -1)
    threshold = (
        (bin_keys[best] + bin_keys.take(best + 1, mode="clip") - 1) // 2 % 2**BIN_BITS
    )
    return np.column_stack(
        [feature, threshold, left[best], left_pos[best], right[best], right_pos[best]]
    )


def apply_splits(
    nodes: np.ndarray, ids: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the `splits` from `find_best_splits` to the leaves `ids`.

    Return the updated tree, and the IDs and weights of the new leaves that are still impure.
    """
    is_split = splits[:, 0] >= 0
    weights, positives = splits[is_split, 2:].reshape(-1, 2).T
    children = len(nodes) + np.arange(len(weights))
    nodes = np.concatenate([nodes, make_leaves(children)])
    nodes["share"][ids] = np.rint(
        (splits[:, 3] + splits[:, 5]) / (splits[:, 2] + splits[:, 4]) * WHOLE
    )
    nodes["share"][children] = np.rint(positives / weights * WHOLE)
    for field, values in zip(
        ("feature", "cut", "left"), (*splits[is_split, :2].T, children[::2])
    ):
        nodes[field][ids[is_split]] = values
    is_impure = (0 < positives) & (positives < weights)
    return nodes, children[is_impure], weights[is_impure]


def gains_by_feature(splits: np.ndarray, num_features: int) -> np.ndarray:
    """Sum the decrease in weighted Gini impurity per feature over `splits`."""
    feature, _, left, left_pos, right, right_pos = splits[splits[:, 0] >= 0].T
    gains = (
        2 * (left_pos / left - right_pos / right) ** 2 * left * right / (left + right)
    )
    return np.bincount(feature, gains, num_features)


def grow_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree level by level up to `max_depth` and return it with its `gains_by_feature`."""
    impure_ids = np.arange(1)
    gains = np.zeros(points.shape[1] - 1)
    nodes = make_leaves(impure_ids)
    rows = np.arange(len(points))
    node_idx = np.zeros(len(points), np.int64)
    for _ in range(max_depth):
        if not len(impure_ids):
            break
        candidates = sample_features(rng, len(impure_ids), len(gains))
        parent_ids = impure_ids[node_idx]
        splits = find_best_splits(
            encode_histogram_entries(points, rows, node_idx, candidates), candidates
        )
        nodes, impure_ids, _ = apply_splits(nodes, impure_ids, splits)
        gains += gains_by_feature(splits, len(gains))
        id_to_idx = np.full(len(nodes), -1)
        id_to_idx[impure_ids] = np.arange(len(impure_ids))
        node_idx = id_to_idx[_select_child_nodes(nodes, parent_ids, points, rows)]
        remaining = np.flatnonzero(node_idx >= 0)
        rows = rows[remaining]
        node_idx = node_idx[remaining]
    return nodes, gains


def _select_child_nodes(
    nodes: np.ndarray, node_ids: np.ndarray, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    parents = nodes.take(node_ids)
    return parents["left"].astype(np.int64) + (
        points.take(rows * points.shape[1] + parents["feature"]) > parents["cut"]
    )


def _run_ends(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(values[1:] != values[:-1], True))
