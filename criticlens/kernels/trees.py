"""Isolation trees (Liu, Ting and Zhou, "Isolation Forest", 2008).

Each tree is stored as a complete binary tree in heap order, so a whole batch traverses it in a
fixed number of array operations. Below a real leaf, infinite thresholds route every row left. The
rows at a node are stored as a bitset, so one operation applies a split to 64 rows.
"""

import math
from typing import NamedTuple

import numpy as np

# Maximum rows per batch, which bounds the size of the per-threshold bitsets.
_ROWS = 10_240


class Tree(NamedTuple):
    """The split feature and threshold of each internal node (1-indexed), and leaf path lengths."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray


def expected_path_length(size: int) -> float:
    """Return the mean depth at which random splits isolate one of `size` points."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def grow_tree(sample: np.ndarray, max_depth: int, rng: np.random.Generator) -> Tree:
    """Split a sample at random until its points are isolated or the tree reaches `max_depth`."""
    num_leaves = 2**max_depth
    tree = Tree(
        np.zeros(num_leaves, np.int64),
        np.full(num_leaves, np.inf),
        np.zeros(num_leaves),
    )
    draws = rng.random((num_leaves, 2)).tolist()
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        if depth < max_depth and len(points) > 1:
            low, high = points.min(axis=0), points.max(axis=0)
            candidates = np.flatnonzero(low < high)
            if len(candidates):
                feature_draw, threshold_draw = draws[node]
                feature = tree.features[node] = candidates[
                    int(feature_draw * len(candidates))
                ]
                tree.cuts[node] = low[feature] + threshold_draw * (
                    high[feature] - low[feature]
                )
                is_above = points[:, feature] > tree.cuts[node]
                stack.append((2 * node, depth + 1, points[~is_above]))
                stack.append((2 * node + 1, depth + 1, points[is_above]))
                continue
        leaf = (node << (max_depth - depth)) - num_leaves
        tree.path_lengths[leaf] = depth + expected_path_length(len(points))
    return tree


def path_lengths(trees: Tree, points: np.ndarray) -> np.ndarray:
    """Return each point's isolation path length, summed across trees if they are stacked."""
    features, thresholds, lengths = map(np.atleast_2d, trees)
    totals = np.zeros(len(points))
    for offset in range(0, len(points), _ROWS):
        batch = points[offset : offset + _ROWS]
        batch_totals = totals[offset : offset + _ROWS]
        bitsets, bitset_indices = _rows_above_thresholds(batch, features, thresholds)
        for tree_bitset_indices, tree_lengths in zip(bitset_indices, lengths):
            batch_totals += tree_lengths.take(
                _leaf_indices(bitsets, tree_bitset_indices, len(batch))
            )
    return totals


def _rows_above_thresholds(
    points: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitsets of the rows above each threshold and each node's bitset index (0 is empty)."""
    word_indices, bit_offsets = np.divmod(np.arange(len(points)), 64)
    masks = np.uint64(1) << bit_offsets.astype(np.uint64)
    num_words = word_indices[-1] + 1
    is_split = thresholds < np.inf
    bitsets = np.zeros((1 + is_split.sum(), num_words), "<u8")
    bitset_indices = np.zeros(thresholds.shape, np.intp)
    offset = 1
    for feature in np.unique(features[is_split]):
        nodes = np.flatnonzero(is_split & (features == feature))
        values = points[:, feature]
        # With thresholds in descending order, a row that exceeds one also exceeds all later ones.
        neg_thresholds, ranks = np.unique(-thresholds.take(nodes), return_inverse=True)
        delta_bitsets = np.zeros((len(neg_thresholds) + 1, num_words), np.uint64)
        np.add.at(
            delta_bitsets.ravel(),
            neg_thresholds.searchsorted(-values, "right") * num_words + word_indices,
            masks,
        )
        np.bitwise_or.accumulate(
            delta_bitsets[:-1], out=bitsets[offset : offset + len(neg_thresholds)]
        )
        bitset_indices.put(nodes, offset + ranks)
        offset += len(neg_thresholds)
    return bitsets, bitset_indices


def _leaf_indices(
    bitsets: np.ndarray, bitset_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return each row's leaf index in one tree. The bits of the index encode the branches taken."""
    num_leaves = len(bitset_indices)
    node_rows = np.empty((num_leaves + 1, bitsets.shape[1]), bitsets.dtype)
    node_rows[1] = ~bitsets[0]
    leaves = np.zeros(num_rows, np.min_scalar_type(num_leaves - 1))
    for depth in range(num_leaves.bit_length() - 1):
        start, end = 1 << depth, 2 << depth
        right_rows = bitsets.take(bitset_indices[start:end], axis=0)
        right_rows &= node_rows[start:end]
        branch_bits = np.bitwise_or.reduce(right_rows).astype(bitsets.dtype, copy=False)
        leaves += leaves
        leaves += np.unpackbits(
            branch_bits.view(np.uint8), count=num_rows, bitorder="little"
        )
        if end < num_leaves:
            np.bitwise_xor(
                node_rows[start:end], right_rows, out=node_rows[end : 2 * end : 2]
            )
            node_rows[end + 1 : 2 * end : 2] = right_rows
    return leaves
