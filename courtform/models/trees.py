"""Regression tree representation, traversal and prediction.

A tree is an array of nodes with the root first and each right child directly after its left
sibling. A row goes right if its feature value exceeds the threshold; missing values follow the
node's default direction. Features are compared in single precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("input", np.int32),
        ("threshold", np.float32),
        ("missing_left", np.bool_),
        ("left", np.int32),
        ("value", np.float64),
        ("n_rows", np.float64),
        ("gain", np.float64),
    ],
    align=True,
)


class Split(NamedTuple):
    """A leaf's best split, with the row count and residual sum on each side."""

    input: int
    last_left_bin: int
    missing_left: bool
    gain: float
    left_rows: float
    left_sum: float
    right_rows: float
    right_sum: float


@dataclass(frozen=True)
class DenseSparseMatrix:
    """A ``dense`` matrix followed by any number of indicator columns that are never materialized.

    ``levels`` holds the indices of each row's active indicators; negative indices are ignored.
    Supports matrix-style indexing by row and feature.
    """

    dense: np.ndarray
    levels: np.ndarray

    def __len__(self) -> int:
        return len(self.dense)

    def __getitem__(self, key: tuple) -> np.ndarray:
        (rows, cols), n_dense = key, self.dense.shape[1]
        is_set = (self.levels[rows].T == cols - n_dense).any(axis=0)
        return np.where(
            cols < n_dense, self.dense[rows, np.minimum(cols, n_dense - 1)], is_set
        )


def soft_threshold(values: np.ndarray, penalty: float) -> np.ndarray:
    """Shrink ``values`` towards 0 by ``penalty`` to apply L1 regularization."""
    return np.sign(values) * np.maximum(np.abs(values) - penalty, 0)


def is_leaf(nodes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the leaf nodes. A leaf's left child index points to itself."""
    return nodes["left"] == np.arange(len(nodes))


def descend_one_level(
    nodes: np.ndarray, features: np.ndarray, missing: float, node_ids: np.ndarray
) -> np.ndarray:
    """Advance each row from its node in ``node_ids`` to a child. Rows already at a leaf stay there.

    ``features`` has one column per feature. ``missing`` is the missing-value sentinel, which must
    be greater than all valid values.
    """
    values = features[np.arange(len(features)), nodes["input"][node_ids]]
    force_left = is_leaf(nodes)[node_ids] | (
        nodes["missing_left"][node_ids] & (values == missing)
    )
    return nodes["left"][node_ids] + (
        (values > nodes["threshold"][node_ids]) & ~force_left
    )


def traverse_levels(
    nodes: np.ndarray, features: np.ndarray, missing: float
) -> Iterator[np.ndarray]:
    """Yield each row's node index at every level, from the root until all rows reach a leaf."""
    node_ids = np.zeros(len(features), np.intp)
    leaf_mask = is_leaf(nodes)
    yield node_ids
    while not leaf_mask[node_ids].all():
        node_ids = descend_one_level(nodes, features, missing, node_ids)
        yield node_ids


def find_leaves(nodes: np.ndarray, features: np.ndarray, missing: float) -> np.ndarray:
    """Return the leaf index for each row."""
    *_, leaf_ids = traverse_levels(nodes, features, missing)
    return leaf_ids


def predict_tree(nodes: np.ndarray, features: np.ndarray, missing: float) -> np.ndarray:
    """Return the leaf value for each row."""
    return nodes["value"][find_leaves(nodes, features, missing)]


def predict_tree_binned(
    nodes: np.ndarray, bins: np.ndarray, missing: int
) -> np.ndarray:
    """Like :func:`predict_tree`, for a tree trained on binned features.

    When node indices fit in a byte, each split is one vectorized comparison over a byte column.
    This is many times faster than gathering one value from each row.
    """
    if len(nodes) > np.iinfo(np.uint8).max or isinstance(bins, DenseSparseMatrix):
        return predict_tree(nodes, bins, missing)
    node_ids = np.zeros(len(bins), np.uint8)
    for node_id, (column, last_left_bin, missing_left, left, *_) in enumerate(
        nodes.tolist()
    ):
        if left != node_id:
            goes_right = bins[:, column] > int(last_left_bin)
            if missing_left:
                goes_right &= bins[:, column] != missing
            node_ids += (node_ids == node_id) * (goes_right + np.uint8(left - node_id))
    return nodes["value"].take(node_ids)


def unbin_thresholds(nodes: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Convert bin thresholds to raw feature values and set internal nodes to their rows' mean value."""
    nodes = nodes.copy()
    internal_ids = np.flatnonzero(~is_leaf(nodes))
    binned_ids = internal_ids[nodes["input"][internal_ids] < len(bin_edges)]
    nodes["threshold"][binned_ids] = bin_edges[
        nodes["input"][binned_ids], nodes["threshold"][binned_ids].astype(int)
    ]
    values, counts = nodes["value"], nodes["n_rows"]
    for parent, left in zip(internal_ids[::-1], nodes["left"][internal_ids[::-1]]):
        counts[parent] = counts[left] + counts[left + 1]
        values[parent] = (
            values[left : left + 2] @ counts[left : left + 2] / counts[parent]
        )
    return nodes
