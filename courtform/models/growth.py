"""Grow a tree from node histograms, whether computed locally or across the cluster.

During growth, node IDs use binary heap numbering: the root is 1, and the children of ``n`` are
``2n`` and ``2n + 1``. Subtrees can therefore be grown independently and merged in any order.
"""

import numpy as np

from courtform.models.histograms import BinnedChunk, Grid
from courtform.models.settings import BoostSettings
from courtform.models.trees import NODE_DTYPE, Split, soft_threshold

ROOT = 1


class GrowingTree:
    """A partial tree: the ``splits`` chosen so far and the nodes awaiting histograms (``wanted``).

    Only the smaller sibling's histogram is computed; the other is derived by subtracting it from
    the parent's. Siblings with at most ``subtree_rows`` rows each are recorded with their row
    counts in ``subtrees`` and deferred to :func:`grow_subtree`.
    """

    def __init__(
        self, settings: BoostSettings, grid: Grid, subtree_rows: float, root: int = ROOT
    ):
        self.settings = settings
        self.grid = grid
        self.subtree_rows = subtree_rows
        self.splits: dict[int, Split] = {}
        self.subtrees: dict[int, float] = {}
        self._parents: dict[int, np.ndarray | None] = {root: None}

    @property
    def wanted(self) -> list[int]:
        return list(self._parents)

    def take(self, node: int, histogram: np.ndarray) -> None:
        """Use a pending node's histogram to split it and its sibling where the gain is positive."""
        parent_histogram = self._parents.pop(node)
        self._split(node, histogram)
        if parent_histogram is not None:
            self._split(node ^ 1, parent_histogram - histogram)

    def nodes(self) -> np.ndarray:
        """Return the completed tree in level order, with bin indices as thresholds.

        The value of a leaf with ``n`` rows and residual sum ``G`` is the learning rate times
        ``soft_threshold(G, alpha) / (n + l2)`` (Chen and Guestrin, 2016).
        """
        settings = self.settings
        node_stats = {ROOT: (0, 0)}
        for node, split in sorted(self.splits.items()):
            node_stats[2 * node] = split.left_rows, split.left_sum
            node_stats[2 * node + 1] = split.right_rows, split.right_sum
        sizes, sums = np.array(list(node_stats.values())).T
        optimal_weights = soft_threshold(sums, settings.alpha) / (sizes + settings.l2)

        nodes = np.zeros(len(node_stats), NODE_DTYPE)
        positions = {node: i for i, node in enumerate(node_stats)}
        nodes["left"], nodes["n_rows"] = np.arange(len(nodes)), sizes
        nodes["value"] = settings.learning_rate * optimal_weights
        for node, split in self.splits.items():
            condition = split.input, split.last_left_bin, split.missing_left
            nodes[positions[node]] = (*condition, positions[2 * node], 0, 0, split.gain)
        return nodes

    def _split(self, node: int, histogram: np.ndarray) -> None:
        min_split_rows = 2 * self.settings.min_leaf_rows
        if self.grid.totals(histogram)[0] < min_split_rows:
            return
        if (split := self.grid.best_split(histogram, self.settings)).gain <= 0:
            return
        self.splits[node] = split
        sizes = {2 * node: split.left_rows, 2 * node + 1: split.right_rows}
        if (
            node.bit_length() == self.settings.max_depth
            or max(sizes.values()) < min_split_rows
        ):
            return
        if max(sizes.values()) <= self.subtree_rows:
            self.subtrees |= {
                child: size for child, size in sizes.items() if size >= min_split_rows
            }
        else:
            self._parents[min(sizes, key=sizes.get)] = histogram


class NodeRowIndex(dict):
    """Lazy mapping from node ID to the indices of the chunk's training rows in that node."""

    def __init__(self, chunk: BinnedChunk, splits: dict[int, Split], root: int = ROOT):
        super().__init__({root: np.flatnonzero(~chunk.held_out)})
        self.chunk, self.splits = chunk, splits

    def __missing__(self, node: int) -> np.ndarray:
        parent_rows = self[node // 2]
        split = self.splits[node // 2]
        values = self.chunk.inputs[parent_rows, split.input]
        is_missing = values == self.chunk.grid.missing
        goes_left = np.where(
            is_missing, split.missing_left, values <= split.last_left_bin
        )
        self[node & ~1], self[node | 1] = (
            parent_rows[goes_left],
            parent_rows[~goes_left],
        )
        return self[node]


def grow_subtree(
    chunk: BinnedChunk, root: int, settings: BoostSettings
) -> dict[int, Split]:
    """Return a subtree's splits, given a chunk with only its rows and one model's residuals."""
    tree = GrowingTree(settings, chunk.grid, 0, root)
    row_index = NodeRowIndex(chunk, tree.splits, root)
    while pending := tree.wanted:
        tree.take(pending[-1], chunk.histogram(0, row_index[pending[-1]]))
    return tree.splits
