"""Residual histograms over binned features, and histogram-based split finding.

Residuals are quantized to fixed-point integers. Their sums are then exact, so trees do not depend
on how the binned rows are partitioned or on task completion order.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from courtform.models.settings import BoostSettings
from courtform.models.trees import Split, DenseSparseMatrix

# Each row is packed as ONE_ROW plus its quantized residual, so one addition updates both count and
# sum. For up to PACKED_ROWS rows, the total fits in an int64 and the two fields cannot overlap.
MAX_UNITS = 2**30 - 1
ROW_BITS = 46
ONE_ROW = 1 << ROW_BITS
PACKED_ROWS = 1 << 15

# Small enough for a batch's cell indices to stay in the CPU cache.
CACHED_ROWS = 32


@dataclass(frozen=True)
class BinnedChunk:
    """A block of binned rows within a task.

    ``bins`` has one column per feature, ``levels`` holds the indices of each row's active
    indicators, and ``residuals`` has shape ``(n_models, n_rows)``.
    """

    bins: np.ndarray
    levels: np.ndarray
    residuals: np.ndarray
    held_out: np.ndarray
    grid: "Grid"

    def squared_errors(self, model_idx: int) -> np.ndarray:
        """Return a model's sums of squared errors for the training and held-out rows."""
        return np.bincount(self.held_out, self.residuals[model_idx] ** 2, 2)

    @property
    def inputs(self) -> np.ndarray | DenseSparseMatrix:
        """The feature matrix for tree traversal: bins followed by any indicators."""
        return (
            DenseSparseMatrix(self.bins, self.levels)
            if self.grid.n_indicators
            else self.bins
        )

    def histogram(self, model_idx: int, rows: np.ndarray) -> np.ndarray:
        """Compute a model's histogram over ``rows``. Histograms can be added and subtracted."""
        histogram = np.zeros(self.grid.shape)
        for start in range(0, len(rows), PACKED_ROWS):
            batch = rows[start : start + PACKED_ROWS]
            quantized = np.rint(self.residuals[model_idx, batch] / self.grid.unit)
            weights = quantized.clip(-MAX_UNITS, MAX_UNITS).astype(np.int64) + ONE_ROW
            aggregate = (
                self._tally_in_pairs
                if len(batch) > 3 * self.grid.n_bins**2
                else self._tally
            )
            packed = aggregate(batch, weights)
            for previous_bin, current_bin in pairwise(packed):
                current_bin += previous_bin
            packed = np.concatenate(
                [packed.ravel(), self._tally_indicators(batch, weights)]
            )
            counts = (packed + ONE_ROW // 2) >> ROW_BITS
            histogram[0] += counts
            histogram[1] += (packed - (counts << ROW_BITS)) * self.grid.unit
        return histogram

    def _tally(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the row weights by bin and feature."""
        width = self.grid.width
        bins = np.ascontiguousarray(self.bins[rows])
        totals = np.zeros((self.grid.n_bins + 1, width), np.int64)
        feature_indices = np.arange(width, dtype=np.min_scalar_type(totals.size))
        for start in range(0, len(rows), CACHED_ROWS):
            batch = slice(start, start + CACHED_ROWS)
            cell_indices = (
                bins[batch] * feature_indices.dtype.type(width) + feature_indices
            )
            np.add.at(
                totals.ravel(), cell_indices.ravel(), weights[batch].repeat(width)
            )
        return totals

    def _tally_in_pairs(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Like :meth:`_tally`, but halve the additions by marginalizing feature-pair histograms."""
        size = self.grid.n_bins + 1
        joint = np.zeros((len(self._pairs), size, size), np.int64)
        # A root's rows are usually contiguous, in which case slicing avoids a copy.
        row_slice = slice(rows[0], rows[-1] + 1) if (np.diff(rows) == 1).all() else None
        for pair_totals, cell_indices in zip(
            joint.reshape(len(joint), -1), self._pairs
        ):
            np.add.at(
                pair_totals,
                cell_indices[row_slice] if row_slice else cell_indices.take(rows),
                weights,
            )
        return np.concatenate(
            [joint[: self.grid.width // 2].sum(2), joint.sum(1)]
        ).T.copy()

    def _tally_indicators(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the row weights by active indicator."""
        totals = np.zeros(self.grid.n_indicators + 1, np.int64)
        for levels in self.levels.T:
            np.add.at(totals, levels[rows], weights)
        return totals[:-1]

    @cached_property
    def _pairs(self) -> np.ndarray:
        half, remainder = divmod(self.grid.width, 2)
        cell_indices = self.bins[:, : half + remainder] * np.uint16(
            self.grid.n_bins + 1
        )
        cell_indices += self.bins[:, half:]
        return np.ascontiguousarray(cell_indices.T)


@dataclass(frozen=True)
class Grid:
    """Histogram layout: ``width`` features of ``n_bins`` bins, with residual precision ``unit``.

    A histogram holds row counts and residual sums by bin and feature. It is cumulative over the
    bins, with an extra final bin for missing values. These are followed by one count and sum for
    each of the ``n_indicators`` binary features.
    """

    width: int
    n_bins: int
    unit: float
    n_indicators: int = 0

    @classmethod
    def for_labels(
        cls, width: int, n_bins: int, label_range: float, n_indicators: int
    ) -> "Grid":
        """Create the finest grid that can represent residuals up to four times the label range."""
        return cls(
            width,
            n_bins,
            2.0 ** math.frexp(4 * label_range / MAX_UNITS)[1],
            n_indicators,
        )

    @property
    def missing(self) -> int:
        return self.n_bins

    @property
    def shape(self) -> tuple[int, int]:
        return 2, (self.n_bins + 1) * self.width + self.n_indicators

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return a histogram's total row count and residual sum."""
        return histogram[:, self.n_bins * self.width]

    def best_split(self, histogram: np.ndarray, settings: BoostSettings) -> Split:
        """Find the highest-gain split across all feature thresholds and indicators."""
        parent = self.totals(histogram)
        indicator_offset = (self.n_bins + 1) * self.width
        by_bin = histogram[:, :indicator_offset].reshape(2, -1, self.width)
        # float32 is twice as fast, so use it whenever it represents the row counts exactly.
        dtype = np.float32 if parent[0] < 2**24 else np.float64

        def score_leaf(n_rows: np.ndarray, residual_sum: np.ndarray) -> np.ndarray:
            return np.maximum(np.abs(residual_sum) - settings.alpha, 0) ** 2 / (
                n_rows + settings.l2
            )

        def score_splits(left_rows: np.ndarray, left_sum: np.ndarray) -> np.ndarray:
            right_rows = dtype(parent[0]) - left_rows
            scores = score_leaf(left_rows, left_sum) + score_leaf(
                right_rows, dtype(parent[1]) - left_sum
            )
            scores[np.minimum(left_rows, right_rows) < settings.min_leaf_rows] = 0
            return scores

        # Try sending missing values right and, for features that have any, also left.
        non_missing = by_bin[:, :-1]
        missing = by_bin[:, -1] - by_bin[:, -2]
        features_with_missing = np.flatnonzero(missing[0])
        missing_left_stats = (
            non_missing[:, :, features_with_missing]
            + missing[:, None, features_with_missing]
        )
        scores = score_splits(
            *np.concatenate([non_missing, missing_left_stats], axis=2, dtype=dtype)
        )
        last_bin, candidate = divmod(scores.argmax(), scores.shape[1])
        best_score = scores[last_bin, candidate]
        missing_left = candidate >= self.width
        feature_idx = (
            features_with_missing[candidate - self.width] if missing_left else candidate
        )
        left = (
            non_missing[:, last_bin, feature_idx]
            + missing_left * missing[:, feature_idx]
        )

        if self.n_indicators:
            inactive_stats = parent[:, None] - histogram[:, indicator_offset:]
            if (
                scores := score_splits(*inactive_stats.astype(dtype))
            ).max() > best_score:
                best_score = scores.max()
                left = inactive_stats[:, scores.argmax()]
                feature_idx = self.width + scores.argmax()
                last_bin = 0
                missing_left = False

        right = parent - left
        gain = (
            score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)
            if best_score
            else 0
        )
        condition = (int(feature_idx), int(last_bin), bool(missing_left))
        child_stats = map(float, [*left, *right])
        return Split(*condition, float(settings.learning_rate * gain), *child_stats)
