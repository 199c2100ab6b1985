"""Brute-force reference implementations for the boosting tests."""

import numpy as np
import pytest


def reference_tree(
    inputs: np.ndarray, residuals: np.ndarray, depth: int, alpha: float
) -> np.ndarray:
    """Fit one tree by exhaustive split search and return its prediction for each row."""

    def soft_threshold_sum(mask) -> float:
        return np.sign(residuals[mask].sum()) * max(
            abs(residuals[mask].sum()) - alpha, 0
        )

    def score(mask) -> float:
        return soft_threshold_sum(mask) ** 2 / (mask.sum() + 1)

    all_rows = np.ones(len(residuals), bool)
    splits = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in inputs.T
        for threshold in np.unique(column)
        for missing_left in (False, True)
    ]
    splits = [left for left in splits if 20 <= left.sum() <= len(left) - 20] or [
        all_rows
    ]
    left = max(splits, key=lambda left: score(left) + score(~left))
    predictions = np.full(
        len(residuals), soft_threshold_sum(all_rows) / (len(residuals) + 1)
    )
    if depth and score(left) + score(~left) > score(all_rows):
        for child_mask in (left, ~left):
            predictions[child_mask] = reference_tree(
                inputs[child_mask], residuals[child_mask], depth - 1, alpha
            )
    return predictions


def reference_stumps(
    inputs: dict, labels: np.ndarray, n_stumps: int, rate: float, alpha: float
) -> list:
    """Return (feature, threshold, left value, right value, RMSE) per round, as `pytest.approx`."""
    residuals, stumps = labels - labels.mean(), []
    splits = [
        (name, threshold, x <= threshold)
        for name, x in inputs.items()
        for threshold in np.unique(x)[:-1]
    ]
    for _ in range(n_stumps):
        errors = [
            sum(residuals[mask].var() * mask.sum() for mask in (left, ~left))
            for *_, left in splits
        ]
        name, threshold, left = splits[np.argmin(np.round(errors, 7))]
        residual_sums = np.array([residuals[left].sum(), residuals[~left].sum()])
        leaf_sizes = np.array([left.sum(), (~left).sum()])
        leaf_values = (
            rate
            * np.sign(residual_sums)
            * np.maximum(abs(residual_sums) - alpha, 0)
            / (leaf_sizes + 1)
        )
        residuals = residuals - np.where(left, *leaf_values)
        stumps.append(
            pytest.approx((name, threshold, *leaf_values, np.mean(residuals**2) ** 0.5))
        )
    return stumps
