"""Gradient-boosted decision stumps over a few integer features, with exact split finding.

Rows with identical features always get the same prediction, so Spark first aggregates the examples
into one cell per feature combination, with its row count and label sum. All splits are then
computed from the cells.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.models.trees import soft_threshold
from courtform.session import checkpoint

# Up to this many cells are collected to the driver once. Above it, each stump runs one aggregation.
MAX_COLLECTED_CELLS = 200_000

# Row limit for that aggregation (one row per feature and value). Features must be low-cardinality.
MAX_THRESHOLDS = 1_000_000

# Relative tolerance within which split gains count as tied.
TIE_TOLERANCE = 1e-12


class Stump(NamedTuple):
    """A stump that adds ``left_value`` if ``feature <= threshold`` and ``right_value`` otherwise."""

    feature: str
    threshold: int
    left_value: float
    right_value: float
    train_rmse: float

    def as_sql(self) -> str:
        """Return a SQL expression for the stump's contribution to a row's prediction."""
        return f"if({self.feature} <= {self.threshold}, {self.left_value}D, {self.right_value}D)"


# Maps the stumps fitted so far to each feature's sorted values, row counts and residual sums.
ResidualStatsFn = Callable[[list[Stump]], dict[str, Sequence[np.ndarray]]]


def fit_stumps(
    examples: DataFrame,
    inputs: Sequence[str],
    n_stumps: int,
    learning_rate: float,
    alpha: float,
) -> list[Stump]:
    """Fit boosted stumps, starting from the mean ``label``.

    Ties are broken by feature order, then by the lowest threshold.
    """
    cells = checkpoint(
        examples.groupBy(*inputs).agg(
            F.count("*").alias("n"),
            F.sum(F.col("label").cast("double")).alias("total"),
            F.sum(F.pow("label", 2)).alias("squares"),
        )
    )
    global_stats = cells.agg(F.count("*"), F.sum("n"), F.sum("total"), F.sum("squares"))
    n_cells, n_rows, label_sum, sum_squares = global_stats.first()
    if n_cells < 2:
        return []

    make_residual_fn = (
        _make_local_residual_fn
        if n_cells <= MAX_COLLECTED_CELLS
        else _make_distributed_residual_fn
    )
    residual_fn = make_residual_fn(cells, inputs, label_sum / n_rows)
    squared_error = sum_squares - label_sum * label_sum / n_rows
    stumps = []
    for _ in range(n_stumps):
        feature, threshold, counts, residual_sums = _find_best_split(
            residual_fn(stumps)
        )
        leaf_values = (
            learning_rate * soft_threshold(residual_sums, alpha) / (counts + 1)
        )
        squared_error += leaf_values @ (counts * leaf_values - 2 * residual_sums)
        rmse = math.sqrt(max(squared_error, 0) / n_rows)
        stumps.append(Stump(feature, threshold, *leaf_values.tolist(), rmse))
    return stumps


def _find_best_split(stats_by_feature: dict) -> tuple[str, int, np.ndarray, np.ndarray]:
    """Return the highest-gain feature and threshold, with each leaf's row count and residual sum."""
    candidates = []
    for name, (values, *value_stats) in stats_by_feature.items():
        cumulative = np.cumsum(value_stats, axis=1)
        counts, sums = np.stack(
            [cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]], axis=-1
        )
        candidates.append((name, values, counts, sums, (sums**2 / counts).sum(axis=1)))
    gain_cutoff = max(gains.max(initial=0) for *_, gains in candidates) * (
        1 - TIE_TOLERANCE
    )
    return next(
        (name, int(values[index]), counts[index], sums[index])
        for name, values, counts, sums, gains in candidates
        for index in np.flatnonzero(gains >= gain_cutoff)
    )


def _make_local_residual_fn(
    cells: DataFrame, inputs: Sequence[str], base: float
) -> ResidualStatsFn:
    table = cells.toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    factorized = {
        name: np.unique(columns[name], return_inverse=True) for name in inputs
    }

    def compute_residual_stats(stumps: list[Stump]) -> dict:
        predictions = base + sum(
            np.where(columns[name] <= threshold, left, right)
            for name, threshold, left, right, _ in stumps
        )
        residual_sums = columns["total"] - columns["n"] * predictions
        return {
            name: (
                values,
                np.bincount(codes, columns["n"]),
                np.bincount(codes, residual_sums),
            )
            for name, (values, codes) in factorized.items()
        }

    return compute_residual_stats


def _make_distributed_residual_fn(
    cells: DataFrame, inputs: Sequence[str], base: float
) -> ResidualStatsFn:
    def compute_residual_stats(stumps: list[Stump]) -> dict:
        stumps_sql = ", ".join(["0D", *(stump.as_sql() for stump in stumps)])
        prediction_sql = f"aggregate(array({stumps_sql}), {base!r}D, (a, b) -> a + b)"
        value_stats = (
            cells.withColumn("remaining", F.expr(f"total - n * {prediction_sql}"))
            .unpivot(["n", "remaining"], list(inputs), "input", "value")
            .groupBy("input", "value")
            .agg(F.sum("n"), F.sum("remaining"))
        )
        rows = sorted(value_stats.take(MAX_THRESHOLDS + 1))
        if len(rows) > MAX_THRESHOLDS:
            raise ValueError(
                f"the inputs take over {MAX_THRESHOLDS} values; use binned trees"
            )
        return {
            name: np.array([row[1:] for row in rows if row.input == name]).T
            for name in inputs
        }

    return compute_residual_stats
