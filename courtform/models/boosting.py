"""Squared-error gradient boosting with leaf regularization and early stopping.

MLlib's boosting lacks leaf regularization and early-stopping patience, and rejects missing values.
Here each tree is fitted to the current residuals without row or feature subsampling, and is scaled
by the learning rate.

Spark computes the bin edges and quantizes each feature to one byte. The rows stay partitioned, and
each tree level takes one pass to aggregate their histograms. In the lower levels of a deep tree the
histograms are larger than the rows they summarize, so a node that fits within
``spark.courtform.boostTaskBytes`` and holds at most half of the rows is shuffled to a single task,
which grows its subtree locally. Models whose histograms are smaller than the rows skip this
shuffle. Both strategies produce identical trees.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.errors import NoTrainingRows
from courtform.models.binned import BinnedExamples, compute_bin_edges, to_bins
from courtform.models.boosted_model import BoostedModel, active_indicator_indices
from courtform.models.growth import GrowingTree
from courtform.models.histograms import Grid
from courtform.models.settings import BoostSettings
from courtform.models.trees import unbin_thresholds

TASK_BYTES_SETTING = "spark.courtform.boostTaskBytes"
DEFAULT_TASK_BYTES = 64 << 20
MAX_SUBTREE_SHARE = 0.5

# Up to this depth, one pass per level is cheaper than shuffling the rows.
SHALLOW_DEPTH = 4

# Per-row memory overhead in a task, excluding bins and residuals.
ROW_OVERHEAD_BYTES = 64


def fit_boosted(
    examples_df: DataFrame,
    input_names: Sequence[str],
    settings: Sequence[BoostSettings],
    n_indicators: int = 0,
) -> list[BoostedModel]:
    """Fit one model per entry in ``settings``, all on the same binned data.

    ``examples_df`` has an ``inputs`` array, which may contain nulls, a ``label`` and a ``held_out``
    flag. Held-out rows are used only for validation. The DataFrame is scanned three times, so
    checkpoint it if it is expensive to compute.

    One-hot features are encoded sparsely: if ``n_indicators`` is nonzero, a fixed-length ``levels``
    array holds the indices of each row's active indicators, or nulls.
    """
    if len({config.n_bins for config in settings}) != 1:
        raise ValueError("models that are fitted together need the same number of bins")
    examples_df = examples_df.select(
        "held_out",
        F.col("inputs").cast("array<float>"),
        active_indicator_indices(n_indicators).alias("levels"),
        F.col("label").cast("double"),
    )
    agg_exprs = (
        F.count("*"),
        F.avg("label"),
        F.var_pop("label"),
        F.max("label") - F.min("label"),
    )
    stats_rows = examples_df.groupBy("held_out").agg(*agg_exprs).collect()
    label_stats = {held_out: values for held_out, *values in stats_rows}
    if False not in label_stats:
        raise NoTrainingRows
    sizes, means, variances, ranges = np.array(
        [label_stats[False], label_stats.get(True, [0] * 4)]
    ).T
    base = float(means[0])
    states = [
        _FitState(config, sizes, sizes * (variances + (means - base) ** 2))
        for config in settings
    ]

    grid = Grid.for_labels(
        len(input_names), settings[0].n_bins, ranges[0], n_indicators
    )
    edges = compute_bin_edges(
        examples_df.filter("NOT held_out"), grid.width, grid.n_bins
    )
    binned_df = to_bins(examples_df, edges).withColumn(
        "residual", F.col("label") - base
    )
    task_bytes = int(
        binned_df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    task_rows = math.ceil(
        task_bytes / (grid.width + 8 * len(states) + ROW_OVERHEAD_BYTES)
    )
    is_deep = max(config.max_depth for config in settings) > SHALLOW_DEPTH
    with BinnedExamples(
        binned_df, int(sizes.sum()), grid, len(states), task_rows
    ) as table:
        _run_boosting_rounds(
            table,
            states,
            min(task_rows, MAX_SUBTREE_SHARE * sizes[0]) if is_deep else 0,
        )
    return [
        state.model(list(input_names), n_indicators, base, edges) for state in states
    ]


class _FitState:
    """Training state of one model. Sizes and squared errors are (training, held-out) pairs."""

    def __init__(
        self, settings: BoostSettings, sizes: np.ndarray, squared_errors: np.ndarray
    ):
        self.settings, self.sizes = settings, sizes
        self.trees = []
        self.squared_errors = [squared_errors]
        self.best_round = 0
        self.stops_early = settings.patience is not None and sizes[1] > 0

    def is_over(self) -> bool:
        rounds_since_best = len(self.trees) - self.best_round
        patience_exhausted = (
            self.stops_early and rounds_since_best >= self.settings.patience
        )
        return patience_exhausted or len(self.trees) == self.settings.max_rounds

    def add(self, nodes: np.ndarray, squared_errors: Sequence[float]) -> None:
        """Record a tree and the resulting errors. A tree with no splits leaves them unchanged."""
        self.trees.append(nodes)
        self.squared_errors.append(
            squared_errors if len(nodes) > 1 else self.squared_errors[-1]
        )
        if not self.stops_early or self._rmse(-1, 1) < self._rmse(self.best_round, 1):
            self.best_round = len(self.trees)

    def model(
        self, input_names: list[str], n_indicators: int, base: float, edges: np.ndarray
    ) -> BoostedModel:
        rounds = range(len(self.squared_errors))
        return BoostedModel(
            settings=self.settings,
            input_names=input_names,
            n_indicators=n_indicators,
            base=base,
            trees=[
                unbin_thresholds(nodes, edges)
                for nodes in self.trees[: self.best_round]
            ],
            n_train=int(self.sizes[0]),
            n_heldout=int(self.sizes[1]),
            train_rmse=[self._rmse(round_no, 0) for round_no in rounds],
            heldout_rmse=[self._rmse(round_no, 1) for round_no in rounds],
        )

    def _rmse(self, round_no: int, split_idx: int) -> float | None:
        n_rows = self.sizes[split_idx]
        return (
            math.sqrt(self.squared_errors[round_no][split_idx] / n_rows)
            if n_rows
            else None
        )


def _run_boosting_rounds(
    table: BinnedExamples, states: Sequence[_FitState], subtree_rows: float
) -> None:
    """Add one tree per active model per round. The next round's first pass computes its errors."""
    completed_trees = dict.fromkeys(range(len(states)))
    subtree_limits = [
        (
            0
            if table.outweighs_histograms(state.sizes[0], state.settings.max_depth)
            else subtree_rows
        )
        for state in states
    ]
    while completed_trees:
        trees = {
            i: GrowingTree(states[i].settings, table.grid, subtree_limits[i])
            for i in completed_trees
        }
        for i, squared_errors in table.split_roots(trees).items():
            if completed_trees[i] is not None:
                states[i].add(completed_trees[i], squared_errors)
        trees = {i: tree for i, tree in trees.items() if not states[i].is_over()}
        table.grow(trees)
        completed_trees = {i: tree.nodes() for i, tree in trees.items()}
        table.subtract(completed_trees)
