"""Gradient boosting hyperparameters and sampling for random search."""

import random
from dataclasses import dataclass
from itertools import product

# Bin indices, including the extra one for missing values, must fit in one byte.
MAX_BINS = 255


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for one boosted model.

    ``alpha`` and ``l2`` are the L1 and L2 penalties on leaf values. ``patience`` enables early
    stopping: training ends after that many rounds without a lower validation error, and the model
    keeps the trees up to its best round. Each leaf needs at least ``min_leaf_rows`` rows. Each
    feature is discretized into ``n_bins`` bins at its training quantiles.
    """

    max_depth: int
    max_rounds: int
    learning_rate: float
    alpha: float = 0.0
    l2: float = 1.0
    patience: int | None = None
    min_leaf_rows: int = 20
    n_bins: int = 32

    def __post_init__(self):
        if min(self.max_depth, self.max_rounds, self.min_leaf_rows) < 1:
            raise ValueError(
                f"depth, tree counts and leaf size must be at least 1: {self}"
            )
        if not 0 < self.learning_rate <= 1 or self.alpha < 0 or self.l2 <= 0:
            raise ValueError(
                f"the rate must be in (0, 1], alpha >= 0 and l2 > 0: {self}"
            )
        if not 2 <= self.n_bins <= MAX_BINS:
            raise ValueError(f"there must be 2 to {MAX_BINS} bins: {self}")


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges to sample from. Learning rates and penalties are in thousandths."""

    depths: range
    tree_counts: range
    rates: range
    penalties: range = range(5, 20)
    patience: int | None = None


FULL_SEARCH_SPACE = SearchSpace(
    depths=range(4, 11), tree_counts=range(700, 1501), rates=range(5, 20), patience=50
)

# Small models that are nearly as accurate as the full ones and train in a fraction of the time.
COMPACT_SEARCH_SPACE = SearchSpace(
    depths=range(2, 4), tree_counts=range(32, 39), rates=range(130, 161)
)


def sample_settings(
    n_samples: int, seed: int, search_space: SearchSpace = FULL_SEARCH_SPACE
) -> list[BoostSettings]:
    """Uniformly sample distinct (depth, rate, penalty) settings. Deterministic for a given seed."""
    grid = list(
        product(search_space.depths, search_space.rates, search_space.penalties)
    )
    if not 1 <= n_samples <= len(grid):
        raise ValueError(f"cannot draw {n_samples} different settings")
    rng = random.Random(seed)
    return [
        BoostSettings(
            max_depth=depth,
            max_rounds=rng.choice(search_space.tree_counts),
            learning_rate=rate / 1000,
            alpha=alpha / 1000,
            patience=search_space.patience,
        )
        for depth, rate, alpha in rng.sample(grid, n_samples)
    ]
