"""Persistence, prediction and feature contributions for fitted gradient-boosted models."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.functions.arrays import to_arrays, to_matrix
from courtform.models.settings import BoostSettings
from courtform.models.trees import (
    NODE_DTYPE,
    DenseSparseMatrix,
    traverse_levels,
    is_leaf,
    predict_tree,
)
from courtform.operators.scaling import Scaler
from courtform.sources.files import read_json, write_json
from courtform.sources.parquet import create_local_dataframe


@dataclass(frozen=True)
class BoostedModel:
    """A tree ensemble that predicts the training mean ``base`` plus the sum of its trees' outputs.

    Both RMSE curves start with the error of ``base`` alone and have an entry for every fitted
    tree, including those dropped by early stopping. Regardless of the training set size, the model
    has at most ``max_rounds`` trees of depth ``max_depth``.

    The model always takes raw features. If it was fitted on standardized features, these come
    first, and the model scales them using the stored ``means`` and ``deviations``. The named
    features are followed by ``n_indicators`` one-hot features, encoded sparsely in ``levels``.
    """

    settings: BoostSettings
    input_names: list[str]
    base: float
    trees: list[np.ndarray]
    n_train: int
    n_heldout: int
    train_rmse: list[float]
    heldout_rmse: list[float | None]
    means: list[float | None] = field(default_factory=list)
    deviations: list[float] = field(default_factory=list)
    n_indicators: int = 0

    @property
    def best_round(self) -> int:
        return len(self.trees)

    @property
    def rounds_run(self) -> int:
        return len(self.train_rmse) - 1

    @property
    def best_heldout_rmse(self) -> float | None:
        return self.heldout_rmse[self.best_round]

    @property
    def mean_prediction(self) -> float:
        """The mean prediction on the training set, the baseline for feature contributions."""
        return self.base + float(sum(nodes["value"][0] for nodes in self.trees))

    def behind(self, scaler: Scaler) -> "BoostedModel":
        """Return a copy that takes raw features and applies the ``scaler`` used in training."""
        return replace(self, means=scaler.means, deviations=scaler.deviations)

    def without_scaling(self) -> "BoostedModel":
        """Return a copy that takes already standardized features."""
        return replace(self, means=[], deviations=[])

    def as_seen(self, inputs: pa.Array) -> np.ndarray:
        """Convert raw inputs to a scaled float32 matrix, encoding missing values as infinity."""
        raw = to_matrix(inputs, len(self.input_names))
        n_scaled = len(self.means)
        features = raw.astype(np.float32)
        features[:, :n_scaled] = (
            raw[:, :n_scaled] - np.array(self.means, float)
        ) / self.deviations
        features[np.isnan(features)] = np.inf
        return features

    def splits(self) -> np.ndarray:
        """Return the internal nodes of all trees."""
        internal_nodes = (nodes[~is_leaf(nodes)] for nodes in self.trees)
        return np.concatenate([np.zeros(0, NODE_DTYPE), *internal_nodes])

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the learning curve: the RMSE after each round, with the best round flagged."""
        rounds = np.arange(self.rounds_run + 1, dtype=np.int32)
        return create_local_dataframe(
            spark,
            {
                "round_no": rounds,
                "n_train": np.full(len(rounds), self.n_train),
                "n_heldout": np.full(len(rounds), self.n_heldout),
                "train_rmse": self.train_rmse,
                "heldout_rmse": pa.array(self.heldout_rmse, pa.float64()),
                "is_best": rounds == self.best_round,
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, with its settings, feature names and curves, as one JSON document."""
        trees = [
            {name: nodes[name].tolist() for name in NODE_DTYPE.names}
            for nodes in self.trees
        ]
        write_json(spark, path, asdict(replace(self, trees=[])) | {"trees": trees})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a saved model. Its predictions match the original's exactly."""
        document = read_json(spark, path)
        trees = [
            np.array(list(zip(*(tree[name] for name in NODE_DTYPE.names))), NODE_DTYPE)
            for tree in document["trees"]
        ]
        return cls(
            **document
            | {"settings": BoostSettings(**document["settings"]), "trees": trees}
        )


def active_indicator_indices(n_indicators: int) -> Column:
    """Return ``levels`` with nulls as -1. The column is not required without indicators."""
    if not n_indicators:
        return F.array().cast("array<int>")
    return F.transform("levels", lambda level: F.coalesce(level, F.lit(-1)).cast("int"))


def predictions(*models: BoostedModel) -> Column:
    """Return an array of per-model predictions, serializing ``inputs`` to Python only once."""
    validate_same_inputs(models)

    @F.arrow_udf("array<double>")
    def predict(inputs: pa.Array, levels: pa.Array) -> pa.Array:
        outputs = np.empty((len(models), len(inputs)))
        for output, model in zip(outputs, models):
            features, output[:] = model.as_seen(inputs), model.base
            if model.n_indicators:
                features = DenseSparseMatrix(
                    features, levels.flatten().to_numpy().reshape(len(features), -1)
                )
            for nodes in model.trees:
                output += predict_tree(nodes, features, np.inf)
        return to_arrays(outputs.T)

    return predict("inputs", active_indicator_indices(models[0].n_indicators))


def prediction_column(*models: BoostedModel) -> Column:
    """Return one model's prediction from ``inputs``, or the mean across several models."""
    model_predictions = predictions(*models)
    return sum(model_predictions[i] for i in range(len(models))) / len(models)


def contributions(*models: BoostedModel) -> Column:
    """Return an array of per-feature contributions to :func:`prediction_column`.

    The change in expected value at each split on a decision path is attributed to the split
    feature, so the contributions sum exactly to the prediction minus the mean prediction.
    """
    explainer = make_explainer(models)

    @F.arrow_udf("array<double>")
    def explain(inputs: pa.Array) -> pa.Array:
        return to_arrays(explainer(inputs))

    return explain("inputs")


def make_explainer(models: Sequence[BoostedModel]) -> Callable[[pa.Array], np.ndarray]:
    """Build an executor-side function that computes a batch's :func:`contributions` matrix."""
    validate_same_inputs(models)
    if models[0].n_indicators:
        raise ValueError("contributions need models whose inputs all have names")

    def compute_contributions(inputs: pa.Array) -> np.ndarray:
        totals = np.zeros((len(inputs), len(models[0].input_names)))
        row_indices = np.arange(len(inputs))
        for model in models:
            features = model.as_seen(inputs)
            for nodes in model.trees:
                values = nodes["value"]
                for parent, child in pairwise(traverse_levels(nodes, features, np.inf)):
                    totals[row_indices, nodes["input"][parent]] += (
                        values[child] - values[parent]
                    )
        return totals / len(models)

    return compute_contributions


def validate_same_inputs(models: Sequence[BoostedModel]) -> None:
    """Raise ``ValueError`` if the models differ in feature names, order or indicator count."""
    if len({(*model.input_names, model.n_indicators) for model in models}) > 1:
        raise ValueError("models that are applied together must have the same inputs")
