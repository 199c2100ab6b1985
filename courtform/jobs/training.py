"""Fit, save and apply the spread models."""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import is_held_out, pack_double_array, winner
from courtform.functions.metrics import error_metrics
from courtform.jobs.matrix import matchups_from_store
from courtform.models.boosted_model import BoostedModel
from courtform.models.boosting import fit_boosted
from courtform.models.compiled import prediction_names, with_predictions
from courtform.models.settings import COMPACT_SEARCH_SPACE, sample_settings
from courtform.operators.features import FeatureSpec
from courtform.operators.keyed import union_by_name
from courtform.operators.matchups import (
    FEATURE_NAME_TEMPLATES,
    column_names,
    feature_differences,
)
from courtform.operators.scaling import Scaler
from courtform.operators.team_encoding import TEAM_ENCODING_INPUTS, with_team_encoding
from courtform.schema import AWAY_TEAM, GAME_KEY, HOME_TEAM
from courtform.session import checkpoint_sequentially
from courtform.sources.files import read_marker, write_json
from courtform.sources.parquet import write_table
from courtform.sources.store import Store

GAME_DETAIL_COLUMNS = ["GAME_DATE", HOME_TEAM, AWAY_TEAM, "spread"]

# A game's own ratios would leak the target, so models use the previous game's ratios.
MODEL_SPEC = FeatureSpec(ratios="lagged")


def input_names(spec: FeatureSpec = MODEL_SPEC, identity: bool = False) -> list[str]:
    """Return the feature names for the ``inputs`` array, which never includes ids or scores."""
    return [*column_names(spec), "playoff", *(TEAM_ENCODING_INPUTS if identity else [])]


def build_examples(
    matchups: DataFrame,
    cutoff: date,
    *extra_columns: Column | str,
    encoding: DataFrame | None = None,
) -> DataFrame:
    """Convert matchups to examples with ``inputs``, ``label`` and ``held_out`` columns.

    If a team ``encoding`` is given, both teams' encodings are appended to the inputs. Training
    games use out-of-fold encodings.
    """
    inputs = [*FEATURE_NAME_TEMPLATES, pack_double_array(["playoff"])]
    if encoding is not None:
        is_train = ~is_held_out(cutoff) & F.isnotnull("spread")
        matchups = with_team_encoding(matchups, encoding, is_train)
        inputs = [*inputs, "identity"]
    return matchups.select(
        *GAME_KEY,
        *GAME_DETAIL_COLUMNS,
        F.concat(*inputs).alias("inputs"),
        F.col("spread").alias("label"),
        is_held_out(cutoff).alias("held_out"),
        *extra_columns,
    )


def materialize_examples(
    batches: Iterable[DataFrame],
    exact_held_out: bool = False,
    features_per_team: int = 0,
) -> DataFrame:
    """Checkpoint examples with their inputs cast to float32, the precision the trees use.

    With ``exact_held_out``, held-out inputs keep full precision for display or scaling. Given
    ``features_per_team``, their feature differences are derived on read instead of stored.
    """
    float_inputs = F.col("inputs").cast("array<float>")
    if not exact_held_out:
        return checkpoint_sequentially(
            batch.withColumn("inputs", float_inputs) for batch in batches
        )
    held_out = F.col("held_out")
    input_slices = {
        "_home": F.slice("inputs", 1, features_per_team),
        "_away": F.slice("inputs", features_per_team + 1, features_per_team),
        "_rest": F.slice(
            "inputs",
            len(FEATURE_NAME_TEMPLATES) * features_per_team + 1,
            F.size("inputs"),
        ),
    }
    stored_columns = {
        name: F.when(held_out, column) for name, column in input_slices.items()
    }
    stored_columns["inputs"] = F.when(~held_out, float_inputs)
    checkpointed = checkpoint_sequentially(
        batch.withColumns(stored_columns) for batch in batches
    )
    exact_inputs = F.concat(
        "_home", "_away", feature_differences("_home", "_away"), "_rest"
    )
    return checkpointed.withColumn("inputs", F.coalesce(exact_inputs, "inputs")).drop(
        *input_slices
    )


def load_examples(
    store: Store,
    cutoff: date,
    until: date | None = None,
    spec: FeatureSpec = MODEL_SPEC,
    encoding: DataFrame | None = None,
    exact_held_out: bool = False,
) -> DataFrame:
    """Materialize labelled games between warmed-up teams once, for both fitting and scoring.

    Games on or after ``until`` are excluded. See :func:`materialize_examples` for input precision.
    """
    games = (
        store.games() if until is None else store.games().filter(~is_held_out(until))
    )
    batches = (
        build_examples(
            matchups.filter(F.isnotnull("spread")), cutoff, encoding=encoding
        )
        for matchups in matchups_from_store(store, games, spec)
    )
    return materialize_examples(batches, exact_held_out, len(spec.names))


def drop_ratio_features(
    examples: DataFrame, spec: FeatureSpec = MODEL_SPEC
) -> DataFrame:
    """Remove the ratio features from the ``inputs`` of examples built with ``spec``."""
    n_features = len(spec.names)
    n_ratios = len(spec.ratio_names)
    starts = range(
        n_ratios + 1, len(FEATURE_NAME_TEMPLATES) * n_features + 1, n_features
    )
    non_ratio_slices = (
        F.slice("inputs", start, n_features - n_ratios) for start in starts
    )
    trailing_inputs = F.slice(
        "inputs", len(FEATURE_NAME_TEMPLATES) * n_features + 1, F.size("inputs")
    )
    return examples.withColumn("inputs", F.concat(*non_ratio_slices, trailing_inputs))


def fit_compact(
    train: DataFrame, seed: int, spec: FeatureSpec = MODEL_SPEC
) -> BoostedModel:
    """Fit one compact model with sampled hyperparameters on all of the given examples."""
    return fit_compact_ensemble(train, seed, spec, n_models=1)[0]


def fit_compact_ensemble(
    train: DataFrame, seed: int, spec: FeatureSpec = MODEL_SPEC, n_models: int = 5
) -> list[BoostedModel]:
    """Fit compact models on all of the given examples, sampling hyperparameters for each."""
    train = train.withColumn("held_out", F.lit(False))
    return fit_boosted(
        train, input_names(spec), sample_settings(n_models, seed, COMPACT_SEARCH_SPACE)
    )


def train_ensemble(
    examples: DataFrame,
    output: Store,
    n_models: int,
    seed: int,
    spec: FeatureSpec = MODEL_SPEC,
    scaler: Scaler | None = None,
    encoding: DataFrame | None = None,
) -> list[BoostedModel]:
    """Fit and save models with sampled hyperparameters and early stopping on held-out examples.

    For standardized examples, the ``scaler`` used is saved with each model. For examples with
    encoded teams, the ``encoding`` used is saved alongside the models.
    """
    feature_names = input_names(spec, identity=encoding is not None)
    models = fit_boosted(examples, feature_names, sample_settings(n_models, seed))
    if scaler is not None:
        models = [model.behind(scaler) for model in models]
    save_models(models, output, spec, encoding)
    curves = (
        model.curve(output.spark).select(F.lit(model_no).alias("model_no"), "*")
        for model_no, model in enumerate(models, 1)
    )
    write_table(union_by_name(curves), output.path("error_curves"))
    return models


def save_models(
    models: Sequence[BoostedModel],
    output: Store,
    spec: FeatureSpec = MODEL_SPEC,
    encoding: DataFrame | None = None,
) -> None:
    """Save models with their feature spec and encoding under ``models``, replacing earlier ones.

    The index is cleared first and written last, so an interrupted save never exposes a mix of old
    and new models.
    """
    model_store = output.inside("models")
    model_names = [f"spread_model_{model_no}" for model_no in range(1, len(models) + 1)]
    write_json(output.spark, model_store.path("index", "json"), {})
    for model, name in zip(models, model_names):
        model.save(output.spark, model_store.path(name, "json"))
    index = {"models": model_names, "spec": asdict(spec)}
    if encoding is not None:
        # Write a new table each time, since a running stream may still read the previous encoding.
        index["encoding"] = f"team_encoding_{uuid.uuid4().hex[:12]}"
        encoding.write.parquet(model_store.path(index["encoding"]))
    write_json(output.spark, model_store.path("index", "json"), index)


def has_models(output: Store) -> bool:
    """Return whether :func:`save_models` has finished saving to this store."""
    return bool(
        read_marker(output.spark, output.inside("models").path("index", "json"))
    )


def load_feature_spec(output: Store) -> FeatureSpec:
    """Load the feature spec of the saved models."""
    return FeatureSpec(**_read_model_index(output)["spec"])


def load_team_encoding(output: Store) -> DataFrame | None:
    """Load the team encoding of the saved models, or return ``None`` if they do not use one."""
    if name := _read_model_index(output).get("encoding"):
        return output.spark.read.parquet(output.inside("models").path(name))
    return None


def load_models(output: Store, spec: FeatureSpec | None = None) -> list[BoostedModel]:
    """Load the saved models, validated against ``spec`` if given. They take unscaled features."""
    model_store = output.inside("models")
    index = _read_model_index(output)
    models = [
        BoostedModel.load(output.spark, model_store.path(name, "json"))
        for name in index["models"]
    ]
    expected_names = spec and input_names(spec, identity="encoding" in index)
    if expected_names and any(model.input_names != expected_names for model in models):
        raise ValueError(
            f"the models in {output.folder} were not fitted on the features of {spec}"
        )
    return models


def write_predictions(
    examples: DataFrame, models: Sequence[BoostedModel], output: Store
) -> DataFrame:
    """Write and return ``predictions``: per-model spreads, their mean and the predicted winner."""
    prediction_columns = prediction_names(models)
    predictions = (
        with_predictions(examples, models)
        .select(*GAME_KEY, *GAME_DETAIL_COLUMNS, *prediction_columns)
        .withColumn(
            "predicted_spread", sum(map(F.col, prediction_columns)) / len(models)
        )
        .withColumn("predicted_winner", winner(F.col("predicted_spread")))
    )
    return write_table(predictions, output.path("predictions"))


def write_metrics(predictions: DataFrame, output: Store) -> DataFrame:
    """Write and return ``metrics``: error metrics for each model and for the ensemble mean."""
    prediction_columns = [
        name for name in predictions.columns if name.startswith("prediction_")
    ]
    unpivoted = predictions.unpivot(
        "spread", [*prediction_columns, "predicted_spread"], "model", "guess"
    )
    metrics = unpivoted.groupBy("model").agg(
        *error_metrics(F.col("guess") - F.col("spread"))
    )
    return write_table(metrics, output.path("metrics"))


def _read_model_index(output: Store) -> dict:
    if not (
        index := read_marker(
            output.spark, output.inside("models").path("index", "json")
        )
    ):
        raise FileNotFoundError(f"no saved model is in {output.folder}; train first")
    return index
