"""Predict unplayed games and reconcile the predictions with actual results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import CUTOFF, PREVIOUS_RUN_DAY, RUN_DAY, SEED
from courtform.functions.columns import is_held_out, is_scored, is_unplayed
from courtform.jobs.forecasts import (
    PREDICTION_COLUMNS,
    PredictionLedger,
    build_point_in_time_examples,
    score_upcoming,
)
from courtform.jobs.ingest import ingest, refresh_games
from courtform.jobs.stages import Stages
from courtform.jobs.training import (
    fit_compact,
    fit_compact_ensemble,
    materialize_examples,
    load_examples,
    save_models,
)
from courtform.models.boosted_model import prediction_column
from courtform.operators.features import FeatureSpec
from courtform.sources.parquet import write_table
from courtform.sources.store import Store, get_output_store

GAME_COUNT_COLUMNS = ["home_game_count", "away_game_count"]


def predict_unplayed_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a model, and predict the games that have no score yet.

    Training and inference both use point-in-time features computed from the days before each game,
    which avoids training-serving skew.
    """
    output_store = get_output_store(spark, out_dir, "fixtures")
    return _fit_and_predict(Store(spark, data_dir), output_store, cutoff, seed).select(
        "gameId",
        "GAME_DATE",
        "home_team",
        "away_team",
        *GAME_COUNT_COLUMNS,
        "predicted_spread",
    )


def score_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run_day: date = PREVIOUS_RUN_DAY,
    run_day: date = RUN_DAY,
    cutoff: date = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Train once, then use the saved models to predict upcoming games on two run days.

    The first run reads the existing store; the second reads a copy with the feed ingested.
    Each prediction includes both teams' unscaled features.
    """
    feed = Store(spark, data_dir)
    output_store = get_output_store(spark, out_dir, "upcoming")

    def train() -> None:
        save_models(
            fit_compact_ensemble(load_examples(feed, cutoff, until=cutoff), seed),
            output_store,
        )

    stages = Stages(output_store)
    store = stages.copy(feed)
    stages.run("train", train, cutoff=cutoff, seed=seed)
    score_upcoming(feed, output_store, previous_run_day)
    ingest(feed, store, run_day)
    score_upcoming(store, output_store, run_day)
    return output_store.read("upcoming_predictions")


def prediction_settlement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_day: date = RUN_DAY,
    cutoff: date = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Record predictions for unplayed games in a ledger and settle them against game log results.

    Recording predictions before the games keeps the measured error free of data leakage. An entry
    is ``settled``, still ``open``, or ``void`` if its game was removed or its teams changed.
    """
    feed = Store(spark, data_dir)
    output_store = get_output_store(spark, out_dir, "ledger")
    ledger = PredictionLedger(output_store)

    def predict() -> None:
        ledger.record(_fit_and_predict(feed, output_store, cutoff, seed))

    Stages(output_store).run(
        "predict", predict, source=data_dir, cutoff=cutoff, seed=seed
    )
    store = feed.copy_to(output_store.inside("store"), ["games"], mode="ignore")
    refresh_games(feed, store, run_day)
    ledger.settle(store.games())
    return ledger.read()


def _fit_and_predict(
    store: Store, output_store: Store, cutoff: date, seed: int
) -> DataFrame:
    spec = FeatureSpec(ratios="drop")
    games = store.games().filter(is_unplayed() | (is_scored() & ~is_held_out(cutoff)))
    game_counts = (
        F.col(f"features_{side}")[spec.names.index("game_count")]
        .cast("long")
        .alias(name)
        for side, name in zip(("home", "away"), GAME_COUNT_COLUMNS)
    )
    examples = materialize_examples(
        [build_point_in_time_examples(games, store, spec, *game_counts)]
    )
    model = fit_compact(examples.filter(F.isnotnull("label")), seed, spec)
    save_models([model], output_store, spec)
    predictions = examples.filter(F.isnull("label")).withColumn(
        "predicted_spread", prediction_column(model)
    )
    return write_table(
        predictions.select(*PREDICTION_COLUMNS, *GAME_COUNT_COLUMNS),
        output_store.path("predictions"),
    )
