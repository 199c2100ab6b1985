"""Predict upcoming games and reconcile the predictions with actual results."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored, is_unplayed, spread
from courtform.functions.metrics import error_metrics
from courtform.jobs.training import (
    build_examples,
    load_models,
    load_team_encoding,
    load_feature_spec,
)
from courtform.models.boosted_model import prediction_column
from courtform.operators.features import FeatureSpec, build_features_as_of
from courtform.operators.matchups import build_matchups
from courtform.schema import AWAY_TEAM, GAME_KEY, HOME_TEAM, SCHEMAS
from courtform.session import checkpoint, release_shuffles
from courtform.sources.parquet import (
    SEASON_PARTITION_COLUMNS,
    append_partitions,
    finish_rewrite,
    filter_seasons,
    replace_partitions,
    rewrite_partitions,
    collect_seasons,
    write_table,
)
from courtform.sources.store import Store

PREDICTION_COLUMNS = [
    "gameId",
    "season",
    "GAME_DATE",
    "home_team",
    "away_team",
    "predicted_spread",
]


def build_point_in_time_examples(
    games: DataFrame,
    store: Store,
    spec: FeatureSpec,
    *extra_columns: Column | str,
    encoding: DataFrame | None = None,
) -> DataFrame:
    """Build examples for games where both teams completed the warm-up period before game day."""
    features = build_features_as_of(games, store.boxes(), store.games(), spec)
    examples = build_examples(
        build_matchups(features, games), date.max, *extra_columns, encoding=encoding
    )
    return examples.withColumnsRenamed({HOME_TEAM: "home_team", AWAY_TEAM: "away_team"})


def score_upcoming(store: Store, model_store: Store, run_day: date) -> DataFrame:
    """Score a store's unplayed games on or after ``run_day`` with the models in ``model_store``.

    Does no training and reads only those games' seasons. Overwrites the ``run_day`` partition of
    ``upcoming_predictions`` with the predictions and their input features, and returns those rows.
    """
    models = load_models(model_store)
    is_upcoming = is_unplayed() & (F.col("GAME_DATE") >= run_day)
    store = store.only(collect_seasons(store.games().filter(is_upcoming)))
    upcoming_games = store.games().filter(is_upcoming)
    spec = load_feature_spec(model_store)
    feature_columns = "features_home", "features_away"
    examples = build_point_in_time_examples(
        upcoming_games,
        store,
        spec,
        *feature_columns,
        encoding=load_team_encoding(model_store),
    )
    new_columns = {
        "run_day": F.lit(run_day),
        "predicted_spread": prediction_column(*models),
    }
    predictions = examples.withColumns(new_columns).select(
        *SCHEMAS["upcoming_predictions"].names
    )
    with release_shuffles(store.spark):
        # A DataFrame captures the shuffle cleanup setting at creation, so a new one is needed.
        output_df = predictions.select("*")
        path = model_store.path("upcoming_predictions")
        replace_partitions(output_df, path, ["run_day"], [(run_day,)])
    return model_store.read("upcoming_predictions").filter(F.col("run_day") == run_day)


@dataclass(frozen=True)
class PredictionLedger:
    """The ``prediction_ledger`` table, which tracks each game's first prediction and its outcome.

    ``status`` is ``void`` if the game was deleted or its teams changed, ``open`` while a score is
    missing, and otherwise ``settled``, with ``spread``, ``error`` and ``winner_right`` populated.
    """

    out: Store

    @property
    def path(self) -> str:
        return self.out.path("prediction_ledger")

    def read(self) -> DataFrame:
        """Read all ledger entries."""
        return self.out.or_empty().read("prediction_ledger")

    def record(self, predictions: DataFrame) -> None:
        """Append predictions with status ``open`` for games not yet in the ledger."""
        finish_rewrite(self.out.spark, self.path)
        new_predictions = predictions.select(*PREDICTION_COLUMNS).join(
            self.read(), GAME_KEY, "left_anti"
        )
        entries = new_predictions.withColumn("status", F.lit("open")).to(
            SCHEMAS["prediction_ledger"]
        )
        append_partitions(entries, self.path)

    def settle(self, games: DataFrame) -> DataFrame:
        """Reconcile every status with ``games``, rewriting only the season partitions that change.

        A corrected score updates an entry; a rescheduled date does not. Error metrics for the
        settled entries are written to ``settlement_metrics`` and returned.
        """
        finish_rewrite(self.out.spark, self.path)
        same_teams = F.expr(f"home_team <=> {HOME_TEAM} AND away_team <=> {AWAY_TEAM}")
        status = (
            F.when(~same_teams, "void").when(is_scored(), "settled").otherwise("open")
        )
        actual = F.when(same_teams, spread())
        predicted = F.col("predicted_spread")
        outcome_columns = {
            "status": status,
            "spread": actual,
            "error": predicted - actual,
            "winner_right": (actual > 0) == (predicted > 0),
            "changed": (status != F.col("status"))
            | ~actual.eqNullSafe(F.col("spread")),
        }
        joined_df = self.read().join(games.drop("GAME_DATE"), GAME_KEY, "left")
        entries = checkpoint(
            joined_df.withColumns(outcome_columns).select(
                *PREDICTION_COLUMNS, *outcome_columns
            )
        )
        if seasons := collect_seasons(entries.filter("changed")):
            rewrite_partitions(
                filter_seasons(entries, seasons).drop("changed"),
                self.path,
                SEASON_PARTITION_COLUMNS,
            )
        winner_accuracy = F.avg(F.col("winner_right").cast("double")).alias(
            "winner_right_share"
        )
        metrics = entries.agg(*error_metrics(F.col("error")), winner_accuracy)
        return write_table(metrics, self.out.path("settlement_metrics"))
