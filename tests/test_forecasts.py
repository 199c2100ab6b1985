"""Tests for scoring upcoming games with saved models, prediction settlement and team encoding."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtform.defaults import CUTOFF, PREVIOUS_RUN_DAY, RUN_DAY
from courtform.functions.columns import pack_double_array, spread
from courtform.jobs.forecasts import (
    PREDICTION_COLUMNS,
    PredictionLedger,
    score_upcoming,
)
from courtform.jobs.training import MODEL_SPEC, build_examples
from courtform.operators.matchups import FEATURE_NAME_TEMPLATES
from courtform.operators.team_encoding import fit_team_encoding, with_team_encoding
from courtform.plans.common_sql import (
    LOGGED_GAMES,
    SIDES,
    running_average_specs,
    team_games,
)
from courtform.plans.forecasts import prediction_settlement, score_upcoming_games
from courtform.schema import AVERAGED_MEASURES, FAMILIES, HOME_POINTS, RATIOS
from courtform.sources.store import Store
from tests.compare import assert_same_rows, list_data_files, run_sql
from tests.league import OPEN_SEASON, game, write_rows

WEIGHTED_MEAN_EXPRS = (
    f"weighted_avg({name}, pow({span - 1} / {span + 1}, -n))"
    for name, span in running_average_specs(AVERAGED_MEASURES).values()
)
UPCOMING_GAMES_SQL = f"""
WITH next_rows AS (
    SELECT s.gameId, side,
        max_by([{", ".join(RATIOS)}], n)
            || [count(*), s.date - max(p.date), {", ".join(WEIGHTED_MEAN_EXPRS)}] AS x
    FROM {SIDES} s JOIN {team_games(FAMILIES)} p USING (season, teamTricode)
    WHERE scored IS NULL AND conceded IS NULL AND p.date < s.date AND s.date >= DATE '{{}}'
    GROUP BY s.gameId, side, s.date HAVING count(*) >= 10)
SELECT gameId, h.x AS features_home, a.x AS features_away
FROM next_rows h JOIN next_rows a USING (gameId) WHERE h.side = 'home' AND a.side = 'away'
"""


def test_scoring_reuses_saved_models_across_run_days(spark, medium_dir, out):
    predictions = score_upcoming_games(spark, medium_dir, out.folder)
    for run_day, folder in {
        PREVIOUS_RUN_DAY: medium_dir,
        RUN_DAY: f"{out.folder}/store",
    }.items():
        expected = run_sql(folder, UPCOMING_GAMES_SQL.format(run_day))
        assert expected.num_rows
        assert_same_rows(
            predictions.where(predictions.run_day == run_day)[expected.column_names],
            expected,
        )

    margin_idx = MODEL_SPEC.names.index("running_avg_plusMinusPoints_last_50")
    margin_diffs = predictions.withColumn(
        "edge",
        predictions.features_home[margin_idx] - predictions.features_away[margin_idx],
    )
    assert margin_diffs.corr("edge", "predicted_spread") > 0.8

    def get_model_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in Path(out.folder, "models").iterdir()
        }

    predictions_before = predictions.toArrow()
    mtimes_before = get_model_mtimes()
    other_day_files = list_data_files(
        f"{out.path('upcoming_predictions')}/run_day={RUN_DAY}"
    )
    score_upcoming(Store(spark, medium_dir), out, PREVIOUS_RUN_DAY)
    assert_same_rows(out.read("upcoming_predictions"), predictions_before)
    assert (
        get_model_mtimes() == mtimes_before
        and other_day_files
        and all(file.exists() for file in other_day_files)
    )


def test_scoring_requires_saved_model(odd, out):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        score_upcoming(odd, out, RUN_DAY)


def test_ledger_keeps_first_prediction_per_game_and_settles_idempotently(
    spark, out, tmp_path
):
    def make_predictions_df(*spreads: float):
        rows = [
            (n, OPEN_SEASON, RUN_DAY, "A", "B", spread)
            for n, spread in enumerate(spreads)
        ]
        return spark.createDataFrame(rows, PREDICTION_COLUMNS).coalesce(1)

    ledger = PredictionLedger(out)
    ledger.record(make_predictions_df(4.0, 2.0))
    ledger.record(make_predictions_df(9.0, 9.0, 1.0, 1.0, 1.0))
    results = [
        game(0, date(2026, 5, 1), "A", "B", 100, 90),
        game(1, RUN_DAY, "A", "B", 95, 95),
        game(2, RUN_DAY, "A", "B", 100, None),
        game(3, RUN_DAY, "B", "A"),
        game(4, RUN_DAY, "A", "B", season="2024-25"),
    ]
    games = Store(spark, write_rows(tmp_path, "games", results)).games()
    metrics = ledger.settle(games).first()

    assert (metrics.n_games, metrics.mae, metrics.mse) == (2, 4, 20)
    assert sorted(ledger.read().drop("season", "home_team", "away_team").collect()) == [
        (0, RUN_DAY, 4, "settled", 10, -6, True),
        (1, RUN_DAY, 2, "settled", 0, 2, False),
        (2, RUN_DAY, 1, "open", None, None, None),
        (3, RUN_DAY, 1, "void", None, None, None),
        (4, RUN_DAY, 1, "void", None, None, None),
    ]
    files = list_data_files(ledger.path)
    assert (
        ledger.settle(games).first() == metrics
        and list_data_files(ledger.path) == files
    )


def test_settled_predictions_beat_zero_spread_baseline(spark, medium_dir):
    predictions = prediction_settlement(spark, medium_dir).toPandas()
    settled = predictions[predictions.status == "settled"].set_index("gameId")
    logged = run_sql(medium_dir, f"FROM {LOGGED_GAMES}").to_pandas().set_index("gameId")
    assert (
        settled.spread == (logged.HOME_TEAM_PTS - logged.AWAY_TEAM_PTS)[settled.index]
    ).all()
    assert np.linalg.norm(settled.error) < 0.95 * np.linalg.norm(settled.spread)
    assert predictions.gameId.is_unique and len(predictions) / 2 < len(settled) < len(
        predictions
    )


def test_team_encoding_fits_on_training_games_and_treats_unseen_teams_as_average(
    spark, tmp_path
):
    train_date = date(2024, 7, 31)
    rows = [
        game(1, train_date, "B", "A", 110, 100),
        game(2, train_date, "A", "B", 98, 100),
    ]
    rows += [
        game(3, train_date, "C", "A", None, None),
        game(4, CUTOFF, "NEW", "B", 200, 0),
    ]
    games = Store(spark, write_rows(tmp_path, "games", rows)).games()
    encoding = fit_team_encoding(games, CUTOFF, prior_games=1, half_life_days=1)
    encoded = with_team_encoding(games, encoding).where("gameId > 2").orderBy("gameId")
    # After adjusting for the mean home advantage of 4, B beats A by 6 points in both games.
    assert encoded.select(
        "home_team_index", "away_team_index", "identity"
    ).collect() == [
        (2, 0, [0, 0, -4, -3, 4, 3]),
        (None, 1, [0, 0, 4, 3, -4, -3]),
    ]


def test_team_encoding_has_no_target_leakage(odd):
    def collect_inputs(games) -> dict:
        stub_columns = dict.fromkeys(FEATURE_NAME_TEMPLATES, pack_double_array([])) | {
            "playoff": F.lit(0),
            "spread": spread(),
        }
        encoding = fit_team_encoding(games, CUTOFF)
        examples = build_examples(
            games.withColumns(stub_columns), CUTOFF, encoding=encoding
        )
        return dict(examples.select("gameId", "inputs").collect())

    perturbed_points = F.expr(f"if(gameId = 31, 999, {HOME_POINTS})")
    before = collect_inputs(odd.games())
    after = collect_inputs(odd.games().withColumn(HOME_POINTS, perturbed_points))
    changed = {
        game_id
        for game_id in before
        if after[game_id] != pytest.approx(before[game_id])
    }
    assert {30, 32, 101} <= changed and not changed & {1, 31, 36}
