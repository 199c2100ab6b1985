"""Test the CLI and the end-to-end pipeline from feed to predictions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from courtform.cli import COMMANDS, main
from courtform.defaults import CUTOFF, RUN_DAY
from courtform.jobs.training import load_models, save_models, load_team_encoding
from courtform.operators.team_encoding import TEAM_ENCODING_INPUTS
from courtform.plans.common_sql import (
    FEATURE_NAMES,
    FEATURES,
    format_each,
    team_games,
    weighted_means_sql,
)
from courtform.schema import FAMILIES, RATIOS
from tests.compare import assert_same_rows

HOLDOUT_SQL = f"""
WITH played AS {team_games(FAMILIES)},
warm AS (FROM {weighted_means_sql("played", {"form": ("points", 10)})} WHERE n >= 10)
SELECT season, gameId, h.GAME_DATE, h.n AS game_count_home, a.n AS game_count_away,
    coalesce(h.form - a.form, h.form, -a.form) AS diff_running_avg_points_last_10, h.spread
FROM warm h JOIN warm a USING (season, gameId)
WHERE h.teamTricode = h.HOME_TEAM_ABBREVIATION AND a.teamTricode = a.AWAY_TEAM_ABBREVIATION
  AND h.spread IS NOT NULL AND h.date >= DATE '{CUTOFF}'
"""
DIFFERENCES_SQL = f"""
WITH lagged AS MATERIALIZED (
    SELECT * REPLACE ({format_each("lag({0}) OVER code AS {0}", RATIOS)}) FROM {FEATURES}
    WINDOW code AS (PARTITION BY teamTricode ORDER BY date, gameId))
SELECT gameId, h.date < DATE '{CUTOFF}' AS trains,
    {format_each("coalesce(h.{0} - a.{0}, h.{0}, -a.{0}) AS {0}", FEATURE_NAMES)}
FROM lagged h JOIN lagged a USING (gameId)
WHERE h.teamTricode = h.HOME_TEAM_ABBREVIATION AND a.teamTricode = a.AWAY_TEAM_ABBREVIATION
  AND h.spread IS NOT NULL AND least(h.n, a.n) >= 10
ORDER BY gameId
"""


def test_predictions_are_consistent_across_commands(spark, small_dir, out):
    def run_and_read_predictions(command: str, table: str) -> dict:
        main(f"{command} {out.folder}".split(), spark)
        df = spark.read.parquet(out.path(table)).dropna(subset="spread")
        return dict(df.select("gameId", "predicted_spread").collect())

    store_dir = f"{out.folder}/store"
    run_predictions = run_and_read_predictions(
        f"run --run-day {RUN_DAY} {small_dir}", "predictions"
    )
    assert len(set(run_predictions.values())) > 10
    assert (
        run_and_read_predictions(f"predict {store_dir}", "predictions")
        == run_predictions
    )
    assert (
        run_and_read_predictions(f"stream scoring {store_dir}", "live_predictions")
        == run_predictions
    )

    main(f"score {small_dir} {out.folder} --run-day 2021-01-01".split(), spark)
    main(f"settle {store_dir} {out.folder}".split(), spark)
    scored_df = out.read("upcoming_predictions").select("gameId", "predicted_spread")
    assert (
        not scored_df.isEmpty()
        and spark.read.parquet(out.path("settlement_metrics")).count() == 1
    )
    assert_same_rows(out.read("prediction_ledger").select(scored_df.columns), scored_df)


def test_team_identity_ensemble_predicts_with_saved_encoding(spark, small_dir, out):
    def run_command(template: str) -> None:
        main(template.format(f"{small_dir} {out.folder}").split(), spark)

    def read_predictions(table: str) -> dict:
        df = spark.read.parquet(out.path(table))
        return dict(df.select("gameId", "predicted_spread").collect())

    run_command("features {} --ratios lagged")
    run_command("train {} --models 1 --team-identity")
    (model,) = load_models(out)
    assert {model.input_names[i] for i in model.splits()["input"]} & set(
        TEAM_ENCODING_INPUTS
    )

    run_command("predict {}")
    run_command("stream scoring {}")
    run_command("score {} --run-day 2021-01-01")
    assert len(set(read_predictions("predictions").values())) > 10
    assert (
        read_predictions("predictions").items()
        <= read_predictions("live_predictions").items()
    )
    assert np.isfinite(min(read_predictions("upcoming_predictions").values()))

    save_models([], out)
    assert load_team_encoding(out) is None


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"courtform {command}" in capsys.readouterr().out
