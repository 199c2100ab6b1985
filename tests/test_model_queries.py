"""Model queries return the expected games and outperform their baselines on held-out games."""

import numpy as np
import pandas as pd
import pytest

from courtform.defaults import CUTOFF
from courtform.jobs.training import load_models
from courtform.plans import forecasts
from courtform.plans.common_sql import SIDES, team_games
from courtform.plans.results_sql import RECENT_GAMES_WINDOW
from courtform.schema import AWAY_TEAM, FAMILIES, HOME_TEAM
from tests.compare import run_sql

EXAMPLES_SQL = f"""
SELECT gameId, season, date, spread FROM {team_games(FAMILIES)}
WHERE n >= 10 AND spread IS NOT NULL AND teamTricode IN ({HOME_TEAM}, {AWAY_TEAM})
GROUP BY ALL HAVING count(*) = 2
"""
UNPLAYED_HISTORIES_SQL = f"""
SELECT s.gameId, side, count(*) AS games, avg(plusMinusPoints) AS margin
FROM {SIDES} s JOIN {team_games(FAMILIES)} p USING (season, teamTricode)
WHERE scored IS NULL AND conceded IS NULL AND p.date < s.date GROUP BY ALL HAVING count(*) >= 10
"""


def rmse(errors) -> float:
    return float(np.mean(np.square(np.asarray(errors, float))) ** 0.5)


@pytest.fixture(scope="module")
def examples(medium_dir) -> pd.DataFrame:
    return run_sql(medium_dir, EXAMPLES_SQL).to_pandas()


@pytest.fixture(scope="module")
def check_held_out(examples):
    """Return a check that predictions cover exactly the held-out games.

    Their RMSE must also be more than 5% below that of predicting the training mean.
    """
    train = examples[examples.date < CUTOFF]
    test = examples[examples.date >= CUTOFF]

    def check_predictions(df: pd.DataFrame, column: str = "predicted_spread") -> None:
        assert sorted(zip(df.gameId, df.spread)) == sorted(
            zip(test.gameId, test.spread)
        )
        assert rmse(df[column] - df.spread) < 0.95 * rmse(
            df.spread - train.spread.mean()
        )

    return check_predictions


def test_unplayed_game_predictions_correlate_with_historical_margins(spark, medium_dir):
    histories = run_sql(medium_dir, UNPLAYED_HISTORIES_SQL).to_pandas()
    expected = histories.pivot(index="gameId", columns="side").dropna()
    predictions = forecasts.predict_unplayed_games(spark, medium_dir).toPandas()
    predictions = predictions.set_index("gameId").sort_index()
    assert list(predictions.index) == list(expected.index)
    assert (predictions.home_game_count == expected.games.home).all()
    assert (predictions.away_game_count == expected.games.away).all()
    assert (
        predictions.predicted_spread.corr(expected.margin.home - expected.margin.away)
        > 0.8
    )
