"""Compare power and Elo ratings with in-memory reference implementations."""

from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from courtform.plans.ratings import elo_ratings, power_ratings, schedule_components
from tests.league import read_rows, write_rows


def read_scored_games(folder: str) -> list[tuple]:
    """Return sorted (season, week, game ID, home, away, spread) tuples for scored games."""
    games = map(dict.values, read_rows(folder, "games"))
    return sorted(
        (
            season,
            day - timedelta(day.weekday()),
            game_id,
            home,
            away,
            home_score - away_score,
        )
        for season, game_id, day, home, home_score, away, away_score in games
        if home_score is not None and away_score is not None
    )


def test_power_ratings_solve_the_normal_equations(spark, odd_dir):
    expected = {}
    for season, games in groupby(read_scored_games(odd_dir), key=lambda game: game[0]):
        *_, home_teams, away_teams, spreads = map(np.array, zip(*games))
        teams = sorted({*home_teams, *away_teams})
        indicators = [
            1.0 * (home_teams == team) - (away_teams == team) for team in teams
        ]
        design = np.array([*indicators, np.ones(len(home_teams))])
        penalty = np.diag([1] * len(teams) + [0])
        *ratings, home_advantage = np.linalg.solve(
            design @ design.T + penalty, design @ spreads
        )
        for team, games_played, rating in zip(teams, abs(design).sum(axis=1), ratings):
            expected[season, team] = pytest.approx(
                (games_played, rating, home_advantage), abs=5e-4
            )
    assert {
        row[:2]: row[2:] for row in power_ratings(spark, odd_dir).collect()
    } == expected


def test_elo_ratings_match_sequential_weekly_updates(spark, odd_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for (season, _), games in groupby(
        read_scored_games(odd_dir), key=lambda game: game[:2]
    ):
        residuals = defaultdict(list)
        for *_, game_id, home, away, spread in games:
            home_elo = ratings[season, home]
            away_elo = ratings[season, away]
            win_prob = 1 / (1 + 10 ** ((away_elo - home_elo - 100) / 400))
            expected[game_id, season] = pytest.approx(
                (home_elo, away_elo, win_prob), rel=1e-12
            )
            residuals[home].append((spread > 0) - win_prob)
            residuals[away].append(win_prob - (spread > 0))
        for team, values in residuals.items():
            ratings[season, team] += 20 * min(len(values), 5) * np.mean(values)
    assert {
        row[:2]: row[2:] for row in elo_ratings(spark, odd_dir).collect()
    } == expected


@pytest.mark.parametrize("query", [power_ratings, elo_ratings, schedule_components])
def test_empty_games_table_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_rows(tmp_path, "games", [])).collect() == []
