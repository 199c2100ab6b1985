"""Tests for win projections against the exact distribution, computed by per-game convolution."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtform.defaults import RUN_DAY
from courtform.models.projection import WIN_QUANTILES
from courtform.operators.successes import poisson_binomial_quantiles
from courtform.plans.ratings import season_win_projection
from courtform.schema import AWAY_POINTS, AWAY_TEAM, HOME_POINTS, HOME_TEAM
from tests.league import game, read_rows, write_rows


def assert_quantiles_match(row, probs, offset: int = 0) -> None:
    pmf = np.ones(1)
    for prob in probs:
        pmf = np.convolve(pmf, [1 - prob, prob])
    for name, level in WIN_QUANTILES.items():
        count = row[name] - offset
        assert 0 <= count <= len(probs)
        assert pmf[:count].sum() - 0.005 <= level <= pmf[: count + 1].sum() + 0.005


def test_quantiles_match_exact_distribution_across_trial_counts_and_probabilities(
    spark,
):
    rng = np.random.default_rng(1)
    groups = [rng.random(n) for n in (1, 2, 9, 80, 210, 230, 5_000)]
    groups += [np.full(9_000, prob) for prob in (1e-4, 0.0039, 0.0041, 0.9999)]
    groups += [np.array([0, 1, 1, 0.5]), np.zeros(100)]
    group_ids = np.arange(len(groups)).repeat(list(map(len, groups)))
    trials = spark.createDataFrame(
        pa.table({"group": group_ids, "chance": np.concatenate(groups)})
    )
    rows = sorted(
        poisson_binomial_quantiles(trials, ["group"], WIN_QUANTILES).collect()
    )
    for row, probs in zip(rows, groups, strict=True):
        assert (row.n_trials, row.mean) == (len(probs), pytest.approx(probs.sum()))
        assert_quantiles_match(row, probs)


def test_projection_matches_dense_reference_solution(spark, odd_dir):
    rows = season_win_projection(spark, odd_dir, known_days=12).collect()
    actual = {(row.season, row.team): row for row in rows}
    for season, games in pd.DataFrame(read_rows(odd_dir, "games")).groupby("season"):
        spreads = (games[HOME_POINTS] - games[AWAY_POINTS]).to_numpy()
        is_future = (
            games.GAME_DATE >= games.GAME_DATE.min() + pd.Timedelta(days=12)
        ).to_numpy()
        is_played, teams = ~is_future & ~np.isnan(spreads), sorted(
            {*games[HOME_TEAM], *games[AWAY_TEAM]}
        )
        signs = np.array(
            [1.0 * (games[HOME_TEAM] == x) - (games[AWAY_TEAM] == x) for x in teams]
        )
        design = np.vstack([signs, np.ones(len(games))]).T
        normal_matrix = design[is_played].T @ design[is_played] + np.diag(
            [*[1] * len(teams), 0]
        )
        predicted = design @ np.linalg.solve(
            normal_matrix, design[is_played].T @ spreads[is_played]
        )
        stddev = max(1, np.sqrt(np.mean((predicted - spreads)[is_played] ** 2)))

        for team, sign in zip(teams, signs):
            row, has_team = actual.pop((season, team)), sign != 0
            probs = list(
                map(NormalDist(0, stddev).cdf, (sign * predicted)[is_future & has_team])
            )
            wins = np.sum(is_played & has_team & ((spreads > 0) == (sign > 0)))
            assert row[2:5] == (np.sum(is_played & has_team), wins, len(probs))
            assert row.expected_wins == pytest.approx(wins + sum(probs), abs=0.005)
            assert_quantiles_match(row, probs, wins)
    assert not actual


def test_win_probability_is_50_percent_without_results(spark, tmp_path):
    folder = write_rows(
        tmp_path, "games", [game(n, RUN_DAY, "A", "B") for n in range(4)]
    )
    for row in season_win_projection(spark, folder, known_days=0).collect():
        assert row[2:] == (0, 0, 4, pytest.approx(2), 1, 2, 3)
