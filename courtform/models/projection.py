"""Project each team's final win total from the first weeks of its season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored, spread, winner
from courtform.models.power import fit_power_ratings
from courtform.operators.keyed import join_lookup
from courtform.operators.successes import normal_cdf, poisson_binomial_quantiles
from courtform.schema import AWAY_TEAM, HOME_TEAM
from courtform.session import snapshot

TEAM_KEY = ["season", "team"]
WIN_QUANTILES = {"wins_p10": 0.1, "wins_p50": 0.5, "wins_p90": 0.9}
MIN_STDDEV = 1.0


def project_wins(games: DataFrame, known_days: int) -> DataFrame:
    """Return known game and win counts, and the mean and quantiles of final wins, per team-season.

    Ratings are fitted on the known games: those scored in a season's first ``known_days`` days.
    Each remaining game's spread is modeled as normal, with the rating difference plus the home
    advantage as its mean and the RMSE on the known games as its standard deviation. Actual scores
    of the remaining games are never used.
    """
    # All three broadcast tables have one row per season.
    cutoffs = games.groupBy("season").agg(
        F.date_add(F.min("GAME_DATE"), known_days).alias("cut")
    )
    games = games.join(F.broadcast(cutoffs), "season").selectExpr(
        "*", "GAME_DATE >= cut AS remains"
    )
    games = snapshot(games.filter(F.col("remains") | is_scored()))
    rated_games = snapshot(
        _with_expected_spread(games, fit_power_ratings(games.filter("NOT remains")))
    )

    known_games = rated_games.filter("NOT remains")
    season_mse = known_games.groupBy("season").agg(
        F.avg((spread() - F.col("expected")) ** 2).alias("mse")
    )
    home_win_prob = normal_cdf(
        F.col("expected") / F.greatest(F.sqrt("mse"), F.lit(MIN_STDDEV))
    )
    trials = (
        rated_games.filter("remains")
        .join(F.broadcast(season_mse), "season", "left")
        .withColumn("p", home_win_prob)
        .selectExpr(
            "season", f"stack(2, {HOME_TEAM}, p, {AWAY_TEAM}, 1 - p) AS (team, chance)"
        )
    )
    standings = (
        known_games.withColumn("team", F.explode(F.array(HOME_TEAM, AWAY_TEAM)))
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("n_known"),
            F.count_if(F.col("team") == winner(spread())).alias("known_wins"),
        )
    )
    joined = standings.join(
        poisson_binomial_quantiles(trials, TEAM_KEY, WIN_QUANTILES), TEAM_KEY, "full"
    ).fillna(0)
    return joined.selectExpr(
        *standings.columns,
        "n_trials AS n_remaining",
        "known_wins + mean AS expected_wins",
        *(f"known_wins + {name} AS {name}" for name in WIN_QUANTILES),
    )


def _with_expected_spread(games: DataFrame, ratings: DataFrame) -> DataFrame:
    home_advantages = ratings.select("season", "home_advantage").distinct()
    rated_games = games.join(F.broadcast(home_advantages), "season", "left")
    for team_col, rating_col in (
        (HOME_TEAM, "home_rating"),
        (AWAY_TEAM, "away_rating"),
    ):
        side_ratings = ratings.select(*TEAM_KEY, "rating").toDF(
            "season", team_col, rating_col
        )
        rated_games = join_lookup(rated_games, side_ratings, ["season", team_col])
    spread_expr = (
        "nvl(home_advantage, 0) + nvl(home_rating, 0) - nvl(away_rating, 0) AS expected"
    )
    return rated_games.selectExpr(*games.columns, spread_expr)
