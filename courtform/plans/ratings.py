"""Team strength ratings computed from game results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import TOURING_CODE
from courtform.functions.columns import is_scored
from courtform.models.elo import EloParams, compute_weekly_elo
from courtform.models.power import fit_power_ratings
from courtform.models.projection import project_wins
from courtform.operators.components import connected_components
from courtform.operators.keyed import join_lookup
from courtform.operators.team_games import sides
from courtform.schema import AWAY_TEAM, HOME_TEAM
from courtform.sources.store import Store


def power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-season ratings in points, modelling spread as rating difference plus home advantage.

    All teams are fitted jointly, so ratings account for opponent strength. Ratings are lightly
    regularized towards 0 and sum to 0 in each season.
    """
    return fit_power_ratings(Store(spark, data_dir).games())


def season_win_projection(
    spark: SparkSession, data_dir: str, known_days: int = 60
) -> DataFrame:
    """Project each team's final win total and its interval as of ``known_days`` into the season.

    The interval is computed from the outcome distribution of the remaining games rather than by
    simulation, so it is deterministic.
    """
    return project_wins(Store(spark, data_dir).games(), known_days)


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' start-of-week Elo ratings and the home team's expected result per game.

    Every team starts a season at 1500. Ratings are updated only between weeks, so a game's result
    never leaks into its own row.
    """
    return compute_weekly_elo(Store(spark, data_dir).games(), EloParams())


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each season's schedule graph.

    Ratings are comparable only within a component. The touring code is excluded because many teams
    share it, so it would connect unrelated leagues.
    """
    has_touring_team = F.lit(TOURING_CODE).isin(F.col(HOME_TEAM), F.col(AWAY_TEAM))
    games = Store(spark, data_dir).games().filter(is_scored() & ~has_touring_team)
    roots = connected_components(games, HOME_TEAM, AWAY_TEAM, within=["season"])
    teams = (
        sides(games)
        .groupBy("season", F.col("teamTricode").alias("node"))
        .agg(F.count_if(F.col("side") == "home").alias("hosted"))
        .join(roots, ["season", "node"], "left")
        .selectExpr(
            "season", "node AS team", "coalesce(root, node) AS group_code", "hosted"
        )
    )
    component_sizes = teams.groupBy("season", "group_code").agg(
        F.count("*").alias("n_teams"), F.sum("hosted").alias("n_games")
    )
    return join_lookup(teams.drop("hosted"), component_sizes, ["season", "group_code"])
