"""Elo ratings with weekly updates.

Weeks must be processed in order, but seasons and the games within a week are independent. The n-th
week of every season therefore runs as one Spark job, so the job count depends on the number of
weeks rather than on data volume.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtform.functions.columns import is_scored, spread, week_start
from courtform.operators.keyed import join_lookup
from courtform.schema import AWAY_TEAM, GAME_KEY, HOME_TEAM
from courtform.session import checkpoint, new_scratch_path
from courtform.sources.parquet import read_table, write_table


@dataclass(frozen=True)
class EloParams:
    """Parameters of the weekly update ``k * mean(actual - expected) * min(n_games, max_games)``."""

    start: float = 1500.0
    home_advantage: float = 100.0
    scale: float = 400.0
    k: float = 20.0
    max_games: int = 5


def compute_weekly_elo(games_df: DataFrame, params: EloParams) -> DataFrame:
    """Return both teams' start-of-week ratings and the home win probability per scored game."""
    spark = games_df.sparkSession
    scratch_dir = new_scratch_path(spark, "elo")
    scored_df = games_df.filter(is_scored()).select(
        *GAME_KEY,
        week_start("GAME_DATE").alias("week"),
        F.col(HOME_TEAM).alias("home"),
        F.col(AWAY_TEAM).alias("away"),
        (spread() > 0).alias("home_won"),
    )
    week_no = F.row_number().over(Window.partitionBy("season").orderBy("week"))
    calendar_df = checkpoint(
        scored_df.select("season", "week").distinct().withColumn("week_no", week_no)
    )
    n_weeks = calendar_df.agg(F.max("week_no")).first()[0] or 0
    # The calendar is small enough to broadcast: one row per season and week.
    scored_df = scored_df.join(F.broadcast(calendar_df), ["season", "week"])

    matchups_df = scored_df.groupBy("week_no", "season", "home", "away").agg(
        F.count("*").alias("n_games"), F.count_if("home_won").alias("home_wins")
    )
    matchups_df = write_table(matchups_df, f"{scratch_dir}/meetings", by=["week_no"])

    # Materialize each week's ratings to truncate the lineage to a single week.
    ratings_df = scored_df.select(
        "season", F.col("home").alias("team"), F.lit(0.0).alias("rating")
    )
    ratings_df = write_table(ratings_df.limit(0), f"{scratch_dir}/ratings/week_no=1")
    for week in range(1, n_weeks):
        week_matchups_df = matchups_df.filter(F.col("week_no") == week).drop("week_no")
        updated_df = _update_ratings(ratings_df, week_matchups_df, params)
        ratings_df = write_table(
            updated_df, f"{scratch_dir}/ratings/week_no={week + 1}"
        )

    schema = StructType([*ratings_df.schema.fields, calendar_df.schema["week_no"]])
    history_df = read_table(spark, f"{scratch_dir}/ratings", schema)
    rated_df = _with_ratings(scored_df, history_df, ["season", "week_no"], params)
    return rated_df.select(*GAME_KEY, "home_rating", "away_rating", "home_expected")


def _with_ratings(
    games_df: DataFrame, ratings_df: DataFrame, join_keys: list[str], params: EloParams
) -> DataFrame:
    for side in ("home", "away"):
        side_ratings_df = ratings_df.withColumnsRenamed(
            {"team": side, "rating": f"{side}_rating"}
        )
        games_df = join_lookup(games_df, side_ratings_df, [*join_keys, side])
    exponent_sql = (
        f"(away_rating - home_rating - {params.home_advantage}D) / {params.scale}D"
    )
    games_df = games_df.fillna(float(params.start), ["home_rating", "away_rating"])
    return games_df.withColumn(
        "home_expected", F.expr(f"1 / (1 + pow(10, {exponent_sql}))")
    )


def _update_ratings(
    ratings_df: DataFrame, matchups_df: DataFrame, params: EloParams
) -> DataFrame:
    residuals_df = (
        _with_ratings(matchups_df, ratings_df, ["season"], params)
        .withColumn("upset", F.expr("home_wins - n_games * home_expected"))
        .selectExpr(
            "season",
            "n_games",
            "stack(2, home, upset, away, -upset) AS (team, surprise)",
        )
    )
    delta_sql = f"{params.k}D * least(sum(n_games), {params.max_games}) * sum(surprise) / sum(n_games)"
    new_rating = F.expr(
        f"coalesce(max(rating), {params.start}D) + coalesce({delta_sql}, 0)"
    )
    combined_df = ratings_df.unionByName(residuals_df, allowMissingColumns=True)
    return combined_df.groupBy("season", "team").agg(new_rating.alias("rating"))
