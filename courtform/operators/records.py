"""A team's record going into each game: last ten games, streak and workload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored
from courtform.operators.keyed import join_lookup
from courtform.operators.series import lookback_max, position, lookback_last_n
from courtform.operators.team_games import TEAM_SEASON_KEY, build_result_series, sides


def is_win() -> Column:
    """Return whether the team won. A tie counts as an away win."""
    return (F.col("margin") > 0) | ((F.col("margin") == 0) & (F.col("side") == "away"))


def compute_recent_records(games: DataFrame) -> DataFrame:
    """Compute both teams' records for each scored game, using only the season's prior games.

    ``streak`` is positive for a winning streak and negative for a losing streak.
    """
    game_index = F.col("place")
    history = (
        build_result_series(games)
        .looking_back(place=position())
        .looking_back(
            last_ten=lookback_last_n(F.struct("margin", is_win().alias("won")), 10),
            last_win=lookback_max(F.when(is_win(), game_index)),
            last_loss=lookback_max(F.when(~is_win(), game_index)),
        )
        .rows()
    )
    records = history.selectExpr(
        "gameId",
        "side",
        *TEAM_SEASON_KEY,
        "date",
        "margin",
        "bigint(size(last_ten)) AS n_last_10",
        "bigint(size(filter(last_ten, game -> game.won))) AS wins_last_10",
        "try_divide(reduce(last_ten.margin, 0L, (a, b) -> a + b), n_last_10) AS margin_last_10",
        "coalesce(last_win, -1) - coalesce(last_loss, -1) AS streak",
    )
    return join_lookup(
        records, _count_games_last_week(games), [*TEAM_SEASON_KEY, "date"]
    )


def _count_games_last_week(games: DataFrame) -> DataFrame:
    """Count games in the seven days before each date. Daily pre-aggregation bounds the window."""
    daily_counts = (
        sides(games.filter(is_scored())).groupBy(*TEAM_SEASON_KEY, "date").count()
    )
    week_window = (
        Window.partitionBy(*TEAM_SEASON_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-7, -1)
    )
    n_games = F.coalesce(F.sum("count").over(week_window), F.lit(0))
    return daily_counts.select(
        *TEAM_SEASON_KEY, "date", n_games.alias("games_last_7_days")
    )
