"""Time series of games for each team and season.

Rows are ordered by date and game id rather than by ingestion order, so a backfilled box score
sorts chronologically instead of being treated as the latest game.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored
from courtform.operators.box_scores import deduplicate_box_scores, join_game_details
from courtform.operators.series import (
    Lookback,
    Series,
    lookback_max,
    position,
    lookback_lag,
)
from courtform.operators.weighted_means import WeightedMeanSpec, with_weighted_means
from courtform.schema import AWAY_POINTS, AWAY_TEAM, GAME_KEY, HOME_POINTS, HOME_TEAM

TEAM_SEASON_KEY = ["teamTricode", "season"]
GAME_ORDER = ["date", "gameId"]


def sides(games: DataFrame) -> DataFrame:
    """Unpivot each game to one row per ``side``, with team code and points scored and conceded."""

    def build_side_struct(
        side: str, team_col: str, scored_col: str, conceded_col: str
    ) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.col(team_col).alias("teamTricode"),
            F.col(scored_col).alias("scored"),
            F.col(conceded_col).alias("conceded"),
            (F.col(scored_col) - F.col(conceded_col)).alias("margin"),
        )

    home = build_side_struct("home", HOME_TEAM, HOME_POINTS, AWAY_POINTS)
    away = build_side_struct("away", AWAY_TEAM, AWAY_POINTS, HOME_POINTS)
    return games.select(
        *GAME_KEY, F.col("GAME_DATE").alias("date"), F.inline(F.array(home, away))
    )


def value_for_side(side: str, column: Column | str) -> Column:
    """Return an aggregate expression that selects one side's value from a game's two rows."""
    value = F.col(column) if isinstance(column, str) else column
    return F.any_value(F.when(F.col("side") == side, value), True)


def build_result_series(games: DataFrame) -> Series:
    """Build a series of results per team and season from the games that have both scores."""
    return Series.of(sides(games.filter(is_scored())), TEAM_SEASON_KEY, GAME_ORDER)


def build_box_series(
    box_scores: DataFrame,
    games: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = tuple(TEAM_SEASON_KEY),
) -> Series:
    """Build a series of ``measures`` from one family's deduplicated box scores that match a game.

    The series is partitioned by ``keys``, which default to team and season.
    """
    joined = join_game_details(
        deduplicate_box_scores(box_scores, *measures).drop("row_id"), games
    )
    return Series.of(joined, keys, GAME_ORDER, sized_by=box_scores)


def with_schedule_features(series: Series, **extra_lookbacks: Lookback) -> Series:
    """Add ``game_count``, the number of earlier games, and ``time_between_games`` in days.

    Any ``extra_lookbacks`` are computed in the same pass.
    """
    rest_days = F.datediff("date", "time_between_games").cast("long")
    series = series.looking_back(
        game_count=position(),
        time_between_games=lookback_lag("date"),
        **extra_lookbacks
    )
    return series.map(lambda df: df.withColumn("time_between_games", rest_days))


def compute_form_as_of(
    history: DataFrame,
    fixtures: DataFrame,
    spec: WeightedMeanSpec,
    sized_by: DataFrame | None = None,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute team form for each side in ``fixtures`` from the season's games before its date.

    ``history`` has one row per team-game with the values to average. The result has the fixture
    columns, ``game_count``, ``time_between_games``, the means, and the ``latest`` columns from the
    most recent prior game. This as-of join needs no range condition: each fixture is unioned into
    its team's series and sorted just before that day's games, where it picks up the running values
    without counting as a game.
    """
    is_played = F.isnotnull(spec.column)
    last_game = lookback_max(F.when(is_played, F.struct(*GAME_ORDER, *latest)))
    sizing_keys = (history if sized_by is None else sized_by).select(*TEAM_SEASON_KEY)
    series = Series.of(
        history.unionByName(fixtures, allowMissingColumns=True).withColumn(
            "_played", is_played
        ),
        TEAM_SEASON_KEY,
        ["date", "_played", "gameId", "side"],
        sized_by=sizing_keys.unionByName(fixtures.select(*TEAM_SEASON_KEY)),
    ).looking_back(game_count=position(is_played), _last=last_game)
    rest_days = (
        F.datediff("date", "_last.date").cast("long").alias("time_between_games")
    )
    last_game_cols = (F.col("_last")[name].alias(name) for name in latest)
    fixture_rows = with_weighted_means(series, spec).rows().filter(~F.col("_played"))
    return fixture_rows.select(
        *fixtures.columns, "game_count", rest_days, spec.column, *last_game_cols
    )
