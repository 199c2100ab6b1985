"""Team form, records and standings computed from final scores only. Ties count as away wins."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtform.defaults import CUTOFF, WARM_UP_GAMES
from courtform.functions.columns import is_scored, spread, week_start
from courtform.operators.keyed import last_per_key, join_lookup, top_n_per_key
from courtform.operators.matchups import filter_warmed_up
from courtform.operators.neighbors import find_nearest_neighbors
from courtform.operators.records import is_win, compute_recent_records
from courtform.operators.series import Series, lookback_max, position
from courtform.operators.team_games import (
    GAME_ORDER,
    TEAM_SEASON_KEY,
    value_for_side,
    build_result_series,
    sides,
    with_schedule_features,
)
from courtform.operators.weighted_means import with_form_columns
from courtform.schema import AWAY_TEAM, HOME_TEAM
from courtform.session import checkpoint
from courtform.sources.store import Store

SIDE_COLUMNS = ["gameId", "side", "season", "teamTricode AS team"]
REST_BUCKET_EXPR = """CASE
    WHEN time_between_games IS NULL THEN 'first'
    WHEN time_between_games <= 1 THEN '0-1'
    WHEN time_between_games = 2 THEN '2'
    ELSE '3+' END"""


def recent_games_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last-ten record, streak and seven-day game count before every game.

    Unlike a weighted average, the rolling record ignores all but the last ten games. ``streak`` is
    positive for wins and negative for losses.
    """
    return compute_recent_records(Store(spark, data_dir).games()).selectExpr(
        *SIDE_COLUMNS,
        "n_last_10",
        "wins_last_10",
        "margin_last_10",
        "streak",
        "games_last_7_days",
    )


def venue_form(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """Compute home and away form separately, with the current home stand or road trip length.

    ``venue_form`` is the weighted mean margin of the team's earlier games on the same side.
    ``stand_length`` includes the current game.
    """
    games = Store(spark, data_dir).games()
    game_index = F.col("place")
    is_home = F.col("side") == "home"
    stand_length = game_index - F.coalesce("last_elsewhere", F.lit(-1))
    team_games = (
        build_result_series(games)
        .looking_back(place=position())
        .looking_back(
            last_home=lookback_max(F.when(is_home, game_index)),
            last_away=lookback_max(F.when(~is_home, game_index)),
        )
        .rows()
        .withColumn("last_elsewhere", F.expr("if(side = 'home', last_away, last_home)"))
        .select(
            *TEAM_SEASON_KEY,
            *GAME_ORDER,
            "side",
            "margin",
            stand_length.alias("stand_length"),
        )
    )
    venue_series = Series.of(
        team_games, [*TEAM_SEASON_KEY, "side"], GAME_ORDER, sized_by=sides(games)
    )
    rows = with_form_columns(
        venue_series.looking_back(venue_count=position()), span, venue_form="margin"
    ).rows()
    return rows.selectExpr(*SIDE_COLUMNS, "venue_count", "venue_form", "stand_length")


def opponent_adjusted_form(
    spark: SparkSession, data_dir: str, span: int = 25
) -> DataFrame:
    """Adjust form by adding strength of schedule, the weighted pre-game form of past opponents.

    A narrow win over a strong team can be more informative than a large win over a weak one. An
    opponent playing its first game is treated as average.
    """
    games = Store(spark, data_dir).games()
    game_window = Window.partitionBy("gameId")
    home_form, away_form = (
        value_for_side(side, "form").over(game_window) for side in ("home", "away")
    )
    opponent_form = F.when(F.col("side") == "home", away_form).otherwise(home_form)
    forms = with_form_columns(build_result_series(games), span, form="margin").rows()
    matchup_forms = forms.drop("scored", "conceded", "margin").withColumn(
        "opponent_form", opponent_form
    )
    series = Series.of(
        matchup_forms, TEAM_SEASON_KEY, GAME_ORDER, sized_by=sides(games)
    )
    rows = with_form_columns(
        series, span, schedule_strength="coalesce(opponent_form, 0)"
    ).rows()
    adjusted_form_expr = "form + schedule_strength AS adjusted_form"
    return rows.selectExpr(
        *SIDE_COLUMNS, "form", "opponent_form", "schedule_strength", adjusted_form_expr
    )


def head_to_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record before each game, from the home team's perspective.

    Games are pre-aggregated by team pair and date, so even the most frequent pair's window
    partition has at most one row per day.
    """
    pair_key = ["first_team", "second_team"]
    sign = F.col("sign")
    games = Store(spark, data_dir).games()
    games = games.withColumns(
        {
            "first_team": F.least(HOME_TEAM, AWAY_TEAM),
            "second_team": F.greatest(HOME_TEAM, AWAY_TEAM),
            "sign": F.when(F.col(HOME_TEAM) < F.col(AWAY_TEAM), 1).otherwise(-1),
        }
    )
    margin = sign * spread()
    daily_aggs = {
        "n_meetings": F.count(margin),
        "first_ahead": F.count_if(margin > 0),
        "second_ahead": F.count_if(margin < 0),
        "total": F.sum(margin),
    }
    game_result = F.when(
        is_scored(), F.struct("GAME_DATE", "gameId", margin.alias("margin"))
    )
    pair_window = Window.partitionBy(*pair_key).orderBy("GAME_DATE")
    prior_days_window = pair_window.rowsBetween(Window.unboundedPreceding, -1)
    history = (
        games.groupBy(*pair_key, "GAME_DATE")
        .agg(
            *(expr.alias(name) for name, expr in daily_aggs.items()),
            F.max(game_result).alias("latest"),
        )
        .select(
            *pair_key,
            "GAME_DATE",
            *(
                F.coalesce(F.sum(name).over(prior_days_window), F.lit(0)).alias(name)
                for name in daily_aggs
            ),
            F.max("latest").over(prior_days_window).alias("latest"),
        )
    )
    return join_lookup(games, history, [*pair_key, "GAME_DATE"]).selectExpr(
        "gameId",
        "n_meetings",
        "if(sign > 0, first_ahead, second_ahead) AS n_ahead",
        "try_divide(sign * total, n_meetings) AS mean_margin",
        "sign * latest.margin AS last_margin",
        "bigint(datediff(GAME_DATE, latest.GAME_DATE)) AS days_since_last",
    )


def weekly_form_leaders(
    spark: SparkSession, data_dir: str, span: int = 10, top: int = 10
) -> DataFrame:
    """Return the top teams by end-of-week form, among those past warm-up that played that week.

    Weeks start on Monday, and form includes that week's games. Form is rounded to six decimals and
    ties are broken by team code, so floating-point error does not affect the ranking.
    """
    series = build_result_series(Store(spark, data_dir).games()).looking_back(
        game_count=position()
    )
    forms = with_form_columns(series, span, shift=0, form="margin").rows()
    team_week_key = [*TEAM_SEASON_KEY, "week_start"]
    n_games = F.col("game_count") + 1
    forms = forms.withColumns({"week_start": week_start("date"), "n_games": n_games})
    eligible_forms = forms.filter(n_games >= WARM_UP_GAMES).select(
        *team_week_key, "n_games", "form"
    )
    end_of_week_forms = last_per_key(eligible_forms, team_week_key, "n_games")
    sort_order = [F.round("form", 6).desc(), "teamTricode"]
    leaders = top_n_per_key(
        end_of_week_forms, ["season", "week_start"], sort_order, top
    )
    return leaders.selectExpr(
        "season", "week_start", "place", "teamTricode AS team", "n_games", "form"
    )


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by win rate, then point differential, then team code.

    Only games with both scores count. The number of teams per season is unbounded, so ranks are
    assigned with a :class:`Series` rather than a single window.
    """
    is_home = F.col("side") == "home"
    records = checkpoint(
        sides(Store(spark, data_dir).games().filter(is_scored()))
        .groupBy("season", F.col("teamTricode").alias("team"))
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(~is_win()).alias("losses"),
            F.count_if(is_win() & is_home).alias("home_wins"),
            F.count_if(is_win() & ~is_home).alias("away_wins"),
            F.sum("scored").alias("points_for"),
            F.sum("conceded").alias("points_against"),
        )
        .withColumn("win_share", F.col("wins") / F.col("n_games"))
    )
    sort_order = [
        F.desc("win_share"),
        F.expr("points_for - points_against").desc(),
        "team",
    ]
    ranked = (
        Series.of(records, ["season"], sort_order).looking_back(ahead=position()).rows()
    )
    return ranked.select(*records.columns, (F.col("ahead") + 1).alias("place"))


def home_and_rest_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the spread by home and away rest days, with subtotals labelled ``all``.

    This shows how much of the home advantage is explained by away-team fatigue. A team's first game
    of a season falls in the ``first`` bucket.
    """
    rest_bucket = F.expr(REST_BUCKET_EXPR)
    return (
        with_schedule_features(build_result_series(Store(spark, data_dir).games()))
        .rows()
        .groupBy("gameId")
        .agg(
            value_for_side("home", rest_bucket).alias("home_rest"),
            value_for_side("away", rest_bucket).alias("away_rest"),
            value_for_side("home", "margin").alias("spread"),
        )
        .cube("home_rest", "away_rest")
        .agg(
            F.count("*").alias("n_games"),
            F.avg("spread").alias("mean_spread"),
            F.stddev_pop("spread").alias("sd_spread"),
            F.avg((F.col("spread") > 0).cast("double")).alias("home_win_share"),
        )
        .fillna("all")
    )


def similar_games(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    span: int = 25,
    k: int = 10,
) -> DataFrame:
    """Find the ``k`` nearest pre-cutoff neighbors of each game on or after the cutoff.

    A game's feature vector holds both teams' weighted means of points scored and conceded. The
    neighbors' spreads show the outcomes of similar matchups.
    """
    series = build_result_series(Store(spark, data_dir).games()).looking_back(
        game_count=position()
    )
    forms = with_form_columns(series, span, attack="scored", defence="conceded").rows()
    feature_exprs = {
        f"{side}_{form}": value_for_side(side, form)
        for side in ("home", "away")
        for form in ("attack", "defence")
    }
    games = checkpoint(
        filter_warmed_up(forms)
        .groupBy("gameId", "date")
        .agg(
            value_for_side("home", "margin").alias("spread"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .dropna()
    )
    query_games = games.filter(F.col("date") >= cutoff)
    candidate_games = games.filter(F.col("date") < cutoff)
    neighbors = find_nearest_neighbors(
        query_games, candidate_games, "gameId", list(feature_exprs), k
    )
    return neighbors.selectExpr(
        "gameId",
        "place",
        "neighbor.gameId AS neighbor_gameId",
        "distance",
        "neighbor.spread AS neighbor_spread",
    )
