"""The results of :mod:`courtform.plans.form` in DuckDB SQL."""

from courtform.defaults import SPANS
from courtform.plans.common_sql import (
    SERIES_WINDOW,
    KEY_SQL,
    SIDES,
    format_each,
    running_average_specs,
    team_games,
    weighted_means_sql,
)

_PLAYED = team_games(["traditional"])
_CAREER_AVERAGES = running_average_specs(["points", "plusMinusPoints"])
_DIFFERENCE_TEMPLATE = (
    "if(h.{0} IS NULL AND a.{0} IS NULL, NULL, coalesce(h.{0}, 0) - coalesce(a.{0}, 0))"
)
_WEIGHT = "pow(9 / 11, last_n - n)"


def _warmed_up_sides_ctes(mean_specs: dict) -> str:
    return f"""played AS {_PLAYED},
    warm AS (SELECT *, n AS game_count, rest AS time_between_games
             FROM {weighted_means_sql("played", mean_specs)} WHERE n >= 10),
    h AS (FROM warm WHERE teamTricode = HOME_TEAM_ABBREVIATION),
    a AS (FROM warm WHERE teamTricode = AWAY_TEAM_ABBREVIATION)"""


def _rate_sql(numerator: str, denominator: str) -> str:
    filtered_window = f"FILTER ({numerator} + {denominator} IS NOT NULL) OVER earlier"
    return f"sum({numerator}) {filtered_window} / nullif(sum({denominator}) {filtered_window}, 0)"


PREGAME_SCORING_EDGE = f"""
WITH {_warmed_up_sides_ctes({"form": ("points", 10)})}
SELECT gameId, h.season, h.GAME_DATE, h.teamTricode AS home_team, a.teamTricode AS away_team,
    h.form AS home_form, a.form AS away_form, {_DIFFERENCE_TEMPLATE.format("form")} AS edge, h.spread
FROM h JOIN a USING (gameId)
"""

SIDE_DIFFERENCES = f"""
WITH {_warmed_up_sides_ctes({"points_form": ("points", 10)})}
SELECT gameId, h.n IS NOT NULL AS has_home, a.n IS NOT NULL AS has_away,
    {format_each(_DIFFERENCE_TEMPLATE + " AS diff_{0}", ["game_count", "time_between_games"])},
    {format_each(_DIFFERENCE_TEMPLATE + " AS diff_{0}", ["fieldGoalsPercentage", "points_form"])}
FROM h FULL JOIN a USING (gameId)
"""

UNPLAYED_GAME_FEATURES = f"""
SELECT gameId, side, season, team, GAME_DATE, count(n) AS game_count,
    GAME_DATE - max(played_on) AS rest_days,
    sum(points * {_WEIGHT}) / sum({_WEIGHT}) FILTER (points IS NOT NULL) AS points_form,
    sum(margin * {_WEIGHT}) / sum({_WEIGHT}) FILTER (margin IS NOT NULL) AS margin_form
FROM (
    SELECT s.gameId, side, s.season, s.teamTricode AS team, s.date AS GAME_DATE,
        p.date AS played_on, n, max(n) OVER (PARTITION BY s.gameId, side) AS last_n,
        points, plusMinusPoints AS margin
    FROM {SIDES} s LEFT JOIN {_PLAYED} p
      ON s.season = p.season AND s.teamTricode = p.teamTricode AND p.date < s.date
    WHERE scored IS NULL AND conceded IS NULL)
GROUP BY gameId, side, season, team, GAME_DATE
"""

CROSS_SEASON_FORM = f"""
WITH played AS {team_games(["traditional"], "PARTITION BY teamTricode ORDER BY date, gameId")}
SELECT {KEY_SQL}, n AS career_count, {", ".join(_CAREER_AVERAGES)}
FROM {weighted_means_sql("played", _CAREER_AVERAGES, series=["teamTricode"])}
"""

SEASON_TO_DATE_RATIOS = f"""
SELECT {KEY_SQL},
    {_rate_sql("fieldGoalsMade", "fieldGoalsAttempted")} AS field_goal_rate,
    {_rate_sql("threePointersMade", "threePointersAttempted")} AS three_point_rate,
    {_rate_sql("freeThrowsMade", "freeThrowsAttempted")} AS free_throw_rate,
    {_rate_sql("fieldGoalsMade + 0.5 * threePointersMade", "fieldGoalsAttempted")} AS effective_rate,
    {_rate_sql("points", "2 * (fieldGoalsAttempted + 0.44 * freeThrowsAttempted)")}
        AS true_shooting_rate,
    {_rate_sql("assists", "turnovers")} AS assists_per_turnover
FROM {_PLAYED} WINDOW earlier AS ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

SPAN_BACKTEST = f"""
WITH {_warmed_up_sides_ctes({f"form_{span}": ("plusMinusPoints", span) for span in SPANS})}
SELECT span, season, count(*) AS n_games, avg(miss) AS bias, avg(abs(miss)) AS mae,
    avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT h.season, unnest({list(SPANS)}) AS span,
             unnest([{format_each("h.form_{0} - a.form_{0}", SPANS)}]) - h.spread AS miss
      FROM h JOIN a USING (gameId))
WHERE miss IS NOT NULL GROUP BY ALL
"""

EXACT_FORM_SHARES = f"""
WITH {_warmed_up_sides_ctes({"points_form": ("points", 25)})}
SELECT {KEY_SQL}, points_form, cume_dist() OVER ranked AS at_most,
    (rank() OVER ranked - 1) / count(*) OVER (PARTITION BY season) AS below
FROM warm WHERE points_form IS NOT NULL
WINDOW ranked AS (PARTITION BY season ORDER BY round(points_form, 9))
"""
