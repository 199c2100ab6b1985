"""The results of :mod:`courtform.plans.results` in DuckDB SQL."""

from courtform.plans.common_sql import (
    CUTOFF_DATE,
    SERIES_WINDOW,
    RESULTS,
    weighted_means_sql,
)

_PRIOR_RESULTS = "results e WHERE e.season = r.season AND e.team = r.team AND e.n < r.n"

RECENT_GAMES_WINDOW = f"""
WITH results AS {RESULTS}
SELECT gameId, side, season, team, count(*) OVER ten AS n_last_10,
    count(*) FILTER (won) OVER ten AS wins_last_10, avg(margin) OVER ten AS margin_last_10,
    if(won_last, 1, -1)
        * (n - 1 - (SELECT coalesce(max(e.n), -1) FROM {_PRIOR_RESULTS} AND e.won <> won_last)) AS streak,
    (SELECT count(*) FROM {_PRIOR_RESULTS} AND r.date - e.date BETWEEN 1 AND 7) AS games_last_7_days
FROM (SELECT *, lag(won) OVER ({SERIES_WINDOW}) AS won_last FROM results) r
WINDOW ten AS ({SERIES_WINDOW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
"""

VENUE_FORM = f"""
WITH results AS {RESULTS},
venues AS (
    SELECT * EXCLUDE n,
        n - (SELECT coalesce(max(e.n), -1) FROM {_PRIOR_RESULTS} AND e.side <> r.side) AS stand_length,
        row_number() OVER (PARTITION BY season, team, side ORDER BY date, gameId) - 1 AS n
    FROM results r)
SELECT gameId, side, season, team, n AS venue_count, venue_form, stand_length
FROM {weighted_means_sql("venues", {"venue_form": ("margin", 10)}, series=["season", "team", "side"])}
"""

OPPONENT_ADJUSTED_FORM = f"""
WITH results AS {RESULTS}, forms AS {weighted_means_sql("results", {"form": ("margin", 25)})},
met AS (
    SELECT own.*, other.form AS opponent_form, coalesce(other.form, 0) AS strength
    FROM forms own JOIN forms other ON own.gameId = other.gameId AND own.side <> other.side)
SELECT gameId, side, season, team, form, opponent_form, schedule_strength,
    form + schedule_strength AS adjusted_form
FROM {weighted_means_sql("met", {"schedule_strength": ("strength", 25)})}
"""

HEAD_TO_HEAD_HISTORY = """
WITH meetings AS (
    SELECT gameId AS met_id, GAME_DATE AS met_on,
        unnest([HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION]) AS one,
        unnest([AWAY_TEAM_ABBREVIATION, HOME_TEAM_ABBREVIATION]) AS other,
        unnest([1, -1]) * (HOME_TEAM_PTS - AWAY_TEAM_PTS) AS margin
    FROM games WHERE HOME_TEAM_PTS - AWAY_TEAM_PTS IS NOT NULL)
SELECT gameId, count(margin) AS n_meetings, count(*) FILTER (margin > 0) AS n_ahead,
    avg(margin) AS mean_margin, first(margin ORDER BY met_on DESC, met_id DESC) AS last_margin,
    min(GAME_DATE - met_on) AS days_since_last
FROM games LEFT JOIN meetings
  ON one = HOME_TEAM_ABBREVIATION AND other = AWAY_TEAM_ABBREVIATION AND met_on < GAME_DATE
GROUP BY gameId
"""

WEEKLY_FORM_LEADERS = f"""
WITH results AS {RESULTS},
weeks AS (
    SELECT season, date_trunc('week', date)::DATE AS week_start, team, n + 1 AS n_games, form
    FROM {weighted_means_sql("results", {"form": ("margin", 10)}, shift=0)}
    QUALIFY n = max(n) OVER (PARTITION BY season, team, week_start))
SELECT season, week_start,
    (row_number() OVER (PARTITION BY season, week_start ORDER BY round(form, 6) DESC, team))::INT
        AS place,
    team, n_games, form
FROM weeks WHERE n_games >= 10 QUALIFY place <= 10
"""

SEASON_STANDINGS = f"""
SELECT *, row_number() OVER (
    PARTITION BY season ORDER BY win_share DESC, points_for - points_against DESC, team) AS place
FROM (
    SELECT season, team, count(*) AS n_games, count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses, count(*) FILTER (won AND side = 'home') AS home_wins,
        count(*) FILTER (won AND side = 'away') AS away_wins, sum(scored)::BIGINT AS points_for,
        sum(conceded)::BIGINT AS points_against, wins / n_games AS win_share
    FROM {RESULTS} GROUP BY season, team)
"""

HOME_AND_REST_ADVANTAGE = f"""
WITH rested AS (
    SELECT *, date - lag(date) OVER ({SERIES_WINDOW}) AS idle,
        CASE WHEN idle >= 3 THEN '3+' WHEN idle = 2 THEN '2' WHEN idle >= 0 THEN '0-1'
             ELSE 'first' END AS rest
    FROM {RESULTS})
SELECT coalesce(h.rest, 'all') AS home_rest, coalesce(a.rest, 'all') AS away_rest,
    count(*) AS n_games, avg(h.margin) AS mean_spread, stddev_pop(h.margin) AS sd_spread,
    avg((h.margin > 0)::INT) AS home_win_share
FROM rested h JOIN rested a USING (gameId) WHERE h.side = 'home' AND a.side = 'away'
GROUP BY CUBE (h.rest, a.rest) HAVING count(*) > 0
"""

SIMILAR_GAMES = f"""
WITH results AS {RESULTS},
forms AS {weighted_means_sql("results", {"attack": ("scored", 25), "defence": ("conceded", 25)})},
vectors AS (
    SELECT gameId, h.date, h.margin AS spread, [h.attack, h.defence, a.attack, a.defence] AS form
    FROM forms h JOIN forms a USING (gameId)
    WHERE h.side = 'home' AND a.side = 'away' AND h.n >= 10 AND a.n >= 10),
pairs AS (
    SELECT late.gameId, early.gameId AS neighbor_gameId,
        list_distance(late.form, early.form) AS distance, early.spread AS neighbor_spread
    FROM vectors late JOIN vectors early
      ON late.date >= {CUTOFF_DATE} AND early.date < {CUTOFF_DATE})
SELECT gameId,
    (row_number() OVER (PARTITION BY gameId ORDER BY distance, neighbor_gameId))::INT AS place,
    neighbor_gameId, distance, neighbor_spread
FROM pairs QUALIFY place <= 10
"""
