"""The results of :mod:`courtform.plans.ratings` that DuckDB SQL can state."""

SCHEDULE_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT season, unnest([HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION]) AS team,
        unnest([AWAY_TEAM_ABBREVIATION, HOME_TEAM_ABBREVIATION]) AS other
    FROM games
    WHERE HOME_TEAM_PTS - AWAY_TEAM_PTS IS NOT NULL
      AND 'TOUR' NOT IN (HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION)),
reach AS (
    SELECT season, team, team AS other FROM links
    UNION
    SELECT reach.season, reach.team, links.other
    FROM reach JOIN links ON links.season = reach.season AND links.team = reach.other)
SELECT season, team, group_code, count(*) OVER linked AS n_teams,
    (sum(played) OVER linked / 2)::BIGINT AS n_games
FROM (SELECT season, team, min(other) AS group_code FROM reach GROUP BY ALL)
JOIN (SELECT season, team, count(*) AS played FROM links GROUP BY ALL) USING (season, team)
WINDOW linked AS (PARTITION BY season, group_code)
"""
