"""The results of :mod:`courtform.plans.store_quality` in DuckDB SQL."""

from courtform.plans.common_sql import (
    SERIES_WINDOW,
    KEY_SQL,
    RESULTS,
    STORED_ROWS,
    clean_box,
    format_each,
    deduplicated_box_sql,
    union_per_family,
)
from courtform.schema import FAMILIES, MEASURES

_CONFLICT_TEMPLATE = "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END"
_IS_STORED_SQL = f"({KEY_SQL}) IN (SELECT {KEY_SQL} FROM box_{{0}}) AS {{0}}"
_COUNT_MEASURES = [
    name for name in MEASURES["traditional"] if name != "plusMinusPoints"
]

BOX_KEY_CONFLICTS = union_per_family(lambda family: f"""
    SELECT '{family}' AS family, {KEY_SQL}, count(*) AS n_rows, min(row_id) AS first_row_id,
        count(DISTINCT [{", ".join(MEASURES[family])}]) AS n_versions,
        concat_ws(',', {format_each(_CONFLICT_TEMPLATE, sorted(MEASURES[family]))}) AS differing
    FROM {clean_box(family)} GROUP BY {KEY_SQL} HAVING count(*) > 1""")

BOX_COVERAGE = f"""
SELECT season, team, count(*) AS n_games, {format_each("count(*) FILTER ({0}) AS n_{0}", FAMILIES)},
    count(*) FILTER ({" AND ".join(FAMILIES)}) AS n_complete,
    min(date) FILTER (NOT ({" AND ".join(FAMILIES)})) AS first_lost_date
FROM (SELECT *, {format_each(_IS_STORED_SQL, FAMILIES)} FROM {RESULTS})
GROUP BY season, team
"""

BOX_SCORE_CHECKS = f"""
SELECT row_id, rule, {KEY_SQL} FROM (
    SELECT *, unnest([
        CASE WHEN {format_each("{} < 0", _COUNT_MEASURES, " OR ")} THEN 'negative' END,
        CASE WHEN fieldGoalsMade > fieldGoalsAttempted OR threePointersMade > threePointersAttempted
             OR freeThrowsMade > freeThrowsAttempted THEN 'made_over_attempted' END,
        CASE WHEN points <> 2 * fieldGoalsMade + threePointersMade + freeThrowsMade
             THEN 'points_sum' END,
        CASE WHEN reboundsTotal <> reboundsOffensive + reboundsDefensive THEN 'rebounds_sum' END,
        CASE WHEN GAME_DATE IS NULL THEN 'no_game'
             WHEN teamTricode = HOME_TEAM_ABBREVIATION
                 THEN if(points <> HOME_TEAM_PTS, 'score_mismatch', NULL)
             WHEN teamTricode = AWAY_TEAM_ABBREVIATION
                 THEN if(points <> AWAY_TEAM_PTS, 'score_mismatch', NULL)
             ELSE 'wrong_team' END]) AS rule
    FROM {clean_box("traditional")} LEFT JOIN games USING (season, gameId))
WHERE rule IS NOT NULL
"""

BACKFILLED_ROWS = f"""
SELECT {KEY_SQL}, date, max(date) OVER stored - date AS days_behind,
    row_number() OVER stored - 1 AS stored_position,
    row_number() OVER ({SERIES_WINDOW}) - 1 AS date_position
FROM (SELECT *, GAME_DATE AS date FROM {deduplicated_box_sql("traditional")} JOIN games USING (season, gameId))
WINDOW stored AS (PARTITION BY season, teamTricode ORDER BY row_id)
QUALIFY days_behind > 0
"""

EXACT_DISTINCT_COUNTS = f"""
SELECT coalesce(family, 'all') AS family, coalesce(season, 'all') AS season, count(*) AS n_rows,
    count(DISTINCT gameId) AS games, count(DISTINCT teamTricode) AS teams,
    count(DISTINCT (gameId, teamTricode)) AS team_games
FROM {STORED_ROWS} stored GROUP BY CUBE (stored.family, stored.season)
"""
