"""The results of :mod:`courtform.plans.loading` in DuckDB SQL."""

from courtform.plans.common_sql import (
    ALL_FIELDS,
    KEY_SQL,
    LOGGED_GAMES,
    MEASURE_LISTS,
    NEW_ENTRIES,
    NUMBER_TYPES,
    RESPONSES,
    STORED_ROWS,
    selected_entries_sql,
    clean_box,
    format_each,
    deduplicated_box_sql,
    deduplicated_entries_sql,
    number,
    union_per_family,
    extra_fields_sql,
)
from courtform.schema import FAMILIES, MEASURES

_TRADITIONAL_MEASURES = MEASURES["traditional"]
_INGEST_STATES = ["present", "loaded", "failed", "unfetched"]
_UNNEST_FAMILIES = f"unnest({list(FAMILIES)}) AS family"
_NUMERIC_COLUMNS = ", ".join(
    f"{number(name)} AS {name}" for name in _TRADITIONAL_MEASURES
)
_MEASURES_BY_FAMILY = union_per_family(
    lambda family: f"SELECT '{family}' AS family, unnest({MEASURES[family]}) AS name"
)
_NORMALIZE_CODE_TEMPLATE = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

INGEST_SEASON = f"""
WITH stored AS {STORED_ROWS},
states AS (
    SELECT season, family, coalesce(n_rows, 0) AS n_rows, CASE
        WHEN (family, season, gameId) IN (SELECT family, season, gameId FROM stored) THEN 'present'
        WHEN n_rows IS NOT NULL THEN 'loaded'
        WHEN (family, season, gameId) IN (SELECT family, season, gameId FROM payloads) THEN 'failed'
        ELSE 'unfetched' END AS state
    FROM (SELECT season, gameId, {_UNNEST_FAMILIES} FROM {LOGGED_GAMES})
    LEFT JOIN (SELECT family, season, gameId, count(*) AS n_rows FROM {NEW_ENTRIES} GROUP BY ALL)
    USING (family, season, gameId))
SELECT season, family, count(state) AS n_games,
    {format_each("count(*) FILTER (state = '{0}') AS n_{0}", _INGEST_STATES)},
    (coalesce(sum(n_rows), 0) + coalesce(any_value(n_before), 0))::BIGINT AS rows_after
FROM (SELECT DISTINCT season, {_UNNEST_FAMILIES} FROM game_log)
LEFT JOIN states USING (season, family)
LEFT JOIN (SELECT season, family, count(*) AS n_before FROM stored GROUP BY ALL)
    USING (season, family)
GROUP BY season, family
"""

_INGESTED = f"{NEW_ENTRIES} SEMI JOIN {LOGGED_GAMES} USING (season, gameId)"

INGEST_ALL_FIELDS = f"""
SELECT {ALL_FIELDS} FROM (FROM {MEASURE_LISTS} UNION ALL BY NAME FROM {extra_fields_sql(_INGESTED)})
"""

BOX_LOAD_LEDGER = f"""
WITH runs AS (
    SELECT *, 1 + (fetched_at >= '2026-02-01 00:00:00+00')::INT
        + (fetched_at >= '2026-03-05 00:00:00+00')::INT AS run_no
    FROM {RESPONSES}),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN 'unusable'
        WHEN (family, season, gameId) IN (SELECT family, season, gameId FROM {STORED_ROWS})
            OR run_no > first(run_no) OVER game THEN 'present'
        WHEN payload_id = first(payload_id) OVER game THEN 'loaded' ELSE 'repeat' END AS outcome
    FROM runs
    WINDOW game AS (PARTITION BY family, season, gameId, reason ORDER BY run_no, payload_id)),
counted AS (
    SELECT payload_id, count(*) AS n_values
    FROM (SELECT payload_id, family, unnest(entries) AS entry FROM judged WHERE outcome = 'loaded')
    JOIN ({_MEASURES_BY_FAMILY}) USING (family)
    WHERE json_type(entry, '$.statistics.' || name) IN {NUMBER_TYPES} GROUP BY ALL)
SELECT payload_id, family, season, gameId, run_no, outcome,
    if(outcome = 'loaded', len(entries), 0) AS n_rows, coalesce(n_values, 0) AS n_values
FROM judged LEFT JOIN counted USING (payload_id)
"""

SEASON_GAMES_REFRESH = f"""
SELECT * FROM {LOGGED_GAMES}
UNION ALL BY NAME
SELECT * FROM games WHERE season NOT IN (SELECT season FROM game_log)
"""

BOX_SCORES_INCREMENTAL_LOAD = f"SELECT family, {KEY_SQL}, measures FROM {NEW_ENTRIES}"

UNINTERRUPTED_FIRST_LOAD = f"""
SELECT family, season, gameId, count(*) AS n_rows, sum(list_count(measures))::BIGINT AS n_values
FROM {selected_entries_sql()} SEMI JOIN {LOGGED_GAMES} USING (season, gameId)
GROUP BY ALL
"""

MISSING_BOX_SCORES = f"""
SELECT gameId, family, season, GAME_DATE
FROM (SELECT *, {_UNNEST_FAMILIES} FROM games) ANTI JOIN {STORED_ROWS} USING (family, season, gameId)
"""

BOX_SCORE_BACKLOG = f"""
WITH answered AS (
    SELECT family, season, gameId, count(*) - count(reason) AS n_usable, count(reason) AS n_refused,
        arg_max(reason, payload_id) AS last_reason, arg_max(attempt, payload_id) AS last_attempt
    FROM {RESPONSES} WHERE season IN (SELECT season FROM game_log) GROUP BY ALL),
known AS (
    FROM (SELECT *, {_UNNEST_FAMILIES} FROM ({SEASON_GAMES_REFRESH}))
    FULL JOIN answered USING (family, season, gameId))
SELECT family, season, gameId,
    CASE WHEN GAME_DATE IS NULL THEN 'no_game' WHEN last_attempt = 10 THEN 'gave_up'
         WHEN n_refused > 0 THEN 'failing'
         WHEN HOME_TEAM_PTS - AWAY_TEAM_PTS IS NULL THEN 'unplayed' ELSE 'unfetched' END AS state,
    coalesce(n_usable, 0) AS n_waiting, coalesce(n_refused, 0) AS n_unusable, last_reason
FROM known ANTI JOIN {STORED_ROWS} USING (family, season, gameId)
WHERE (GAME_DATE IS NULL) = (n_waiting > 0)
"""

BOX_STORE_NEW_FIELDS = f"""
SELECT 'stored' AS origin, * FROM {clean_box("traditional")}
UNION ALL BY NAME
SELECT 'fetched' AS origin, {KEY_SQL}, {_NUMERIC_COLUMNS},
    CASE WHEN json_type(entry, '$.statistics.minutes') = 'VARCHAR'
         THEN entry ->> '$.statistics.minutes' END AS minutes,
    {number("pointsBench")} AS pointsBench
FROM {NEW_ENTRIES} WHERE family = 'traditional'
"""

BOX_CORRECTIONS_UPSERT = f"""
WITH source AS (
    SELECT {KEY_SQL}, payload_id, {_NUMERIC_COLUMNS} FROM {deduplicated_entries_sql("max")} WHERE family = 'traditional')
SELECT {KEY_SQL},
    CASE WHEN row_id IS NULL THEN 'inserted'
         WHEN payload_id IS NULL THEN 'unchanged'
         WHEN {format_each("source.{0} IS DISTINCT FROM target.{0}", _TRADITIONAL_MEASURES, " OR ")} THEN 'updated'
         ELSE 'unchanged' END AS action,
    {format_each("if(payload_id IS NULL, target.{0}, source.{0}) AS {0}", _TRADITIONAL_MEASURES)}
FROM {deduplicated_box_sql("traditional")} target FULL JOIN source USING ({KEY_SQL})
"""

BOX_STORE_REPAIR = f"""
WITH matched AS (
    SELECT b.*, g.season AS game_season, [HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION] AS codes,
        [c FOR c IN codes IF {_NORMALIZE_CODE_TEMPLATE.format("c")} = {_NORMALIZE_CODE_TEMPLATE.format("teamTricode")}] AS alike,
        CASE WHEN list_contains(codes, teamTricode) THEN teamTricode
             WHEN len(alike) = 1 THEN alike[1] END AS team
    FROM {MEASURE_LISTS} b LEFT JOIN games g USING (gameId))
SELECT family, row_id,
    CASE WHEN game_season IS NULL THEN 'no_game' WHEN team IS NULL THEN 'no_team'
         WHEN row_id > min(row_id) OVER (PARTITION BY family, gameId, team) THEN 'repeat'
         WHEN season = game_season AND teamTricode = team THEN 'kept' ELSE 'repaired' END AS action,
    if(action = 'repaired', game_season, season) AS season, gameId,
    if(action = 'repaired', team, teamTricode) AS teamTricode, measures
FROM matched
"""

GAMES_CSV_EXPORT = """
SELECT gameId, row_number() OVER (PARTITION BY season ORDER BY gameId) - 1 AS row_index, season,
    GAME_DATE, HOME_TEAM_ABBREVIATION, HOME_TEAM_PTS, AWAY_TEAM_ABBREVIATION, AWAY_TEAM_PTS,
    HOME_TEAM_PTS - AWAY_TEAM_PTS AS spread
FROM games
"""
