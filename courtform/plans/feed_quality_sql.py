"""The results of :mod:`courtform.plans.feed_quality` in DuckDB SQL."""

from courtform.defaults import RUN_DAY
from courtform.plans.common_sql import (
    DEDUPLICATED_LINES,
    NUMBER_TYPES,
    PAIRED_LINES,
    PARSED_LOG,
    RESPONSES,
)
from courtform.schema import FAMILY_BY_MEASURE

TEAM_LOOKUP = """
SELECT DISTINCT ingest_seq, TEAM_ID, TEAM_ABBREVIATION, abbreviation,
    CASE WHEN id IS NULL THEN 'unknown'
         WHEN abbreviation = TEAM_ABBREVIATION THEN 'same' ELSE 'different' END AS status
FROM game_log LEFT JOIN teams ON id = TEAM_ID
"""

GAME_LOG_REJECTS = f"""
SELECT line.ingest_seq,
    CASE WHEN line.gameId IS NULL THEN 'bad_id'
         WHEN line.date IS NULL THEN 'bad_date'
         WHEN line.date = DATE '{RUN_DAY}' THEN 'run_day'
         WHEN line.ingest_seq <> kept.ingest_seq
             THEN if(line.PTS IS DISTINCT FROM kept.PTS, 'revised', 'repeat')
         WHEN NOT (line.is_home OR line.is_away) THEN 'no_role'
         ELSE 'unpaired' END AS reason,
    line.season, line.GAME_ID, line.TEAM_ID, line.GAME_DATE, line.MATCHUP
FROM {PARSED_LOG} line LEFT JOIN {DEDUPLICATED_LINES} kept USING (season, gameId, TEAM_ID)
WHERE line.ingest_seq NOT IN (SELECT ingest_seq FROM {PAIRED_LINES})
"""

PLAYOFF_FLAG_AUDIT = f"""
SELECT season, season_type, (place >= 84)::BIGINT AS playoff, count(*) AS n_team_games,
    count(DISTINCT TEAM_ABBREVIATION) AS n_teams, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY season, TEAM_ABBREVIATION ORDER BY date, gameId, ingest_seq) AS place
    FROM (FROM {PAIRED_LINES} WHERE is_home UNION ALL FROM {PAIRED_LINES} WHERE is_away))
GROUP BY ALL
"""

PAYLOAD_QUARANTINE = f"""
SELECT payload_id, family, season, gameId, attempt, reason,
    coalesce(strlen(body), 0) AS body_bytes,
    bool_or(reason IS NULL) OVER (PARTITION BY family, season, gameId) AS recovered
FROM {RESPONSES}
QUALIFY reason IS NOT NULL
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH entries AS (
    SELECT family, season, fetched_at, json_extract(unnest(entries), '$.statistics') AS statistics
    FROM {RESPONSES} WHERE reason IS NULL),
totals AS (SELECT family, season, count(*) AS n_entries FROM entries GROUP BY ALL),
known AS (SELECT unnest({list(FAMILY_BY_MEASURE)}) AS field, unnest({list(FAMILY_BY_MEASURE.values())}) AS family),
seen AS (
    SELECT family, season, field, count(*) AS n_present, min(fetched_at) AS first_seen,
        count(*) FILTER (json_type(value) IN {NUMBER_TYPES}) AS n_numeric
    FROM (SELECT *, unnest(json_keys(statistics)) AS field,
                 unnest(json_extract(statistics, '$.*')) AS value
          FROM entries WHERE json_type(statistics) = 'OBJECT')
    GROUP BY ALL)
SELECT family, season, field, coalesce(declared, false) AS declared, n_entries,
    coalesce(n_present, 0) AS n_present, coalesce(n_numeric, 0) AS n_numeric, first_seen
FROM (SELECT family, season, field, true AS declared FROM totals JOIN known USING (family))
FULL JOIN seen USING (family, season, field)
JOIN totals USING (family, season)
"""
