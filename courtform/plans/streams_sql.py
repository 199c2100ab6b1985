"""The final results of :mod:`courtform.plans.streams` that DuckDB SQL can state."""

from courtform.defaults import SPANS
from courtform.plans.common_sql import (
    ALL_FIELDS,
    KEY_SQL,
    LOGGED_GAMES,
    MEASURE_LISTS,
    NEW_ENTRIES,
    RESPONSES,
    format_each,
    deduplicated_entries_sql,
    team_games,
    extra_fields_sql,
    weighted_means_sql,
)
from courtform.schema import FAMILIES

_FORM_AVERAGES = {f"points_form_{span}": ("points", span) for span in SPANS}

STREAM_GAME_PAIRING = f"SELECT * FROM {LOGGED_GAMES}"

STREAM_BOX_LOAD = f"""
SELECT family, season, gameId, payload_id, count(*) AS n_rows,
    sum(list_count(measures))::BIGINT AS n_values
FROM {NEW_ENTRIES} GROUP BY ALL
"""

STREAM_BOX_LOAD_ALL_FIELDS = f"""
SELECT 'loaded' AS stage, {ALL_FIELDS}
FROM (FROM {MEASURE_LISTS} UNION ALL BY NAME FROM {extra_fields_sql(NEW_ENTRIES)})
UNION ALL
SELECT 'corrected', {ALL_FIELDS}
FROM (FROM {MEASURE_LISTS} UNION ALL BY NAME FROM {extra_fields_sql(deduplicated_entries_sql("max"))})
QUALIFY row_number() OVER (PARTITION BY family, {KEY_SQL} ORDER BY row_id NULLS FIRST) = 1
"""

STREAM_BOX_ASSEMBLY = f"""
SELECT {KEY_SQL}, max(fetched_at) AS ready_at,
    {format_each("any_value(measures) FILTER (family = '{0}') AS {0}", FAMILIES)}
FROM {deduplicated_entries_sql()} GROUP BY {KEY_SQL} HAVING count(*) = {len(FAMILIES)}
"""

STREAM_TEAM_FORM = f"""
WITH played AS {team_games(["traditional"])}
SELECT season, teamTricode, n + 1 AS n_games, date AS last_date, gameId AS last_gameId,
    {", ".join(_FORM_AVERAGES)}
FROM {weighted_means_sql("played", _FORM_AVERAGES, shift=0)}
QUALIFY n = max(n) OVER (PARTITION BY season, teamTricode)
"""

STREAM_FETCH_HEALTH = f"""
SELECT family, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_responses, count(*) FILTER (attempt > 1) AS n_retries,
    count(reason) AS n_unusable, count(reason) FILTER (attempt >= 10) AS n_gave_up,
    count(reason) / count(*) AS failure_share
FROM {RESPONSES} GROUP BY ALL
"""
