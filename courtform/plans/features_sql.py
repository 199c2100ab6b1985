"""The results of :mod:`courtform.plans.features` in DuckDB SQL."""

from courtform.defaults import SPANS
from courtform.operators.features import SCHEDULE_COLUMNS
from courtform.plans.common_sql import (
    FEATURES,
    SERIES_WINDOW,
    KEY_SQL,
    LOGGED_GAMES,
    NEW_ENTRIES,
    clean_box,
    complete_boxes_sql,
    format_each,
    deduplicated_entries_sql,
    number,
    running_average_specs,
    team_games,
    weighted_means_sql,
)
from courtform.plans.loading_sql import BOX_STORE_REPAIR, SEASON_GAMES_REFRESH
from courtform.schema import (
    ALL_MEASURES,
    AVERAGED_MEASURES,
    FAMILIES,
    MEASURES,
    RATIOS,
    SCHEMAS,
)

_TRADITIONAL_AVERAGES = running_average_specs(
    [m for m in MEASURES["traditional"] if m in AVERAGED_MEASURES]
)
_POINTS = running_average_specs(["points"])
_HISTORY = f"list((date, gameId)) OVER ({SERIES_WINDOW})"


def _averages_list_sql(span: int) -> str:
    return f"[{', '.join(running_average_specs(AVERAGED_MEASURES, [span]))}] AS running_avgs_last_{span}"


def _appended_box_cte(family: str, row_id: str = "entry_no") -> str:
    measure_exprs = ", ".join(f"{number(name)} AS {name}" for name in MEASURES[family])
    return f"""enlarged_{family} AS (
        FROM box_{family} UNION ALL BY NAME
        SELECT {row_id} AS row_id, {KEY_SQL}, {measure_exprs} FROM added WHERE family = '{family}')"""


def _repaired_box_cte(family: str) -> str:
    return f"""mended_{family} AS (
        SELECT kept.* EXCLUDE (family, action), {", ".join(MEASURES[family])}
        FROM kept JOIN box_{family} USING (row_id) WHERE family = '{family}')"""


def _features_sql(games_table: str) -> str:
    return f"""(
        WITH played AS MATERIALIZED {team_games(FAMILIES, games=games_table)}
        SELECT *, n AS game_count, rest AS time_between_games, n > 82 AS playoff
        FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES))})"""


def _row_diff_sql(
    before: str, after: str, join_key: str, exact_cols: list[str], float_cols: list[str]
) -> str:
    is_distinct = "a.{0} IS DISTINCT FROM b.{0}"
    predicates = dict.fromkeys(exact_cols, is_distinct)
    predicates |= dict.fromkeys(
        float_cols, f"coalesce(abs(a.{{0}} - b.{{0}}) > 1e-9, {is_distinct})"
    )
    diff_exprs = ", ".join(
        f"if({predicates[name].format(name)}, '{name}', NULL)"
        for name in sorted(predicates)
    )
    return f"""(
        SELECT {join_key},
            CASE WHEN a.gameId IS NULL THEN 'added' WHEN b.gameId IS NULL THEN 'removed'
                 ELSE 'changed' END AS change,
            [name FOR name IN [{diff_exprs}] IF name IS NOT NULL AND a.gameId = b.gameId] AS columns
        FROM {before} a FULL JOIN {after} b USING ({join_key}))"""


def _games_with_form_sql(games_table: str) -> str:
    form_template = (
        "max(form) FILTER (teamTricode = {0}_TEAM_ABBREVIATION) AS points_form_{0}"
    )
    return f"""(
        WITH played AS {team_games(FAMILIES, games=games_table)},
        forms AS (SELECT {KEY_SQL}, form FROM {weighted_means_sql("played", {"form": ("points", 10)})})
        SELECT {", ".join(SCHEMAS["games"].names)}, count(teamTricode) AS n_feature_rows,
            {format_each(form_template, ["home", "away"])}
        FROM {games_table} LEFT JOIN forms USING (season, gameId) GROUP BY ALL)"""


JOIN_BOX_FAMILIES = f"""
SELECT DISTINCT {KEY_SQL}, {", ".join(f"[{', '.join(MEASURES[name])}] AS {name}" for name in FAMILIES)}
FROM {clean_box(FAMILIES[0])} {format_each(f"JOIN {{}} USING ({KEY_SQL})", map(clean_box, FAMILIES[1:]), " ")}
"""

JOIN_COLOCATED_FAMILIES = JOIN_BOX_FAMILIES

TEAM_GAME_RESULTS = f"""
SELECT {KEY_SQL}, date, points, HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION,
    if(HOME_TEAM_PTS > AWAY_TEAM_PTS, HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION) AS winner,
    spread
FROM {team_games(["traditional"])}
"""

TEAM_FEATURES = f"""
SELECT {KEY_SQL}, {", ".join(RATIOS)}, date, game_count, time_between_games, playoff,
    {", ".join(map(_averages_list_sql, SPANS))}
FROM {FEATURES}
"""

TEAM_FEATURES_ONE_SPAN = f"""
WITH played AS MATERIALIZED {team_games(FAMILIES)}
SELECT {KEY_SQL}, {", ".join(RATIOS)}, date, greatest(n - 1, 0) AS game_count,
    rest AS time_between_games, (game_count > 82)::BIGINT AS playoff, {_averages_list_sql(25)}
FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES, [25]), shift=2)}
"""

FEATURE_STORE_ADD_SPAN = f"""
WITH played AS {team_games(["traditional"])}
SELECT {KEY_SQL}, fieldGoalsPercentage, threePointersPercentage, freeThrowsPercentage, date,
    n AS game_count, rest AS time_between_games, {", ".join(_TRADITIONAL_AVERAGES)}
FROM {weighted_means_sql("played", _TRADITIONAL_AVERAGES)}
"""

TEAM_FEATURES_INCREMENTAL = f"""
WITH added AS MATERIALIZED {NEW_ENTRIES}, {", ".join(map(_appended_box_cte, FAMILIES))},
played AS (
    SELECT *, ({KEY_SQL}) NOT IN (SELECT {KEY_SQL} FROM {team_games(FAMILIES)}) AS is_new
    FROM {team_games(FAMILIES, prefix="enlarged_")})
SELECT {KEY_SQL},
    CASE WHEN is_new THEN 'new' WHEN bool_or(is_new) OVER ({SERIES_WINDOW}) THEN 'restated'
         ELSE 'kept' END AS change,
    date, n AS game_count, rest AS time_between_games, (n > 82)::BIGINT AS playoff,
    {", ".join(_POINTS)}
FROM {weighted_means_sql("played", _POINTS)}
"""

TEAM_FEATURES_AFTER_CORRECTIONS = f"""
WITH added AS MATERIALIZED {deduplicated_entries_sql("max")},
{", ".join(_appended_box_cte(family, row_id="-1") for family in FAMILIES)},
earlier AS (SELECT {KEY_SQL}, [{", ".join(ALL_MEASURES)}] AS stored FROM {complete_boxes_sql()}),
played AS MATERIALIZED (
    SELECT *, stored IS DISTINCT FROM [{", ".join(ALL_MEASURES)}] AS differs
    FROM {team_games(FAMILIES, prefix="enlarged_")} LEFT JOIN earlier USING ({KEY_SQL}))
SELECT {KEY_SQL},
    CASE WHEN stored IS NULL THEN 'new' WHEN differs THEN 'corrected'
         WHEN bool_or(differs) OVER ({SERIES_WINDOW}) THEN 'restated' ELSE 'kept' END AS change,
    date, n AS game_count, rest AS time_between_games, (n > 82)::BIGINT AS playoff,
    [{", ".join(RATIOS)}] AS ratios, {", ".join(map(_averages_list_sql, SPANS))}
FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES))}
"""

TEAM_FEATURES_AFTER_INGEST = f"""
WITH added AS MATERIALIZED (FROM {NEW_ENTRIES} SEMI JOIN {LOGGED_GAMES} USING (season, gameId)),
{", ".join(map(_appended_box_cte, FAMILIES))}, refreshed AS ({SEASON_GAMES_REFRESH}),
earlier AS (SELECT {KEY_SQL}, date AS old_date, {_HISTORY} AS old_history FROM {team_games(FAMILIES)}),
played AS MATERIALIZED (
    SELECT *, {_HISTORY} AS history
    FROM {team_games(FAMILIES, prefix="enlarged_", games="refreshed")})
SELECT {KEY_SQL},
    CASE WHEN date IS NULL THEN 'removed' WHEN old_date IS NULL THEN 'new'
         WHEN date <> old_date THEN 'moved' WHEN history <> old_history THEN 'restated'
         ELSE 'kept' END AS change,
    fresh.* EXCLUDE ({KEY_SQL}, history)
FROM (
    SELECT {KEY_SQL}, history, date, n AS game_count, rest AS time_between_games,
        (n > 82)::BIGINT AS playoff, [{", ".join(RATIOS)}] AS ratios,
        {", ".join(map(_averages_list_sql, SPANS))}
    FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES))}) fresh
FULL JOIN earlier USING ({KEY_SQL})
"""

TEAM_FEATURES_AFTER_REPAIR = f"""
WITH kept AS MATERIALIZED (
    SELECT family, row_id, action, {KEY_SQL} FROM ({BOX_STORE_REPAIR})
    WHERE action IN ('kept', 'repaired')),
{", ".join(map(_repaired_box_cte, FAMILIES))},
earlier AS (
    SELECT {KEY_SQL}, list((date, gameId, false)) OVER ({SERIES_WINDOW}) AS old_history
    FROM {team_games(FAMILIES)}),
marked AS (
    SELECT *, ({KEY_SQL}) IN (SELECT {KEY_SQL} FROM kept WHERE action = 'repaired') AS is_mended
    FROM {team_games(FAMILIES, prefix="mended_")}),
played AS MATERIALIZED (
    SELECT *, list((date, gameId, is_mended)) OVER ({SERIES_WINDOW}) AS history FROM marked)
SELECT {KEY_SQL},
    CASE WHEN date IS NULL THEN 'removed' WHEN old_history IS NULL THEN 'new'
         WHEN is_mended THEN 'corrected' WHEN history <> old_history THEN 'restated'
         ELSE 'kept' END AS change,
    fresh.* EXCLUDE ({KEY_SQL}, history, is_mended)
FROM (
    SELECT {KEY_SQL}, history, is_mended, date, n AS game_count, rest AS time_between_games,
        (n > 82)::BIGINT AS playoff, [{", ".join(RATIOS)}] AS ratios,
        {", ".join(map(_averages_list_sql, SPANS))}
    FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES))}) fresh
FULL JOIN earlier USING ({KEY_SQL})
"""

_GAME_CHANGES = _row_diff_sql(
    "games", "refreshed", "season, gameId", SCHEMAS["games"].names[2:], []
)
_FLOAT_COLUMNS = [*RATIOS, *running_average_specs(AVERAGED_MEASURES)]
_FEATURE_CHANGES = _row_diff_sql(
    _features_sql("games"),
    _features_sql("refreshed"),
    KEY_SQL,
    SCHEDULE_COLUMNS,
    _FLOAT_COLUMNS,
)

PUBLISHED_CHANGES = f"""
WITH refreshed AS ({SEASON_GAMES_REFRESH})
SELECT table_name, {KEY_SQL}, change, "columns"
FROM (SELECT 'games' AS table_name, * FROM {_GAME_CHANGES}
      UNION ALL BY NAME SELECT 'team_features' AS table_name, * FROM {_FEATURE_CHANGES})
WHERE change <> 'changed' OR len("columns") > 0
"""

GAMES_FEATURES_PUBLISH = f"""
WITH refreshed AS ({SEASON_GAMES_REFRESH})
SELECT unnest(['pinned', 'interrupted']) AS reading, * FROM {_games_with_form_sql("games")}
UNION ALL SELECT 'finished', * FROM {_games_with_form_sql("refreshed")}
"""

LAGGED_RATIO_FEATURES = f"""
SELECT {KEY_SQL}, lag(gameId) OVER series AS previous_gameId,
    {format_each("lag({0}) OVER series AS prev_{0}", RATIOS)}
FROM {team_games(FAMILIES)} WINDOW series AS ({SERIES_WINDOW})
"""

LATEST_TEAM_FORM = f"""
WITH latest AS (
    SELECT *, max(n) OVER (PARTITION BY season, teamTricode) - n AS k FROM {team_games(FAMILIES)}
    QUALIFY season = first(season) OVER (PARTITION BY teamTricode ORDER BY date DESC, gameId DESC))
SELECT teamTricode, measure, season, count(*) AS n_games, max(date) AS last_date,
    {format_each('''sum(value * pow(1 - 2 / ({0} + 1), k))
        / sum(pow(1 - 2 / ({0} + 1), k)) FILTER (value IS NOT NULL) AS form_{0}''', SPANS)}
FROM (SELECT *, unnest({AVERAGED_MEASURES}) AS measure, unnest([{", ".join(AVERAGED_MEASURES)}]) AS value FROM latest)
GROUP BY ALL
"""

TEAM_FEATURES_CSV_EXPORT = TEAM_FEATURES
