"""DuckDB SQL fragments shared by the reference queries.

They favour clarity over performance: a weighted mean is a self-join with explicit weights.
"""

from collections.abc import Iterable, Mapping, Sequence

from courtform.defaults import CUTOFF, RUN_DAY, SPANS
from courtform.schema import AVERAGED_MEASURES, FAMILIES, MEASURES, RATIOS

KEY_SQL = "season, gameId, teamTricode"
CUTOFF_DATE = f"DATE '{CUTOFF}'"
SERIES_WINDOW = "PARTITION BY season, teamTricode ORDER BY date, gameId"


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each value and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def union_per_family(build_query) -> str:
    """Combine ``build_query(family)`` for all families with ``UNION ALL``."""
    return " UNION ALL ".join(f"({build_query(family)})" for family in FAMILIES)


def clean_box(family: str, prefix: str = "box_") -> str:
    """Select a family's box scores, replacing NaN with null."""
    measures = format_each("if(isnan({0}), NULL, {0}) AS {0}", MEASURES[family])
    return f"(SELECT row_id, {KEY_SQL}, {measures} FROM {prefix}{family})"


def deduplicated_box_sql(family: str, prefix: str = "box_") -> str:
    """Deduplicate a family's box scores, keeping the lowest ``row_id`` per key."""
    return f"""(SELECT * FROM {clean_box(family, prefix)}
        QUALIFY row_number() OVER (PARTITION BY {KEY_SQL} ORDER BY row_id) = 1)"""


def complete_boxes_sql(families: Sequence[str] = FAMILIES, prefix: str = "box_") -> str:
    """Inner join the deduplicated box scores of the given families."""
    tables = (deduplicated_box_sql(family, prefix) for family in families)
    first, *others = (f"(SELECT * EXCLUDE row_id FROM {table})" for table in tables)
    return f"(SELECT * FROM {first} {format_each(f'JOIN {{}} USING ({KEY_SQL})', others, ' ')})"


def team_games(
    families: Sequence[str],
    window: str = SERIES_WINDOW,
    prefix: str = "box_",
    games: str = "games",
) -> str:
    """Join complete box scores to their games, adding the series index ``n`` and ``rest`` days."""
    return f"""(
        SELECT *, row_number() OVER series - 1 AS n, date - lag(date) OVER series AS rest
        FROM (SELECT *, GAME_DATE AS date, HOME_TEAM_PTS - AWAY_TEAM_PTS AS spread
              FROM {complete_boxes_sql(families, prefix)} JOIN {games} USING (season, gameId))
        WINDOW series AS ({window}))"""


def weighted_means_sql(
    table: str,
    specs: Mapping[str, tuple[str, int]],
    shift: int = 1,
    series: Sequence[str] = ("season", "teamTricode"),
) -> str:
    """Add weighted means to ``table``; ``specs`` maps each output name to ``(column, span)``."""
    mean_exprs = []
    for name, (column, span) in specs.items():
        weight = f"pow({span - 1} / {span + 1}, here.n - there.n - {shift})"
        masked_weight = f"CASE WHEN there.{column} IS NOT NULL THEN {weight} END"
        mean_exprs.append(
            f"sum(there.{column} * {weight}) / sum({masked_weight}) AS {name}"
        )
    return f"""(
        SELECT * FROM {table} LEFT JOIN (
            SELECT {format_each("here.{}", series)}, here.n, {", ".join(mean_exprs)}
            FROM {table} here JOIN {table} there
              ON {format_each("here.{0} = there.{0}", series, " AND ")} AND there.n <= here.n - {shift}
            GROUP BY ALL
        ) USING ({", ".join(series)}, n))"""


def running_average_specs(
    measures: Sequence[str], spans: Sequence[int] = SPANS
) -> dict:
    """Build the ``specs`` argument of :func:`weighted_means_sql` for every span and measure."""
    return {
        f"running_avg_{name}_last_{span}": (name, span)
        for span in spans
        for name in measures
    }


def number(name: str) -> str:
    """Extract a JSON number from an ``entry``'s statistics, or null if missing or non-numeric."""
    path = f"'$.statistics.{name}'"
    return f"if(json_type(entry, {path}) IN {NUMBER_TYPES}, (entry ->> {path})::DOUBLE, NULL)"


def selected_entries_sql(agg_func: str = "min") -> str:
    """Unnest the entries of each game's valid response with the lowest or highest ``payload_id``."""
    measure_exprs = {
        family: ", ".join(map(number, names)) for family, names in MEASURES.items()
    }
    when_clauses = " ".join(
        f"WHEN '{family}' THEN [{exprs}]" for family, exprs in measure_exprs.items()
    )
    return f"""(
        SELECT *, entry ->> 'teamTricode' AS teamTricode, CASE family {when_clauses} END AS measures
        FROM (
            SELECT family, season, gameId, payload_id, fetched_at,
                   unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
            FROM (
                SELECT * FROM {RESPONSES} WHERE reason IS NULL
                QUALIFY payload_id = {agg_func}(payload_id) OVER (PARTITION BY family, season, gameId))
        ))"""


def deduplicated_entries_sql(agg_func: str = "min") -> str:
    """Deduplicate :func:`selected_entries_sql`, keeping each team's first entry in a response."""
    return f"""(SELECT * FROM {selected_entries_sql(agg_func)}
        QUALIFY row_number() OVER (PARTITION BY family, {KEY_SQL} ORDER BY entry_no) = 1)"""


def extra_fields_sql(entries: str) -> str:
    """Extend fetched ``entries`` with lists of the names and values of fields not in the schema."""
    schema_columns = union_per_family(
        lambda family: f"SELECT '{family}', column_name FROM (DESC box_{family})"
    )
    return f"""(
        WITH fetched AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM {entries}),
        members AS (
            SELECT f.id, family, 2 AS rank, key, value, type FROM fetched f, json_each(entry)
            UNION ALL
            SELECT f.id, family, 1, key, value, type
            FROM fetched f, json_each(entry -> 'statistics')
            WHERE json_type(entry, '$.statistics') = 'OBJECT'),
        extras AS (
            SELECT id, list(key ORDER BY key) AS names,
                list(if(type = 'VARCHAR', NULL, value)::DOUBLE ORDER BY key) AS numbers,
                list(if(type = 'VARCHAR', value ->> '$', NULL) ORDER BY key) AS texts
            FROM (FROM members QUALIFY rank = min(rank) OVER (PARTITION BY id, key))
            WHERE (type = 'VARCHAR' OR type IN {NUMBER_TYPES}) AND (family, key) NOT IN ({schema_columns})
            GROUP BY id)
        FROM fetched LEFT JOIN extras USING (id))"""


ALL_FIELDS = f"""family, if(id IS NULL, 'stored', 'fetched') AS origin, {KEY_SQL}, measures,
    {format_each("coalesce({0}, []) AS extra_{0}", ["names", "numbers", "texts"])}"""

NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

RESPONSES = """(
    SELECT *, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(document, '$.teams') IS DISTINCT FROM 'ARRAY' OR len(entries) = 0
            THEN 'no_teams'
        WHEN len([e FOR e IN entries IF json_type(e, '$.teamTricode') = 'VARCHAR']) < len(entries)
            THEN 'no_code'
    END AS reason
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
               json_extract(document, '$.teams[*]') AS entries
        FROM (SELECT DISTINCT * FROM payloads)))"""

_KEYS_BY_FAMILY = union_per_family(
    lambda family: f"SELECT '{family}' AS family, {KEY_SQL} FROM box_{family}"
)

STORED_ROWS = f"({_KEYS_BY_FAMILY})"

_LISTS_BY_FAMILY = union_per_family(
    lambda family: f"""SELECT '{family}' AS family, row_id, {KEY_SQL},
        [{", ".join(MEASURES[family])}] AS measures FROM {clean_box(family)}"""
)

MEASURE_LISTS = f"({_LISTS_BY_FAMILY})"

NEW_ENTRIES = f"(FROM {selected_entries_sql()} ANTI JOIN {STORED_ROWS} USING (family, season, gameId))"

PARSED_LOG = """(
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(GAME_ID, '[0-9]{1,18}') THEN GAME_ID::BIGINT END AS gameId,
        CASE WHEN regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_cast(GAME_DATE AS DATE) END AS date,
        coalesce(MATCHUP LIKE '% vs_ %', false) AS is_home,
        coalesce(MATCHUP LIKE '% @ %', false) AS is_away
    FROM game_log)"""

DEDUPLICATED_LINES = f"""(
    SELECT * FROM {PARSED_LOG} WHERE gameId IS NOT NULL AND date <> DATE '{RUN_DAY}'
    QUALIFY row_number() OVER (PARTITION BY season, gameId, TEAM_ID ORDER BY ingest_seq) = 1)"""

PAIRED_LINES = f"""(
    SELECT * FROM {DEDUPLICATED_LINES} WHERE is_home OR is_away
    WINDOW game AS (PARTITION BY season, gameId)
    QUALIFY sum(is_home::INT) OVER game = 1 AND sum(is_away::INT) OVER game = 1
        AND min(date) OVER game = max(date) OVER game)"""

LOGGED_GAMES = f"""(
    SELECT season, gameId, h.date AS GAME_DATE,
           h.TEAM_ABBREVIATION AS HOME_TEAM_ABBREVIATION, h.PTS AS HOME_TEAM_PTS,
           a.TEAM_ABBREVIATION AS AWAY_TEAM_ABBREVIATION, a.PTS AS AWAY_TEAM_PTS
    FROM {PAIRED_LINES} h JOIN {PAIRED_LINES} a USING (season, gameId)
    WHERE h.is_home AND a.is_away)"""

SIDES = """(
    SELECT gameId, season, GAME_DATE AS date, 'home' AS side, HOME_TEAM_ABBREVIATION AS teamTricode,
           HOME_TEAM_PTS AS scored, AWAY_TEAM_PTS AS conceded FROM games
    UNION ALL
    SELECT gameId, season, GAME_DATE, 'away', AWAY_TEAM_ABBREVIATION,
           AWAY_TEAM_PTS, HOME_TEAM_PTS FROM games)"""

RESULTS = f"""(
    SELECT *, teamTricode AS team, scored - conceded AS margin,
           scored > conceded OR (scored = conceded AND side = 'away') AS won,
           row_number() OVER ({SERIES_WINDOW}) - 1 AS n
    FROM {SIDES} WHERE scored - conceded IS NOT NULL)"""

FEATURES = f"""(
    WITH played AS MATERIALIZED {team_games(FAMILIES)}
    SELECT *, n AS game_count, rest AS time_between_games, (n > 82)::BIGINT AS playoff
    FROM {weighted_means_sql("played", running_average_specs(AVERAGED_MEASURES))})"""

FEATURE_NAMES = [
    *RATIOS,
    "game_count",
    "time_between_games",
    *running_average_specs(AVERAGED_MEASURES),
]
