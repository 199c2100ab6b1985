"""The results of :mod:`courtform.plans.matrix` that DuckDB SQL can state."""

from courtform.plans.common_sql import (
    CUTOFF_DATE,
    FEATURE_NAMES,
    FEATURES,
    SIDES,
    format_each,
)
from courtform.schema import RATIOS

_FEATURE_ARRAY_COLUMNS = ["features_home", "features_away", "features_diff"]
_STANDARDIZE_TEMPLATE = (
    "list(({0} - mean_{0}) / if(sd_{0} < 1e-9, 1, sd_{0}) ORDER BY place) AS {0}"
)
_OUT_OF_FOLD_MARGINS = "margins m WHERE teamTricode = {0}_TEAM_ABBREVIATION AND m.fold IS DISTINCT FROM g.fold"
_TARGET_ENCODING_TEMPLATE = f"""(SELECT count(*) FROM {_OUT_OF_FOLD_MARGINS}) AS {{0}}_n_games,
    coalesce((SELECT avg(margin) FROM {_OUT_OF_FOLD_MARGINS}), 0) AS {{0}}_strength"""
_LABELS = "home_team_index, away_team_index, spread, playoff"

_MATCHUPS = f"""(
    WITH warm AS (
        SELECT *, [{", ".join(FEATURE_NAMES)}]::DOUBLE[] AS features FROM {FEATURES} WHERE n >= 10),
    {format_each('''{0} AS (
        SELECT *, dense_rank() OVER (ORDER BY teamTricode) - 1 AS {0}_team_index
        FROM warm WHERE teamTricode = {0}_TEAM_ABBREVIATION)''', ["home", "away"])}
    SELECT gameId, home.features AS features_home, away.features AS features_away,
        [if(coalesce(p[1], p[2]) IS NULL, NULL, coalesce(p[1], 0) - coalesce(p[2], 0))
         FOR p IN list_zip(home.features, away.features)] AS features_diff,
        home_team_index, away_team_index, home.spread, home.playoff,
        home.date < {CUTOFF_DATE} AS train
    FROM home JOIN away USING (gameId))"""

MATCHUP_MATRIX = f"SELECT * EXCLUDE train FROM {_MATCHUPS}"

TRAINING_SET = f"""
WITH labelled AS MATERIALIZED (FROM {_MATCHUPS} WHERE spread IS NOT NULL),
cells AS (
    SELECT gameId, train, generate_subscripts(features_home, 1) AS place,
        {format_each("unnest({0}) AS {0}", _FEATURE_ARRAY_COLUMNS)}
    FROM labelled),
moments AS (
    SELECT place, {format_each("avg({0}) AS mean_{0}, stddev_pop({0}) AS sd_{0}", _FEATURE_ARRAY_COLUMNS)}
    FROM cells WHERE train GROUP BY place),
scaled AS (
    SELECT gameId, {format_each(_STANDARDIZE_TEMPLATE, _FEATURE_ARRAY_COLUMNS)}
    FROM cells JOIN moments USING (place) GROUP BY gameId)
SELECT gameId, if(train, 'train', 'test') AS split, {format_each("scaled.{}", _FEATURE_ARRAY_COLUMNS)}, {_LABELS}
FROM labelled JOIN scaled USING (gameId)
"""

TEAM_ONE_HOT = f"""
WITH vocabulary AS (
    SELECT DISTINCT teamTricode, dense_rank() OVER (ORDER BY teamTricode) - 1 AS place
    FROM {SIDES} WHERE date < {CUTOFF_DATE})
SELECT gameId, h.place AS home_team_index, a.place AS away_team_index,
    (SELECT count(*) FROM vocabulary) AS n_levels
FROM games
LEFT JOIN vocabulary h ON h.teamTricode = HOME_TEAM_ABBREVIATION
LEFT JOIN vocabulary a ON a.teamTricode = AWAY_TEAM_ABBREVIATION
"""

TEAM_ENCODING_OUT_OF_FOLD = f"""
WITH margins AS (
    SELECT gameId, ((gameId % 5 + 5) % 5)::INT AS fold, teamTricode, scored - conceded AS margin
    FROM {SIDES} WHERE date < {CUTOFF_DATE} AND margin IS NOT NULL)
SELECT g.gameId, g.fold, {format_each(_TARGET_ENCODING_TEMPLATE, ["home", "away"])}
FROM (FROM games LEFT JOIN (SELECT DISTINCT gameId, fold FROM margins) USING (gameId)) g
"""

FEATURE_LABEL_CORRELATION = f"""
WITH cells AS (
    SELECT spread, unnest({FEATURE_NAMES}) AS name, unnest(features_diff) AS value
    FROM {_MATCHUPS} WHERE train AND spread IS NOT NULL)
SELECT 'diff_' || name AS feature, name IN {tuple(RATIOS)} AS same_game, count(value) AS n_games,
    CASE WHEN least(stddev_pop(value), stddev_pop(spread)) >= 1e-9
         THEN corr(spread, value) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(spread, value) END AS slope
FROM (SELECT unnest({FEATURE_NAMES}) AS name)
LEFT JOIN (FROM cells WHERE value IS NOT NULL) USING (name)
GROUP BY name
"""
