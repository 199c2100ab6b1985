"""The results of :mod:`courtform.plans.measures` in DuckDB SQL."""

from courtform.plans.common_sql import (
    CUTOFF_DATE,
    KEY_SQL,
    complete_boxes_sql,
    deduplicated_box_sql,
    union_per_family,
)
from courtform.schema import ALL_MEASURES, MEASURES

MEASURE_VALUES = union_per_family(lambda family: f"""
    SELECT {KEY_SQL}, '{family}' AS family, unnest({MEASURES[family]}) AS measure,
        unnest([{", ".join(MEASURES[family])}]) AS value
    FROM {deduplicated_box_sql(family)}""")

MEASURE_PROFILE = f"""
SELECT measure, season, family, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_pop(value) AS sd_value
FROM ({MEASURE_VALUES}) GROUP BY ALL
"""

MEASURE_CORRELATIONS = f"""
WITH present AS (
    FROM ({MEASURE_VALUES}) SEMI JOIN {complete_boxes_sql()} USING ({KEY_SQL}) WHERE value IS NOT NULL),
names AS (SELECT unnest({ALL_MEASURES}) AS name),
found AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n_rows,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
             THEN corr(a.value, b.value) END AS correlation
    FROM present a JOIN present b USING ({KEY_SQL}) WHERE a.measure < b.measure GROUP BY 1, 2)
SELECT measure_a, measure_b, coalesce(n_rows, 0) AS n_rows, correlation
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM names a JOIN names b ON a.name < b.name)
LEFT JOIN found USING (measure_a, measure_b)
"""

MEASURE_DRIFT = f"""
WITH shares AS (
    SELECT *,
        count(*) FILTER (train) OVER upto / nullif(count(*) FILTER (train) OVER whole, 0)
        - count(*) FILTER (NOT train) OVER upto / nullif(count(*) FILTER (NOT train) OVER whole, 0)
        AS gap
    FROM (SELECT measure, value, GAME_DATE < {CUTOFF_DATE} AS train
          FROM ({MEASURE_VALUES}) JOIN games USING (season, gameId) WHERE value IS NOT NULL)
    WINDOW whole AS (PARTITION BY measure), upto AS (PARTITION BY measure ORDER BY value))
SELECT measure, count(*) FILTER (train) AS n_train, count(*) FILTER (NOT train) AS n_test,
    avg(value) FILTER (train) AS mean_train, avg(value) FILTER (NOT train) AS mean_test,
    max(abs(gap)) AS ks_distance
FROM (SELECT unnest({ALL_MEASURES}) AS measure) LEFT JOIN shares USING (measure) GROUP BY measure
"""
