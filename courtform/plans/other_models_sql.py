"""The results of :mod:`courtform.plans.other_models` that DuckDB SQL can state."""

from courtform.plans.common_sql import CUTOFF_DATE, RESULTS

BASELINE_ERROR_METRICS = f"""
WITH train AS (FROM {RESULTS} WHERE date < {CUTOFF_DATE}),
strengths AS (SELECT team, avg(margin) AS margin FROM train GROUP BY team),
guesses AS (
    SELECT if(GAME_DATE < {CUTOFF_DATE}, 'train', 'test') AS split,
        HOME_TEAM_PTS - AWAY_TEAM_PTS AS spread,
        (SELECT coalesce(avg(margin), 0) FROM train WHERE side = 'home') AS mean,
        coalesce(h.margin, 0) - coalesce(a.margin, 0) AS edge
    FROM games
    LEFT JOIN strengths h ON h.team = HOME_TEAM_ABBREVIATION
    LEFT JOIN strengths a ON a.team = AWAY_TEAM_ABBREVIATION)
SELECT baseline, split, count(*) AS n_games, avg(miss) AS bias, avg(abs(miss)) AS mae,
    avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT split, unnest(['zero', 'train_mean', 'team_margin']) AS baseline,
             unnest([0, mean, mean + edge]) - spread AS miss
      FROM guesses WHERE spread IS NOT NULL)
GROUP BY ALL
"""
