"""Test that approximate and numerically solved query results stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from courtform.plans.form import form_percentiles
from courtform.plans.form_sql import EXACT_FORM_SHARES
from courtform.plans.measures import QUANTILES, measure_quantiles
from courtform.plans.measures_sql import MEASURE_VALUES
from courtform.plans.store_quality import distinct_counts_approx
from courtform.plans.store_quality_sql import EXACT_DISTINCT_COUNTS
from courtform.schema import TEAM_GAME_KEY
from tests.compare import run_sql

VALUE_LISTS_SQL = f"""
SELECT measure, season, list(value) AS found FROM ({MEASURE_VALUES})
WHERE value IS NOT NULL GROUP BY ALL
"""


def join_with_exact(
    result_df, data_dir: str, sql: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join a result to the exact SQL result, asserting that their keys match one-to-one."""
    actual_pdf = result_df.toPandas()
    exact_pdf = run_sql(data_dir, sql).to_pandas()
    joined_pdf = actual_pdf.merge(
        exact_pdf, on=join_keys, suffixes=("", "_exact"), validate="1:1"
    )
    assert len(joined_pdf) == len(actual_pdf) == len(exact_pdf) > 0
    return joined_pdf


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    result_df = distinct_counts_approx(spark, data_dir)
    joined_pdf = join_with_exact(
        result_df, data_dir, EXACT_DISTINCT_COUNTS, ["family", "season", "n_rows"]
    )
    for name in ("games", "teams", "team_games"):
        assert list(joined_pdf[f"approx_{name}"]) == pytest.approx(
            list(joined_pdf[name]), rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    joined_pdf = join_with_exact(
        measure_quantiles(spark, data_dir),
        data_dir,
        VALUE_LISTS_SQL,
        ["measure", "season"],
    )
    for _, row in joined_pdf.iterrows():
        assert row.n_values == len(row.found)
        for name, probability in QUANTILES.items():
            assert row[name] in row.found
            assert np.mean(row.found < row[name]) <= probability + 0.002
            assert np.mean(row.found <= row[name]) >= probability - 0.002


def test_form_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    joined_pdf = join_with_exact(
        form_percentiles(spark, data_dir), data_dir, EXACT_FORM_SHARES, TEAM_GAME_KEY
    )
    assert np.allclose(joined_pdf.points_form, joined_pdf.points_form_exact)
    assert joined_pdf.percentile.between(
        joined_pdf.below - 0.005, joined_pdf.at_most + 0.005
    ).all()
    by_season = joined_pdf.sort_values("points_form").groupby("season")
    assert by_season.percentile.is_monotonic_increasing.all()


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return (
        ((points - pd.DataFrame(points).groupby(labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def reference_kmeans(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(points)[:5]
    for _ in range(50):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
    return labels
