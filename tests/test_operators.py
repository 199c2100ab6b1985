"""Unit tests for the smaller operators, checked against hand-computed or brute-force results."""

from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtform.functions.arrays import to_arrays
from courtform.functions.columns import (
    difference,
    parse_date,
    parse_game_id,
    playoff_flag,
)
from courtform.operators.components import connected_components
from courtform.operators.features import FeatureSpec
from courtform.operators.moments import compute_pairwise_moments
from courtform.operators.neighbors import find_nearest_neighbors
from courtform.operators.responses import decode
from courtform.operators.scaling import Scaler
from courtform.operators.vocabulary import (
    build_vocabulary,
    encode_teams,
    with_one_hot_columns,
    one_hot_vectors,
)
from courtform.schema import AWAY_TEAM, HOME_TEAM, MEASURES, box_table


def evaluate(spark, column_fn, schema: str, rows: list[tuple]) -> list:
    df = spark.createDataFrame(rows, schema)
    return [value for (value,) in df.select(column_fn(*df)).collect()]


def test_dates_and_ids_are_parsed_strictly(spark):
    dates = {
        "2024-2-9": date(2024, 2, 9),
        "2023-02-29": None,
        "0000-01-01": None,
        "24-01-01": None,
    }
    assert evaluate(spark, parse_date, "x string", [(x,) for x in dates]) == list(
        dates.values()
    )
    ids = {
        "0000000042": 42,
        "9" * 18: int("9" * 18),
        "1" * 19: None,
        "+1": None,
        "1.0": None,
    }
    assert evaluate(spark, parse_game_id, "x string", [(x,) for x in ids]) == list(
        ids.values()
    )


def test_difference_treats_single_null_operand_as_zero(spark):
    pairs = [(5, 3), (5, None), (None, 3), (None, None)]
    assert evaluate(spark, difference, "home long, away long", pairs) == [
        2,
        5,
        -3,
        None,
    ]


def test_playoff_flag_starts_at_84th_game(spark):
    assert evaluate(spark, playoff_flag, "earlier long", [(81,), (82,), (83,)]) == [
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        {"shift": -1},
        {"spans": [0]},
        {"spans": [5, 5]},
        {"ratios": "x"},
        {"families": ["x"]},
    ],
)
def test_feature_spec_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        FeatureSpec(**arguments)


def test_default_feature_spec_has_documented_column_counts(spark):
    assert (len(FeatureSpec().names), len(FeatureSpec().schema)) == (217, 222)


def test_box_table_rejects_unknown_family():
    with pytest.raises(ValueError, match="unknown box-score family"):
        box_table("tracking")


def test_response_bodies_are_parsed_as_strict_json(spark):
    # Synthetic response bodies; all but the first are intentionally malformed.
    template = '{"teams": [{"teamTricode": "A", "statistics": {%s}}]}'
    bodies = [
        "\n " + template % '"points": 1, "points": 1.5e2',
        template % '"points": NaN',
        template % '"points": 1,',
        template % "" + ", 0] ignored",
    ]
    df = spark.createDataFrame(
        [("traditional", text) for text in bodies], ["family", "body"]
    )
    valid, *malformed = decode(df).collect()
    assert valid.teams[0].measures[MEASURES["traditional"].index("points")] == 150
    assert [(row.reason, row.body) for row in malformed] == [
        ("not_json", text) for text in bodies[1:]
    ]


def test_scaler_uses_population_stddev_and_preserves_nulls(spark):
    train = [([1.0, 7.0, None],), ([2.0, 7.0, None],), ([3.0, None, None],)]
    scaler = Scaler.fit(spark.createDataFrame(train, "x array<double>"), ["x"])
    test = spark.createDataFrame(
        [([4.0, 9.0, 1.0],), ([None, 7.0, None],)], "x array<double>"
    )
    assert [row.x for row in scaler.transform(test).collect()] == [
        pytest.approx([6**0.5, 2.0, None]),
        [None, 0.0, None],
    ]


def test_one_hot_columns_match_vectors_and_unseen_teams_are_all_zeros(spark):
    vocabulary = build_vocabulary(
        spark.createDataFrame([("a",), ("B",), ("a",)], ["teamTricode"])
    )
    games = spark.createDataFrame([("a", "new")], [HOME_TEAM, AWAY_TEAM])
    encoded = encode_teams(games, vocabulary, vocabulary)
    row = one_hot_vectors(
        with_one_hot_columns(encoded, vocabulary, vocabulary), 2
    ).first()
    assert (row.home_team_index, row.away_team_index) == (1, None)
    assert (list(row.home_team), list(row.away_team)) == ([0, 1], [0, 0])
    assert (row.teamTricode_B_home, row.teamTricode_a_home) == (False, True)
    assert (row.teamTricode_B_away, row.teamTricode_a_away) == (False, False)


def test_pairwise_correlations_merge_across_batches(spark, configured):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + [0, 1e7, 0, 0, 0]
    values[rng.random(values.shape) < 0.2] = np.nan
    values[~np.isnan(values[:, 0]), 4] = 0.1
    df = spark.createDataFrame(pa.table({"x": to_arrays(values)})).repartition(3)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = {
            (row.a, row.b): row
            for row in compute_pairwise_moments(df, "x", 5).collect()
        }

    assert len(actual) == 15 and actual.pop((0, 4)).correlation is None
    expected = pd.DataFrame(values).corr()
    for (a, b), row in actual.items():
        assert row.n_rows == (~np.isnan(values[:, a] + values[:, b])).sum()
        assert row.correlation == pytest.approx(expected[a][b], abs=1e-8)


def test_connected_components_handles_long_chains_and_independent_graphs(spark):
    chain = np.random.default_rng(3).permutation(200).tolist()
    edges = [("x", a, b) for a, b in pairwise(chain)] + [
        ("x", 501, 500),
        ("x", 500, 501),
    ]
    edges += [("y", 300, node) for node in range(7, 60)] + [("y", 1, 1)]
    edges_df = spark.createDataFrame(edges, ["graph", "a", "b"])
    expected = [("x", node, 0) for node in range(1, 200)] + [("x", 501, 500)]
    expected += [("y", node, 7) for node in [*range(8, 60), 300]]
    assert (
        sorted(connected_components(edges_df, "a", "b", ["graph"]).collect())
        == expected
    )


@pytest.mark.parametrize("n_candidates", [0, 3, 3_000])
def test_nearest_neighbors_are_exact_with_duplicate_points_and_outliers(
    spark, n_candidates
):
    rng = np.random.default_rng(4)
    points = rng.standard_t(2, size=(n_candidates, 2)) @ [[1, 0.9], [0, 0.1]]
    points[: n_candidates // 3] = 0.5
    queries = np.vstack([rng.normal(size=(40, 2)), [[0.5, 0.5], [1e6, -1e6]]])

    def make_points_df(values: np.ndarray):
        rows = [(point_id, *point) for point_id, point in enumerate(values.tolist())]
        return spark.createDataFrame(rows, "id long, x double, y double")

    actual = find_nearest_neighbors(
        make_points_df(queries), make_points_df(points), "id", ["x", "y"], 5
    )
    nearest = np.linalg.norm(queries[:, None] - points, axis=2).argsort(
        axis=1, kind="stable"
    )[:, :5]
    expected = [
        (query, rank + 1, neighbor)
        for (query, rank), neighbor in np.ndenumerate(nearest)
    ]
    assert sorted(actual.select("id", "place", "neighbor.id").collect()) == expected
