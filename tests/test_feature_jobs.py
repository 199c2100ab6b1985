"""Test the feature table, the training matrix and safeguards against target leakage."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from courtform.defaults import CUTOFF
from courtform.errors import NoTrainingRows
from courtform.jobs.matrix import standardize, write_training_set
from courtform.operators.features import FeatureSpec, build_features
from courtform.operators.matchups import build_matchups, column_names
from courtform.schema import AWAY_POINTS, AWAY_TEAM, HOME_POINTS, HOME_TEAM, MEASURES
from courtform.session import checkpoint
from courtform.sources.store import Store
from tests.compare import assert_same_rows

SPEC = FeatureSpec(spans=[10], ratios="lagged", families=["traditional", "misc"])


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    store = Store(spark, odd_dir)
    return checkpoint(build_features(store.boxes(), store.games(), SPEC))


def test_game_does_not_leak_into_own_or_earlier_features(odd, features):
    game_date = features.where("gameId = 31").first().date
    corrupted_columns = {
        name: F.expr(f"if(gameId = 31, 1e6, {name})")
        for name in MEASURES["traditional"]
    }
    boxes = odd.boxes() | {
        "traditional": odd.box("traditional").withColumns(corrupted_columns)
    }
    rebuilt_df = checkpoint(build_features(boxes, odd.games(), SPEC))

    is_same_or_earlier = (F.col("date") < game_date) | (F.col("gameId") == 31)
    assert_same_rows(
        rebuilt_df.where(is_same_or_earlier), features.where(is_same_or_earlier)
    )
    assert rebuilt_df.agg(F.max(F.array_max("averages"))).first()[0] > 1e4


def test_lagged_ratios_respect_longer_shift(odd, features):
    def collect_team_ratios(df) -> list:
        team_df = df.where("teamTricode = 'TOUR' AND season = '2023-24'").orderBy(
            "date", "gameId"
        )
        return [row.ratios for row in team_df.collect()]

    shifted_df = build_features(odd.boxes(), odd.games(), replace(SPEC, shift=2))
    assert collect_team_ratios(shifted_df)[1:] == collect_team_ratios(features)[:-1]


def test_swapping_home_and_away_negates_differences_and_spread(odd, features):
    shared_columns = odd.games().columns[:3]
    swapped_df = odd.games().toDF(
        *shared_columns, AWAY_TEAM, AWAY_POINTS, HOME_TEAM, HOME_POINTS
    )
    assert_same_rows(
        build_matchups(features, swapped_df).selectExpr(
            "gameId",
            "-spread AS spread",
            "transform(features_diff, x -> -x) AS features_diff",
        ),
        build_matchups(features, odd.games()).select(
            "gameId", "spread", "features_diff"
        ),
    )


def test_train_and_test_are_disjoint_complete_and_scaled_by_train(
    spark, odd, out, features
):
    matchups_df = build_matchups(features, odd.games())
    write_training_set(matchups_df, SPEC, out, CUTOFF)
    train_pdf, test_pdf, scaling_pdf = (
        spark.read.parquet(out.path(name)).toPandas()
        for name in ("train", "test", "scaling")
    )

    labelled_pdf = matchups_df.dropna(subset="spread").toPandas()
    assert sorted([*train_pdf.gameId, *test_pdf.gameId]) == sorted(labelled_pdf.gameId)
    assert train_pdf.GAME_DATE.max() < CUTOFF <= test_pdf.GAME_DATE.min()
    assert list(scaling_pdf.feature) == column_names(SPEC)
    counts = labelled_pdf[labelled_pdf.GAME_DATE < CUTOFF].features_home.str[
        SPEC.names.index("game_count")
    ]
    saved_stats = scaling_pdf.set_index("feature").loc["game_count_home"]
    assert (saved_stats["mean"], saved_stats.deviation) == pytest.approx(
        (counts.mean(), counts.std(ddof=0))
    )

    with pytest.raises(NoTrainingRows):
        standardize(matchups_df, date(2000, 1, 1))
