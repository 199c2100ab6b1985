"""Jobs minimize storing, shuffling and copying wide rows without changing their results."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtform.defaults import CUTOFF, RUN_DAY
from courtform.jobs import ingest, matrix, training
from courtform.operators import responses
from courtform.operators.features import (
    FeatureSource,
    FeatureSpec,
    build_features,
    build_schedule,
)
from courtform.operators.matchups import build_matchups
from courtform.schema import TEAM_GAME_KEY
from courtform.session import checkpoint
from courtform.sources import box_rows, parquet
from courtform.sources.parquet import BATCH_GAMES_SETTING, batch_seasons
from courtform.sources.store import Store
from tests import disk
from tests.compare import assert_same_rows, list_data_files

SPEC = FeatureSpec(spans=[10], ratios="lagged", families=["traditional"])


@pytest.fixture(autouse=True)
def as_on_large_tables(configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    store = Store(spark, odd_dir)
    return checkpoint(build_features(store.boxes(), store.games(), SPEC))


@pytest.fixture(scope="module")
def exact(spark, odd_dir, features):
    matchups = build_matchups(features, Store(spark, odd_dir).games()).dropna(
        subset="spread"
    )
    return checkpoint(training.build_examples(matchups, CUTOFF))


def test_load_examples_batches_by_season_casts_to_float_and_cleans_up_shuffle_files(
    spark, odd, exact, configured
):
    files_before = disk.list_shuffle_files(spark)
    with configured({BATCH_GAMES_SETTING: 1}):
        assert list(map(len, batch_seasons(odd.games()))) == [1, 1, 1, 1]
        examples = training.load_examples(odd, CUTOFF, spec=SPEC)
    assert disk.wait_for_size_below(
        disk.list_shuffle_files(spark) - files_before, 10_000
    )
    assert_same_rows(
        examples, exact.withColumn("inputs", F.col("inputs").cast("array<float>"))
    )
    assert batch_seasons(odd.games().limit(0)) == [[]]


def test_matchups_read_features_only_for_requested_seasons(odd, features):
    games = odd.only(["2023-24"]).games()
    guarded = F.expr(
        "if(season = '2023-24', averages, raise_error('another season was read'))"
    )
    (matchups,) = matrix.matchups_from_table(
        features.withColumn("averages", guarded), games
    )
    assert_same_rows(matchups, build_matchups(features, games))


def test_only_held_out_examples_keep_double_precision(exact):
    materialized = training.materialize_examples([exact], exact_held_out=True)
    inputs = F.expr("if(held_out, inputs, CAST(inputs AS ARRAY<FLOAT>))")
    assert_same_rows(materialized, exact.withColumn("inputs", inputs))


def test_standardize_checkpoints_two_of_three_feature_arrays(spark, odd, features):
    matchups = build_matchups(features, odd.games()).dropna(subset="spread")
    initial_files = disk.list_checkpoint_files(spark)
    baseline = checkpoint(matchups)
    files_after_baseline = disk.list_checkpoint_files(spark)
    scaled, scaler = matrix.standardize(matchups, CUTOFF)
    stored_bytes = disk.get_total_size(
        disk.list_checkpoint_files(spark) - files_after_baseline
    )
    assert (
        0
        < stored_bytes
        < 0.8 * disk.get_total_size(files_after_baseline - initial_files)
    )
    assert_same_rows(scaled.drop("split"), scaler.transform(baseline))


def test_matchups_are_paired_and_sorted_in_one_shuffle(odd, features, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ordered = build_matchups(
            features, odd.games().where("gameId != 31"), in_order=True
        )
        assert len(disk.get_shuffle_schemas(ordered)) == 1
        actual = ordered.toArrow()
    assert actual["gameId"].to_pylist() == sorted(actual["gameId"].to_pylist())
    assert_same_rows(
        actual, build_matchups(features, odd.games().where("gameId != 31"))
    )


def test_dropping_ratio_features_matches_loading_without_ratios(odd, exact):
    expected = training.load_examples(odd, CUTOFF, spec=replace(SPEC, ratios="drop"))
    assert_same_rows(
        training.drop_ratio_features(training.materialize_examples([exact]), SPEC),
        expected,
    )


def test_build_schedule_does_not_require_measure_columns(odd, features):
    keys = {"traditional": odd.box("traditional").select("row_id", *TEAM_GAME_KEY)}
    schedule = build_schedule(keys, odd.games())
    assert "game_count" in schedule.columns
    assert_same_rows(schedule, features.select(schedule.columns))


def test_find_recovered_games_requires_a_rejection_and_bounds_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(responses, "KEYS_PER_TASK", 10)
    validated = spark.range(200).selectExpr(
        "'misc' AS family",
        "'x' AS season",
        "id DIV 2 AS gameId",
        "if(id < 3, 'empty', NULL) AS reason",
    )
    recovered = responses.find_recovered_games(checkpoint(validated))
    assert [row.gameId for row in recovered.collect()] == [1]
    assert recovered.rdd.getNumPartitions() >= 20


def test_partition_rewrite_recovers_from_interrupted_file_moves(
    spark, out, monkeypatch
):
    path = out.path("rows")
    move_files = parquet.move_files
    existing = spark.range(0, 90, 1, 3).selectExpr(
        "id", "concat('0', id % 3) AS season"
    )
    updates = existing.where("season = '01'").withColumn("id", -F.col("id"))
    parquet.write_table(existing, path, parquet.SEASON_PARTITION_COLUMNS)

    def fail_after_one_move(spark, targets):
        move_files(spark, dict(list(targets.items())[:1]))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(parquet, "move_files", fail_after_one_move)
        parquet.rewrite_partitions(
            updates,
            path,
            parquet.SEASON_PARTITION_COLUMNS,
            partitions=[("01",), ("02",)],
        )
    parquet.finish_rewrite(spark, path)
    expected = updates.union(existing.where("season = '00'"))
    assert_same_rows(parquet.read_table(spark, path, existing.schema), expected)
    assert len(list_data_files(out.inside("rewrites").folder)) == 1


def test_build_features_shuffles_measures_once(odd):
    schemas = disk.get_shuffle_schemas(
        build_features(odd.boxes(), odd.games(), FeatureSpec())
    )
    assert sum("double" in schema for schema in schemas) == 1


def test_wide_table_of_doubles_is_compressed_losslessly(spark, out):
    df = spark.range(0, 5_000, 1, 1).selectExpr(
        *(f"100 + rand({n}) v{n}" for n in range(50))
    )
    written = parquet.write_table(df, out.path("wide"))
    assert (
        disk.get_total_size(set(list_data_files(out.path("wide"))))
        < 0.95 * 5_000 * 50 * 8
    )
    assert written.collect() == df.collect()


def test_held_out_differences_are_derived_and_not_stored(spark, exact):
    held_out = exact.withColumn("held_out", F.lit(True))
    initial_files = disk.list_checkpoint_files(spark)
    baseline = checkpoint(held_out)
    files_after_baseline = disk.list_checkpoint_files(spark)
    materialized = training.materialize_examples([held_out], True, len(SPEC.names))
    stored_bytes = disk.get_total_size(
        disk.list_checkpoint_files(spark) - files_after_baseline
    )
    assert (
        0
        < stored_bytes
        < 0.95 * disk.get_total_size(files_after_baseline - initial_files)
    )
    assert_same_rows(materialized, baseline)


def test_ingest_cleans_up_shuffle_files(spark, odd, out):
    store = odd.copy_to(out)
    files_before = disk.list_shuffle_files(spark)
    ingest.ingest(odd, store, RUN_DAY)
    assert disk.wait_for_size_below(
        disk.list_shuffle_files(spark) - files_before, 10_000
    )


def test_game_status_lookup_shuffles_response_bodies_once(odd):
    with_status = ingest._with_game_status(odd.read("payloads"), odd, odd.games(), 0)
    assert (
        sum("body" in schema for schema in disk.get_shuffle_schemas(with_status)) == 1
    )


def test_assign_row_ids_evaluates_responses_once(spark, out):
    calls = spark.sparkContext.accumulator(0)
    family = F.udf(lambda _: calls.add(1) or "misc")("id").alias("family")
    keys = spark.range(4).selectExpr(
        "id", "id AS payload_id", "array(struct(id AS x)) AS teams"
    )
    sizing_df = keys.withColumn("family", F.lit("misc"))
    df, _ = box_rows.assign_row_ids(keys.select("*", family), out, sizing_df)
    assert (
        sorted(row.row_id for row in df.collect()) == [1, 2, 3, 4] and calls.value == 4
    )


def test_undeclared_fields_are_extracted_once_for_numeric_and_text_values(spark):
    # Synthetic response body.
    body = '{"teams": [{"teamTricode": "AAA", "statistics": {"points": 9, "n": 2, "t": "x"}}]}'
    bodies = spark.createDataFrame(
        [("traditional", body), ("misc", body)], ["family", "body"]
    )
    decoded = responses.decode(bodies, all_fields=True)
    teams = [row.teams[0] for row in decoded.collect()]
    assert [team.extra_numbers for team in teams] == [{"n": 2}, {"n": 2, "points": 9}]
    assert [team.extra_texts for team in teams] == [{"t": "x"}] * 2
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_filter(") == 1 + len(responses.EXTRA_COLUMNS_BY_TYPE)


def test_pairing_shuffles_averages_for_only_one_side(spark, medium_dir):
    def measure_shuffle_bytes(matchups) -> int:
        bytes_before = disk.get_shuffle_write_bytes(spark)
        checkpoint(matchups)
        return disk.get_shuffle_write_bytes(spark) - bytes_before

    store = Store(spark, medium_dir)
    spec = FeatureSpec(ratios="drop")
    baseline = build_matchups(
        build_features(store.boxes(), store.games(), spec), store.games()
    )
    (optimized,) = matrix.matchups_from_store(store, store.games(), spec)
    assert 0 < measure_shuffle_bytes(optimized) < 0.7 * measure_shuffle_bytes(baseline)


@pytest.mark.parametrize("size", [1_000, 45, 5])
def test_matchups_are_identical_for_any_mix_of_short_and_long_series(
    spark, block_rows, size
):
    # Synthetic league: A and B play about twice as often as C and D, and A also plays itself.
    home_teams = "ABACBDCAAB"
    away_teams = "BACADBDABA"
    games = spark.range(100).selectExpr(
        "'x' AS season",
        "id AS gameId",
        "date_add(DATE'2024-01-01', int(id DIV 2)) AS GAME_DATE",
        f"substr('{home_teams}', int(id % 10) + 1, 1) AS HOME_TEAM_ABBREVIATION",
        f"substr('{away_teams}', int(id % 10) + 1, 1) AS AWAY_TEAM_ABBREVIATION",
        "nullif(id, 77) AS HOME_TEAM_PTS",
        "50L AS AWAY_TEAM_PTS",
    )
    tricode_expr = (
        "explode(array(HOME_TEAM_ABBREVIATION, AWAY_TEAM_ABBREVIATION)) AS teamTricode"
    )
    box = games.selectExpr(
        "season", "gameId", "gameId AS row_id", tricode_expr
    ).distinct()
    measures = [*SPEC.ratio_measures, *SPEC.averaged_measures]
    measure_exprs = (
        f"double(nullif(hash(gameId, teamTricode, '{m}') % 9, 0)) AS {m}"
        for m in measures
    )
    box = box.where("hash(gameId, teamTricode) % 11 != 0").selectExpr(
        "*", *measure_exprs
    )
    boxes = {"traditional": box}
    spec = replace(SPEC, regular_games=20)
    expected = build_matchups(build_features(boxes, games, spec), games, 3).toArrow()
    with block_rows(size):
        assert_same_rows(build_matchups(FeatureSource(boxes, spec), games, 3), expected)
    assert expected.num_rows > 60
