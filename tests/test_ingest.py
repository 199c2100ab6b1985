"""Ingestion is resumable and idempotent, and preserves existing data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtform.defaults import RUN_DAY
from courtform.jobs.ingest import ingest, load_box_scores, refresh_games
from courtform.plans.common_sql import RESPONSES
from courtform.plans.loading import ingest_first_load_resumed
from courtform.plans.loading_sql import UNINTERRUPTED_FIRST_LOAD
from courtform.sources.store import BOX_TABLES, STORED_TABLES, Store
from tests.compare import assert_same_rows, list_data_files, run_sql
from tests.league import OPEN_SEASON, body, make_response, write_rows


def make_payloads_df(spark, folder, *responses: dict):
    return Store(spark, write_rows(folder, "payloads", list(responses))).read(
        "payloads"
    )


def test_ingest_is_idempotent(odd, out):
    first_run = ingest(odd, odd.copy_to(out), RUN_DAY).toPandas()
    snapshots = {
        name: out.read(name).toArrow() for name in (*STORED_TABLES, "quarantine")
    }
    second_run = ingest(odd, out, RUN_DAY).toPandas()

    assert first_run.n_loaded.sum() > 0 == second_run.n_loaded.sum()
    assert (
        second_run.n_present.sum()
        == first_run.n_present.sum() + first_run.n_loaded.sum()
    )
    rejected = run_sql(
        odd.folder, f"SELECT payload_id FROM {RESPONSES} WHERE reason IS NOT NULL"
    )
    assert first_run.n_failed.sum() > 0
    assert_same_rows(snapshots["quarantine"].select(["payload_id"]), rejected)
    for name, snapshot in snapshots.items():
        assert_same_rows(out.read(name), snapshot)
    for name in BOX_TABLES:
        assert (
            len(set(snapshots[name]["row_id"].to_pylist())) == snapshots[name].num_rows
        )
        assert_same_rows(out.read(name).where(F.isnull("run_no")), odd.read(name))


def test_resumed_initial_load_matches_uninterrupted_load(spark, odd_dir):
    stored = ingest_first_load_resumed(spark, odd_dir).toArrow()
    assert set(stored["run_no"].to_pylist()) == {1, 2}
    assert_same_rows(
        stored.drop_columns("run_no"), run_sql(odd_dir, UNINTERRUPTED_FIRST_LOAD)
    )


def test_refresh_overwrites_only_selected_seasons_even_with_no_valid_rows(
    spark, odd, out
):
    odd.copy_to(out, ["games"])
    files_before = list_data_files(f"{out.path('games')}/season={OPEN_SEASON}")
    assert refresh_games(odd.only(["2019-20", "2023-24"]), out, RUN_DAY) == ["2019-20"]
    assert list_data_files(f"{out.path('games')}/season={OPEN_SEASON}") == files_before
    assert_same_rows(out.games(), odd.games().where("season != '2019-20'"))
    malformed = spark.read.parquet(out.path("malformed_log_lines"))
    assert malformed.select("GAME_DATE", "fault").collect() == [("TBD", "bad_date")]


def test_corrupt_table_is_not_treated_as_empty(odd, out):
    corrupt_file = (
        Path(out.path("box_misc")) / f"season={OPEN_SEASON}/shard=0/part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest(odd, out, RUN_DAY)
    assert list_data_files(out.path("box_misc")) == [corrupt_file]


def test_load_continues_row_id_sequence_without_reading_other_seasons(
    spark, odd, out, tmp_path
):
    def load_game(game_id: int) -> None:
        response = make_response(game_id, game_id, body(("A", {}), ("B", {})), "misc")
        load_box_scores(make_payloads_df(spark, tmp_path / str(game_id), response), out)

    odd.copy_to(out, ["box_misc"])
    load_game(5_000)
    for file in list_data_files(f"{out.path('box_misc')}/season=2023-24"):
        file.write_text("made up for the test: not a Parquet file")
    load_game(5_001)

    max_id = odd.box("misc").agg(F.max("row_id")).first()[0]
    loaded = (
        out.only([OPEN_SEASON]).read("box_misc").select("row_id", "run_no").dropna()
    )
    assert sorted(loaded.collect()) == [
        (max_id + 1, 1),
        (max_id + 2, 1),
        (max_id + 3, 2),
        (max_id + 4, 2),
    ]


def test_ingest_rejects_incompatible_partition_layout_before_writing(odd, out):
    odd.games().write.partitionBy("season").parquet(out.path("games"))
    files = list_data_files(out.folder)
    with pytest.raises(ValueError, match="not kept by shard"):
        ingest(odd, out, RUN_DAY)
    assert list_data_files(out.folder) == files


def test_copy_rejects_implicit_overwrite_and_self_copy(odd, out):
    odd.copy_to(out, ["games"])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        odd.copy_to(out, ["games"])
    with pytest.raises(ValueError, match="onto itself"):
        out.copy_to(out, mode="overwrite")
