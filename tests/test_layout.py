"""Tests for box score file layout: files per shard, size-based compaction and bucketed joins."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtform.jobs.compaction import (
    DataFile,
    compact_store,
    plan_bins,
    read_box_scores_with_file_metadata,
)
from courtform.jobs.ingest import load_box_scores
from courtform.operators.box_scores import join_distinct_versions
from courtform.sources import colocated, swaps
from courtform.sources.colocated import ColocatedBoxes
from courtform.sources.parquet import (
    SHARD_PARTITION_COLUMNS,
    append_partitions,
    with_shard,
)
from courtform.sources.store import BOX_TABLES, Store
from tests.compare import assert_same_rows, list_data_files
from tests.disk import get_shuffle_write_bytes
from tests.league import OPEN_SEASON

TABLE, TARGET = "box_misc", 40_000


def make_box_rows_df(spark, season: str, ids: range, n_partitions: int):
    return spark.range(ids.start, ids.stop, 1, n_partitions).selectExpr(
        "id AS row_id",
        f"'{season}' AS season",
        "id % 1000 AS gameId",
        "'A' AS teamTricode",
        "double(xxhash64(id)) AS foulsDrawn",
        "id % 3 AS undeclared",
    )


@pytest.fixture
def scattered(spark, tmp_path) -> Store:
    """Build a store with small, well-sized and oversized files, and special characters in paths."""
    store = Store(spark, str(tmp_path / "a store+"))
    batches = [("a b+%/", range(4_000), 24), ("x", range(4_000, 5_000), 1)]
    for batch in [
        *batches,
        ("x", range(5_000, 5_003), 3),
        ("y", range(6_000, 16_000), 1),
    ]:
        append_partitions(
            with_shard(make_box_rows_df(spark, *batch)),
            store.path(TABLE),
            SHARD_PARTITION_COLUMNS,
        )
    return store


def test_each_write_creates_one_file_per_shard_regardless_of_input_partitions(
    spark, out
):
    df = make_box_rows_df(spark, "x", range(900), 9)
    df = df.withColumn("gameId", df.row_id % 3 * 100_000)
    out.replace_seasons(TABLE, df, ["x"])
    out.append(TABLE, df)
    assert list(
        Counter(file.parent for file in list_data_files(out.path(TABLE))).values()
    ) == [2, 2, 2]


@pytest.mark.parametrize(
    "game, is_shuffled", [("row_id * 100", False), ("row_id % 3 * 1e5", True)]
)
def test_copy_shuffles_only_when_shards_span_input_files(spark, out, game, is_shuffled):
    df = make_box_rows_df(spark, "x", range(3_000), 3).withColumn(
        "gameId", F.expr(f"bigint({game})")
    )
    df.write.parquet(out.path(TABLE))
    bytes_before = get_shuffle_write_bytes(spark)
    copy = out.copy_to(out.inside("copy"), [TABLE])
    assert (get_shuffle_write_bytes(spark) - bytes_before > 3_000 * 8) == is_shuffled
    assert len(list_data_files(copy.path(TABLE))) == 3
    assert_same_rows(copy.read(TABLE), out.read(TABLE))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(1, 300))))
def test_bins_respect_partition_boundaries_and_target_size(file_specs):
    files = [
        DataFile(folder, str(i), size) for i, (folder, size) in enumerate(file_specs)
    ]
    bins = list(plan_bins(files, 100))
    packed = [file for file_bin in bins for file in file_bin.files]
    assert len(packed) == len(set(packed)) and not any(
        25 <= file.size <= 200 for file in packed
    )
    for file_bin in bins:
        assert len({file.folder for file in file_bin.files}) == 1
        assert sum(file.size for file in file_bin.files) <= 100 * file_bin.n_outputs
    skipped_counts = Counter(
        file.folder for file in set(files) - set(packed) if not 25 <= file.size <= 200
    )
    assert set(skipped_counts.values()) <= {1}


def test_compaction_is_idempotent_and_preserves_data_and_well_sized_files(
    spark, scattered
):
    path = scattered.path(TABLE)
    before = spark.read.parquet(path).toArrow()
    (well_sized_file,) = (
        file
        for file in list_data_files(path)
        if TARGET / 4 < file.stat().st_size < TARGET
    )
    assert compact_store(scattered, TARGET)[TABLE] >= 28

    files = list_data_files(path)
    assert_same_rows(spark.read.parquet(path), before)
    assert (
        well_sized_file in files
        and max(file.stat().st_size for file in files) <= 2 * TARGET
    )
    small_file_counts = Counter(
        file.parent for file in files if file.stat().st_size < TARGET / 4
    )
    assert set(small_file_counts.values()) == {1}
    assert (
        compact_store(scattered, TARGET)[TABLE] == 0 and list_data_files(path) == files
    )


@pytest.mark.parametrize("phase", ["compacted-", "/retired/"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    scattered, monkeypatch, phase
):
    before = scattered.read(TABLE).toArrow()
    move_files = swaps.move_files

    def fail_after_two_moves(spark, targets: dict) -> None:
        if phase not in min(targets.values()):
            return move_files(spark, targets)
        move_files(spark, dict(list(targets.items())[:2]))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(swaps, "move_files", fail_after_two_moves)
        compact_store(scattered)
    assert scattered.spark.read.parquet(scattered.path(TABLE)).count() > before.num_rows
    assert_same_rows(scattered.read(TABLE), before)

    compact_store(scattered)
    assert len(list_data_files(scattered.path(TABLE))) == 3
    assert_same_rows(scattered.read(TABLE), before)


def test_bucketed_tables_sync_with_store_and_join_without_shuffle(odd, out, configured):
    store = odd.copy_to(out.inside("store"), BOX_TABLES)
    bucketed = ColocatedBoxes(out.inside("copy"))
    assert len(bucketed.sync(store, n_buckets=3)) == 3
    load_box_scores(odd.read("payloads"), store)
    compact_store(store)
    assert (
        read_box_scores_with_file_metadata(store).select("file_path").distinct().count()
        == 15
    )
    assert bucketed.sync(store) == [OPEN_SEASON] and bucketed.sync(store) == []

    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = join_distinct_versions(ColocatedBoxes(out.inside("copy")).boxes())
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 4 and "Exchange" not in plan
    assert_same_rows(joined, join_distinct_versions(store.boxes()))
    assert_same_rows(
        bucketed.boxes(["2023-24"])["misc"], store.only(["2023-24"]).box("misc")
    )


def test_bucket_count_is_based_on_row_count_across_all_seasons(odd, monkeypatch):
    monkeypatch.setattr(colocated, "BUCKET_ROWS", 2)
    assert 2 * colocated._compute_num_buckets(odd) >= max(
        box.count() for box in odd.boxes().values()
    )


def test_small_files_are_merged_in_game_order_without_a_shuffle(spark, out):
    append_partitions(
        with_shard(make_box_rows_df(spark, "x", range(9_000), 20)),
        out.path(TABLE),
        SHARD_PARTITION_COLUMNS,
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert compact_store(out)[TABLE] == 20
    assert get_shuffle_write_bytes(spark) == bytes_before
    (file,) = list_data_files(out.path(TABLE))
    game_ids = [row.gameId for row in spark.read.parquet(str(file)).collect()]
    assert game_ids == sorted(row_id % 1_000 for row_id in range(9_000))
