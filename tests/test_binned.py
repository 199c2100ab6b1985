"""Test checkpoint size, shuffles and memory use of boosting passes over binned data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from courtform.functions.arrays import to_arrays
from courtform.models import binned
from courtform.models.boosted_model import BoostedModel
from courtform.models.growth import GrowingTree
from courtform.models.histograms import BinnedChunk, Grid
from courtform.models.settings import BoostSettings
from courtform.models.trees import NODE_DTYPE, predict_tree_binned, predict_tree
from courtform.operators import quantiles
from tests import disk

N_ROWS = 1_200
GRID = Grid(width=500, n_bins=32, unit=2.0**-20)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (N_ROWS, GRID.width), np.uint8)
    columns = {"bins": list(map(bytes, bins)), "residual": np.arange(float(N_ROWS))}
    df = spark.createDataFrame(pa.table(columns))
    return df.selectExpr(
        "*", "CAST(array() AS ARRAY<INT>) AS levels", "false AS held_out"
    )


def test_later_checkpoints_store_only_residuals_and_survive_cache_loss(spark, rows):
    leaf = np.zeros(1, NODE_DTYPE)
    leaf["value"] = 1
    with binned.BinnedExamples(rows, N_ROWS, GRID, 1, N_ROWS) as dataset:
        files_before = disk.list_checkpoint_files(spark)
        for _ in range(binned.TREES_PER_CHECKPOINT):
            dataset.subtract({0: leaf})
        assert (
            0
            < disk.get_total_size(disk.list_checkpoint_files(spark) - files_before)
            < 20 * N_ROWS
        )

        dataset._blocks.unpersist(blocking=True)
        dataset._residuals.unpersist(blocking=True)
        residuals = np.concatenate(
            [chunk.residuals[0] for chunk in dataset._chunks().collect()]
        )
    assert sorted(residuals + binned.TREES_PER_CHECKPOINT) == list(range(N_ROWS))


def test_pass_with_twelve_tasks_does_not_shuffle_or_transpose(spark, rows):
    with binned.BinnedExamples(rows, N_ROWS, GRID, 1, N_ROWS // 12) as dataset:
        files_before = disk.list_shuffle_files(spark)
        errors = dataset.split_roots(
            {0: GrowingTree(BoostSettings(2, 1, 0.5), GRID, 0)}
        )
        assert not disk.list_shuffle_files(spark) - files_before
        assert all(
            dataset._chunks().map(lambda chunk: chunk.bins.flags.f_contiguous).collect()
        )
    assert list(errors[0]) == [sum(residual**2 for residual in range(N_ROWS)), 0]


def test_pack_blocks_releases_source_rows_before_yielding():
    rows = ((bytes([i % 32]) * GRID.width, [], float(i), False) for i in range(20_001))
    tracemalloc.start()
    blocks = iter(binned._pack_blocks(rows))
    bins, _, residuals, _ = next(blocks)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bins.shape == (20_001, GRID.width) and (bins[:, -1] == residuals % 32).all()
    assert retained_bytes < 1.2 * bins.nbytes and not list(binned._pack_blocks([]))


def test_tree_aggregation_cleans_up_shuffle_files(spark, rows, monkeypatch):
    monkeypatch.setattr(binned, "HISTOGRAM_BYTES", 1)
    with binned.BinnedExamples(rows, N_ROWS, GRID, 1, N_ROWS // 12) as dataset:
        files_before = disk.list_shuffle_files(spark)
        errors = dataset.split_roots(
            {0: GrowingTree(BoostSettings(2, 1, 0.5), GRID, 0)}
        )
        assert disk.wait_for_size_below(
            disk.list_shuffle_files(spark) - files_before, 1
        )
        assert dataset.outweighs_histograms(
            10**6, 7
        ) and not dataset.outweighs_histograms(10**6, 10)
    assert list(errors[0]) == [sum(residual**2 for residual in range(N_ROWS)), 0]


@pytest.mark.parametrize("depth", [0, 1, 7, 8])
def test_predict_tree_binned_matches_predict_tree(depth):
    rng = np.random.default_rng(depth)
    nodes = np.zeros(2 ** (depth + 1) - 1, NODE_DTYPE)
    node_ids = np.arange(len(nodes))
    nodes["left"], nodes["value"] = (
        np.where(node_ids < 2**depth - 1, 2 * node_ids + 1, node_ids),
        node_ids,
    )
    for field, upper_bound in {
        "input": 9,
        "threshold": GRID.missing,
        "missing_left": 2,
    }.items():
        nodes[field] = rng.integers(0, upper_bound, len(nodes))
    bins = rng.integers(0, GRID.missing + 1, (5_000, 9), np.uint8)
    assert (
        predict_tree_binned(nodes, bins, GRID.missing)
        == predict_tree(nodes, bins, GRID.missing)
    ).all()


def test_large_partition_is_packed_lazily_into_bounded_blocks():
    rows = ((bytes([i % 32]), [], float(i), False) for i in range(60_000))
    _, _, first_residuals, _ = next(blocks := iter(binned._pack_blocks(rows)))
    assert next(rows)[2] == len(first_residuals) <= 24_000
    assert [len(bins) for bins, *_ in blocks] == [24_000, 11_999]


def test_passes_aggregate_all_blocks_in_partition(spark):
    n_rows = 4 * binned.BLOCK_ROWS
    leaf = np.ones(1, NODE_DTYPE)
    leaf["left"] = 0
    columns = (
        "X'0001' AS bins",
        "array(-1) AS levels",
        "10D AS residual",
        "false AS held_out",
    )
    df = spark.range(n_rows).selectExpr(*columns)
    grid = Grid(2, 32, 2.0**-20)
    with binned.BinnedExamples(df, 1, grid, 1, n_rows) as dataset:
        assert dataset._blocks.count() == 2 * dataset._blocks.getNumPartitions()
        for _ in range(9):
            dataset.subtract({0: leaf})
        errors = dataset.split_roots(
            {0: GrowingTree(BoostSettings(2, 1, 0.5), grid, 0)}
        )
    assert list(errors[0]) == [n_rows, 0]


def make_model(n_features, *trees):
    feature_names = list(map(str, range(n_features)))
    return BoostedModel(
        BoostSettings(1, 1, 0.5), feature_names, 0, list(trees), 0, 0, [0], [None]
    )


def test_sketching_and_scoring_copy_batch_only_once():
    inputs = to_arrays(np.ones((2_000, GRID.width), np.float32))
    blocks = quantiles._blocks([pa.record_batch({"inputs": inputs})], GRID.width, 2_000)
    for step in (lambda: next(blocks), lambda: make_model(GRID.width).as_seen(inputs)):
        tracemalloc.start()
        batch_copy = step()
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert (batch_copy == 1).all() and peak_bytes < 1.5 * batch_copy.nbytes


def test_histogram_of_contiguous_rows_avoids_take():
    class NoTakeArray(np.ndarray):
        take = None

    bins = np.random.default_rng(5).integers(0, 33, (300, 7), np.uint8)
    chunk = BinnedChunk(
        bins, np.zeros((300, 0)), np.zeros((1, 300)), np.zeros(300), Grid(7, 32, 1)
    )
    vars(chunk)["_pairs"] = chunk._pairs.view(NoTakeArray)
    row_indices = np.arange(20, 250)
    assert (
        chunk._tally_in_pairs(row_indices, row_indices)
        == chunk._tally(row_indices, row_indices)
    ).all()


def test_assign_bins_matches_searchsorted():
    rng = np.random.default_rng(8)
    edges = np.sort(rng.integers(-9, 9, (5, 255))).astype(np.float32)
    values = rng.choice([*range(-10, 11), 0.5, np.nan, np.inf, -np.inf], (300, 5))
    expected = np.array(list(map(np.searchsorted, edges, values.T))).T
    assert (binned._assign_bins(values.astype(np.float32), edges) == expected).all()
