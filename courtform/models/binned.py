"""Binned training data for boosted models: one byte per feature and one residual per model.

Training scans this data thousands of times, so it is stored as an RDD of packed blocks to avoid
query planning and row conversion on each pass. Workers process one block at a time.
"""

import gc
import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row

from courtform.functions.arrays import to_matrix
from courtform.models.growth import ROOT, GrowingTree, NodeRowIndex, grow_subtree
from courtform.models.histograms import BinnedChunk, Grid
from courtform.models.settings import BoostSettings
from courtform.models.trees import Split, predict_tree_binned
from courtform.operators.quantiles import approx_array_quantiles
from courtform.session import get_shared_dir

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

# Query several quantiles per bin so that rare values of a binary feature also get a bin.
POINTS_PER_BIN = 16

MIN_PARTITIONS, MIN_PARTITION_ROWS = 3, 1_000
TREES_PER_CHECKPOINT = 8
UNPACKED_ROWS, BLOCK_ROWS = 1_000, 24_000

# Small enough for a batch to stay in the CPU cache while it is compared to all bin edges.
BINNING_BATCH_ROWS = 128

# Maximum total size of the histograms that a task computes in one pass.
HISTOGRAM_BYTES = 32 << 20

# Approximate number of tasks whose histograms are combined in one merge.
FAN_IN = 8

# Sentinel node ID under which a model's squared errors are stored.
ERRORS_KEY = 0

# (model index, node ID in that model's current tree)
Node = tuple[int, int]


def compute_bin_edges(train: DataFrame, width: int, n_bins: int) -> np.ndarray:
    """Compute each feature's upper bin edges from a mergeable quantile sketch of all rows.

    Low-cardinality features get one bin per distinct value. Unused edges are the float32 maximum.
    """
    probabilities = np.arange(n_bins * POINTS_PER_BIN) / (n_bins * POINTS_PER_BIN)
    quantiles_df = approx_array_quantiles(
        train, "inputs", width, probabilities, SKETCH_ACCURACY
    )
    edges = np.full((width, n_bins), np.finfo(np.float32).max)
    for feature_idx, quantiles in quantiles_df.collect():
        feature_edges = np.unique(quantiles)
        if len(feature_edges) >= n_bins:
            feature_edges = np.unique(quantiles[POINTS_PER_BIN::POINTS_PER_BIN])
        edges[feature_idx, : len(feature_edges)] = feature_edges
    return edges


def to_bins(examples_df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Replace ``inputs`` with a binary ``bins`` column holding a one-byte bin index per feature."""
    width = len(edges)
    passthrough_schema = examples_df.drop("inputs").schema.toNullable()

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _assign_bins(to_matrix(batch["inputs"], width), edges)
            packed = pa.Array.from_buffers(
                pa.binary(width), len(batch), [None, pa.py_buffer(bins)]
            )
            yield batch.drop_columns("inputs").append_column(
                "bins", packed.cast(pa.binary())
            )

    return examples_df.mapInArrow(bin_batches, passthrough_schema.add("bins", "binary"))


class BinnedExamples:
    """Binned rows cached for repeated passes. Use as a context manager to unpersist them on exit.

    ``rows`` has the columns ``bins``, ``levels``, ``residual`` and ``held_out``. Each partition
    holds at most roughly ``task_rows`` rows. Every pass subtracts the latest trees' predictions
    from the residuals on the fly. Residuals are checkpointed every few trees, which bounds that
    cost and allows recovery from executor loss. The bins are immutable and written only once.
    """

    def __init__(
        self, rows: DataFrame, n_rows: int, grid: Grid, n_models: int, task_rows: int
    ):
        get_shared_dir(rows.sparkSession)
        self.grid, self._task_rows = grid, task_rows
        self._cores = rows.sparkSession.sparkContext.defaultParallelism
        parallelism = min(self._cores, n_rows // MIN_PARTITION_ROWS)
        n_partitions = max(MIN_PARTITIONS, parallelism, math.ceil(n_rows / task_rows))
        repartitioned_df = rows.select(
            "bins", "levels", "residual", "held_out"
        ).repartition(n_partitions)
        self._blocks = _kept(repartitioned_df.rdd.mapPartitions(_pack_blocks))
        repartitioned_df.rdd.cleanShuffleDependencies()
        self._residuals = _kept(self._blocks.map(partial(_init_residuals, n_models)))
        self._latest = []

    def __enter__(self) -> "BinnedExamples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()
        self._residuals.unpersist()

    def outweighs_histograms(self, n_rows: float, depth: int) -> bool:
        """Return whether ``n_rows`` rows use more bytes than all tasks' full-tree histograms."""
        n_histograms = self._blocks.getNumPartitions() * 2 ** (depth - 1)
        return n_rows * self.grid.width > n_histograms * 8 * math.prod(self.grid.shape)

    def grow(self, trees: Mapping[int, GrowingTree]) -> None:
        """Grow the given trees to full depth, sharing each data pass across models."""
        nodes_per_pass = max(1, HISTOGRAM_BYTES // (8 * math.prod(self.grid.shape)))
        while pending := [
            (model_idx, node)
            for model_idx, tree in trees.items()
            for node in tree.wanted
        ]:
            for node_batch in batched(pending, nodes_per_pass):
                self._measure(trees, node_batch)
        if any(tree.subtrees for tree in trees.values()):
            self._finish_subtrees(trees)

    def split_roots(self, trees: Mapping[int, GrowingTree]) -> dict[int, np.ndarray]:
        """Split the new trees' roots and return each model's prior squared errors, in one pass."""
        sums = self._measure(trees, [(model_idx, ROOT) for model_idx in trees])
        return {model_idx: sums[model_idx, ERRORS_KEY] for model_idx in trees}

    def subtract(self, trees: Mapping[int, np.ndarray]) -> None:
        """Subtract the completed trees' predictions from their models' residuals."""
        self._latest.append(trees)
        if len(self._latest) == TREES_PER_CHECKPOINT:
            previous_residuals = self._residuals
            self._residuals, self._latest = (
                _kept(self._chunks().map(_get_residuals)),
                [],
            )
            previous_residuals.unpersist()

    def _chunks(self) -> RDD:
        zipped_rdd = self._blocks.zip(self._residuals)
        return zipped_rdd.map(
            partial(_get_current_chunk, self.grid, list(self._latest))
        )

    def _measure(
        self, trees: Mapping[int, GrowingTree], wanted: Sequence[Node]
    ) -> dict:
        """Aggregate the ``wanted`` nodes' histograms across tasks and pass them to the trees."""
        splits = {model_idx: trees[model_idx].splits for model_idx, _ in wanted}
        partial_sums = self._chunks().map(partial(_compute_histograms, splits, wanted))
        # Each tree-reduce level needs a shuffle, which is slower than collecting a few histograms.
        n_bytes = (
            partial_sums.getNumPartitions()
            * len(wanted)
            * 8
            * math.prod(self.grid.shape)
        )
        sums = (
            partial_sums.reduce(_add_sums)
            if n_bytes <= HISTOGRAM_BYTES
            else _tree_reduce_sums(partial_sums)
        )
        for model_idx, node in wanted:
            trees[model_idx].take(node, sums[model_idx, node])
        return sums

    def _finish_subtrees(self, trees: Mapping[int, GrowingTree]) -> None:
        """Shuffle each small node's rows to one task to grow its subtree (Panda et al., 2009)."""
        sizes = {
            (i, node): n
            for i, tree in trees.items()
            for node, n in tree.subtrees.items()
        }
        min_tasks = math.ceil(sum(sizes.values()) / self._task_rows)
        n_tasks = max(min_tasks, min(self._cores, len(sizes)))
        task_by_node = _dealt(sizes, n_tasks)
        splits = {model_idx: tree.splits for model_idx, tree in trees.items()}
        settings = {model_idx: tree.settings for model_idx, tree in trees.items()}

        node_rows_rdd = self._chunks().flatMap(partial(_pieces, splits, list(sizes)))
        shuffled_rdd = node_rows_rdd.partitionBy(
            n_tasks, lambda node: task_by_node[node]
        )
        splits_rdd = shuffled_rdd.mapPartitions(
            partial(_grow_subtrees, self.grid, settings)
        )
        for model_idx, node, split in splits_rdd.collect():
            trees[model_idx].splits[node] = Split(*split)
        splits_rdd.cleanShuffleDependencies()


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin each value by counting the edges it does not exceed. NaN gets the missing-value bin.

    With few edges, vectorized comparisons are faster than a binary search per value.
    """
    bins = np.full(values.shape, edges.shape[1], np.uint8)
    edges_by_bin = np.ascontiguousarray(edges.T)
    for start in range(0, len(values), BINNING_BATCH_ROWS):
        batch = values[start : start + BINNING_BATCH_ROWS]
        batch_bins = bins[start : start + BINNING_BATCH_ROWS]
        for upper_edges in edges_by_bin:
            batch_bins -= (batch <= upper_edges).view(np.uint8)
    return bins


def _dealt(sizes: Mapping[Node, float], n_tasks: int) -> dict[Node, int]:
    """Greedily assign nodes, largest first, to the least-loaded task."""
    load_heap = [(0, task) for task in range(n_tasks)]
    task_by_node = {}
    for node in sorted(sizes, key=sizes.get, reverse=True):
        load, task_by_node[node] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[node], task_by_node[node]))
    return task_by_node


def _kept(rdd: RDD) -> RDD:
    """Persist and checkpoint blocks, pickled individually so they can be zipped without a copy."""
    rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def _pack_blocks(rows: Iterable[Row]) -> Iterator[tuple]:
    """Pack a partition into blocks, in small batches because Row objects use far more memory."""
    return iter(partial(_next_block, iter(rows)), None)


def _next_block(rows: Iterator[Row]) -> tuple | None:
    if not (
        batches := list(
            map(_rows_to_arrays, batched(islice(rows, BLOCK_ROWS), UNPACKED_ROWS))
        )
    ):
        return None
    bins, *other_columns = map(np.concatenate, zip(*batches))
    return np.asfortranarray(bins), *other_columns


def _rows_to_arrays(rows: Sequence[Row]) -> tuple:
    bins, levels, residuals, held_out = zip(*rows)
    # Use column-major order because passes read one feature at a time.
    matrix = np.asfortranarray(
        np.frombuffer(b"".join(bins), np.uint8).reshape(len(bins), -1)
    )
    return matrix, np.int32(levels), np.array(residuals), np.array(held_out)


def _init_residuals(n_models: int, block: tuple) -> np.ndarray:
    _, _, residuals, _ = block
    return np.tile(residuals, (n_models, 1))


def _get_residuals(chunk: BinnedChunk) -> np.ndarray:
    return chunk.residuals


def _get_current_chunk(
    grid: Grid, latest: Sequence[Mapping[int, np.ndarray]], pair: tuple
) -> BinnedChunk:
    _freeze_gc_once()
    (bins, levels, _, held_out), residuals = pair
    chunk = BinnedChunk(bins, levels, residuals, held_out, grid)
    for trees in latest:
        for model_idx, nodes in trees.items():
            chunk.residuals[model_idx] -= predict_tree_binned(
                nodes, chunk.inputs, grid.missing
            )
    return chunk


def _freeze_gc_once() -> None:
    """Freeze loaded objects once per worker so that post-task garbage collection skips them.

    With pandas and Arrow imported, that collection takes about as long as a full pass.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _compute_histograms(
    splits: Mapping[int, dict], wanted: Sequence[Node], chunk: BinnedChunk
) -> dict:
    row_indexes = {
        i: NodeRowIndex(chunk, tree_splits) for i, tree_splits in splits.items()
    }
    errors = {(i, ERRORS_KEY): chunk.squared_errors(i) for i in splits}
    return errors | {
        (i, node): chunk.histogram(i, row_indexes[i][node]) for i, node in wanted
    }


def _add_sums(one: dict, other: dict) -> dict:
    return {key: sums + other[key] for key, sums in one.items()}


def _tree_reduce_sums(sums: RDD) -> dict:
    """Tree-reduce the partial sums. Unlike ``treeReduce``, this cleans up its shuffle files."""
    sums = sums.mapPartitionsWithIndex(_sum_partition)
    while (n_tasks := sums.getNumPartitions()) > FAN_IN:
        shuffled_rdd = sums.partitionBy(math.ceil(n_tasks / FAN_IN), int)
        sums = shuffled_rdd.values().mapPartitionsWithIndex(_sum_partition)
    total = reduce(_add_sums, (partition_sums for _, partition_sums in sums.collect()))
    sums.cleanShuffleDependencies()
    return total


def _sum_partition(task: int, sums: Iterable[dict]) -> Iterator[tuple[int, dict]]:
    """Yield a non-empty partition's total, keyed by its target partition in the next merge."""
    if first := next(sums := iter(sums), None):
        yield task // FAN_IN, reduce(_add_sums, sums, first)


def _pieces(
    splits: Mapping[int, dict], wanted: Sequence[Node], chunk: BinnedChunk
) -> Iterator[tuple]:
    row_indexes = {
        i: NodeRowIndex(chunk, tree_splits) for i, tree_splits in splits.items()
    }
    bins = np.ascontiguousarray(chunk.bins)
    for model_idx, node in wanted:
        if len(rows := row_indexes[model_idx][node]):
            yield (model_idx, node), (
                bins[rows],
                chunk.levels[rows],
                chunk.residuals[model_idx, rows],
            )


def _grow_subtrees(
    grid: Grid, settings: Mapping[int, BoostSettings], pieces: Iterable
) -> Iterator:
    batches_by_node = defaultdict(list)
    for node, batch in pieces:
        batches_by_node[node].append(batch)
    for (model_idx, root), batches in batches_by_node.items():
        bins, levels, residuals = map(np.concatenate, zip(*batches))
        chunk = BinnedChunk(
            bins, levels, residuals[None], np.zeros(len(bins), bool), grid
        )
        for node, split in grow_subtree(chunk, root, settings[model_idx]).items():
            yield model_idx, node, tuple(split)
