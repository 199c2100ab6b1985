"""Approximate quantiles for each position of an array column, using mergeable sketches.

Exploding hundreds of inputs into ``percentile_approx`` makes Spark sort every value. Instead, each
task sorts a block of rows by column and keeps evenly spaced order statistics, each weighted by the
number of values it represents. Sketches are merged with bounded fan-in and compressed again
(Greenwald and Khanna, 2004). Each compression adds rank error, so a deeper merge tree keeps more
points.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.functions.arrays import to_matrix

# Number of values a task sorts at once, and the approximate number of sketches per merge.
BLOCK_VALUES = 8 << 20
FAN_IN = 256

POINT_DTYPE = np.dtype([("value", np.float32), ("weight", np.int64)])
SKETCH_SCHEMA = "position long, lot long, points binary"


def approx_array_quantiles(
    rows: DataFrame,
    column: str,
    width: int,
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Compute ``quantiles`` at the given ``probabilities`` for each ``position`` in ``column``.

    Each quantile is an input value in single precision, with a relative rank error of at most
    ``1 / accuracy``. Null, NaN and positive infinity are treated as missing, and positions with
    only missing values are omitted. ``rows`` is counted first, so it is scanned twice.
    """
    block_rows = math.ceil(BLOCK_VALUES / width)
    groups_per_level = [math.ceil(rows.count() / block_rows)]
    while groups_per_level[-1] > FAN_IN:
        groups_per_level.append(math.ceil(groups_per_level[-1] / FAN_IN))
    sketch_size, probabilities = accuracy * len(groups_per_level), np.asarray(
        probabilities
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_ids = count(TaskContext.get().partitionId() << 32)
        for group_id, block in zip(group_ids, _blocks(batches, width, block_rows)):
            block.sort()
            valid_values = {
                pos: values[: values.searchsorted(np.inf)]
                for pos, values in enumerate(block)
            }
            block_sketches = {
                pos: _compress_sketch(values, np.arange(len(values)) + 1, sketch_size)
                for pos, values in valid_values.items()
            }
            yield from _build_sketch_table(block_sketches, group_id).to_batches()

    def merge_group(key: tuple, sketches: pa.Table) -> pa.Table:
        return _build_sketch_table(
            {key[0].as_py(): _compress_sketch(*_merge_sketches(sketches), sketch_size)},
            key[1].as_py(),
        )

    def extract_quantiles(key: tuple, sketches: pa.Table) -> pa.Table:
        values, ranks = _merge_sketches(sketches)
        quantiles = values[ranks.searchsorted(probabilities * ranks[-1])]
        return pa.table({"position": [key[0].as_py()], "quantiles": [quantiles]})

    sketches = (
        rows.select(column)
        .mapInArrow(sketch_partition, SKETCH_SCHEMA)
        .filter("length(points) > 0")
    )
    for n_groups in groups_per_level[1:]:
        regrouped = sketches.withColumn(
            "lot", F.pmod(F.xxhash64("lot"), F.lit(n_groups))
        )
        sketches = regrouped.groupBy("position", "lot").applyInArrow(
            merge_group, SKETCH_SCHEMA
        )
    return sketches.groupBy("position").applyInArrow(
        extract_quantiles, "position long, quantiles array<float>"
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], width: int, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield blocks of about ``n_rows`` input rows, transposed to one row per array position."""
    buffer = []
    for batch in batches:
        buffer.append(to_matrix(batch.column(0), width))
        if sum(map(len, buffer)) >= n_rows:
            yield _drain_buffer(buffer, width)
    if buffer:
        yield _drain_buffer(buffer, width)


def _drain_buffer(buffer: list[np.ndarray], width: int) -> np.ndarray:
    """Concatenate and transpose the matrices, removing each from ``buffer`` as it is copied."""
    block = np.empty((width, end := sum(map(len, buffer))), np.float32)
    while buffer:
        start = end - len(buffer[-1])
        block[:, start:end], end = buffer.pop().T, start
    return block


def _compress_sketch(values: np.ndarray, ranks: np.ndarray, size: int) -> bytes:
    """Serialize the first of the sorted values and up to ``size`` more at evenly spaced ranks."""
    if len(values) > size:
        indices = np.unique(ranks.searchsorted(np.linspace(0, ranks[-1], size + 1)))
        values, ranks = values[indices], ranks[indices]
    return np.rec.fromarrays([values, np.diff(ranks, prepend=0)], POINT_DTYPE).tobytes()


def _merge_sketches(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge sketches, returning their values in ascending order and their combined ranks."""
    points = np.frombuffer(b"".join(sketches["points"].to_pylist()), POINT_DTYPE)
    sort_indices = points["value"].argsort()
    return points["value"][sort_indices], points["weight"][sort_indices].cumsum()


def _build_sketch_table(points: dict[int, bytes], group_id: int) -> pa.Table:
    columns = [list(points), [group_id] * len(points), list(points.values())]
    return pa.table(columns, ["position", "lot", "points"])
