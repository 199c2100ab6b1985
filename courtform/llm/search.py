"""Exact top-k inner-product search, pruned by segment statistics (after Hwang et al., 2012).

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over
the segments of ``n * ((mean_q - mean_x)^2 + (std_q - std_x)^2)``, and shorter segments give a
tighter bound. As ``2 q.x = |q|^2 + |x|^2 - distance^2``, this gives an upper bound on the inner
product. Bounds are checked from coarse to fine against the query's current k-th best score, and
only the remaining candidates are scored exactly.

Queries and rows both grow with the table, so neither is broadcast. Both are hash-partitioned into
blocks, each pair of blocks (a tile) is searched independently, and the per-tile results are merged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.llm.texts import positions_in_runs
from courtform.operators.keyed import top_n_per_key
from courtform.session import snapshot

# Number of queries and rows for which a task computes bounds at once. The first row batch is small
# and holds the largest norms, which gives each query a high initial pruning threshold.
QUERY_BATCH_SIZE = 128
ROW_BATCH_SIZE = 2048
INITIAL_BATCH_ROWS = 128

# Above this fraction of remaining pairs, computing all bounds is faster than gathering those pairs.
DENSITY_THRESHOLD = 1 / 16

# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-9

INT64_INFO = np.iinfo(np.int64)


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class SegmentSearch:
    """Finds the top ``k`` rows per query, pruning at each of the ``segment_lengths`` in order.

    A block holds about ``block_values`` vector components. Only ``k`` affects the result.
    """

    k: int = 10
    segment_lengths: Sequence[int] = (16, 4, 2)
    block_values: int = 1 << 20

    def __post_init__(self):
        if min(self.k, self.block_values, *self.segment_lengths) < 1:
            raise ValueError(f"invalid settings: {self}")

    def top_k(self, queries: DataFrame, rows: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and integer inner-product ``score``.

        Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Ties go to the smaller
        id. A query skips rows with its own id, and gets fewer than ``k`` results only if no more
        exist. Rows with a null id, vector or component are ignored. Duplicate rows are separate
        candidates; queries are deduplicated, and different queries with the same id share a
        ranking. Shorter vectors are zero-padded. Scores are clamped to the range of a long.
        """
        queries, num_query_blocks = self._deal(
            _filter_valid_vectors(queries).distinct()
        )
        rows, num_row_blocks = self._deal(_filter_valid_vectors(rows))
        tile_keys = ["query_block", "row_block"]
        queries = _replicate_blocks(
            queries, tile_keys[0], num_query_blocks, tile_keys[1], num_row_blocks
        )
        rows = _replicate_blocks(
            rows, tile_keys[1], num_row_blocks, tile_keys[0], num_query_blocks
        )
        candidates = queries.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
        candidates = candidates.applyInArrow(
            lambda left, right: self._search_tile(left, right),
            "query_id long, vec_id long, score long",
        )
        ranked = top_n_per_key(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], self.k
        )
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _deal(self, vectors: DataFrame) -> tuple[DataFrame, int]:
        """Salt each row, including duplicates, in ``lot``; return the rows and the block count."""
        salted = snapshot(
            vectors.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
        )
        num_values = salted.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
        return salted, num_values // self.block_values + 1

    def _search_tile(self, queries: pa.Table, rows: pa.Table) -> pa.Table:
        width = max(1, min(_max_vector_length(queries), _max_vector_length(rows)))
        rows = rows.take(np.argsort(-_Vectors.of(rows, width, []).squared_norms))
        row_batches = self._groups(
            rows, width, [0, *range(INITIAL_BATCH_ROWS, len(rows), ROW_BATCH_SIZE)]
        )
        results = [np.zeros((3, 0), np.int64)]
        for query_batch in self._groups(
            queries, width, range(0, len(queries), QUERY_BATCH_SIZE)
        ):
            top_k = np.zeros((3, 0), np.int64)
            for row_batch in row_batches:
                top_k = self._improve(top_k, query_batch, row_batch)
            results.append([query_batch.ids[top_k[0]], top_k[1], top_k[2]])
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    def _groups(
        self, table: pa.Table, width: int, starts: Sequence[int]
    ) -> list["_Vectors"]:
        batches = (table[start:stop] for start, stop in pairwise([*starts, len(table)]))
        return [
            _Vectors.of(batch, width, self.segment_lengths)
            for batch in batches
            if len(batch)
        ]

    def _improve(
        self, top_k: np.ndarray, queries: "_Vectors", rows: "_Vectors"
    ) -> np.ndarray:
        """Merge a row batch into ``top_k``, a 3 x n array of query indices, row ids and scores."""
        kth_ids, kth_scores = (
            np.full(len(queries.ids), limit)
            for limit in (INT64_INFO.max, INT64_INFO.min)
        )
        filled_idx, *kth_entries = top_k[
            :, positions_in_runs(np.bincount(top_k[0])) == self.k - 1
        ]
        kth_ids[filled_idx], kth_scores[filled_idx] = kth_entries

        mask = _survivors(queries, rows, kth_scores)
        query_idx, row_idx = _pairs(mask)
        ids = rows.ids[row_idx]
        scores = _exact_scores(queries, rows, mask)
        qualifies = np.where(
            scores == kth_scores[query_idx],
            ids <= kth_ids[query_idx],
            scores > kth_scores[query_idx],
        )
        merged = np.concatenate(
            [top_k, [query_idx[qualifies], ids[qualifies], scores[qualifies]]], axis=1
        )
        merged = merged[:, np.lexsort([merged[1], ~merged[2], merged[0]])]
        return merged[:, positions_in_runs(np.bincount(merged[0])) < self.k]


@dataclass(frozen=True)
class _Vectors:
    """A batch of vectors with their segment statistics at each level, from coarse to fine.

    The statistics are scaled to preserve the vectors' norms, so distances between statistics are
    lower bounds on distances between vectors.
    """

    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, table: pa.Table, width: int, segment_lengths: Sequence[int]
    ) -> "_Vectors":
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        within_width = positions_in_runs(lengths) < width
        values = np.zeros((len(table), width), np.int64)
        values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()[
            within_width
        ]
        doubles = values.astype(np.float64)
        levels = [_segment_statistics(doubles, length) for length in segment_lengths]
        return cls(table["vec_id"].to_numpy(), values, (doubles**2).sum(axis=1), levels)


def _survivors(queries: _Vectors, rows: _Vectors, kth_scores: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the (query, row) pairs that are not pruned at any level."""
    # The statistics preserve norms, so the distance bound reduces to comparing their inner product.
    tolerance = BOUND_TOLERANCE * (queries.squared_norms + rows.squared_norms.max())
    thresholds = np.where(kth_scores > INT64_INFO.min, kth_scores - tolerance, -np.inf)
    mask = queries.ids[:, None] != rows.ids
    for query_stats, row_stats in zip(queries.levels, rows.levels):
        if _is_dense(mask):
            mask &= query_stats @ row_stats.T >= thresholds[:, None]
        else:
            query_idx, row_idx = _pairs(mask)
            mask[query_idx, row_idx] = (
                _masked_inner_products(query_stats, row_stats, mask)
                >= thresholds[query_idx]
            )
    return mask


def _is_dense(wanted: np.ndarray) -> bool:
    return np.count_nonzero(wanted) > DENSITY_THRESHOLD * wanted.size


def _pairs(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, which is much slower on 2-D than on 1-D arrays."""
    return np.divmod(np.flatnonzero(wanted), wanted.shape[1])


def _segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _masked_inner_products(
    left: np.ndarray, right: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute inner products for the pairs selected by the ``wanted`` mask, in row-major order."""
    if not _is_dense(wanted):
        query_idx, row_idx = _pairs(wanted)
        return np.einsum(
            "ij,ij->i", left.take(query_idx, axis=0), right.take(row_idx, axis=0)
        )
    return np.concatenate(
        [right.compress(mask, axis=0) @ vector for vector, mask in zip(left, wanted)]
    )


def _exact_scores(queries: _Vectors, rows: _Vectors, wanted: np.ndarray) -> np.ndarray:
    if queries.squared_norms.max() * rows.squared_norms.max() < 2.0**124:
        return _masked_inner_products(queries.values, rows.values, wanted)
    unclamped = _masked_inner_products(
        queries.values.astype(object), rows.values.astype(object), wanted
    )
    return unclamped.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)


def _max_vector_length(table: pa.Table) -> int:
    return table["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    typed = typed.toDF("vec_id", "vector")
    return typed.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _replicate_blocks(
    salted: DataFrame,
    block_col: str,
    num_blocks: int,
    other_col: str,
    num_other_blocks: int,
):
    """Assign each row to a block and replicate it for every block of the other table."""
    other_block = F.explode(
        F.sequence(F.lit(0), F.lit(num_other_blocks - 1).cast("long"))
    )
    block = F.pmod("lot", F.lit(num_blocks))
    return salted.select(
        "vec_id", "vector", block.alias(block_col), other_block.alias(other_col)
    )
