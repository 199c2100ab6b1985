"""Pairwise means, variances and covariances for the elements of an array column.

Each pair uses its pairwise-complete observations, which MLlib's correlation does not support, and
thousands of ``corr`` aggregates would not compile. Instead, each partition is reduced with a few
matrix products, and Spark merges the partial moments per pair (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtform.functions.arrays import to_matrix

PARTIAL_MOMENTS_SCHEMA = """
    a long, b long, n long, products double,
    mean_a double, squares_a double, low_a double, high_a double,
    mean_b double, squares_b double, low_b double, high_b double
"""


def compute_pairwise_moments(df: DataFrame, column: str, width: int) -> DataFrame:
    """Return one row per pair of positions ``a <= b`` with at least one complete observation.

    The output has ``n_rows``, the population ``covariance``, ``variance_a`` and ``variance_b``, and
    the ``correlation``, which is null if either element is constant over those observations.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _PairwiseAccumulator(width)
        for batch in batches:
            accumulator.add(to_matrix(batch[column], width))
        yield accumulator.moments()

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_offsets = {
        f"off_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    moments = (
        df.select(column)
        .mapInArrow(reduce_partition, PARTIAL_MOMENTS_SCHEMA)
        .withColumns(mean_offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_rows"),
            F.expr("sum(products + n * off_a * off_b) / sum(n)").alias("covariance"),
            F.expr("sum(squares_a + n * off_a * off_a) / sum(n)").alias("variance_a"),
            F.expr("sum(squares_b + n * off_b * off_b) / sum(n)").alias("variance_b"),
            F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)").alias(
                "both_vary"
            ),
        )
    )
    correlation = F.try_divide(
        "covariance", F.sqrt("variance_a") * F.sqrt("variance_b")
    )
    return moments.withColumn(
        "correlation", F.when(F.col("both_vary"), correlation)
    ).drop("both_vary")


class _PairwiseAccumulator:
    """Accumulate pairwise statistics across batches.

    Entry ``[i, j]`` of each matrix describes element ``i`` over the rows where ``j`` is also present.
    Values are centred on the mean of their first batch to avoid catastrophic cancellation.
    """

    def __init__(self, width: int):
        self.centre = np.zeros(width)
        self.n, self.sums, self.squares, self.products = np.zeros((4, width, width))
        self.low, self.high = np.full((2, width, width), np.nan)

    def add(self, values: np.ndarray) -> None:
        is_present = ~np.isnan(values)
        mask = is_present.astype(float)
        batch_means = np.nansum(values, axis=0) / np.maximum(mask.sum(axis=0), 1)
        self.centre = np.where(self.n.diagonal() > 0, self.centre, batch_means)
        centred = np.where(is_present, values - self.centre, 0)

        self.n += mask.T @ mask
        self.sums += centred.T @ mask
        self.squares += (centred**2).T @ mask
        self.products += centred.T @ centred
        self.low = np.fmin(self.low, _pairwise_extrema(np.fmin, values, is_present))
        self.high = np.fmax(self.high, _pairwise_extrema(np.fmax, values, is_present))

    def moments(self) -> pa.RecordBatch:
        means = self.sums / np.maximum(self.n, 1)
        products = self.products - self.sums * means.T
        element_stats = {
            "mean": means + self.centre[:, None],
            "squares": np.maximum(self.squares - self.sums * means, 0),
            "low": self.low,
            "high": self.high,
        }
        a, b = np.nonzero(np.triu(self.n))
        return pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": self.n[a, b].astype(np.int64),
                "products": products[a, b],
            }
            | {f"{name}_a": matrix[a, b] for name, matrix in element_stats.items()}
            | {f"{name}_b": matrix[b, a] for name, matrix in element_stats.items()}
        )


def _pairwise_extrema(
    reducer: np.ufunc, values: np.ndarray, is_present: np.ndarray
) -> np.ndarray:
    """Compute each pair's min or max. Complete rows apply to every pair and are reduced once."""
    is_complete = is_present.all(axis=1)
    complete_extrema = reducer.reduce(values[is_complete], axis=0, initial=np.nan)
    incomplete_rows = values[~is_complete]
    incomplete_extrema = [
        reducer.reduce(incomplete_rows[mask], axis=0, initial=np.nan)
        for mask in is_present[~is_complete].T
    ]
    return reducer(complete_extrema, incomplete_extrema).T
