"""Unions, deduplication and lookup joins that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(df, keys, order_col, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(df, keys, order_col, F.max_by)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence, n: int
) -> DataFrame:
    """Keep the top ``n`` rows per key with their rank in ``place``, pruning before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, agg_fn
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_fn(value_struct, order_col).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Using a struct as the join key
    guarantees both, even when ``lookup`` was just aggregated by the same keys. The join is
    null-safe. Spark still broadcasts ``lookup`` if it is small enough.
    """
    join_key = F.struct(*on)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*on)
    return df.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    The planner considers only the size of ``df``, not the cost of shuffling wide rows on the other
    side of the join. This triggers a count, so ``df`` should already be materialized in storage.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
