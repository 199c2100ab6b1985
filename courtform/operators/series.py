"""Skew-tolerant window functions over ordered series of any length.

A regular window processes each series in one task. That works for a team's hundred games a season,
but not for a code shared by many teams or a season-wide ranking. :class:`Series` therefore counts
rows per key first. Short series use a regular window. Long ones are range-partitioned into blocks,
each with its own window, and one partial aggregate per block propagates state to later blocks.
These aggregates are materialized, so each further step adds one small join instead of duplicating
the query plan. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtform.session import snapshot

BLOCK, PLACE = "_block", "_place"
BLOCK_ROWS_SETTING = "spark.courtform.blockRows"
DEFAULT_BLOCK_ROWS = 100_000
BLOCKS_PER_RANGE = 10

# Above this many long series, split all series into blocks instead of listing keys in a filter.
MAX_LISTED_SERIES = 1_000


@dataclass(frozen=True)
class Lookback:
    """A mergeable aggregate over the rows preceding the current row.

    ``value`` is the state for a single row, ``fold`` reduces the preceding states in a window,
    ``gather`` aggregates the states of a whole block, ``merge`` combines an earlier state with a
    later one, and ``result`` converts a state to the output value. A null state means no rows.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    gather: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column] = lambda state: state


def total(column: Column | str) -> Lookback:
    """Return the running sum over preceding rows, or null if they have no non-null values."""
    return Lookback(
        _as_column(column),
        lambda value, window: F.sum(value).over(_preceding_rows_window(window)),
        F.sum,
        lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    )


def position(weight: Column | None = None) -> Lookback:
    """Count the preceding rows, optionally weighting each by ``weight``."""
    running_count = total((F.lit(1) if weight is None else weight).cast("long"))
    return replace(running_count, result=lambda count: F.coalesce(count, F.lit(0)))


def lookback_max(column: Column | str) -> Lookback:
    """Return the running maximum over preceding rows, or null if they have no non-null values."""
    return Lookback(
        _as_column(column),
        lambda value, window: F.max(value).over(_preceding_rows_window(window)),
        F.max,
        F.greatest,
    )


def lookback_last_n(column: Column | str, n: int) -> Lookback:
    """Collect the values of up to ``n`` immediately preceding rows into an array, oldest first."""

    def collect_over_window(values: Column, window: WindowSpec) -> Column:
        return tail(F.flatten(F.collect_list(values).over(window.rowsBetween(-n, -1))))

    def collect_block(values: Column) -> Column:
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(PLACE, values.alias("values")))
        )
        return tail(F.flatten(sorted_entries["values"]))

    def tail(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, n))

    return Lookback(
        F.array(column),
        collect_over_window,
        collect_block,
        lambda earlier, later: tail(F.concat(earlier, later)),
    )


def lookback_lag(column: Column | str, offset: int = 1) -> Lookback:
    """Return the value ``offset`` rows back, like ``lag``. Nulls are not forward-filled."""
    if offset > 1:
        return replace(
            lookback_last_n(column, offset),
            result=lambda values: F.try_element_at(values, F.lit(-offset)),
        )
    return Lookback(
        F.struct(_as_column(column).alias("value")),
        lambda value, window: F.lag(value).over(window),
        lambda value: F.max_by(value, PLACE),
        lambda earlier, later: F.coalesce(later, earlier),
        lambda state: state["value"],
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by non-null ``keys`` and sorted by ``order``, which must have no ties.

    ``short`` holds the series that fit in one block. ``long`` holds the rest, if any, with a block
    ID and a row ID that both increase monotonically within each series. When ``long`` is set,
    ``is_long`` is a predicate on the keys alone that identifies the long series.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    short: DataFrame
    long: DataFrame | None = None
    is_long: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        sized_by: DataFrame | None = None,
        prepartitioned: DataFrame | None = None,
    ) -> "Series":
        """Count ``rows`` per key and split the long series into blocks.

        ``sized_by`` is a DataFrame that is cheaper to count than ``rows`` and has at least as many
        rows per key, such as the scan before deduplication. ``prepartitioned`` holds the same rows
        already partitioned by the keys and is used only for the short series.
        """
        prepartitioned = rows if prepartitioned is None else prepartitioned
        block_rows = _get_block_rows(rows)
        series_hash = F.xxhash64(F.lit(0), *keys)
        key_counts = (rows if sized_by is None else sized_by).groupBy(*keys).count()
        skewed_counts = key_counts.filter(F.col("count") > block_rows).withColumn(
            "hash", series_hash
        )
        skewed_keys = skewed_counts.orderBy("hash").take(MAX_LISTED_SERIES + 1)
        if not skewed_keys:
            return cls(keys, order_by, prepartitioned)

        if len(skewed_keys) <= MAX_LISTED_SERIES:
            # A literal filter is pushed down to the scans, so no row is joined or shuffled on both
            # paths. Filtering on the string keys too enables partition and row group pruning.
            is_long = series_hash.isin([row["hash"] for row in skewed_keys])
            for key in (key for key in keys if isinstance(skewed_keys[0][key], str)):
                is_long &= F.col(key).isin(sorted({row[key] for row in skewed_keys}))
            n_long_rows = sum(row["count"] for row in skewed_keys)
        else:
            is_long = F.lit(True)
            n_long_rows = key_counts.agg(F.sum("count")).first()[0]
        blocks = _split_into_blocks(
            rows.filter(is_long), [*keys, *order_by], n_long_rows, block_rows
        )
        return cls(keys, order_by, prepartitioned.filter(~is_long), blocks, is_long)

    @classmethod
    def in_blocks(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Series":
        """Split all series into blocks without per-key counts, for data with a few long series."""
        rows = snapshot(rows)
        blocks = _split_into_blocks(
            rows, [*keys, *order_by], rows.count(), _get_block_rows(rows)
        )
        return cls(keys, order_by, rows.limit(0), blocks, F.lit(True))

    @property
    def block(self) -> list[str]:
        """The key columns that identify one block of a long series."""
        return [BLOCK, *self.keys]

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a row-wise transformation that adds columns, drops unneeded ones or filters rows."""
        long = None if self.long is None else transform(self.long)
        return replace(self, short=transform(self.short), long=long)

    def looking_back(self, **lookbacks: Lookback) -> "Series":
        """Add one column per lookback, computed from preceding rows only."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        short = self.short.withColumns(
            {
                name: lookback.result(lookback.fold(lookback.value, window))
                for name, lookback in lookbacks.items()
            }
        )
        long = None if self.long is None else self._look_across_blocks(lookbacks)
        return replace(self, short=short, long=long)

    def rows(self) -> DataFrame:
        """Union the short and long series into a single DataFrame."""
        if self.long is None:
            return self.short
        return self.short.unionByName(self.long.drop(BLOCK, PLACE))

    def _look_across_blocks(self, lookbacks: dict[str, Lookback]) -> DataFrame:
        block_window = Window.partitionBy(*self.block).orderBy(PLACE)
        cross_block_window = Window.partitionBy(*self.keys).orderBy(BLOCK)
        block_aggs, prefix_aggs, result_cols = [], [], {}
        for name, lookback in lookbacks.items():
            block_aggs.append(lookback.gather(lookback.value).alias(name))
            prefix_aggs.append(
                lookback.fold(F.col("_whole")[name], cross_block_window).alias(name)
            )
            local_state = lookback.fold(lookback.value, block_window)
            result_cols[name] = lookback.result(
                lookback.merge(F.col("_before")[name], local_state)
            )

        block_states = self.long.groupBy(*self.block).agg(
            F.struct(*block_aggs).alias("_whole")
        )
        prefix_states = snapshot(
            block_states.select(*self.block, F.struct(*prefix_aggs).alias("_before"))
        )
        return (
            self.long.join(prefix_states, self.block)
            .withColumns(result_cols)
            .drop("_before")
        )


def _get_block_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _split_into_blocks(
    rows: DataFrame, order_by: Sequence, n_rows: int, block_rows: int
) -> DataFrame:
    """Sort the rows globally and assign them to blocks of at most ``block_rows`` rows.

    Range boundaries are non-deterministic, so the blocks are materialized to keep them consistent
    across retries and later passes that aggregate a subset of their columns.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, n_rows // (BLOCKS_PER_RANGE * block_rows))
    sorted_df = rows.repartitionByRange(n_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    indexed_df = sorted_df.withColumn(PLACE, F.monotonically_increasing_id())
    return snapshot(indexed_df.withColumn(BLOCK, F.expr(f"{PLACE} DIV {block_rows}")))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
