"""Exponentially weighted means over a :class:`~courtform.operators.series.Series`.

For span ``s``, the row at lag ``k`` has weight ``((s - 1) / (s + 1)) ** k``. A missing value
contributes nothing but still counts as a decay step, and the mean is null until the first value.

A window sum would need weights that grow along the series and overflow after a few thousand rows,
plus two aggregates for each of roughly 200 means. Instead, Spark partitions and sorts the rows, and
a short NumPy recurrence runs over the sorted Arrow batches. It holds only one batch and one mean
and weight per measure in memory, regardless of series length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from courtform.functions.arrays import to_arrays, to_matrix
from courtform.functions.columns import pack_double_array, unpack_array_exprs
from courtform.operators.series import BLOCK, PLACE, Series, lookback_lag
from courtform.session import snapshot

# Rows are processed in chunks small enough that no weight within a chunk falls below this.
MIN_WEIGHT = 1e-60


@dataclass(frozen=True)
class WeightedMeanSpec:
    """The means to compute: one per span for each of the ``width`` values in ``column``."""

    column: str
    width: int
    spans: Sequence[float]

    def __post_init__(self):
        if not self.spans or min(self.spans) < 1:
            raise ValueError(f"spans must be at least 1, got {self.spans}")

    @property
    def n_means(self) -> int:
        return len(self.spans) * self.width


class _RunningMeans:
    """Incremental state for the weighted means of a segment of rows.

    Each mean's total weight is stored as of ``idle`` steps before the end of the segment. Decay is
    applied only when a new value arrives, which prevents underflow during long gaps.
    """

    def __init__(self, spec: WeightedMeanSpec):
        spans = np.array(spec.spans, dtype=float)[:, None]
        self.decay = (spans - 1) / (spans + 1)
        self.shape = (len(spans), spec.width)
        min_decay = self.decay.min()
        self.run_length = 1 + int(math.log(MIN_WEIGHT, min_decay)) if min_decay else 1
        self.restart()

    def restart(self) -> None:
        self.means = np.full(self.shape, np.nan)
        self.weights = self.idle = np.zeros(self.shape)
        self.places = 0

    def summary(self) -> np.ndarray:
        return np.append([self.means, self.weights, self.idle], self.places)

    def add_summary(self, summary: np.ndarray) -> None:
        """Merge the precomputed summary of the next segment into the state."""
        means, weights, idle = summary[:-1].reshape(3, *self.shape)
        self._add(
            np.where(weights > 0, means * weights, 0)[None],
            weights[None],
            summary[-1],
            idle,
        )

    def add_rows(self, values: np.ndarray, is_observation: np.ndarray) -> np.ndarray:
        """Update the state with at most ``run_length`` rows and return the means after each row."""
        steps = is_observation.cumsum()
        weights = self.decay ** (steps[-1] - steps)[:, None, None]
        has_value = ~np.isnan(values)
        sums = (weights * np.where(has_value, values, 0)[:, None]).cumsum(axis=0)
        return self._add(
            sums, (weights * has_value[:, None]).cumsum(axis=0), steps[-1], 0
        )

    def _add(
        self, sums: np.ndarray, weights: np.ndarray, n_steps: float, idle
    ) -> np.ndarray:
        decayed_weights = self.weights * self.decay ** (self.idle + n_steps - idle)
        sums += np.where(decayed_weights > 0, self.means * decayed_weights, 0)
        means = self.means[None].repeat(len(sums), axis=0)
        has_weight = weights > 0
        np.divide(sums, weights + decayed_weights, out=means, where=has_weight)
        self.means = means[-1]
        self.weights = np.where(
            has_weight[-1], weights[-1] + decayed_weights, self.weights
        )
        self.idle = np.where(has_weight[-1], idle, self.idle + n_steps)
        self.places += n_steps
        return means

    def runs(self, is_group_start: np.ndarray) -> Iterator[slice]:
        """Split a batch into chunks for :meth:`add_rows`, resetting the state at each new group."""
        offsets = np.union1d(
            np.flatnonzero(is_group_start),
            np.arange(0, len(is_group_start), self.run_length),
        )
        for start, end in zip(offsets, [*offsets[1:], len(is_group_start)]):
            if is_group_start[start]:
                self.restart()
            yield slice(start, end)


def with_weighted_means(
    series: Series, spec: WeightedMeanSpec, shift: int = 1
) -> Series:
    """Replace the array of values with an array of their weighted means, grouped by span.

    Each row's window ends ``shift`` rows before it, so 0 includes the current row. A row with a
    null array is not an observation: at shift 0 or 1 it receives the running means without counting
    as a decay step.
    """
    if shift < 0:
        raise ValueError(f"a negative shift would read later games, got {shift}")
    if shift > 1:
        series = series.looking_back(
            **{spec.column: lookback_lag(spec.column, shift - 1)}
        )

    keys = series.keys
    order_by = series.order
    lagged = shift > 0
    short_df = series.short.withColumn("_carried", F.lit(None).cast("array<double>"))
    short_df = _compute_running_means(short_df, keys, order_by, spec, lagged)
    if series.long is None:
        return replace(series, short=short_df)

    block_keys = series.block
    block_start = (
        F.first(PLACE)
        .over(Window.partitionBy(*block_keys).orderBy(PLACE))
        .alias("_start")
    )
    values = series.long.select(*block_keys, PLACE, block_start, spec.column)
    prefix_summaries = _accumulate_summaries(
        summarize(values, block_keys, [PLACE], spec), keys, [BLOCK], spec
    )
    prefix_summaries = snapshot(
        prefix_summaries.select(
            *block_keys, "_start", F.col("before").alias("_carried")
        )
    )
    initial_state = F.when(F.col(PLACE) == F.col("_start"), F.col("_carried"))
    seeded_df = (
        series.long.join(prefix_summaries, block_keys)
        .withColumn("_carried", initial_state)
        .drop("_start")
    )
    long_df = _compute_running_means(seeded_df, block_keys, [PLACE], spec, lagged)
    return replace(series, short=short_df, long=long_df)


def with_form_columns(
    series: Series, span: float, shift: int = 1, **form_cols: str
) -> Series:
    """Add weighted means for a single span as scalar columns, e.g. ``points_form="points"``."""
    series = series.map(
        lambda df: df.withColumn("_forms", pack_double_array(form_cols.values()))
    )
    series = with_weighted_means(
        series, WeightedMeanSpec("_forms", len(form_cols), [span]), shift
    )
    return series.map(
        lambda df: df.selectExpr("*", *unpack_array_exprs("_forms", form_cols)).drop(
            "_forms"
        )
    )


def compute_final_means(series: Series, spec: WeightedMeanSpec) -> DataFrame:
    """Return the last row of each series with its ``summary``, ``n_rows`` and final means."""
    short_summaries = summarize(series.short, series.keys, series.order, spec)
    if series.long is None:
        return short_summaries
    block_summaries = summarize(series.long, series.block, [PLACE], spec)
    return short_summaries.unionByName(
        merge_segment_summaries(block_summaries, series.keys, [BLOCK], spec).drop(
            BLOCK, PLACE
        )
    )


def summarize(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, spec: WeightedMeanSpec
) -> DataFrame:
    """Return each group's last row with ``n_rows``, the final means and a mergeable ``summary``."""
    passthrough_cols = [name for name in df.columns if name != spec.column]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _RunningMeans(spec)
        for batch in batches:
            values, is_observation = _read_values(batch, spec)
            is_group_end = _read_flags(batch, "_ends")
            summaries = []
            for chunk in state.runs(_read_flags(batch, "_starts")):
                state.add_rows(values[chunk], is_observation[chunk])
                if is_group_end[chunk.stop - 1]:
                    summaries.append(state.summary())
            if summaries:
                last_rows = batch.select(passthrough_cols).filter(batch["_ends"])
                yield last_rows.append_column("summary", to_arrays(np.array(summaries)))

    sorted_df = _partition_and_sort(df, keys, order_by).withColumns(
        _fill_null_arrays(spec.column)
    )
    summary_df = sorted_df.mapInArrow(
        process_batches, _build_output_schema(df, passthrough_cols, "summary")
    )
    return summary_df.withColumns(_unpack_summary(spec))


def merge_segment_summaries(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence, spec: WeightedMeanSpec
) -> DataFrame:
    """Merge each series' segment summaries, matching :func:`summarize` on the whole series."""
    merged = _accumulate_summaries(segments, keys, order_by, spec).filter("_ends")
    return merged.drop("before", "_ends").withColumns(_unpack_summary(spec))


def _accumulate_summaries(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence, spec: WeightedMeanSpec
) -> DataFrame:
    """Make ``summary`` cumulative within each series; ``before`` excludes the current segment."""
    sorted_df = _partition_and_sort(segments, keys, order_by)
    passthrough_cols = [
        name for name in sorted_df.columns if name not in ("summary", "_starts")
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _RunningMeans(spec)
        for batch in batches:
            summaries = to_matrix(batch["summary"], 3 * spec.n_means + 1)
            before = np.empty_like(summaries)
            after = np.empty_like(summaries)
            for chunk in state.runs(_read_flags(batch, "_starts")):
                for i in range(chunk.start, chunk.stop):
                    before[i] = state.summary()
                    state.add_summary(summaries[i])
                    after[i] = state.summary()
            result = batch.select(passthrough_cols).append_column(
                "before", to_arrays(before)
            )
            yield result.append_column("summary", to_arrays(after))

    return sorted_df.mapInArrow(
        process_batches,
        _build_output_schema(sorted_df, passthrough_cols, "before", "summary"),
    )


def _compute_running_means(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    spec: WeightedMeanSpec,
    lagged: bool,
) -> DataFrame:
    """Compute running means per group, seeded from the first row's ``_carried`` summary, if any."""
    passthrough_cols = [
        name for name in df.columns if name not in (spec.column, "_carried")
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _RunningMeans(spec)
        for batch in batches:
            values, is_observation = _read_values(batch, spec)
            initial_states = batch["_carried"]
            has_initial_state = initial_states.value_lengths().to_numpy() > 0
            means = np.empty((len(batch), *state.shape))
            for chunk in state.runs(_read_flags(batch, "_starts")):
                if has_initial_state[chunk.start]:
                    state.add_summary(
                        initial_states[chunk.start].values.to_numpy(
                            zero_copy_only=False
                        )
                    )
                means[chunk.start] = state.means
                updated_means = state.add_rows(values[chunk], is_observation[chunk])
                means[chunk.start + lagged : chunk.stop] = (
                    updated_means[:-1] if lagged else updated_means
                )
            mean_arrays = to_arrays(means.reshape(len(batch), spec.n_means))
            yield batch.select(passthrough_cols).append_column(spec.column, mean_arrays)

    sorted_df = _partition_and_sort(df, keys, order_by).withColumns(
        _fill_null_arrays(spec.column, "_carried")
    )
    return sorted_df.mapInArrow(
        process_batches, _build_output_schema(df, passthrough_cols, spec.column)
    )


def _partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence
) -> DataFrame:
    """Partition by ``keys``, sort within partitions, and flag each group's first and last row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_flags = {
        "_starts": F.row_number().over(window) == 1,
        "_ends": F.lead(F.lit(False), 1, True).over(window),
    }
    return df.withColumns(boundary_flags).sortWithinPartitions(*keys, *order_by)


def _fill_null_arrays(*array_cols: str) -> dict[str, Column]:
    """Replace null arrays with empty ones, as Spark writes long runs of nulls to Arrow very slowly."""
    return {name: F.coalesce(name, F.array()) for name in array_cols}


def _unpack_summary(spec: WeightedMeanSpec) -> dict[str, Column]:
    return {
        "n_rows": F.element_at("summary", -1).cast("long"),
        spec.column: F.slice("summary", 1, spec.n_means),
    }


def _build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], *array_cols: str
) -> StructType:
    array_fields = [StructField(name, ArrayType(DoubleType())) for name in array_cols]
    return StructType([df.schema[name] for name in passthrough_cols] + array_fields)


def _read_flags(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _read_values(
    batch: pa.RecordBatch, spec: WeightedMeanSpec
) -> tuple[np.ndarray, np.ndarray]:
    column = batch[spec.column]
    is_observation = column.value_lengths().to_numpy() > 0
    values = np.full((len(column), spec.width), np.nan)
    values[is_observation] = to_matrix(column, spec.width)
    return values, is_observation
