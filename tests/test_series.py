"""Lookbacks and weighted means match brute force, whether or not a series is split into blocks."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtform.operators import series as series_module
from courtform.operators.series import (
    BLOCK,
    Series,
    lookback_max,
    position,
    lookback_lag,
    lookback_last_n,
    total,
)
from courtform.operators.weighted_means import (
    WeightedMeanSpec,
    compute_final_means,
    with_form_columns,
    with_weighted_means,
)


def make_series(spark, **teams: list) -> Series:
    rows = [
        (team, i, value)
        for team, values in teams.items()
        for i, value in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    schema = pa.schema({"team": pa.string(), "at": pa.int64(), "x": pa.float64()})
    table = pa.table(list(zip(*rows)), schema=schema)
    return Series.of(spark.createDataFrame(table), ["team"], ["at"])


def column(series: Series, team: str, name: str) -> list:
    table = series.rows().filter(F.col("team") == team).toArrow()
    return table.sort_by("at")[name].to_pylist()


def weighted_mean(values: list, span: float) -> float | None:
    """Compute the EWMA, weighting relative to the last valid value to avoid underflow in gaps."""
    observed = [
        (i, x) for i, x in enumerate(values) if x is not None and not math.isnan(x)
    ]
    if not observed:
        return None
    weights = [((span - 1) / (span + 1)) ** (observed[-1][0] - i) for i, _ in observed]
    return math.fsum(
        weight * x for weight, (_, x) in zip(weights, observed)
    ) / math.fsum(weights)


@pytest.mark.parametrize(
    "shift, expected",
    [
        (0, [100, 320 / 3, 320 / 3, 1040 / 11, 2960 / 27]),
        (1, [None, 100, 320 / 3, 320 / 3, 1040 / 11]),
        (3, [None, None, None, 100, 320 / 3]),
    ],
)
def test_weighted_means_match_hand_computed_values(spark, shift, expected):
    series = with_form_columns(
        make_series(spark, a=[100, 110, None, 90, 120]), 3, shift, form="x"
    )
    assert column(series, "a", "form") == pytest.approx(expected)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    values=st.lists(
        st.floats(-1e6, 1e6) | st.none() | st.just(math.nan), min_size=8, max_size=30
    ),
    span=st.sampled_from([1, 2, 10, 50]),
    shift=st.integers(0, 4),
    size=st.integers(2, 6),
)
def test_weighted_means_across_blocks(spark, block_rows, values, span, shift, size):
    with block_rows(size):
        series = with_form_columns(
            make_series(spark, hot=values, calm=[1.0]), span, shift, form="x"
        )
    expected = [
        weighted_mean(values[: max(i + 1 - shift, 0)], span) for i in range(len(values))
    ]
    assert column(series, "hot", "form") == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("size", [9_000, 100_000])
def test_weighted_means_are_numerically_stable_over_long_series_and_gaps(
    spark, block_rows, size
):
    values = np.random.default_rng(1).normal(100, 15, 60_000).tolist()
    values[9_020:40_000] = [None] * 30_980
    values[-7_000:] = [None] * 7_000
    spec = WeightedMeanSpec("x", 1, [1.5, 10, 50])
    with block_rows(size):
        series = make_series(spark, hot=values).map(
            lambda df: df.withColumn("x", F.array("x"))
        )

    means = column(with_weighted_means(series, spec), "hot", "x")
    for i in (1, 5_000, 9_021, 20_000, 40_000, 40_001, 40_005, 52_999, 59_999):
        expected = [weighted_mean(values[:i], span) for span in spec.spans]
        assert means[i] == pytest.approx(expected, rel=1e-12)
    (final,) = compute_final_means(series, spec).collect()
    assert (final.at, final.n_rows, final.x) == (
        59_999,
        60_000,
        pytest.approx(means[-1]),
    )


@pytest.mark.parametrize("size", [2, 7, 1_000])
def test_lookbacks_match_brute_force(spark, block_rows, size):
    rng = random.Random(size)
    values = [None, None] + [
        rng.choice([None, -3.0, 1.0, 8.0, 20.0]) for _ in range(30)
    ]
    with block_rows(size):
        series = make_series(
            spark, hot=values, warm=values[:9], calm=[5.0]
        ).looking_back(
            place=position(),
            sum=total("x"),
            top=lookback_max("x"),
            last=lookback_lag("x"),
            third_last=lookback_lag("x", 3),
            last_five=lookback_last_n("x", 5),
        )
    rows = series.rows().collect()
    assert len(rows) == len(values) + 10
    for row in rows:
        preceding = values[: row.at]
        non_null = [value for value in preceding if value is not None]
        padded = [None] * 3 + preceding
        assert (row.place, row.last_five) == (row.at, preceding[-5:])
        assert (row.sum, row.top) == (
            (sum(non_null), max(non_null)) if non_null else (None, None)
        )
        assert (row.last, row.third_last) == (padded[-1], padded[-3])


def test_splits_only_long_series_and_respects_block_size(spark, block_rows):
    with block_rows(500):
        series = make_series(
            spark, hot=[1.0] * 5_000, **{f"t{n}": [1.0] * 100 for n in range(100)}
        )
    assert series.short.count() == 10_000
    sizes = [row["count"] for row in series.long.groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 5_000 and max(sizes) <= 500


def test_splits_all_series_when_long_series_count_exceeds_limit(
    spark, block_rows, monkeypatch
):
    monkeypatch.setattr(series_module, "MAX_LISTED_SERIES", 1)
    with block_rows(4):
        series = make_series(spark, a=[1.0] * 9, b=[1.0] * 9, c=[1.0]).looking_back(
            place=position()
        )
    assert series.short.isEmpty()
    assert [row.place == row.at for row in series.rows().collect()] == [True] * 19


def test_rejects_negative_shift_and_span_below_one(spark):
    with pytest.raises(ValueError, match="negative shift"):
        with_form_columns(make_series(spark, a=[1.0]), 10, shift=-1, form="x")
    with pytest.raises(ValueError, match="at least 1"):
        WeightedMeanSpec("x", 1, [0.5])
