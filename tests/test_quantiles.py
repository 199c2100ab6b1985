"""Compare approximate quantiles from mergeable summaries with exact results from a full sort."""

import numpy as np
import pyarrow as pa
import pytest

from courtform.functions.arrays import to_arrays
from courtform.operators import quantiles
from courtform.operators.quantiles import approx_array_quantiles

QUANTILE_LEVELS = np.arange(65) / 64


def test_small_input_gives_exact_quantiles_and_ignores_missing_values(spark):
    rows = [
        ([float(x), None, float("nan"), float("inf") if x else -1.0],) for x in range(8)
    ]
    df = spark.createDataFrame(rows, "values array<double>")
    actual = dict(
        approx_array_quantiles(df, "values", 4, [0, 0.25, 0.5, 1], 100).collect()
    )
    assert actual == {0: [0, 1, 3, 7], 3: [-1] * 4}
    assert approx_array_quantiles(
        df.limit(0), "values", 4, QUANTILE_LEVELS, 100
    ).isEmpty()


@pytest.mark.parametrize("fan_in", [3, 256])
def test_rank_error_is_bounded_regardless_of_merge_depth(
    spark, configured, monkeypatch, fan_in
):
    monkeypatch.setattr(quantiles, "BLOCK_VALUES", 6_000)
    monkeypatch.setattr(quantiles, "FAN_IN", fan_in)
    rng, size = np.random.default_rng(4), 40_000
    columns = np.float32(
        [np.arange(size), rng.lognormal(0, 3, size), rng.zipf(2, size)]
    )
    df = spark.createDataFrame(pa.table({"values": to_arrays(columns.T.astype(float))}))
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000}):
        actual = dict(
            approx_array_quantiles(df, "values", 3, QUANTILE_LEVELS, 50).collect()
        )

    for position, values in enumerate(np.sort(columns)):
        lower_rank, upper_rank = (
            values.searchsorted(actual[position], side) for side in ("left", "right")
        )
        assert (lower_rank < upper_rank).all()
        assert (lower_rank / size - 1 / 50 <= QUANTILE_LEVELS).all() and (
            QUANTILE_LEVELS <= upper_rank / size + 1 / 50
        ).all()
