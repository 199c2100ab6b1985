"""Standardize the elements of array columns using training set statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import literal_array

# Features with a smaller standard deviation are treated as constant, allowing for rounding error.
MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Standardize equal-length arrays by each element's mean and population standard deviation.

    Nulls are ignored when fitting and preserved when scaling, which MLlib's scaler does not
    support. A constant element gets a standard deviation of 1. An all-null element has mean
    ``None`` and scales to null.
    """

    arrays: Sequence[str]
    means: list[float | None]
    deviations: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, array_cols: Sequence[str]) -> "Scaler":
        """Fit the scaler in a single aggregation that returns one row per element."""
        statistics = (
            train_df.select(F.posexplode(F.concat(*array_cols)))
            .groupBy("pos")
            .agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("deviation"))
        )
        rows = sorted(statistics.collect())
        stddevs = [row.deviation or 0.0 for row in rows]
        return cls(
            array_cols,
            [row.mean for row in rows],
            [stddev if stddev >= MIN_STDDEV else 1.0 for stddev in stddevs],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each array column with its standardized values."""
        width = len(self.means) // len(self.arrays)
        scaled_cols = {}
        for index, name in enumerate(self.arrays):
            stats_slice = slice(index * width, (index + 1) * width)
            means = literal_array(self.means[stats_slice])
            stddevs = literal_array(self.deviations[stats_slice])
            centred = F.zip_with(name, means, lambda value, mean: value - mean)
            scaled_cols[name] = F.zip_with(
                centred, stddevs, lambda value, stddev: value / stddev
            )
        return df.withColumns(scaled_cols)
