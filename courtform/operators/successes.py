"""Poisson binomial distribution: the success count of independent trials of unequal probability.

A group may have any number of trials, so every statistic is a sum that supports partial
aggregation. The log characteristic function is one such sum. Evaluated at a fixed number of
frequencies, it gives the exact distribution of the count modulo that number, which determines the
count when the variance is low. At higher variance, a skew-corrected normal approximation is just
as accurate.
"""

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counts are resolved up to this distance from the mean, which is at least five standard deviations.
SUPPORT_RADIUS = 31
MAX_EXACT_VARIANCE = 36
FOURIER_ANGLE_STEP = 2 * math.pi / (2 * SUPPORT_RADIUS + 1)

# Coefficients from Abramowitz and Stegun, formula 26.2.17 (error below 1e-7).
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF at ``z``."""
    t = 1 / (1 + TAIL_SCALE * F.abs(z))
    polynomial = sum(
        coeff * t**power for power, coeff in enumerate(TAIL_COEFFICIENTS, 1)
    )
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
    return F.when(z < 0, tail).otherwise(1 - tail)


def poisson_binomial_quantiles(
    trials: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_trials``, the ``mean`` success count and its quantiles for each group.

    Each row is a trial with success probability ``chance``. A quantile is the smallest count whose
    cumulative probability reaches its level, within a probability tolerance of 0.005.
    """
    p = F.col("chance")
    angle = F.col("frequency") * FOURIER_ANGLE_STEP
    real = 1 - p + p * F.cos(angle)
    imaginary = p * F.sin(angle)
    moment_terms = {
        "n_trials": F.lit(1),
        "mean": p,
        "variance": p * (1 - p),
        "third_moment": p * (1 - p) * (1 - 2 * p),
    }
    fourier_terms = {
        "log_size": F.log(F.hypot(real, imaginary)),
        "phase": F.atan2(imaginary, real),
    }
    group_stats = (
        trials.withColumn(
            "frequency", F.explode(F.sequence(F.lit(1), F.lit(SUPPORT_RADIUS)))
        )
        .groupBy(*keys, "frequency")
        .agg(
            *(
                F.sum(value).alias(name)
                for name, value in (moment_terms | fourier_terms).items()
            )
        )
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in moment_terms),
            F.collect_list(F.struct("frequency", *fourier_terms)).alias("waves"),
        )
    )
    min_count = F.round("mean").cast("long") - SUPPORT_RADIUS
    pmf = F.transform(
        F.sequence(min_count, min_count + 2 * SUPPORT_RADIUS), _probability_mass
    )
    quantiles = (
        F.when(
            F.col("variance") <= MAX_EXACT_VARIANCE, min_count + _quantile_offset(level)
        )
        .otherwise(_cornish_fisher_quantile(level))
        .alias(name)
        for name, level in levels.items()
    )
    return group_stats.withColumn("masses", pmf).select(
        *keys, "n_trials", "mean", *quantiles
    )


def _probability_mass(count: Column) -> Column:
    """Compute the probability of ``count`` by inverse Fourier transform of the ``waves`` column."""

    def add_term(acc: Column, term: Column) -> Column:
        shifted_phase = term["phase"] - term["frequency"] * count * FOURIER_ANGLE_STEP
        return acc + 2 * F.exp(term["log_size"]) * F.cos(shifted_phase)

    return F.aggregate("waves", F.lit(1.0), add_term) / (2 * SUPPORT_RADIUS + 1)


def _quantile_offset(level: float) -> Column:
    """Count the entries of ``masses`` whose cumulative probability is below ``level``."""

    def add_mass(acc: Column, mass: Column) -> Column:
        total = acc["total"] + mass
        return F.struct(
            total.alias("total"), (acc["n"] + (total < level).cast("int")).alias("n")
        )

    return F.aggregate("masses", F.expr("struct(0D AS total, 0 AS n)"), add_mass)["n"]


def _cornish_fisher_quantile(level: float) -> Column:
    """Approximate a quantile using the Cornish-Fisher expansion with a continuity correction."""
    z = NormalDist().inv_cdf(level)
    skew_correction = F.col("third_moment") / F.col("variance") * (z * z - 1) / 6
    return F.ceil(F.col("mean") + z * F.sqrt("variance") + skew_correction - 0.5)
