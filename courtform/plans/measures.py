"""Distribution statistics for the 83 measures, using the first stored row of each box score."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import CUTOFF
from courtform.functions.columns import name_list
from courtform.operators.box_scores import (
    get_complete_box_scores,
    deduplicate_box_scores,
    union_families,
    join_game_details,
)
from courtform.operators.keyed import first_per_key, union_by_name
from courtform.operators.moments import compute_pairwise_moments
from courtform.operators.series import Series, position
from courtform.schema import (
    ALL_MEASURES,
    FAMILIES,
    FAMILY_BY_MEASURE,
    MEASURES,
    TEAM_GAME_KEY,
)
from courtform.session import checkpoint
from courtform.sources.store import Store

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by season: null and distinct counts, min, max, mean and stddev.

    Use this before modelling to detect constant measures, outliers caused by data entry errors and
    seasons in which a measure was not recorded.
    """
    values = _explode_measures(
        _read_deduplicated_rows(Store(spark, data_dir)), "season"
    )
    profile = values.groupBy("measure_no", "season").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_missing"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("sd_value"),
    )
    family = name_list(FAMILY_BY_MEASURE.values())[F.col("measure_no")].alias("family")
    return profile.select(_measure_name(), "season", family, *profile.columns[2:])


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure by season.

    Every quantile is an observed value, and ``p01`` and ``p99`` can serve as outlier thresholds.
    Merging sketches avoids a full sort, with a relative rank error of about 0.0005.
    """
    probabilities_sql = ", ".join(map(str, QUANTILES.values()))

    def compute_family_quantiles(family: str, box: DataFrame) -> DataFrame:
        summaries = (
            f"""named_struct('measure', '{name}', 'n_values', count({name}),
                'cuts', percentile_approx({name}, array({probabilities_sql}), {QUANTILE_ACCURACY}))"""
            for name in MEASURES[family]
        )
        by_season = deduplicate_box_scores(box, *MEASURES[family]).groupBy("season")
        return by_season.agg(
            F.expr(f"array({', '.join(summaries)})").alias("summaries")
        )

    season_summaries = union_by_name(
        compute_family_quantiles(*item)
        for item in Store(spark, data_dir).boxes().items()
    )
    quantile_cols = (
        F.col("cuts")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    measures = season_summaries.select("season", F.inline("summaries")).filter(
        "n_values > 0"
    )
    return measures.select("measure", "season", "n_values", *quantile_cols)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise measure correlations over complete box scores where both are non-null.

    Highly correlated measures are candidates for removal. The correlation is null if the two
    measures never occur together or either one is constant.
    """
    names = sorted(ALL_MEASURES)
    rows = get_complete_box_scores(Store(spark, data_dir).boxes(), values=names)
    moments = compute_pairwise_moments(rows, "values", len(names))
    higher_indices = F.sequence(F.col("id") + 1, F.lit(len(names) - 1))
    pairs = spark.range(len(names) - 1).select(
        F.col("id").alias("a"), F.explode(higher_indices).alias("b")
    )
    return pairs.join(moments, ["a", "b"], "left").select(
        name_list(names)[F.col("a")].alias("measure_a"),
        name_list(names)[F.col("b")].alias("measure_b"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "correlation",
    )


def measure_drift(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compare each measure before and after the cutoff by mean and Kolmogorov-Smirnov distance.

    The distance is exact, and a large value indicates drift between the training and test data.
    Rows are aggregated into value counts first, so only distinct values are sorted.
    """
    store = Store(spark, data_dir)
    rows = join_game_details(_read_deduplicated_rows(store), store.games()).withColumn(
        "test", F.col("date") >= cutoff
    )
    value_counts = checkpoint(
        _explode_measures(rows, "test")
        .dropna(subset="value")
        .groupBy("measure_no", "value")
        .agg(
            F.count_if(~F.col("test")).alias("train"), F.count_if("test").alias("test")
        )
    )
    splits = ("train", "test")
    totals = value_counts.groupBy("measure_no").agg(
        *(F.sum(split).alias(f"n_{split}") for split in splits),
        *(
            F.try_divide(F.sum(F.col(split) * F.col("value")), F.sum(split)).alias(
                f"mean_{split}"
            )
            for split in splits
        ),
    )
    counts_below = {f"{split}_below": position(F.col(split)) for split in splits}
    train_cdf, test_cdf = (
        F.expr(f"try_divide({split}_below + {split}, n_{split})") for split in splits
    )
    # The totals have one row per measure, so they are safe to broadcast.
    distances = (
        Series.of(value_counts, ["measure_no"], ["value"])
        .looking_back(**counts_below)
        .rows()
        .join(F.broadcast(totals), "measure_no")
        .groupBy(*totals.columns)
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"))
    )
    measure_indices = spark.range(len(ALL_MEASURES)).toDF("measure_no")
    drift = measure_indices.join(distances, "measure_no", "left").fillna(
        0, ["n_train", "n_test"]
    )
    return drift.select(_measure_name(), *drift.columns[1:])


def _read_deduplicated_rows(store: Store) -> DataFrame:
    return first_per_key(
        union_families(store.boxes()), [*TEAM_GAME_KEY, "family"], "row_id"
    )


def _explode_measures(df: DataFrame, *id_cols: str) -> DataFrame:
    """Explode to one row per value, keyed by index in ``ALL_MEASURES`` for faster grouping."""
    family_offsets = F.lit(
        [ALL_MEASURES.index(MEASURES[family][0]) for family in FAMILIES]
    )
    offset = F.map_from_arrays(name_list(FAMILIES), family_offsets)[F.col("family")]
    values = df.withColumn("start", offset).select(
        *id_cols, "start", F.posexplode("measures")
    )
    return values.selectExpr(*id_cols, "start + pos AS measure_no", "col AS value")


def _measure_name() -> Column:
    return name_list(ALL_MEASURES)[F.col("measure_no")].alias("measure")
