"""Data quality and completeness checks for the stored box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored
from courtform.operators.box_scores import (
    family_presence_flags,
    deduplicate_box_scores,
    summarize_duplicate_keys,
    union_families,
    join_game_details,
)
from courtform.operators.keyed import join_lookup
from courtform.operators.series import Series, lookback_max, position
from courtform.operators.team_games import GAME_ORDER, TEAM_SEASON_KEY, sides
from courtform.schema import (
    AWAY_POINTS,
    AWAY_TEAM,
    FAMILIES,
    GAME_KEY,
    HOME_POINTS,
    HOME_TEAM,
    MEASURES,
    TEAM_GAME_KEY,
)
from courtform.sources.parquet import write_table
from courtform.sources.store import Store, get_output_store

NON_NEGATIVE_MEASURES = [
    name for name in MEASURES["traditional"] if name != "plusMinusPoints"
]

# The violation predicate of each rule for traditional box scores. Null operands are not violations.
VIOLATION_CONDITIONS = {
    "negative": f"least({', '.join(NON_NEGATIVE_MEASURES)}) < 0",
    "made_over_attempted": " OR ".join(
        f"{shot_type}Made > {shot_type}Attempted"
        for shot_type in ("fieldGoals", "threePointers", "freeThrows")
    ),
    "points_sum": "points != 2 * fieldGoalsMade + threePointersMade + freeThrowsMade",
    "rebounds_sum": "reboundsTotal != reboundsOffensive + reboundsDefensive",
    "no_game": "GAME_DATE IS NULL",
    "wrong_team": f"teamTricode NOT IN ({HOME_TEAM}, {AWAY_TEAM})",
    "score_mismatch": f"""
        teamTricode = {HOME_TEAM} AND points != {HOME_POINTS}
        OR teamTricode = {AWAY_TEAM} AND points != {AWAY_POINTS}""",
}

# 2 ** 14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14


def box_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate team-game keys in each family and any conflicting values.

    Other jobs silently deduplicate by keeping the first row. ``n_versions`` above 1 means that the
    duplicates conflict, and ``differing`` lists the affected measures.
    """
    return summarize_duplicate_keys(Store(spark, data_dir).boxes())


def box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored games covered by each family, and by all five, per team and season.

    A game missing from any family is excluded from the features and shifts the team's game count
    from ``first_lost_date`` onwards.
    """
    store = Store(spark, data_dir)
    family_presence = (
        union_families(store.boxes())
        .groupBy(*TEAM_GAME_KEY)
        .agg(*family_presence_flags(FAMILIES))
    )
    coverage = sides(store.games().filter(is_scored())).join(
        family_presence, TEAM_GAME_KEY, "left"
    )
    is_complete = F.coalesce(F.least(*FAMILIES), F.lit(False))
    return coverage.groupBy("season", F.col("teamTricode").alias("team")).agg(
        F.count("*").alias("n_games"),
        *(F.count_if(family).alias(f"n_{family}") for family in FAMILIES),
        F.count_if(is_complete).alias("n_complete"),
        F.min(F.when(~is_complete, F.col("date"))).alias("first_lost_date"),
    )


def box_score_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate traditional box scores and return one row per box score and violated rule.

    The full failing rows are written to the quarantine table.
    """
    store = Store(spark, data_dir)
    box = store.box("traditional")
    violated_rules = F.array(
        *(
            F.when(F.expr(condition), rule)
            for rule, condition in VIOLATION_CONDITIONS.items()
        )
    )
    violations = join_lookup(box, store.games(), GAME_KEY).select(
        F.explode(F.array_compact(violated_rules)).alias("rule"), *box.columns
    )
    path = get_output_store(spark, out_dir, "checks").path("box_score_quarantine")
    return write_table(violations, path).select(
        "row_id", "rule", "season", "gameId", "teamTricode"
    )


def backfilled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving box scores and their positions in ingestion order and date order.

    These rows were stored after a later game of the same team, so a moving average in ingestion
    order would be wrong for them. ``days_behind`` is how far the row lagged the team's latest
    stored game when it arrived.
    """
    store = Store(spark, data_dir)
    box = store.box("traditional")
    by_ingestion = Series.of(
        join_game_details(deduplicate_box_scores(box), store.games()),
        TEAM_SEASON_KEY,
        ["row_id"],
        box,
    )
    rows = by_ingestion.looking_back(
        stored_position=position(), latest=lookback_max("date")
    ).rows()
    by_date = Series.of(rows, TEAM_SEASON_KEY, GAME_ORDER, box)
    rows = by_date.looking_back(date_position=position()).rows()
    return rows.filter("date < latest").select(
        "season",
        "gameId",
        "teamTricode",
        "date",
        F.datediff("latest", "date").cast("long").alias("days_behind"),
        "stored_position",
        "date_position",
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct games, teams and team-games by family and season, with ``all`` totals.

    HyperLogLog sketches are built in a single pass over the rows, then merged to get the totals.
    """
    columns_by_metric = {
        "approx_games": ["gameId"],
        "approx_teams": ["teamTricode"],
        "approx_team_games": ["gameId", "teamTricode"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION).alias(name)
        for name, columns in columns_by_metric.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    )
    return (
        union_families(Store(spark, data_dir).boxes())
        .groupBy("family", "season")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .cube("family", "season")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
        .fillna("all")
    )
