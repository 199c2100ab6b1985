"""Pre-game team form features computed from traditional box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtform.defaults import SPANS
from courtform.functions.columns import difference, is_unplayed, unpack_array_exprs
from courtform.functions.metrics import error_metrics
from courtform.operators.box_scores import deduplicate_box_scores, join_game_details
from courtform.operators.features import COUNTER_COLUMNS, KEY_COLUMNS
from courtform.operators.matchups import pair_sides, filter_warmed_up
from courtform.operators.series import position, total
from courtform.operators.team_games import (
    build_box_series,
    compute_form_as_of,
    sides,
    with_schedule_features,
)
from courtform.operators.weighted_means import (
    WeightedMeanSpec,
    with_form_columns,
    with_weighted_means,
)
from courtform.schema import AWAY_TEAM, HOME_TEAM, TEAM_GAME_KEY
from courtform.session import checkpoint
from courtform.sources.store import Store

SCORING_MEASURES = ["points", "plusMinusPoints"]

# The numerator and denominator of each season-to-date ratio.
RATES = {
    "field_goal_rate": ("fieldGoalsMade", "fieldGoalsAttempted"),
    "three_point_rate": ("threePointersMade", "threePointersAttempted"),
    "free_throw_rate": ("freeThrowsMade", "freeThrowsAttempted"),
    "effective_rate": (
        "fieldGoalsMade + 0.5 * threePointersMade",
        "fieldGoalsAttempted",
    ),
    "true_shooting_rate": (
        "points",
        "2 * (fieldGoalsAttempted + 0.44 * freeThrowsAttempted)",
    ),
    "assists_per_turnover": ("assists", "turnovers"),
}

# Percentiles are computed by splitting each season's form values into 2 ** 8 quantile buckets.
PERCENTILE_BITS = 8
QUANTILE_ACCURACY = 2_000


def pregame_scoring_edge(
    spark: SparkSession, data_dir: str, span: int = 10
) -> DataFrame:
    """Compute home minus away scoring form for games where both teams are past the warm-up period.

    A team's form is its weighted mean of points in the season's earlier games. The actual
    ``spread`` is included for comparison with ``edge``.
    """
    store = Store(spark, data_dir)
    forms = _build_warmed_up_forms(store, ["points"], span)
    home_form = F.col("home.points_form")
    away_form = F.col("away.points_form")
    return pair_sides(forms, store.games(), "points_form").select(
        "gameId",
        "season",
        "GAME_DATE",
        F.col(HOME_TEAM).alias("home_team"),
        F.col(AWAY_TEAM).alias("away_team"),
        home_form.alias("home_form"),
        away_form.alias("away_form"),
        difference(home_form, away_form).alias("edge"),
        "spread",
    )


def side_differences(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """Compute home minus away features for games with at least one team past the warm-up period.

    A missing side counts as 0; ``has_home`` and ``has_away`` indicate which sides are present. The
    model matrix keeps only the games that have both.
    """
    store = Store(spark, data_dir)
    features = [*COUNTER_COLUMNS, "fieldGoalsPercentage", "points_form"]
    forms = _build_warmed_up_forms(store, ["points", "fieldGoalsPercentage"], span)
    home, away = F.col("home"), F.col("away")
    return pair_sides(forms, store.games(), *features, both=False).select(
        "gameId",
        home.isNotNull().alias("has_home"),
        away.isNotNull().alias("has_away"),
        *(
            difference(home[name], away[name]).alias(f"diff_{name}")
            for name in features
        ),
    )


def unplayed_game_features(
    spark: SparkSession, data_dir: str, span: int = 10
) -> DataFrame:
    """Compute both teams' form as of the game date for every unplayed game.

    Unplayed games have no box score and therefore no feature row. Same-day games are excluded from
    the history because they may not have been played yet.
    """
    store = Store(spark, data_dir)
    box_scores = _with_values_array(store.box("traditional"), SCORING_MEASURES)
    games = store.games()
    history = join_game_details(
        deduplicate_box_scores(box_scores, "values").drop("row_id"), games
    )
    unplayed = sides(games.filter(is_unplayed())).select(*TEAM_GAME_KEY, "date", "side")
    return compute_form_as_of(
        history,
        unplayed,
        WeightedMeanSpec("values", len(SCORING_MEASURES), [span]),
        box_scores,
    ).selectExpr(
        "gameId",
        "side",
        "season",
        "teamTricode AS team",
        "date AS GAME_DATE",
        "game_count",
        "time_between_games AS rest_days",
        *unpack_array_exprs("values", ["points_form", "margin_form"]),
    )


def cross_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring averages over each team's full history to avoid a cold start every season.

    Weights carry over between seasons with no adjustment for the offseason. ``career_count`` is the
    number of earlier games across all seasons.
    """
    store = Store(spark, data_dir)
    box_scores = _with_values_array(store.box("traditional"), SCORING_MEASURES)
    team_series = build_box_series(
        box_scores, store.games(), ["values"], keys=["teamTricode"]
    )
    team_series = team_series.looking_back(career_count=position())
    forms = with_weighted_means(
        team_series, WeightedMeanSpec("values", len(SCORING_MEASURES), SPANS)
    ).rows()
    avg_columns = [
        f"running_avg_{measure}_last_{span}"
        for span in SPANS
        for measure in SCORING_MEASURES
    ]
    return forms.selectExpr(
        *KEY_COLUMNS, "career_count", *unpack_array_exprs("values", avg_columns)
    )


def season_to_date_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting and ball-handling ratios from season-to-date totals before each game.

    Averaging per-game ratios would weight a game with five attempts the same as one with forty. A
    game contributes to a ratio only if all of that ratio's measures are non-null.
    """
    store, ratio_terms = Store(spark, data_dir), {}
    for name, expressions in RATES.items():
        numerator, denominator = map(F.expr, expressions)
        ratio_terms[f"{name}_top"] = F.when(denominator.isNotNull(), numerator)
        ratio_terms[f"{name}_bottom"] = F.when(numerator.isNotNull(), denominator)
    series = build_box_series(
        store.box("traditional").withColumns(ratio_terms),
        store.games(),
        list(ratio_terms),
    )
    totals = series.looking_back(**{term: total(term) for term in ratio_terms}).rows()
    rates = (
        F.try_divide(f"{name}_top", f"{name}_bottom").alias(name) for name in RATES
    )
    return totals.select(*KEY_COLUMNS, *rates)


def span_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the form difference as the sole predictor of the spread, per span and season.

    Form here is the weighted mean of a team's margins. A short span reacts quickly to changes and a
    long one is more stable; the error metrics quantify that trade-off.
    """
    store = Store(spark, data_dir)
    box_scores = _with_values_array(store.box("traditional"), ["plusMinusPoints"])
    series = build_box_series(box_scores, store.games(), ["values"]).looking_back(
        game_count=position()
    )
    forms = filter_warmed_up(
        with_weighted_means(series, WeightedMeanSpec("values", 1, SPANS)).rows()
    )
    errors = F.expr(
        "zip_with(home.values, away.values, (host, guest) -> host - guest - spread)"
    )
    errors_by_span = F.map_from_arrays(F.lit(list(SPANS)), errors)
    return (
        pair_sides(forms, store.games(), "values")
        .select("season", F.explode(errors_by_span).alias("span", "error"))
        .dropna(subset="error")
        .groupBy("span", "season")
        .agg(*error_metrics(F.col("error")))
    )


def form_percentiles(spark: SparkSession, data_dir: str, span: int = 25) -> DataFrame:
    """Estimate each post-warm-up scoring form's season percentile, to within 0.5 percentage points.

    Each row binary-searches its season's approximate quantiles, which avoids sorting the season.
    """
    forms = _build_warmed_up_forms(Store(spark, data_dir), ["points"], span)
    forms = checkpoint(forms.select(*KEY_COLUMNS, "points_form").dropna())
    n_buckets = 2**PERCENTILE_BITS
    probabilities = ", ".join(
        f"{bucket / n_buckets}D" for bucket in range(1, n_buckets)
    )
    quantiles = F.expr(
        f"percentile_approx(points_form, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    cut_points = forms.groupBy("season").agg(quantiles.alias("cuts"))
    # Safe to broadcast: there is only one row of cut points per season.
    ranked = forms.join(F.broadcast(cut_points), "season").withColumn(
        "passed", F.lit(0)
    )
    for bit in reversed(range(PERCENTILE_BITS)):
        step = f"if(cuts[passed + {2**bit - 1}] <= points_form, {2**bit}, 0)"
        ranked = ranked.withColumn("passed", F.col("passed") + F.expr(step))
    return ranked.select(
        *forms.columns, (F.col("passed") / n_buckets).alias("percentile")
    )


def _with_values_array(box_scores: DataFrame, measures: list[str]) -> DataFrame:
    return box_scores.withColumn("values", F.array(*measures))


def _build_warmed_up_forms(store: Store, measures: list[str], span: int) -> DataFrame:
    series = with_schedule_features(
        build_box_series(store.box("traditional"), store.games(), measures)
    )
    return filter_warmed_up(
        with_form_columns(series, span, points_form="points").rows()
    )
