"""Power ratings: ridge regression of the point spread on the two teams and a home advantage.

There is one coefficient per team and season, too many for a solver that holds them on a single
node. Instead, the sparse normal equations are stored as a DataFrame and solved with a variant of
preconditioned conjugate gradients that needs one join and one aggregation per iteration
(Chronopoulos and Gear, 1989).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from courtform.functions.columns import is_scored, literal_map, spread
from courtform.operators.keyed import join_lookup
from courtform.schema import AWAY_TEAM, HOME_TEAM
from courtform.session import snapshot

# Coefficients are keyed by season and team; a null team represents the season's home advantage.
RATING_KEY = ["season", "team"]
STATE_COLUMNS = [
    "n_games",
    "diagonal",
    "solution",
    "residual",
    "direction",
    "direction_image",
]
SEASON_AGGREGATES = [
    "sum(residual * residual / diagonal) AS norm",
    "sum(image * residual / diagonal) AS curvature",
    "avg(residual / diagonal) FILTER (WHERE team IS NOT NULL) AS drift",
    "count(team) AS n_teams",
    "max(abs(residual)) AS worst",
]
MAX_ITERATIONS = 2_000


class _SolverStep(NamedTuple):
    """Step parameters for one season. Optimal ratings sum to 0, so the mean ``drift`` is removed."""

    norm: float
    drift: float
    momentum: float
    length: float


def fit_power_ratings(
    games: DataFrame, penalty: float = 1.0, tolerance: float = 4e-4
) -> DataFrame:
    """Fit each team's ``rating`` in points and each season's ``home_advantage``.

    ``penalty`` is the L2 regularization strength on the ratings. The solver stops when no absolute
    residual exceeds ``tolerance * penalty``, which puts the ratings within about ``tolerance`` of
    the optimum.
    """
    matchups = snapshot(
        games.filter(is_scored())
        .groupBy(
            "season", F.col(HOME_TEAM).alias("home"), F.col(AWAY_TEAM).alias("away")
        )
        .agg(F.count("*").alias("n"), F.sum(spread()).cast("double").alias("total"))
    )
    off_diagonal = snapshot(_build_off_diagonal_entries(matchups))
    state = _solve(
        _init_solver_state(matchups, penalty), off_diagonal, penalty, tolerance
    )

    home_advantages = state.filter("team IS NULL").selectExpr(
        "season", "solution AS home_advantage"
    )
    ratings = state.filter("team IS NOT NULL").selectExpr(
        *RATING_KEY, "n_games", "solution AS rating"
    )
    # Safe to broadcast: one row per season.
    return ratings.join(F.broadcast(home_advantages), "season")


def _build_off_diagonal_entries(matchups: DataFrame) -> DataFrame:
    """Build the nonzero off-diagonal entries of the normal equations."""
    entries_expr = """stack(6,
        home, away, -n,  away, home, -n,
        home, NULL,  n,  NULL, home,  n,
        away, NULL, -n,  NULL, away, -n) AS (team, other, weight)"""
    grouped_entries = matchups.selectExpr("season", entries_expr).groupBy(
        *RATING_KEY, "other"
    )
    return grouped_entries.agg(F.sum("weight").alias("weight")).filter("weight != 0")


def _init_solver_state(matchups: DataFrame, penalty: float) -> DataFrame:
    rhs_expr = "stack(3, home, total, away, -total, NULL, total) AS (team, total)"
    return (
        matchups.selectExpr("season", "n", rhs_expr)
        .groupBy(*RATING_KEY)
        .agg(F.sum("n").alias("n_games"), F.sum("total").alias("residual"))
        .withColumn("diagonal", F.expr(f"n_games + if(team IS NULL, 0, {penalty}D)"))
        .withColumns(
            dict.fromkeys(["solution", "direction", "direction_image"], F.lit(0.0))
        )
    )


def _solve(
    state: DataFrame, off_diagonal: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve all seasons at once, each with its own step. Only per-season scalars are collected."""
    steps = {}
    for _ in range(MAX_ITERATIONS):
        state = snapshot(_with_matvec_product(state, off_diagonal))
        season_stats = (
            state.groupBy("season").agg(*map(F.expr, SEASON_AGGREGATES)).collect()
        )
        steps = {
            stats.season: _compute_next_step(stats, steps.get(stats.season), penalty)
            for stats in season_stats
            if stats.worst > tolerance * penalty
        }
        if not steps:
            return state
        state = _apply_steps(state, steps, penalty)
    raise RuntimeError(f"the ratings did not converge in {MAX_ITERATIONS} steps")


def _compute_next_step(
    stats: Row, prev_step: _SolverStep | None, penalty: float
) -> _SolverStep:
    curvature = stats.curvature - penalty * stats.n_teams * stats.drift**2
    if prev_step is None:
        return _SolverStep(stats.norm, stats.drift, 0.0, stats.norm / curvature)
    momentum = stats.norm / prev_step.norm
    step_length = stats.norm / (curvature - momentum * stats.norm / prev_step.length)
    return _SolverStep(stats.norm, stats.drift, momentum, step_length)


def _with_matvec_product(state: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Add ``image``, the product of the normal matrix and the preconditioned residual."""
    vector = state.selectExpr("season", "team AS other", "residual / diagonal AS value")
    terms = join_lookup(off_diagonal, vector, ["season", "other"])
    terms = terms.selectExpr(*RATING_KEY, "weight * value AS image")
    return (
        state.withColumn("image", F.col("residual"))
        .unionByName(terms, allowMissingColumns=True)
        .groupBy(*RATING_KEY)
        .agg(
            F.expr("sum(image) AS image"),
            *(F.expr(f"max({name}) AS {name}") for name in STATE_COLUMNS),
        )
    )


def _apply_steps(
    state: DataFrame, steps: dict[str, _SolverStep], penalty: float
) -> DataFrame:
    """Step along the new search directions. Converged seasons have no step and keep their solution."""
    step_params = {season: step._asdict() for season, step in steps.items()}
    step = literal_map(step_params, "map<string, double>")[F.col("season")]
    drift = "if(team IS NULL, 0, step.drift)"
    direction = f"residual / diagonal - {drift} + step.momentum * direction"
    direction_image = f"image - {penalty}D * {drift} + step.momentum * direction_image"
    return state.withColumn("step", step).selectExpr(
        *RATING_KEY,
        "n_games",
        "diagonal",
        f"solution + coalesce(step.length * ({direction}), 0) AS solution",
        f"residual - coalesce(step.length * ({direction_image}), 0) AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )
