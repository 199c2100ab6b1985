"""Out-of-fold target encoding of teams into a fixed number of features.

One column per team would grow without bound, so each team in the vocabulary is encoded by its
margins in the training games. The vocabulary index is never used as a feature. The encoding stays
a DataFrame, and an unseen team code is treated as an average team.

Margins are derived from the labels, so including a game's own margin would leak the target.
Training games are assigned to folds by id, and each is encoded from the other folds only. An
encoding therefore has one row per team and ``fold``, plus a null-fold row per team that is fitted
on all training games and used for non-training games.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import is_held_out, is_scored, pack_double_array
from courtform.operators.keyed import join_lookup
from courtform.operators.matchups import FEATURE_NAME_TEMPLATES
from courtform.operators.team_games import sides
from courtform.operators.vocabulary import TEAM_INDEX_COLUMNS, build_vocabulary
from courtform.schema import AWAY_TEAM, HOME_TEAM

N_FOLDS = 5
TEAM_FOLD_KEY = ["teamTricode", "fold"]
STRENGTH_COLUMNS = ["team_strength", "recent_team_strength"]
TEAM_ENCODING_INPUTS = [
    template.format(name)
    for template in FEATURE_NAME_TEMPLATES.values()
    for name in STRENGTH_COLUMNS
]


def assign_fold(is_training: Column) -> Column:
    """Return the fold of a training game, or null for any other game."""
    return F.when(is_training, F.pmod("gameId", F.lit(N_FOLDS)).cast("int"))


def compute_out_of_fold_sums(
    games: DataFrame, cutoff: date, **values: Column
) -> DataFrame:
    """For each team and fold, sum ``values`` over the team's training games in the other folds.

    Games are aggregated once, and only the per-team partial sums are replicated to the other folds.
    A fold's own sums are excluded rather than subtracted, so not even their rounding error leaks.
    """
    in_fold = sides(games.filter(is_scored() & ~is_held_out(cutoff)))
    in_fold = in_fold.groupBy("teamTricode", assign_fold(F.lit(True)).alias("own_fold"))
    in_fold = in_fold.agg(*(F.sum(value).alias(name) for name, value in values.items()))
    other_folds = F.array_remove(F.lit([*range(N_FOLDS), None]), F.col("own_fold"))
    out_of_fold = in_fold.withColumn("fold", F.explode(other_folds)).groupBy(
        *TEAM_FOLD_KEY
    )
    return out_of_fold.agg(*(F.sum(name).alias(name) for name in values))


def fit_mean_margin_encoding(games: DataFrame, cutoff: date) -> DataFrame:
    """Fit a baseline encoding with ``n_games`` and the mean margin as ``strength``."""
    sums = compute_out_of_fold_sums(
        games, cutoff, n_games=F.lit(1), total=F.col("margin")
    )
    return sums.selectExpr(*TEAM_FOLD_KEY, "n_games", "total / n_games AS strength")


def fit_team_encoding(
    games: DataFrame, cutoff: date, prior_games: float = 20, half_life_days: float = 365
) -> DataFrame:
    """Compute ``team_index`` and strengths for each team with a game before the cutoff.

    A strength is the mean margin adjusted for home advantage. One weights all training games
    equally and the other weights them by recency. Both are smoothed by adding ``prior_games``
    pseudo-games with an average result. Home advantage is also estimated out of fold.
    """
    venue_sign = F.when(F.col("side") == "home", 1).otherwise(-1)
    margin = F.col("margin")
    recency_weight = F.pow(0.5, F.datediff(F.lit(cutoff), "date") / half_life_days)
    terms = {"n_sides": F.lit(1), "spreads": venue_sign * margin}
    for name, weight in zip(STRENGTH_COLUMNS, [F.lit(1.0), recency_weight]):
        terms |= {
            f"{name}_games": weight,
            f"{name}_venues": weight * venue_sign,
            name: weight * margin,
        }
    sums = compute_out_of_fold_sums(games, cutoff, **terms)

    home_advantage = sums.groupBy("fold").agg(
        F.expr("sum(spreads) / sum(n_sides) AS home_edge")
    )
    strength_exprs = (
        f"({name} - home_edge * {name}_venues) / ({name}_games + {prior_games}D) AS {name}"
        for name in STRENGTH_COLUMNS
    )
    # Safe to broadcast: there is only one row per fold.
    team_strengths = join_lookup(
        sums, F.broadcast(home_advantage), ["fold"]
    ).selectExpr(*TEAM_FOLD_KEY, *strength_exprs)
    vocabulary = build_vocabulary(sides(games.filter(~is_held_out(cutoff))))
    team_folds = vocabulary.withColumn(
        "fold", F.explode(F.lit([*range(N_FOLDS), None]))
    )
    return join_lookup(team_folds, team_strengths, TEAM_FOLD_KEY).fillna(
        0.0, STRENGTH_COLUMNS
    )


def encode_sides(
    games: DataFrame, encoding: DataFrame, is_training: Column
) -> DataFrame:
    """Add each game's ``fold`` and the encoding's non-key columns as ``home`` and ``away`` structs."""
    lookup = encoding.select(
        *TEAM_FOLD_KEY, F.struct(*encoding.drop(*TEAM_FOLD_KEY).columns)
    )
    games = games.withColumn("fold", assign_fold(is_training))
    for side, team_col in (("home", HOME_TEAM), ("away", AWAY_TEAM)):
        games = join_lookup(
            games, lookup.toDF(team_col, "fold", side), [team_col, "fold"]
        )
    return games


def with_team_encoding(
    games: DataFrame, encoding: DataFrame, is_training: Column | bool = False
) -> DataFrame:
    """Add both teams' vocabulary indices and an ``identity`` array of their encoded features."""
    home, away = (
        [f"nvl({side}.{name}, 0)" for name in STRENGTH_COLUMNS]
        for side in ("home", "away")
    )
    new_columns = dict(
        zip(TEAM_INDEX_COLUMNS, [F.col("home.team_index"), F.col("away.team_index")])
    )
    new_columns["identity"] = pack_double_array(
        [*home, *away, *map("{} - {}".format, home, away)]
    )
    encoded = encode_sides(games, encoding, F.lit(is_training))
    return encoded.withColumns(new_columns).drop("fold", "home", "away")
