"""Pair team-game rows into one row per game, with home, away and difference features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtform.defaults import WARM_UP_GAMES
from courtform.functions.columns import (
    difference,
    pack_double_array,
    spread,
    unpack_array_exprs,
)
from courtform.operators.features import COUNTER_COLUMNS, FeatureSource, FeatureSpec
from courtform.operators.keyed import union_by_name
from courtform.operators.series import Series
from courtform.schema import AWAY_POINTS, AWAY_TEAM, GAME_KEY, HOME_POINTS, HOME_TEAM

# Maps each feature array of a matchup to the name template for its unpacked columns.
FEATURE_NAME_TEMPLATES = {
    "features_home": "{}_home",
    "features_away": "{}_away",
    "features_diff": "diff_{}",
}

GAME_JOIN_KEY = ["gameId", "season"]


def filter_warmed_up(df: DataFrame, min_games: int = WARM_UP_GAMES) -> DataFrame:
    """Keep the team-game rows with at least ``min_games`` prior games."""
    return df.filter(F.col("game_count") >= min_games)


def pair_sides(
    team_games: DataFrame,
    games: DataFrame,
    *value_cols: Column | str,
    both: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Return one row per game with its ``spread`` and ``value_cols`` as ``home`` and ``away``.

    Both sides are required, or at least one with ``both=False``. The team rows are scanned once,
    and the aggregation reuses the join's partitioning. With ``in_order``, they are first sampled
    for range partitioning, so the same shuffle also sorts the games by ID.
    """
    is_home, is_away = (
        F.col("teamTricode") == F.col(team_col) for team_col in (HOME_TEAM, AWAY_TEAM)
    )
    details, detail_cols = _select_game_details(games)
    teams = team_games.select(
        *GAME_KEY, "teamTricode", F.struct(*value_cols).alias("values")
    )
    joined = (
        _join_range_partitioned(teams, details, detail_cols)
        if in_order
        else teams.join(details, GAME_KEY)
    )
    pairs = (
        joined.groupBy(*(GAME_JOIN_KEY if in_order else GAME_KEY))
        .agg(
            *(F.any_value(name).alias(name) for name in detail_cols),
            F.any_value(F.when(is_home, F.col("values")), True).alias("home"),
            F.any_value(F.when(is_away, F.col("values")), True).alias("away"),
        )
        .dropna("any" if both else "all", subset=["home", "away"])
        .select(*GAME_KEY, *detail_cols, "home", "away")
    )
    return pairs.orderBy("gameId") if in_order else pairs


def build_matchups(
    features: DataFrame | FeatureSource,
    games: DataFrame,
    warm_up_games: int = WARM_UP_GAMES,
    in_order: bool = False,
) -> DataFrame:
    """Build the three feature arrays and the label for games between two warmed-up teams.

    Given a ``FeatureSource``, the features for ``games`` are computed as part of the pairing, and
    only one side's features are shuffled.
    """
    vector = F.concat("ratios", pack_double_array(COUNTER_COLUMNS), "averages").alias(
        "vector"
    )
    if isinstance(features, FeatureSource):
        pairs = _pair_within_series(features, games, vector, warm_up_games)
        pairs = pairs.orderBy("gameId") if in_order else pairs
    else:
        warmed_up = filter_warmed_up(features, warm_up_games)
        pairs = pair_sides(warmed_up, games, vector, "playoff", in_order=in_order)
    return pairs.select(
        *(name for name in pairs.columns if name not in ("home", "away")),
        F.col("home.vector").alias("features_home"),
        F.col("away.vector").alias("features_away"),
        feature_differences("home.vector", "away.vector").alias("features_diff"),
        "home.playoff",
    )


def feature_differences(
    home_col: str = "features_home", away_col: str = "features_away"
) -> Column:
    """Return the element-wise difference of two feature arrays, home minus away."""
    return F.zip_with(home_col, away_col, difference)


def column_names(
    spec: FeatureSpec, array_cols: Sequence[str] = tuple(FEATURE_NAME_TEMPLATES)
) -> list[str]:
    """Return the unpacked column names of the given feature arrays, concatenated in order."""
    return [
        FEATURE_NAME_TEMPLATES[array_col].format(name)
        for array_col in array_cols
        for name in spec.names
    ]


def unpack_matchups(matchups: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the three feature arrays with one column per feature."""
    other_cols = [
        name for name in matchups.columns if name not in FEATURE_NAME_TEMPLATES
    ]
    feature_exprs = [
        expr
        for array_col in FEATURE_NAME_TEMPLATES
        for expr in unpack_array_exprs(array_col, column_names(spec, [array_col]))
    ]
    return matchups.selectExpr(*other_cols, *feature_exprs)


def pack_matchups(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Pack the feature columns into arrays. This is the inverse of :func:`unpack_matchups`."""
    feature_cols = set(column_names(spec))
    other_cols = [name for name in df.columns if name not in feature_cols]
    arrays = (
        pack_double_array(column_names(spec, [array_col])).alias(array_col)
        for array_col in FEATURE_NAME_TEMPLATES
    )
    return df.select(*other_cols, *arrays)


def _join_range_partitioned(
    teams: DataFrame, details: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Add each game's ``detail_cols`` to its team rows, range-partitioned by game ID."""
    games = details.dropna(subset=GAME_KEY).select(
        *GAME_KEY, F.struct(*detail_cols).alias("game")
    )
    combined = teams.unionByName(games, allowMissingColumns=True).repartitionByRange(
        "gameId"
    )
    game = F.first("game", True).over(Window.partitionBy(*GAME_JOIN_KEY))
    return combined.withColumn("game", game).select(*teams.columns, "game.*")


def _select_game_details(games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the games with ``spread`` in place of the scores, and their non-key column names."""
    details = games.withColumn("spread", spread()).drop(HOME_POINTS, AWAY_POINTS)
    return details, [name for name in details.columns if name not in GAME_KEY]


def _pair_within_series(
    source: FeatureSource, games: DataFrame, vector: Column, warm_up_games: int
) -> DataFrame:
    """Pair warmed-up teams' ``vector`` and ``playoff``, with the same result as :func:`pair_sides`.

    Averages are several times larger than their input measures, so they are computed twice from
    the same shuffled measures: once to route the away team's to the home team's partition, and
    once in that partition. To avoid skew, nothing is routed to a long series. Its own side is
    routed to the opponent instead, and games between two long series shuffle both sides.
    """
    details, detail_cols = _select_game_details(games)
    series = source.series(details.withColumn("game", F.struct(*detail_cols)), ["game"])
    features = source.finish(series).map(lambda df: filter_warmed_up(df, warm_up_games))

    routed = features.rows().select(
        *GAME_KEY, "date", "teamTricode", "game.*", vector, "playoff"
    )
    routed = _with_routing_keys(routed, series).filter("teamTricode = _from")
    routed = routed.selectExpr(
        *GAME_KEY,
        "date",
        "_to AS teamTricode",
        "vector AS _vector",
        "playoff AS _playoff",
    )
    merged = filter_warmed_up(
        source.finish(_merge_routed_vectors(series, routed)).rows(), warm_up_games
    )
    team = F.struct(vector, "playoff")
    opponent = F.struct(
        F.col("_vector").alias("vector"), F.col("_playoff").alias("playoff")
    )
    is_home = F.col("teamTricode") == F.col("game")[HOME_TEAM]
    pairs = merged.filter(F.size("_vector") > 0).select(
        *GAME_KEY,
        "game.*",
        F.when(is_home, team).otherwise(opponent).alias("home"),
        F.when(is_home, opponent).otherwise(team).alias("away"),
    )
    if features.long is None:
        return pairs
    unrouted_games = (
        _with_routing_keys(games, series).filter("_to IS NULL").select(games.columns)
    )
    unrouted_teams = _with_routing_keys(
        features.long.select("*", "game.*"), series
    ).filter("_to IS NULL")
    return pairs.unionByName(
        pair_sides(unrouted_teams, unrouted_games, vector, "playoff")
    )


def _with_routing_keys(games: DataFrame, series: Series) -> DataFrame:
    """Add source and destination team codes ``_from`` and ``_to``; null if both series are long."""
    home, away = F.col(HOME_TEAM), F.col(AWAY_TEAM)
    if series.long is None:
        return games.withColumns({"_from": away, "_to": home})
    routed = games.select(F.struct("*").alias("_row"), "season", home, away)
    for flag_col, team_code in (("_long_host", home), ("_long_visitor", away)):
        routed = routed.withColumn("teamTricode", team_code).withColumn(
            flag_col, series.is_long
        )
    route_to_home = ~F.col("_long_host")
    route_to_away = ~F.col("_long_visitor")
    return routed.select(
        "_row.*",
        F.when(route_to_home, away).when(route_to_away, home).alias("_from"),
        F.when(route_to_home, home).when(route_to_away, away).alias("_to"),
    )


def _merge_routed_vectors(series: Series, routed: DataFrame) -> Series:
    """Add the routed ``_playoff`` and ``_vector`` (empty if unmatched) to the short series.

    A join on the game key would reshuffle the series, which a union of co-partitioned DataFrames
    avoids. Each routed row then sorts directly before its matching row, where ``lag`` reads it.
    """
    combined = union_by_name([series.short, routed.repartition(*series.keys)])
    combined = combined.withColumn("_is_own", F.isnull("_vector"))
    window = Window.partitionBy(*series.keys).orderBy(*series.order, "_is_own")
    has_match = F.lag("gameId").over(window) == F.col("gameId")
    opponent_cols = {
        "_vector": F.when(has_match, F.lag("_vector").over(window)).otherwise(
            F.array()
        ),
        "_playoff": F.lag("_playoff").over(window),
    }
    merged = combined.withColumns(opponent_cols).filter("_is_own").drop("_is_own")
    return Series(series.keys, series.order, merged)
