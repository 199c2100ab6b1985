"""One-hot encoding of team codes.

The number of teams is unbounded, so a vocabulary stays a DataFrame rather than being collected to
the driver, and an encoding is stored as a single index rather than one column per team.
"""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import make_unique_column_names
from courtform.operators.keyed import join_lookup
from courtform.operators.series import Series, position
from courtform.schema import AWAY_TEAM, HOME_TEAM
from courtform.session import checkpoint

TEAM_INDEX_COLUMNS = ["home_team_index", "away_team_index"]
MAX_ONE_HOT_LEVELS = 1_000


def build_vocabulary(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Index the distinct ``teamTricode`` values from 0 in byte order within each ``per`` group."""
    team_codes = checkpoint(df.select(*per, "teamTricode").distinct())
    return (
        Series.of(team_codes, per, ["teamTricode"])
        .looking_back(team_index=position())
        .rows()
    )


def encode_teams(
    games: DataFrame, home_vocab: DataFrame, away_vocab: DataFrame
) -> DataFrame:
    """Add each side's vocabulary index. Unseen codes get null, meaning an all-false encoding."""
    for vocabulary, team_col, index_col in zip(
        (home_vocab, away_vocab), (HOME_TEAM, AWAY_TEAM), TEAM_INDEX_COLUMNS
    ):
        lookup = vocabulary.select("teamTricode", "team_index").toDF(
            team_col, index_col
        )
        games = join_lookup(games, lookup, [team_col])
    return games


def with_one_hot_columns(
    encoded: DataFrame, home_vocab: DataFrame, away_vocab: DataFrame
) -> DataFrame:
    """Add a boolean ``teamTricode_<code>_<side>`` column per team, for small vocabularies only."""
    columns = {}
    for side, vocabulary, index_col in zip(
        ("home", "away"), (home_vocab, away_vocab), TEAM_INDEX_COLUMNS
    ):
        levels = vocabulary.orderBy("team_index").take(MAX_ONE_HOT_LEVELS + 1)
        if len(levels) > MAX_ONE_HOT_LEVELS:
            raise ValueError(
                f"more than {MAX_ONE_HOT_LEVELS} teams; use one_hot_vectors instead"
            )
        names = make_unique_column_names(
            f"teamTricode_{level.teamTricode}_{side}" for level in levels
        )
        columns |= {
            name: F.expr(f"{index_col} <=> {i}") for i, name in enumerate(names)
        }
    return encoded.withColumns(columns)


def one_hot_vectors(encoded: DataFrame, n_levels: int) -> DataFrame:
    """Add ``home_team`` and ``away_team`` as sparse one-hot MLlib vectors."""
    # Unseen codes map to an extra last category, which the encoder drops to give an all-zero vector.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_levels + 1}}
    input_cols = [f"_{index_col}" for index_col in TEAM_INDEX_COLUMNS]
    filled = encoded.select(
        "*",
        *(
            F.coalesce(index_col, F.lit(n_levels))
            .cast("double")
            .alias(name, metadata=metadata)
            for index_col, name in zip(TEAM_INDEX_COLUMNS, input_cols)
        ),
    )
    encoder = OneHotEncoder(inputCols=input_cols, outputCols=["home_team", "away_team"])
    return encoder.fit(filled).transform(filled).drop(*input_cols)
