"""Write the model matrix and the standardized train and test tables derived from it."""

from collections.abc import Iterable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.errors import NoTrainingRows
from courtform.functions.columns import split_name
from courtform.jobs.features import FeatureTable
from courtform.operators.features import FeatureSource, FeatureSpec
from courtform.operators.matchups import (
    FEATURE_NAME_TEMPLATES,
    build_matchups,
    column_names,
    feature_differences,
    pack_matchups,
    unpack_matchups,
    filter_warmed_up,
)
from courtform.operators.scaling import Scaler
from courtform.operators.team_games import sides
from courtform.operators.vocabulary import (
    build_vocabulary,
    encode_teams,
    with_one_hot_columns,
)
from courtform.schema import TEAM_GAME_KEY
from courtform.session import checkpoint_sequentially, run_concurrently
from courtform.sources.parquet import (
    filter_seasons,
    read_table,
    batch_seasons,
    create_local_dataframe,
    write_table,
)
from courtform.sources.store import Store

SPLITS = ("train", "test")

# A single DataFrame, or batches of one to be computed sequentially.
Matchups = DataFrame | Iterable[DataFrame]


def matchups_from_store(
    store: Store, games: DataFrame, spec: FeatureSpec
) -> Iterator[DataFrame]:
    """Yield matchups for ``games`` in batches of seasons. Features never span seasons."""
    for seasons in batch_seasons(games):
        source = FeatureSource(store.only(seasons).boxes(), spec)
        yield build_matchups(source, filter_seasons(games, seasons))


def matchups_from_table(features: DataFrame, games: DataFrame) -> Iterator[DataFrame]:
    """Yield matchup batches from stored packed features, reading only the seasons in ``games``."""
    for seasons in batch_seasons(games):
        yield build_matchups(
            filter_seasons(features, seasons), filter_seasons(games, seasons)
        )


def write_vocabularies(
    features: DataFrame, games: DataFrame, output: Store
) -> list[DataFrame]:
    """Write ``team_vocabulary`` and return the home and away vocabularies.

    Each side's vocabulary contains the warmed-up teams that play on that side at least once.
    """
    appearances = filter_warmed_up(features).join(
        sides(games).select(*TEAM_GAME_KEY, "side"), TEAM_GAME_KEY
    )
    vocabulary = build_vocabulary(appearances, per=["side"])
    vocabulary = write_table(vocabulary, output.path("team_vocabulary"), by=["side"])
    return [vocabulary.filter(F.col("side") == side) for side in ("home", "away")]


def write_matrix(
    table: FeatureTable, output: Store, team_columns: bool = False
) -> DataFrame:
    """Write ``matchups`` in game order with one column per feature, and return it repacked.

    Teams are encoded by their one-hot index. ``team_columns`` also adds a boolean column per team.
    """
    spec, games = table.spec(), table.games()
    features = spec.pack(table.read())
    vocabularies = write_vocabularies(features, games, output)
    matchups = build_matchups(
        features, encode_teams(games, *vocabularies), in_order=True
    )
    matrix = unpack_matchups(matchups, spec)
    output_matrix = (
        with_one_hot_columns(matrix, *vocabularies) if team_columns else matrix
    )
    write_table(output_matrix, output.path("matchups"))
    return pack_matchups(
        read_table(output.spark, output.path("matchups"), matrix.schema), spec
    )


def standardize(
    matchups: Matchups, cutoff: date, array_columns=tuple(FEATURE_NAME_TEMPLATES)
) -> tuple[DataFrame, Scaler]:
    """Assign a ``split`` to games with a spread and scale them, fitting on training games only."""
    labelled = _materialize_labelled_matchups(matchups).withColumn(
        "split", split_name(cutoff)
    )
    scaler = Scaler.fit(labelled.filter("split = 'train'"), array_columns)
    if not scaler.means:
        raise NoTrainingRows
    return scaler.transform(labelled), scaler


def write_training_set(
    matchups: Matchups, spec: FeatureSpec, output: Store, cutoff: date
) -> DataFrame:
    """Write ``train``, ``test`` and per-feature ``scaling``, and return both splits as written."""
    scaled, scaler = standardize(matchups, cutoff)
    feature_names = column_names(spec)
    scaling = {
        "position": range(len(feature_names)),
        "feature": feature_names,
        "mean": pa.array(scaler.means, pa.float64()),
        "deviation": scaler.deviations,
    }
    tables = {split: scaled.filter(F.col("split") == split) for split in SPLITS}
    tables["scaling"] = create_local_dataframe(output.spark, scaling)

    def write(name: str) -> DataFrame:
        return write_table(tables[name], output.path(name))

    train, test, _ = run_concurrently(output.spark, write, tables)
    return train.unionByName(test)


def read_scaler(output: Store) -> Scaler:
    """Read the scaler saved by :func:`write_training_set`, collecting one row per feature."""
    rows = sorted(output.spark.read.parquet(output.path("scaling")).collect())
    return Scaler(
        tuple(FEATURE_NAME_TEMPLATES),
        [row.mean for row in rows],
        [row.deviation for row in rows],
    )


def _materialize_labelled_matchups(matchups: Matchups) -> DataFrame:
    """Checkpoint games with a spread. Differences are derived on read if both sides are stored."""
    batches = [matchups] if isinstance(matchups, DataFrame) else list(matchups)
    columns = batches[0].columns
    derived_columns = (
        {"features_diff": feature_differences()}
        if set(FEATURE_NAME_TEMPLATES) <= set(columns)
        else {}
    )
    checkpointed = checkpoint_sequentially(
        batch.filter(F.isnotnull("spread")).drop(*derived_columns) for batch in batches
    )
    return checkpointed.withColumns(derived_columns).select(*columns)
