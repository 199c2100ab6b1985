"""Read and write partitioned Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtform.session import checkpoint
from courtform.sources.files import (
    exists,
    file_size,
    move_files,
    list_directory,
    get_partition_path,
    read_marker,
    write_json,
)
from courtform.sources.swaps import get_sidecar_path, relative_file_path

SEASON_PARTITION_COLUMNS = ("season",)
SHARD_PARTITION_COLUMNS = ("season", "shard")
GAMES_PER_SHARD = 100_000
MAX_SHARDS = 1_024

# Features for the default batch size take about 1 GB.
BATCH_GAMES_SETTING = "spark.courtform.batchGames"
DEFAULT_BATCH_GAMES = 250_000

# Tables wider than this hold averages, which never repeat, so dictionary encoding is disabled.
# Snappy cannot compress them either, whereas Zstandard's entropy coding still reduces their size.
MAX_DICTIONARY_COLUMNS = 40


def read_table(
    spark: SparkSession, path: str, schema: StructType, skipped: Sequence[str] = ()
) -> DataFrame:
    """Read a table with an explicit schema, keeping its column order regardless of partitioning.

    ``skipped`` lists files to exclude, relative to the table directory.
    """
    df = spark.read.schema(schema).parquet(path)
    if skipped:
        df = df.filter(~relative_file_path(path).isin(list(skipped)))
    return df.to(schema.toNullable())


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: Sequence[str],
    wanted: Iterable[tuple],
) -> DataFrame:
    """Read the ``wanted`` partitions that exist, without listing any other partitions."""
    partition_dirs = (get_partition_path(spark, path, by, values) for values in wanted)
    if not (
        existing_dirs := [folder for folder in partition_dirs if exists(spark, folder)]
    ):
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_dirs).to(schema.toNullable())


def write_table(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path``, partitioned on the ``by`` columns, and read it back."""
    _build_overwrite_writer(rows).partitionBy(*by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).limit(0).to(schema.toNullable())


def create_local_dataframe(spark: SparkSession, columns: dict) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data, such as model parameters."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def with_shard(rows: DataFrame) -> DataFrame:
    """Add a ``shard`` column based on game ID ranges, so a batch of new games spans few shards."""
    shard = F.pmod(F.floor(F.col("gameId") / GAMES_PER_SHARD), MAX_SHARDS)
    return rows.withColumn("shard", shard)


def by_shard(rows: DataFrame) -> DataFrame:
    """Apply :func:`with_shard` and rebalance so that a write produces few files per shard.

    Adaptive query execution splits large shards, but keeps the rows of each input task together.
    """
    return with_shard(rows).hint("rebalance", *SHARD_PARTITION_COLUMNS)


def filter_seasons(rows: DataFrame, seasons: Iterable[str] | None) -> DataFrame:
    """Filter to the given seasons, or return all rows if ``seasons`` is ``None``."""
    return rows if seasons is None else rows.filter(F.col("season").isin(list(seasons)))


def collect_partitions(rows: DataFrame, by: Sequence[str]) -> list[tuple]:
    """Collect the sorted distinct partition values. Assumes low-cardinality ``by`` columns."""
    return sorted(map(tuple, rows.select(*by).distinct().collect()))


def collect_seasons(rows: DataFrame) -> list[str]:
    """Collect the sorted distinct seasons. With one per year, this is safe at any table size."""
    return [season for (season,) in collect_partitions(rows, SEASON_PARTITION_COLUMNS)]


def batch_seasons(games: DataFrame) -> list[list[str]]:
    """Group the sorted seasons into batches limited by game count.

    A season that exceeds the limit gets its own batch. Processing one batch at a time bounds
    scratch space regardless of the length of the history. Empty input gives one empty batch.
    """
    max_games = int(
        games.sparkSession.conf.get(BATCH_GAMES_SETTING, str(DEFAULT_BATCH_GAMES))
    )
    batches, batch_size = [[]], 0
    for season, n_games in sorted(games.groupBy("season").count().dropna().collect()):
        if batch_size and batch_size + n_games > max_games:
            batches.append([])
            batch_size = 0
        batches[-1].append(season)
        batch_size += n_games
    return batches


def append_partitions(
    rows: DataFrame, path: str, by: Sequence[str] = SEASON_PARTITION_COLUMNS
) -> None:
    """Append rows to a partitioned table.

    Each task writes one file per partition, so rows in the same task and partition become visible
    atomically even if the job is killed during the commit.
    """
    rows.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(*by).parquet(
        path
    )


def overwrite_partitions(
    rows: DataFrame, path: str, by: Sequence[str] = SEASON_PARTITION_COLUMNS
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    _build_overwrite_writer(rows).option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*by).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, by: Sequence[str], partitions: Iterable[tuple]
) -> None:
    """Overwrite partitions with ``rows`` and truncate any listed partition that gets no rows."""
    _overwrite_partitions(checkpoint(rows), path, by, set(partitions))


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    documents: Mapping[str, dict] | None = None,
    partitions: Sequence[tuple] = (),
) -> None:
    """Overwrite the partitions present in ``rows``, which may be derived from the same table.

    All rows are written to a staging directory first. If the job is killed during the swap,
    :func:`finish_rewrite` completes it without data loss. The JSON ``documents``, keyed by path,
    hold metadata for the new rows and are written as part of the swap. The listed ``partitions``
    are replaced even if they receive no rows.
    """
    writer = _build_overwrite_writer(rows).option("partitionOverwriteMode", "static")
    writer.partitionBy(*by).parquet(_get_staging_path(path))
    pending = {"by": by, "documents": documents or {}, "partitions": partitions}
    pending["schema"] = rows.schema.jsonValue()
    write_json(rows.sparkSession, f"{_get_staging_path(path)}.json", pending)
    finish_rewrite(rows.sparkSession, path)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Commit any rewrite staged by :func:`rewrite_partitions`. Call this before writing."""
    marker_path = f"{_get_staging_path(path)}.json"
    if pending := read_marker(spark, marker_path):
        listed = set(map(tuple, pending.get("partitions", [])))
        if "schema" in pending:
            _move_staged_files(
                spark,
                path,
                StructType.fromJson(pending["schema"]),
                pending["by"],
                listed,
            )
        else:
            # Backward compatibility: earlier releases staged the data unpartitioned.
            _overwrite_partitions(
                spark.read.parquet(_get_staging_path(path)), path, pending["by"], listed
            )
        for target, document in pending["documents"].items():
            write_json(spark, target, document)
        write_json(spark, marker_path, {})


def _move_staged_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: Sequence[str],
    listed: set[tuple],
) -> None:
    """Overwrite each partition with its smallest staged file, then rename the rest into place."""
    staging_dir = _get_staging_path(path)
    folders = [staging_dir]
    for _ in by:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in list_directory(spark, folder)
        ]
    # Files move only after the manifest is fully written; no partition is overwritten after that.
    if not (manifest := read_marker(spark, f"{staging_dir}/_moves.json")):
        file_groups = [
            [f"{folder}/{name}" for name in list_directory(spark, folder)]
            for folder in folders
        ]
        smallest = {
            min(files, key=lambda file: file_size(spark, file)) for files in file_groups
        }
        reader = spark.read.schema(schema).option("basePath", staging_dir)
        if smallest:
            overwrite_partitions(reader.parquet(*smallest), path, by)
        empty_partitions = (
            values
            for values in listed
            if get_partition_path(spark, staging_dir, by, values) not in folders
        )
        _truncate_partitions(empty_table(spark, schema), path, by, empty_partitions)
        files_to_move = [
            file.removeprefix(staging_dir)
            for files in file_groups
            for file in files
            if file not in smallest
        ]
        write_json(
            spark, f"{staging_dir}/_moves.json", manifest := {"files": files_to_move}
        )
    move_files(spark, {staging_dir + name: path + name for name in manifest["files"]})


def _overwrite_partitions(
    rows: DataFrame, path: str, by: Sequence[str], listed: set[tuple]
) -> None:
    overwrite_partitions(rows, path, by)
    _truncate_partitions(
        rows, path, by, listed and listed - set(collect_partitions(rows, by))
    )


def _truncate_partitions(
    template_df: DataFrame, path: str, by: Sequence[str], partitions: Iterable[tuple]
) -> None:
    for values in partitions:
        partition_dir = get_partition_path(template_df.sparkSession, path, by, values)
        template_df.drop(*by).limit(0).write.mode("overwrite").parquet(partition_dir)


def _get_staging_path(path: str) -> str:
    return get_sidecar_path(path, "rewrites")


def _build_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    is_narrow = len(rows.columns) <= MAX_DICTIONARY_COLUMNS
    writer = rows.write.mode("overwrite").option("parquet.enable.dictionary", is_narrow)
    return writer if is_narrow else writer.option("compression", "zstd")
