"""A directory of named tables holding raw feed data, games and box scores, or both.

Games and box scores are partitioned by season and then by shard, a range of consecutive game ids.
A correction or late response therefore rewrites one shard rather than a whole season. Reads support
any partition layout.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from courtform.functions.columns import nan_to_null_exprs
from courtform.schema import FAMILIES, MEASURES, SCHEMAS, box_table
from courtform.session import run_concurrently, new_scratch_path
from courtform.sources.commits import CommitLog
from courtform.sources.files import (
    exists,
    is_directory,
    list_directory,
    get_partition_path,
    write_json,
)
from courtform.sources.parquet import (
    SEASON_PARTITION_COLUMNS,
    SHARD_PARTITION_COLUMNS,
    append_partitions,
    by_shard,
    empty_table,
    finish_rewrite,
    filter_seasons,
    collect_partitions,
    read_partitions,
    read_table,
    replace_partitions,
    rewrite_partitions,
    with_shard,
)
from courtform.sources.swaps import finish_swap, list_excluded_files

BOX_TABLES = tuple(map(box_table, FAMILIES))
STORED_TABLES = ("games", *BOX_TABLES)

# Beyond one file per shard, a copy may write one extra file per this many rows without a shuffle.
ROWS_PER_EXTRA_FILE = 20_000


class ExtraColumn(NamedTuple):
    """Maps an undeclared ``field`` and its data ``type`` to a ``column`` of ``table``."""

    table: str
    field: str
    type: str
    column: str


@dataclass(frozen=True)
class Store:
    """Tables at ``<folder>/<name>.parquet``, each a file or directory, read with declared schemas.

    ``seasons`` filters every read, which prunes partitions. With ``absent_is_empty``, a table that
    was never written reads as empty; any other read failure is still an error.
    """

    spark: SparkSession
    folder: str
    seasons: Sequence[str] | None = None
    absent_is_empty: bool = False

    def only(self, seasons: Sequence[str] | None) -> "Store":
        """Return a view filtered to ``seasons``, or this store unchanged if ``None``."""
        return self if seasons is None else replace(self, seasons=seasons)

    def or_empty(self) -> "Store":
        """Return a view that reads missing tables as empty, as used by loads."""
        return replace(self, absent_is_empty=True)

    def inside(self, name: str) -> "Store":
        """Return a store rooted at the given subdirectory."""
        return Store(self.spark, f"{self.folder}/{name}")

    def path(self, name: str, extension: str = "parquet") -> str:
        """Return the path of a table or other file in the store."""
        return f"{str(self.folder).rstrip('/')}/{name}.{extension}"

    def read(self, name: str) -> DataFrame:
        """Read a table's declared columns exactly as stored."""
        return self._read(name, SCHEMAS[name])

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a table's declared columns as a file stream."""
        # Spark streams only from directories and globs, so a single file is passed as a glob.
        pattern = name if is_directory(self.spark, self.path(name)) else f"{{{name}}}"
        return reader.schema(SCHEMAS[name]).parquet(self.path(pattern))

    def read_whole(self, name: str) -> DataFrame:
        """Read a table, including the :meth:`extra_columns` added by loads."""
        return self._read(name, self._whole_schema(name))

    def extra_columns(self, name: str) -> list[ExtraColumn]:
        """Return a table's columns for undeclared fields, sorted by field name in byte order."""
        if not exists(self.spark, self.path("extra_columns")):
            return []
        rows = self.read("extra_columns").filter(F.col("table") == name).collect()
        return sorted(map(ExtraColumn._make, rows))

    def games(self) -> DataFrame:
        """Read the games table, which has one row per game."""
        return self.read("games")

    def box(self, family: str) -> DataFrame:
        """Read a family's ``row_id``, key and measures, converting NaN to null."""
        df = self.read(box_table(family))
        return df.selectExpr(
            "row_id",
            "season",
            "gameId",
            "teamTricode",
            *nan_to_null_exprs(MEASURES[family]),
        )

    def boxes(self, families: Iterable[str] = FAMILIES) -> dict[str, DataFrame]:
        """Return box score DataFrames keyed by family name."""
        return {family: self.box(family) for family in families}

    def prepare(self, tables: Iterable[str] = BOX_TABLES) -> None:
        """Finish any interrupted :meth:`rewrite` or compaction. Writers call this before reading.

        Tables with a different partition layout are rejected, since writing to them would make
        them unreadable.
        """
        for name in tables:
            finish_rewrite(self.spark, path := self.path(name))
            finish_swap(self.spark, path)
            for partition_col in SHARD_PARTITION_COLUMNS:
                if not (entries := list_directory(self.spark, path)):
                    break
                if not all(entry.startswith(f"{partition_col}=") for entry in entries):
                    raise ValueError(
                        f"{path} is not kept by {partition_col}; write to a copy of it"
                    )
                path = f"{path}/{entries[0]}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. A game's rows within a single task are written atomically."""
        append_partitions(by_shard(df), self.path(name), SHARD_PARTITION_COLUMNS)

    def replace_seasons(self, name: str, df: DataFrame, seasons: Iterable[str]) -> None:
        """Overwrite ``seasons`` with ``df``, clearing any that have no rows in ``df``."""
        shards = [
            (season, int(entry.removeprefix("shard=")))
            for season in seasons
            for entry in list_directory(self.spark, self._season_folder(name, season))
        ]
        replace_partitions(
            by_shard(df), self.path(name), SHARD_PARTITION_COLUMNS, shards
        )

    def shards_with(self, name: str, df: DataFrame) -> DataFrame:
        """Read all columns of the stored shards that the rows of ``df`` belong to."""
        shards = collect_partitions(with_shard(df), SHARD_PARTITION_COLUMNS)
        schema = self._whole_schema(name)
        return read_partitions(
            self.spark, self.path(name), schema, SHARD_PARTITION_COLUMNS, shards
        )

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite the shards present in ``df``. :meth:`prepare` finishes an interrupted write."""
        rewrite_partitions(by_shard(df), self.path(name), SHARD_PARTITION_COLUMNS)

    def copy_to(
        self,
        target: "Store",
        tables: Iterable[str] = STORED_TABLES,
        mode: str = "error",
    ) -> "Store":
        """Copy tables to ``target`` and return it, ready for writes. ``mode`` is a Spark save mode."""
        if target.path("games") == self.path("games"):
            raise ValueError(f"cannot copy the store in {self.folder} onto itself")
        return self._fill(
            target,
            {name: self.read_whole(name) for name in tables},
            mode,
            _prepare_for_copy,
        )

    def derive(self, target: "Store", tables: dict[str, DataFrame]) -> "Store":
        """Populate a new store from DataFrames with the same columns as this store's tables."""
        return self._fill(target, tables, "error", by_shard)

    def forget_numbering(self) -> None:
        """Make the next load recompute the maximum row id. Needed after writes that bypass a load."""
        if exists(self.spark, marker_path := self.path("numbering", "json")):
            write_json(self.spark, marker_path, {})

    def ledger_generations(self) -> CommitLog:
        """Return the commit log with one entry per generation of the response ledger."""
        return CommitLog(self.spark, self.inside("response_ledgers").folder)

    def forget_responses(self) -> None:
        """Make the next load reprocess every response. Needed after loaded rows are removed."""
        if exists(self.spark, (log := self.ledger_generations()).folder):
            log.append(log.last(), {})

    def _fill(
        self,
        target: "Store",
        tables: dict[str, DataFrame],
        mode: str,
        shard_fn: Callable,
    ) -> "Store":
        def write(name: str) -> None:
            finish_swap(self.spark, target.path(name))
            shard_fn(tables[name]).write.parquet(
                target.path(name), mode, list(SHARD_PARTITION_COLUMNS)
            )

        if mode != "ignore":
            target.forget_numbering()
            target.forget_responses()
        run_concurrently(self.spark, write, tables)
        if exists(self.spark, self.path("extra_columns")):
            self.read("extra_columns").write.parquet(target.path("extra_columns"), mode)
        return target

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if self.absent_is_empty and not exists(self.spark, self.path(name)):
            return empty_table(self.spark, schema)
        path = self.path(name)
        df = read_table(self.spark, path, schema, list_excluded_files(self.spark, path))
        return filter_seasons(df, self.seasons) if "season" in schema.names else df

    def _whole_schema(self, name: str) -> StructType:
        schema = StructType(list(SCHEMAS[name]))
        for extra in self.extra_columns(name):
            schema.add(extra.column, extra.type)
        return schema

    def _season_folder(self, name: str, season: str) -> str:
        return get_partition_path(
            self.spark, self.path(name), SEASON_PARTITION_COLUMNS, [season]
        )


def get_output_store(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> Store:
    """Return a store at ``output_dir``, defaulting to a new scratch path in the shared directory."""
    return Store(spark, str(output_dir or new_scratch_path(spark, purpose)))


def _prepare_for_copy(scan: DataFrame) -> DataFrame:
    """Add the shard column, repartitioning only if the write would create too many small files."""
    file_groups = with_shard(scan).groupBy(
        F.spark_partition_id(), F.struct(*SHARD_PARTITION_COLUMNS).alias("folder")
    )
    n_extra_files = F.count("*") - F.count_distinct("folder")
    (needs_shuffle,) = (
        file_groups.count()
        .agg(n_extra_files * ROWS_PER_EXTRA_FILE > F.sum("count"))
        .first()
    )
    return by_shard(scan) if needs_shuffle else with_shard(scan)
