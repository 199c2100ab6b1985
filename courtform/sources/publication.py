"""Versioned tables that are published together atomically.

Data is only ever written to new directories. Each version is a commit log entry that maps every
table and season to its data directory; unchanged seasons are shared with the previous version. As
a result, publishing writes only the changed data, needs no recovery after a failure, and leaves
every version readable.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtform.operators.keyed import union_by_name
from courtform.operators.snapshots import row_changes
from courtform.sources.commits import CommitLog
from courtform.sources.files import exists, list_directory, get_partition_path
from courtform.sources.fingerprints import changed_seasons
from courtform.sources.parquet import (
    SEASON_PARTITION_COLUMNS,
    empty_table,
    filter_seasons,
    write_table,
)


class SeasonOverwrite(NamedTuple):
    """An overwrite of a table's ``seasons`` with ``rows``. Listed seasons without rows are cleared."""

    rows: DataFrame
    seasons: Sequence[str]


@dataclass(frozen=True)
class Version:
    """A published snapshot. ``tables`` holds each table's schema and per-season data directories."""

    publication: "Publication"
    number: int
    tables: Mapping[str, dict]
    notes: dict

    def seasons(self, name: str) -> list[str]:
        """Return a table's non-empty seasons, or an empty list if this version lacks the table."""
        return sorted(self.tables[name]["seasons"]) if name in self.tables else []

    def read(self, name: str, seasons: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``seasons``. Later versions do not affect the result."""
        if name not in self.tables:
            raise FileNotFoundError(f"version {self.number} has no table {name}")
        spark = self.publication.spark
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        partitions_by_path = defaultdict(list)
        requested_seasons = set(self.seasons(name) if seasons is None else seasons)
        for season in sorted(requested_seasons & metadata["seasons"].keys()):
            path = self.publication.table_path(metadata["seasons"][season], name)
            partitions_by_path[path].append(
                get_partition_path(spark, path, SEASON_PARTITION_COLUMNS, [season])
            )
        scans = [
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*partition_paths)
            .to(schema)
            for path, partition_paths in partitions_by_path.items()
        ]
        return union_by_name(scans or [empty_table(spark, schema)])

    def changes_since(
        self, other: "Version", name: str, key: Sequence[str]
    ) -> DataFrame:
        """Return a table's changes since another version, in the :func:`row_changes` format.

        Seasons shared by both versions are not read. If ``other`` lacks the table, every row is
        reported as ``added``.
        """
        if name not in other.tables:
            return row_changes(self.read(name, []), self.read(name), key)
        old_dirs, new_dirs = (
            version.tables[name]["seasons"] for version in (other, self)
        )
        seasons = changed_seasons(old_dirs, new_dirs)
        return row_changes(other.read(name, seasons), self.read(name, seasons), key)


@dataclass(frozen=True)
class Publication:
    """A set of versioned, season-partitioned tables stored under ``folder``."""

    spark: SparkSession
    folder: str

    def current(self) -> Version:
        """Return the latest version, or the empty version 0 if nothing has been published."""
        return self.version(self._log.last())

    def version(self, number: int) -> Version:
        """Return a published version by number."""
        entry = self._log.read(number) if number else {"tables": {}, "notes": {}}
        return Version(self, number, **entry)

    def publish(
        self,
        base: Version,
        overwrites: Mapping[str, SeasonOverwrite],
        notes: dict | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> Version:
        """Apply ``overwrites`` to ``base`` and atomically commit the result as the current version.

        If ``base`` is no longer current at commit time, nothing is published and ``FileExistsError``
        is raised. A table's schema can change only when all its seasons are overwritten.
        ``on_written`` is called with each table's name after its data is written.
        """
        attempt_id = f"{base.number + 1:08}-{uuid.uuid4().hex[:12]}"
        tables = dict(base.tables)
        for name, (df, seasons) in overwrites.items():
            schema = df.schema.toNullable().jsonValue()
            path = self.table_path(attempt_id, name)
            unchanged_seasons = set(base.seasons(name)) - set(seasons)
            if unchanged_seasons and schema != tables[name]["schema"]:
                raise ValueError(
                    f"the columns of {name} differ from those of its other seasons"
                )
            season_dirs = {
                season: tables[name]["seasons"][season] for season in unchanged_seasons
            }
            write_table(filter_seasons(df, seasons), path, SEASON_PARTITION_COLUMNS)
            for season in seasons:
                if exists(
                    self.spark,
                    get_partition_path(
                        self.spark, path, SEASON_PARTITION_COLUMNS, [season]
                    ),
                ):
                    season_dirs[season] = attempt_id
            tables[name] = {"schema": schema, "seasons": season_dirs}
            if on_written:
                on_written(name)
        return self.version(
            self._log.append(base.number, {"tables": tables, "notes": notes or {}})
        )

    def restore(self, number: int) -> Version:
        """Restore an earlier version by committing it as a new one. No data is copied."""
        return self.version(self._log.append(self._log.last(), self._log.read(number)))

    def unused(self, keep: int) -> list[str]:
        """List the data directories that can expire: those unreferenced by the last ``keep`` versions.

        Write attempts for the next version are excluded, since one may still be running.
        """
        latest = self._log.last()
        retained_versions = (
            self.version(number)
            for number in range(max(0, latest - keep) + 1, latest + 1)
        )
        tables = (
            table for version in retained_versions for table in version.tables.values()
        )
        referenced = {
            attempt_id for table in tables for attempt_id in table["seasons"].values()
        }
        unreferenced = sorted(
            set(list_directory(self.spark, f"{self.folder}/data")) - referenced
        )
        return [
            f"{self.folder}/data/{name}"
            for name in unreferenced
            if name < f"{latest + 1:08}"
        ]

    def table_path(self, attempt_id: str, name: str) -> str:
        """Return a table's data path for the given publish attempt."""
        return f"{self.folder}/data/{attempt_id}/{name}.parquet"

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/versions")
