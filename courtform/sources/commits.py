"""A commit log of small, atomically written JSON documents."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from courtform.sources.files import create_json_atomically, list_directory, read_json

ENTRY_FILE_PATTERN = re.compile(r"([0-9]+)\.json")


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of immutable commits in ``folder``, with versions starting at 1.

    A job writes its tables to new paths and then appends a commit that references them. Files left
    by an interrupted job are not referenced by any commit, so they are never read.
    """

    spark: SparkSession
    folder: str

    def last(self) -> int:
        """Return the latest version, or 0 if the log is empty."""
        matches = map(
            ENTRY_FILE_PATTERN.fullmatch, list_directory(self.spark, self.folder)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def read(self, version: int) -> dict:
        """Read the document committed at ``version``."""
        return read_json(self.spark, self._path(version))

    def append(self, base_version: int, document: dict) -> int:
        """Commit and return version ``base_version + 1``. Raise if another writer committed it."""
        create_json_atomically(self.spark, self._path(base_version + 1), document)
        return base_version + 1

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08}.json"
