"""Read the feed from the raw JSON files written by the fetcher.

::

    game_log/season=<season>/season_type=<type>/day=<UTC day of fetched_at>/*.json
    payloads/season=<season>/family=<family>/*.json

Responses are JSON Lines, which Spark reads natively. Each game log file is a single document,
``{"headers": [names], "rowSet": [[values], ...]}``, with columns in any order. A custom data source
reads that format. It prunes unrequested season partitions without listing or opening them, and
packs the many small files into tasks by size.

Streaming reads rely on Spark's file source to track processed files, and parse the documents with
built-in expressions. Files must be published atomically, for example by a rename.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from courtform.schema import SCHEMAS
from courtform.sources.files import qualify_path
from courtform.sources.parquet import filter_seasons
from courtform.sources.store import Store

TASK_BYTES = 32 << 20
DOCUMENT_SCHEMA = "headers array<string>, rowSet array<array<string>>"

# Estimated cost of opening a file, expressed in bytes read.
HEAD_BYTES = 64 << 10


@dataclass(frozen=True)
class ExtractFeed(Store):
    """A drop-in :class:`Store` that reads ``game_log`` and ``payloads`` from raw extracts."""

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, failing on files that do not match it."""
        reader = self.spark.read.schema(SCHEMAS[name])
        path = f"{self.folder}/{name}"
        if name == "game_log":
            self.spark.dataSource.register(RowSetSource)
            filters = {} if self.seasons is None else {"season": list(self.seasons)}
            reader = reader.format(RowSetSource.name()).option(
                "only", json.dumps(filters)
            )
            df = reader.load(qualify_path(self.spark, path))
        elif name == "payloads":
            df = reader.json(path, mode="FAILFAST").select(*SCHEMAS[name].names)
        else:
            return super().read(name)
        return filter_seasons(df, self.seasons)

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Stream a table as files arrive, including in partitions created after startup."""
        path = f"{self.folder}/{name}"
        schema = SCHEMAS[name]
        if name == "game_log":
            return parse_row_sets(
                reader.text(path, True, recursiveFileLookup=True), schema
            )
        if name == "payloads":
            return reader.json(path, schema, mode="FAILFAST").select(*schema.names)
        return super().stream(name, reader)


def parse_row_sets(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse a whole-text scan of ``headers``/``rowSet`` documents into typed rows.

    Columns are matched by header. An invalid document raises an error that includes its file path.
    """

    def parse_error(reason: str) -> Column:
        return F.raise_error(
            F.concat("file", F.lit(f" is no usable extract: {reason}"))
        )

    def extract_field(field: StructField) -> Column:
        raw = F.element_at("row", F.array_position("headers", field.name).cast("int"))
        typed = raw.try_cast(field.dataType)
        reason = f"{field.name} has a wrong type"
        return F.when(raw.isNotNull(), F.coalesce(typed, parse_error(reason))).alias(
            field.name
        )

    row_set = F.when(
        F.isnull("headers") | F.isnull("rowSet"), parse_error("it is no whole document")
    )
    for name in schema.names:
        is_missing = F.array_position("headers", name) == 0
        row_set = row_set.when(is_missing, parse_error(f"it lacks the column {name}"))
    is_ragged = F.exists(
        "rowSet", lambda row: ~F.size(row).eqNullSafe(F.size("headers"))
    )
    row_set = row_set.when(
        is_ragged, parse_error("a row does not fit the headers")
    ).otherwise(F.col("rowSet"))

    file_path = F.col("_metadata.file_path").alias("file")
    parsed_df = files_df.select(
        file_path, F.inline(F.array(F.from_json("value", DOCUMENT_SCHEMA)))
    )
    exploded_df = parsed_df.select("file", "headers", F.explode(row_set).alias("row"))
    return exploded_df.select(*map(extract_field, schema))


class RowSetSource(DataSource):
    """The ``row_sets`` data source: ``headers``/``rowSet`` documents in Hive-style partitions.

    Requires a schema and a path on a file system supported by PyArrow. Timestamps are ISO 8601
    strings with an offset. The ``task_bytes`` option sets the target input size per task, and
    ``only`` is a JSON object that maps partition columns to the values to read.

    The partition filter is an option rather than a pushed-down predicate because Spark reuses the
    filters pushed to a Python source in later scans of the same DataFrame, which would drop rows.
    """

    @classmethod
    def name(cls) -> str:
        return "row_sets"

    def reader(self, schema: StructType) -> "RowSetReader":
        task_bytes = int(self.options.get("task_bytes", TASK_BYTES))
        filters = json.loads(self.options.get("only", "{}"))
        return RowSetReader(
            self.options["path"], to_arrow_schema(schema), task_bytes, filters
        )


class RowSetReader(DataSourceReader):
    """Plans and reads one scan of a :class:`RowSetSource`."""

    def __init__(
        self,
        uri: str,
        schema: pa.Schema,
        task_bytes: int,
        filters: dict[str, list[str]],
    ):
        self.uri = uri
        self.schema = schema
        self.task_bytes = task_bytes
        self.only = filters

    def partitions(self) -> list[InputPartition]:
        """Group consecutive files into input partitions of roughly ``task_bytes`` each."""
        file_groups = [[]]
        remaining_bytes = self.task_bytes
        for file in self._files(*_resolve_file_system(self.uri)):
            if remaining_bytes <= 0:
                file_groups.append([])
                remaining_bytes = self.task_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size + HEAD_BYTES
        return list(map(InputPartition, file_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield one record batch per document."""
        fs, _ = _resolve_file_system(self.uri)
        for path in partition.value:
            with fs.open_input_stream(path) as stream:
                try:
                    yield self._batch(json.loads(stream.read()))
                except (KeyError, TypeError, ValueError) as error:
                    raise ValueError(f"{path} is no usable extract: {error}") from error

    def _files(self, fs: FileSystem, folder: str) -> Iterator[FileInfo]:
        for entry in sorted(
            fs.get_file_info(FileSelector(folder)), key=lambda x: x.path
        ):
            column, _, value = entry.base_name.partition("=")
            if entry.base_name.startswith(("_", ".")):
                continue
            if entry.is_file:
                yield entry
            elif column not in self.only or unquote(value) in self.only[column]:
                yield from self._files(fs, entry.path)

    def _batch(self, document: dict) -> pa.RecordBatch:
        columns = zip(document["headers"], *document["rowSet"], strict=True)
        values_by_column = {header: values for header, *values in columns}
        if missing_cols := [
            name for name in self.schema.names if name not in values_by_column
        ]:
            raise ValueError(f"it lacks the columns {', '.join(missing_cols)}")
        arrays = [
            pa.array(values_by_column[field.name]).cast(field.type)
            for field in self.schema
        ]
        return pa.record_batch(arrays, schema=self.schema)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file" or not path:
        return LocalFileSystem(), path or uri
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
