"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

from courtform.session import new_scratch_path

CONCAT_CAPABILITY = "fs.capability.paths.concat"


def _resolve_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _open(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.open(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 for a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List sorted entry names, excluding those Spark hides. A missing directory lists as empty."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_partition_path(
    spark: SparkSession, path: str, by: Sequence[str], values: Sequence
) -> str:
    """Return a partition's directory. Spark's escaping prevents traversal outside ``path``."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return "/".join(
        [path, *map(catalog_utils.getPartitionPathString, by, map(str, values))]
    )


def write_single_file(
    spark: SparkSession, head: bytes, write_parts: Callable[[str], None], path: str
) -> None:
    """Merge ``head`` and the part files ``write_parts`` writes to a new directory into one file.

    Uses native concat if the scratch file system supports it and also holds ``path``; HDFS then
    only relinks blocks. Otherwise, or to overwrite an existing file without deleting it, the bytes
    are copied with :func:`concat_files`.
    """
    write_parts(folder := new_scratch_path(spark, "parts"))
    parts = [f"{folder}/{name}" for name in list_directory(spark, folder)]
    (fs, scratch_path), (target_fs, target_path) = _resolve_path(
        spark, folder
    ), _resolve_path(spark, path)
    supports_concat = fs.hasPathCapability(scratch_path, CONCAT_CAPABILITY)
    is_same_fs = fs.getUri().equals(target_fs.getUri())
    if not (supports_concat and is_same_fs) or exists(spark, path):
        concat_files(spark, head, parts, path)
        return

    # HDFS concat appends to the target and rejects empty sources, while other file systems
    # overwrite the target. An empty target with non-empty sources works for both.
    concat_files(spark, head, [], header_file := f"{folder}/head")
    concat_files(spark, b"", [], merged_file := f"{folder}/whole")
    non_empty_parts = [part for part in [header_file, *parts] if file_size(spark, part)]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(non_empty_parts))
    for index, part in enumerate(non_empty_parts):
        sources[index] = path_class(part)
    if non_empty_parts:
        fs.concat(path_class(merged_file), sources)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(path_class(merged_file), target_path):
        raise OSError(f"could not move {merged_file} to {path}")


def concat_files(
    spark: SparkSession, head: bytes, parts: Iterable[str], path: str
) -> None:
    """Concatenate ``head`` and the ``parts`` into one file, streaming through a small buffer."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as target:
        target.write(head)
        for part in parts:
            with closing(_open(spark, part)) as source:
                source.transferTo(target)


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files within one file system, skipping those whose target already exists."""
    fs, _ = _resolve_path(spark, next(iter(targets), "/"))
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for folder in {target.rpartition("/")[0] for target in targets.values()}:
        fs.mkdirs(path_class(folder))
    for source, target in targets.items():
        target_path = path_class(target)
        if not (fs.exists(target_path) or fs.rename(path_class(source), target_path)):
            raise OSError(f"could not move {source} to {target}")


def create_json_atomically(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON file atomically. Raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    move_files(spark, {temp_path: path})
    if exists(spark, temp_path):
        raise FileExistsError(f"{path} was written by another job")


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(document).encode())


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a progress marker, or ``{}`` if it is missing or truncated by an interrupted write."""
    try:
        return read_json(spark, path) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by :func:`write_json`."""
    with closing(_open(spark, path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
