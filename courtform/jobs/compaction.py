"""Compact the small files left by incremental loads, and split oversized files.

A file is small below a quarter of the target size, and oversized above twice the target. Each
partition's small files are bin-packed to the target size, and one task rewrites each bin as a
single file, without a shuffle. Files within the size range are not read, so the cost is
proportional to the data added since the last compaction.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtform.functions.columns import nan_to_null_exprs
from courtform.operators.box_scores import union_families
from courtform.schema import FAMILIES, MEASURES, SCHEMAS, TEAM_GAME_KEY, box_table
from courtform.session import run_concurrently
from courtform.sources.files import exists, list_directory
from courtform.sources.store import BOX_TABLES, Store
from courtform.sources.swaps import get_sidecar_path, relative_file_path, swap_files

TARGET_BYTES = 128 << 20

# Below this target, the Parquet footer alone could make a file oversized.
MIN_TARGET_BYTES = 16 << 10

# Bins rewritten and committed per batch. Committed batches survive an interruption.
BINS_PER_STEP = 2_000


class DataFile(NamedTuple):
    """A file's ``folder`` and ``name``, both relative to the table root, and its size in bytes."""

    folder: str
    name: str
    size: int


class CompactionBin(NamedTuple):
    """A group of ``files`` from one partition to rewrite as ``n_outputs`` new files."""

    files: list[DataFile]
    n_outputs: int = 1


def compact_store(
    store: Store, target_bytes: int = TARGET_BYTES, tables: Sequence[str] = BOX_TABLES
) -> dict[str, int]:
    """Merge small files until each partition has at most one, and split oversized files.

    Rows and columns are unchanged. Returns the number of files replaced per table. Replaced files
    move to the store's ``retired`` directory, which is never read and can safely be expired.
    """
    if target_bytes < MIN_TARGET_BYTES:
        raise ValueError(f"the target size must be at least {MIN_TARGET_BYTES} bytes")
    store.prepare(tables)

    def compact_table(table: str) -> int:
        if not exists(store.spark, store.path(table)):
            return 0
        n_replaced, bins = 0, list(
            plan_bins(
                _find_compaction_candidates(store, table, target_bytes), target_bytes
            )
        )
        # Merged files are smaller than the sum of their inputs, so some may need another pass.
        while bins:
            for batch in batched(bins, BINS_PER_STEP):
                _rewrite_files(store, table, batch)
            n_replaced += sum(len(file_bin.files) for file_bin in bins)
            planned_bins = plan_bins(
                _find_compaction_candidates(store, table, target_bytes), target_bytes
            )
            bins = [file_bin for file_bin in planned_bins if file_bin.n_outputs == 1]
        return n_replaced

    return dict(zip(tables, run_concurrently(store.spark, compact_table, tables)))


def list_files(store: Store, table: str) -> DataFrame:
    """List a table's data files without opening them. Columns match :class:`DataFile`."""
    path = store.path(table)
    files = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    folder = F.regexp_replace(relative_file_path(path), "/[^/]*$", "").alias("folder")
    return files.select(
        folder, relative_file_path(path).alias("name"), F.col("length").alias("size")
    )


def read_box_scores_with_file_metadata(store: Store) -> DataFrame:
    """Read all box scores with their store-relative ``file_path`` and its size, ``file_bytes``."""

    def read_with_metadata(table: str, measures: Sequence[str]) -> DataFrame:
        path = store.path(table)
        file_path = F.concat(
            F.lit(f"{table}.parquet/"), relative_file_path(path)
        ).alias("file_path")
        file_bytes = F.col("_metadata.file_size").alias("file_bytes")
        df = store.spark.read.schema(SCHEMAS[table]).parquet(path)
        return df.select(
            "row_id",
            *TEAM_GAME_KEY,
            *map(F.expr, nan_to_null_exprs(measures)),
            file_path,
            file_bytes,
        )

    box_scores = {
        family: read_with_metadata(box_table(family), MEASURES[family])
        for family in FAMILIES
    }
    return union_families(box_scores, "file_path", "file_bytes")


def plan_bins(files: Iterable[DataFile], target_bytes: int) -> Iterator[CompactionBin]:
    """Bin-pack small files per partition (first-fit decreasing); plan splits of oversized files."""
    for _, partition_files in groupby(sorted(files), lambda file: file.folder):
        bins, free_bytes = [], []
        for file in sorted(partition_files, key=lambda file: -file.size):
            if file.size > 2 * target_bytes:
                yield CompactionBin([file], math.ceil(file.size / target_bytes))
            elif file.size < target_bytes / 4:
                bin_index = next(
                    (i for i, free in enumerate(free_bytes) if free >= file.size),
                    len(bins),
                )
                if bin_index == len(bins):
                    bins.append(CompactionBin([]))
                    free_bytes.append(target_bytes)
                bins[bin_index].files.append(file)
                free_bytes[bin_index] -= file.size
        yield from (file_bin for file_bin in bins if len(file_bin.files) > 1)


def _find_compaction_candidates(
    store: Store, table: str, target_bytes: int
) -> list[DataFile]:
    in_size_range = F.col("size").between(target_bytes / 4, 2 * target_bytes)
    return list(
        map(DataFile._make, list_files(store, table).filter(~in_size_range).collect())
    )


def _rewrite_files(store: Store, table: str, bins: Sequence[CompactionBin]) -> None:
    spark = store.spark
    path = store.path(table)
    batch_id = uuid.uuid4().hex[:12]
    folders = [file_bin.files[0].folder for file_bin in bins]
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    schema = reader.parquet(
        *(f"{path}/{folder}" for folder in dict.fromkeys(folders))
    ).schema

    def write_bin(bin_index: int) -> dict[str, str]:
        (files, n_outputs), staging_dir = (
            bins[bin_index],
            f"{get_sidecar_path(path, 'swaps')}/{batch_id}/{bin_index}",
        )
        partition_df = spark.read.schema(schema).parquet(
            f"{path}/{folders[bin_index]}", recursiveFileLookup=True
        )
        bin_df = partition_df.filter(
            relative_file_path(path).isin([file.name for file in files])
        )
        output_df = (
            bin_df.coalesce(1) if n_outputs == 1 else bin_df.repartition(n_outputs)
        )
        output_df.sortWithinPartitions("gameId").write.option(
            "maxRecordsPerFile", 0
        ).parquet(staging_dir)
        return {
            f"{folders[bin_index]}/compacted-{batch_id}-{bin_index}-{part}.parquet": f"{staging_dir}/{name}"
            for part, name in enumerate(list_directory(spark, staging_dir))
        }

    staged_by_bin = run_concurrently(spark, write_bin, range(len(bins)))
    new_files = {
        name: source
        for staged_files in staged_by_bin
        for name, source in staged_files.items()
    }
    swap_files(
        spark,
        path,
        new_files,
        [file.name for file_bin in bins for file in file_bin.files],
    )
