"""Swap a subset of a table's files for new files that contain the same rows.

A marker file records the swap before any file is moved. All new files are moved in first, then the
old ones are archived in the ``retired`` directory next to the table. A reader that finds the marker
excludes the new files until all are in place, and the old files after that, so it always sees each
row exactly once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from courtform.sources.files import exists, move_files, read_marker, write_json


def relative_file_path(path: str) -> Column:
    """Return each row's source file path, relative to the table directory at ``path``."""
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substring_index(full_path, f"/{path.rpartition('/')[2]}/", -1)


def get_sidecar_path(path: str, subdir: str) -> str:
    """Return the table's sidecar path under the given subdirectory of its store."""
    store_dir, _, name = path.rpartition("/")
    return f"{store_dir}/{subdir}/{name}"


def swap_files(
    spark: SparkSession, path: str, new: Mapping[str, str], old: Sequence[str]
) -> None:
    """Replace the ``old`` files with the ``new`` ones.

    Both use relative paths, as returned by :func:`relative_file_path`. ``new`` maps each path to the
    file's current location, which must be on the table's file system.
    """
    write_json(spark, _get_swap_marker_path(path), {"new": new, "old": old})
    finish_swap(spark, path)


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a pending or interrupted swap. Writers call this first."""
    if pending := read_marker(spark, _get_swap_marker_path(path)):
        move_files(
            spark, {source: f"{path}/{name}" for name, source in pending["new"].items()}
        )
        retired_dir = get_sidecar_path(path, "retired")
        move_files(
            spark,
            {f"{path}/{name}": f"{retired_dir}/{name}" for name in pending["old"]},
        )
        write_json(spark, _get_swap_marker_path(path), {})


def list_excluded_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that readers must skip because of a pending swap; usually none."""
    if not (pending := read_marker(spark, _get_swap_marker_path(path))):
        return []
    all_new_files_exist = all(
        exists(spark, f"{path}/{name}") for name in pending["new"]
    )
    return list(pending["old" if all_new_files_exist else "new"])


def _get_swap_marker_path(path: str) -> str:
    return f"{get_sidecar_path(path, 'swaps')}.json"
