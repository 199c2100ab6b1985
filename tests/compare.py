"""Helpers for comparing Spark and DuckDB results over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtform.sources.store import STORED_TABLES

INPUT_TABLES = ("teams", "game_log", "payloads", *STORED_TABLES)


def list_data_files(path: str) -> list[Path]:
    """List the Parquet files under a directory. File names change on every rewrite."""
    return sorted(file for file in Path(path).rglob("*.parquet") if file.is_file())


def run_sql(data_dir: str, sql: str, tables: tuple = INPUT_TABLES) -> pa.Table:
    """Run a DuckDB query over ``data_dir``, where each table is a file or partitioned by season."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files), hive_partitioning=True).create_view(
                    table
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(expected.cast(pa.int64())), name
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.type == expected.type, name
        assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort rows by exactly comparable columns, using float and list columns only to break ties."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact_cols, inexact_cols = [], []
    for column in table.columns:
        is_inexact = pa.types.is_floating(column.type) or pa.types.is_list(column.type)
        (inexact_cols if is_inexact else exact_cols).append(column.combine_chunks())
    sort_keys = pa.table(
        {
            str(i): key
            for i, key in enumerate(exact_cols + list(map(_digest, inexact_cols)))
        }
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)


def _digest(column: pa.Array) -> pa.Array:
    if not pa.types.is_list(column.type):
        return column
    if pa.types.is_string(column.type.value_type):
        return pa.array(map(str, column.to_pylist()), pa.string())
    row_indices = column.value_parent_indices().to_numpy()
    positions = np.arange(len(row_indices)) - column.offsets.to_numpy()[row_indices]
    weighted = column.flatten().fill_null(-1).to_numpy() * np.sqrt(positions + 2)
    return pa.array(np.bincount(row_indices, weighted, len(column)), pa.float64())
