"""Conversions between Arrow array columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert arrays of ``width`` doubles to matrix rows. Map null to NaN and skip empty arrays."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to an array, mapping NaN to null."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
