"""Conversions between Arrow list arrays and NumPy matrices, for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
