"""Conversions between Arrow list columns and numpy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(rows: pa.ListArray) -> np.ndarray:
    """Arrow lists of one length as a rows-by-entries array, without a copy."""
    cells = rows.flatten().to_numpy()
    return cells.reshape(len(rows), len(cells) // max(len(rows), 1))


def as_columns(rows: pa.ListArray) -> np.ndarray:
    """Arrow lists of one length as the entries-by-rows array that trees take."""
    return np.ascontiguousarray(as_matrix(rows).T)


def as_list_array(values: pa.Array | np.ndarray, n_rows: int) -> pa.ListArray:
    """Flat values, row after row, as `n_rows` Arrow lists of one length."""
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (len(values) // max(n_rows, 1))
    return pa.ListArray.from_arrays(offsets, values)
