"""Save and load model arrays and scalars as a small Parquet table on any storage Spark supports."""

from __future__ import annotations

import io
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from loanloom.frames import create_small_df


def save_arrays(spark: SparkSession, path: str, values: Mapping[str, Any]) -> None:
    """Write one row per value, serialized in NPY format. The path must not already exist."""

    def serialize(value: Any) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize(value)) for name, value in values.items()]
    create_small_df(spark, rows, "name string, npy binary").write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the values written by `save_arrays`, converting 0-d arrays back to Python scalars."""
    arrays = {
        name: np.load(io.BytesIO(npy))
        for name, npy in spark.read.parquet(path).collect()
    }
    return {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }
