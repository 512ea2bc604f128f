"""Aggregate per-shard model updates from a distributed training step."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from loanloom.llm.workspace import Workspace, freeing_shuffles

CELLS_PER_BLOCK = 8192

_BLOCK_SCHEMA = "block_no bigint, cells binary"


def sum_shard_updates(
    shards: GroupedData,
    update_fn: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `update_fn` to each shard and sum the resulting float arrays of the given shape.

    Updates are split into blocks, shuffled by block and summed on the executors. Only the sum is
    collected, so the driver receives one model-sized result regardless of the number of shards.
    """
    block_sums = _sum_update_blocks(shards, update_fn, CELLS_PER_BLOCK)
    total = np.zeros(shape, np.float32)
    with freeing_shuffles(block_sums.sparkSession):
        for block_no, cells in block_sums.collect():
            start = block_no * CELLS_PER_BLOCK
            total.ravel()[start : start + CELLS_PER_BLOCK] = np.frombuffer(
                cells, np.float32
            )
    return total


def sum_shard_updates_chunked(
    shards: GroupedData, update_fn: Callable[[pa.Table], np.ndarray], n_columns: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Like `sum_shard_updates`, but yield (row slice, summed rows) chunks of a large matrix.

    The sum is materialised and then streamed in chunks, so the caller never holds it all in memory.
    """
    rows_per_block = CELLS_PER_BLOCK // n_columns
    block_sums = _sum_update_blocks(shards, update_fn, rows_per_block * n_columns)
    with Workspace(block_sums.sparkSession, "sums") as workspace:
        for block_no, cells in workspace.store(block_sums).toLocalIterator(
            prefetchPartitions=True
        ):
            chunk = np.frombuffer(cells, np.float32).reshape(-1, n_columns)
            start = block_no * rows_per_block
            yield slice(start, start + len(chunk)), chunk


def _sum_update_blocks(
    shards: GroupedData,
    update_fn: Callable[[pa.Table], np.ndarray],
    cells_per_block: int,
) -> DataFrame:
    def compute_update_blocks(shard: pa.Table) -> pa.Table:
        cells = update_fn(shard).astype(np.float32, copy=False).ravel()
        blocks = np.split(cells, range(cells_per_block, len(cells), cells_per_block))
        return pa.table(
            {"block_no": range(len(blocks)), "cells": [b.tobytes() for b in blocks]}
        )

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (cells.as_buffer() for batch in batches for cells in batch["cells"])
        total = sum(
            np.frombuffer(buffer, np.float32).astype(np.float64) for buffer in buffers
        )
        cells = total.astype(np.float32).tobytes()
        yield pa.record_batch({"block_no": [key[0].as_py()], "cells": [cells]})

    return (
        shards.applyInArrow(compute_update_blocks, _BLOCK_SCHEMA)
        .groupBy("block_no")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    )
