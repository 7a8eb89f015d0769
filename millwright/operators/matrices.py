"""Conversions between array columns and NumPy matrices, for running linear algebra on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Approximate number of elements per block when merging per-partition sums.
_SUM_BLOCK_SIZE = 2**14


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays without nulls to a matrix with one row per array."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def map_vectors(vectors: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix function to a column of double arrays, one Arrow batch at a time."""

    def transform_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(batch)))

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call at each use of its result.
    return F.arrow_udf(transform_batch, "array<double>").asNondeterministic()(vectors)


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func`` over all batches. Each partition's partial sum is split into blocks that are merged in parallel."""
    num_blocks = 1 + int(np.prod(shape)) // _SUM_BLOCK_SIZE

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape))
        if total.any():
            blocks = [
                block.tobytes() for block in np.array_split(total.ravel(), num_blocks)
            ]
            yield pa.record_batch({"block": np.arange(num_blocks), "sums": blocks})

    def merge_block_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(block.as_py()) for batch in batches for block in batch["sums"]
        )
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [total.tobytes()]})

    schema = "block bigint, sums binary"
    rows = sorted(
        df.mapInArrow(sum_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_block_sums, schema)
        .collect()
    )
    return (
        np.frombuffer(b"".join(row.sums for row in rows)).reshape(shape)
        if rows
        else np.zeros(shape)
    )
