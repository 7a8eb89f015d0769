"""Text utilities for Python workers: size-bounded slicing of Arrow batches and vectorized tokenization."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.llm.arrays import counts_to_offsets, expand_counts, splitmix64
from millwright.session import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20

# Fixed overhead added to every row, even an empty one, so the byte limit also bounds the rows per slice.
ROW_BYTES = 512

# Word separators. All are ASCII, so UTF-8 can be split without decoding it.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_TO_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray

    def ids_in(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
        return (
            pc.index_in(self.values, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )


def split_words(texts: pa.Array, separators: bytes, lower: bool = False) -> Words:
    """Split texts into words on the separator bytes. ``lower`` lowercases ASCII letters only."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", separators[:1])
    )
    boundaries = np.flatnonzero(np.diff(is_any_of(data, separators), prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = data.translate(_TO_LOWER_CASE if lower else None, separators)
    return Words(
        unflatten_bytes(word_bytes, counts_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def flat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    _, offset_buffer, data = (binary_values := values.cast(pa.binary())).buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(binary_values) + 1, 4 * binary_values.offset
    ).astype(np.int64)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and offsets. Inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes. Strings must be non-empty."""
    data, offsets = flat_bytes(strings)
    return np.add.reduceat(
        splitmix64(
            expand_counts(np.diff(offsets))[1] << 8 | np.frombuffer(data, np.uint8)
        ),
        offsets[:-1],
    )


def is_any_of(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes for the rest of the session, unless a limit is already configured.

    The executor and its Python worker each hold off-heap copies of a batch. A row over the limit is still sent whole.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def iter_slices(
    *columns: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Split a batch on row boundaries into slices of at most ``limit`` bytes plus one row."""
    byte_offsets = counts_to_offsets(sum(map(_row_bytes, columns)) + ROW_BYTES)[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1))
    for start, end in pairwise([*slice_starts, len(byte_offsets)]):
        yield tuple(column[start:end] for column in columns)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 8
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def apply_sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES,
    fill: bool = False,
) -> Column:
    """Apply ``func`` as an Arrow UDF to each slice from :func:`iter_slices`. Only ``columns`` are sent to Python.

    With ``fill``, small batches are coalesced so that slices approach ``limit``.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        batches = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        for batch in _coalesce_batches(batches, limit) if fill else batches:
            for batch_slice in iter_slices(*batch, limit=limit):
                yield func(*batch_slice)
            release_unused_memory()

    # The results are deterministic. The flag only stops Catalyst from re-evaluating the UDF for each filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def _coalesce_batches(
    batches: Iterator[tuple[pa.Array, ...]], limit: int
) -> Iterator[tuple[pa.Array, ...]]:
    """Apply :func:`iter_slices` to the batches as if they were concatenated."""
    remainder = []
    for batch in batches:
        slices = list(
            iter_slices(*map(pa.concat_arrays, zip(*remainder, batch)), limit=limit)
        )
        yield from slices[:-1]
        remainder = slices[-1:]
    yield from remainder


def iter_batch_slices(
    batch: pa.RecordBatch, slice_by: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a record batch at the boundaries that :func:`iter_slices` chooses for its ``slice_by`` column."""
    sizes = [
        len(column_slice)
        for (column_slice,) in iter_slices(batch[slice_by], limit=limit)
    ]
    return (batch[start:end] for start, end in pairwise(counts_to_offsets(sizes)))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_by: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` from :func:`iter_batch_slices`. It may yield any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch, slice_by, limit):
                yield from func(batch_slice)
            release_unused_memory()

    return df.mapInArrow(apply, schema)


def release_unused_memory() -> None:
    """Return freed memory to the OS. The Arrow and system (NumPy) allocators retain it, and workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
