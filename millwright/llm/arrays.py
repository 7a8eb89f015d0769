"""NumPy helpers for ragged arrays, represented in tasks as a flat values array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from millwright.session import register_module_by_value

register_module_by_value(__name__)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given row lengths, return each element's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_offsets(counts)[row_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return (
        (pa.array(values) if isinstance(values, np.ndarray) else values)
        .dictionary_encode()
        .indices.to_numpy()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    starts_new_span = np.ones(len(starts), bool)
    starts_new_span[1:] = starts[1:] >= running_max_end[:-1]
    return starts[starts_new_span], running_max_end[np.roll(starts_new_span, -1)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spans_by_row(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Group sorted spans of the flat array into one list per row, with positions relative to the row start."""
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = offsets[offsets_to_row_indices(span_offsets)]
    return to_list_array(
        span_offsets, to_struct_array(start=starts - row_starts, end=ends - row_starts)
    )
