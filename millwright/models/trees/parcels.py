"""Lossless row encoding for the forest shuffle, which replicates each row to many tasks.

Instrument readings have few decimal places, so they are encoded as small fixed-point integers. Any other value also
needs an XOR residual. Integers are split into byte planes by significance, so near-constant bytes compress well.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from millwright.session import register_module_by_value

register_module_by_value(__name__)

_SCALES = 10.0 ** np.arange(10)
# Approximate number of values sampled to choose a column's scale. The scale only affects the compression ratio.
_SAMPLE_SIZE = 256


class PayloadEncoder:
    """Encodes any subset of rows from the given feature columns as a binary payload."""

    def __init__(self, columns: np.ndarray) -> None:
        self._scales, self._planes = [], []
        for values in columns:
            sample = values[:: 1 + len(values) // _SAMPLE_SIZE]
            scale = max(
                _SCALES,
                key=lambda s: np.count_nonzero(
                    _to_fixed_point(sample, s) / s == sample
                ),
            )
            fixed_point = _to_fixed_point(values, scale)
            fixed_point[fixed_point / scale != values] = 0
            self._scales.append(float(scale))
            self._planes += [
                _planes(fixed_point),
                _planes(values.view(np.int64) ^ (fixed_point / scale).view(np.int64)),
            ]

    def parcel(self, rows: np.ndarray, *integers: np.ndarray) -> bytes:
        """Encode the features of the given rows, followed by integer arrays of any length."""
        feature_planes = [
            (min_value, planes.take(rows, axis=1)) for min_value, planes in self._planes
        ]
        return _serialize(self._scales, [*feature_planes, *map(_planes, integers)])


def encode_payload(*integers: np.ndarray) -> bytes:
    """Encode integer arrays as a payload with no feature columns."""
    return _serialize([], list(map(_planes, integers)))


def decode_payload(payload: bytes) -> list[np.ndarray]:
    """Decode a payload into a matrix of feature columns, followed by its integer arrays."""
    scales, layout, compressed = pickle.loads(payload)
    sizes = [byte_width * num_rows for _, byte_width, num_rows in layout]
    buffer = np.frombuffer(pa.decompress(compressed, sum(sizes), "zstd"), np.uint8)
    arrays = []
    for (min_value, byte_width, num_rows), planes in zip(
        layout, np.split(buffer, np.cumsum(sizes))
    ):
        padded = np.zeros((num_rows, 8), np.uint8)
        padded[:, :byte_width] = planes.reshape(byte_width, num_rows).T
        arrays.append(padded.view("<i8")[:, 0] + min_value)
    columns = [
        (fixed_point / scale).view(np.int64) ^ residual
        for scale, fixed_point, residual in zip(scales, arrays[::2], arrays[1::2])
    ]
    return [np.array(columns).view(np.float64), *arrays[2 * len(scales) :]]


def group_indices_by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct part and the indices where it occurs, in ascending order."""
    order = np.argsort(parts, kind="stable")
    for indices in np.split(order, 1 + np.flatnonzero(np.diff(parts[order]))):
        yield int(parts[indices[0]]), indices


def _to_fixed_point(values: np.ndarray, scale: float) -> np.ndarray:
    return np.rint(
        np.where(np.abs(values) < 2**52 / scale, values, 0) * scale
    ).astype(np.int64)


def _planes(integers: np.ndarray) -> tuple[int, np.ndarray]:
    """Apply frame-of-reference encoding: return the minimum and the offsets from it, one row per byte plane needed."""
    min_value = int(integers.min())
    byte_width = ((int(integers.max()) - min_value).bit_length() + 7) // 8
    offsets = (integers.astype(np.int64) - min_value).astype("<i8", copy=False)
    return min_value, np.ascontiguousarray(
        offsets.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    )


def _serialize(scales: list[float], arrays: list[tuple[int, np.ndarray]]) -> bytes:
    compressed = pa.compress(
        b"".join(planes.tobytes() for _, planes in arrays), "zstd", asbytes=True
    )
    return pickle.dumps(
        (
            scales,
            [(min_value, *planes.shape) for min_value, planes in arrays],
            compressed,
        )
    )
