"""Serialize unsigned integer arrays into one compressed binary value, to avoid shuffling one row per integer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from millwright.session import register_module_by_value

register_module_by_value(__name__)

_SIZE_BYTES = 4


def pack_varints(*arrays: np.ndarray) -> bytes:
    """Encode integers below 2**32 as zstd-compressed varints, with seven data bits and a continuation bit per byte.

    Each array is stored in byte planes (all first bytes, then all second bytes, etc.), which compresses far better.
    """
    parts = []
    for values in arrays:
        parts.append(len(values).to_bytes(_SIZE_BYTES, "little"))
        while len(values):
            has_continuation = values > 127
            parts.append(
                (values.astype(np.uint8) | has_continuation * np.uint8(128)).tobytes()
            )
            values = values.compress(has_continuation) >> 7
    uncompressed = b"".join(parts)
    return len(uncompressed).to_bytes(_SIZE_BYTES, "little") + pa.compress(
        uncompressed, "zstd", asbytes=True
    )


def unpack(cell: bytes) -> list[np.ndarray]:
    """Decode the arrays serialized by :func:`pack_varints`."""
    size = int.from_bytes(cell[:_SIZE_BYTES], "little")
    reader = pa.BufferReader(
        pa.decompress(memoryview(cell)[_SIZE_BYTES:], size, "zstd")
    )

    def read_varints(count: int) -> np.ndarray:
        plane = np.frombuffer(reader.read(count), np.uint8)
        values = (plane & 127).astype(np.uint32)
        continuation_indices = np.flatnonzero(plane > 127)
        if len(continuation_indices):
            values[continuation_indices] |= read_varints(len(continuation_indices)) << 7
        return values

    arrays = []
    while length_prefix := reader.read(_SIZE_BYTES):
        arrays.append(read_varints(int.from_bytes(length_prefix, "little")))
    return arrays
