"""Wu-Manber multi-pattern search (1994) over word ids, vectorized across many cursors."""

from __future__ import annotations

import numpy as np

from millwright.llm.arrays import splitmix64
from millwright.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_WORDS = 3

# Number of words scanned by each cursor.
LANE_WORDS = 128


class WuManber:
    """Shift and hash tables for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self.block = min(BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = min(24, max(12, (64 * num_patterns).bit_length()))

        words = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hashes(words, ends - shift)] = shift

        keys = self._bucket_keys(words, ends)
        self.bucketed = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.bucketed]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match."""
        ends = self._possible_ends(words)
        keys = self._bucket_keys(words, ends)
        probe_indices = np.searchsorted(self.keys, keys, "left")
        bucket_ends = np.searchsorted(self.keys, keys, "right")
        starts = ends - self.length
        pattern_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(probe_indices < bucket_ends)
        while len(pending):
            candidate_ids = self.bucketed[probe_indices[pending]]
            is_match = (
                words[starts[pending, None] + np.arange(self.length)]
                == self.patterns[candidate_ids]
            ).all(axis=1)
            pattern_ids[pending[is_match]] = candidate_ids[is_match]
            probe_indices[pending] += 1
            pending = pending[
                ~is_match & (probe_indices[pending] < bucket_ends[pending])
            ]
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift table entry is zero."""
        cursors = np.arange(self.length, len(words) + 1, LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(words) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return keys that bucket patterns by suffix block hash and sort each bucket by prefix block hash."""
        prefix_hashes = self._block_hashes(words, ends - self.length + self.block)
        return self._block_hashes(words, ends) << self.bits | prefix_hashes

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(1, self.block + 1):
            hashes = splitmix64(hashes + words[ends - offset].astype(np.uint64))
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
