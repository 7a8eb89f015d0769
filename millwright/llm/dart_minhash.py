"""Weighted shingle sets, exact weighted Jaccard similarity and DartMinHash signatures (Christiani, 2020).

Each possible element has a (height, rank) plane containing darts: pseudorandom points determined by hashing. A dart
hits a set if its height is below the set's weight for that element. Each dart also maps to one signature
coordinate, which keeps its minimum-rank hit. The probability that two sets agree in a coordinate is exactly their
weighted Jaccard similarity. Only about k log k low-rank darts are needed to fill k coordinates, so a set of n
elements costs n + k log k hashes instead of n k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwright.llm.arrays import (
    factorize,
    expand_counts,
    splitmix64,
    offsets_to_row_indices,
)
from millwright.llm.texts import WHITE_SPACE, split_words, string_hashes
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Cumulative distribution of the number of darts in a unit-area cell.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


@dataclass(frozen=True)
class WeightedSets:
    """``count`` sets stored as parallel arrays, sorted by ``owner``: set index, 64-bit element and positive weight."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.owner, np.arange(self.count + 1))

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.count)

    def only(self, mask: np.ndarray) -> WeightedSets:
        """Return the same sets, filtered to the entries selected by ``mask``."""
        return WeightedSets(
            self.count, self.owner[mask], self.element[mask], self.weight[mask]
        )


def shingle_counts(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Count the shingles of ``shingle_size`` words in each text. A shorter text with any words is one shingle."""
    words = split_words(texts, WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    word_hashes = string_hashes(pc.utf8_lower(encoded.dictionary.view(pa.string())))[
        encoded.indices.to_numpy()
    ]

    padded = np.zeros(len(word_hashes) + len(texts) * shingle_size, np.uint64)
    padded[
        np.arange(len(word_hashes))
        + offsets_to_row_indices(words.bounds) * shingle_size
    ] = word_hashes
    word_counts = np.diff(words.bounds)
    text_idx, position = expand_counts(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    window_hashes = padded[: len(padded) - shingle_size + 1]
    for offset in range(1, shingle_size):
        window_hashes = (
            splitmix64(window_hashes) + padded[offset : offset + len(window_hashes)]
        )
    shingles = window_hashes[
        words.bounds[text_idx] + text_idx * shingle_size + position
    ]

    codes = factorize(shingles ^ splitmix64(text_idx))
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return WeightedSets(
        len(texts), text_idx[is_first], shingles[is_first], np.bincount(codes)
    )


def jaccard(
    overlap: np.ndarray, left_total: np.ndarray, right_total: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity (sum of minima over sum of maxima), or 0 for two empty sets."""
    union = left_total + right_total - overlap
    return overlap / np.where(union > 0, union, 1)


def jaccard_similarities(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of each left set to the right set at the same index."""
    match_idx = pc.index_in(
        pa.array(left.element ^ splitmix64(left.owner)),
        pa.array(right.element ^ splitmix64(right.owner)),
    )
    right_weights = np.append(right.weight, 0)[match_idx.fill_null(-1).to_numpy()]
    return jaccard(
        left.totals(np.minimum(left.weight, right_weights)),
        left.totals(left.weight),
        right.totals(right.weight),
    )


def minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one row per set with the minimum-rank dart in each of ``num_hashes`` coordinates, or zeros if empty."""
    totals = sets.totals(sets.weight)
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2) / np.where(totals > 0, totals, 1)
    )
    min_ranks = np.full(sets.count * num_hashes, np.inf)
    signatures = np.zeros(sets.count * num_hashes, np.uint64)
    while len(sets.owner):
        set_idx, darts, ranks = _find_dart_hits(sets, rank_limits)
        slots = set_idx * num_hashes + (darts % np.uint64(num_hashes)).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks[slots])
        signatures[slots[min_idx]] = darts[min_idx]
        is_incomplete = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        sets = sets.only(is_incomplete[sets.owner])
        rank_limits = 2 * rank_limits
    return signatures.reshape(-1, num_hashes)


def _find_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and rank of every dart that hits a set below that set's rank limit.

    An element's region v spans the heights from 2^v - 1 to 2^(v+1) - 1. It is split along the rank axis into
    unit-area cells, whose darts depend only on the element, the region and the cell.
    """
    entry_idx, level = expand_counts(np.ceil(np.log2(sets.weight + 1)).astype(np.int64))
    set_idx = sets.owner[entry_idx]
    height = np.exp2(level)
    scaled_limit = rank_limits[set_idx] * height
    fill_ratio = (sets.weight[entry_idx] + 1) / height - 1

    region, cell = expand_counts(np.ceil(scaled_limit).astype(np.int64))
    seeds = splitmix64(
        splitmix64(sets.element[entry_idx] ^ splitmix64(np.arange(64))[level])[region]
        + cell.view(np.uint64)
    )
    cell_idx, dart_idx = expand_counts(
        _POISSON_CDF.searchsorted(_hash_to_uniform(seeds))
    )
    darts = splitmix64(seeds[cell_idx] + dart_idx.view(np.uint64))
    region = region[cell_idx]

    scaled_rank = cell[cell_idx] + _hash_to_uniform(darts)
    hit_idx = np.flatnonzero(
        (scaled_rank < scaled_limit[region])
        & (_hash_to_uniform(splitmix64(darts)) < fill_ratio[region])
    )
    return (
        set_idx[region[hit_idx]],
        darts[hit_idx],
        scaled_rank[hit_idx] / height[region[hit_idx]],
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
