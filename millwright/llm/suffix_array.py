"""Build suffix arrays and find repeated substrings in linear memory."""

from __future__ import annotations

import numpy as np

from millwright.session import register_module_by_value

register_module_by_value(__name__)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling. Each iteration sorts only the suffixes that are still tied, a set that shrinks fast in prose.
    """
    size = len(symbols)
    suffix_order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        suffixes = suffix_order[tied_indices][key_order]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_order[tied_indices] = suffixes
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, tied_indices, 0)
        )
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_order


def lcp_array(symbols: np.ndarray, suffix_order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If a suffix and its predecessor continue the previous text position's match, their LCP is one less than that match.
    Only the other, irreducible pairs are compared, in O(n log n) total steps (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_order)
    predecessors[suffix_order] = np.roll(suffix_order, 1)
    has_match = symbols == symbols[predecessors]
    has_match[suffix_order[:1]] = False
    is_reducible = np.append(
        False, has_match[:-1] & (predecessors[1:] == predecessors[:-1] + 1)
    )

    match_ends = positions + has_match
    pending = np.flatnonzero(has_match & ~is_reducible)
    stride = 1
    while len(pending):
        indices = match_ends[pending, None] + np.arange(stride)
        predecessor_indices = indices + (predecessors[pending] - pending)[:, None]
        mismatches = symbols.take(indices, mode="clip") != symbols.take(
            predecessor_indices, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_ends[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        pending = pending[~has_mismatch]
        stride = min(2 * stride, len(symbols) // max(1, len(pending)))
    return (np.maximum.accumulate(match_ends) - positions)[suffix_order]


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end offsets of repeated substrings that are not contained in a longer repeat.

    All suffixes in an LCP interval of depth d share their first d symbols. The longest repeat starting at a suffix is
    therefore given by its deepest interval: the larger of its LCPs with the two adjacent sorted suffixes. That
    repeat is maximal unless the repeat at the previous text position extends as far.
    """
    suffix_order = suffix_array(symbols)
    lcp = lcp_array(symbols, suffix_order)
    repeat_lengths = np.empty_like(suffix_order)
    repeat_lengths[suffix_order] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, starts + repeat_lengths[starts]
