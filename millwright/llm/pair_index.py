"""Apply BPE merges to a batch of pre-tokenized pieces, using an inverted index from symbol pairs to positions."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

from millwright.llm.arrays import counts_to_offsets
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Marks positions that were merged into their predecessor, and the position past the end of a piece.
SENTINEL = -1


class MergeRules:
    """BPE merge rules as rows of (left, right, merged) token IDs, ordered by rank."""

    def __init__(self, rules: np.ndarray) -> None:
        self.rules = rules
        creation_ranks = np.full(rules.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, rules[:, 2], np.arange(len(rules)))
        if (creation_ranks[rules[:, :2]] >= np.arange(len(rules))[:, None]).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts"
            )
        keys = _pair_keys(rules[:, 0], rules[:, 1])
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = order.astype(np.min_scalar_type(len(rules)))

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of the matching rules."""
        keys = _pair_keys(left, right)
        indices = self.keys.searchsorted(keys)
        has_rule = self.keys[indices] == keys
        return has_rule, self.ranks[indices[has_rule]]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each piece's initial symbols and return the token IDs and piece offsets. Pieces must be non-empty."""
    index = _PairIndex(symbols, offsets, rules)
    while index.active:
        index.apply(heappop(index.active))
    is_token = index.symbols != SENTINEL
    return index.symbols[is_token], counts_to_offsets(is_token)[offsets]


class _PairIndex:
    """BPE merge state: a linked list of symbols per piece, pair positions by rank, and a min-heap of pending ranks.

    Each merge indexes the new pairs it creates. Invalidated pairs are skipped lazily when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
    ) -> None:
        sentinel_index = len(symbols)
        self.rules = rules
        self.symbols = np.append(symbols, np.int32(SENTINEL))
        self.next = np.arange(1, sentinel_index + 2)
        self.previous = np.arange(-1, sentinel_index)
        self.next[offsets - 1] = self.previous[offsets] = sentinel_index
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._add(np.arange(sentinel_index))

    def apply(self, rank: int) -> None:
        left_id, right_id, merged_id = self.rules.rules[rank]
        left = np.concatenate(self.positions.pop(rank))
        left = left[
            (self.symbols[left] == left_id)
            & (self.symbols[self.next[left]] == right_id)
        ]
        if not len(left):
            return
        if left_id == right_id:
            left = self._every_other(np.unique(left))
        right = self.next[left]
        successors = self.next[right]
        self.symbols[left], self.symbols[right] = merged_id, SENTINEL
        self.next[left], self.previous[successors] = successors, left
        self._add(np.concatenate([self.previous[left], left]))

    def _every_other(self, left: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, from left to right, in each run of identical symbols."""
        indices = np.arange(len(left))
        overlaps_previous = np.append(False, self.next[left[:-1]] == left[1:])
        return left[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _add(self, left: np.ndarray) -> None:
        has_rule, ranks = self.rules.find(
            self.symbols[left], self.symbols[self.next[left]]
        )
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        left, ranks = left[has_rule][order], ranks[order]
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], len(left)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heappush(self.active, rank)
            self.positions[rank].append(left[start:end])
