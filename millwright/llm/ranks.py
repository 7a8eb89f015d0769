"""Encode individual words with a rank-based byte-level BPE vocabulary.

The vocabulary has no explicit merge list. A word in the vocabulary is encoded as one token. Any other word is split
into bytes, and the adjacent pair that forms the lowest-ranked token (leftmost on ties) is merged until no pair forms
a token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwright.llm.arrays import to_list_array, counts_to_offsets
from millwright.llm.texts import flat_bytes
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Words up to this length use vectorized merging, whose cost is quadratic in word length. Longer words use a heap.
LOCKSTEP_BYTES = 48

_NO_TOKEN = np.iinfo(np.int32).max


class RankedTokens:
    """A BPE vocabulary whose ranks are also its token ids. Memory use depends only on the vocabulary (a few MB)."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and a rank of its own for each"
            )
        self.rank_of = dict(ranks)
        self.tokens = pa.array(list(ranks), pa.binary())
        self.ranks = np.array(list(ranks.values()), np.int32)
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._joined = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_TOKEN)], np.int64
        ).T.copy()

    @classmethod
    def load(cls, path: str) -> RankedTokens:
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = flat_bytes(words)
        vocab_indices = pc.index_in(words, self.tokens).fill_null(-1).to_numpy()
        lengths = np.where(vocab_indices < 0, np.diff(offsets), 0)
        batches = [
            (
                np.flatnonzero(vocab_indices >= 0),
                self.ranks[vocab_indices[vocab_indices >= 0], None],
            )
        ]
        batches += self._in_lockstep(
            self._byte_ranks[np.frombuffer(data, np.uint8)], offsets, lengths
        )
        for i in np.flatnonzero(lengths > LOCKSTEP_BYTES):
            batches.append(
                (
                    [i],
                    np.array(
                        [self._by_heap(data[offsets[i] : offsets[i + 1]])], np.int32
                    ),
                )
            )
        counts = np.concatenate([np.full(*ids.shape) for _, ids in batches])
        encoded = to_list_array(
            counts_to_offsets(counts),
            np.concatenate([ids.ravel() for _, ids in batches]),
        )
        return encoded.take(
            np.argsort(np.concatenate([word_indices for word_indices, _ in batches]))
        )

    def _in_lockstep(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of fully merged words as ``(word indices, token ids)``.

        Words are batched by length, longest first. Each merge moves a word into the next shorter batch.
        """
        word_indices = np.empty(0, np.int64)
        ids = np.empty((0, LOCKSTEP_BYTES), np.int32)
        for length in range(LOCKSTEP_BYTES, 1, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_indices = np.concatenate([word_indices, new_indices])
            ids = np.vstack(
                [ids, symbols[offsets[new_indices, None] + np.arange(length)]]
            )
            pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            pair_indices = self._pairs.searchsorted(pairs)
            merge_ranks = np.where(
                self._pairs[pair_indices] == pairs,
                self._joined[pair_indices],
                _NO_TOKEN,
            )
            can_merge = merge_ranks.min(axis=1) != _NO_TOKEN
            yield word_indices[~can_merge], ids[~can_merge]
            word_indices = word_indices[can_merge]
            ids = ids[can_merge]
            merge_ranks = merge_ranks[can_merge]
            merge_pos = merge_ranks.argmin(axis=1)
            ids = np.where(
                np.arange(length - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_pos] = merge_ranks[
                np.arange(len(ids)), merge_pos
            ]
        yield word_indices, ids

    def _by_heap(self, word: bytes) -> list[int]:
        """Encode one word using a min-heap of adjacent span pairs, skipping entries made stale by earlier merges."""
        ranks, size = self.rank_of, len(word)
        end_by_start = {i: i + 1 for i in range(size)}
        start_by_end = {i + 1: i for i in range(size)}
        heap = [
            (ranks[word[i : i + 2]], i, i + 2)
            for i in range(size - 1)
            if word[i : i + 2] in ranks
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if start not in end_by_start or end_by_start[start] != start_by_end.get(
                end
            ):
                continue
            middle = end_by_start[start]
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            for pair_start, pair_end in (
                (start_by_end.get(start), end),
                (start, end_by_start.get(end)),
            ):
                if (
                    pair_start is not None
                    and pair_end is not None
                    and word[pair_start:pair_end] in ranks
                ):
                    heappush(
                        heap, (ranks[word[pair_start:pair_end]], pair_start, pair_end)
                    )
        return [ranks[word[start:end]] for start, end in end_by_start.items()]
