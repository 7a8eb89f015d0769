"""Batched exact top-k dot product search using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from millwright.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    offsets_to_row_indices,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_ROWS = 256

# A posting list is considered long if it covers at least this fraction of the rows.
LONG_POSTINGS_FRACTION = 1 / 32

# Round scores to this many decimals so that floating-point summation order cannot affect tie-breaking.
DECIMALS = 12

# Limit on the number of query-row dot products held in memory per batch.
_MAX_PRODUCTS_PER_BATCH = 2**22


class BlockMaxIndex:
    """Inverted index over sparse rows of positive weights. Long posting lists are split into blocks with max weights.

    A query scans its short posting lists in full. These partial scores, plus the query weights times the long lists'
    block maxima, give an upper bound for every row in a block. Blocks are scored in descending order of upper bound
    and skipped for any query whose current k-th best row they cannot beat. Index size scales with the number of
    postings, regardless of vocabulary size.

    Postings must be sorted by row. They are indexed one block at a time, so construction needs little extra memory.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ) -> None:
        self.blocks = int(rows.max(initial=0)) // BLOCK_ROWS + 1
        lengths = np.zeros(n_terms, np.int64)
        starts = rows.searchsorted(
            (np.arange(self.blocks) * BLOCK_ROWS).astype(rows.dtype)
        )
        block_slices = list(map(slice, starts, [*starts[1:], len(rows)]))
        for block_slice in block_slices:
            np.add.at(lengths, terms[block_slice], 1)
        has_long_list = lengths >= LONG_POSTINGS_FRACTION * self.blocks * BLOCK_ROWS
        self.long_numbers = np.where(
            has_long_list, np.cumsum(has_long_list) - 1, -1
        ).astype(np.int32)

        self.short_bounds = counts_to_offsets(lengths * ~has_long_list)
        n_short = self.short_bounds[-1]
        write_offsets = self.short_bounds[:-1].copy()
        self.short_rows = np.empty(n_short, np.int32)
        self.short_weights = np.empty(n_short)
        self.terms, self.places, self.weights = (
            np.empty(len(rows) - n_short, dtype) for dtype in ("i4", "u1", "f8")
        )
        self.block_bounds = np.zeros(self.blocks + 1, np.int64)
        self.maxima = np.zeros((self.blocks, np.count_nonzero(has_long_list)))
        for block, block_slice in enumerate(block_slices):
            in_long_list = has_long_list[terms[block_slice]]
            postings = block_slice.start + np.flatnonzero(~in_long_list)
            postings = postings[np.argsort(terms[postings], kind="stable")]
            unique_terms, counts = np.unique(terms[postings], return_counts=True)
            slots = write_offsets[terms[postings]] + expand_counts(counts)[1]
            self.short_rows[slots], self.short_weights[slots] = (
                rows[postings],
                weights[postings],
            )
            write_offsets[unique_terms] += counts

            postings = block_slice.start + np.flatnonzero(in_long_list)
            self.block_bounds[block + 1] = self.block_bounds[block] + len(postings)
            slots = slice(*self.block_bounds[block : block + 2])
            self.terms[slots], self.weights[slots] = (
                self.long_numbers[terms[postings]],
                weights[postings],
            )
            self.places[slots] = rows[postings] - block * BLOCK_ROWS
            np.maximum.at(self.maxima[block], self.terms[slots], self.weights[slots])

    def nearest(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``k`` rows with the highest positive dot product for each query delimited by ``offsets``.

        Returns per-query result offsets, the rows in descending score order, and the scores. Ties go to earlier rows.
        """
        batch_size = 1 + _MAX_PRODUCTS_PER_BATCH // (
            self.blocks * BLOCK_ROWS + self.maxima.shape[1]
        )
        results = []
        for start in range(0, len(offsets) - 1, batch_size):
            batch = offsets[start : start + batch_size + 1]
            results.append(
                self._search(
                    batch - batch[0],
                    terms[batch[0] : batch[-1]],
                    weights[batch[0] : batch[-1]],
                    k,
                )
            )
        counts, rows, scores = map(np.concatenate, zip(*results))
        return counts_to_offsets(counts), rows, scores

    def _search(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        n_queries = len(offsets) - 1
        long_ids = self.long_numbers[terms]
        query_weights = np.zeros((n_queries, self.maxima.shape[1]))
        query_weights[
            offsets_to_row_indices(offsets)[long_ids >= 0], long_ids[long_ids >= 0]
        ] = weights[long_ids >= 0]
        partial_scores = np.empty((self.blocks, n_queries, BLOCK_ROWS))
        upper_bounds = self.maxima @ query_weights.T
        for query, query_slice in enumerate(map(slice, offsets, offsets[1:])):
            partial_scores[:, query] = short_list_scores = self._short_products(
                terms[query_slice], weights[query_slice]
            )
            upper_bounds[:, query] += short_list_scores.max(axis=1)

        top_k = np.full((n_queries, k), 10.0**-DECIMALS)
        upper_bounds = upper_bounds * (1 + 1e-9) + 0.5 * 10.0**-DECIMALS
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for block in np.argsort(-upper_bounds.sum(axis=1), kind="stable"):
            active = np.flatnonzero(upper_bounds[block] >= top_k[:, 0])
            if len(active):
                scores = (
                    partial_scores[block, active]
                    + self._read(query_weights[active], block)
                ).round(DECIMALS)
                meets_threshold = scores.max(axis=1) >= top_k[active, 0]
                active = active[meets_threshold]
                scores = scores[meets_threshold]
                top_k[active] = np.partition(
                    np.hstack([top_k[active], scores]), -k, axis=1
                )[:, -k:]
                query, row_in_block = np.nonzero(scores >= top_k[active, :1])
                candidates.append(
                    (
                        active[query],
                        block * BLOCK_ROWS + row_in_block,
                        scores[query, row_in_block],
                    )
                )

        queries, rows, scores = map(np.concatenate, zip(*candidates))
        hits = np.flatnonzero(scores >= top_k[queries, 0])
        order = np.lexsort((rows[hits], -scores[hits], queries[hits]))
        counts = np.bincount(queries[hits], None, n_queries)
        top_hits = hits[order][expand_counts(counts)[1] < k]
        return np.minimum(counts, k), rows[top_hits], scores[top_hits]

    def _short_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the short posting lists' contribution to one query's score for every row, grouped by block."""
        starts = self.short_bounds[terms]
        lengths = self.short_bounds[terms + 1] - starts
        postings = np.repeat(
            starts - counts_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        contributions = np.repeat(weights, lengths) * self.short_weights[postings]
        return np.bincount(
            self.short_rows[postings], contributions, self.blocks * BLOCK_ROWS
        ).reshape(self.blocks, -1)

    def _read(self, query_weights: np.ndarray, block: int) -> np.ndarray:
        """Return the long posting lists' contribution to the given queries' scores for the rows in a block."""
        block_slice = slice(*self.block_bounds[block : block + 2])
        has_term = self.maxima[block] > 0
        row_weights = np.zeros((BLOCK_ROWS, np.count_nonzero(has_term)))
        row_weights[
            self.places[block_slice],
            counts_to_offsets(has_term)[self.terms[block_slice]],
        ] = self.weights[block_slice]
        return query_weights.compress(has_term, axis=1) @ row_weights.T
