"""Aggregates over ranges of feature values, and the initial feature binning for tree learners.

A cell table is a matrix with one column per non-empty cell. Each column holds the index of the cell's range, its
position within that range, its minimum and maximum value, its row count, and any additional sums. Tables from
different tasks can be merged in any order.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np

from millwright.models.blocks import (
    Block,
    Blocks,
    Aggregation,
    Search,
    Subset,
    group_row_indices,
)
from millwright.models.trees.nodes import midpoint
from millwright.session import register_module_by_value

register_module_by_value(__name__)

OWNER, STEP, LOW, HIGH, ROWS = range(5)

MAX_BINS = 255

# Bins are built from cells that hold either one distinct value or at most 1 / _BIN_RESOLUTION of the rows.
_BIN_RESOLUTION = 1024
# Minimum fan-out when subdividing a range. Any range is fully resolved after at most 16 subdivisions.
MIN_CELLS_PER_RANGE = 16


def build_ranges(
    key: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    counts: np.ndarray,
    max_cells: np.ndarray,
) -> np.ndarray:
    """Build ranges of at most ``max_cells`` cells. A range with at most that many rows gets a cell per distinct value.

    The ranges must be sorted by key and value, and ranges with the same key must not overlap.
    """
    ranges = np.zeros(len(low), [("start", "c16"), ("high", "f8"), ("width", "u8")])
    # Complex numbers sort lexicographically, so one binary search can look up a (key, value) pair.
    ranges["start"], ranges["high"] = key + 1j * low, high
    ranges["width"] = (
        (_float_ordinals(high) - _float_ordinals(low)) // np.uint64(max_cells)
        + np.uint64(1)
    ) * (counts > max_cells)
    return ranges


def aggregate_cells(
    ranges: np.ndarray,
    key: np.ndarray,
    values: np.ndarray,
    stats: Sequence[np.ndarray] = (),
) -> np.ndarray:
    """Group values into cells and sum their ``stats``, skipping values outside the ranges for their key."""
    range_idx = ranges["start"].searchsorted(key + 1j * values, "right") - 1
    matched = np.flatnonzero(
        (range_idx >= 0)
        & (ranges["start"].real[range_idx] == key)
        & (values <= ranges["high"][range_idx])
    )
    range_idx = range_idx[matched]
    values = values[matched]
    offset = _float_ordinals(values) - _float_ordinals(ranges["start"].imag[range_idx])
    width = ranges["width"][range_idx]
    cell_key = np.where(width > 0, offset // np.maximum(width, 1), values)
    return merged(
        np.stack(
            [
                range_idx,
                cell_key,
                values,
                values,
                np.ones(len(range_idx)),
                *(s[matched] for s in stats),
            ]
        )
    )


def merged(*tables: np.ndarray) -> np.ndarray:
    """Merge cell tables, aggregating entries for the same cell and sorting by range and value."""
    cells = np.hstack(tables)
    cells = cells.take(np.lexsort((cells[STEP], cells[OWNER])), axis=1)
    is_first = np.ones(cells.shape[1], bool)
    is_first[1:] = (cells[:LOW, 1:] != cells[:LOW, :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_first)
    low = np.minimum.reduceat(cells[LOW], group_starts)
    high = np.maximum.reduceat(cells[HIGH], group_starts)
    return np.vstack(
        [
            cells[:LOW, group_starts],
            low,
            high,
            np.add.reduceat(cells[ROWS:], group_starts, axis=1),
        ]
    )


def find_bin_thresholds(
    blocks: Blocks, subsets: Sequence[Subset]
) -> dict[tuple[int, ...] | None, list[np.ndarray]]:
    """Compute per-feature bin thresholds from all rows of each subset, keyed by the subset's groups.

    Each feature has at most ``MAX_BINS`` bins. Excluding its most frequent value, a bin holds at most 0.5% of the rows.
    """
    distinct = {subset.groups: subset for subset in subsets}
    num_features = subsets[0].width
    thresholds = blocks.run(
        _find_feature_thresholds(subset, f)
        for subset in distinct.values()
        for f in range(num_features)
    )
    return {
        groups: thresholds[i * num_features : (i + 1) * num_features]
        for i, groups in enumerate(distinct)
    }


def assign_bins(thresholds: Sequence[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Return the bin index of each value."""
    return np.array(
        [
            edges.searchsorted(values, "right")
            for edges, values in zip(thresholds, columns)
        ],
        np.uint8,
    )


def _find_feature_thresholds(subset: Subset, feature: int) -> Search[np.ndarray]:
    total_rows, final_cells = sum(subset.counts), []
    max_cell_rows = total_rows / _BIN_RESOLUTION
    oversized = np.array(
        [[0, 0, -sys.float_info.max, sys.float_info.max, total_rows]]
    ).T
    while oversized.size:
        max_cells = np.maximum(
            MIN_CELLS_PER_RANGE, 4 * oversized[ROWS] // max_cell_rows
        )
        ranges = build_ranges(
            0, oversized[LOW], oversized[HIGH], oversized[ROWS], max_cells
        )
        size = len(oversized) * int(np.minimum(max_cells, oversized[ROWS]).sum())
        cells = yield Aggregation(
            partial(_aggregate_feature_cells, subset.groups, feature, ranges),
            size,
            merged,
        )
        is_oversized = (cells[ROWS] > max_cell_rows) & (cells[LOW] < cells[HIGH])
        oversized = cells[:, is_oversized]
        final_cells.append(cells[:, ~is_oversized])
    cells = np.hstack(final_cells)
    low, high, counts = cells[LOW:, np.argsort(cells[LOW])]
    # Bin each cell by its midpoint rank so that a very frequent value gets its own bin.
    bins = (
        (np.cumsum(counts) - counts / 2) * MAX_BINS // total_rows
        if len(counts) > MAX_BINS
        else np.arange(len(counts))
    )
    bin_ends = np.flatnonzero(np.diff(bins))
    return midpoint(high[bin_ends], low[bin_ends + 1])


def _aggregate_feature_cells(
    groups: Sequence[int] | None, feature: int, ranges: np.ndarray, block: Block
) -> np.ndarray:
    return aggregate_cells(
        ranges, 0, block.columns[feature, group_row_indices(block, groups)]
    )


def _float_ordinals(values: np.ndarray) -> np.ndarray:
    """Map doubles to order-preserving integers, so equal-width intervals work for values of any magnitude."""
    bits = np.ascontiguousarray(values, np.float64).view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(2**63))
