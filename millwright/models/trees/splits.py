"""Find each node's exact best split by branch and bound, without sorting or shuffling the rows.

The first pass builds a histogram per node, which gives the gain of every split between bins. The gain is convex in the
sums left of the split, so the extreme orderings of a bin's rows give an upper bound for any split inside it. Only bins
whose bound reaches the best gain so far are subdivided in the next pass, and so on down to single values. Most bins are
pruned immediately, so the search usually ends after a second pass. Every pass returns a bounded number of cells.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np

from millwright.models.blocks import Block, Aggregation, Search
from millwright.models.trees.cells import (
    HIGH,
    LOW,
    MAX_BINS,
    MIN_CELLS_PER_RANGE,
    OWNER,
    ROWS,
    STEP,
    aggregate_cells,
    merged,
    build_ranges,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Gains within this per-row tolerance are tied, so rounding error never decides a split. Ties go to the first split.
TIE_TOLERANCE = 1e-12

# Maximum number of cells per refinement pass, and per range.
REFINED_CELLS = 2**18
_MAX_CELLS_PER_RANGE = 2**14

# Yields, for each candidate feature slot in order: the rows' node indices, feature values, bins and statistics.
Entries = Callable[
    [Block], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, Sequence[np.ndarray]]]
]


class SplitCriterion(ABC):
    """Scores a split by the reduction in the target's weighted sum of squared deviations from its mean.

    The first axis of a ``sums`` array holds the row count, followed by the totals of the ``amounts`` row statistics.
    """

    amounts: int
    # The gain per row that a split must exceed.
    least_gain: float

    @abstractmethod
    def point(self, sums: np.ndarray) -> np.ndarray:
        """Return the point (total weight, weighted target sum) for these rows."""

    @abstractmethod
    def corners(self, sums: np.ndarray) -> Sequence[np.ndarray]:
        """Return vertices whose convex hull, with the empty and full sets' points, contains every row subset's point."""


def compute_split_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the gain of a split from each side's (weight, weighted target sum), or 0 if either side is empty."""
    scale = left[0] * right[0] * (left[0] + right[0])
    return np.divide(
        (left[1] * right[0] - right[1] * left[0]) ** 2,
        scale,
        out=np.zeros(scale.shape),
        where=scale > 0,
    )


def nodes_per_search(slots: int) -> int:
    """Return the number of nodes to search in one batch, given ``slots`` candidate features per node."""
    return max(1, REFINED_CELLS // (slots * MAX_BINS))


def find_best_splits(
    entries: Entries, nodes: int, slots: int, criterion: SplitCriterion
) -> Search[tuple[np.ndarray, np.ndarray]]:
    """Return each node's sums and a record of the best split for each splittable node.

    A record holds the ``node``, the feature ``slot``, the values ``low`` and ``high`` on either side of the split, the
    ``gain``, and the ``left`` and ``right`` sums. Ties go to the first slot, and then to the lowest value.
    """
    shape = (3 + criterion.amounts, slots, nodes * MAX_BINS)
    select_initial = partial(_select_initial_candidates, nodes, criterion)
    spans = yield Aggregation(
        partial(_build_histograms, entries, shape),
        int(np.prod(shape)),
        _merge_histograms,
        select_initial,
    )
    totals = spans["left"][:nodes].T
    candidates = spans[nodes:]

    best_splits = candidates[:0]
    pending = candidates[:0]
    best_gains, min_gains, tolerance = _initial_gain_thresholds(criterion, totals[0])
    while True:
        best_gains = _update_best_gains(best_gains, candidates)
        candidates = _prune_spans(
            np.concatenate([best_splits, pending, candidates]),
            np.maximum(min_gains, best_gains - tolerance),
        )
        best_splits = _first_split_per_node(candidates.compress(candidates["is_cut"]))
        pending = candidates.compress(~candidates["is_cut"])
        if not len(pending):
            return totals, best_splits
        # Refine the smallest spans first to keep the number of pending spans bounded.
        cells_per_range = int(
            np.clip(
                REFINED_CELLS // len(pending), MIN_CELLS_PER_RANGE, _MAX_CELLS_PER_RANGE
            )
        )
        batch, pending = np.split(
            pending.take(np.argsort(pending["rows"])),
            [REFINED_CELLS // cells_per_range],
        )
        batch = batch.take(np.lexsort((batch["low"], batch["node"], batch["slot"])))
        key = batch["slot"] * nodes + batch["node"]
        ranges = build_ranges(
            key, batch["low"], batch["high"], batch["rows"], cells_per_range
        )
        refine = partial(
            _refine_ranges, entries, nodes, slots, key * MAX_BINS + batch["bin"], ranges
        )
        result_size = (LOW + shape[0]) * int(
            np.minimum(batch["rows"], cells_per_range).sum()
        )
        candidates = yield Aggregation(
            refine,
            result_size,
            merged,
            partial(
                _select_candidates, batch, criterion, best_gains, min_gains, tolerance
            ),
        )


def _initial_gain_thresholds(
    criterion: SplitCriterion, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial best gain, minimum gain and tie tolerance for nodes with the given row counts."""
    return np.zeros(len(rows)), criterion.least_gain * rows, TIE_TOLERANCE * rows


def _select_initial_candidates(
    nodes: int, criterion: SplitCriterion, binned: np.ndarray
) -> np.ndarray:
    """Return one span per node with its totals in ``left``, followed by the bins and splits that survive pruning."""
    totals = binned[2:, 0].reshape(-1, nodes, MAX_BINS).sum(axis=2)
    nonempty_bins = np.flatnonzero(binned[2])
    cells = np.vstack(
        [
            *np.divmod(nonempty_bins, MAX_BINS),
            binned.reshape(len(binned), -1)[:, nonempty_bins],
        ]
    )
    spans = np.zeros(len(nonempty_bins), _span_dtype(len(totals)))
    (spans["slot"], spans["node"]), spans["bin"] = (
        np.divmod(cells[OWNER], nodes),
        cells[STEP],
    )
    best_gains, min_gains, tolerance = _initial_gain_thresholds(criterion, totals[0])
    total_spans = np.zeros(nodes, spans.dtype)
    candidates = _evaluate_spans(spans, cells, criterion, tolerance)
    total_spans["left"] = totals.T
    return np.concatenate(
        [
            total_spans,
            _prune_spans(
                candidates,
                np.maximum(
                    min_gains, _update_best_gains(best_gains, candidates) - tolerance
                ),
            ),
        ]
    )


def _select_candidates(
    asked: np.ndarray,
    criterion: SplitCriterion,
    top: np.ndarray,
    least: np.ndarray,
    tie: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Return the refined spans' splits and cells that survive pruning. The rest never need to leave the executors."""
    candidates = _evaluate_spans(
        asked.take(cells[OWNER].astype(np.intp)), cells, criterion, tie
    )
    return _prune_spans(
        candidates, np.maximum(least, _update_best_gains(top, candidates) - tie)
    )


def _update_best_gains(so_far: np.ndarray, spans: np.ndarray) -> np.ndarray:
    best_gains = so_far.copy().view(np.float64)
    np.maximum.at(
        best_gains,
        spans["node"][spans["is_cut"]],
        spans["gain"][spans["is_cut"]].view(np.float64),
    )
    return best_gains


def _prune_spans(spans: np.ndarray, gain_thresholds: np.ndarray) -> np.ndarray:
    return spans.compress(spans["gain"] > gain_thresholds[spans["node"]])


def _span_dtype(sums: int) -> np.dtype:
    """Return the dtype for a span of a node's values and the sums on each side. A split spans the gap between two values."""
    scalar_fields = [(name, "f8") for name in ("low", "high", "rows", "gain")]
    sum_fields = [(name, "f8", (sums,)) for name in ("left", "right")]
    return np.dtype(
        [
            ("node", "i8"),
            ("slot", "i8"),
            ("bin", "i8"),
            *scalar_fields,
            *sum_fields,
            ("is_cut", "?"),
        ],
        align=True,
    )


def _evaluate_spans(
    spans: np.ndarray, cells: np.ndarray, criterion: SplitCriterion, tie: np.ndarray
) -> np.ndarray:
    """Narrow each span to its cell. Return the splits between cells and the cells that may contain a better split."""
    owner, sums = cells[OWNER], cells[ROWS:]
    left_sums = spans["left"].T + _exclusive_prefix_sums(owner, sums)
    right_sums = (
        spans["right"].T + _exclusive_prefix_sums(owner[::-1], sums[:, ::-1])[:, ::-1]
    )
    left, inside, right = map(criterion.point, (left_sums, sums, right_sums))
    start_gain = compute_split_gain(left, inside + right)
    end_gain = compute_split_gain(left + inside, right)
    upper_bound = np.max(
        [
            compute_split_gain(left + corner, inside - corner + right)
            for corner in criterion.corners(sums)
        ],
        axis=0,
    )
    spans["low"], spans["high"], spans["rows"], spans["gain"] = (
        cells[LOW],
        cells[HIGH],
        cells[ROWS],
        upper_bound,
    )
    spans["left"], spans["right"] = left_sums.T, right_sums.T

    boundaries = np.flatnonzero(owner[:-1] == owner[1:])
    splits = spans.take(boundaries)
    splits["low"], splits["high"], splits["gain"] = (
        cells[HIGH, boundaries],
        cells[LOW, boundaries + 1],
        end_gain[boundaries],
    )
    splits["left"] += sums[:, boundaries].T
    splits["is_cut"] = True
    can_improve = upper_bound > np.maximum(start_gain, end_gain) + tie[spans["node"]]
    return np.concatenate(
        [splits, spans.compress(can_improve & (cells[LOW] < cells[HIGH]))]
    )


def _exclusive_prefix_sums(owner: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sum the preceding cells with the same owner. Avoids subtraction to preserve the precision of small sums."""
    totals, stride = np.zeros(sums.shape), 1
    totals[:, 1:] = sums[:, :-1] * (owner[1:] == owner[:-1])
    while (same_owner := owner[stride:] == owner[:-stride]).any():
        totals[:, stride:] += totals[:, :-stride] * same_owner
        stride *= 2
    return totals


def _first_split_per_node(cuts: np.ndarray) -> np.ndarray:
    cuts = cuts.take(np.lexsort((cuts["low"], cuts["slot"], cuts["node"])))
    return cuts.take(np.unique(cuts["node"], return_index=True)[1])


def _build_histograms(
    entries: Entries, shape: tuple[int, int, int], block: Block
) -> np.ndarray:
    """Aggregate the minimum value, maximum value and sums by slot, node and bin."""
    histograms = np.empty(shape)
    histograms[0], histograms[1] = np.inf, -np.inf
    for slot, (node, values, codes, stats) in enumerate(entries(block)):
        # An unpickled array has its own dtype instance, which makes ``ufunc.at`` twenty times slower.
        cell, values = node * MAX_BINS + codes, values.view(np.float64)
        np.minimum.at(histograms[0, slot], cell, values)
        np.maximum.at(histograms[1, slot], cell, values)
        histograms[2:, slot] = [
            np.bincount(cell, stat, shape[2]) for stat in (None, *stats)
        ]
    return histograms


def _merge_histograms(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.minimum(one[:1], other[:1]),
            np.maximum(one[1:2], other[1:2]),
            one[2:] + other[2:],
        ]
    )


def _refine_ranges(
    entries: Entries,
    nodes: int,
    slots: int,
    bins: np.ndarray,
    ranges: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Aggregate a block's rows into the ranges' cells. Only rows in the ranges' bins need to be looked up."""
    bin_mask = np.zeros((slots, nodes * MAX_BINS), bool)
    matches = []
    bin_mask.flat[bins] = True
    for slot, (node, values, codes, stats) in enumerate(entries(block)):
        rows = np.flatnonzero(bin_mask[slot].take(node * MAX_BINS + codes))
        matches.append(
            np.stack(
                [
                    slot * nodes + node[rows],
                    values[rows],
                    *(stat[rows] for stat in stats),
                ]
            )
        )
    key, values, *stats = np.hstack(matches)
    return aggregate_cells(ranges, key, values, stats)
