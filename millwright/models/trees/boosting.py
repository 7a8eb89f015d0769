"""Gradient-boosted trees with log loss, using Newton steps as leaf values.

Each block holds its rows' bin indices and the current margins of every model being fitted. Trees are grown from
statistics aggregated over the blocks, either level-wise with exact splits or leaf-wise with histogram-based splits.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np

from millwright.models.blocks import (
    PASS_VALUES,
    Block,
    Blocks,
    Aggregation,
    Search,
    Subset,
    hash_integers,
    group_row_indices,
    uniform,
)
from millwright.models.examples import Examples
from millwright.models.trees.cells import MAX_BINS, assign_bins, find_bin_thresholds
from millwright.models.trees.ensembles import BoostedModel
from millwright.models.trees.nodes import (
    LEAF,
    to_node_table,
    find_leaves,
    midpoint,
    require_positive,
    init_tree,
    split_leaves,
)
from millwright.models.trees.splits import (
    TIE_TOLERANCE,
    SplitCriterion,
    find_best_splits,
    nodes_per_search,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

# A split's gain per row must exceed this threshold.
MIN_GAIN = 1e-9
# A leaf whose Hessian sum is below this threshold gets a value of zero.
_MIN_HESSIAN = 1e-150

Groups = tuple[int, ...] | None


class _BoostingRound(NamedTuple):
    """Inputs for growing one tree. ``derivatives`` returns negative gradients and Hessians for rows of a block."""

    tree_no: int
    seed: int
    subset: Subset
    derivatives: Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray]]


class Boosting(ABC):
    trees: int
    learning_rate: float
    max_depth: int | None
    # Whether split values are bin indices during training. If so, blocks do not need the raw feature values.
    splits_bins: ClassVar[bool]

    def __post_init__(self) -> None:
        require_positive(self, "trees", "learning_rate", "max_depth")

    def class_weights(self, subset: Subset) -> np.ndarray:
        return np.ones(2)

    def intercept(self, subset: Subset) -> float:
        return math.log(subset.counts[1] / subset.counts[0])

    @abstractmethod
    def grow(self, round_: _BoostingRound) -> Search[np.ndarray]:
        """Grow one tree and return its nodes."""

    def _record(
        self,
        nodes: np.ndarray,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Set the row counts and Newton steps of the most recently added nodes."""
        new_nodes = nodes[len(nodes) - len(rows) :]
        is_valid = hessian >= _MIN_HESSIAN
        new_nodes["train_rows"] = rows
        new_nodes["value"] = self.learning_rate * np.divide(
            gradient, hessian, out=np.zeros(len(rows)), where=is_valid
        )


def fit_boosting(
    blocks: Blocks, fits: Sequence[tuple[Examples, Boosting]], seed: int
) -> list[BoostedModel]:
    """Fit one model per (training subset, booster) pair. All models share the data passes of each boosting round."""
    fit_specs = [(Subset.of(examples), booster) for examples, booster in fits]
    ensembles = blocks.converse(partial(_train_ensembles, fit_specs, seed))
    features = fits[0][0].features
    return [
        BoostedModel(
            features, to_node_table(nodes, features), booster.intercept(subset)
        )
        for (subset, booster), nodes in zip(fit_specs, ensembles)
    ]


def _train_ensembles(
    fits: Sequence[tuple[Subset, Boosting]], seed: int, blocks: Blocks
) -> list[np.ndarray]:
    thresholds = find_bin_thresholds(blocks, [subset for subset, _ in fits])
    intercepts = [booster.intercept(subset) for subset, booster in fits]
    needs_values = not all(booster.splits_bins for _, booster in fits)
    ensembles = [[] for _ in fits]

    def grow(
        no: int, tree_no: int
    ) -> Search[tuple[int, Callable[[Block], np.ndarray]]]:
        subset, booster = fits[no]
        derivatives = partial(_compute_derivatives, no, booster.class_weights(subset))
        tree = yield from booster.grow(
            _BoostingRound(tree_no, seed, subset, derivatives)
        )
        ensembles[no].append(
            _resolve_split_values(tree, thresholds[subset.groups])
            if booster.splits_bins
            else tree
        )
        return no, partial(_predict_tree, tree, subset.groups, booster.splits_bins)

    with blocks.derive(
        partial(_initialize_block, thresholds, intercepts, needs_values)
    ) as train_blocks:
        for tree_no in range(1, max(booster.trees for _, booster in fits) + 1):
            steps = train_blocks.run(
                grow(i, tree_no)
                for i, (_, booster) in enumerate(fits)
                if tree_no <= booster.trees
            )
            train_blocks.update(partial(_update_margins, steps))
    return list(map(np.concatenate, ensembles))


@dataclass(frozen=True)
class ExactBoosting(Boosting):
    """Unweighted gradient boosting (Friedman, 2001) that fits the residuals with exact greedy splits."""

    trees: int = 200
    learning_rate: float = 0.1
    max_depth: int = 3

    splits_bins: ClassVar[bool] = False

    def grow(self, round_: _BoostingRound) -> Search[np.ndarray]:
        nodes = init_tree(round_.tree_no)
        num_features = round_.subset.width
        offset = 0
        means = np.zeros(1)
        # Nodes are appended in breadth-first order, so splittable nodes come after those already searched.
        while count := min(
            np.count_nonzero(nodes["depth"][offset:] < self.max_depth),
            nodes_per_search(num_features),
        ):
            batch_means = means[offset : offset + count]
            entries = partial(
                _residual_entries,
                round_.subset.groups,
                round_.derivatives,
                nodes,
                offset,
                batch_means,
            )
            totals, splits = yield from find_best_splits(
                entries, count, num_features, _ResidualCriterion()
            )
            if not offset:
                self._record(nodes, *totals[:3])
            split_values = midpoint(splits["low"], splits["high"])
            nodes = split_leaves(
                nodes,
                offset + splits["node"],
                splits["slot"],
                split_values,
                splits["gain"],
            )
            row_counts, residuals, hessian = (
                np.hstack([splits["left"], splits["right"]])
                .reshape(-1, len(totals))
                .T[:3]
            )
            self._record(nodes, row_counts, residuals, hessian)
            means = np.append(means, residuals / row_counts)
            offset = offset + count
        return nodes


class _ResidualCriterion(SplitCriterion):
    """Split criterion over each row's residual, Hessian, and positive and negative deviation from the node mean.

    Centering the residuals does not affect gains, but immediately rules out nodes whose residuals are all equal.
    """

    amounts, least_gain = 4, MIN_GAIN

    def point(self, sums: np.ndarray) -> np.ndarray:
        return np.stack([sums[0], sums[3] - sums[4]])

    def corners(self, sums: np.ndarray) -> Sequence[np.ndarray]:
        """Return the feasible region's vertices. Deviations are at most 2, so a total of d needs d / 2 rows or more."""
        count, _, _, pos_dev, neg_dev = sums
        min_pos, min_neg = pos_dev / 2, neg_dev / 2
        return np.array(
            [
                [min_pos, pos_dev],
                [count - min_neg, pos_dev],
                [min_neg, -neg_dev],
                [count - min_pos, -neg_dev],
            ]
        )


@dataclass(frozen=True)
class LeafwiseBoosting(Boosting):
    """Leaf-wise (best-first) boosting, with failures upweighted to balance the classes.

    Growth stops at ``max_leaves``, and depth is unlimited unless ``max_depth`` is set. Each child needs at least
    ``min_leaf_rows`` rows and a Hessian sum of ``min_leaf_weight``. ``penalty`` is the L2 regularization on leaf
    values. Rows and features are subsampled once per tree, and a node's ``train_rows`` counts only sampled rows.
    """

    trees: int = 300
    learning_rate: float = 0.1
    max_leaves: int | None = 31
    max_depth: int | None = None
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    min_leaf_rows: int = 20
    min_leaf_weight: float = 1e-3
    penalty: float = 0.0

    splits_bins: ClassVar[bool] = True

    def __post_init__(self) -> None:
        super().__post_init__()
        require_positive(self, "max_leaves", "row_sampling", "feature_sampling")
        if self.max_leaves is None and self.max_depth is None:
            raise ValueError("Limit the leaves or the depth of boosted trees")

    def class_weights(self, subset: Subset) -> np.ndarray:
        return np.array([1.0, subset.counts[0] / subset.counts[1]])

    def grow(self, round_: _BoostingRound) -> Search[np.ndarray]:
        """Grow one tree, speculatively building child histograms for all leaves that may still be split.

        This gives the same tree as one pass per split, but is faster because it needs only about one pass per level.
        """
        num_features = round_.subset.width
        permutation = np.argsort(
            hash_integers(round_.seed, -round_.tree_no, np.arange(num_features))
        )
        features = np.sort(
            permutation[: max(1, round(self.feature_sampling * num_features))]
        )
        sample = partial(
            _subsample_rows,
            round_.subset.groups,
            round_.seed,
            round_.tree_no,
            self.row_sampling,
        )
        build_histograms = partial(
            _build_histograms,
            round_.subset.groups,
            round_.derivatives,
            sample,
            features,
        )
        hist_size, explored = 3 * len(features) * MAX_BINS, init_tree(round_.tree_no)

        [root_hist] = yield Aggregation(
            partial(build_histograms, explored, [0]), hist_size
        )
        totals = root_hist[:, 0].sum(axis=1)
        candidates = [self._offer(root_hist, features, 0, totals[0])]
        while True:
            order = self._best_first(explored, candidates, totals[0])
            expandable = order[: self.max_leaves - 2] if self.max_leaves else order
            pending = [
                i
                for i in expandable
                if explored["feature"][i] == LEAF and candidates[i].children_may_split
            ]
            if not (pending := pending[: max(1, PASS_VALUES // hist_size)]):
                return self._tree(round_.tree_no, totals, explored, candidates, order)
            parents, first_child = [candidates[i] for i in pending], len(explored)
            explored = split_leaves(
                explored, pending, *zip(*(parent.split for parent in parents))
            )
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            sides = [int(parent.sums[0].argmin()) for parent in parents]
            smaller = first_child + 2 * np.arange(len(parents)) + sides
            histograms = yield Aggregation(
                partial(build_histograms, explored, smaller), hist_size * len(smaller)
            )
            for parent, side, hist, depth in zip(
                parents, sides, histograms, explored["depth"][smaller]
            ):
                child_hists = (
                    (parent.histogram - hist, hist)
                    if side
                    else (hist, parent.histogram - hist)
                )
                candidates += [
                    self._offer(child_hist, features, depth, totals[0])
                    for child_hist in child_hists
                ]

    def _offer(
        self, histogram: np.ndarray, features: np.ndarray, depth: int, tree_rows: float
    ) -> _SplitCandidate | None:
        """Return a leaf's best split, if any, given its row counts, gradients and Hessians by feature and bin."""
        left, right = (
            histogram[..., :-1].cumsum(axis=2),
            histogram[..., :0:-1].cumsum(axis=2)[..., ::-1],
        )
        minima = np.minimum(left, right)
        slot, last_bin = np.nonzero(
            (minima[0] >= max(1, self.min_leaf_rows))
            & (minima[2] >= self.min_leaf_weight)
        )
        left, right = left[:, slot, last_bin], right[:, slot, last_bin]
        scores = [
            sums[1] ** 2 / (sums[2] + self.penalty + _MIN_HESSIAN)
            for sums in (left, right, left + right)
        ]
        gains = scores[0] + scores[1] - scores[2]
        if gains.max(initial=0) <= MIN_GAIN * tree_rows:
            return None
        best = np.argmax(gains >= gains.max() - TIE_TOLERANCE * tree_rows)
        sums = np.column_stack([left[:, best], right[:, best]])
        children_may_split = (
            depth + 1 != self.max_depth and sums[0].max() >= 2 * self.min_leaf_rows
        )
        return _SplitCandidate(
            features[slot[best]],
            last_bin[best] + 1,
            float(gains[best]),
            sums,
            histogram,
            children_may_split,
        )

    def _best_first(
        self,
        explored: np.ndarray,
        candidates: Sequence[_SplitCandidate | None],
        tree_rows: float,
    ) -> list[int]:
        """Return explored node indices in best-first split order, ignoring children that have no histogram yet."""
        leaves, order, left_children = (
            [0] if candidates[0] else [],
            [],
            explored["left"].tolist(),
        )
        while leaves and len(order) + 1 != self.max_leaves:
            gain_threshold = (
                max(candidates[i].gain for i in leaves) - TIE_TOLERANCE * tree_rows
            )
            order.append(
                next(i for i in leaves if candidates[i].gain >= gain_threshold)
            )
            leaves.remove(order[-1])
            if left := left_children[order[-1]]:
                leaves += [child for child in (left, left + 1) if candidates[child]]
        return order

    def _tree(
        self,
        tree_no: int,
        totals: np.ndarray,
        explored: np.ndarray,
        candidates: Sequence[_SplitCandidate],
        order: Sequence[int],
    ) -> np.ndarray:
        """Build the final tree. The k-th split in ``order`` creates nodes 2k and 2k + 1."""
        nodes, index_map = init_tree(tree_no), {0: 0}
        for i in order:
            if left := explored["left"][i]:
                index_map[left], index_map[left + 1] = len(nodes), len(nodes) + 1
            nodes = split_leaves(nodes, [index_map[i]], *candidates[i].split)
        row_counts, gradient, hessian = np.column_stack(
            [totals, *(candidates[i].sums for i in order)]
        )
        self._record(nodes, row_counts, gradient, hessian + self.penalty)
        return nodes


@dataclass(frozen=True)
class DepthwiseBoosting(LeafwiseBoosting):
    """A variant with shallow trees, subsampling, L2 regularization (Chen and Guestrin, 2016) and a zero intercept."""

    max_leaves: int | None = None
    max_depth: int | None = 3
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_rows: int = 1
    min_leaf_weight: float = 1.0
    penalty: float = 1.0

    def intercept(self, subset: Subset) -> float:
        return 0.0


class _SplitCandidate(NamedTuple):
    """A leaf's best split. ``sums`` has one column of statistics per child."""

    feature: int
    first_right_bin: int
    gain: float
    sums: np.ndarray
    histogram: np.ndarray
    children_may_split: bool

    @property
    def split(self) -> tuple[int, int, float]:
        return self.feature, self.first_right_bin, self.gain


def _resolve_split_values(
    nodes: np.ndarray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    resolved = nodes.copy()
    is_internal = nodes["feature"] != LEAF
    splits = zip(nodes["feature"][is_internal], nodes["split_value"][is_internal])
    resolved["split_value"][is_internal] = [
        thresholds[feature][int(right_bin) - 1] for feature, right_bin in splits
    ]
    return resolved


def _initialize_block(
    thresholds: Mapping[Groups, Sequence[np.ndarray]],
    intercepts: Sequence[float],
    needs_values: bool,
    block: Block,
) -> Block:
    """Bin the features and initialize the margins. Each subset is binned separately to prevent data leakage."""
    block.codes = {
        groups: assign_bins(bin_edges, block.columns)
        for groups, bin_edges in thresholds.items()
    }
    block.margins = [np.full(len(block.ids), intercept) for intercept in intercepts]
    block.columns = block.columns if needs_values else None
    return block


def _update_margins(
    steps: Sequence[tuple[int, Callable[[Block], np.ndarray]]], block: Block
) -> Block:
    for model_no, predict in steps:
        block.margins[model_no] = block.margins[model_no] + predict(block)
    return block


def _predict_tree(
    nodes: np.ndarray, groups: Groups, splits_bins: bool, block: Block
) -> np.ndarray:
    columns = block.codes[groups] if splits_bins else block.columns
    return nodes["value"][find_leaves(nodes, columns, group_row_indices(block, None))]


def _compute_derivatives(
    no: int, class_weights: np.ndarray, block: Block, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        probabilities = 1 / (1 + np.exp(-block.margins[no][rows]))
    labels = block.labels[rows]
    weights = class_weights.take(labels)
    return weights * (labels - probabilities), weights * probabilities * (
        1 - probabilities
    )


def _residual_entries(
    groups: Groups,
    derivatives: Callable,
    nodes: np.ndarray,
    first: int,
    means: np.ndarray,
    block: Block,
) -> Iterator[tuple]:
    rows = group_row_indices(block, groups)
    node_idx = find_leaves(nodes, block.columns, rows) - first
    in_batch = (node_idx >= 0) & (node_idx < len(means))
    rows = rows[in_batch]
    node_idx = node_idx[in_batch]
    residuals, hessians = derivatives(block, rows)
    deviations = residuals - means[node_idx]
    stats = residuals, hessians, np.maximum(deviations, 0), np.maximum(-deviations, 0)
    for values, bins in zip(block.columns, block.codes[groups]):
        yield node_idx, values.take(rows), bins.take(rows), stats


def _subsample_rows(
    groups: Groups, seed: int, tree_no: int, share: float, block: Block
) -> np.ndarray:
    rows = group_row_indices(block, groups)
    return rows if share >= 1 else rows[uniform(seed, tree_no, block.ids[rows]) < share]


def _build_histograms(
    groups: Groups,
    derivatives: Callable,
    sample: Callable[[Block], np.ndarray],
    features: np.ndarray,
    nodes: np.ndarray,
    leaves: Sequence[int],
    block: Block,
) -> np.ndarray:
    """Aggregate each leaf's row counts, gradients and Hessians by feature and bin."""
    rows, bins = sample(block), block.codes[groups]
    leaf_indices = _find_leaf_indices(nodes, leaves, bins)[rows]
    rows = rows[leaf_indices >= 0]
    leaf_offsets = leaf_indices[leaf_indices >= 0] * MAX_BINS
    stats = (None, *derivatives(block, rows))
    histograms = np.empty((len(leaves), 3, len(features), MAX_BINS))
    for slot, feature in enumerate(features):
        flat_bins = leaf_offsets + bins[feature].take(rows)
        for i, weights in enumerate(stats):
            histograms[:, i, slot] = np.bincount(
                flat_bins, weights, len(leaves) * MAX_BINS
            ).reshape(-1, MAX_BINS)
    return histograms


def _find_leaf_indices(
    nodes: np.ndarray, leaves: Sequence[int], bins: np.ndarray
) -> np.ndarray:
    """Return each row's index into ``leaves``, or -1. For small trees, column masks are faster than row traversal."""
    leaf_to_index = {leaf: i for i, leaf in enumerate(leaves)}
    leaf_indices = np.full(bins.shape[1], -1)
    stack = [(0, np.ones(len(leaf_indices), bool))]
    while stack:
        node_idx, in_node = stack.pop()
        if node_idx in leaf_to_index:
            leaf_indices[np.flatnonzero(in_node)] = leaf_to_index[node_idx]
        elif nodes["feature"][node_idx] != LEAF:
            goes_right = in_node & (
                bins[nodes["feature"][node_idx]] >= int(nodes["split_value"][node_idx])
            )
            stack += [
                (nodes["left"][node_idx], in_node ^ goes_right),
                (nodes["left"][node_idx] + 1, goes_right),
            ]
    return leaf_indices
