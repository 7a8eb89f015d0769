"""Split rules for random forests, and local training of small subtrees within a task.

Every random choice is a hash of the seed, the tree, and the row ID or node path. A node therefore gets the same split
whether it is computed across partitions or within one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from millwright.models.blocks import hash_integers, uniform
from millwright.models.trees.nodes import LEAF, NODE_FIELDS, midpoint, split_leaves
from millwright.models.trees.splits import (
    TIE_TOLERANCE,
    SplitCriterion,
    compute_split_gain,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

BOOTSTRAP_COUNT_FIELDS = ("drawn_rows", "draws_0", "draws_1")

# ``tried`` counts the features found to be constant. ``stem`` identifies the subtree's root, and ``lot`` its shard.
FOREST_NODE_FIELDS = [
    *NODE_FIELDS,
    *((name, "i8") for name in (*BOOTSTRAP_COUNT_FIELDS, "tried", "stem", "lot")),
    ("path", "u8"),
    ("part", "i4"),
]

# CDF of a row's bootstrap count, which follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass(frozen=True)
class Growth(SplitCriterion):
    """Split rules for one forest. Row statistics are per-class bootstrap counts. Gain is half the Gini impurity decrease."""

    seed: int
    width: int
    class_weights: tuple[float, float]
    max_depth: int | None
    min_samples_split: int

    amounts, least_gain = 2, -1.0

    def point(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        failures = self.class_weights[1] * sums[-1]
        return np.stack([self.class_weights[0] * sums[-2] + failures, failures])

    def corners(self, sums: np.ndarray) -> Sequence[np.ndarray]:
        return self.point([sums[-2], 0 * sums[-1]]), self.point(
            [0 * sums[-2], sums[-1]]
        )

    def draws(self, tree_no: int, row_ids: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        return _POISSON_CDF.searchsorted(
            uniform(self.seed, tree_no, row_ids), "right"
        ).astype(np.int8)

    def must_split(self, nodes: np.ndarray) -> np.ndarray:
        """Flag impure leaves under the depth limit that have enough distinct in-bag rows and an untried feature."""
        within_limits = (nodes["drawn_rows"] >= self.min_samples_split) & (
            nodes["depth"] < (self.max_depth or math.inf)
        )
        is_impure = (nodes["draws_0"] > 0) & (nodes["draws_1"] > 0)
        return (
            (nodes["feature"] == LEAF)
            & within_limits
            & is_impure
            & (nodes["tried"] < self.width)
        )

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return the next candidate features for nodes with equal ``tried``: sqrt(width) first, then one at a time."""
        feature_order = np.argsort(
            hash_integers(nodes["path"][:, None], np.arange(self.width)), axis=1
        )
        num_tried = nodes["tried"][0]
        return feature_order[
            :, num_tried : num_tried + (1 if num_tried else math.isqrt(self.width))
        ]

    def split(
        self, nodes: np.ndarray, leaves: np.ndarray, *splits: np.ndarray
    ) -> np.ndarray:
        expanded = split_leaves(nodes, leaves, *splits)
        children = expanded[len(nodes) :]
        children["path"], children["tried"] = (
            hash_integers(children["path"], -2 - children["is_left"]),
            0,
        )
        return expanded

    def record(self, nodes: np.ndarray, sums: Sequence[np.ndarray]) -> None:
        """Set the bootstrap counts of the most recently added nodes, and their value to the weighted failure rate."""
        new_nodes, (weight, failures) = nodes[len(nodes) - len(sums[0]) :], self.point(
            sums
        )
        for name, counts in zip(BOOTSTRAP_COUNT_FIELDS, sums):
            new_nodes[name] = counts
        new_nodes["value"] = np.divide(
            failures, weight, out=np.full(len(new_nodes), 0.5), where=weight > 0
        )


def dense_rank_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's sorted distinct values, zero-padded at the end, and every value's zero-based dense rank."""
    sorted_values = np.zeros(columns.shape)
    ranks = np.empty(columns.shape, np.int32)
    for i, values in enumerate(columns):
        distinct, ranks[i] = np.unique(values, return_inverse=True)
        sorted_values[i, : len(distinct)] = distinct
    return sorted_values, ranks


def grow_subtrees(
    strategy: Growth,
    roots: np.ndarray,
    columns: np.ndarray,
    sorted_values: np.ndarray,
    ranks: np.ndarray,
    labels: np.ndarray,
    assignments: np.ndarray,
) -> np.ndarray:
    """Grow subtrees and return all their nodes. ``assignments`` has a (row, root, bootstrap count) column per subtree row.

    ``sorted_values`` and ``ranks`` come from :func:`dense_rank_columns`. All subtrees are grown level by level, with one
    sort per candidate feature.
    """
    (row, node, draws), nodes, level_start = (
        assignments.astype(np.int64),
        roots.copy(),
        0,
    )
    while level_size := len(nodes) - level_start:
        level = nodes[level_start:]
        label = labels[row]
        in_bag = draws > 0
        level["train_rows"] = np.bincount(node, minlength=level_size)
        stats = in_bag, draws * (1 - label), draws * label
        strategy.record(nodes, [np.bincount(node, stat, level_size) for stat in stats])
        feature = np.full(level_size, LEAF)
        split_value = np.zeros(level_size)
        best_gains = np.full(level_size, -np.inf)
        tolerance = TIE_TOLERANCE * level["drawn_rows"]
        while (is_active := strategy.must_split(level) & (feature == LEAF)).any():
            active_nodes = np.flatnonzero(is_active)
            selected = np.flatnonzero(in_bag & is_active[node])
            node_positions = (np.cumsum(is_active) - 1)[node[selected]]
            selected_rows = row[selected]
            base_keys = node_positions << 38 | draws[selected] << 1 | label[selected]
            for candidate in strategy.candidates(level.take(active_nodes)).T:
                keys = np.sort(
                    base_keys
                    | ranks[candidate[node_positions], selected_rows].astype(np.int64)
                    << 6
                )
                splittable, low_rank, high_rank, gains = _find_best_splits(
                    strategy, keys, tolerance[active_nodes]
                )
                is_better = gains > (best_gains + tolerance)[active_nodes[splittable]]
                improved_nodes = active_nodes[splittable[is_better]]
                best_features = candidate[splittable[is_better]]
                feature[improved_nodes], best_gains[improved_nodes] = (
                    best_features,
                    gains[is_better],
                )
                split_value[improved_nodes] = midpoint(
                    sorted_values[best_features, low_rank[is_better]],
                    sorted_values[best_features, high_rank[is_better]],
                )
                level["tried"][active_nodes] += 1
        is_split = feature != LEAF
        parents = np.flatnonzero(is_split)
        remaining = np.flatnonzero(is_split[node])
        nodes = strategy.split(
            nodes,
            level_start + parents,
            feature[parents],
            split_value[parents],
            best_gains[parents],
        )
        row, node, draws, level_start = (
            row[remaining],
            node[remaining],
            draws[remaining],
            level_start + level_size,
        )
        node = 2 * (np.cumsum(is_split) - 1)[node] + (
            columns[feature[node], row] >= split_value[node]
        )
    return nodes


def _find_best_splits(
    strategy: Growth, keys: np.ndarray, tolerance: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the splittable nodes, the ranks on either side of each node's best split, and its gain.

    ``keys`` must be sorted. Each packs the node index, a 32-bit value rank, a 5-bit bootstrap count and the label bit.
    """
    node = keys >> 38
    rank = keys >> 6 & 0xFFFFFFFF
    failures = (keys >> 1 & 31) * (keys & 1)
    prefix_sums = [
        np.append(0, np.cumsum(counts))
        for counts in ((keys >> 1 & 31) - failures, failures)
    ]
    node_offsets = node.searchsorted(np.arange(len(tolerance) + 1))
    split_indices = 1 + np.flatnonzero(
        (node[1:] == node[:-1]) & (rank[1:] != rank[:-1])
    )
    split_nodes = node[split_indices]
    split_sums = [prefix[split_indices] for prefix in prefix_sums]
    left = strategy.point(
        [
            at_split - prefix[node_offsets][split_nodes]
            for at_split, prefix in zip(split_sums, prefix_sums)
        ]
    )
    right = strategy.point(
        [
            prefix[node_offsets[1:]][split_nodes] - at_split
            for at_split, prefix in zip(split_sums, prefix_sums)
        ]
    )
    gains = compute_split_gain(left, right)
    best_gains = np.zeros(len(tolerance))
    np.maximum.at(best_gains, split_nodes, gains)
    tied = np.flatnonzero(gains > (best_gains - tolerance)[split_nodes])
    splittable, first_indices = np.unique(split_nodes[tied], return_index=True)
    best = tied[first_indices]
    return (
        splittable,
        rank[split_indices[best] - 1],
        rank[split_indices[best]],
        gains[best],
    )
