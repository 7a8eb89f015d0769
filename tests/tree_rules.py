"""Helpers that replay fitted trees on their training data and validate each node against all candidate splits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest


def compute_split_sums(values, *row_stats):
    """Return the midpoints between consecutive distinct values and the left and right ``row_stats`` sums at each."""
    unique_values, bin_indices = np.unique(values, return_inverse=True)
    sums = np.array(
        [np.bincount(bin_indices, stat, len(unique_values)) for stat in row_stats]
    )
    return (
        (unique_values[:-1] + unique_values[1:]) / 2,
        sums.cumsum(axis=1)[:, :-1],
        sums[:, :0:-1].cumsum(axis=1)[:, ::-1],
    )


def is_internal_node(node):
    return isinstance(node.feature, str)


def replay_boosting(
    nodes: pd.DataFrame, pdf: pd.DataFrame, class_weights, check_tree
) -> None:
    """Call ``check_tree`` for each tree with its nodes and row indices by node number, negative gradients and Hessians."""
    labels = pdf["label"].to_numpy()
    margins = np.full(len(pdf), nodes["intercept"].iloc[0])
    for _, tree in nodes.sort_values("node_no").groupby("tree_no"):
        probabilities = 1 / (1 + np.exp(-margins))
        nodes_by_no = {node.node_no: node for node in tree.itertuples()}
        indices_by_node = {1: np.arange(len(pdf))}
        for node_no, node in nodes_by_no.items():
            if node_no > 1:
                parent = nodes_by_no[getattr(node, "parent_no", node_no // 2)]
                is_below = (
                    pdf[parent.feature].to_numpy()[indices_by_node[parent.node_no]]
                    < parent.split_value
                )
                indices_by_node[node_no] = indices_by_node[parent.node_no][
                    is_below == (node_no % 2 == 0)
                ]
            assert node.train_rows == len(indices_by_node[node_no]) and np.isnan(
                node.leaf_value
            ) == is_internal_node(node)
            margins[indices_by_node[node_no]] += (
                0 if is_internal_node(node) else node.leaf_value
            )
        sample_weights = np.take(class_weights, labels)
        check_tree(
            nodes_by_no,
            indices_by_node,
            sample_weights * (labels - probabilities),
            sample_weights * probabilities * (1 - probabilities),
        )


def assert_exact_boosting(nodes, pdf, features, learning_rate=0.1, max_depth=3):
    columns = {feature: pdf[feature].to_numpy() for feature in features}

    def check_tree(nodes_by_no, indices_by_node, residuals, hessians):
        for node_no, node in nodes_by_no.items():
            indices, splits_by_feature = indices_by_node[node_no], {}
            for feature in (
                features
                if getattr(node, "depth", node_no.bit_length() - 1) < max_depth
                else ()
            ):
                thresholds, left, right = compute_split_sums(
                    columns[feature][indices], None, residuals[indices]
                )
                scores = [
                    sums[1] ** 2 / sums[0] for sums in (left, right, left + right)
                ]
                splits_by_feature[feature] = (
                    thresholds,
                    scores[0] + scores[1] - scores[2],
                )
            best_gain = max(
                (gains.max(initial=0) for _, gains in splits_by_feature.values()),
                default=0,
            )
            assert is_internal_node(node) == (best_gain > 1e-9 * len(indices))
            if is_internal_node(node):
                thresholds, gains = splits_by_feature[node.feature]
                assert gains[
                    thresholds == node.split_value
                ].item() >= best_gain - 1e-11 * len(indices)
            else:
                newton_step = (
                    residuals[indices].sum() / hessians[indices].sum()
                    if hessians[indices].sum() >= 1e-150
                    else 0
                )
                assert node.leaf_value == pytest.approx(
                    learning_rate * newton_step, rel=1e-10, abs=1e-10
                )

    np.testing.assert_allclose(
        nodes["intercept"], math.log(pdf["label"].sum() / (1 - pdf["label"]).sum())
    )
    replay_boosting(nodes, pdf, [1, 1], check_tree)


def assert_best_first_growth(
    nodes, pdf, thresholds_by_feature, max_leaves=31, learning_rate=0.1
):
    """Assert that the highest-gain leaf is always split next, given the candidates in ``thresholds_by_feature``."""
    candidates = [
        (feature, threshold)
        for feature, thresholds in thresholds_by_feature.items()
        for threshold in thresholds
    ]
    left_mask = np.array(
        [pdf[feature].to_numpy() < threshold for feature, threshold in candidates],
        float,
    ).T

    def check_tree(nodes_by_no, indices_by_node, gradients, hessians):
        row_stats = np.array([np.ones(len(pdf)), gradients, hessians])

        def compute_gains(node_no):
            indices = indices_by_node[node_no]
            left = row_stats[:, indices] @ left_mask[indices]
            right = row_stats[:, indices] @ (1 - left_mask[indices])
            is_valid = (np.minimum(left, right)[0] >= 20) & (
                np.minimum(left, right)[2] >= 1e-3
            )
            scores = [
                sums[1] ** 2 / np.where(is_valid, sums[2], 1)
                for sums in (left, right, left + right)
            ]
            return np.where(is_valid, scores[0] + scores[1] - scores[2], 0)

        gains_by_leaf = {1: compute_gains(1)}
        for left_no in range(2, len(nodes_by_no), 2):
            parent = nodes_by_no[nodes_by_no[left_no].parent_no]
            best_gain = max(gains.max() for gains in gains_by_leaf.values())
            gain = gains_by_leaf.pop(parent.node_no)[
                candidates.index((parent.feature, parent.split_value))
            ]
            assert gain >= best_gain - 1e-11 * len(pdf) and gain > 0.99e-9 * len(pdf)
            gains_by_leaf |= {
                node_no: compute_gains(node_no) for node_no in (left_no, left_no + 1)
            }
        assert len(gains_by_leaf) <= max_leaves
        assert len(gains_by_leaf) == max_leaves or max(
            gains.max() for gains in gains_by_leaf.values()
        ) <= 1.01e-9 * len(pdf)
        for node_no in gains_by_leaf:
            _, gradient_sum, hessian_sum = row_stats[:, indices_by_node[node_no]].sum(
                axis=1
            )
            assert nodes_by_no[node_no].leaf_value == pytest.approx(
                learning_rate * gradient_sum / hessian_sum, rel=1e-9, abs=1e-9
            )

    replay_boosting(
        nodes, pdf, [1, (1 - pdf["label"]).sum() / pdf["label"].sum()], check_tree
    )


def assert_valid_forest_splits(
    nodes, pdf, features, get_bootstrap_counts, min_samples_split
):
    """Assert that exactly the eligible nodes are split, and each split is optimal for some sqrt-sized feature subset."""
    labels = pdf["label"].to_numpy()
    feature_matrix = pdf[features].to_numpy()
    class_weights = len(pdf) / (2 * np.bincount(labels))

    def compute_impurities(values, bootstrap_counts, indices):
        weights_by_class = (
            class_weights[label]
            * bootstrap_counts[indices]
            * (labels[indices] == label)
            for label in (0, 1)
        )
        thresholds, *child_sums = compute_split_sums(values[indices], *weights_by_class)
        return thresholds, sum(
            2 * sums[0] * sums[1] / sums.sum(axis=0) for sums in child_sums
        )

    for tree_no, tree in nodes.sort_values("depth").groupby("tree_no"):
        bootstrap_counts, indices_by_node, nodes_by_no = (
            get_bootstrap_counts(tree_no),
            {},
            {node.node_no: node for node in tree.itertuples()},
        )
        assert len(nodes_by_no) == len(tree) == 2 * tree["feature"].count() + 1
        for node_no, node in nodes_by_no.items():
            indices_by_node[node_no] = np.arange(len(pdf))
            if node.depth:
                parent = nodes_by_no[node.parent_no]
                is_below = (
                    feature_matrix[
                        indices_by_node[parent.node_no], features.index(parent.feature)
                    ]
                    < parent.split_value
                )
                indices_by_node[node_no] = indices_by_node[parent.node_no][
                    is_below == node.is_left
                ]
                assert node.depth == parent.depth + 1
            in_bag_indices = indices_by_node[node_no][
                bootstrap_counts[indices_by_node[node_no]] > 0
            ]
            class_counts = np.bincount(
                labels[in_bag_indices], bootstrap_counts[in_bag_indices], 2
            )
            assert node.train_rows == len(indices_by_node[node_no])
            assert (node.drawn_rows, node.draws_0, node.draws_1) == (
                len(in_bag_indices),
                *class_counts,
            )
            assert node.failure_share == pytest.approx(
                class_weights[1] * class_counts[1] / (class_weights @ class_counts)
            )
            is_splittable = (
                class_counts.all()
                and np.ptp(feature_matrix[in_bag_indices], axis=0).any()
            )
            assert is_internal_node(node) == (
                len(in_bag_indices) >= min_samples_split and is_splittable
            )
            if is_internal_node(node):
                splits_by_feature = {
                    feature: compute_impurities(
                        values, bootstrap_counts, in_bag_indices
                    )
                    for feature, values in zip(features, feature_matrix.T)
                }
                thresholds, impurities = splits_by_feature.pop(node.feature)
                split_impurity = impurities[thresholds == node.split_value].item()
                num_dominated_features = sum(
                    split_impurity <= other_impurities.min(initial=np.inf) + 1e-9
                    for _, other_impurities in splits_by_feature.values()
                )
                assert (
                    split_impurity <= impurities.min() + 1e-9
                    and num_dominated_features >= math.isqrt(len(features)) - 1
                )
