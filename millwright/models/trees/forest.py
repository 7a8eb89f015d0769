"""Random forests of arbitrary depth with exact splits over all distinct feature values (Breiman, 2001).

The top tree (``crown``), whose nodes have too many rows for one task, is built with distributed exact split searches.
The rows of the smaller nodes below it are then shuffled to tasks, each of which fully grows a bounded part of the
forest (as in PLANET; Panda et al., VLDB 2009). Each task processes a shard (``lot``) of overlapping nodes from many
trees, so a row is shuffled only once per shard. Shards are processed in waves, and only one wave's shuffle data is on
disk at a time. The size of deep trees scales with the data, so the model is stored as a table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.models.blocks import (
    Block,
    Blocks,
    Aggregation,
    Search,
    Subset,
    hash_integers,
    map_blocks,
    group_row_indices,
)
from millwright.models.examples import Examples
from millwright.models.trees.cells import assign_bins, find_bin_thresholds
from millwright.models.trees.ensembles import (
    TOP_TREE_PART,
    FOREST_TABLE_SCHEMA,
    MAX_BROADCAST_NODES,
    WAVE_VALUES,
    ForestModel,
)
from millwright.models.trees.lots import (
    assign_shards,
    collect_row_sample,
    find_node_rows,
)
from millwright.models.trees.nodes import (
    LEAF,
    to_node_table,
    find_leaves,
    midpoint,
    require_positive,
    init_tree,
)
from millwright.models.trees.parcels import (
    PayloadEncoder,
    group_indices_by_part,
    decode_payload,
)
from millwright.models.trees.splits import find_best_splits, nodes_per_search
from millwright.models.trees.subtrees import (
    BOOTSTRAP_COUNT_FIELDS,
    FOREST_NODE_FIELDS,
    Growth,
    grow_subtrees,
    dense_rank_columns,
)
from millwright.operators.frames import union_by_name
from millwright.session import (
    run_concurrently,
    get_parallelism,
    register_module_by_value,
)
from millwright.workspace import materialize, transient_shuffles

register_module_by_value(__name__)

# Default limit on the feature values (in-bag rows times features) of a subtree grown within a single task.
SUBTREE_VALUES = 2**22

# Minimum number of rows, counted once per subtree, that justifies the overhead of a task.
_MIN_PART_ROWS = 2**15

# Shard limits as multiples of ``subtree_rows``: distinct rows, and total rows counted once per subtree.
_LOT_ROWS, _LOT_VISITS = 3, 32

# Assume at least this many cores, since the cluster's executors may still be starting.
_MIN_CORES = 8


@dataclass(frozen=True)
class Forest:
    """Settings for class-balanced, bootstrapped trees. A split requires ``min_samples_split`` distinct in-bag rows."""

    trees: int = 200
    max_depth: int | None = 10
    min_samples_split: int = 2

    def __post_init__(self) -> None:
        require_positive(self, "trees", "max_depth", "min_samples_split")


def fit_forests(
    blocks: Blocks,
    fits: Sequence[tuple[Examples, Forest]],
    seed: int,
    subtree_rows: int | None = None,
) -> list[ForestModel]:
    """Fit one forest per pair of row subset and settings. The top trees share their passes over the data.

    A non-root node with at most ``subtree_rows`` in-bag rows is grown within one task. This does not affect the trees.
    """
    subsets = [examples for examples, _ in fits]
    spark = fits[0][0].rows.sparkSession
    num_features = len(subsets[0].features)
    thresholds = find_bin_thresholds(blocks, list(map(Subset.of, subsets)))
    samples = blocks.run(
        collect_row_sample(Subset.of(examples)) for examples in subsets
    )
    subtree_rows = subtree_rows or max(1, SUBTREE_VALUES // max(8, num_features))
    strategies = [
        Growth(
            seed,
            num_features,
            itemgetter(0, 1)(examples.balanced_weights()),
            forest.max_depth,
            forest.min_samples_split,
        )
        for examples, forest in fits
    ]
    # Top trees are sent to the tasks and scale with the row count, so large forests are grown a few trees at a time.
    top_tree_nodes = sum(
        16 * math.ceil(examples.size / subtree_rows) for examples in subsets
    )
    wave_size = max(1, MAX_BROADCAST_NODES // top_tree_nodes)
    forest_dfs = [[] for _ in fits]
    tree_ranges = [range(1, forest.trees + 1) for _, forest in fits]
    with blocks.derive(partial(_with_bin_codes, thresholds)) as binned_blocks:
        for start in range(0, max(map(len, tree_ranges)), wave_size):
            wave = [
                (i, tree_no)
                for i, tree_nos in enumerate(tree_ranges)
                for tree_no in tree_nos[start : start + wave_size]
            ]
            top_trees = binned_blocks.run(
                _grow_top_tree(strategies[i], subsets[i].groups, tree_no, subtree_rows)
                for i, tree_no in wave
            )
            trees_by_forest = {}
            for (i, _), tree in zip(wave, top_trees):
                trees_by_forest.setdefault(i, []).append(tree)
            jobs = [
                partial(
                    _complete_trees,
                    strategies[i],
                    subsets[i],
                    trees,
                    samples[i],
                    subtree_rows,
                )
                for i, trees in trees_by_forest.items()
            ]
            # Complete the forests concurrently only if their combined shuffle fits in one wave.
            fits_in_wave = (
                sum(subsets[i].size for i, _ in wave) * max(8, num_features)
                <= WAVE_VALUES
            )
            completed_dfs = (
                run_concurrently(spark, jobs)
                if fits_in_wave
                else [job() for job in jobs]
            )
            for i, df in zip(trees_by_forest, completed_dfs):
                forest_dfs[i].append(df)
    return [
        ForestModel(examples.features, union_by_name(dfs))
        for examples, dfs in zip(subsets, forest_dfs)
    ]


def _grow_top_tree(
    growth: Growth, groups: Sequence[int] | None, tree_no: int, subtree_rows: int
) -> Search[np.ndarray]:
    """Grow a top tree by splitting the root and every node that is too large for a single task."""
    nodes = init_tree(tree_no, FOREST_NODE_FIELDS)
    nodes["path"], nodes["part"] = hash_integers(growth.seed, tree_no), TOP_TREE_PART
    pending = np.array([0])
    while len(pending):
        searched = pending[nodes["tried"][pending] == nodes["tried"][pending[0]]]
        searched = searched[: nodes_per_search(math.isqrt(growth.width))]
        candidates = growth.candidates(nodes.take(searched))
        entries = partial(
            _bootstrap_entries, growth, groups, nodes, searched, candidates
        )
        totals, splits = yield from find_best_splits(entries, *candidates.shape, growth)
        if len(nodes) == 1:
            growth.record(nodes, totals)
            splits = splits[: np.count_nonzero(growth.must_split(nodes))]
        nodes["tried"][searched] += candidates.shape[1]
        feature = candidates[splits["node"], splits["slot"]]
        split_value = midpoint(splits["low"], splits["high"])
        nodes = growth.split(
            nodes, searched[splits["node"]], feature, split_value, splits["gain"]
        )
        growth.record(
            nodes,
            np.hstack([splits["left"], splits["right"]]).reshape(-1, len(totals)).T,
        )
        is_large = (nodes["drawn_rows"] > subtree_rows) | (nodes["depth"] == 0)
        pending = np.flatnonzero(growth.must_split(nodes) & is_large)

    row_counts = yield Aggregation(
        partial(_count_rows_per_leaf, groups, nodes), len(nodes)
    )
    for idx in np.flatnonzero(nodes["feature"] != LEAF)[::-1]:
        row_counts[idx] = (
            row_counts[nodes["left"][idx]] + row_counts[nodes["left"][idx] + 1]
        )
    nodes["train_rows"] = row_counts
    return nodes


def _complete_trees(
    growth: Growth,
    examples: Examples,
    crowns: Sequence[np.ndarray],
    probes: np.ndarray,
    subtree_rows: int,
) -> DataFrame:
    """Grow subtrees from the splittable leaves and materialize all nodes. Subtrees are grown by shard and scored by part."""
    spark = examples.rows.sparkSession
    features = examples.features
    tree_sizes = [len(tree) for tree in crowns]
    nodes = np.concatenate(crowns)
    is_subtree_root = growth.must_split(nodes)
    finalized_df = spark.createDataFrame(
        _to_forest_table(nodes[~is_subtree_root], features, True), FOREST_TABLE_SCHEMA
    ).coalesce(1)
    if not is_subtree_root.any():
        return materialize(finalized_df)
    row_counts, crowns = nodes["train_rows"][is_subtree_root], np.split(
        nodes, np.cumsum(tree_sizes)[:-1]
    )
    part_rows = min(
        subtree_rows,
        max(_MIN_PART_ROWS, math.ceil(row_counts.sum() / get_parallelism(spark))),
    )
    nodes["part"][is_subtree_root] = np.unique(
        (np.cumsum(row_counts) - row_counts) // part_rows, return_inverse=True
    )[1]

    # Each extra shard shuffles another copy of its rows, and two shards per core are enough to balance the load.
    num_cores = max(_MIN_CORES, spark.sparkContext.defaultParallelism)
    target_load = min(
        _LOT_VISITS * subtree_rows,
        max(part_rows, math.ceil(row_counts.sum() / (2 * num_cores))),
    )
    subtree_roots = (
        (tree, idx)
        for tree in crowns
        for idx in np.flatnonzero(growth.must_split(tree))
    )
    sample_indices = [
        find_node_rows(tree, idx, probes).tolist() for tree, idx in subtree_roots
    ]
    shard_ids = assign_shards(
        row_counts,
        sample_indices,
        examples.size / probes.shape[1],
        target_load,
        _LOT_ROWS * subtree_rows,
    )
    nodes["lot"][is_subtree_root], nodes["lot"][~is_subtree_root] = (
        shard_ids,
        TOP_TREE_PART,
    )

    num_shards = int(shard_ids.max()) + 1
    wave_dfs = []
    wave_size = max(
        num_cores,
        num_shards * WAVE_VALUES // (int(row_counts.sum()) * max(8, growth.width)),
    )
    for start in range(0, num_shards, wave_size):
        shards = range(num_shards)[start : start + wave_size]
        wave_trees = [tree for tree in crowns if np.isin(tree["lot"], shards).any()]
        payloads_df = map_blocks(
            examples,
            partial(_build_shard_payloads, growth, wave_trees, shards),
            "lot int, parcel binary",
        )
        grow_shard = partial(
            _grow_shard_subtrees, growth, features, wave_trees, part_rows
        )
        subtrees_df = payloads_df.repartitionById(len(shards), "lot").mapInArrow(
            grow_shard, FOREST_TABLE_SCHEMA
        )
        with transient_shuffles(spark):
            wave_dfs.append(
                materialize(
                    subtrees_df if wave_dfs else finalized_df.union(subtrees_df)
                )
            )
    return union_by_name(wave_dfs)


def _to_forest_table(
    nodes: np.ndarray, features: Sequence[str], in_top_tree: np.ndarray | bool
) -> pa.Table:
    table = to_node_table(nodes, features, [*BOOTSTRAP_COUNT_FIELDS, "part"])
    return table.append_column("in_crown", pa.array(np.full(len(nodes), in_top_tree)))


def _with_bin_codes(
    thresholds: Mapping[tuple[int, ...] | None, Sequence[np.ndarray]], block: Block
) -> Block:
    block.codes = {
        groups: assign_bins(bin_edges, block.columns)
        for groups, bin_edges in thresholds.items()
    }
    return block


def _bootstrap_entries(
    growth: Growth,
    groups: Sequence[int] | None,
    nodes: np.ndarray,
    searched: np.ndarray,
    candidates: np.ndarray,
    block: Block,
) -> Iterator[tuple]:
    rows = group_row_indices(block, groups)
    search_positions = np.full(len(nodes), -1)
    search_positions[searched] = np.arange(len(searched))
    draws = growth.draws(nodes["tree_no"][0], block.ids)
    rows = rows[draws[rows] > 0]
    node = search_positions[find_leaves(nodes, block.columns, rows)]
    rows, node = rows[node >= 0], node[node >= 0]
    failures = (draws[rows] * block.labels[rows]).astype(float)
    class_counts = draws[rows] - failures, failures
    for candidate in candidates.T:
        flat_indices = candidate[node] * len(block.ids) + rows
        yield node, block.columns.take(flat_indices), block.codes[groups].take(
            flat_indices
        ), class_counts


def _count_rows_per_leaf(
    groups: Sequence[int] | None, nodes: np.ndarray, block: Block
) -> np.ndarray:
    return np.bincount(
        find_leaves(nodes, block.columns, group_row_indices(block, groups)),
        minlength=len(nodes),
    )


def _get_subtree_roots(
    crowns: Sequence[np.ndarray], lot: int
) -> list[tuple[np.ndarray, int]]:
    return [
        (tree, idx) for tree in crowns for idx in np.flatnonzero(tree["lot"] == lot)
    ]


def _build_shard_payloads(
    growth: Growth, crowns: Sequence[np.ndarray], lots: range, block: Block
) -> Iterator[pa.RecordBatch]:
    """Yield this block's payload for each shard: the distinct rows it needs and their bootstrap counts per subtree."""
    encoder = PayloadEncoder(block.columns)
    for shard_id in lots:
        in_shard = np.zeros(len(block.ids), bool)
        draws = []
        for tree, idx in _get_subtree_roots(crowns, shard_id):
            node_rows = find_node_rows(tree, idx, block.columns)
            in_shard[node_rows] = True
            draws.append(growth.draws(tree["tree_no"][0], block.ids[node_rows]))
        if len(rows := np.flatnonzero(in_shard)):
            payload = encoder.parcel(
                rows,
                block.labels[rows],
                np.cumsum(list(map(len, draws))),
                np.hstack(draws),
            )
            yield pa.record_batch(
                {"lot": pa.array([shard_id], pa.int32()), "parcel": [payload]}
            )


def _decode_shard_payloads(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Decode a shard's payloads into its ID, feature columns, labels and bootstrap counts per subtree."""
    decoded = []
    for batch in batches:
        for shard_id, payload in zip(batch["lot"], batch["parcel"]):
            columns, labels, end_offsets, draws = decode_payload(payload.as_py())
            decoded.append(
                (
                    shard_id.as_py(),
                    columns,
                    labels,
                    np.split(draws.astype(np.int8), end_offsets[:-1]),
                )
            )
    shard_ids, columns, labels, draws = zip(*decoded)
    return (
        shard_ids[0],
        np.hstack(columns),
        np.hstack(labels),
        list(map(np.hstack, zip(*draws))),
    )


def _grow_shard_subtrees(
    growth: Growth,
    features: Sequence[str],
    crowns: Sequence[np.ndarray],
    rows_at_once: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Grow a shard's subtrees in batches, using the top trees to route rows to each subtree."""
    shard_id, columns, labels, draws = _decode_shard_payloads(batches)
    shard_roots = _get_subtree_roots(crowns, shard_id)
    row_counts = np.array(list(map(len, draws)))
    ranking = dense_rank_columns(columns)
    for _, batch_indices in group_indices_by_part(
        (np.cumsum(row_counts) - row_counts) // rows_at_once
    ):
        batch_roots = [shard_roots[i] for i in batch_indices]
        roots = np.concatenate([tree[idx : idx + 1] for tree, idx in batch_roots])
        roots["stem"] = np.arange(len(batch_roots))
        rows = np.hstack(
            [find_node_rows(tree, idx, columns) for tree, idx in batch_roots]
        )
        assignments = np.stack(
            [
                rows,
                np.repeat(roots["stem"], row_counts[batch_indices]),
                np.hstack([draws[i] for i in batch_indices]),
            ]
        )
        nodes = grow_subtrees(growth, roots, columns, *ranking, labels, assignments)
        yield from _renumber_subtree_nodes(
            nodes, roots, np.array([len(tree) for tree, _ in batch_roots]), features
        ).to_batches()


def _renumber_subtree_nodes(
    nodes: np.ndarray,
    roots: np.ndarray,
    top_tree_sizes: np.ndarray,
    features: Sequence[str],
) -> pa.Table:
    """Number each subtree's nodes with a stride of its top tree's size, so numbers never collide across tasks."""
    subtree_ids = nodes["stem"]
    order = np.argsort(nodes["stem"], kind="stable")
    index_in_subtree = np.argsort(order) - subtree_ids[order].searchsorted(subtree_ids)
    nodes["node_no"] = (
        roots["node_no"][subtree_ids] + index_in_subtree * top_tree_sizes[subtree_ids]
    )
    is_internal = nodes["feature"] != LEAF
    for side in (0, 1):
        nodes["parent_no"][nodes["left"][is_internal] + side] = nodes["node_no"][
            is_internal
        ]
    return _to_forest_table(nodes, features, index_in_subtree == 0)
