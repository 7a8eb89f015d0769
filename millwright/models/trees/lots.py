"""Assign a forest's pending subtrees to shards so that few rows are shuffled.

Every tree partitions the same rows, so subtrees of different trees overlap. Each task processes a shard of heavily
overlapping subtrees and receives each of their rows once. Overlap is estimated from a small row sample. The sample
only affects where a subtree is grown: it is always trained on all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np

from millwright.models.blocks import (
    Block,
    Aggregation,
    Search,
    Subset,
    group_row_indices,
    uniform,
)
from millwright.session import register_module_by_value

register_module_by_value(__name__)

MAX_SAMPLE_ROWS = 2**12

# With fewer sample rows the overlap estimate is unreliable, so the subtree is assumed to overlap no other.
_MIN_SAMPLE_ROWS = 4


def collect_row_sample(subset: Subset) -> Search[np.ndarray]:
    """Collect the feature columns of at most ``MAX_SAMPLE_ROWS`` rows, sampled by a hash of their IDs."""
    sample = yield Aggregation(
        partial(_sample_block, subset.groups),
        (1 + subset.width) * MAX_SAMPLE_ROWS,
        _merge_samples,
    )
    return sample[1:]


def find_node_rows(nodes: np.ndarray, node_idx: int, columns: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the rows that reach a node. Nodes must be numbered sequentially from 1."""
    in_node = np.ones(columns.shape[1], bool)
    while nodes["depth"][node_idx]:
        is_left = nodes["is_left"][node_idx]
        node_idx = nodes["parent_no"][node_idx] - 1
        in_node &= (
            columns[nodes["feature"][node_idx]] >= nodes["split_value"][node_idx]
        ) != is_left
    return np.flatnonzero(in_node)


def assign_shards(
    row_counts: np.ndarray,
    sample_indices: Sequence[list[int]],
    rows_per_sample: float,
    target_load: int,
    max_distinct_rows: int,
) -> np.ndarray:
    """Return each subtree's shard ID, given its row count and sample rows. Shards are numbered by descending load.

    A shard is full at ``target_load`` rows, counted once per subtree, or at about ``max_distinct_rows`` distinct rows.
    """
    shard_ids = np.zeros(len(row_counts), int)
    loads = [0]
    shard_sample = set()
    unsampled_rows = 0
    # As in MinHash, subtrees whose first sample rows match are likely to share many rows.
    for i in sorted(range(len(row_counts)), key=sample_indices.__getitem__):
        sample, extra_rows = (
            (set(sample_indices[i]), 0)
            if len(sample_indices[i]) >= _MIN_SAMPLE_ROWS
            else (set(), row_counts[i])
        )
        approx_distinct = (
            len(shard_sample | sample) * rows_per_sample + unsampled_rows + extra_rows
        )
        if loads[-1] and (
            loads[-1] >= target_load or approx_distinct > max_distinct_rows
        ):
            loads.append(0)
            shard_sample, unsampled_rows = set(), 0
        shard_ids[i], shard_sample, unsampled_rows = (
            len(loads) - 1,
            shard_sample | sample,
            unsampled_rows + extra_rows,
        )
        loads[-1] += row_counts[i]
    return np.argsort(np.argsort(np.negative(loads), kind="stable"))[shard_ids]


def _sample_block(groups: Sequence[int] | None, block: Block) -> np.ndarray:
    rows = group_row_indices(block, groups)
    return _merge_samples(np.vstack([uniform(block.ids[rows]), block.columns[:, rows]]))


def _merge_samples(*tables: np.ndarray) -> np.ndarray:
    combined = np.hstack(tables)
    return combined.take(np.argsort(combined[0])[:MAX_SAMPLE_ROWS], axis=1)
