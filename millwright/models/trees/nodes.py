"""Decision trees as arrays of node records: construction, traversal, and conversion to and from tables.

A row goes to a node's left child if its value is below ``split_value``. In an array, ``left`` is the index of that
child, and the right child immediately follows it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millwright.session import register_module_by_value

register_module_by_value(__name__)

# Sentinel feature index that marks a leaf node.
LEAF = -1

TRAVERSAL_FIELDS = [
    ("feature", "i4"),
    ("left", "i4"),
    ("split_value", "f8"),
    ("value", "f8"),
]
NODE_FIELDS = [
    *TRAVERSAL_FIELDS,
    ("tree_no", "i8"),
    ("node_no", "i8"),
    ("parent_no", "i8"),
    ("train_rows", "i8"),
    ("gain", "f8"),
    ("depth", "i4"),
    ("is_left", "?"),
]

NODE_TABLE_SCHEMA = """
    tree_no bigint, node_no bigint, parent_no bigint, is_left boolean, depth int, feature string, split_value double,
    gain double, value double, train_rows bigint"""

# Number of (row, tree) traversals that a task runs in one vectorized batch.
_TRAVERSAL_BATCH_SIZE = 2**16


def require_positive(settings: object, *names: str) -> None:
    """Raise ``ValueError`` unless each named setting is positive or None (no limit)."""
    for name in names:
        if (value := getattr(settings, name)) is not None and not value > 0:
            raise ValueError(f"The setting {name} must be positive, not {value}")


def init_tree(
    tree_no: int, fields: Sequence[tuple[str, str]] = NODE_FIELDS
) -> np.ndarray:
    """Create a tree containing only a root node."""
    nodes = np.zeros(1, np.dtype(fields, align=True))
    nodes["tree_no"], nodes["node_no"], nodes["feature"] = tree_no, 1, LEAF
    return nodes


def split_leaves(
    nodes: np.ndarray,
    leaves: np.ndarray,
    feature: np.ndarray,
    split_value: np.ndarray,
    gain: np.ndarray,
) -> np.ndarray:
    """Split the leaves at these indices. Children are appended, numbered sequentially, and inherit all other fields."""
    expanded = nodes.take(np.concatenate([np.arange(len(nodes)), np.repeat(leaves, 2)]))
    children = expanded[len(nodes) :]
    child_indices = np.arange(len(nodes), len(expanded))
    children["parent_no"] = children["node_no"]
    children["node_no"], children["is_left"] = (
        child_indices + 1,
        (child_indices - len(nodes)) % 2 == 0,
    )
    children["depth"] += 1
    for name, values in {
        "feature": feature,
        "split_value": split_value,
        "gain": gain,
        "left": child_indices[::2],
    }.items():
        expanded[name][leaves] = values
    return expanded


def midpoint(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a split value that separates the two values, even if they are adjacent doubles."""
    middle = lower / 2 + upper / 2
    return np.where(middle > lower, middle, upper)


def find_leaves(
    nodes: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    start: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the index of the leaf that each of the given rows reaches."""
    feature = nodes["feature"]
    split_value = nodes["split_value"]
    left = nodes["left"]
    node_indices = np.broadcast_to(start, rows.shape).astype(np.intp)
    active = np.flatnonzero(feature[node_indices] != LEAF)
    while len(active):
        current = node_indices[active]
        node_indices[active] = current = left[current] + (
            columns[feature[current], rows[active]] >= split_value[current]
        )
        active = active[feature[current] != LEAF]
    return node_indices


def find_leaves_per_tree(
    nodes: np.ndarray, num_trees: int, vectors: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each vector reaches in each tree. The roots must come first in ``nodes``."""
    leaf_indices = np.empty((len(vectors), num_trees), np.int32)
    for rows in np.array_split(
        np.arange(len(vectors)), 1 + leaf_indices.size // _TRAVERSAL_BATCH_SIZE
    ):
        leaves = find_leaves(
            nodes,
            vectors.T,
            np.repeat(rows, num_trees),
            np.tile(np.arange(num_trees), len(rows)),
        )
        leaf_indices[rows] = leaves.reshape(len(rows), num_trees)
    return leaf_indices


def to_node_table(
    nodes: np.ndarray, features: Sequence[str], extra_fields: Sequence[str] = ()
) -> pa.Table:
    """Convert nodes to an Arrow table with the ``NODE_TABLE_SCHEMA`` columns followed by ``extra_fields``."""
    is_root = nodes["depth"] == 0
    is_leaf = nodes["feature"] == LEAF
    null_masks = {
        "parent_no": is_root,
        "is_left": is_root,
        "feature": is_leaf,
        "split_value": is_leaf,
        "gain": is_leaf,
    }
    names = [field.split()[0] for field in NODE_TABLE_SCHEMA.split(",")]
    columns = {
        name: pa.array(nodes[name].copy(), mask=null_masks.get(name))
        for name in [*names, *extra_fields]
    }
    return pa.table(
        columns | {"feature": pa.array(features, pa.string()).take(columns["feature"])}
    )


def from_node_table(
    table: pa.Table, features: Sequence[str]
) -> tuple[np.ndarray, pa.Table]:
    """Convert a node table to a traversal array with the roots first. Also return the table in the same order."""
    sort_keys = [
        ("parent_no", "ascending"),
        ("tree_no", "ascending"),
        ("is_left", "descending"),
    ]
    table = table.sort_by(sort_keys, null_placement="at_start")
    tree_no, node_no, parent_no = (
        table[name].fill_null(0).to_numpy()
        for name in ("tree_no", "node_no", "parent_no")
    )
    parents = pd.MultiIndex.from_arrays([tree_no, node_no]).get_indexer(
        pd.MultiIndex.from_arrays([tree_no, parent_no])
    )
    left_children = np.flatnonzero(
        table["is_left"].fill_null(False).to_numpy() & (parents >= 0)
    )
    nodes = np.zeros(len(table), TRAVERSAL_FIELDS)
    nodes["left"][parents[left_children]] = left_children
    nodes["feature"] = (
        pc.index_in(table["feature"], pa.array(features, pa.string()))
        .fill_null(LEAF)
        .to_numpy()
    )
    nodes["split_value"], nodes["value"] = (
        table["split_value"].to_numpy(),
        table["value"].to_numpy(),
    )
    return nodes, table
