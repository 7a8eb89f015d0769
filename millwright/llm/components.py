"""Connected components by iterative contraction, for graphs too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import splitmix64
from millwright.operators.lookups import LookupTable
from millwright.session import register_module_by_value
from millwright.workspace import checkpoint, store_and_count

register_module_by_value(__name__)

EDGES_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> LookupTable:
    """Return a lookup table mapping each ``node`` in the edges ``(a, b)`` to its component's ``root`` node.

    Each task finds the local components of a bounded partition of the edges. Each node then takes its first
    candidate root in a pseudorandom order that changes every iteration, and the edges are relabeled. This shrinks
    any graph by a constant factor on average (Bögeholz, Brand and Todor, 2020), and a high-degree node produces
    only one row per task.
    """
    root_mappings: list[LookupTable] = []
    edges, edge_count = store_and_count(checkpoint, edges)
    while edge_count:
        partitioned = edges.repartition(math.ceil(edge_count / links_per_task))
        local_roots = partitioned.mapInArrow(
            partial(_find_local_roots, len(root_mappings)),
            "node bigint, root bigint, draw bigint",
        )
        roots = LookupTable.of(
            local_roots.groupBy("node").agg(F.min_by("root", "draw").alias("root"))
        )
        contracted = map_nodes_to_roots(
            map_nodes_to_roots(edges, "a", roots), "b", roots
        ).filter("a != b")
        canonical_edges = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, edge_count = store_and_count(checkpoint, canonical_edges.distinct())
        root_mappings.append(roots)
    if not root_mappings:
        return LookupTable(edges.toDF("node", "root").limit(0), is_small=True)
    roots = root_mappings.pop()
    while root_mappings:
        roots = LookupTable.of(
            map_nodes_to_roots(root_mappings.pop().table, "root", roots)
        )
    return roots


def map_nodes_to_roots(df: DataFrame, node_col: str, roots: LookupTable) -> DataFrame:
    """Replace each node in ``node_col`` with its root. An isolated node is its own root."""
    joined = roots.view(lambda table: table.toDF(node_col, "_root")).join(
        df, [node_col], "left"
    )
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(df.columns)


def _find_local_roots(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.hstack(endpoints).ravel()
    priorities, first_idx, inverse = np.unique(
        splitmix64(splitmix64(endpoints) + np.uint64(step)).view(np.int64), True, True
    )
    roots, (a, b) = np.arange(len(priorities)), inverse.reshape(2, -1)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    yield pa.record_batch(
        {
            "node": endpoints[first_idx],
            "root": endpoints[first_idx][roots],
            "draw": priorities[roots],
        }
    )
