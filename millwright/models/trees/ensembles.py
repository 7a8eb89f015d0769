"""Fitted random forest and boosted tree models, and their scoring logic."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.statistics import logistic
from millwright.models.blocks import Block, hash_integers, map_blocks
from millwright.models.examples import Examples
from millwright.models.scorers import Model, NodeTableModel, TreeNode
from millwright.models.trees.nodes import (
    NODE_TABLE_SCHEMA,
    find_leaves,
    find_leaves_per_tree,
    from_node_table,
)
from millwright.models.trees.parcels import (
    PayloadEncoder,
    group_indices_by_part,
    encode_payload,
    decode_payload,
)
from millwright.operators.frames import create_small_df, union_by_name
from millwright.operators.matrices import map_vectors, sum_over_batches, to_matrix
from millwright.schemas import LABEL, PROBABILITY
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import materialize, transient_shuffles

register_module_by_value(__name__)

# ``value`` is the weighted failure rate. Subtrees grown by tasks are grouped into parts of bounded size, ordered by
# tree. ``in_crown`` marks the top tree, which also includes the root of each subtree.
FOREST_TABLE_SCHEMA = f"{NODE_TABLE_SCHEMA}, drawn_rows bigint, draws_0 bigint, draws_1 bigint, part int, in_crown boolean"

# The ``part`` value for nodes that are not in any subtree.
TOP_TREE_PART = -1

# Maximum number of nodes to broadcast to all tasks, at 24 bytes each.
MAX_BROADCAST_NODES = 2**21

# Approximate limit on the feature values shuffled at a time, counted once per tree.
WAVE_VALUES = 2**29

# Nodes held by one scoring task, as a fraction of the broadcast limit.
_SHARD_FRACTION = 1 / 4

# Number of consecutive row IDs per bucket when summing leaf values.
_BUCKET_ROWS = 2**17

_TRAVERSAL_COLUMNS = (
    "tree_no",
    "node_no",
    "parent_no",
    "is_left",
    "feature",
    "split_value",
    "value",
)
_PART_KEYS = ["tree_no", "part"]


@dataclass(frozen=True)
class BoostedModel(Model):
    """Boosted trees whose log odds are the intercept plus the leaf values. Hyperparameters bound the model size."""

    features: Sequence[str]
    nodes: pa.Table
    intercept: float

    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        return frame.withColumn(
            PROBABILITY,
            logistic(
                _sum_leaf_values(self.nodes, self.features, vector_col) + self.intercept
            ),
        )

    def importances(self) -> Mapping[str, float]:
        gains = self.nodes.group_by("feature").aggregate([("gain", "sum")])
        return _normalize_importances(
            self.features,
            zip(gains["feature"].to_pylist(), gains["gain_sum"].to_pylist()),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes, NODE_TABLE_SCHEMA).coalesce(1)

    def numbered_by_path(self) -> BoostedModel:
        """Return a heap-indexed copy, in which node n has children 2n and 2n + 1. Supports depths up to 62."""
        nodes = self.nodes.sort_by("depth").to_pylist()
        heap_indices = {}
        for node in nodes:
            parent_no = heap_indices.get((node["tree_no"], node["parent_no"]))
            node_no = 2 * parent_no + (not node["is_left"]) if parent_no else 1
            heap_indices[node["tree_no"], node["node_no"]] = node_no
            node.update(node_no=node_no, parent_no=parent_no)
        return replace(self, nodes=pa.Table.from_pylist(nodes, self.nodes.schema))

    def for_serving(self) -> NodeTableModel:
        trees = defaultdict(dict)
        for node in self.numbered_by_path().nodes.to_pylist():
            leaf_value = node["value"] if node["feature"] is None else None
            trees[node["tree_no"]][node["node_no"]] = TreeNode(
                node["feature"], node["split_value"], leaf_value
            )
        return NodeTableModel(
            self.features, [trees[tree_no] for tree_no in sorted(trees)], self.intercept
        )


@dataclass(frozen=True)
class ForestModel(Model):
    """A random forest backed by a materialized node table. The probability is the mean leaf ``value`` across trees.

    A forest with at most ``shipped_nodes`` nodes is broadcast. Otherwise, rows traverse the top trees and are shuffled
    to the shards that hold their subtrees, a few trees at a time. A shard (``lot``) is a range of consecutive parts.
    A row is sent to a shard once for all of its trees and produces one partial sum. Each task processes about
    ``visiting_values`` encoded values.
    """

    features: Sequence[str]
    nodes: DataFrame
    shipped_nodes: int = MAX_BROADCAST_NODES
    visiting_values: int = 2**24

    @property
    def shuffles_rows(self) -> bool:
        return bool(self._tree_sizes["nodes"].sum() > self.shipped_nodes)

    def score(self, frame: DataFrame, vector_col: str) -> DataFrame:
        num_trees = len(self._tree_sizes)
        if not self.shuffles_rows:
            total = _sum_leaf_values(
                self.nodes.select(*_TRAVERSAL_COLUMNS).toArrow(),
                self.features,
                vector_col,
            )
            return frame.withColumn(PROBABILITY, total / num_trees)
        keyed_df = materialize(
            frame.withColumn("_row", F.monotonically_increasing_id())
        )
        vectors_df = keyed_df.select(
            F.col("_row").alias("id"),
            F.lit(0).alias(LABEL),
            F.col(vector_col).alias("vector"),
        )
        num_values = keyed_df.count() * max(8, len(self.features))
        loads = np.maximum(
            self._tree_sizes["crown_nodes"] / self.shipped_nodes,
            num_values / WAVE_VALUES,
        )
        tree_batches = self._tree_sizes.groupby(loads.cumsum() // 1)["tree_no"]
        # Fixed-point sums do not depend on order, so identical rows get identical probabilities.
        scale = 2.0 ** (62 - num_trees.bit_length())
        totals_df = union_by_name(
            self._leaf_totals(vectors_df, tree_nos.tolist(), scale)
            for _, tree_nos in tree_batches
        )
        probabilities_df = totals_df.groupBy("_row").agg(
            (F.sum("total") / (scale * num_trees)).alias(PROBABILITY)
        )
        return keyed_df.join(probabilities_df, "_row").drop("_row")

    def importances(self) -> Mapping[str, float]:
        return _normalize_importances(
            self.features, self.nodes.groupBy("feature").agg(F.sum("gain")).collect()
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        return self.nodes

    @cached_property
    def _tree_sizes(self) -> pd.DataFrame:
        size_exprs = F.count("*").alias("nodes"), F.count_if("in_crown").alias(
            "crown_nodes"
        )
        return (
            self.nodes.groupBy("tree_no")
            .agg(*size_exprs)
            .toArrow()
            .sort_by("tree_no")
            .to_pandas()
        )

    def _leaf_totals(
        self, vectors_df: DataFrame, tree_nos: Sequence[int], scale: float
    ) -> DataFrame:
        """Materialize each row's scaled leaf ``total`` for the given trees, replicating hot shards to reduce skew."""
        spark = vectors_df.sparkSession
        num_trees = len(tree_nos)
        nodes_df = self.nodes.where(F.col("tree_no").isin(tree_nos))
        top_df = nodes_df.where("in_crown").withColumn(
            "feature", F.when(F.col("part") == TOP_TREE_PART, F.col("feature"))
        )
        top_nodes, top_table = from_node_table(
            top_df.select(*_TRAVERSAL_COLUMNS, "part").toArrow(), self.features
        )
        parts = (
            nodes_df.groupBy(*_PART_KEYS)
            .count()
            .toArrow()
            .to_pandas()
            .sort_values(_PART_KEYS)
        )
        sizes = parts.pop("count")
        parts["lot"] = pd.factorize(
            (sizes.cumsum() - sizes) // max(1, _SHARD_FRACTION * self.shipped_nodes)
        )[0]
        node_shards = (
            top_table.select([*_PART_KEYS, "node_no"])
            .to_pandas()
            .merge(parts, "left", _PART_KEYS)
        )
        roots = [
            np.searchsorted(tree_nos, shard_trees.unique())
            for _, shard_trees in parts.groupby("lot")["tree_no"]
        ]
        routes = _RoutingTable(
            top_nodes,
            roots,
            *(node_shards[c].to_numpy() for c in ("lot", "tree_no", "node_no")),
        )

        def count_rows_per_shard(batch: pa.RecordBatch) -> np.ndarray:
            shards = routes.lots[
                find_leaves_per_tree(
                    routes.crowns, num_trees, to_matrix(batch["vector"])
                )
            ]
            return np.bincount(
                shards[np.diff(shards, prepend=-1) > 0], minlength=len(routes.roots)
            )

        shard_loads = sum_over_batches(
            vectors_df, count_rows_per_shard, (len(roots),)
        ) * max(8, len(self.features))
        replicas = {
            shard: math.ceil(load / self.visiting_values)
            for shard, load in enumerate(shard_loads)
            if load
        }
        route_rows = partial(_route_rows, routes, replicas)
        payloads = map_blocks(
            Examples(vectors_df, self.features, {}),
            route_rows,
            "lot int, copy int, parcel binary",
        )
        active_parts = [
            (*part, shard, replicas[shard])
            for *part, shard in parts.to_numpy().tolist()
            if shard in replicas
        ]
        replicas_df = F.broadcast(
            create_small_df(
                spark, active_parts, "tree_no bigint, part int, lot int, count int"
            )
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
        shard_nodes = nodes_df.join(replicas_df, _PART_KEYS).select(
            *_TRAVERSAL_COLUMNS, "lot", replica_id
        )
        # Repartition explicitly: the payloads are too small for AQE to estimate how much work they represent.
        num_partitions = max(1, 4 * min(sum(replicas.values()), get_parallelism(spark)))
        keys = ("lot", "copy")
        payloads, shard_nodes = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (payloads, shard_nodes)
        )
        score_shard = partial(_score_shard, self.features, scale, routes)
        totals_df = payloads.cogroup(shard_nodes).applyInArrow(
            score_shard, "bucket bigint, parcel binary"
        )
        with transient_shuffles(spark):
            return materialize(
                totals_df.groupBy("bucket").applyInArrow(
                    _sum_partial_scores, "_row bigint, total bigint"
                )
            )


def _sum_leaf_values(
    node_table: pa.Table, features: Sequence[str], vector_col: str
) -> Column:
    nodes = from_node_table(node_table, features)[0]
    num_trees = node_table["parent_no"].null_count

    def score_batch(vectors: np.ndarray) -> np.ndarray:
        return nodes["value"][find_leaves_per_tree(nodes, num_trees, vectors)].sum(
            axis=1, keepdims=True
        )

    return map_vectors(F.col(vector_col), score_batch)[0]


@dataclass(frozen=True)
class _RoutingTable:
    """The top trees, the root indices for each shard, and each node's shard, tree number and node number."""

    crowns: np.ndarray
    roots: Sequence[np.ndarray]
    lots: np.ndarray
    tree_nos: np.ndarray
    node_nos: np.ndarray

    def into(
        self, lot: int, columns: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree in shard ``lot``, yield the rows routed to the shard and the top-tree leaves they reach."""
        for root in self.roots[lot]:
            top_leaves = find_leaves(self.crowns, columns, rows, root)
            in_shard = self.lots[top_leaves] == lot
            yield rows[in_shard], top_leaves[in_shard]


def _route_rows(
    routes: _RoutingTable, copies: Mapping[int, int], block: Block
) -> Iterator[pa.RecordBatch]:
    """Yield one payload per bucket and shard, containing the rows that reach any of the shard's subtrees."""
    encoder = PayloadEncoder(block.columns)
    for (bucket, rows), shard in product(
        group_indices_by_part(block.ids // _BUCKET_ROWS), copies
    ):
        is_routed = np.zeros(len(block.ids), bool)
        for shard_rows, _ in routes.into(shard, block.columns, rows):
            is_routed[shard_rows] = True
        if len(ids := block.ids[is_routed]):
            id_deltas = np.diff(ids, prepend=bucket * _BUCKET_ROWS)
            payload = encoder.parcel(
                np.flatnonzero(is_routed), np.array([bucket]), id_deltas
            )
            shuffle_key = np.array(
                [[shard], [hash_integers(ids[0], shard).item() % copies[shard]]],
                np.int32,
            )
            yield pa.record_batch([*shuffle_key, [payload]], ["lot", "copy", "parcel"])


def _score_shard(
    features: Sequence[str],
    scale: float,
    routes: _RoutingTable,
    visitors: pa.Table,
    held: pa.Table,
) -> pa.Table:
    (nodes, held), buckets, payloads = from_node_table(held, features), [], []
    node_index = pd.MultiIndex.from_arrays(
        [held["tree_no"].to_numpy(), held["node_no"].to_numpy()]
    )
    roots = node_index.get_indexer(
        pd.MultiIndex.from_arrays([routes.tree_nos, routes.node_nos])
    )
    for shard, payload in zip(visitors["lot"], visitors["parcel"]):
        columns, [bucket], id_deltas = decode_payload(payload.as_py())
        totals = np.zeros(len(id_deltas), np.int64)
        for rows, top_leaves in routes.into(
            shard.as_py(), columns, np.arange(len(id_deltas))
        ):
            totals[rows] += np.rint(
                nodes["value"][find_leaves(nodes, columns, rows, roots[top_leaves])]
                * scale
            ).astype(np.int64)
        buckets.append(bucket)
        payloads.append(encode_payload(id_deltas, totals))
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _sum_partial_scores(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_BUCKET_ROWS, np.int64)
    has_score = np.zeros(_BUCKET_ROWS, bool)
    for _, id_deltas, scores in (
        decode_payload(payload.as_py())
        for batch in batches
        for payload in batch["parcel"]
    ):
        row_offsets = np.cumsum(id_deltas)
        totals[row_offsets] += scores
        has_score[row_offsets] = True
    yield pa.record_batch(
        {
            "_row": key[0].as_py() * _BUCKET_ROWS + np.flatnonzero(has_score),
            "total": totals[has_score],
        }
    )


def _normalize_importances(
    features: Sequence[str], gains: Iterable[tuple[str | None, float | None]]
) -> dict[str, float]:
    """Return each feature's fraction of the total gain, or uniform importances if the total is zero."""
    gains = dict.fromkeys(features, 0.0) | {
        feature: gain for feature, gain in gains if feature is not None
    }
    total = sum(gains.values())
    return {
        feature: gain / total if total else 1 / len(gains)
        for feature, gain in gains.items()
    }
