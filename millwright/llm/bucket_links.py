"""Exact similarity verification within LSH buckets, without materializing all candidate pairs.

1. Compare every member with its bucket's hub. This connects a cluster of near duplicates of any size with one
   comparison per member.
2. Members outside the hub's cluster (unmatched members) may still be similar to others. They probe the rest of
   their bucket in tiles of bounded size, which emit only edges that connect two clusters.
3. Buckets with many unmatched members, such as pages that only share a template, are pruned first. One linear pass
   over the shingles finds members that overlap too little with other clusters to match any, or to need to probe.
4. Buckets that remain oversized, such as templated pages with low-cardinality fields, go to
   :mod:`millwright.llm.prefix_filter`. Those texts are compared once across all bands, as short feature lists in
   small groups, and then no longer need to probe.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import to_list_array, to_struct_array, factorize
from millwright.llm.dart_minhash import (
    WeightedSets,
    jaccard,
    shingle_counts,
    jaccard_similarities,
)
from millwright.llm.prefix_filter import build_feature_sets, build_prefix_buckets
from millwright.llm.texts import apply_sliced_udf
from millwright.operators.frames import prepare_lookup_table
from millwright.operators.lookups import LookupTable
from millwright.session import get_parallelism, register_module_by_value
from millwright.workspace import materialize

register_module_by_value(__name__)

# Minimum size counted for each text when sizing tiles.
MIN_TEXT_BYTES = 2**11


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the weighted Jaccard similarity of their shingle counts meets ``threshold``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by default 1 in
    20,000 at 0.8 and 1 in 5 billion at 0.9. A tile holds two blocks of about ``block_bytes`` of text.
    A text uses the prefix filter if that shuffles at most ``prefix_copies`` features per shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_bytes: int = 2**19
    prefix_copies: int = 8


def find_hub_edges(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return similar ``(node, hub)`` pairs as edges ``(a, b)``. ``texts`` provides each node's ``text``."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            jaccard_similarities(
                *(
                    shingle_counts(side, likeness.shingle_words)
                    for side in (left, right)
                )
            )
        )

    pairs = materialize(candidates.select("node", "hub").distinct())
    pairs = LookupTable(texts.toDF("hub", "hub_text")).join(
        pairs.join(texts, "node"), ["hub"]
    )
    scored = pairs.withColumn(
        "similarity",
        apply_sliced_udf(
            compute_similarity, "double", F.col("text"), F.col("hub_text")
        ),
    )
    return (
        scored.filter(F.col("similarity") >= likeness.threshold)
        .select("node", "hub")
        .toDF("a", "b")
    )


def find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters that the hub comparisons did not connect.

    Each member has a ``bucket``, a ``node``, its size in ``bytes``, its cluster's ``root``, and a ``probe`` flag set
    if it is outside the hub's cluster. ``members`` is read several times, so it should be materialized.
    """
    members = members.withColumn("bytes", F.greatest("bytes", F.lit(MIN_TEXT_BYTES)))
    sizes = _block_counts(members, likeness)
    if oversized := _find_oversized_buckets(sizes):
        pruned = materialize(
            _prune_candidates(
                materialize(oversized.join(members, ["bucket"])), texts, likeness
            )
        )
        members = oversized.join(members, ["bucket"], "left_anti").unionByName(pruned)
        sizes = _block_counts(members, likeness)
        oversized = _find_oversized_buckets(sizes)
    if not oversized:
        return _compare_in_tiles(members, sizes, texts, _links_in_tile, likeness)

    sets = build_feature_sets(
        _compute_shingle_weights(oversized.join(members, ["bucket"]), texts, likeness),
        likeness.threshold,
    )
    shuffle_cost = F.size("prefix").cast("bigint") * F.size("features")
    sets = materialize(
        sets.filter(shuffle_cost <= likeness.prefix_copies * F.col("total"))
    )
    prefix_buckets = build_prefix_buckets(sets, likeness.threshold)
    features = sets.select("node", "total", "features")
    members = materialize(_reassign_probes(members, sets.select("node")))
    prefix_edges = _compare_in_tiles(
        prefix_buckets,
        _block_counts(prefix_buckets, likeness),
        features,
        _find_edges_from_features,
        likeness,
    )
    return prefix_edges.union(
        _compare_in_tiles(
            members, _block_counts(members, likeness), texts, _links_in_tile, likeness
        )
    )


def _find_oversized_buckets(sizes: LookupTable) -> LookupTable | None:
    oversized = sizes.view(
        lambda table: table.filter("probe_blocks > 1").select("bucket")
    )
    return None if oversized.table.isEmpty() else oversized


def _reassign_probes(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Use the nodes outside ``compared`` as probes in buckets where that reduces the probe count.

    This is safe because pairs of ``compared`` nodes are already covered.
    """
    flagged = members.join(
        prepare_lookup_table(compared.withColumn("settled", F.lit(True))),
        "node",
        "left",
    )
    is_pending = F.col("settled").isNull()
    buckets_to_reassign = (
        flagged.groupBy("bucket")
        .agg((F.count_if(is_pending) < F.count_if("probe")).alias("fewer"))
        .filter("fewer")
    )
    joined = LookupTable.of(buckets_to_reassign).join(flagged, ["bucket"], "left")
    return joined.withColumn(
        "probe", F.when(F.col("fewer"), is_pending).otherwise(F.col("probe"))
    ).select(members.columns)


def _compare_in_tiles(
    members: DataFrame,
    sizes: LookupTable,
    payloads: DataFrame,
    compare: Callable,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Apply ``compare`` to tiles of the members' ``payloads`` and return the resulting edges.

    A bucket's probes are hash-partitioned into its first blocks, and each of those forms a tile with every later
    block. Those tiles also compare a block's probes with each other, so a probe block with no later block forms a
    tile by itself.
    """
    node_hash = F.xxhash64("node")
    block = F.col("block")
    probe_blocks = F.col("probe_blocks")
    num_blocks = probe_blocks + F.col("other_blocks")
    block_id = F.when(F.col("probe"), F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, "other_blocks")
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(F.col("probe"), num_blocks).otherwise(probe_blocks) - 1
    )
    assigned = sizes.join(members, ["bucket"]).withColumn("block", block_id)
    replicated = assigned.join(payloads, "node").withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiles = replicated.filter(
        (F.col("partner") != block) | (block == num_blocks - 1)
    ).select(
        F.xxhash64(
            "bucket", F.least(block, "partner"), F.greatest(block, "partner")
        ).alias("tile"),
        (block <= F.col("partner")).alias("probe"),
        "root",
        *payloads.drop("node").columns,
    )
    grouped = tiles.repartition(get_parallelism(members.sparkSession), "tile").groupBy(
        "tile"
    )
    return grouped.applyInArrow(
        lambda tile: compare(tile, likeness), "a bigint, b bigint"
    )


def _block_counts(members: DataFrame, likeness: SimilarityConfig) -> LookupTable:
    """Count the probe and non-probe blocks of each bucket that has probes and more than one cluster."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("bytes")).otherwise(0)) / likeness.block_bytes
        )

    sizes = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed"),
        count_blocks(F.col("probe")).alias("probe_blocks"),
        count_blocks(~F.col("probe")).alias("other_blocks"),
    )
    return LookupTable.of(sizes.filter("mixed AND probe_blocks > 0").drop("mixed"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another cluster, with only enough probes to cover every such pair.

    Similar texts overlap in at least t / (1 + t) of their combined weight. A text's overlap with other clusters
    therefore gives an upper bound, ``reach``, on the weight of any match. The smaller text of a pair has a ``reach``
    of at least its own weight. It probes if it is outside the hub's cluster, or if the larger text could be a member
    outside that cluster that cannot probe.
    """
    shingles = _compute_shingle_weights(members, texts, likeness)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") != F.max("root")).alias("crosses"))
        .filter("crosses")
    )
    shared_weight = F.sum(F.when(F.col("crosses"), F.col("weight")))
    total = F.col("total")
    max_match_weight = F.ceil(
        shared_weight * (1 + likeness.threshold) / likeness.threshold
    ) - F.sum("weight")
    node_weights = (
        LookupTable.of(shared_shingles)
        .join(shingles, ["shingle"], "left")
        .groupBy("node")
    )
    node_weights = node_weights.agg(
        F.sum("weight").alias("total"), max_match_weight.alias("reach")
    )
    eligible_nodes = prepare_lookup_table(
        node_weights.filter(F.col("reach") >= F.floor(likeness.threshold * total))
    )
    candidates = materialize(members.join(eligible_nodes, "node"))

    may_be_smaller = F.col("reach") >= total
    demoted_probe_bounds = (
        candidates.filter(F.col("probe") & ~may_be_smaller)
        .groupBy("bucket")
        .agg(F.max("reach").alias("farthest"))
    )
    is_probe = may_be_smaller & (
        F.col("probe") | (total <= F.coalesce("farthest", F.lit(0)))
    )
    return (
        LookupTable.of(demoted_probe_bounds)
        .join(candidates, ["bucket"], "left")
        .withColumn("probe", is_probe)
        .select(members.columns)
    )


def _compute_shingle_weights(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return a ``(node, root, shingle, weight)`` row for each distinct shingle in each member's text."""

    def extract_shingles(batch: pa.Array) -> pa.ListArray:
        sets = shingle_counts(batch, likeness.shingle_words)
        return to_list_array(
            sets.bounds,
            to_struct_array(shingle=sets.element.view(np.int64), weight=sets.weight),
        )

    shingles = apply_sliced_udf(
        extract_shingles,
        "array<struct<shingle: bigint, weight: bigint>>",
        F.col("text"),
    )
    node_shingles = texts.join(
        members.select("node", "root").distinct(), "node"
    ).select("node", "root", shingles.alias("listed"))
    return materialize(node_shingles).select("node", "root", F.inline("listed"))


def _links_in_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    sets = shingle_counts(tile["text"].combine_chunks(), likeness.shingle_words)
    return _links_among(tile, sets, sets.totals(sets.weight), likeness)


def _find_edges_from_features(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    feature_lists = tile["features"].combine_chunks()
    feature, weight = (field.to_numpy() for field in feature_lists.flatten().flatten())
    sets = WeightedSets(
        len(feature_lists),
        feature_lists.value_parent_indices().to_numpy(),
        feature,
        weight,
    )
    return _links_among(tile, sets, tile["total"].to_numpy(), likeness)


def _links_among(
    tile: pa.Table, sets: WeightedSets, totals: np.ndarray, likeness: SimilarityConfig
) -> pa.Table:
    """Compare each probe with all other sets. Elements unique to one set are skipped, as they add no overlap."""
    codes = factorize(sets.element)
    doc_freq = np.bincount(codes)
    shared = sets.only(doc_freq[codes] > 1)
    codes = codes[doc_freq[codes] > 1]
    max_overlap = shared.totals(shared.weight)
    bounds = shared.bounds

    roots, edges = tile["root"].to_numpy().copy(), []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_candidate = (
            jaccard(np.minimum(max_overlap, max_overlap[probe]), totals, totals[probe])
            >= likeness.threshold
        )
        if not (is_candidate & (roots != roots[probe])).any():
            continue
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        probe_weights = np.zeros_like(doc_freq)
        probe_weights[codes[probe_slice]] = shared.weight[probe_slice]
        overlap = shared.totals(np.minimum(probe_weights[codes], shared.weight))
        matched_roots = np.unique(
            roots[jaccard(overlap, totals, totals[probe]) >= likeness.threshold]
        )
        edges += [
            (roots[probe], root) for root in matched_roots if root != roots[probe]
        ]
        roots[np.isin(roots, matched_roots)] = roots[probe]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
