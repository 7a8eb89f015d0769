"""Cluster exact and near-duplicate documents using DartMinHash LSH and exact similarity verification.

Identical texts are collapsed into one node, and each band of a node's signature maps to an LSH bucket.
:mod:`millwright.llm.bucket_links` finds the edges within buckets, and their connected components are the duplicate
clusters. The result is exactly the same as comparing all pairs in every bucket.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.arrays import to_list_array, counts_to_offsets
from millwright.llm.bucket_links import (
    SimilarityConfig,
    find_hub_edges,
    find_cross_cluster_edges,
)
from millwright.llm.components import connected_components, map_nodes_to_roots
from millwright.llm.dart_minhash import shingle_counts, minhash_signatures
from millwright.llm.expressions import text_digest, sanitize_text
from millwright.llm.tables import materialize_with_row_id, left_join_as_struct
from millwright.llm.texts import apply_sliced_udf
from millwright.operators.frames import join_null_safe, prepare_lookup_table
from millwright.operators.lookups import LookupTable
from millwright.session import register_module_by_value
from millwright.workspace import materialize

register_module_by_value(__name__)

SKETCH_BYTES = 2**18


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Cluster documents transitively by text similarity, adding ``class_id``, ``class_size`` and ``is_first``.

    Words are split on ASCII whitespace and lowercased. A text shorter than the shingle size forms a single shingle,
    and long texts are never truncated. Texts without words match only if identical, and null is treated as an
    empty string.

    A cluster's representative (``is_first``) has the smallest key, with nulls last and ties broken by text hash. Its
    key is the ``class_id``, so cluster IDs are only as unique as the keys. Duplicate rows are each counted and get the
    same result. Existing output columns are overwritten, and all others are preserved. Empty input gives empty output.
    """
    joined, cluster_col = left_join_as_struct(
        docs,
        _find_duplicate_clusters(docs, key, text, likeness),
        column(key),
        digest=text_digest(text),
    )
    cluster = F.col(cluster_col)
    is_singleton = F.col(cluster_col).isNull()
    output_columns = {
        "class_id": F.when(is_singleton, column(key)).otherwise(
            cluster["first"]["key"]
        ),
        "class_size": F.coalesce(cluster["size"], F.lit(1)),
        "is_first": is_singleton | _is_representative(cluster, key),
    }
    return joined.withColumns(output_columns).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    likeness: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each :func:`find_near_duplicates` cluster's representative row unchanged, once even if duplicated."""
    joined, cluster_col = left_join_as_struct(
        docs,
        _find_duplicate_clusters(docs, key, text, likeness),
        column(key),
        digest=text_digest(text),
    )
    representatives = joined.filter(
        _is_representative(F.col(cluster_col), key)
    ).dropDuplicates([cluster_col])
    return (
        joined.filter(F.col(cluster_col).isNull())
        .union(representatives)
        .drop(cluster_col)
    )


def _is_representative(cluster: Column, key: str) -> Column:
    return (cluster["digest"] == cluster["first"]["digest"]) & column(key).eqNullSafe(
        cluster["first"]["key"]
    )


def _find_duplicate_clusters(
    docs: DataFrame, key: str, text: str, likeness: SimilarityConfig
) -> DataFrame:
    """Map each text ``digest`` in a multi-row cluster to the cluster's representative (``first``) and ``size``."""
    rows = docs.select(
        column(key).alias("key"),
        text_digest(text).alias("digest"),
        sanitize_text(text).alias("text"),
    )
    buckets = apply_sliced_udf(
        partial(_compute_lsh_buckets, likeness),
        "array<bigint>",
        F.col("text"),
        limit=SKETCH_BYTES,
    )
    sketches = rows.select(
        "key", "digest", F.octet_length("text").alias("bytes"), buckets.alias("buckets")
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("bytes", "buckets"))
    distinct = sketches.groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *sketch_aggs
    )
    nodes = materialize_with_row_id(distinct, "node")

    members, centrality = _shared_buckets(nodes)
    # Fetch each node's text from its first document only, to avoid shuffling all copies of a text to one task.
    candidates = prepare_lookup_table(
        nodes.join(centrality, "node").select("digest", "key", "node")
    )
    candidate_rows = join_null_safe(rows, candidates, ["digest", "key"], "inner")
    texts = materialize(
        candidate_rows.groupBy("node").agg(F.first("text").alias("text"))
    )

    hub = F.max(F.struct("centrality", "node"))["node"].alias("hub")
    hubs = LookupTable.of(members.join(centrality, "node").groupBy("bucket").agg(hub))
    spokes = materialize(hubs.join(members, ["bucket"]).filter("node != hub"))
    hub_components = connected_components(find_hub_edges(spokes, texts, likeness))
    labeled_spokes = map_nodes_to_roots(
        spokes.withColumn("root", F.col("node")), "root", hub_components
    )
    labeled_spokes = map_nodes_to_roots(
        labeled_spokes, "hub", hub_components
    ).withColumn("probe", F.col("root") != F.col("hub"))
    merged_components = connected_components(
        find_cross_cluster_edges(materialize(labeled_spokes), texts, likeness)
    )

    clustered = nodes.join(centrality, "node", "left").filter(
        "centrality IS NOT NULL OR copies > 1"
    )
    clustered = map_nodes_to_roots(
        clustered.select("node", "key", "digest", "copies"), "node", hub_components
    )
    clustered = materialize(map_nodes_to_roots(clustered, "node", merged_components))
    representative = F.min(
        F.struct(F.col("key").isNull().alias("keyless"), "key", "digest")
    ).alias("first")
    summaries = (
        clustered.groupBy("node")
        .agg(representative, F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    return (
        LookupTable.of(summaries)
        .join(clustered, ["node"])
        .select("digest", "first", "size")
    )


def _compute_lsh_buckets(likeness: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    shingle_sets = shingle_counts(texts, likeness.shingle_words)
    has_shingles = shingle_sets.totals(shingle_sets.weight) > 0
    signatures = minhash_signatures(shingle_sets, likeness.bands * likeness.band_rows)[
        has_shingles
    ]
    # Each value is random and specific to one signature position, so the sum identifies both the band and its content.
    buckets = signatures.reshape(-1, likeness.band_rows).sum(axis=1)
    return to_list_array(
        counts_to_offsets(has_shingles * likeness.bands), buckets.view(np.int64)
    )


def _shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-node buckets and each node's ``centrality``, the total size of its shared buckets.

    The original text behind a set of edited copies falls in the largest bucket of every band, so it has the highest
    centrality and becomes the hub.
    """
    node_buckets = nodes.select("node", "bytes", F.explode("buckets").alias("bucket"))
    members = materialize(
        LookupTable.of(node_buckets.groupBy("bucket").count().filter("count > 1")).join(
            node_buckets, ["bucket"]
        )
    )
    return members.drop("count"), prepare_lookup_table(
        members.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
