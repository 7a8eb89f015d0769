"""Exact weighted prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) for texts in oversized LSH buckets.

Shingles that occur in the same texts with the same weights are merged into one feature, so a templated page reduces
to one feature for the template and one per slot. Features are sorted by ascending document frequency. For two texts
to be similar, both need enough weight remaining from their first shared feature onward. Only a prefix of each text's
features is therefore used as blocking keys, and the template feature produces no buckets that need comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.expressions import let, running
from millwright.operators.lookups import LookupTable
from millwright.workspace import materialize

FEATURE_BYTES = 16

# Lower bound on the estimated size of a feature set when sizing tiles.
MIN_SET_BYTES = 2**8

# Tolerance so that floating-point rounding never excludes a pair exactly at the threshold.
_ROUNDING_FACTOR = 1 - 1e-9


def build_feature_sets(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``node`` with its ``root``, ``total`` weight, ``features`` and their ``prefix``.

    ``shingles`` has a ``weight`` per node and ``shingle``. Shingles unique to one cluster count only toward the total.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node", "weight")).alias("feature"),
        (F.min("root") != F.max("root")).alias("crosses"),
    )
    shingle_features = LookupTable.of(
        shingle_stats.filter("crosses").drop("crosses")
    ).join(shingles, ["shingle"], "left")
    feature_weights = shingle_features.groupBy(
        "node", "root", "holders", "feature"
    ).agg(F.sum("weight").alias("weight"))
    shared_feature = F.when(
        F.col("feature").isNotNull(), F.struct("holders", "feature", "weight")
    )
    feature_sets = feature_weights.groupBy("node", "root").agg(
        F.sum("weight").alias("total"),
        F.sort_array(F.collect_list(shared_feature)).alias("features"),
    )

    def build_prefix(cumulative_weights: Column) -> Column:
        def with_remaining_weight(feature: Column, index: Column) -> Column:
            return F.struct(
                feature["feature"].alias("bucket"),
                (
                    F.element_at(cumulative_weights, -1) - cumulative_weights[index]
                ).alias("rest"),
            )

        min_overlap = _ROUNDING_FACTOR * threshold * F.col("total")
        return F.filter(
            F.transform("features", with_remaining_weight),
            lambda entry: entry["rest"] >= min_overlap,
        )

    with_prefix = feature_sets.withColumn(
        "prefix", let(running(F.col("features.weight")), build_prefix)
    )
    return with_prefix.withColumn(
        "features",
        F.transform("features", lambda feature: feature.dropFields("holders")),
    )


def build_prefix_buckets(feature_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign nodes to one ``bucket`` per prefix feature. Every similar pair shares one where either is a ``probe``.

    Probes are the members that could be the lower-weight side of a pair, which requires at least 2t / (1 + t) of their
    weight from this feature onward. Members outside the bucket's largest cluster probe instead if there are fewer.
    """
    members = feature_sets.select(
        "node",
        "root",
        "total",
        F.greatest(FEATURE_BYTES * F.size("features"), F.lit(MIN_SET_BYTES)).alias(
            "bytes"
        ),
        F.inline("prefix"),
    ).withColumn(
        "lighter",
        F.col("rest")
        >= _ROUNDING_FACTOR * 2 * threshold / (1 + threshold) * F.col("total"),
    )
    cluster_counts = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.count_if("lighter").alias("light")
    )
    largest_clusters = cluster_counts.groupBy("bucket").agg(
        F.when(
            F.sum("size") - F.max("size") < F.sum("light"),
            F.max(F.struct("size", "root"))["root"],
        ).alias("largest")
    )
    joined = LookupTable.of(largest_clusters.filter("largest IS NOT NULL")).join(
        members, ["bucket"], "left"
    )
    is_probe = F.coalesce(F.col("root") != F.col("largest"), "lighter").alias("probe")
    return materialize(joined.select("bucket", "node", "bytes", "root", is_probe))
