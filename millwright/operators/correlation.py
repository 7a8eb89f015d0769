"""Single-pass covariance and correlation for wide tables.

A table of 130 columns has 8,515 pairs, far too many for one SQL aggregate each. Instead, each task computes
partial moments for all pairs with a few matrix products, and Spark merges them per pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.statistics import clip
from millwright.functions.values import nan_filled_array
from millwright.operators.matrices import to_matrix
from millwright.session import register_module_by_value

register_module_by_value(__name__)

_PARTIAL_MOMENTS_SCHEMA = """
    a bigint, b bigint, rows double, mean_a double, mean_b double, aa double, bb double, ab double,
    low_a double, high_a double, low_b double, high_b double"""

# Sentinel value of index ``b`` that marks a feature's moments over all rows.
_OVERALL = -1


def pair_moments(df: DataFrame, vector: Column) -> DataFrame:
    """Compute moments for every pair of array indices ``a <= b``, over the rows where neither value is NaN.

    ``aa``, ``bb`` and ``ab`` are sums of products of deviations from ``mean_a`` and ``mean_b``. Those involving
    a constant feature are exactly 0. Pairs with no complete observations are omitted.
    """
    return _merge_moments(
        df.select(vector.alias("vector")).mapInArrow(
            _partial_pair_moments, _PARTIAL_MOMENTS_SCHEMA
        )
    )


def column_moments(
    df: DataFrame, vector: Column, partner: int | None = None
) -> DataFrame:
    """Compute :func:`pair_moments` for each index ``a`` against index ``partner`` (itself if None), in linear time."""
    kernel = partial(_partial_column_moments, partner)
    return _merge_moments(
        df.select(vector.alias("vector")).mapInArrow(kernel, _PARTIAL_MOMENTS_SCHEMA)
    )


def _merge_moments(partials_df: DataFrame) -> DataFrame:
    row_count = F.col("rows")
    pair_window = Window.partitionBy("a", "b")
    pooled_means = {
        f"centre_{s}": F.sum(row_count * F.col(f"mean_{s}")).over(pair_window)
        / F.sum(row_count).over(pair_window)
        for s in "ab"
    }
    delta = {s: F.col(f"mean_{s}") - F.col(f"centre_{s}") for s in "ab"}
    has_variance = {s: F.min(f"low_{s}") < F.max(f"high_{s}") for s in "ab"}
    comoments = [
        F.when(
            has_variance[s] & has_variance[t],
            F.sum(F.col(s + t) + row_count * delta[s] * delta[t]),
        )
        .otherwise(0.0)
        .alias(s + t)
        for s, t in ("aa", "bb", "ab")
    ]
    means = [F.first(f"centre_{s}").alias(f"mean_{s}") for s in "ab"]
    min_max = [F.min("low_a").alias("low_a"), F.max("high_a").alias("high_a")]
    pair_count = F.sum(row_count).cast("bigint").alias("pair_count")
    return (
        partials_df.withColumns(pooled_means)
        .groupBy("a", "b")
        .agg(pair_count, *means, *comoments, *min_max)
    )


def mean_and_covariance(
    df: DataFrame, vector: Column, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sample covariance matrix of arrays without missing values, or zeros for empty input."""
    return _to_mean_and_covariance(
        pair_moments(df, vector).toArrow().to_pandas(), num_features
    )


class Moments(NamedTuple):
    # Over all rows: each feature's mean and population standard deviation (exactly 0 for a constant feature).
    overall_means: np.ndarray
    overall_deviations: np.ndarray
    # Over the selected subset: the means and the sample covariance matrix.
    means: np.ndarray
    covariance: np.ndarray


def compute_moments(
    df: DataFrame, vector: Column, num_features: int, subset_filter: Column
) -> Moments:
    """Compute scaling statistics for all rows and :func:`mean_and_covariance` for the filtered subset, in one pass."""
    vectors_df = df.select(vector.alias("vector"), subset_filter.alias("chosen"))
    merged = (
        _merge_moments(
            vectors_df.mapInArrow(
                _partial_subset_and_overall_moments, _PARTIAL_MOMENTS_SCHEMA
            )
        )
        .toArrow()
        .to_pandas()
    )
    overall, (means, stds) = merged[merged["b"] == _OVERALL], np.zeros(
        (2, num_features)
    )
    means[overall["a"]], stds[overall["a"]] = overall["mean_a"], np.sqrt(
        overall["aa"] / overall["pair_count"]
    )
    return Moments(
        means,
        stds,
        *_to_mean_and_covariance(merged[merged["b"] != _OVERALL], num_features),
    )


def _to_mean_and_covariance(
    pairs: pd.DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    means = np.zeros(num_features)
    covariance = np.zeros((num_features, num_features))
    a, b = pairs["a"], pairs["b"]
    means[a] = pairs["mean_a"]
    covariance[a, b] = covariance[b, a] = pairs["ab"] / np.maximum(
        pairs["pair_count"] - 1, 1
    )
    return means, covariance


def _partial_subset_and_overall_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    overall_moments = []

    def iter_subset_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overall_moments.extend(_partial_column_moments(None, [batch]))
            yield batch.filter(batch["chosen"])

    yield from _partial_pair_moments(filter(len, iter_subset_batches()))
    yield from (
        moments.set_column(1, "b", pa.array(np.full(len(moments), _OVERALL)))
        for moments in overall_moments
    )


def _partial_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's pairwise moments. Accumulator entry [a, b] covers column a where column b is not NaN."""
    shift = None
    counts = sums = squares = products = 0.0
    mins = maxs = np.nan
    for batch in batches:
        values = to_matrix(batch[0])
        is_valid = ~np.isnan(values)
        if shift is None:
            # Shift by the first batch's means to avoid catastrophic cancellation.
            shift = np.nansum(values, axis=0) / np.maximum(is_valid.sum(axis=0), 1)
        deviations = np.where(is_valid, values - shift, 0.0)
        masks, mask_idx = _distinct_columns(is_valid)
        weights = masks.astype(np.float64)
        counts = counts + (weights.T @ weights)[mask_idx][:, mask_idx]
        sums = sums + (deviations.T @ weights)[:, mask_idx]
        squares = squares + (np.square(deviations).T @ weights)[:, mask_idx]
        products = products + deviations.T @ deviations
        batch_mins, batch_maxs = _masked_ranges(values, masks)
        mins = np.fmin(mins, batch_mins[:, mask_idx])
        maxs = np.fmax(maxs, batch_maxs[:, mask_idx])
    if shift is None:
        return

    counts, sums, squares, products, mins, maxs = np.broadcast_arrays(
        counts, sums, squares, products, mins, maxs
    )
    a, b = np.nonzero(np.triu(counts))
    count = counts[a, b]
    sum_a = sums[a, b]
    sum_b = sums[b, a]
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "rows": count,
            "mean_a": shift[a] + sum_a / count,
            "mean_b": shift[b] + sum_b / count,
            "aa": squares[a, b] - sum_a * sum_a / count,
            "bb": squares[b, a] - sum_b * sum_b / count,
            "ab": products[a, b] - sum_a * sum_b / count,
            "low_a": mins[a, b],
            "high_a": maxs[a, b],
            "low_b": mins[b, a],
            "high_b": maxs[b, a],
        }
    )


def _partial_column_moments(
    partner: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = to_matrix(batch[0])
        is_valid = ~np.isnan(
            values if partner is None else values + values[:, [partner]]
        )
        a = np.flatnonzero(is_valid.any(axis=0))
        b = a if partner is None else np.full_like(a, partner)
        is_valid = is_valid[:, a]
        moments, deviations = {
            "a": a,
            "b": b,
            "rows": is_valid.sum(axis=0, dtype=np.float64),
        }, {}
        sides = {"a": values[:, a], "b": values[:, b]}
        for side, side_values in sides.items():
            moments[f"mean_{side}"] = (
                side_values.sum(axis=0, where=is_valid) / moments["rows"]
            )
            deviations[side] = np.where(
                is_valid, side_values - moments[f"mean_{side}"], 0.0
            )
        moments |= {
            s + t: np.einsum("ij,ij->j", deviations[s], deviations[t])
            for s, t in ("aa", "bb", "ab")
        }
        for side, side_values in sides.items():
            moments[f"low_{side}"] = side_values.min(
                axis=0, where=is_valid, initial=np.inf
            )
            moments[f"high_{side}"] = side_values.max(
                axis=0, where=is_valid, initial=-np.inf
            )
        yield pa.record_batch(moments)


def _distinct_columns(is_valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct mask columns and their inverse indices. Features often share a missing-value pattern."""
    seen = {}
    first_indices = [
        seen.setdefault(mask.tobytes(), i)
        for i, mask in enumerate(np.ascontiguousarray(is_valid.T))
    ]
    unique_indices, inverse = np.unique(first_indices, return_inverse=True)
    return is_valid.take(unique_indices, axis=1), inverse


def _masked_ranges(values: np.ndarray, masks: np.ndarray) -> list[np.ndarray]:
    """Return each column's min and max under each mask column, pre-aggregating rows by missing-value pattern."""
    packed_masks = np.packbits(masks, axis=1)
    order = np.lexsort(packed_masks.T)
    group_starts = np.flatnonzero(
        np.r_[True, (np.diff(packed_masks[order], axis=0) != 0).any(axis=1)]
    )
    sorted_values = values[order]
    patterns = masks[order[group_starts]]
    ranges = []
    for ufunc in (np.fmin, np.fmax):
        group_extrema = ufunc.reduceat(sorted_values, group_starts)
        ranges.append(
            np.column_stack(
                [
                    ufunc.reduce(group_extrema[group_mask], initial=np.nan)
                    for group_mask in patterns.T
                ]
            )
        )
    return ranges


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every unordered column pair, using pairwise-complete observations."""
    cols = sorted(cols)
    pairs_df = df.sparkSession.range(len(cols), numPartitions=1).select(
        F.col("id").alias("a"),
        F.explode(F.sequence("id", F.lit(len(cols) - 1))).alias("b"),
    )
    feature_names = F.lit(cols)
    return pairs_df.join(
        pair_moments(df, nan_filled_array(cols)), ["a", "b"], "left"
    ).select(
        F.get(feature_names, F.col("a").cast("int")).alias("feature_a"),
        F.get(feature_names, F.col("b").cast("int")).alias("feature_b"),
        F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
        _pearson_coefficient(),
    )


def top_target_correlations(
    df: DataFrame, cols: Sequence[str], target_col: str, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` columns by signed correlation with ``target_col``. Constant columns are excluded."""
    cols = [name for name in cols if name != target_col]
    moments_df = column_moments(
        df, nan_filled_array([*cols, target_col]), partner=len(cols)
    )
    ranking = F.row_number().over(Window.orderBy(F.desc("correlation"), "feature"))
    return (
        moments_df.select(
            F.get(F.lit(cols), F.col("a").cast("int")).alias("feature"),
            _pearson_coefficient(),
        )
        .dropna()
        .select(ranking.alias("ranking"), "feature", "correlation")
        .where(F.col("ranking") <= top_n)
    )


def _pearson_coefficient() -> Column:
    return clip(F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb")), -1.0, 1.0).alias(
        "correlation"
    )
