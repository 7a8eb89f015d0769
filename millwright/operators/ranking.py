"""Ranking metrics for failure scores: ROC and precision-recall curves and the areas under them, per group.

Inputs have a 0/1 label ``y_true`` and a score ``y_prob``. Rows are first aggregated to class counts per distinct
score, and the cumulative sums of those counts are distributed across tasks, so results are exact at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import is_finite, ratio_or_zero
from millwright.operators.frames import join_null_safe, prepare_lookup_table
from millwright.operators.series import ChunkedSeries, running_sum
from millwright.workspace import checkpoint, store_and_observe

AUC_TOLERANCE = 0.002
PRECISION_TOLERANCE = 0.01

# Bin resolution near 0. Further out, bins widen in proportion to the score (asinh), so any score scale is supported.
_BINS_PER_UNIT = 4096


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("y_true").isin(0, 1) & is_finite("y_prob"))


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("y_true") == 1).alias("hits"),
        F.count_if(F.col("y_true") == 0).alias("misses"),
    ]


def _counts_by_descending_score(
    predictions: DataFrame, keys: Sequence[str], history: int = 0
) -> ChunkedSeries:
    counts = (
        _filter_valid_predictions(predictions)
        .groupBy(*keys, F.col("y_prob").alias("threshold"))
        .agg(*_class_counts())
    )
    return _with_cumulative_counts(
        counts.withColumn("falling", -F.col("threshold")), keys, history
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], history: int = 0
) -> ChunkedSeries:
    """Add cumulative counts, where ``tp`` and ``fp`` are the positives and negatives at or above each threshold."""
    return ChunkedSeries.of_result(
        counts, keys, ["falling"], history=history
    ).accumulate(
        point_no=running_sum(F.lit(1)),
        tp=running_sum("hits"),
        fp=running_sum("misses"),
        positives=running_sum("hits", "all"),
        negatives=running_sum("misses", "all"),
    )


def _normalize_by_pairs(total: Column) -> Column:
    return F.try_divide(total, F.max("positives").cast("double") * F.max("negatives"))


def _normalize_by_positives(total: Column) -> Column:
    return F.when(F.max("negatives") > 0, F.try_divide(total, F.max("positives")))


def _auc_aggregates(precision: Column) -> list[Column]:
    positive_count = F.col("hits")
    return [
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        _normalize_by_pairs(
            F.sum(F.col("misses") * (F.col("tp") - positive_count / 2))
        ).alias("auc"),
        _normalize_by_positives(F.sum(positive_count * precision)).alias(
            "avg_precision"
        ),
    ]


def ranking_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, ROC AUC (ties count as 0.5) and average precision. Both metrics require both classes."""
    counts = _counts_by_descending_score(predictions, keys).to_frame()
    return counts.groupBy(*keys).agg(*_auc_aggregates(F.expr("tp / (tp + fp)")))


def approximate_ranking_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    auc_tolerance: float = AUC_TOLERANCE,
    precision_tolerance: float = PRECISION_TOLERANCE,
) -> DataFrame:
    """Approximate :func:`ranking_metrics` from a score histogram, guaranteed to be within the given tolerances.

    Only the ordering within each bin is unknown, so the best-case and worst-case orderings bound the error.
    The rare groups whose scores are too tightly clustered to meet the tolerances fall back to exact computation.
    """
    descending_bin = (-F.floor(F.asinh("y_prob") * _BINS_PER_UNIT)).alias("falling")
    has_mixed_scores = (F.min("y_prob") < F.max("y_prob")).alias("mixed")
    bins = _with_cumulative_counts(
        _filter_valid_predictions(predictions)
        .groupBy(*keys, descending_bin)
        .agg(*_class_counts(), has_mixed_scores),
        keys,
    ).to_frame()

    positive_count, negative_count, tp, fp = map(F.col, ("hits", "misses", "tp", "fp"))
    max_precision = ratio_or_zero(
        tp, tp + fp - F.when(F.col("mixed"), negative_count).otherwise(0)
    )
    min_tp = F.when(F.col("mixed"), tp - positive_count + 1).otherwise(tp)
    min_precision = min_tp / (min_tp + fp)
    auc_error = _normalize_by_pairs(
        F.sum(F.when(F.col("mixed"), positive_count / 2 * negative_count))
    )
    precision_error = _normalize_by_positives(
        F.sum(positive_count * (max_precision - min_precision) / 2)
    )
    exceeds_tolerance = F.coalesce(
        (auc_error > auc_tolerance) | (precision_error > precision_tolerance),
        F.lit(False),
    )
    estimates = bins.groupBy(*keys).agg(
        *_auc_aggregates((max_precision + min_precision) / 2),
        exceeds_tolerance.alias("too_coarse"),
    )

    estimates, observed = store_and_observe(
        checkpoint, estimates, too_coarse=F.count_if("too_coarse")
    )
    valid_estimates = estimates.filter("NOT too_coarse").drop("too_coarse")
    if not observed["too_coarse"]:
        return valid_estimates
    if keys:
        fallback_groups = prepare_lookup_table(
            estimates.filter("too_coarse").select(*keys)
        )
        predictions = join_null_safe(predictions, fallback_groups, keys, "left_semi")
    return valid_estimates.unionByName(ranking_metrics(predictions, keys))


def precision_recall_curve(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    counts = (
        _counts_by_descending_score(predictions, keys)
        .to_frame()
        .filter("positives > 0")
    )
    return counts.selectExpr(
        *keys,
        "point_no",
        "threshold",
        "tp + fp AS flagged",
        "tp / (tp + fp) AS positive_precision",
        "tp / positives AS positive_recall",
    )


def roc_curve(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve from the origin (point 0), dropping intermediate points between two equal steps."""
    counts = _counts_by_descending_score(predictions, keys, history=1)
    # A corner can only be detected from the following step, so each row decides whether to emit the previous point.
    point = F.struct(
        "falling", "threshold", "tp", "fp", (F.col("point_no") == 1).alias("is_first")
    )
    step = F.struct("hits", "misses")
    prev_is_corner = (F.col("point_no") == 2) | (
        step != F.lag(step).over(counts.window)
    )
    is_last = F.expr("tp + fp = positives + negatives")
    emitted_points = F.array_compact(
        F.array(
            F.when(prev_is_corner, F.lag(point).over(counts.window)),
            F.when(is_last, point),
        )
    )
    corners = (
        counts.with_columns({"chosen": emitted_points})
        .to_frame()
        .filter("positives > 0 AND negatives > 0")
        .select(*keys, "positives", "negatives", F.inline("chosen"))
    )
    numbered = (
        ChunkedSeries.of_result(corners, keys, ["falling"])
        .accumulate(point_no=running_sum(F.lit(1)))
        .to_frame()
    )
    corner_sql = (
        "struct(point_no, threshold, fp / negatives AS fpr, tp / positives AS tpr)"
    )
    origin_sql = "struct(0L AS point_no, 0D AS threshold, 0D AS fpr, 0D AS tpr)"
    return numbered.selectExpr(
        *keys,
        f"inline(if(is_first, array({origin_sql}, {corner_sql}), array({corner_sql})))",
    )
