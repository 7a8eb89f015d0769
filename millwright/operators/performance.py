"""Performance metrics for deployed models and comparison against their baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.times import week_start
from millwright.functions.values import is_finite
from millwright.operators.frames import (
    unpivot_finite_values,
    existing_columns,
    combine_by_key,
)
from millwright.operators.metrics import (
    CLASS_METRICS,
    binary_metrics,
    confusion_cells,
    deduplicate_by_id,
    regression_metrics,
    weighted_metrics,
)
from millwright.operators.ranking import ranking_metrics
from millwright.workspace import materialize

DEGRADATION_THRESHOLD = 0.1

# Metrics where lower is better.
ERROR_METRICS = ("mse", "rmse", "mae")


def labelled_predictions(prediction_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return predictions with non-null ``y_true`` and ``y_pred``, deduplicated by ``prediction_id``."""
    labelled = prediction_log.filter("y_true IS NOT NULL AND y_pred IS NOT NULL")
    return deduplicate_by_id(
        labelled, "prediction_id", *keys, "y_true", "y_pred", "y_prob"
    )


def classifier_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute weighted metrics and the confusion matrix per group, plus ``auc_roc`` for groups with only 0/1 labels."""
    predictions = materialize(predictions.select(*keys, "y_true", "y_pred", "y_prob"))
    cells = confusion_cells(predictions, keys)
    confusion = cells.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct("actual_class", "predicted_class", "row_count"))
        ).alias("confusion"),
        F.every(F.col("actual_class").isin(0, 1)).alias("is_binary"),
    )
    auc_metrics = ranking_metrics(predictions, keys).select(*keys, "auc")
    combined = combine_by_key(
        keys, weighted_metrics(cells, keys), confusion, auc_metrics
    )
    return combined.withColumn(
        "auc_roc", F.when(F.col("is_binary"), F.col("auc"))
    ).drop("is_binary", "auc")


def alarm_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, failure-class metrics, ``auc`` and ``pr_auc`` per group of 0/1 predictions.

    ``predictions`` is read twice, so materialize it first if it is expensive to compute.
    """
    auc_metrics = ranking_metrics(predictions, keys).select(
        *keys, "auc", F.col("avg_precision").alias("pr_auc")
    )
    return combine_by_key(
        keys, binary_metrics(confusion_cells(predictions, keys), keys), auc_metrics
    )


def monitored_metrics(
    prediction_log: DataFrame, forecast_log: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return classification and regression metrics per group in long format (``metric``, ``value``)."""
    classification = classifier_metrics(
        labelled_predictions(prediction_log, keys), keys
    ).withColumnsRenamed({f"weighted_{metric}": metric for metric in CLASS_METRICS})
    regression = regression_metrics(
        deduplicate_by_id(forecast_log, "forecast_id", *keys, "y_true", "y_pred"), keys
    )
    return unpivot_finite_values(
        classification, keys, ["accuracy", *CLASS_METRICS, "auc_roc"], "metric"
    ).unionByName(
        unpivot_finite_values(regression, keys, [*ERROR_METRICS, "r2"], "metric")
    )


def compare_metric(
    metric: Column, current: Column, baseline: Column, threshold: float
) -> Column:
    """Return a struct comparing a metric to its baseline. A negative ``difference`` always means worse performance."""
    difference = F.when(metric.isin(*ERROR_METRICS), baseline - current).otherwise(
        current - baseline
    )
    relative_difference = F.when(baseline == 0, math.inf).otherwise(
        difference / baseline
    )
    return F.struct(
        metric.alias("metric"),
        baseline.alias("baseline"),
        current.alias("current_value"),
        difference.alias("difference"),
        relative_difference.alias("relative_difference"),
        ((difference < 0) & (F.abs(relative_difference) > threshold)).alias("degraded"),
    )


def compare_to_baselines(
    metrics: DataFrame,
    baselines: DataFrame,
    keys: Sequence[str],
    threshold: float = DEGRADATION_THRESHOLD,
) -> DataFrame:
    """Apply :func:`compare_metric` to each metric with a finite baseline and flag groups with any degraded metric."""
    comparison = compare_metric(
        F.col("metric"), F.col("value"), F.col("baseline"), threshold
    ).alias("verdict")
    compared = metrics.join(
        baselines.filter(is_finite("baseline")), ["model_id", "metric"]
    ).select(*keys, comparison)
    has_degradation = (
        F.max("verdict.degraded")
        .over(Window.partitionBy(*keys))
        .alias("has_degradation")
    )
    return compared.select(*keys, "verdict.*", has_degradation)


def weekly_trend(
    history: DataFrame, baselines: DataFrame, metric: str = "f1"
) -> DataFrame:
    """Aggregate a built-in or custom metric by model, dataset and week, and join the model's baseline."""
    field = f"weighted_{metric}" if metric in CLASS_METRICS else metric
    value = F.get(
        F.filter("custom_metrics", lambda entry: entry["metric"] == metric), 0
    )["amount"]
    for struct_name in existing_columns(history, ["metrics", "errors"]):
        if field in history.schema[struct_name].dataType.names:
            value = F.col(struct_name)[field]
    week = week_start("recorded_at").alias("week_start")
    weekly_groups = history.filter(is_finite(value)).groupBy(
        "model_id", "dataset_name", week
    )
    summary = weekly_groups.agg(
        F.count("*").alias("record_count"),
        F.avg(value).alias(f"mean_{metric}"),
        F.min(value).alias(f"min_{metric}"),
        F.max(value).alias(f"max_{metric}"),
    )
    metric_baselines = baselines.filter(
        (F.col("metric") == metric) & is_finite("baseline")
    ).select("model_id", "baseline")
    return summary.join(metric_baselines, "model_id", "left")
