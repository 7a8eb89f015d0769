"""Classification and regression metrics per group, from columns ``y_true`` and ``y_pred``.

All classification metrics derive from confusion matrix counts, so predictions are aggregated once and later
steps run on class-level data. A zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.statistics import is_constant
from millwright.functions.values import is_finite, coalesce_zero, ratio_or_zero

BINARY_CELLS = ("tp", "fp", "fn", "tn")
CLASS_METRICS = ("precision", "recall", "f1")


def deduplicate_by_id(log_df: DataFrame, id_col: str, *cols: str) -> DataFrame:
    """Select ``id_col`` and ``cols`` from a log, dropping exact duplicates caused by at-least-once delivery."""
    return log_df.select(id_col, *cols).distinct()


def confusion_cells(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per observed pair of actual and predicted class, ignoring rows where either is null."""
    labeled_df = predictions.filter("y_true IS NOT NULL AND y_pred IS NOT NULL")
    class_cols = [
        F.col("y_true").alias("actual_class"),
        F.col("y_pred").alias("predicted_class"),
    ]
    return labeled_df.groupBy(*keys, *class_cols).agg(F.count("*").alias("row_count"))


def confusion_matrix(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the dense confusion matrix over each group's classes, with 0 for unobserved pairs."""
    classes = F.array_union(
        F.collect_set("actual_class"), F.collect_set("predicted_class")
    )
    classes_df = (
        cells.groupBy(*keys)
        .agg(classes.alias("classes"))
        .withColumn("actual_class", F.explode("classes"))
    )
    class_pairs_df = classes_df.select(
        *keys, "actual_class", F.explode("classes").alias("predicted_class")
    )
    per_cell = cells.unionByName(class_pairs_df, allowMissingColumns=True).groupBy(
        class_pairs_df.columns
    )
    return per_cell.agg(coalesce_zero(F.sum("row_count")).alias("row_count"))


def _class_scores(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics. Each cell counts once for its actual class and once for its predicted class."""
    class_roles = F.explode(
        F.create_map(F.lit(True), "actual_class", F.lit(False), "predicted_class")
    )
    row_count = F.col("row_count")
    is_actual = F.col("as_actual")
    support, predicted_count = (
        coalesce_zero(F.sum(F.when(condition, row_count)))
        for condition in (is_actual, ~is_actual)
    )
    tp = coalesce_zero(
        F.sum(
            F.when(
                is_actual & (F.col("actual_class") == F.col("predicted_class")),
                row_count,
            )
        )
    )
    per_class = cells.select("*", class_roles.alias("as_actual", "class")).groupBy(
        *keys, "class"
    )
    return per_class.agg(
        ratio_or_zero(tp, predicted_count).alias("precision"),
        ratio_or_zero(tp, support).alias("recall"),
        ratio_or_zero(2 * tp, support + predicted_count).alias("f1"),
        support.alias("support"),
        tp.alias("correct"),
    )


def _weighted_mean(measure: str) -> Column:
    return F.sum(F.col(measure) * F.col("support")) / F.sum("support")


def class_report(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by their macro and weighted averages."""

    def build_report_row(
        class_name: Column, metric_func: Callable[[str], Column], support: Column
    ) -> list[Column]:
        metric_exprs = (
            metric_func(metric).alias(f"class_{metric}") for metric in CLASS_METRICS
        )
        return [class_name.alias("class_name"), *metric_exprs, support.alias("support")]

    scores_df = _class_scores(cells, keys)
    per_class_df = scores_df.select(
        *keys, *build_report_row(F.col("class").cast("string"), F.col, F.col("support"))
    )
    macro_avg = F.struct(*build_report_row(F.lit("macro avg"), F.avg, F.sum("support")))
    weighted_avg = F.struct(
        *build_report_row(F.lit("weighted avg"), _weighted_mean, F.sum("support"))
    )
    averages_df = (
        scores_df.groupBy(*keys)
        .agg(F.array(macro_avg, weighted_avg).alias("lines"))
        .select(*keys, F.inline("lines"))
    )
    return per_class_df.union(averages_df.dropna(subset="support"))


def weighted_metrics(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute sample size, accuracy, and support-weighted precision, recall and F1."""
    return (
        _class_scores(cells, keys)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("sample_size"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            *(
                _weighted_mean(metric).alias(f"weighted_{metric}")
                for metric in CLASS_METRICS
            ),
        )
    )


def binary_counts(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count true and false positives and negatives, treating any class above 0 as positive (a failure)."""
    actual_pos = F.col("actual_class") > 0
    pred_pos = F.col("predicted_class") > 0
    conditions = dict(
        zip(
            BINARY_CELLS,
            (
                actual_pos & pred_pos,
                ~actual_pos & pred_pos,
                actual_pos & ~pred_pos,
                ~actual_pos & ~pred_pos,
            ),
        )
    )
    counts = (
        coalesce_zero(F.sum(F.when(condition, F.col("row_count")))).alias(name)
        for name, condition in conditions.items()
    )
    return cells.groupBy(*keys).agg(*counts)


def positive_class_scores() -> dict[str, Column]:
    """Return precision, recall and F1 expressions for the positive class, over the output of :func:`binary_counts`."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return {
        "positive_precision": ratio_or_zero(tp, tp + fp),
        "positive_recall": ratio_or_zero(tp, tp + fn),
        "positive_f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute binary confusion counts, sample size, accuracy and positive-class scores."""
    sample_size = F.expr(" + ".join(BINARY_CELLS))
    overall_metrics = {
        "sample_size": sample_size,
        "accuracy": F.try_divide(F.col("tp") + F.col("tn"), sample_size),
    }
    return binary_counts(cells, keys).withColumns(
        overall_metrics | positive_class_scores()
    )


def regression_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 over finite pairs. For constant ``y_true``, R2 is 1 for a perfect fit, else 0."""
    error = F.col("y_true") - F.col("y_pred")
    mse = F.avg(error * error)
    r2 = F.when(is_constant("y_true"), (mse == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop("y_true"))
    )
    return (
        predictions.filter(is_finite("y_true") & is_finite("y_pred"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sample_size"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.when(F.count("*") > 1, r2).alias("r2"),
        )
    )
