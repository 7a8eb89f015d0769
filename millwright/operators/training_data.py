"""Numeric model inputs from labelled tables: leakage removal, alignment, class balance and feature ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.parsing import parse_number
from millwright.functions.sql_text import finite_or_default, quoted
from millwright.functions.statistics import is_constant
from millwright.functions.values import column, coalesce_zero
from millwright.operators.frames import (
    unpivot_finite_values,
    numeric_columns,
    require_columns,
)
from millwright.schemas import LABEL, MACHINE_ID, MACHINE_TYPE, READING_ID, SPLIT

TARGET = "failure_within_24h"

# Columns that are only known once the failure has happened.
LEAKAGE_COLUMNS = ("failure_soon", "failure_within_24h", "time_to_failure")
LEAKAGE_PREFIXES = ("next_failure_", "component_affected")

# Columns that identify or describe a row, and are never used as features.
METADATA_COLUMNS = (
    READING_ID,
    "sample_id",
    "request_id",
    MACHINE_ID,
    MACHINE_TYPE,
    "operator_note",
    LABEL,
    SPLIT,
)


def feature_names(
    df: DataFrame, target: str = TARGET, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the numeric and boolean columns that can be used as features to predict ``target``."""
    require_columns(df, [target], "the labelled table")
    candidates = numeric_columns(
        df, {target, *LEAKAGE_COLUMNS, *METADATA_COLUMNS, *exclude}
    )
    return [name for name in candidates if not name.startswith(LEAKAGE_PREFIXES)]


def candidate_features(df: DataFrame) -> list[str]:
    """Return the columns of new data that can be matched to a model's features."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    usable_cols = string_cols.union(numeric_columns(df)).difference(METADATA_COLUMNS)
    return [name for name in df.columns if name in usable_cols]


def aligned_features(df: DataFrame, features: Sequence[str | None]) -> list[Column]:
    """Return each feature as a double, in the given order. Absent columns and missing or unparseable values become 0."""
    available_cols = set(candidate_features(df))
    dtypes = dict(df.dtypes)

    def build_feature_expr(name: str | None) -> Column:
        if name not in available_cols:
            return F.lit(0.0)
        return (
            coalesce_zero(parse_number(name))
            if dtypes[name] == "string"
            else F.expr(finite_or_default(name, "0D"))
        )

    return [build_feature_expr(name) for name in features]


def to_binary_label(target: str) -> Column:
    """Return 1 where the target is 1 or true, and 0 otherwise, including for nulls."""
    return F.expr(f"if(try_cast({quoted(target)} AS double) = 1, 1, 0)").alias(LABEL)


def build_model_matrix(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_cols``, the aligned features and the binary label."""
    require_columns(df, [target], "the labelled table")
    feature_exprs = (
        expr.alias(name)
        for name, expr in zip(features, aligned_features(df, features), strict=True)
    )
    return df.select(
        *map(column, passthrough_cols), *feature_exprs, to_binary_label(target)
    )


def class_balance(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, share, balanced class weight and positive class weight per group and label."""
    group_window = Window.partitionBy(*keys)
    row_count = F.col("row_count")
    total = F.sum("row_count").over(group_window)
    negatives, positives = (
        F.sum(F.when(F.col(LABEL) == label, row_count)).over(group_window)
        for label in (0, 1)
    )
    counts_df = df.groupBy(*keys, LABEL).agg(F.count("*").alias("row_count"))
    return counts_df.withColumns(
        {
            "share": row_count / total,
            "balanced_weight": total / (F.count("*").over(group_window) * row_count),
            "positive_weight": F.coalesce(
                coalesce_zero(negatives) / positives, F.lit(1.0)
            ),
        }
    )


def select_k_best(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Rank features by their one-way ANOVA F statistic between the labels, and flag the top ``k``."""
    per_class = unpivot_finite_values(df, [LABEL], features).groupBy("feature", LABEL)
    moments_df = per_class.agg(
        F.count("*").alias("rows"),
        F.avg("value").alias("mean"),
        F.when(is_constant("value"), 0.0)
        .otherwise(F.var_pop("value"))
        .alias("variance"),
    )
    row_count = F.col("rows")
    mean = F.col("mean")
    feature_window = Window.partitionBy("feature")
    mean_square_between = F.try_divide(
        F.sum(row_count * F.col("offset") ** 2), F.count("*") - 1
    )
    mean_square_within = F.try_divide(
        F.sum(row_count * F.col("variance")), F.sum(row_count) - F.count("*")
    )
    statistics_df = (
        moments_df.withColumn(
            "offset",
            mean
            - F.sum(row_count * mean).over(feature_window)
            / F.sum(row_count).over(feature_window),
        )
        .groupBy("feature")
        .agg(F.try_divide(mean_square_between, mean_square_within).alias("f_statistic"))
    )
    features_df = df.sparkSession.tvf.explode(F.lit(list(features))).toDF("feature")
    ranking = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("f_statistic"), "feature")
    )
    return features_df.join(statistics_df, "feature", "left").withColumns(
        {"ranking": ranking, "selected": ranking <= k}
    )
