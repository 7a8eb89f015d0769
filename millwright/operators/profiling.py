"""Descriptive statistics for tables, in long format: one row per column, category or bin."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.sql_text import quoted
from millwright.functions.statistics import iqr_fences, sample_std
from millwright.functions.values import column, finite, coalesce_zero
from millwright.operators.frames import (
    unpivot_finite_values,
    join_null_safe,
    prepare_lookup_table,
    union_by_name,
)
from millwright.operators.quantiles import quantiles
from millwright.workspace import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
HISTOGRAM_BINS = 30

# Sketch sizes: a rank error of at most 1/2000, and distinct counts within about one percent.
_QUANTILE_ACCURACY = 2000
_DISTINCT_SKETCH_BITS = 14


def _is_missing_sql(name: str, dtype: str) -> str:
    return f"({quoted(name)} IS NULL" + (
        f" OR isnan({quoted(name)}))" if dtype in ("double", "float") else ")"
    )


def count_missing_per_row(frame: DataFrame, names: Sequence[str]) -> Column:
    """Count the null or NaN values in each row across the given columns."""
    dtypes = dict(frame.dtypes)
    return F.expr(
        f"size(array_remove(array({', '.join(_is_missing_sql(name, dtypes[name]) for name in names)}), false))"
    )


def missing_report(frame: DataFrame) -> DataFrame:
    """Count missing (null or NaN) and infinite values per column, along with table-level totals."""
    null_counts = {
        name: F.count_if(F.expr(_is_missing_sql(name, dtype)))
        for name, dtype in frame.dtypes
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_counts[name].alias("null_count"),
            F.count_if(
                F.abs(column(name)) == float("inf")
                if dtype in ("double", "float")
                else F.lit(False)
            ).alias("infinite_count"),
        )
        for name, dtype in frame.dtypes
    ]
    total_nulls = reduce(operator.add, null_counts.values())
    summary = frame.agg(
        F.array(*column_stats).alias("columns"), total_nulls.alias("table_null_count")
    )
    has_nulls = (F.col("table_null_count") > 0).alias("table_has_nulls")
    return summary.select(F.inline("columns"), "table_null_count", has_nulls)


def numeric_profile(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Profile each column's finite values: count, missing rate, mean, standard deviation, range and exact quartiles."""
    quartiles = quantiles(frame, names, QUARTILES)

    def build_column_stats(name: str) -> Column:
        value = finite(name).cast("double")
        q1, median, q3 = (
            F.lit(quartile).cast("double")
            for quartile in quartiles[name] or [None] * len(QUARTILES)
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.try_divide(F.count("*") - F.count(value), F.count("*")).alias(
                "missing_share"
            ),
            F.avg(value).alias("mean_value"),
            sample_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            q1.alias("q1"),
            median.alias("median_value"),
            q3.alias("q3"),
            F.max(value).alias("max_value"),
        )

    return frame.agg(F.array(*map(build_column_stats, names)).alias("features")).select(
        F.inline("features")
    )


def unpivot_categories(
    frame: DataFrame, id_columns: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Cast the columns in ``names`` to strings and unpivot them into ``feature`` and ``category``."""
    as_strings = frame.select(
        *id_columns, *(column(name).cast("string").alias(name) for name in names)
    )
    return as_strings.unpivot(list(id_columns), None, "feature", "category")


def categorical_profile(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each category's share of its column's non-null rows, plus the column's null rate and cardinality."""
    counts = checkpoint(
        unpivot_categories(frame, [], names).groupBy("feature", "category").count()
    )
    row_count = F.col("count")
    is_not_null = F.col("category").isNotNull()
    column_stats = counts.groupBy("feature").agg(
        F.sum(F.when(is_not_null, row_count)).alias("known_rows"),
        (
            coalesce_zero(F.sum(F.when(~is_not_null, row_count))) / F.sum(row_count)
        ).alias("missing_share"),
        F.count("category").alias("category_count"),
    )
    joined = counts.filter(is_not_null).join(F.broadcast(column_stats), "feature")
    share = (row_count / F.col("known_rows")).alias("share")
    return joined.select(
        "feature",
        "category",
        row_count.alias("row_count"),
        share,
        "missing_share",
        "category_count",
    )


def histograms(
    frame: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    num_bins: int | Column = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram per group and column, each over its own value range, including empty bins.

    ``num_bins`` is a fixed bin count or an aggregate expression such as :func:`automatic_bins`.
    """
    group_keys = [*keys, "feature"]
    values = unpivot_finite_values(frame, keys, names)
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    range_aggs = {
        "low": min_value - padding,
        "high": max_value + padding,
        "bins": F.lit(num_bins).cast("int"),
    }
    ranges = prepare_lookup_table(
        values.groupBy(group_keys).agg(
            *(expr.alias(name) for name, expr in range_aggs.items())
        )
    )

    low = F.col("low")
    span = F.col("high") - F.col("low")
    num_bins = F.col("bins")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor(F.try_divide(num_bins * (F.col("value") - low), span)) + 1, num_bins
    ).cast("int")
    binned = join_null_safe(values, ranges, group_keys).withColumn(
        "bin_no", assigned_bin
    )
    all_bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), num_bins)))
    counts = (
        union_by_name([binned, all_bins])
        .groupBy(*group_keys, *range_aggs, bin_no)
        .agg(F.count("value").alias("value_count"))
    )
    lower = low + (bin_no - 1) * span / num_bins
    upper = low + bin_no * span / num_bins
    return counts.select(
        *group_keys,
        bin_no,
        lower.alias("lower_edge"),
        upper.alias("upper_edge"),
        "value_count",
    )


def automatic_bins(interquartile_ranges: Mapping[str, float]) -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    iqr = F.create_map(
        *(F.lit(item) for pair in interquartile_ranges.items() for item in pair)
    )[F.col("feature")]
    count = F.count("value")
    span = F.max("value") - F.min("value")
    sturges = F.length(F.bin(count - 1)) + 1
    freedman_diaconis = F.ceil(
        F.least(2 * F.sqrt(count), F.try_divide(span * count ** (1 / 3), 2 * iqr))
    )
    return F.when(span > 0, F.greatest(sturges, freedman_diaconis)).otherwise(1)


def approximate_profile(
    frame: DataFrame, keys: Sequence[str], names: Sequence[str], entity_column: str
) -> DataFrame:
    """Estimate quartiles, outlier fences and the distinct entity count per group and column in a single pass."""

    def build_column_stats(name: str) -> Column:
        value = finite(name)
        entity_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), column(entity_column)), _DISTINCT_SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("value_count"),
            F.percentile_approx(value, list(QUARTILES), _QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.hll_sketch_estimate(entity_sketch).alias("entity_count"),
        )

    summary = frame.groupBy(*keys).agg(
        F.array(*map(build_column_stats, names)).alias("features")
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(len(QUARTILES)))
    lower, upper = iqr_fences(q1, q3)
    quartile_stats = {
        "q1": q1,
        "median_value": median,
        "q3": q3,
        "lower_fence": lower,
        "upper_fence": upper,
    }
    return (
        summary.select(*keys, F.inline("features"))
        .filter("value_count > 0")
        .withColumns(quartile_stats)
        .select(*keys, "feature", "value_count", *quartile_stats, "entity_count")
    )
