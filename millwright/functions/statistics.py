"""Statistical functions with no built-in Spark equivalent."""

from __future__ import annotations

import math
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.values import column

Number = TypeVar("Number", float, Column)

IQR_FACTOR = 1.5

# Number of terms in the truncated Kolmogorov series, and the argument below which it is approximated as 1.
_KOLMOGOROV_TERMS = 100
_KOLMOGOROV_FLOOR = 0.2


def is_constant(value: Column | str) -> Column:
    """Aggregate: check whether all non-null values are equal. Avoids variance, which rounding can make nonzero."""
    return F.min(column(value)) == F.max(column(value))


def sample_std(value: Column | str) -> Column:
    """Aggregate: return the sample standard deviation, exactly 0 for equal values and null for fewer than two."""
    value = column(value)
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


def iqr_fences(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return Tukey's lower and upper outlier fences."""
    margin = (q3 - q1) * IQR_FACTOR
    return q1 - margin, q3 + margin


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def logistic(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def relative_change(old: Column, new: Column) -> Column:
    """Return ``(new - old) / old``. If ``old`` is 0, return 0 when unchanged and infinity when changed."""
    return (
        F.when(old != 0, (new - old) / old)
        .when(old == new, 0.0)
        .when(old != new, math.inf)
    )


def ks_p_value(statistic: Column, old_count: Column, new_count: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    scaled = statistic * F.sqrt(
        F.try_divide(old_count.cast("double") * new_count, old_count + new_count)
    )
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + (k % 2 * 2 - 1) * F.exp(-2 * k * k * scaled * scaled),
        lambda acc: clip(2 * acc, 0.0, 1.0),
    )
    return F.when(scaled < _KOLMOGOROV_FLOOR, 1.0).otherwise(series)
