"""Convert model scores to alarms, rescaled margins and risk levels."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.statistics import clip
from millwright.functions.values import column, finite
from millwright.operators.frames import join_null_safe, prepare_lookup_table
from millwright.operators.quantiles import grouped_quantiles, quantiles
from millwright.schemas import PREDICTION, PROBABILITY

ALARM_THRESHOLD = 0.5
RISK_LEVELS = 5

# Avoids division by zero when all margins are equal.
_MARGIN_EPSILON = 1e-9


def with_alarm(scored: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    return scored.withColumn(PREDICTION, (F.col(PROBABILITY) >= threshold).cast("int"))


def rescaled_margin(frame: DataFrame, margin_column: str) -> Column:
    """Min-max scale the margin over the batch, as a proxy for a probability."""
    low, high = (
        frame.agg(F.min(margin_column), F.max(margin_column)).na.fill(0.0).first()
    )
    return (column(margin_column) - low) / (high - low + _MARGIN_EPSILON)


def with_risk_levels(
    frame: DataFrame,
    probability_column: str = PROBABILITY,
    levels: int = RISK_LEVELS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``risk_level`` by quantile binning over the whole batch, or per group if ``keys`` is given.

    Duplicate bin edges are dropped, merging their levels. If only one level remains, equal-width bins over
    [0, 1] are used instead.
    """
    if levels < 1:
        raise ValueError(f"There must be at least one risk level, not {levels}")
    quantile_probs = [Fraction(i, levels) for i in range(levels + 1)]
    uniform_edges = [float(p) for p in quantile_probs]
    clipped = frame.withColumn("_chance", clip(finite(probability_column), 0.0, 1.0))
    if keys:
        quantiles_by_group = grouped_quantiles(clipped, keys, "_chance", quantile_probs)
        edges = quantiles_by_group.select(
            *keys, _inner_bin_edges(F.col("quantiles"), uniform_edges).alias("_edges")
        )
        clipped = join_null_safe(clipped, prepare_lookup_table(edges), keys)
    else:
        quantile_edges = quantiles(clipped, ["_chance"], quantile_probs)["_chance"]
        clipped = clipped.withColumn(
            "_edges",
            _inner_bin_edges(F.lit(quantile_edges or uniform_edges), uniform_edges),
        )
    above_edge_flags = (
        F.when(F.get("_edges", i) < F.col("_chance"), 1).otherwise(0)
        for i in range(levels - 1)
    )
    level = F.when(F.col("_chance").isNotNull(), sum(above_edge_flags, F.lit(1)))
    return clipped.withColumn("risk_level", level).drop("_chance", "_edges")


def _inner_bin_edges(quantile_edges: Column, uniform_edges: list[float]) -> Column:
    distinct_edges = F.array_distinct(quantile_edges)
    edges = F.when(F.size(distinct_edges) > 2, distinct_edges).otherwise(
        F.lit(uniform_edges)
    )
    return F.slice(edges, 2, F.size(edges) - 2)
