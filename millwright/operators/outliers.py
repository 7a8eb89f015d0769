"""Outlier detection and replacement using IQR bounds and z-scores."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.statistics import iqr_fences, sample_std
from millwright.functions.values import column, finite, coalesce_zero
from millwright.operators.quantiles import is_in_bottom_k, as_fraction, quantiles
from millwright.operators.series import ChunkedSeries
from millwright.session import run_concurrently

OutlierBounds = Mapping[str, tuple[float, float]]

ANOMALY, NORMAL = -1, 1


def fit_iqr_bounds(df: DataFrame, cols: Sequence[str]) -> OutlierBounds:
    return bounds_from_quartiles(quantiles(df, cols, [0.25, 0.75]))


def bounds_from_quartiles(
    quartiles: Mapping[str, Sequence[float] | None],
) -> OutlierBounds:
    """Compute each column's IQR bounds. Columns with no values are unbounded."""
    return {
        name: iqr_fences(*q1_q3) if q1_q3 else (-math.inf, math.inf)
        for name, q1_q3 in quartiles.items()
    }


def outlier_conditions(bounds: OutlierBounds) -> dict[str, Column]:
    """Return a predicate per column that is true for finite values strictly outside its bounds."""
    return {
        name: F.coalesce(~finite(name).between(*col_bounds), F.lit(False))
        for name, col_bounds in bounds.items()
    }


def zscores(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Return each column's absolute z-score over the whole DataFrame; null for missing values and constant columns."""
    moments = df.agg(
        *(F.array(F.avg(finite(name)), sample_std(finite(name))) for name in cols)
    ).first()
    return {
        name: F.abs(finite(name) - mean) / std if std else F.lit(None).cast("double")
        for name, (mean, std) in zip(cols, moments, strict=True)
    }


def list_outliers(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    methods: Sequence[str] = ("zscore", "iqr"),
    threshold: float = 3.0,
) -> DataFrame:
    """Return one row per value that any of ``methods`` detects as an outlier, with a ``by_<method>`` flag for each."""

    def detect_by_zscore() -> dict[str, list[Column]]:
        return {
            name: [
                score.alias("zscore"),
                F.coalesce(score > threshold, F.lit(False)).alias("by_zscore"),
            ]
            for name, score in zscores(df, value_cols).items()
        }

    def detect_by_iqr() -> dict[str, list[Column]]:
        return {
            name: [is_outlier.alias("by_iqr")]
            for name, is_outlier in outlier_conditions(
                fit_iqr_bounds(df, value_cols)
            ).items()
        }

    detectors = {"zscore": detect_by_zscore, "iqr": detect_by_iqr}
    if not methods or not set(methods) <= set(detectors):
        raise ValueError(
            f"Outlier methods must be among {', '.join(detectors)}, not {methods!r}"
        )
    results = run_concurrently(
        df.sparkSession, [detectors[method] for method in methods]
    )
    sensor_structs = [
        F.struct(
            F.lit(name).alias("sensor"),
            column(name).alias("sensor_value"),
            *(expr for result in results for expr in result[name]),
        )
        for name in value_cols
    ]
    return df.select(*id_cols, F.inline(F.array(*sensor_structs))).filter(
        " OR ".join(f"by_{method}" for method in methods)
    )


def forward_fill_outliers(
    df: DataFrame,
    bounds: OutlierBounds,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Replace each outlier with the previous in-bounds value in its series, or with null if there is none."""
    series = ChunkedSeries.of(
        nullify_outliers(df, bounds), keys, order_by, row_count=row_count
    )
    return series.forward_fill(list(bounds)).to_frame()


def nullify_outliers(df: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Replace values outside their column's bounds with null."""
    return df.withColumns(
        {
            name: F.when(~is_outlier, column(name))
            for name, is_outlier in outlier_conditions(bounds).items()
        }
    )


def flag_anomalies(
    df: DataFrame, id_col: str, cols: Sequence[str], contamination: float
) -> DataFrame:
    """Flag the top ``contamination`` fraction of rows (rounded down) by ``extremeness``, the max absolute z-score."""
    scores = [coalesce_zero(score) for score in zscores(df, cols).values()]
    scored_df = df.withColumn("extremeness", F.greatest(F.lit(0.0), *scores))
    fraction = as_fraction(contamination)
    is_anomaly = is_in_bottom_k(
        scored_df,
        [-F.col("extremeness"), column(id_col)],
        lambda row_count: math.floor(row_count * fraction),
    )
    return scored_df.withColumn(
        "anomaly_flag", F.when(is_anomaly, ANOMALY).otherwise(NORMAL)
    )
