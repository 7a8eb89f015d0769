"""Lag and sliding-window features for each reading. Windows are row-based, not time-based.

All functions expect missing values to be null. Lags are plain window functions. Sliding windows run in
NumPy over Arrow batches of the sorted chunks: Spark has no Fourier transform, and it re-aggregates every
sliding frame for each row, which costs several times more than the round trip to Python.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from millwright.functions.sql_text import quoted
from millwright.functions.values import column, coalesce_zero, ratio_or_zero
from millwright.operators.series import ChunkedSeries
from millwright.session import register_module_by_value

register_module_by_value(__name__)

WINDOW_SIZES = (5, 10, 30)
LAGS = (1, 3, 5, 10)
ANOMALY_WINDOW = 20
SPECTRUM_WINDOW = 50
ROLLING_STATISTICS = ("mean", "std", "min", "max")

# A numeric column with any of these in its name is an id, a time, a label, a code or a principal component.
NON_MEASURE_SUBSTRINGS = ("_id", "timestamp", "failure", "encoded", "component")


@dataclass(frozen=True)
class SlidingFeatureSpec:
    """Features computed from a column's current and ``reach`` preceding values, named by groups of ``suffixes``.

    ``compute`` takes a matrix whose row k holds the values at lag k, and the number of preceding rows actually
    available in each row's series. It returns one array per suffix.
    """

    reach: int
    suffixes: Sequence[Sequence[str]]
    compute: Callable[[np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class RollingWindowSpec:
    """Which rows a rolling window covers, and how incomplete windows are handled."""

    includes_current: bool = True
    lone_value_has_zero_std: bool = False
    zero_unless_complete: bool = False


UP_TO_CURRENT = RollingWindowSpec()
PAST_ONLY = RollingWindowSpec(includes_current=False)
COMPLETE_ONLY = RollingWindowSpec(zero_unless_complete=True)


def with_lags(
    series: ChunkedSeries, columns: Sequence[str], lags: Sequence[int] = LAGS
) -> ChunkedSeries:
    """Add ``<name>_lag_<k>``, the value k rows back."""
    series.require_history(max(lags, default=0))
    window = series.window
    lagged = {
        f"{name}_lag_{k}": F.lag(column(name), k).over(window)
        for k in lags
        for name in columns
    }
    return series.with_columns(lagged)


def with_changes(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    *,
    zero_if_undefined: bool = False,
) -> DataFrame:
    """Add absolute and relative change columns after each lag column created by :func:`with_lags`."""
    features = {}
    for k in lags:
        for name in columns:
            current = quoted(name)
            previous = quoted(f"{name}_lag_{k}")
            features[f"{name}_lag_{k}"] = previous
            features[f"{name}_change_{k}"] = f"{current} - {previous}"
            features[f"{name}_pct_change_{k}"] = (
                f"try_divide({current} - {previous}, {previous})"
            )
    template = "coalesce({}, 0D) AS {}" if zero_if_undefined else "{} AS {}"
    passthrough_cols = [quoted(name) for name in df.columns if name not in features]
    return df.selectExpr(
        *passthrough_cols,
        *(template.format(expr, quoted(name)) for name, expr in features.items()),
    )


def trailing_zscores(
    series: ChunkedSeries,
    columns: Sequence[str],
    size: int = ANOMALY_WINDOW,
    along_with: Sequence[SlidingFeatureSpec] = (),
) -> DataFrame:
    """Add ``<name>_zscore``, the absolute z-score over the last ``size`` values; null if any is missing or all are equal."""
    return _with_sliding_features(
        series,
        columns,
        *along_with,
        SlidingFeatureSpec(size - 1, [["zscore"]], _compute_zscore),
    )


def measure_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric columns (including integers, not booleans) whose names contain no :data:`NON_MEASURE_SUBSTRINGS`."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name
        for name in numeric_cols
        if name not in exclude
        and not any(substring in name for substring in NON_MEASURE_SUBSTRINGS)
    ]


def anomaly_columns(columns: Sequence[str]) -> list[str]:
    return [*(f"{name}_anomaly" for name in columns), "anomaly_score"]


def anomaly_scores(
    series: ChunkedSeries,
    columns: Sequence[str] | None = None,
    size: int = ANOMALY_WINDOW,
    along_with: Sequence[SlidingFeatureSpec] = (),
) -> DataFrame:
    """Add ``<name>_anomaly``, the trailing z-score or 0 if undefined, and their mean as ``anomaly_score``.

    Per-column scores are null for a series shorter than the window. ``columns`` defaults to all
    :func:`measure_columns`. The features in ``along_with`` are computed in the same pass.
    """
    if columns is None:
        columns = measure_columns(series.to_frame(), [*series.keys, *series.order])
    # Each chunk of a split series includes the full lookback, so only an unsplit series can be too short.
    chunk_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series = series.with_columns(
        {"_long_enough": F.count(F.lit(1)).over(chunk_window) >= size}
    )
    scores = {
        f"{name}_anomaly": F.when(
            F.col("_long_enough"), coalesce_zero(f"{name}_zscore")
        )
        for name in columns
    }
    return (
        trailing_zscores(series, columns, size, along_with)
        .withColumns(scores)
        .withColumn(
            "anomaly_score",
            ratio_or_zero(sum(map(column, scores), F.lit(0.0)), F.lit(len(scores))),
        )
        .drop("_long_enough", *(f"{name}_zscore" for name in columns))
    )


def rolling_statistics(
    series: ChunkedSeries,
    columns: Sequence[str],
    sizes: Sequence[int] = WINDOW_SIZES,
    style: RollingWindowSpec = UP_TO_CURRENT,
) -> DataFrame:
    """Add ``<name>_rolling_<mean|std|min|max>_<size>``. Nulls are ignored, and std is the sample standard deviation."""
    return (
        _with_sliding_features(series, columns, rolling(sizes, style))
        if sizes
        else series.to_frame()
    )


def rolling(sizes: Sequence[int], style: RollingWindowSpec) -> SlidingFeatureSpec:
    suffixes = [
        [f"rolling_{statistic}_{size}" for statistic in ROLLING_STATISTICS]
        for size in sizes
    ]
    lookback = max(sizes, default=1) - style.includes_current
    return SlidingFeatureSpec(
        lookback,
        suffixes,
        partial(_compute_rolling_statistics, sizes=sizes, style=style),
    )


def spectral_features(
    series: ChunkedSeries, columns: Sequence[str], size: int = SPECTRUM_WINDOW
) -> DataFrame:
    """Add ``<name>_fft_energy`` and ``_fft_peak``: the sum and the maximum of the FFT magnitudes.

    Both cover the ``size`` rows before the current row. They are 0 until the window is full, and null if it has a null.
    """
    return _with_sliding_features(
        series,
        columns,
        SlidingFeatureSpec(size, [["fft_energy", "fft_peak"]], _compute_spectrum),
    )


def _compute_rolling_statistics(
    lagged: np.ndarray,
    rows_before: np.ndarray,
    sizes: Sequence[int],
    style: RollingWindowSpec,
) -> list[np.ndarray]:
    masked = np.where(np.arange(len(lagged))[:, None] <= rows_before, lagged, np.nan)
    masked = masked if style.includes_current else masked[1:]
    features = []
    for size in sizes:
        window = masked[:size]
        count = size - np.isnan(window).sum(axis=0)
        minimum = np.fmin.reduce(window)
        maximum = np.fmax.reduce(window)
        # Shifting by the window minimum avoids catastrophic cancellation, and gives constant windows a std of exactly 0.
        shifted = np.fmax(window - minimum, 0)
        total = shifted.sum(axis=0)
        sum_squares = np.einsum("ij,ij->j", shifted, shifted)
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = minimum + total / count
            std = np.sqrt((sum_squares - total * total / count) / (count - 1))
        stats = [
            mean,
            np.nan_to_num(std) if style.lone_value_has_zero_std else std,
            minimum,
            maximum,
        ]
        features += (
            [np.where(count == size, stat, 0.0) for stat in stats]
            if style.zero_unless_complete
            else stats
        )
    return features


def _compute_zscore(lagged: np.ndarray, rows_before: np.ndarray) -> list[np.ndarray]:
    with np.errstate(divide="ignore", invalid="ignore"):
        offsets = lagged - lagged[0]
        zscore = np.abs(offsets.mean(axis=0)) / offsets.std(axis=0, ddof=1)
    return [np.where(rows_before >= len(lagged) - 1, zscore, np.nan)]


def _compute_spectrum(lagged: np.ndarray, rows_before: np.ndarray) -> list[np.ndarray]:
    size = len(lagged) - 1
    magnitudes = np.abs(np.fft.rfft(lagged[1:], axis=0))
    # A real signal's upper bins mirror the lower ones, apart from the DC and Nyquist bins.
    energy = magnitudes.sum(axis=0) + magnitudes[1 : (size + 1) // 2].sum(axis=0)
    return [
        np.where(rows_before >= size, feature, 0.0)
        for feature in (energy, magnitudes.max(axis=0))
    ]


def _with_sliding_features(
    series: ChunkedSeries, columns: Sequence[str], *specs: SlidingFeatureSpec
) -> DataFrame:
    """Compute each feature spec for each column. New columns are ordered by suffix group, then by input column."""
    lookback = max(spec.reach for spec in specs)
    series.require_history(lookback)
    feature_cols = [
        f"{name}_{suffix}"
        for spec in specs
        for group in spec.suffixes
        for name in columns
        for suffix in group
    ]
    suffixes = [suffix for spec in specs for group in spec.suffixes for suffix in group]

    def append_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_buffers = dict.fromkeys(columns, np.full(lookback, np.nan))
        for batch in batches:
            rows_before = batch["_rows_before"].to_numpy()
            features = {}
            for name in columns:
                values = np.concatenate(
                    [
                        lookback_buffers[name],
                        batch[name].cast(pa.float64(), safe=False).to_numpy(False),
                    ]
                )
                lookback_buffers[name] = values[batch.num_rows :]
                lagged = np.lib.stride_tricks.sliding_window_view(
                    values, batch.num_rows
                )[::-1]
                results = (
                    result
                    for spec in specs
                    for result in spec.compute(lagged[: spec.reach + 1], rows_before)
                )
                for suffix, feature in zip(suffixes, results, strict=True):
                    features[f"{name}_{suffix}"] = pa.array(
                        feature, mask=np.isnan(feature)
                    )
            yield pa.record_batch(
                [*batch.columns, *map(features.get, feature_cols)],
                [*batch.schema.names, *feature_cols],
            )

    def transform_chunks(df: DataFrame) -> DataFrame:
        fields = [
            *df.schema,
            *(StructField(name, DoubleType()) for name in feature_cols),
        ]
        return df.mapInArrow(append_features, StructType(fields)).drop("_rows_before")

    return series.with_columns(
        {"_rows_before": F.row_number().over(series.window) - 1}
    ).to_frame(transform_chunks)
