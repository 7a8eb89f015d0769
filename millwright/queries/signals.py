"""Queries that each compute one group of time-series features from the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.interactions import (
    power_features,
    product_features,
    ratio_features,
)
from millwright.functions.times import (
    CYCLE_LENGTHS,
    calendar_parts,
    cyclical_features,
    off_hours_flags,
)
from millwright.operators import windows
from millwright.operators.cleaning import keyed, normalize_missing
from millwright.operators.failures import (
    FailureHistory,
    FailureLabels,
    fails_within,
    failure_timeline,
)
from millwright.operators.series import ChunkedSeries
from millwright.operators.training_data import TARGET
from millwright.plans.augment import INCLUSIVE
from millwright.queries.inputs import (
    SAMPLE_ID,
    load_machine_series,
    read_raw_failures,
    read_raw_readings,
)
from millwright.schemas import (
    FAILURE_TIME,
    MACHINE_ID,
    MACHINE_TYPE,
    READING_ID,
    READING_KEYS,
    READING_TIME,
    SENSORS,
)
from millwright.sources.files import read_table


def _load_sensor_series(
    spark: SparkSession, folder: str, lookback_rows: int
) -> ChunkedSeries:
    return load_machine_series(spark, folder, lookback_rows).drop(MACHINE_TYPE)


def _select_keys_and_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(*READING_KEYS, *df.drop(*READING_KEYS, *SENSORS).columns)


def _build_rolling_features(
    spark: SparkSession, folder: str, style: windows.RollingWindowSpec
) -> DataFrame:
    series = _load_sensor_series(spark, folder, max(windows.WINDOW_SIZES))
    return _select_keys_and_features(
        windows.rolling_statistics(series, SENSORS, style=style)
    )


def _build_lag_features(
    spark: SparkSession, folder: str, zero_if_undefined: bool
) -> DataFrame:
    lagged = windows.with_lags(
        _load_sensor_series(spark, folder, max(windows.LAGS)), SENSORS
    ).to_frame()
    return _select_keys_and_features(
        windows.with_changes(lagged, SENSORS, zero_if_undefined=zero_if_undefined)
    )


def _load_failure_timeline(
    spark: SparkSession, folder: str, rule: FailureLabels | FailureHistory
) -> DataFrame:
    readings = keyed(read_raw_readings(spark, folder), READING_TIME).select(
        *READING_KEYS
    )
    return failure_timeline(
        readings, keyed(read_raw_failures(spark, folder), FAILURE_TIME), rule
    ).to_frame()


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling mean, standard deviation, min and max per machine, allowing partial windows."""
    return _build_rolling_features(spark, folder, windows.UP_TO_CURRENT)


def rolling_stats_past(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling statistics per machine over preceding rows only, so no reading leaks into its own features."""
    return _build_rolling_features(spark, folder, windows.PAST_ONLY)


def rolling_stats_full(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling statistics per machine, returning 0 for incomplete windows."""
    return _build_rolling_features(spark, folder, windows.COMPLETE_ONLY)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag and change features per machine, leaving undefined values null."""
    return _build_lag_features(spark, folder, zero_if_undefined=False)


def lag_features_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag and change features per machine, filling undefined values with 0."""
    return _build_lag_features(spark, folder, zero_if_undefined=True)


def label_nearest_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading with its machine's earliest failure in the next 24 hours and add the training target."""
    return _load_failure_timeline(spark, folder, FailureLabels("nearest")).withColumn(
        TARGET, fails_within()
    )


def label_last_logged_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Label each reading with the last-logged failure among those in the next 24 hours."""
    return _load_failure_timeline(spark, folder, FailureLabels("last_logged"))


def failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days since the machine's last failure and its trailing 30-day failure count for each reading."""
    return _load_failure_timeline(spark, folder, FailureHistory(includes_now=True))


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores for each reading relative to its machine's last 20 readings."""
    return _select_keys_and_features(
        windows.anomaly_scores(
            _load_sensor_series(spark, folder, windows.ANOMALY_WINDOW), SENSORS
        )
    )


def scan_table_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores for every measurement of each labelled sample, over its machine's last 20 samples."""
    samples = keyed(read_table(spark, folder, "training_samples"), "sample_time")
    series = ChunkedSeries.of(
        samples,
        [MACHINE_ID],
        ["sample_time", SAMPLE_ID],
        history=windows.ANOMALY_WINDOW,
    )
    scored = windows.anomaly_scores(series)
    return scored.select(
        SAMPLE_ID, MACHINE_ID, "sample_time", *scored.drop(*samples.columns).columns
    )


def spectral_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's spectral energy and peak over the machine's previous 50 readings."""
    series = _load_sensor_series(spark, folder, windows.SPECTRUM_WINDOW)
    return _select_keys_and_features(windows.spectral_features(series, SENSORS))


def sensor_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the squares, pairwise products and pairwise ratios of each reading's sensor values."""
    readings = normalize_missing(
        read_raw_readings(spark, folder).select(READING_ID, *SENSORS), SENSORS
    )
    return readings.withColumns(
        power_features(SENSORS) | product_features(SENSORS) | ratio_features(SENSORS)
    ).drop(*SENSORS)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract calendar fields and night and weekend flags from each reading's timestamp."""
    calendar_columns = calendar_parts(READING_TIME) | off_hours_flags(
        READING_TIME, INCLUSIVE.night_hours
    )
    return (
        read_raw_readings(spark, folder)
        .withColumns(calendar_columns)
        .select(READING_ID, *calendar_columns)
    )


def cyclic_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's hour, weekday, day and month along with their sine and cosine encodings."""
    cyclical_columns = cyclical_features()
    readings = (
        read_raw_readings(spark, folder)
        .withColumns(calendar_parts(READING_TIME))
        .withColumns(cyclical_columns)
    )
    return readings.select(READING_ID, *CYCLE_LENGTHS, *cyclical_columns)
