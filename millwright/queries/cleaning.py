"""Queries that run the full cleaning job or individual cleaning steps on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import cleaning, outliers
from millwright.operators.profiling import count_missing_per_row
from millwright.operators.series import ChunkedSeries
from millwright.plans.clean import create_cleaners, write_cleaning_report
from millwright.queries.inputs import read_raw_failures, read_raw_readings
from millwright.schemas import (
    FAILURE_TIME,
    FAILURE_TYPE,
    LOG_NO,
    MACHINE_ID,
    READING_ID,
    READING_KEYS,
    READING_TIME,
    REPAIR_COLUMNS,
    SENSORS,
    SERIES_ORDER,
)
from millwright.workspace import materialize, new_folder_path

CONTAMINATION = 0.2


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings keyed by machine, with missing values imputed, duplicates removed and outliers replaced."""
    reading_cleaner, _ = create_cleaners(spark, folder)
    return reading_cleaner.write(new_folder_path(spark, "clean"))


def clean_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return failures of known machines, with repair duration and cost imputed and duplicates removed."""
    _, failure_cleaner = create_cleaners(spark, folder)
    return failure_cleaner.write(new_folder_path(spark, "clean"))


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count after each cleaning step, along with missing-value and outlier counts."""
    return write_cleaning_report(
        *create_cleaners(spark, folder), new_folder_path(spark, "clean")
    )


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the raw readings with each sensor's mean."""
    readings = cleaning.normalize_missing(
        read_raw_readings(spark, folder).select(READING_ID, *SENSORS), SENSORS
    )
    return cleaning.fill_with_mean(
        readings.withColumn("missing_count", count_missing_per_row(readings, SENSORS)),
        SENSORS,
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in the raw readings with each sensor's exact median."""
    return cleaning.fill_with_median(
        read_raw_readings(spark, folder).select(READING_ID, *SENSORS), SENSORS
    )


def impute_repair_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Impute repair duration and cost in keyed failures with the median per failure type, falling back to the global median."""
    failures = cleaning.keyed(read_raw_failures(spark, folder), FAILURE_TIME).select(
        LOG_NO, FAILURE_TYPE, *REPAIR_COLUMNS
    )
    filled_by_type = cleaning.fill_with_group_median(
        failures, FAILURE_TYPE, REPAIR_COLUMNS
    )
    return cleaning.fill_with_median(filled_by_type, REPAIR_COLUMNS)


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw readings with retransmitted duplicates removed."""
    return cleaning.deduplicate(read_raw_readings(spark, folder), READING_ID)


def repair_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill outliers and missing values in each machine's keyed readings, falling back to the global median."""
    readings = cleaning.keyed(read_raw_readings(spark, folder), READING_TIME).select(
        *READING_KEYS, *SENSORS
    )
    readings = cleaning.normalize_missing(readings, SENSORS)
    forward_filled = outliers.forward_fill_outliers(
        readings, outliers.fit_iqr_bounds(readings, SENSORS), [MACHINE_ID], SERIES_ORDER
    )
    return cleaning.fill_with_median(materialize(forward_filled), SENSORS)


def detect_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensor values that are outliers by z-score, interquartile range, or both."""
    return outliers.list_outliers(
        read_raw_readings(spark, folder), [READING_ID], SENSORS
    )


def flag_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score every reading and flag the most extreme 20% as anomalies."""
    flagged = outliers.flag_anomalies(
        read_raw_readings(spark, folder), READING_ID, SENSORS, CONTAMINATION
    )
    return flagged.select(READING_ID, "extremeness", "anomaly_flag")


def forward_fill_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing sensor values, treating the whole table as a single time series."""
    readings = (
        read_raw_readings(spark, folder)
        .dropna(subset=READING_TIME)
        .select(READING_ID, READING_TIME, *SENSORS)
    )
    return (
        ChunkedSeries.of(
            cleaning.normalize_missing(readings, SENSORS), [], SERIES_ORDER
        )
        .forward_fill(SENSORS)
        .to_frame()
    )


def _load_failures_and_machines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    failures = read_raw_failures(spark, folder).select(
        LOG_NO, "failure_id", MACHINE_ID, FAILURE_TIME, FAILURE_TYPE
    )
    readings = cleaning.keyed(read_raw_readings(spark, folder), READING_TIME)
    return cleaning.keyed(failures, FAILURE_TIME), cleaning.distinct_machines(readings)


def known_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged failures of machines that have valid readings."""
    return cleaning.known_failures(*_load_failures_and_machines(spark, folder))


def orphan_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged failures of machines that have no valid readings."""
    return cleaning.orphan_failures(*_load_failures_and_machines(spark, folder))
