"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators.cleaning import keyed, normalize_missing
from millwright.operators.series import ChunkedSeries
from millwright.operators.splitting import split_by_time
from millwright.operators.training_data import TARGET, feature_names, build_model_matrix
from millwright.plans.clean import FailureCleaner, ReadingCleaner
from millwright.schemas import MACHINE_ID, READING_TIME, SENSORS, SERIES_ORDER, SPLIT
from millwright.session import run_concurrently
from millwright.sources.files import read_table

SAMPLE_ID = "sample_id"


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def read_raw_failures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "failure_logs")


def load_machine_series(
    spark: SparkSession, folder: str, lookback_rows: int = 0
) -> ChunkedSeries:
    """Load raw readings that have a machine ID and timestamp as ordered series, with missing values set to null."""
    raw_df = read_raw_readings(spark, folder)
    valid_df = normalize_missing(keyed(raw_df, READING_TIME), SENSORS)
    return ChunkedSeries.of(
        valid_df,
        [MACHINE_ID],
        SERIES_ORDER,
        history=lookback_rows,
        row_count=raw_df.count(),
    )


def load_split_readings(spark: SparkSession, folder: str) -> DataFrame:
    return split_by_time(read_raw_readings(spark, folder), READING_TIME)


def load_cleaned_failures(spark: SparkSession, folder: str) -> DataFrame:
    return FailureCleaner(
        read_raw_failures(spark, folder), read_raw_readings(spark, folder)
    ).table


def load_cleaned_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the cleaned readings and cleaned failures concurrently."""
    tasks = [
        lambda: ReadingCleaner(read_raw_readings(spark, folder)).table,
        lambda: load_cleaned_failures(spark, folder),
    ]
    return tuple(run_concurrently(spark, tasks))


def load_feature_matrix(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, list[str]]:
    """Return the labelled feature matrix, split by time into train and test, and the feature names."""
    samples_df = read_table(spark, folder, "training_samples")
    feature_columns = feature_names(samples_df)
    return (
        build_model_matrix(
            split_by_time(samples_df, "sample_time"),
            feature_columns,
            TARGET,
            [SAMPLE_ID, SPLIT],
        ),
        feature_columns,
    )
