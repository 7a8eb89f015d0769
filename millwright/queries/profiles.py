"""Data profiling queries for the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.parsing import machine_number
from millwright.operators import profiling
from millwright.operators.frames import union_by_name
from millwright.queries.inputs import (
    read_raw_failures,
    read_raw_readings,
    load_split_readings,
)
from millwright.schemas import (
    FAILURE_TYPE,
    MACHINE_ID,
    MACHINE_TYPE,
    REPAIR_COLUMNS,
    SENSORS,
    SPLIT,
)
from millwright.session import run_concurrently
from millwright.sources.files import read_table


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing values per column for the readings, failure logs and training samples."""
    return union_by_name(
        profiling.missing_report(read_table(spark, folder, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("sensor_readings", "failure_logs", "training_samples")
    )


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics for the sensor and repair columns."""
    profile_inputs = [
        (read_raw_readings(spark, folder), SENSORS),
        (read_raw_failures(spark, folder), REPAIR_COLUMNS),
    ]
    return union_by_name(
        run_concurrently(
            spark,
            [partial(profiling.numeric_profile, *args) for args in profile_inputs],
        )
    )


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative frequency of each machine tag, machine type, failure type and affected component."""
    readings_profile_df = profiling.categorical_profile(
        read_raw_readings(spark, folder), [MACHINE_ID, MACHINE_TYPE]
    )
    failures_profile_df = profiling.categorical_profile(
        read_raw_failures(spark, folder), [FAILURE_TYPE, "component_affected"]
    )
    return union_by_name([readings_profile_df, failures_profile_df])


def sensor_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each sensor for the training and test splits."""
    return profiling.histograms(
        load_split_readings(spark, folder), [SPLIT], SENSORS
    ).withColumnRenamed("feature", "sensor")


def approx_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles, outlier bounds and distinct machine counts per machine type and sensor."""
    readings_df = read_raw_readings(spark, folder).withColumn(
        MACHINE_ID, machine_number(MACHINE_ID)
    )
    profile_df = profiling.approximate_profile(
        readings_df, [MACHINE_TYPE], SENSORS, MACHINE_ID
    )
    return profile_df.withColumnsRenamed(
        {"feature": "sensor", "entity_count": "machine_count"}
    )
