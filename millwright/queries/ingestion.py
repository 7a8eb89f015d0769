"""Queries that ingest sensor readings into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.series import running_sum
from millwright.plans.uploads import ReadingStore, load_uploads
from millwright.queries.inputs import load_machine_series, read_raw_readings
from millwright.schemas import (
    MACHINE_ID,
    MACHINE_TYPE,
    READING_KEYS,
    SENSORS,
    SERIES_ORDER,
)
from millwright.sources.files import read_table, write_parquet
from millwright.workspace import new_folder_path

UPLOAD_BATCHES = 2


def load_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw gateway lines into typed readings, each with a parse status."""
    return load_uploads(
        read_table(spark, folder, "sensor_file_lines"),
        new_folder_path(spark, "uploads"),
    )


def merge_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all uploaded files into the reading store in batches and return the merged readings."""
    store = ReadingStore(spark, new_folder_path(spark, "readings"))
    store.start_from(read_raw_readings(spark, folder))
    store.merge_backlog(read_table(spark, folder, "sensor_file_lines"), UPLOAD_BATCHES)
    return store.read()


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Number each machine's readings chronologically and write Parquet files sorted by machine and time."""
    numbered_df = (
        load_machine_series(spark, folder)
        .accumulate(series_position=running_sum(F.lit(1)))
        .to_frame()
    )
    output_df = numbered_df.select(
        *READING_KEYS, "series_position", MACHINE_TYPE, *SENSORS
    )
    return write_parquet(
        output_df.sortWithinPartitions(MACHINE_ID, *SERIES_ORDER),
        new_folder_path(spark, "series"),
    )
