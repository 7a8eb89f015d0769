"""Extraction: ingest the plant's CSV exports into typed Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.operators.frames import combine_by_key
from millwright.schemas import (
    FAILURE_TIME,
    FAILURE_TYPE,
    MACHINE_ID,
    MACHINE_TYPE,
    READING_TIME,
    TABLE_SCHEMAS,
)
from millwright.session import run_concurrently
from millwright.sources.files import (
    conform_to_schema,
    table_path,
    write_csv_report,
    write_parquet,
)
from millwright.sources.gateway import read_export
from millwright.workspace import checkpoint

READINGS = "sensor_readings"
FAILURES = "failure_logs"
REPORT_FILENAME = "extraction_report.csv"


def extract_data(
    spark: SparkSession,
    sensor_csv: str,
    failure_csv: str,
    output_folder: str,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Write both CSV exports to Parquet without cleaning them, and return an ingestion report.

    Disable ``multiline`` for large files with no quoted line breaks, so that each file can be split across tasks.
    """

    def ingest_export(path: str, table_name: str, time_col: str) -> DataFrame:
        typed_df = read_export(spark, path, table_name, time_col, multiline=multiline)
        return conform_to_schema(
            write_parquet(typed_df, table_path(output_folder, table_name)),
            StructType.fromDDL(TABLE_SCHEMAS[table_name]),
        )

    exports = [
        (sensor_csv, READINGS, READING_TIME),
        (failure_csv, FAILURES, FAILURE_TIME),
    ]
    report = checkpoint(
        build_ingest_report(
            *run_concurrently(
                spark, [partial(ingest_export, *export) for export in exports]
            )
        )
    )
    write_csv_report(report, f"{output_folder}/{REPORT_FILENAME}")
    return report


def build_ingest_report(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Return a one-row summary: row counts, distinct machine ID count, time range, and machine and failure types."""

    def concat_distinct(name: str) -> Column:
        return F.array_join(F.sort_array(F.collect_set(name)), "|").alias(f"{name}s")

    per_machine = readings.groupBy(MACHINE_ID, MACHINE_TYPE).agg(
        F.count("*").alias("rows"),
        F.min(READING_TIME).alias("first"),
        F.max(READING_TIME).alias("last"),
    )
    reading_stats = per_machine.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("reading_rows"),
        F.count_distinct(MACHINE_ID).alias("equipment_count"),
        F.min("first").alias("first_reading"),
        F.max("last").alias("last_reading"),
        concat_distinct(MACHINE_TYPE),
    )
    failure_stats = failures.agg(
        F.count("*").alias("failure_rows"), concat_distinct(FAILURE_TYPE)
    )
    return combine_by_key([], reading_stats, failure_stats).select(
        "reading_rows", "failure_rows", *reading_stats.columns[1:], "failure_types"
    )
