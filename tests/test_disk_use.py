"""Tests for the disk usage of wide-table jobs."""

import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from millwright.plans import augment, clean
from millwright.sources.files import table_path, write_parquet
from tests.support import assert_same_table
from tests.test_incremental import make_failures, make_readings


def test_wide_tables_use_zstd_and_round_trip_losslessly(spark, tmp_path):
    wide_df = spark.range(100, numPartitions=1).selectExpr(
        *(f"sqrt(id + {i}) AS x{i}" for i in range(40))
    )
    assert_same_table(write_parquet(wide_df, str(tmp_path / "wide")), wide_df, 0)
    [file] = tmp_path.glob("wide/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_compact_augmented_table_restores_all_columns_on_read(spark, tmp_path):
    readings_df = make_readings(spark, *((1, day) for day in range(30)))
    failures_df = make_failures(spark, (1, 3.25))
    readings_df = readings_df.selectExpr("*", "sqrt(pressure) AS vibration")
    for name, df in {clean.READINGS: readings_df, clean.FAILURES: failures_df}.items():
        write_parquet(df, table_path(tmp_path, name))
    config = replace(
        augment.INCLUSIVE.for_features(), window_sizes=[3], lags=[2], compact=True
    )
    augment.augment_data(spark, str(tmp_path), str(tmp_path), config, reports=False)

    actual_df = augment.read_augmented(spark, str(tmp_path))
    expected_df = config.apply(readings_df, failures_df)
    assert_same_table(actual_df, expected_df, 0)
    assert augment.unscaled_columns(actual_df) == config.scaled_columns(expected_df)
    assert (
        len(spark.read.parquet(table_path(tmp_path, augment.READINGS)).columns)
        == len(expected_df.columns) - 7
    )
