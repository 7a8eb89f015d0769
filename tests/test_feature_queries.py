"""Tests for wide-table queries with no SQL equivalent, using NumPy on SQL-derived tables as the reference."""

import numpy as np
import pytest

from millwright.cli import main
from millwright.operators.training_data import TARGET, feature_names
from millwright.plans.augment import INCLUSIVE, augment_data
from millwright.plans.selection import FeatureSelection
from millwright.queries.inputs_sql import query
from millwright.workspace import materialize
from tests import plant
from tests.support import (
    assert_same_table,
    write_tables,
)

# Synthetic uploads: a normal and a high-temperature reading, a correction, a new machine, and two malformed lines.
UPLOADED_LINES = [
    "2025-02-17 01:00:00,MX-002,pump,52,1.2,140,30",
    "2025-02-17 01:00:00,MX-003,pump,0,0,0,0",
    "2025-02-17 01:00:00,mx3,pump,72,3.2,140,ERR",
    "2025-02-17,MX-777,unheard of,60,2,140,30",
    "no clock,MX-002,pump,60,2,140,30",
    "gateway fault",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [
        {"file_name": "a.csv", "line_no": i, "line_text": text}
        for i, text in enumerate(UPLOADED_LINES, start=1)
    ]
    tables = {
        "sensor_readings": plant.readings(),
        "failure_logs": plant.failures(),
        "sensor_file_lines": lines,
    }
    return write_tables(tmp_path_factory.mktemp("plant"), **tables)


def test_feature_selection_ignores_test_period_and_is_reusable(spark, tmp_path):
    columns = [
        "id AS reading_id",
        "timestamp_ntz'2025-01-06' + make_dt_interval(int(id)) AS reading_time",
    ]
    columns += [
        "0 AS failure_soon",
        "id % 7 AS x",
        "if(id < 80, -(id % 7), id) AS mirror",
        "int(id >= 80) AS late",
    ]
    augmented_df = spark.range(100).selectExpr(*columns, "id % 7 + id % 5 AS related")
    augmented_df.write.parquet(str(tmp_path / "augmented_readings.parquet"))
    for threshold, expected_features in {
        "0.95": ["x", "related"],
        "0.5": ["x"],
    }.items():
        main(
            [
                "select",
                str(tmp_path),
                str(tmp_path / threshold),
                "--threshold",
                threshold,
            ]
        )
        test_df = spark.read.parquet(str(tmp_path / threshold / "test.parquet"))
        assert (test_df.columns, test_df.count()) == (
            ["reading_id", "reading_time", "failure_soon", *expected_features],
            20,
        )
        assert (
            FeatureSelection.load(spark, str(tmp_path / threshold))
            .apply(augmented_df)
            .columns
            == test_df.columns
        )


def test_rebalance_is_noop_with_too_few_failures(spark, tmp_path):
    train_df = spark.range(100).selectExpr(
        "id AS reading_id", "double(id) AS x", f"int(id < 5) AS {TARGET}"
    )
    train_df.write.parquet(str(tmp_path / "train.parquet"))
    main(["rebalance", str(tmp_path), str(tmp_path)])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "rebalanced_train.parquet")), train_df
    )
