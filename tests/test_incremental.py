"""Incrementally updated tables must match a full rebuild despite late data, replayed batches or interrupted runs."""

import json
from dataclasses import replace

import pytest

from millwright.cli import main
from millwright.operators.frames import create_small_df
from millwright.plans.augment import INCLUSIVE, PAST_ONLY
from millwright.schemas import TABLE_SCHEMAS
from tests.support import timestamp_at, write_tables

SHORT_WINDOW_CONFIG = replace(PAST_ONLY, window_sizes=[3], lags=[1, 4])


def make_readings(spark, *machine_days):
    rows = [
        (1000 * machine + round(day * 4), machine, timestamp_at(days=day), day % 7)
        for machine, day in machine_days
    ]
    schema = "reading_id bigint, equipment_id bigint, reading_time timestamp_ntz, pressure double"
    return create_small_df(spark, rows, schema)


def make_failures(spark, *machine_days):
    rows = [
        (round(day * 4), machine, timestamp_at(days=day), "wear")
        for machine, day in machine_days
    ]
    schema = "log_no bigint, equipment_id bigint, failure_timestamp timestamp_ntz, failure_type string"
    return create_small_df(spark, rows, schema)


def make_sensor_file_lines(spark, file_name, *lines):
    return create_small_df(
        spark,
        [(file_name, i, line) for i, line in enumerate(lines)],
        TABLE_SCHEMAS["sensor_file_lines"],
    )


def predictions(*days):
    false_negative = {"model_id": 1, "y_true": 1, "y_pred": 0}
    return [
        false_negative
        | {"prediction_id": day, "predicted_at": timestamp_at(5, days=day)}
        for day in days
    ]


def test_alerts_are_written_as_one_report_per_model_and_week(spark, tmp_path):
    baselines = [{"model_id": 1, "metric": "accuracy", "baseline": 0.9}]
    tables = {
        "prediction_log": predictions(0, 1, 7),
        "forecast_log": [],
        "metric_baselines": baselines,
    }
    write_tables(tmp_path, **tables)
    main(
        [
            "alerts",
            *(str(tmp_path / f"{name}.parquet") for name in tables),
            str(tmp_path / "alerts"),
        ]
    )
    reports = [
        json.loads(line)
        for path in tmp_path.glob("alerts/*.json")
        for line in path.open()
    ]
    assert sorted(report["week_start"] for report in reports) == [
        "2025-01-06",
        "2025-01-13",
    ]
    assert all(
        report["has_degradation"] and report["metrics"]["accuracy"]["degraded"]
        for report in reports
    )
