"""Test that streaming results match batch results given out-of-order micro-batches and one crash and restart."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millwright.cli import main
from millwright.models.registry import SavedModel
from millwright.models.scorers import IDENTITY_CALIBRATION, LinearModel
from millwright.queries import signals_sql
from millwright.queries.inputs_sql import READINGS_CTE, expand_template, query
from millwright.schemas import TABLE_SCHEMAS
from millwright.streaming.models import DriftMonitor, PerformanceMonitor, RequestScoring
from millwright.streaming.readings import (
    AnomalyAlerts,
    FailureLabelling,
    ReadingIngestion,
)
from millwright.streaming.runner import read_stream
from tests import plant
from tests.plant import NAN
from tests.support import (
    assert_same_table,
    timestamp_at,
    make_dataframe,
    ks_statistic,
    run_sql,
    values,
    write_tables,
)

NUM_BATCHES = 3


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    def run_with_restart(job, combine_streams=lambda stream_df: stream_df, **tables):
        shuffled = {
            name: random.Random(0).sample(rows, len(rows))
            for name, rows in tables.items()
        }
        for i in range(NUM_BATCHES):
            write_tables(
                tmp_path / f"inbox/{i}",
                **{name: rows[i::NUM_BATCHES] for name, rows in shuffled.items()},
            )
        stream_df = combine_streams(
            *(
                read_stream(spark, f"{tmp_path}/inbox/*/{name}.parquet", name, 1)
                for name in tables
            )
        )
        original_process = type(job).process
        processed_batch_ids = []

        def crash_after_second_batch(self, batch_df, batch_id):
            original_process(self, batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise OSError("stopped before the batch was committed")

        monkeypatch.setattr(type(job), "process", crash_after_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        assert processed_batch_ids == [0, 1, 1, 2]
        return write_tables(tmp_path / "whole", **tables)

    return run_with_restart


def test_ingestion_deduplicates_readings(spark, replay, tmp_path):
    job = ReadingIngestion(spark, str(tmp_path / "job"))
    input_dir = replay(job, sensor_readings=plant.readings() + plant.readings()[:200])
    expected_sql = query(
        READINGS_CTE, "SELECT DISTINCT * EXCLUDE (reading_id) FROM readings"
    )
    assert_same_table(job.result(), run_sql(expected_sql, input_dir))
    assert values(job.quarantine.read(), "reason") == [
        "no_machine",
        "no_time",
        "no_machine",
        "no_machine",
    ]


def query_expected_alerts(threshold, input_dir):
    zscore_template = f"""
        SELECT {signals_sql.KEY_COLUMNS}, '@' AS sensor, @ AS sensor_value, {signals_sql.TRAILING_ZSCORE_TEMPLATE} AS zscore
        FROM readings"""
    all_sensors_sql = expand_template(zscore_template, joint=" UNION ALL ")
    return run_sql(
        query(
            READINGS_CTE,
            f"SELECT * FROM ({all_sensors_sql}) WHERE zscore > {threshold}",
        ),
        input_dir,
    )


def test_late_readings_insert_update_and_retract_alerts(spark, replay, tmp_path):
    job = AnomalyAlerts(spark, str(tmp_path / "job"), threshold=2.0)
    input_dir = replay(job, sensor_readings=plant.readings())
    assert_same_table(job.result(), query_expected_alerts(2, input_dir))
    assert (
        job.alerts.log().join(job.result(), list(job.alerts.key), "left_anti").count()
        > 0
    )


def test_late_failures_update_labels(spark, replay, tmp_path):
    job = FailureLabelling(spark, str(tmp_path / "job"))
    input_dir = replay(
        job,
        job.interleave,
        sensor_readings=plant.readings(),
        failure_logs=plant.failures(),
    )
    expected = run_sql(signals_sql.LABEL_NEAREST_FAILURE, input_dir)
    actual_df = job.result().withColumnRenamed("log_no", "next_failure_log_no")
    assert_same_table(actual_df.select(expected.column_names), expected)


def make_requests():
    rows = [
        {
            "request_id": i,
            "request_time": timestamp_at(i) if i % 10 else None,
            "temperature": 55.0 + i % 17,
        }
        for i in range(70)
    ]
    return [
        *rows,
        *rows[:40],
        {"request_id": 99, "request_time": timestamp_at(), "temperature": NAN},
    ]


def test_each_request_is_scored_once(spark, replay, tmp_path):
    model = LinearModel(["temperature"], [0.1], -6.0, IDENTITY_CALIBRATION)
    job = RequestScoring(
        spark, str(tmp_path / "job"), SavedModel(7, "logistic_regression", model)
    )
    replay(job, scoring_requests=make_requests())
    distinct_df = make_dataframe(
        spark, TABLE_SCHEMAS["scoring_requests"], make_requests()
    ).distinct()
    expected_df = model.predict(distinct_df).withColumn("model_id", F.expr("7L"))
    actual_df = (
        job.result()
        .filter("prediction_timestamp IS NOT NULL")
        .drop("prediction_timestamp")
    )
    assert_same_table(actual_df, expected_df.select(actual_df.columns))


def test_stream_scoring_rejects_uncalibrated_model(spark):
    with pytest.raises(ValueError, match="within a batch"):
        RequestScoring(
            spark, "unused", SavedModel(7, "svm", LinearModel([], [], 0.0, None))
        )


def test_drift_groups_late_requests_by_event_date(spark, replay, tmp_path):
    training_df = make_dataframe(
        spark, TABLE_SCHEMAS["training_samples"], plant.make_samples()
    )
    job = DriftMonitor(spark, str(tmp_path / "job"), training_df)
    replay(job, scoring_requests=make_requests())
    baseline = [row["temperature"] for row in plant.make_samples()]
    daily_samples = [
        [55.0 + i % 17 for i in range(70) if i % 10 and i // 24 == day]
        for day in range(3)
    ]
    assert values(job.result(), "new_count", "request_day") == [
        len(sample) for sample in daily_samples
    ]
    assert values(job.result(), "statistic", "request_day") == pytest.approx(
        [ks_statistic(baseline, sample) for sample in daily_samples]
    )


def test_each_confirmed_outcome_is_counted_once(spark, replay, tmp_path):
    outcomes = (
        [(1, 2)] * 3 + [(0, 1)] + [(4, 0)] * 2 + [(0, 0)] * 5 + [(None, 1), (1, None)]
    )
    rows = [
        {
            "prediction_id": 100 * day + i,
            "model_id": 1,
            "predicted_at": timestamp_at(i, days=day),
            "y_true": y_true,
            "y_pred": y_pred,
        }
        for day in range(2)
        for i, (y_true, y_pred) in enumerate(outcomes)
    ]
    job = PerformanceMonitor(spark, str(tmp_path / "job"))
    replay(
        job,
        prediction_log=[
            *rows,
            *rows,
            rows[0] | {"prediction_id": -1, "predicted_at": None},
        ],
    )
    assert [row[2:] for row in job.result().collect()] == [
        (3, 1, 2, 5, 0.75, 0.6, 2 / 3)
    ] * 2


def test_cli_runs_streaming_job(spark, tmp_path):
    outcome = {
        "prediction_id": 1,
        "model_id": 1,
        "predicted_at": timestamp_at(),
        "y_true": 1,
        "y_pred": 1,
    }
    input_dir = write_tables(tmp_path / "inbox", prediction_log=[outcome])
    main(["stream", input_dir, str(tmp_path / "job"), "--kind", "performance"])
    assert PerformanceMonitor(spark, str(tmp_path / "job")).result().first().tp == 1
